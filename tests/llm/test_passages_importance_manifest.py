"""Passage removal, importance resampling and the Merkle manifest against plain Python.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oceangrid.llm import importance, manifest, passage_dedup, tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest int, root string, place int"


def words(count, seed, letters="abcdefghij"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 6))) for _ in range(count))


def shared_texts():
    passage, loop = words(70, 1), "ha " * 130
    texts = [f"{words(30, k)} {passage}\t\n {words(25, -k)}" for k in range(2, 12)]
    texts += [passage.replace(" ", "  ", 1), passage, loop, loop + "ha", words(50, 99), words(50, 99), words(49, 98),
              words(49, 98), None, "", " \n ", "one", "Été Über", words(3000, 5), words(3000, 5) + " end"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Shared passages, copies, odd texts, a repeated row, a repeated id and a row without one."""
    langs = ["en", "de", None, "fr", "en"]
    rows = [(k, text, langs[k % 5], "s" if k % 3 else None, len(text or ""), 7, "x", 1)
            for k, text in enumerate(shared_texts())]
    rows += [rows[3], (4, "other text", "en", "s", None, 7, "x", 1), (None, rows[0][1], "en", "s", 5, 7, "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture
def stored(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.where("doc_id % 4 = 1").select(F.col("doc_id").alias("item_id"), "text").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def by_id(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, v) for v in r))


def test_passages_of_earlier_documents_go(spark, docs, stored):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()]
    age = lambda doc_id: math.inf if doc_id is None else doc_id
    first = {}
    for doc_id, found in rows:
        for k in range(len(found) - 49):
            run = tuple(found[k:k + 50])
            first[run] = min(first.get(run, math.inf), age(doc_id))
    expected = []
    for doc_id, found in rows:
        gone = {w for k in range(len(found) - 49) if first[tuple(found[k:k + 50])] < age(doc_id) for w in range(k, k + 50)}
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        expected.append((doc_id, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sum(e[2] for e in expected) > 3000
    assert by_id(passage_dedup.deduplicate_word_passages(spark, stored).collect()) == by_id(expected)


def test_passages_joined_by_shuffles(docs, monkeypatch):
    small = passage_dedup.remove_passages(docs, 20).select("doc_id", "n_words", "kept").collect()
    monkeypatch.setattr(passage_dedup, "BROADCAST_BYTES", 0)
    assert by_id(passage_dedup.remove_passages(docs, 20, remembered=3).select("doc_id", "n_words", "kept").collect()) == by_id(small)


def test_pieces_of_long_texts_hold_every_run_once(monkeypatch):
    monkeypatch.setattr(passage_dedup, "PIECE_WORDS", 100)
    monkeypatch.setattr(passage_dedup, "SLICE_BYTES", 700)
    texts = [words(n, n) for n in (40, 60, 149, 150, 151, 1000)]
    batch = pa.RecordBatch.from_arrays([pa.array([t.encode() for t in texts])], names=["text"])
    found = []
    for rows, packed, edges, firsts, before in passage_dedup.texts_of(batch, 50):
        for row, first, end, skipped in zip(rows, firsts, firsts[1:], before):
            found += [(row, k - first + skipped, packed[edges[k]:edges[k + 50] - 1].decode()) for k in range(first, end - 49)]
    assert sorted(found) == [(row, k, " ".join(text.split()[k:k + 50]))
                             for row, text in enumerate(texts) for k in range(len(text.split()) - 49)]


def test_common_grams_name_buckets_only_as_a_last_resort():
    packed = passage_dedup.packed_words((words(20, 1) + " " + words(40, 2)).encode())
    edges = passage_dedup.word_edges(packed)
    common = passage_dedup.slot_of(passage_dedup.gram_hashes(packed, edges, 8)[:13], 1 << 20)
    plain, avoiding = (passage_dedup.super_kmers(packed, edges, np.array([0, 60]), c, 1 << 20, 50)
                       for c in (np.empty(0, np.int64), common))
    assert not np.isin(passage_dedup.slot_of(avoiding[0], 1 << 20), common).any()
    for _, begins, ends, _ in (plain, avoiding):  # every run is in exactly one string
        assert [k for b, e in zip(begins, ends) for k in range(b, e - 49)] == list(range(11))


def test_checksums_of_all_lengths():
    values = ["", "a", "b", "ab", "é", "x" * 5000, *words(300, 3).split()]
    assert importance.feature_checksums(pa.array(values)).tolist() == [zlib.crc32(v.encode()) for v in values]
    assert importance.feature_checksums(pa.array(["skipped", "ab"])[1:]).tolist() == [zlib.crc32(b"ab")]


def features(text, longest=1):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[k:k + n]) for n in range(1, longest + 1) for k in range(len(found) - n + 1)]


def test_word_runs_stay_within_texts():
    texts = ["One two-three 4", "", "Été A.b", "last"]
    found, owner, count = importance.hashed_features(pa.array([t.encode() for t in texts]), 3, 1000)
    expected = Counter((k, zlib.crc32(f.encode()) % 1000) for k, t in enumerate(texts) for f in features(t, 3)[1])
    assert Counter(zip(owner.tolist(), found.tolist())) == expected
    assert count.tolist() == [4, 0, 3, 1]


def test_importance_equals_its_formula(spark, docs, stored):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    rows = [(r.doc_id, [bucket(f) for f in features(r.text)[1]]) for r in docs.collect()]
    there = Counter(b for _, found in rows for b in found)
    target = Counter(b for doc_id, found in rows if doc_id is not None and doc_id % 4 == 1 for b in found)
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (there.total() + 10_000)
                                          / ((there[b] + 1) * (target.total() + 10_000)))) for b in there}
    scored = []
    for doc_id, found in rows:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        name = f"2024:{'' if doc_id is None else doc_id}"
        draw = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        scored.append([doc_id, len(found), weight,
                       weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296))), None])
    enough = sorted((s for s in scored if s[1] >= 20), key=lambda s: (-s[3], s[0] is None, s[0]))
    for rank, drawn in enumerate(enough[:len(enough) // 10], 1):
        drawn[4] = rank
    assert by_id(importance.resample_documents(spark, stored).collect()) == by_id(scored)


def plain_tree(nodes, fanout):
    """Root, and for each node what stands before and after its ancestors."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for at in runs:
            run = nodes[at:at + fanout]
            for place, leaves in enumerate(below[at:at + fanout]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
        nodes = [manifest.digest("".join(nodes[at:at + fanout])) for at in runs]
        below = [sum(below[at:at + fanout], []) for at in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, block_levels", [(2, 12), (2, 1), (3, 0), (4, 1)])
def test_manifest_equals_a_plain_tree(spark, docs, fanout, block_levels):
    def leaf(row):
        return manifest.digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}"
                                       for f in manifest.LEAF_FIELDS))

    groups = {}
    for row in docs.collect():
        groups.setdefault(row.lang, []).append((-1 if row.doc_id is None else row.doc_id, leaf(row)))
    names = sorted(groups, key=lambda n: (n is not None, n))
    trees = [plain_tree([digest for _, digest in sorted(groups[n])], fanout) for n in names]
    root, tops = plain_tree([subroot for subroot, _ in trees], fanout)
    expected = [(doc_id, digest, subroot, path + top)
                for n, (subroot, paths), top in zip(names, trees, tops)
                for (doc_id, digest), path in zip(sorted(groups[n]), paths)]
    found = manifest.build_manifest(docs, fanout=fanout, block_levels=block_levels).collect()
    assert {(r.root, r.folded_root) for r in found} == {(root, root)}
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, [tuple(s) for s in r.proof])
                  for r in found) == sorted(expected)


def test_manifest_finds_changed_rows(spark, docs, stored):
    found = manifest.check_documents(spark, stored).collect()
    sizes = {r.doc_id: r.n_chars for r in docs.where("text != 'other text'").collect()}
    for row in found:
        changed = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 7 == 0 and sizes[row.doc_id] is not None
        assert row.verified == (not changed)
    assert {r.verified for r in found} == {True, False}


def test_a_wrong_proof_does_not_lead_to_the_root(spark, docs):
    made = manifest.build_manifest(docs)
    spoilt = F.transform("proof", lambda step, at: F.when(at == 0, F.struct(
        F.concat(step["before"], F.lit("0")).alias("before"), step["after"])).otherwise(step))
    found = made.select("root", "folded_root", manifest.fold(F.col("leaf"), F.col("proof")).alias("right"),
                        manifest.fold(F.col("leaf"), spoilt).alias("wrong")).collect()
    assert found and all(r.right == r.folded_root == r.root != r.wrong for r in found)


def test_numbers_follow_the_order(spark):
    rows = spark.range(500).select((F.col("id") * 7 % 10).alias("v"))
    found = tables.number_in_order(rows, [F.col("v").desc()], 500, "n", per_task=60).orderBy("n").collect()
    assert [r.n for r in found] == list(range(500)) and [r.v for r in found] == sorted((r.v for r in found), reverse=True)


def test_empty_tables_give_no_rows(docs):
    nothing = docs.where("false")
    assert passage_dedup.remove_passages(nothing).isEmpty()
    assert importance.resample(nothing, nothing).isEmpty()
    assert manifest.build_manifest(nothing).isEmpty()
    assert importance.resample(docs, nothing).count() == docs.count()
