"""Every corpus operator on small rows, odd ones included, against plain Python."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from oceangrid.llm import (exact_dedup, language_id, mixing, packing, quality, sharding, simhash, suffix_dedup,
                           tables, topk, toxicity)
from oceangrid.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, digest int"


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with these texts, and columns whose names operators use themselves."""
    return spark.createDataFrame([(k, text, "en", sources[k % len(sources)], None, "x", 7)
                                  for k, text in enumerate(texts)], SCHEMA)


def words(count, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(count))


ODD = [None, "", " \n ", "one", "two words", "\u00c9t\u00e9 \u00dcber", words(300, 1), words(300, 1), words(5000, 2), "\x00 12 !!"]


@pytest.fixture(scope="module")
def odd(spark):
    docs = documents(spark, ODD)
    return docs.unionByName(docs.where("doc_id = 6")).unionByName(
        docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long"))).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, ["x"]).where("false")


def test_suffix_array_equals_sorting():
    draw = random.Random(3)
    for _ in range(400):
        text = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(40))]
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda k: text[k:])


def test_only_text_that_may_recur_is_sorted(monkeypatch):
    """Of a common passage in different surroundings, the surroundings stay out of the suffix array."""
    sizes = []
    monkeypatch.setattr(suffix_dedup, "suffix_array", lambda text: sizes.append(len(text)) or suffix_array(text))
    shared = words(60, 4).encode()[:250]
    bodies = [words(60, 50 + k).encode()[:180] + edge + shared + edge for k, edge in enumerate((b"A", b"B", b"C"))]
    found = suffix_dedup.repeated_strings([*bodies, b"ab" * 110, words(60, 9).encode()[:200]], 200)
    assert [f.tolist() for f in found] == [[*range(181, 232)]] * 3 + [[*range(21)], []]
    assert sizes == [3 * 251 + 221]
    assert [f.tolist() for f in suffix_dedup.repeated_strings([shared, bodies[0][:200]], 200)] == [[], []]
    assert len(sizes) == 1


def test_repeated_passages_are_cut_everywhere(spark, odd):
    shared, loop = words(60, 4), "ab" * 150
    texts = [f"{words(40, 5)} {shared} {words(40, 6)}", f"{words(30, 7)} {shared}", loop, words(90, 8), *ODD]
    rows = [(t or "").encode() for t in texts]
    places = {}
    for d, text in enumerate(rows):
        for k in range(len(text) - 199):
            places.setdefault(text[k:k + 200], []).append((d, k))
    gone = [set() for _ in rows]
    for found in places.values():
        if len(found) > 1:
            for d, k in found:
                gone[d].update(range(k, k + 200))
    expected = {d: bytes(b for k, b in enumerate(text) if k not in gone[d]) for d, text in enumerate(rows)}
    docs = documents(spark, texts)
    # by suffix arrays, by hashes of all strings, and with more anchors than the bitmap holds
    for limits in ({}, {"most_bytes": 1}, {"map_bits": 6}):
        kept = suffix_dedup.remove_repeats(docs, **limits).collect()
        assert {r["doc_id"]: bytes(r["kept"]) for r in kept} == expected


def test_repeated_rows_lose_all_and_long_runs_are_cut(spark):
    """One letter over and over, longer than a block, and a phrase in ever new surroundings."""
    phrase = words(50, 31)
    texts = ["a" * 1_200_000, "b" * 199, *(f"{words(40, 40 + k)} {edge}{phrase}{edge} {words(40, 80 + k)}" for k, edge in enumerate("ABCDEFGH"))]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 2"))
    for most in (1 << 10, 1 << 19):
        kept = [(r["doc_id"], bytes(r["kept"])) for r in suffix_dedup.remove_repeats(docs, most_bytes=most).collect()]
        assert sorted(kept)[:4] == [(0, b""), (1, b"b" * 199), (2, b""), (2, b"")]
        for doc_id, rest in sorted(kept)[4:]:
            assert rest.decode() == texts[doc_id].replace(phrase, "")


def test_exact_copies_leave_the_largest_id(odd, empty):
    found = {(r["doc_id"], r["kept"], r["keep_id"], r["group_size"]) for r in exact_dedup.deduplicate(odd).collect()}
    assert {(0, False, 1, 2), (1, True, 1, 2), (6, False, 7, 3), (7, True, 7, 3), (None, False, 3, 2)} <= found
    assert exact_dedup.deduplicate(empty).count() == 0


def test_index_takes_only_new_texts_and_merges_known_ones(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string").select(
            "doc_id", exact_dedup.text_digest(F.col("text")).alias("digest"))

    def state():
        return {(r["keep_id"], r["group_size"]) for r in exact_dedup.index_state(spark, "test_digests").collect()}

    exact_dedup.open_index(spark, "test_digests", 4, str(tmp_path))
    try:
        exact_dedup.add_batch(batch((1, "a"), (2, "a"), (3, "b"), (None, "c")), "test_digests", "monday")
        assert state() == {(2, 2), (3, 1), (None, 1)}
        for _ in range(2):  # adding a batch again changes nothing
            exact_dedup.add_batch(batch((9, "a"), (0, "b"), (5, "d"), (5, "d")), "test_digests", "tuesday")
            assert state() == {(9, 3), (3, 2), (None, 1), (5, 2)}
        assert spark.table("test_digests").count() == 4
    finally:
        spark.sql("DROP TABLE test_digests")
        spark.sql("DROP TABLE test_digests_repeats")


def test_number_of_batches_does_not_change_exact_copies(spark, odd):
    def found(batches):
        return sorted(map(str, exact_dedup.deduplicate(odd, batches).collect()))

    assert found(1) == found(2) == found(5)
    assert not [d for d in spark.catalog.listDatabases() if d.name.startswith("text_index")]


def test_one_more_shard_only_receives(spark):
    keys = spark.range(5000).withColumnRenamed("id", "doc_id")
    before = sharding.assign_shards(keys, F.col("doc_id"), sharding.balanced_tree(16))
    both = sharding.assign_shards(before, F.col("doc_id"), sharding.balanced_tree(17), "grown").collect()
    assert {r["grown"] for r in both if r["grown"] != r["shard"]} == {16}
    counts = np.bincount([r["shard"] for r in both])
    assert len(counts) == 16 and counts.min() > 220 and counts.max() < 410


def test_weight_change_stays_in_its_region(spark):
    keys = spark.range(5000).withColumnRenamed("id", "doc_id")
    tree = sharding.balanced_tree(16)
    heavier = [sharding.Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 5 else 1.0) for s in tree]
    rows = sharding.assign_shards(sharding.assign_shards(keys, F.col("doc_id"), tree), F.col("doc_id"), heavier, "new")
    moved = [(r["shard"], r["new"]) for r in rows.collect() if r["shard"] != r["new"]]
    assert moved and all(new // 4 == 1 for _, new in moved)


def test_slots_have_no_gaps(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"))
    for _, slots in sharding.number_within(rows, "g", ["k"], 1000, per_task=50).toPandas().groupby("g")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_mix_meets_targets(spark, odd, empty):
    docs = documents(spark, [words(5 + k % 60, k) for k in range(600)], ("a", "b", "c", None))
    mixed = mixing.mix_sources(docs).toPandas()
    for _, source in mixed.groupby("source", dropna=False):
        assert (source["size"] * source["copies"]).sum() == pytest.approx(source["target"].iloc[0], rel=0.01)
    assert mixed["target"].groupby(mixed["source"].fillna("~")).first().sum() == pytest.approx(1.5 * mixed["size"].sum())
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert mixed.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert mixing.mix_sources(odd).count() == odd.count() and mixing.mix_sources(empty).count() == 0


def test_fingerprint_is_a_majority_vote():
    text = "The  quick brown\tfox jumps"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("the quick brown", "quick brown fox", "brown fox jumps")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("") == 0 and simhash.fingerprint("A b") == xxhash.xxh64_intdigest("a b", 42)


@pytest.mark.parametrize("largest", [2, 4096])
def test_all_close_fingerprints_connect(spark, largest):
    draw = random.Random(9)
    values = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(200):
        values.append(draw.choice(values) ^ sum(1 << b for b in draw.sample(range(64), draw.choice([1, 2, 3, 4]))))
    values = list(dict.fromkeys(values))
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {v: new if g == old else g for v, g in group.items()}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3, largest)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    found = {v: roots.get(s, s) for v, s in zip(values, signed)}
    assert len(set(found.values())) == len(set(group.values())) == len({(found[v], group[v]) for v in values})


def test_near_duplicates_of_odd_rows(odd, empty):
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(odd).collect()}
    assert (found[2], found[7], found[None]) == (0, 6, 3)
    assert simhash.near_duplicates(empty).count() == 0


def test_top_k_is_exact(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-9, 9, (300, 6))
    vectors[7] = 0
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, vector array<long>")
    found = topk.top_k(table.where("vec_id < 20"), table, 300, k=4, per_block=70).collect()
    scores = vectors @ vectors.T
    expected = {(q, rank + 1, v, int(scores[q, v])) for q in range(20) for rank, v in enumerate(
        [v for v in sorted(range(300), key=lambda v: (-scores[q, v], v)) if v != q][:4])}
    assert {tuple(r) for r in found} == expected


def test_top_k_streams_queries_in_small_batches(spark):
    draw = np.random.default_rng(4)
    rows = [(k, draw.integers(-9, 9, 1 + k % 5).tolist()) for k in range(200)]
    table = spark.createDataFrame([*rows, rows[3]], "vec_id long, vector array<long>")  # uneven widths, a repeat
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        found = topk.top_k(table.where("vec_id % 50 = 0"), table, 200, k=3, per_block=40).collect()
    finally:
        spark.conf.set(setting, before)

    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    for q in (0, 50, 100, 150):
        ranked = sorted((-score(rows[q][1], v), n) for n, v in [*rows, rows[3]] if n != q)[:3]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"])
                if r["query_id"] == q] == ranked
    assert topk.top_k(table.limit(0), table.limit(0), 0).count() == 0


def test_packing_is_whole_and_tight(odd, empty):
    pieces = packing.pack_table(odd).toPandas()
    assert pieces["length"].groupby(pieces["sequence_id"]).sum().max() <= 2048
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
    assert pieces["sequence_id"].nunique() == -(-pieces["length"].sum() // 2048)
    assert pieces[pieces["doc_id"] == 0][["length", "ids_crc32"]].values.tolist() == [[1, 0x2144DF1C]]
    assert packing.pack_table(empty).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(2).integers(1, 400, 500)
    place = packing.best_fit(lengths, packing.Capacity(1000, 4, 300_000, (1, 1, 1), rule))
    for k in set(place.tolist()):
        inside = lengths[place == k]
        assert inside.sum() <= 1000 and len(inside) <= 4 and (inside ** 2).sum() <= 300_000


def test_language_mixtures(spark, empty):
    french, german = "le chat dort sur la chaise ", "der hund schl\u00e4ft unter dem tisch "
    docs = spark.createDataFrame(
        [(0, french * 9, "fr"), (1, german * 9, "de"), (2, french, None), (3, german, None),
         (4, french * 40 + german * 20, None), (5, None, "fr"), (6, "12 !", None), (7, "a", None)],
        "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs)
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs, model).collect()}
    assert [found[k]["lang_pred"] for k in range(7)] == ["fr", "de", "fr", "de", "fr", "und", "und"]
    assert found[4]["languages"] == ["fr", "de"] and 0.5 < found[4]["score"] < 0.8
    assert found[7]["lang_pred"] in ("fr", "de")
    assert language_id.keep_identified(docs, model).count() == 6
    nothing = language_id.learn_languages(empty)
    assert language_id.identify_languages(docs, nothing).where("lang_pred != 'und'").isEmpty()


@pytest.mark.parametrize("score, label", [
    (toxicity.document_toxicity, "toxic"), (quality.document_quality, "quality")])
def test_classifiers_on_held_out_rows(spark, mid_dir, odd_dir, score, label):
    found = score(spark, mid_dir).where("held_out").join(
        spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").toPandas()
    ranks, positive = found["score"].rank(), found[label] == 1
    area = (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    assert area > 0.85
    odd = score(spark, odd_dir)
    assert odd.count() == 1000 and odd.where("score is null or score < 0 or score > 1").isEmpty()


def test_classifier_without_labels(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(empty, labels, "toxic", F.lit(True), 10)
    assert toxicity.score_toxicity(documents(spark, ODD), toxicity.learn_toxicity(sample)).count() == len(ODD)


def test_take_copies_keeps_columns_and_counts(odd):
    decisions = odd.select("doc_id", tables.text_hash(F.col("text")).alias("text_hash"),
                           (F.coalesce("doc_id", F.lit(1)) % 3).alias("copies"))
    taken = tables.take_copies(odd, decisions)
    assert taken.columns == odd.columns
    counts = {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert counts == {None: 1, 1: 1, 2: 2, 4: 1, 5: 2, 7: 1, 8: 2}
