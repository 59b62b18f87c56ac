"""Source targets, token ids and the pipeline's stages on built rows. All texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from oceangrid.llm import exact_dedup, features, language_id, mixing, packing, tokens


def plain_targets(sizes):
    """Share out by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda n: (n is None, n))
    weight = dict(zip(names, [5.0, 2.0, 1.0] * len(names)))
    budget, full = 1.5 * sum(sizes.values()), set()
    while True:
        rest = budget - sum(2 * sizes[n] for n in full)
        below = [n for n in names if n not in full]
        level = rest / sum(weight[n] for n in below) if below else 0
        over = {n for n in below if level * weight[n] >= 2 * sizes[n]}
        if not over:
            return {n: 2 * sizes[n] if n in full else level * weight[n] for n in names}
        full |= over


def test_targets_equal_plain_sharing(spark):
    draw = random.Random(1)
    cases = [{"a": 50, "b": 20}, {"a": 1000, "b": 10, "c": 10, "d": 1000}, {"a": 5, "b": 2, "c": 1, None: 5}]
    cases += [{n: draw.choice([0, 10, 20, 50, 100, 999]) for n in draw.sample("abcdefgh", draw.randint(1, 8))}
              for _ in range(12)]
    for sizes in cases:
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long").coalesce(1)
        found = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert found == pytest.approx(plain_targets(sizes)), sizes


ODD_TEXTS = ["", "Plain words, with. marks!", "<|ENDOFTEXT|>", "a<|endoftext|>b", "A <|StartOfText|> and <|startoftext|>",
             "don't WE'LL it's", "Été été ΣΑΣ ΟΔΟΣ İstanbul", "12 3,456 x9y", "\x00    x ​ y",
             "漢字 かな 한국어 😀👍🏽", "http://a.b/c?d=1&e=2", "ﬁ Ǆ ß ẞ"]


def test_ids_equal_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    ids, starts = tokens.encode(pa.array([*ODD_TEXTS, None]), definition)
    for text, begin, end in zip([*ODD_TEXTS, ""], starts, starts[1:]):
        assert ids[begin:end].tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    texts = [*ODD_TEXTS, " ".join(map(str, range(3000)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in packing.pack_table(docs).collect():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids + [0]
        piece = np.array(ids[row.start:row.start + row.length], "<u4")
        assert row.start == 2048 * row.piece and row.length == min(2048, len(ids) - row.start)
        assert row.ids_crc32 == zlib.crc32(piece.tobytes())


def test_long_texts_lose_nothing_between_blocks(monkeypatch):
    text = "".join(random.Random(2).choices("abc  é", k=4000))
    grams = lambda size, **options: np.bincount(np.concatenate(
        [language_id.letter_grams(data, starts)[0] for _, starts, data, _ in
         features.text_blocks(pa.array([text]), size, **options)]))
    assert (grams(97, overlap=3) == grams(1 << 20)).all()
    words = [len(re.findall(r"\S+", data.tobytes().decode())) for _, _, data, _ in features.text_blocks(pa.array([text]), 97)]
    assert sum(words) == len(text.split())


def test_every_copy_names_the_same_document(spark):
    draw = random.Random(5)
    rows = [(k, draw.choice(["a", "b ", "b", None, "", "c" * 99])) for k in range(200)]
    found = exact_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for row in found:
        same = [k for k, text in rows if (text or "") == (rows[row.doc_id][1] or "")]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), row.doc_id == max(same))


def test_pipeline_on_rows_with_clashing_columns(spark, tmp_path):
    french, german = "le chat dort sur la chaise rouge ", "der hund schläft unter dem alten tisch "
    texts = [f"{(french if k % 2 else german) * 3}{' '.join(random.Random(k).choices(french.split(), k=20))}"
             for k in range(60)]
    texts += [texts[1]] * 5 + [None, "", "12 34 !"] + [texts[2] + "x"]
    rows = [(k, text, "fr" if k % 2 else "de", "ab"[k % 2], 1, k, k, k, k, k) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "_id long, _lettered long, copies long, row long, id long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and 0 < kept.count()
    identified = corpus_pipeline.identify(spark, docs, str(tmp_path))
    assert {r.doc_id for r in docs.join(identified, "doc_id", "left_anti").collect()} == {65, 66, 67}
    unique = corpus_pipeline.drop_copies(spark, identified, str(tmp_path))
    assert {r.doc_id for r in unique.where(F.col("text") == texts[1]).collect()} == {64}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("doc_id in (1, 65, 66, 67)").isEmpty() and not packed.isEmpty()
    assert max(r[0] for r in packed.groupBy("sequence_id").agg(F.sum("length")).select("sum(length)").collect()) <= 2048
