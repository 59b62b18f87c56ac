"""Drawing the documents that look most like a target text collection.

Texts are compared by hashed word features. A feature's gain is how much more
frequent its bucket is in the target than in the documents, as a logarithm; a
document's weight is the mean gain of its features. Adding Gumbel noise to the
weights and taking the largest sums draws documents without replacement, with
chances in proportion to their importance.

A feature's bucket comes from its CRC-32. Distinct features are grouped by
length into matrices with one feature per row, and all checksums of a matrix
advance together, one column of bytes at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.tables import materialise, number_in_order, read_documents
from oceangrid.llm.tokens import slices
from oceangrid.sources.tables import table_path

BUCKETS = 10_000
LEAST_WORDS = 20
SHARE = 10  # percent of the documents that have enough words
SEED = 2024
SLICE_BYTES = 4 << 20
MATRIX_BYTES = 1 << 12  # a longer feature is checked by itself

#: ASCII letters lower-cased, digits and bytes of other characters kept; all else separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def _crc_steps() -> np.ndarray:
    """What each byte value does to a CRC-32: eight halvings by the reversed polynomial."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC_STEPS = _crc_steps()


def feature_checksums(features: pa.Array) -> np.ndarray:
    """CRC-32 of every value of a string array without nulls."""
    _, offsets, content = features.buffers()
    width = np.int64 if pa.types.is_large_string(features.type) else np.int32
    bounds = np.frombuffer(offsets, width)[features.offset:features.offset + len(features) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.empty(0, np.uint8)
    lengths = np.diff(bounds)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    sums = np.empty(len(lengths), dtype=np.uint32)
    for size, members in zip(sizes.tolist(), np.split(order, firsts[1:])):
        if size > MATRIX_BYTES:
            sums[members] = [zlib.crc32(data[bounds[m]:bounds[m + 1]]) for m in members]
            continue
        matrix = data[bounds[members, None] + np.arange(size)]
        crc = np.full(len(members), 0xFFFFFFFF, dtype=np.uint32)
        for column in matrix.T:
            crc = CRC_STEPS[(crc ^ column) & 255] ^ crc >> 8
        sums[members] = ~crc
    return sums


def hashed_features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature, and the number of words of every text.

    Features are all runs of 1 to `longest` words of a text, joined by one space.
    """
    plain = pa.array([t.as_buffer().to_pybytes().translate(WORD_BYTES) for t in texts], pa.binary()).cast(pa.string())
    split = pc.ascii_split_whitespace(plain)
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(words, "")
    words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
    found, owners, runs = [], [], words  # buckets, texts, and the runs of the length at hand
    for length in range(1, longest + 1):
        if length > 1:
            runs = pc.binary_join_element_wise(runs[:-1], words[length - 1:], " ")
        inside = owner[:len(runs)] == owner[length - 1:]
        coded = runs.dictionary_encode()
        found.append((feature_checksums(coded.dictionary) % buckets)[coded.indices.to_numpy()[inside]])
        owners.append(owner[:len(runs)][inside])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _texts(texts: DataFrame, *columns: Column) -> DataFrame:
    return texts.select(*columns, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all `texts` fall in each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                total += np.bincount(hashed_features(part["text"], longest, buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])],
                                         names=["bucket", "n"])

    found = _texts(texts).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm by which each bucket is likelier in the target, rounded down."""
    documents, target, size = documents.astype(np.float64), target.astype(np.float64), len(documents)
    ratio = (target + 1) * (documents.sum() + size) / ((documents + 1) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that follows from the key and the seed alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS,
             longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Importance of every row of `docs` (doc_id, text) for `target` (text), and the rows drawn.

    Returns `doc_id`, `n_features`, `weight`, `score` and `rank`. Of the rows
    with at least `least_words` words, `share` percent are drawn: those with
    the highest scores, ties to the smaller id. They are ranked from 1; the
    rest have no rank. Null texts have no words and weight 0. A null id counts
    as empty text in the draw, and comes last in ties. Repeated rows are drawn
    one by one.
    """
    gains = docs.sparkSession.sparkContext.broadcast(  # one number per bucket
        bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, owner, words = hashed_features(part["text"], longest, buckets)
                count = np.bincount(owner, minlength=len(part))
                total = np.zeros(len(part), dtype=np.int64)
                np.add.at(total, owner, gains.value[found])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(words), pa.array(count), pa.array(total // np.maximum(count, 1))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    weighed = _texts(docs, F.col("doc_id").cast("long")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = materialise(weighed.withColumn("score", F.col("weight") + gumbel_noise(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed)))
    enough = scored.where(F.col("n_words") >= least_words)
    eligible = enough.count()
    ranked = rank_highest(enough, eligible, eligible * share // 100)
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def rank_highest(scored: DataFrame, rows: int, drawn: int) -> DataFrame:
    """`scored` with `rank` from 1 for the `drawn` rows that come first by score, ties to the smaller id."""
    placed = number_in_order(scored, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], rows, "_place")
    return placed.withColumn("rank", F.when(F.col("_place") < drawn, F.col("_place") + 1)).drop("_place")


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents that looks most like the benchmark texts, drawn by importance."""
    return resample(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
