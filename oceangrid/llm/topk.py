"""Exact top-k search by inner product with the threshold algorithm.

The vectors are dealt into blocks. In a block every dimension has a list of
its vectors sorted by their component there. A query reads all lists from the
end that its own component favours, scores each vector as it first meets it,
and stops once the best score that an unseen vector could still reach (the
query against the components at the reading positions) is below its k-th best.
The best of all blocks are then ranked.

Every vector goes to one block, whose lists are built once. The queries, which
should be the far smaller side, go to all blocks and stream past the lists, so
a task holds one block and a few queries, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.llm.tables import groups_for, materialise
from oceangrid.sources.tables import table_path

VECTORS_PER_BLOCK = 8_192


def quantised(vector: Column, scale: float = 256.0) -> Column:
    """The vector with every component x as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector and all of its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Lists of at most `width` numbers as rows, shorter ones filled with 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


class SortedLists:
    """One block of vectors with its sorted list per dimension."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.rising = np.argsort(rows, axis=0, kind="stable").T

    def best(self, query: np.ndarray, own: int, k: int, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `k` best rows other than `own`; ties to the smaller id."""
        dimensions = np.flatnonzero(query)
        up = query[dimensions] > 0
        seen = self.ids == own
        unseen = len(seen) - int(seen.sum())
        met = np.zeros(len(seen), dtype=bool)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        depth, count = 0, len(seen)
        while unseen:
            until = min(count, depth + step)
            met[:] = not len(dimensions)  # to a query of zeros all are equal
            met[self.rising[dimensions[up], count - until:count - depth]] = True
            met[self.rising[dimensions[~up], depth:until]] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            unseen -= len(new)
            ids, scores = np.concatenate([ids, self.ids[new]]), np.concatenate([scores, self.rows[new] @ query])
            if len(ids) > k:
                good = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                good = good[np.lexsort((ids[good], -scores[good]))[:k]]
                ids, scores = ids[good], scores[good]
            edge = np.where(up, self.rising[dimensions, count - until], self.rising[dimensions, until - 1])
            if len(ids) == k and self.rows[edge, dimensions] @ query[dimensions] < scores.min():
                break
            depth, step = until, 2 * step
        order = np.lexsort((ids, -scores))
        return ids[order], scores[order]


def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The stretches of a batch that hold one block's vectors, or queries to one block."""
    block, asks = batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
    changes = np.flatnonzero((np.diff(block) != 0) | (asks[1:] != asks[:-1])) + 1
    edges = [0, *changes.tolist(), len(block)] if len(block) else []
    for start, end in zip(edges, edges[1:]):
        yield int(block[start]), bool(asks[start]), batch.slice(start, end - start)


def top_k(queries: DataFrame, vectors: DataFrame, rows: int, k: int = 5,
          per_block: int = VECTORS_PER_BLOCK) -> DataFrame:
    """The `k` best `vectors` for each of `queries` (both vec_id, vector of whole numbers).

    `rows` is about the number of vectors; it sets how many blocks there are.
    Returns `query_id`, `rank`, `vec_id` and `score`. Rows with the query's own
    id are no candidates; repeated rows of others count one by one. Shorter
    vectors count as filled with 0. Scores are exact up to 2^53.
    """
    blocks = groups_for(rows, per_block)
    stored = vectors.select("vec_id", "vector", F.lit(False).alias("asks"),
                            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int").alias("block"))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("asks"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    both = stored.unionByName(asked)
    width = vectors.select("vector").unionByName(queries.select("vector")).agg(F.max(F.size("vector"))).first()[0] or 0

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, lists = None, [], None
        for batch in batches:
            for block, asks, part in runs(batch):
                if block != current:
                    current, parts, lists = block, [], None
                if not asks:
                    parts.append((part["vec_id"].to_numpy(), matrix(part["vector"], width)))
                elif parts:
                    lists = lists or SortedLists(*map(np.concatenate, zip(*parts)))
                    found = [(np.empty(0, np.int64),) * 3]
                    for own, query in zip(part["vec_id"].to_pylist(), matrix(part["vector"], width)):
                        ids, scores = lists.best(query, own, k)
                        found.append((np.full(len(ids), own), ids, scores.astype(np.int64)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*found)],
                                                     names=["query_id", "vec_id", "score"])

    # a block's vectors come before the queries to it
    partial = both.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others.

    Vectors that are null or hold a null or non-finite component, and rows
    without an id, take no part. Of repeated query ids the largest vector asks.
    """
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    vectors = materialise(table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
                          .select("vec_id", quantised(F.col("embedding")).alias("vector")))
    queries = vectors.where("vec_id % 50 = 0").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return top_k(queries, vectors, vectors.count())
