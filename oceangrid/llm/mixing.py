"""Mixing sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. A document's expected number of
copies is its source's target over its source's size: the whole part is taken
for certain, and the fraction is the probability of one copy more. The cube
method turns these fractions into yes or no so that both totals, documents and
words, stay what the probabilities promise: it takes three undecided documents
at a time, moves their probabilities along the one direction that changes
neither total, and stops where the first of them reaches 0 or 1.

The walk runs in blocks of each source in parallel. A block ends with at most
two undecided documents; those of all blocks meet in further, far smaller
walks, and only the last one or two of a source are decided by a plain draw.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.llm.tables import groups_for, materialise, read_documents, text_hash
from oceangrid.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`source`, `source_size` and `target` of every source.

    `sizes` has one row per source. Sources in code-point order, null last,
    take the `weights` in turn and divide `share` times the total size. No
    target passes `most` times its source's size: the excess goes to the other
    sources by weight, until none is above. That is the level at which
    ``sum(min(most * size, level * weight))`` uses up the budget. Sources in
    order of ``size / weight`` are full as long as the level they would allow
    is above their own.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                  F.lit(len(weights)))
    weighed = sizes.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    cap, weight = F.col("source_size") * most, F.col("_weight")
    order = Window.orderBy(cap / weight, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * most)
             / F.sum(weight).over(onward))
    levelled = weighed.withColumn("_level", level).withColumn("_full", F.col("_level") * weight >= cap).withColumn(
        "_turn", F.row_number().over(order))
    # the first source in order that is not full has the level of all that are not
    final = F.min(F.when(~F.col("_full"), F.struct("_turn", "_level"))).over(everything)
    return levelled.select("source", "source_size", F.when(F.col("_full"), cap).otherwise(
        final["_level"] * weight).alias("target"))


def walk(chance: np.ndarray, size: np.ndarray, draws: np.random.Generator, land: bool) -> np.ndarray:
    """Move the chances to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay between 0 and 1. With `land` those are settled too: one
    is traded for the other, the last is drawn, and `exchange` then makes up
    for the words that this cost.
    """
    goal = float(chance @ size)
    open_units = np.flatnonzero((chance > 0) & (chance < 1))
    chance, sizes = chance.tolist(), size.tolist()
    waiting = open_units[::-1].tolist()
    coins = iter(draws.random(2 * len(waiting) + 4).tolist())
    pool: list[int] = []
    while True:
        while len(pool) < 3 and waiting:
            pool.append(waiting.pop())
        if len(pool) == 3:
            a, b, c = (sizes[k] for k in pool)
            move = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        elif land and len(pool) == 2:
            move = (1, -1)
        else:
            break
        up = min((1 - chance[k]) / m if m > 0 else -chance[k] / m for k, m in zip(pool, move) if m)
        down = min(chance[k] / m if m > 0 else (chance[k] - 1) / m for k, m in zip(pool, move) if m)
        step = up if next(coins) * (up + down) < down else -down
        for k, m in zip(pool, move):
            moved = chance[k] + step * m
            chance[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        pool = [k for k in pool if 0.0 < chance[k] < 1.0]
    if land and pool:
        chance[pool[0]] = float(next(coins) < chance[pool[0]])
    settled = np.array(chance, dtype=np.float64)
    return exchange(settled, size, open_units, goal) if land else settled


def exchange(chosen: np.ndarray, size: np.ndarray, units: np.ndarray, goal: float) -> np.ndarray:
    """Swap one chosen unit for one left out where that brings the size total nearest to `goal`."""
    over = float(chosen @ size) - goal
    inside, outside = units[chosen[units] == 1], units[chosen[units] == 0]
    if len(inside) and len(outside):
        outside = outside[np.argsort(size[outside], kind="stable")]
        near = np.searchsorted(size[outside], size[inside] - over)
        pairs = [(abs(over - size[i] + size[outside[k]]), i, outside[k])
                 for i, at in zip(inside, near) for k in (at - 1, at) if 0 <= k < len(outside)]
        error, i, o = min(pairs)
        if error < abs(over):
            chosen[i], chosen[o] = 0.0, 1.0
    return chosen


def _walk_blocks(units: DataFrame, blocks: int, seed: int) -> DataFrame:
    """One walk in each of `blocks` blocks of every source; a single block is settled whole."""

    def walked(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        name = key[0].as_py()
        draws = np.random.default_rng([seed, name is None, zlib.crc32((name or "").encode()), key[1].as_py()])
        chance = walk(table["chance"].to_numpy(), table["size"].to_numpy(), draws, blocks == 1)
        return table.set_column(table.column_names.index("chance"), "chance", pa.array(chance))

    block = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(blocks)), F.lit(blocks))
    return (units.withColumn("block", block).groupBy("source", "block")
            .applyInArrow(walked, "doc_id long, text_hash long, size long, source string, chance double, block long")
            .drop("block"))


def balanced_sample(units: DataFrame, rows: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Settle the `chance` of every unit (doc_id, text_hash, size, source, chance) at 0 or 1.

    For each source the number of units taken and the sum of their sizes stay
    within one or two units of what the chances add up to. `rows` is the
    number of units; equal input and seed give equal results.
    """
    settled = []
    blocks = groups_for(rows, block_rows)
    while True:
        units = materialise(_walk_blocks(units, blocks, seed))
        if blocks == 1:
            break
        settled.append(units.where("chance in (0.0, 1.0)"))
        units = units.where("chance not in (0.0, 1.0)")
        blocks = groups_for(2 * blocks, block_rows)
    for part in settled:
        units = units.unionByName(part)
    return units


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: `doc_id`, `text_hash`, `size`, `source`,
    `source_size`, `target`, `copies`.

    Sizes are words. A source without words has target 0 and none of its
    documents is taken. Null sources form one source; null ids and repeated
    rows are separate documents. No table, no rows.
    """
    sized = materialise(docs.select(F.col("doc_id").cast("long"), text_hash(F.col("text")).alias("text_hash"),
                                    word_count(F.col("text")).alias("size"), F.col("source").cast("string")))
    targets = broadcast_if_small(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
                                 .withColumnRenamed("source", "_source"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = F.col("source").eqNullSafe(F.col("_source"))
    chances = sized.join(targets, same).select(
        "doc_id", "text_hash", "size", "source", (ratio - F.floor(ratio)).alias("chance"))
    taken = balanced_sample(chances, sized.count(), seed)
    return taken.join(targets, same).select(
        "doc_id", "text_hash", "size", "source", "source_size", "target",
        (F.floor(ratio) + F.col("chance")).cast("long").alias("copies"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted, beside its source's target."""
    return mix_sources(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")
