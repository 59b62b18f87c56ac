"""Placing documents on shards by a hierarchical weighted hash tree.

The shards are the leaves of a tree: regions hold racks, racks hold shards. A
key descends it level by level. At each level every child draws
``-ln(u) / weight``, where u in (0, 1) is a hash of the key and the child's
name, and the smallest draw wins, so a child wins in proportion to its weight.
A draw depends on nothing but the key, the child and its weight. Changing one
weight therefore moves keys only into or out of the subtrees whose weight
changed; everywhere else the same child keeps winning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.llm.tables import groups_for, read_documents


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def balanced_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2,
                  planned: int = 16) -> list[Shard]:
    """Equal shards 0 to `shards` - 1 in a tree that only grows at its edge.

    The first `planned` shards fill racks and regions in order. Each later
    shard opens a region of its own: only that region's weight is new, so
    growing by one shard moves keys into the new shard and nowhere else.
    """
    per_region = per_rack * racks_per_region
    regions = -(-planned // per_region)
    return [Shard(s // per_region, s // per_rack, s) if s < planned
            else Shard(regions + s - planned, planned + s, s) for s in range(shards)]


def _draw(key: Column, level: str, parent: Column, children: dict[int, dict[int, float]]) -> Column:
    """The child of `parent` with the smallest weighted draw."""
    table = F.create_map(*[part for node, below in children.items() for part in (
        F.lit(node), F.array(*[F.struct(F.lit(c).alias("id"), F.lit(float(w)).alias("weight"))
                               for c, w in sorted(below.items()) if w > 0]))])

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), child["id"], key), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return F.array_min(F.transform(F.element_at(table, parent), draw))["id"]


def assign_shards(df: DataFrame, key: Column, tree: list[Shard], into: str = "shard") -> DataFrame:
    """`df` with the shard of each row's key in column `into`.

    Equal keys share a shard, whatever else the rows hold; null keys are one
    key. Shards of weight 0 receive nothing. An existing column named `into`
    is replaced.
    """
    regions: dict[int, dict[int, float]] = {0: {}}
    racks: dict[int, dict[int, float]] = {}
    leaves: dict[int, dict[int, float]] = {}
    for s in tree:
        if s.weight > 0:
            regions[0][s.region] = regions[0].get(s.region, 0.0) + s.weight
            below = racks.setdefault(s.region, {})
            below[s.rack] = below.get(s.rack, 0.0) + s.weight
            leaves.setdefault(s.rack, {})[s.shard] = s.weight
    if not leaves:
        raise ValueError("no shard has a positive weight")
    region = _draw(key, "region", F.lit(0), regions)
    rack = _draw(key, "rack", region, racks)
    return df.withColumn(into, _draw(key, "shard", rack, leaves))


def number_within(df: DataFrame, group: str, order: list[str], rows: int,
                  per_task: int = 100_000, into: str = "slot") -> DataFrame:
    """Gapless numbers from 0 within each `group`, however large a group is.

    Rows are dealt by a hash of the `order` columns into buckets of about
    `per_task` rows, numbered within their bucket, and shifted by the sizes of
    the group's earlier buckets. Rows equal in all `order` columns take
    neighbouring numbers.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(order[0]), F.lit(groups_for(rows, per_task))))
    sizes = bucketed.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(F.col(group).alias("_group"), F.col("_bucket").alias("_b"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (bucketed.withColumn("_place", F.row_number().over(inside))
            .join(shifts, (F.col(group) == F.col("_group")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(into, F.col("_shift") + F.col("_place") - 1)
            .drop("_bucket", "_b", "_group", "_shift", "_place"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard, its place there, and its shard after growing by one.

    A document's shard follows from its `doc_id` and the number of shards
    alone. `size` is the text's UTF-8 length plus 1 (a null text has length 0).
    Repeated rows are all placed, on the same shard; null ids share one.
    """
    docs = read_documents(spark, tables_dir)
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(slim, F.col("doc_id"), balanced_tree(shards))
    grown = assign_shards(placed, F.col("doc_id"), balanced_tree(shards + 1), into="grown_shard")
    numbered = number_within(grown, "shard", ["doc_id", "text_crc32", "size"], docs.count())
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
