"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oceangrid.llm.tables import materialise


def _hang_lower(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    With `larger_only` those above the node itself are linked anew (every star
    grows); without it those below, and the node itself (stars merge). Nothing
    is gathered per node: the minimum combines in every task, and the join is
    one that adaptive execution can split at a node with very many links.
    """
    ends = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                   F.struct(F.col("b").alias("u"), F.col("a").alias("v")))
    if larger_only:
        pairs = links.select(F.inline(ends))
    else:
        pairs = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    lowest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    moved = pairs.join(lowest, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select(F.col("u").alias("a"), F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root` (the component's smallest node) of every node in `links` (a, b).

    Two alternating steps turn the links into stars around the smallest node of
    each component, in about as many rounds as the logarithm of the longest
    path. Each round is written to the shared checkpoint folder. Nodes without
    a link to another node do not appear.
    """
    links = materialise(links.where("a != b").distinct())
    state = None
    while True:
        links = materialise(_hang_lower(_hang_lower(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
