"""A Merkle manifest: one hash for a whole table, and a proof for each of its rows.

Every row is hashed. The hashes of a group, in order, are the leaves of a tree:
each run of `FANOUT` neighbours has a parent, the hash of their digests, until
one node is left. The groups' last nodes are the leaves of a tree of the same
kind, whose root stands for the table. A row's proof holds the other members of
its run on every level. Whoever knows the root can check the row with them.

The leaves of a group are cut into aligned blocks, and each block builds its
subtree by itself. The blocks then climb together in butterfly rounds. In each
round `FANOUT` blocks, whose numbers differ in one digit only, exchange the
roots of their subtrees. Every one of them hashes the common parent and keeps
the others' roots, so all blocks gain the upper part of their proofs on the way
up, nothing has to come down again, and no exchange involves more than
`FANOUT` rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.llm.tables import materialise, number_in_order, read_documents
from oceangrid.operators.joins import broadcast_if_small

FANOUT = 2
BLOCK_LEVELS = 12  # a block has FANOUT ** BLOCK_LEVELS leaves
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<before: string, after: string>"  # digests of the run's members on both sides


def digest(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """Hash of the fields as text, each behind its length in bytes; a null is a dash."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"),
                                                 f.cast("string")), F.lit("-")) for f in fields]), 256)


def levels_above(leaves: Column, fanout: int) -> Column:
    """How many levels a tree has above its leaves."""
    powers = F.array(*[F.lit(fanout ** k) for k in range(63) if fanout ** k < 1 << 62])
    return F.size(F.filter(powers, lambda p: p < leaves))


def climb(nodes: list[str], levels: int, fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a subtree of `levels` levels, and for every leaf the digests before and after it on each level."""
    steps: list[list[tuple[str, str]]] = [[] for _ in nodes]
    width = 1
    for _ in range(levels):
        runs = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
        for leaf, path in enumerate(steps):
            run, place = runs[leaf // width // fanout], leaf // width % fanout
            path.append(("".join(run[:place]), "".join(run[place + 1:])))
        nodes = [digest("".join(run)) for run in runs]
        width *= fanout
    return nodes[0], steps


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def butterfly(blocks: DataFrame, rounds: int, fanout: int) -> DataFrame:
    """Climb from the roots of blocks to the root of their group.

    `blocks` has `group`, `block` (gapless from 0), `node` and `height`, the
    levels still above the blocks. Returns `group`, `block`, `root` and
    `upper`, the digests beside the block's ancestors on every level. `rounds`
    is the largest height. Groups are filled up to a power of `fanout` with
    empty blocks; these have no digest until they meet others that have one.
    """
    full = blocks.groupBy("group", "height").agg(F.max("block").alias("last")).select(
        "group", "height", F.explode(F.sequence(F.lit(0).cast("long"), F.pow(F.lit(fanout), "height").cast("long") - 1))
        .alias("block"))
    state = full.join(blocks.drop("height"), ["group", "block"], "left").withColumn("upper", F.array().cast(f"array<{STEP}>"))
    for number in range(rounds):
        digit = F.pmod(F.floor(F.col("block") / fanout ** number), F.lit(fanout))
        partners = Window.partitionBy("group", F.col("block") - digit * fanout ** number)
        met = F.array_sort(F.collect_list(F.struct(digit.alias("digit"), "node")).over(partners))

        def side(keep: Callable[[Column], Column]) -> Column:
            return F.concat_ws("", F.transform(F.filter("met", keep), lambda m: m["node"]))

        climbs = F.col("height") > number
        parent = side(lambda m: F.lit(True))
        state = state.withColumn("met", met).withColumn("digit", digit).select(
            "group", "height", "block",
            F.when(~climbs, F.col("node")).when(parent != "", F.sha2(parent, 256)).alias("node"),
            F.when(climbs, F.concat("upper", F.array(F.struct(
                side(lambda m: m["digit"] < F.col("digit")).alias("before"),
                side(lambda m: m["digit"] > F.col("digit")).alias("after"))))).otherwise(F.col("upper")).alias("upper"))
        if number % 6 == 5:
            state = materialise(state)
    return state.join(blocks.select("group", "block"), ["group", "block"], "left_semi").select(
        "group", "block", F.col("node").alias("root"), "upper")


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = LEAF_FIELDS, group: str = "lang", key: str = "doc_id",
                   altered: dict[str, Column] | None = None, fanout: int = FANOUT,
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of `docs`: `key`, `leaf`, `subroot`, `root`, `proof` and `folded_root` of every row.

    Leaves are grouped by `group` (null is a group, and the first) and ordered
    by `key` within it, null first, then by their digests. `proof` lists the
    digests before and after the row's ancestors, from the leaf upwards.
    `folded_root` is the root that follows from the proof and the row as it is
    now: `altered` gives the present values of fields that have changed. It is
    worked out for every row, changed or not, so it also tests the proofs.
    No rows, no manifest.
    """
    now = row_digest([(altered or {}).get(f, F.col(f)) for f in fields])
    leaves = docs.select(F.col(key).alias("key"), F.col(group).cast("string").alias("name"),
                         row_digest([F.col(f) for f in fields]).alias("leaf"), now.alias("now"))
    placed = number_in_order(leaves, [F.col("name").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")],
                             docs.count(), "place")
    groups = placed.groupBy("name").agg(F.min("place").alias("first"), F.count("*").alias("leaves"))
    groups = materialise(number_in_order(groups, [F.col("first")], groups.count(), "group"))
    in_block = fanout ** block_levels
    same = F.col("name").eqNullSafe(F.col("_name"))
    leaves = placed.join(broadcast_if_small(groups.withColumnRenamed("name", "_name")), same).select(
        "group", "key", "leaf", "now", levels_above(F.col("leaves"), fanout).alias("levels"),
        F.floor((F.col("place") - F.col("first")) / in_block).alias("block"),
        ((F.col("place") - F.col("first")) % in_block).alias("place"))

    def subtree(rows: pa.Table) -> tuple[pa.Table, str, list[list[tuple[str, str]]]]:
        rows = rows.sort_by("place")
        return rows, *climb(rows["leaf"].to_pylist(), min(block_levels, rows["levels"][0].as_py()), fanout)

    def block_root(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        _, node, _ = subtree(rows)
        height = max(0, rows["levels"][0].as_py() - block_levels)
        return pa.table({"group": [key[0].as_py()], "block": [key[1].as_py()], "node": [node], "height": [height]})

    blocks = materialise(leaves.groupBy("group", "block").applyInArrow(
        block_root, "group long, block long, node string, height long"))
    lower = materialise(butterfly(blocks, blocks.agg(F.max("height")).first()[0] or 0, fanout))
    subroots = lower.where("block = 0").select(
        F.lit(0).alias("group"), F.col("group").alias("block"), F.col("root").alias("node"))
    count = groups.count()
    height = next(k for k in range(64) if fanout ** k >= count)
    top = butterfly(subroots.withColumn("height", F.lit(height)), height, fanout)
    uppers = lower.withColumnRenamed("root", "subroot").join(top.select(
        F.col("block").alias("group"), "root", F.col("upper").alias("top")), "group").select(
        "group", "block", "subroot", "root", F.concat("upper", "top").alias("upper"))

    def prove(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows, _, steps = subtree(rows)
        [upper] = above.to_pylist()
        shared = [(s["before"], s["after"]) for s in upper["upper"]]
        return pa.table({
            "key": rows["key"], "leaf": rows["leaf"], "now": rows["now"],
            "subroot": [upper["subroot"]] * len(rows), "root": [upper["root"]] * len(rows),
            "proof": pa.array([[{"before": b, "after": a} for b, a in path + shared] for path in steps],
                              above.schema.field("upper").type)})

    proven = leaves.groupBy("group", "block").cogroup(uppers.groupBy("group", "block")).applyInArrow(
        prove, f"key {docs.schema[key].dataType.simpleString()}, leaf string, now string, subroot string, root string, "
               f"proof array<{STEP}>")
    return proven.select(F.col("key").alias(key), "leaf", "subroot", "root", "proof",
                         fold(F.col("now"), F.col("proof")).alias("folded_root"))


def check_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it finds those whose length field was changed.

    One document in seven, by a hash of its id, has 1 added to `n_chars` after
    the manifest is made, so its proof must no longer lead to the root.
    """
    docs = read_documents(spark, tables_dir)
    hit = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = F.when(hit, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    proof = F.concat_ws("", F.transform("proof", lambda s: F.concat(s["before"], s["after"])))
    return build_manifest(docs, altered={"n_chars": changed}).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
