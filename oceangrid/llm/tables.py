"""Reading the corpus tables, and small helpers shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.operators.joins import broadcast_if_small
from oceangrid.session import checkpoint_dir, size_shuffles
from oceangrid.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents; the session's shuffle partition count is raised if they need more."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    size_shuffles(spark, table_path(tables_dir, "documents"))
    send_few_texts(spark)
    return docs


def send_few_texts(spark: SparkSession, rows: int = 2_000) -> None:
    """Send Python workers at most `rows` rows at once from now on: whole texts are large."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def materialise(df: DataFrame) -> DataFrame:
    """`df` computed once into the shared checkpoint folder.

    Later steps read the files, so neither several readers nor a lost executor
    repeat the work behind it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_arrays_if_small(df: DataFrame, arrays: str, item_bytes: int, most_bytes: int) -> DataFrame:
    """`df`, materialised, and marked for broadcasting if its rows and the items of its arrays fit in `most_bytes`."""
    small = materialise(df)
    size = small.agg(F.sum(64 + item_bytes * F.size(arrays))).first()[0] or 0
    return F.broadcast(small) if size <= most_bytes else small


def number_in_order(df: DataFrame, order: list[Column], rows: int, into: str, per_task: int = 100_000) -> DataFrame:
    """`df`, materialised, with gapless numbers from 0 in the given order.

    Every task sorts a range of about `per_task` of the `rows`, and its numbers
    are shifted by the sizes of the ranges before. Equal rows may take any of
    their numbers, so a range can end among them.
    """
    order = [*order, F.col("_tie")]
    ranges = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(groups_for(rows, per_task), *order).sortWithinPartitions(*order).drop("_tie"))
    placed = materialise(ranges.withColumn("_at", F.monotonically_increasing_id()))
    task, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))  # a row per task
    return placed.join(F.broadcast(shifts), task == F.col("_task")).withColumn(
        into, F.col("_shift") + place).drop("_at", "_task", "_shift")


def text_hash(text: Column) -> Column:
    """Tells rows of one doc_id apart by their texts; null counts as empty."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def take_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of `docs`, with their own columns, as often as `decisions` says.

    `decisions` has one row for each row of `docs`: doc_id, text_hash and
    copies. Rows that repeat a doc_id and its text are one document, taken as
    often as the largest decision on it says.
    """
    wanted = materialise(decisions.groupBy("doc_id", "text_hash").agg(
        F.max("copies").cast("long").alias("copies"), F.count("*").alias("rows")).where("copies > 0"))
    # in a struct of their own, the columns of `docs` may have any names
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"),
                       F.col("doc_id").alias("id"), text_hash(F.col("text")).alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    taken = rows.join(broadcast_if_small(wanted), same)
    if not wanted.where("rows > 1").isEmpty():
        repeated = taken.where("rows > 1").dropDuplicates(["id", "hash"])
        taken = taken.where("rows = 1").unionByName(repeated)
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        *[F.col("row")[name].alias(name) for name in docs.columns])


def id_remainder(key: Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo `modulus` (a null key counts as empty)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % modulus


def groups_for(rows: int, per_group: int) -> int:
    """How many groups of about `per_group` rows hold `rows` rows."""
    return max(1, math.ceil(rows / per_group))
