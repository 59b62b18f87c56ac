"""Exact de-duplication against a persistent index of text digests.

The index is two tables, bucketed and sorted by digest. One has a row for each
distinct text: its SHA-256 digest, the document that stands for it, how many
rows held it, and the batch that brought it. A new batch is compared with it by
a sort-merge anti-join that reads the index in place, without shuffling it;
texts that the index lacks are appended. What a batch adds to known texts is
appended to the second table, so no batch rewrites the index, and both tables
together always tell which document of all batches stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.tables import materialise, read_documents, text_hash
from oceangrid.session import scratch_dir

INDEX_COLUMNS = "digest STRING, keep_id BIGINT, group_size BIGINT, batch STRING"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _repeats(table: str) -> str:
    return f"{table}_repeats"


def open_index(spark: SparkSession, table: str, buckets: int = 64, path: str | None = None) -> None:
    """Create the index `table` if the catalog has none of that name.

    With a `path`, an index already stored there is opened again, which needs
    the same number of buckets. Give an index about one bucket per 100 million
    texts, and at least as many as a batch has tasks.
    """
    for name, folder in ((table, "texts"), (_repeats(table), "repeats")):
        place = f"LOCATION '{path.rstrip('/')}/{folder}'" if path else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({INDEX_COLUMNS}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS {place}")


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One row per digest: the largest doc_id and the number of rows.

    The counts combine in every task before the shuffle, so a text that a
    third of all rows share reaches its reducer as one row per task.
    """
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                         F.count("*").alias("group_size"))


def _append(rows: DataFrame, table: str) -> None:
    spark = rows.sparkSession
    buckets = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"]
    rows.select("digest", "keep_id", "group_size", "batch").repartition(
        int(buckets), "digest").write.insertInto(table)


def add_batch(batch: DataFrame, table: str, name: str) -> None:
    """Add the rows of `batch` (digest, doc_id) to the index `table`.

    `name` tells this batch from all others. A batch whose addition stopped
    half-way can be added again under its name: its rows count once.
    """
    texts = materialise(distinct_texts(batch).withColumn("batch", F.lit(name)))
    known = batch.sparkSession.table(table).select("digest").hint("merge")
    _append(texts.join(known, "digest", "left_semi"), _repeats(table))
    _append(texts.join(known, "digest", "left_anti"), table)


def index_state(spark: SparkSession, table: str) -> DataFrame:
    """`digest`, `keep_id` and `group_size` of every text over all batches of the index.

    Both tables are joined bucket by bucket, without a shuffle. Rows that a
    batch left twice, because its addition was repeated, count once.
    """
    later = spark.table(_repeats(table)).distinct().select(
        "digest", F.col("keep_id").alias("later_id"), F.col("group_size").alias("later_size"),
        F.col("batch").alias("later_batch"))
    both = spark.table(table).join(later.hint("merge"), "digest", "left")
    other = F.col("later_batch") != F.col("batch")
    return both.groupBy("digest").agg(
        F.max(F.greatest("keep_id", F.when(other, F.col("later_id")))).alias("keep_id"),
        (F.max("group_size") + F.coalesce(F.sum(F.when(other, F.col("later_size"))), F.lit(0))).alias("group_size"))


def match_index(digests: DataFrame, table: str) -> DataFrame:
    """Every row of `digests` with the state of its text in the index.

    The state is materialised first, which gives up its buckets: with both
    sides of the join shuffled, adaptive execution can split the partition of a
    text that very many rows share.
    """
    return digests.join(materialise(index_state(digests.sparkSession, table)), "digest")


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, with the one that stays of all that hold the same text.

    Texts are compared unchanged; null counts as empty. The row with the
    largest `doc_id` stays (rows that repeat it included; a null id never
    beats another, and stays only where the whole group has none).
    """
    return deduplicate(read_documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def deduplicate(docs: DataFrame, batches: int = 2) -> DataFrame:
    """`doc_id`, `text_hash`, `digest`, `keep_id`, `group_size` and `kept` of every row of `docs`.

    The rows are added to a new index in `batches` parts, the later ones against
    what the earlier ones left; the number of parts does not change the result.
    The index lives in the shared folder, in a database of its own that is
    dropped again with its files.
    """
    spark = docs.sparkSession
    digests = materialise(docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                                      text_digest(F.col("text")).alias("digest")))
    database = f"text_index_{uuid.uuid4().hex}"
    table = f"{database}.texts"
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_dir(spark, 'text-index')}'")
    try:
        open_index(spark, table, buckets=max(8, int(spark.conf.get("spark.sql.shuffle.partitions"))))
        for number in range(batches):
            add_batch(digests.where(part == number), table, str(number))
        matched = materialise(match_index(digests, table).withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return matched
