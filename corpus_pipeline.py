"""From raw documents to packed training sequences.

`run(spark, tables_dir)` applies the stages in order to the `documents` table.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.llm.exact_dedup import deduplicate
from oceangrid.llm.language_id import keep_identified, learn_languages
from oceangrid.llm.mixing import mix_sources
from oceangrid.llm.packing import pack_table
from oceangrid.llm.simhash import near_duplicates
from oceangrid.llm.tables import read_documents, send_few_texts, take_copies
from oceangrid.session import scratch_dir


def identify(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no identifiable language: without letters, or a mixture none dominates."""
    send_few_texts(spark)
    return keep_identified(docs, learn_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return take_copies(docs, deduplicate(docs).withColumn("copies", F.col("kept").cast("int")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    send_few_texts(spark)
    found = near_duplicates(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = found.groupBy("root").agg(F.min(rank).alias("first"))
    return take_copies(docs, found.join(first, "root").withColumn(
        "copies", rank.eqNullSafe(F.col("first")).cast("int")))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it, up to twice."""
    return take_copies(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    send_few_texts(spark)
    return pack_table(docs)


STAGES = [
    ("language identification", identify),
    ("exact de-duplication", drop_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of what all stages keep of `documents`."""
    docs = read_documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
