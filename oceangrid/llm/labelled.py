"""The rows that the text classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most_rows: int) -> DataFrame:
    """`text` and `label` (0 or 1) of at most `most_rows` labelled documents.

    Rows of `labels` (doc_id and the column `label`) that are null there or
    not `usable` are left out; where an id has several, the largest counts.
    The sample is the ids with the smallest hashes, so it does not depend on
    how the tables are stored. It is small by construction and sent to every task.
    """
    ids = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
           .groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(ids), "doc_id").select("text", F.col("_label").alias("label"))
