"""Fields and geometry stored by grid cell, so that joining them moves neither.

On a fine grid the geometry is too large to broadcast, and joining it to a field
would shuffle the whole field in every job. Stored once in equal buckets of
cells, both sides are already where the join needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CELL = ["source_id", "k", "j", "i"]


def store_by_cell(rows: DataFrame, table: str, buckets: int, path: str | None = None) -> None:
    """Write `rows` as the new catalog table `table`, bucketed and sorted by grid cell.

    Tables joined with each other need the same number of buckets: about one
    per gigabyte of the largest. Each bucket is written by one task, as one file.
    """
    writer = rows.repartition(buckets, *CELL).write.bucketBy(buckets, *CELL).sortBy(*CELL)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
