"""Joins against small tables derived from the data: one row per run, member,
product, decade or axis point.

Such tables have as many rows as the catalog has runs or an axis has points,
not as many as the field has cells, so sending them to every task is the
cheap way to join them: a shuffled join would instead move the whole field by
run and hand a run that holds a third of all rows to one task.

Their size is measured, not assumed. The table is computed once into the
shared checkpoint folder (so the scan behind it is not repeated by the join),
counted there, and marked for broadcasting only when its estimated size is
under a bound. Beyond the bound it is returned unmarked: the planner then
shuffles both sides, and adaptive execution splits a hot key's partition
(skew join) rather than leaving it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oceangrid.session import checkpoint_dir

# Session setting naming the largest estimated size, in bytes, of a table that
# is broadcast; the default leaves room for a catalog of a few million runs.
MAX_BROADCAST_BYTES_CONF = "oceangrid.broadcast.maxBytes"
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def estimated_row_bytes(schema: T.StructType) -> int:
    """A generous per-row size: 8 bytes per number or time, 64 per text or
    binary value (labels and paths), 256 per nested value, plus row overhead."""
    size = 16
    for field in schema.fields:
        kind = field.dataType
        if isinstance(kind, (T.StringType, T.BinaryType)):
            size += 64
        elif isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
            size += 256
        else:
            size += 8
    return size


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """`df` materialised once and marked for broadcasting if it is small enough.

    The bound is `max_bytes`, else the session setting
    ``oceangrid.broadcast.maxBytes``, else 256 MiB. A streaming table is
    returned as it is: it cannot be measured before it runs.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    if max_bytes is None:
        max_bytes = int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_MAX_BROADCAST_BYTES)))
    max_rows = max(0, max_bytes // estimated_row_bytes(df.schema))
    checkpoint_dir(spark)
    small = df.checkpoint(eager=True)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
