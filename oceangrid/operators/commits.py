"""Writing products unit by unit, so that a stopped job goes on where it stopped.

A unit is what is finished at once, such as a run with all its variables or a
member's decade. Units are written a few at a time; each lot is one Spark job
that reads only those units, and is recorded in a log beside the products once
its files are in place. A job that is started again with the same settings on
the same input takes up the one that was stopped: it neither reads nor writes
what the log names. Once a job has ended, starting it again replaces everything.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_COLUMNS = "settings string, job string, event string, unit string"
UNITS_PER_COMMIT = 50


def is_one_of(rows: Sequence[Row], keys: Sequence[str]) -> Column:
    """Rows whose `keys` equal those of one of `rows`, in a form that reaches the scan of a Parquet table."""
    return reduce(Column.__or__, [reduce(Column.__and__, [F.col(k) == row[k] for k in keys]) for row in rows])


class CommitLog:
    """The finished units of the jobs that write to `target`."""

    def __init__(self, spark: SparkSession, target: str, settings: Mapping[str, object]):
        self.spark, self.path = spark, f"{target.rstrip('/')}/_commits"
        self.settings = json.dumps(settings, sort_keys=True, default=str)
        self.job = self._stopped_job()
        self.begun = self.job is not None
        self.job = self.job or uuid.uuid4().hex

    def _stopped_job(self) -> str | None:
        """The job with these settings that has no end, if there is one."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return None
        jobs = self._entries().where(F.col("settings") == self.settings).groupBy("job").agg(
            F.max(F.col("event") == "end").alias("ended"))
        found = jobs.where(~F.col("ended")).select("job").first()
        return found["job"] if found else None

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(LOG_COLUMNS).parquet(self.path)

    def record(self, units: Sequence[str], ended: bool) -> None:
        """Note that `units` are written, and with `ended` that they were the last."""
        rows = [(self.settings, self.job, "written", unit) for unit in units]
        rows += [(self.settings, self.job, "end", None)] if ended else []
        if rows:
            self.spark.createDataFrame(rows, LOG_COLUMNS).coalesce(1).write.mode("append").parquet(self.path)
            self.begun = True

    def unfinished(self, units: DataFrame, keys: Sequence[str]) -> DataFrame:
        """The rows of `units` that this job has yet to write, with their names in the log as `_unit`."""
        named = units.withColumn("_unit", F.to_json(F.struct(*keys)))
        if not self.begun:
            return named
        done = self._entries().where((F.col("job") == self.job) & (F.col("event") == "written"))
        return named.join(done.select(F.col("unit").alias("_unit")), "_unit", "left_anti")


def write_by_units(spark: SparkSession, target: str, units: DataFrame, keys: Sequence[str],
                   write: Callable[[list[Row]], None], settings: Mapping[str, object],
                   per_commit: int = UNITS_PER_COMMIT, ends: bool = True) -> None:
    """Call `write` for `per_commit` of the `units` at a time, until the log names them all.

    `units` has one row per unit, told apart by `keys`; it is read for each
    lot, so give a table that is materialised. `write` gets the rows of its
    units and puts all their products into `target`; a unit that was being
    written at a stop is written again. With `ends=False` the job never ends: a
    unit is written once, and later calls write only units that are new.
    """
    log, more = CommitLog(spark, target, settings), True
    while more:
        chosen = log.unfinished(units, keys).orderBy(*keys).limit(per_commit).collect()
        more = len(chosen) == per_commit
        if chosen:
            write(chosen)
        log.record([row["_unit"] for row in chosen], ended=ends and not more)
