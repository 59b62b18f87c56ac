"""Streaming forms of three jobs whose inputs keep arriving.

Each job reads its table folder as a file stream and appends the changed result
rows to a Parquet table from ``foreachBatch``; readers take each key's latest
row. Progress lives in a checkpoint folder, so a stopped job resumes where it
stopped without losing or double-counting rows.

The field means find in their own results which months they hold. The other
jobs keep their running state in Structured Streaming's state store and remove
repeated rows with a streaming de-duplication on the row key. No sample is ever
dropped for arriving late, so there is no watermark and that state grows with
the distinct keys seen; on a cluster, use the RocksDB state store provider so it
lives on local disk, not the heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions import calendar as cal
from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators import audit as au
from oceangrid.session import checkpoint_dir, keep_tasks_small, restored_settings, scratch_dir, size_shuffles
from oceangrid.sources.fields import newest_versions, run_table
from oceangrid.sources.run_index import merge_months, month_table, run_index
from oceangrid.sources.tables import FIELD_VARIABLES, RUN_KEYS, SCHEMAS


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Rows of one table as its files arrive (declared schema): single files named
    after the table, or part files in folders so named."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet"))


def append_changes(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write a batch's changed result rows beside those of earlier batches.

    No earlier row is touched, so a stop at any moment loses nothing; a batch
    that runs again replaces only what it wrote itself.
    """
    (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))


def current_rows(spark: SparkSession, target: str, keys: Sequence[str]) -> DataFrame:
    """The result table: for each key, its row of the latest batch that changed it."""
    return newest_rows(spark.read.parquet(target), keys)


def newest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, its row of the latest of the batches in `changes`."""
    others = [c for c in changes.columns if c not in {*keys, "batch"}]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}") for c in others]))


def run_until_caught_up(query_df: DataFrame, checkpoint: str, on_batch: Callable,
                        output_mode: str = "update") -> None:
    """Process every row available now, then stop; a later call resumes."""
    q = (query_df.writeStream.outputMode(output_mode)
         .option("checkpointLocation", checkpoint)
         .foreachBatch(on_batch).trigger(availableNow=True).start())
    q.awaitTermination()


# ----------------------------------------------------------------------- wind

def wind_monthly_stream(spark: SparkSession, tables_dir: str, state_dir: str, result_dir: str) -> None:
    """Monthly mean squared wind per cell, kept current as samples arrive."""
    rows = table_stream(spark, tables_dir, "wind_3h")
    rows = with_nan_as_null(rows.dropDuplicates(["ts", "j", "i"]), ["uas", "vas"])
    sq = F.col("uas").cast("double") * F.col("uas") + F.col("vas").cast("double") * F.col("vas")
    agg = (rows.where(F.col("uas").isNotNull() & F.col("vas").isNotNull())
           .withColumn("month_end", F.last_day(F.to_date("ts")))
           .groupBy("month_end", "j", "i")
           .agg(F.sum(sq).alias("_s"), F.count(F.lit(1)).alias("n")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch.select("month_end", "j", "i", (F.col("_s") / F.col("n")).alias("u2"), "n"),
                       batch_id, result_dir)

    run_until_caught_up(agg, f"{state_dir}/wind", on_batch)


def wind_monthly_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean squared wind per cell, from a stream of 3-hourly samples."""
    base = scratch_dir(spark, "wind-stream")
    wind_monthly_stream(spark, tables_dir, f"{base}/state", f"{base}/result")
    return current_rows(spark, f"{base}/result", ["month_end", "j", "i"])


WIND_MONTHLY_STREAM_SQL = """
WITH wr AS (SELECT DISTINCT ts, j, i,
            CASE WHEN NOT isfinite(uas) AND NOT isinf(uas) THEN NULL ELSE uas END AS uas,
            CASE WHEN NOT isfinite(vas) AND NOT isinf(vas) THEN NULL ELSE vas END AS vas FROM wind_3h)
SELECT CAST(last_day(CAST(ts AS DATE)) AS DATE) AS month_end, j, i,
       avg(CAST(uas AS DOUBLE) * uas + CAST(vas AS DOUBLE) * vas) AS u2, count(*) AS n
FROM wr WHERE uas IS NOT NULL AND vas IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- field means

RUNNING_SUM_KEYS = [*RUN_KEYS, "version", "k", "j", "i", "year"]
# Bytes of the stored table for one task. To find copies, a task holds each of its
# rows unpacked and with its keys, in some fifty times as much memory.
ADDED_BYTES = 4 << 20


def add_months(batch: DataFrame, batch_id: int, target: str) -> None:
    """Add a batch's months to the running sums under `target`, each month of a cell once.

    A row of sums holds a year of a cell, and in `seen` a bit for each month in
    it. That is all that must be known of earlier batches, so no row is kept,
    and a new month touches only the sums of its own year.
    """
    rows = batch.withColumn("w", cal.days_in_month("year", "month", "calendar")).drop("calendar")
    # spread by the keys of the sums, so that removing copies and adding up share one shuffle
    rows = rows.repartition(*RUNNING_SUM_KEYS).dropDuplicates([*RUNNING_SUM_KEYS, "month"])
    rows = with_nan_as_null(rows, FIELD_VARIABLES)
    month = F.expr("shiftleft(1, month)")
    sums = [F.bit_or(month).alias("seen")]
    for v in FIELD_VARIABLES:
        sums += [F.sum(F.col(v).cast("double") * F.col("w")).alias(f"{v}__xw"),
                 F.sum(F.when(F.col(v).isNotNull(), F.col("w"))).alias(f"{v}__w"),
                 F.count(v).alias(f"{v}__n")]
    added = rows.groupBy(*RUNNING_SUM_KEYS).agg(*sums)
    if batch_id > 0:
        # a batch that runs again must not find its own rows
        earlier = batch.sparkSession.read.schema(added.withColumn("batch", F.lit(0)).schema).parquet(target).where(
            F.col("batch") < batch_id)
        old = newest_rows(earlier, RUNNING_SUM_KEYS)
        seen = old.select(*RUNNING_SUM_KEYS, F.col("seen").alias("_seen"))
        new = rows.join(seen, RUNNING_SUM_KEYS, "left").where(
            F.coalesce(F.col("_seen").bitwiseAND(month), F.lit(0)) == 0)
        added = new.groupBy(*RUNNING_SUM_KEYS).agg(*sums)
        names = [c for c in added.columns if c not in RUNNING_SUM_KEYS]
        added = added.join(old.select(*RUNNING_SUM_KEYS, *[F.col(c).alias(f"_{c}") for c in names]),
                           RUNNING_SUM_KEYS, "left").select(*RUNNING_SUM_KEYS, *[
            F.coalesce(F.col(c) + F.col(f"_{c}"), F.col(c), F.col(f"_{c}")).alias(c) for c in names])
    append_changes(added, batch_id, target)


def field_running_mean_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                              result_dir: str) -> None:
    """Per run, version, cell and year, running sums of x*w and w for every variable.

    Sums are kept per version, so when a newer version of a run arrives its
    own sums build up beside the older ones; the served result takes each
    run's newest version. The sums themselves tell which months are in them, so
    the stream needs no state besides its place in the input.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        add_months(batch, batch_id, result_dir)

    size_shuffles(spark, tables_dir)
    task_sizes = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    with restored_settings(spark, *task_sizes, "spark.sql.shuffle.partitions"):
        for setting in task_sizes:
            keep_tasks_small(spark, setting, ADDED_BYTES)
        size_shuffles(spark, tables_dir, ADDED_BYTES)
        run_until_caught_up(table_stream(spark, tables_dir, "field_monthly"), f"{state_dir}/fields", on_batch, "append")


def running_means(sums: DataFrame) -> DataFrame:
    """The served result: each run's newest version, one row per variable and cell."""
    cur = sums.join(run_table(newest_versions(sums)), [*RUN_KEYS, "version"], "left_semi")
    cur = cur.groupBy(*RUN_KEYS, "k", "j", "i").agg(*[
        F.sum(f"{v}__{part}").alias(f"{v}__{part}") for v in FIELD_VARIABLES for part in ("xw", "w", "n")])
    long = cur.select(*RUN_KEYS, "k", "j", "i", F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"),
                 F.try_divide(F.col(f"{v}__xw"), F.col(f"{v}__w")).alias("value"),
                 F.col(f"{v}__n").cast("bigint").alias("n_months"))
        for v in FIELD_VARIABLES])).alias("r"))
    return long.select(*RUN_KEYS, "r.variable", "k", "j", "i", "r.value", "r.n_months")


def field_running_mean_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running day-weighted means of every run's newest version, from a stream of field rows."""
    base = scratch_dir(spark, "field-stream")
    field_running_mean_stream(spark, tables_dir, f"{base}/state", f"{base}/result")
    return running_means(current_rows(spark, f"{base}/result", RUNNING_SUM_KEYS))


_FV = ["umo", "vmo", "uo", "vo", "thetao", "so", "agessc"]

FIELD_RUNNING_MEAN_STREAM_SQL = """
WITH latest AS (SELECT source_id, experiment_id, member_id, max(version) AS version FROM field_monthly
                GROUP BY ALL),
fr AS (SELECT DISTINCT f.source_id, f.experiment_id, f.member_id, f.version, year, month, k, j, i, calendar, """ + \
    ", ".join(f"CASE WHEN NOT isfinite({v}) AND NOT isinf({v}) THEN NULL ELSE {v} END AS {v}" for v in _FV) + """
       FROM field_monthly f JOIN latest USING (source_id, experiment_id, member_id, version)),
frw AS (SELECT *, CASE WHEN calendar = 'noleap' THEN [31,28,31,30,31,30,31,31,30,31,30,31][month]
        ELSE day(last_day(make_date(year, month, 1))) END AS w FROM fr),
long AS (FROM frw UNPIVOT INCLUDE NULLS (x FOR variable IN (""" + ", ".join(_FV) + """)))
SELECT source_id, experiment_id, member_id, variable, k, j, i,
       sum(CAST(x AS DOUBLE) * w) / sum(CASE WHEN x IS NOT NULL THEN w END) AS value,
       count(x) AS n_months
FROM long GROUP BY ALL
"""


# ------------------------------------------------------- months behind the means

def field_running_mean_status(spark: SparkSession, tables_dir: str, state_dir: str, result_dir: str) -> None:
    """Months seen so far of every version of every run. The state is one row a
    month, however many cells a month has."""
    months = table_stream(spark, tables_dir, "field_monthly").select(*RUN_KEYS, "version", "year", "month")
    counts = months.dropDuplicates().groupBy(*RUN_KEYS, "version").agg(F.count("*").alias("n_months"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, result_dir)

    run_until_caught_up(counts, f"{state_dir}/months", on_batch)


def served_versions(spark: SparkSession, result_dir: str) -> DataFrame:
    """Per run, the version that the running means serve, its greatest, and its months."""
    counts = current_rows(spark, result_dir, [*RUN_KEYS, "version"])
    return counts.join(run_table(newest_versions(counts)), [*RUN_KEYS, "version"], "left_semi")


def field_running_mean_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version of each run that its running means serve, and the months in them."""
    base = scratch_dir(spark, "field-stream-status")
    field_running_mean_status(spark, tables_dir, f"{base}/state", f"{base}/result")
    return served_versions(spark, f"{base}/result")


FIELD_RUNNING_MEAN_STATUS_SQL = """
WITH latest AS (SELECT source_id, experiment_id, member_id, max(version) AS version FROM field_monthly GROUP BY ALL)
SELECT source_id, experiment_id, member_id, version, count(DISTINCT year * 12 + month) AS n_months
FROM field_monthly JOIN latest USING (source_id, experiment_id, member_id, version) GROUP BY ALL
"""


# ------------------------------------------------------------------- run index

def run_index_stream(spark: SparkSession, tables_dir: str, state_dir: str, result_dir: str) -> None:
    """Keep the month table behind the run index current as field rows and new versions arrive.

    Each batch adds the months of its own rows. Months only ever add up, so the
    stream needs no state besides its place in the input.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_changes(month_table(batch), batch_id, result_dir)

    run_until_caught_up(table_stream(spark, tables_dir, "field_monthly"), f"{state_dir}/run-months", on_batch, "append")


def run_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months, gaps, calendars and variables of every version of every run, from a stream of field rows."""
    base = scratch_dir(spark, "run-index")
    run_index_stream(spark, tables_dir, f"{base}/state", f"{base}/months")
    return run_index(merge_months(spark.read.parquet(f"{base}/months")))


RUN_INDEX_SQL = """
WITH m AS (SELECT DISTINCT source_id, experiment_id, member_id, version, 12 * year + month - 1 AS t FROM field_monthly),
e AS (SELECT source_id, experiment_id, member_id, version, min(t) AS first_month, max(t) AS last_month,
      CAST(count(*) AS INTEGER) AS n_months, list(t) AS months FROM m GROUP BY ALL),
v AS (SELECT source_id, experiment_id, member_id, version, string_agg(DISTINCT calendar, ',' ORDER BY calendar) AS calendar,
      array_to_string([""" + ", ".join(f"CASE WHEN count({v}) FILTER (WHERE isfinite({v}) OR isinf({v})) > 0 THEN '{v}' END"
                                       for v in sorted(_FV)) + """], ',') AS variables,
      max(year) FILTER (WHERE isfinite(umo) OR isinf(umo)) AS last_umo_year FROM field_monthly GROUP BY ALL)
SELECT source_id, experiment_id, member_id, version,
       version = max(version) OVER (PARTITION BY source_id, experiment_id, member_id) AS latest, calendar,
       first_month, last_month, n_months,
       array_to_string([format('{:04d}{:02d}', t // 12, t % 12 + 1) FOR t IN range(first_month, last_month + 1)
                        IF NOT list_contains(months, t)], ',') AS missing_months, variables, last_umo_year
FROM e JOIN v USING (source_id, experiment_id, member_id, version)
"""


# ---------------------------------------------------------- archive completeness

def inventory_audit_stream(spark: SparkSession, tables_dir: str, source_id: str, n_members: int,
                           state_dir: str, result_dir: str) -> None:
    """Files of the decade-archive manifest present so far, per member and
    experiment. Listing rows are joined to the static manifest (a stream-static
    join) and counted once per path."""
    manifest = au.archive_manifest(spark, source_id, n_members).select("path", "member", "experiment_id")
    listing = table_stream(spark, tables_dir, "file_inventory").where(F.col("length") > 0)
    present = (listing.select("path").dropDuplicates(["path"])
               .join(manifest, "path")
               .groupBy("member", "experiment_id").agg(F.count(F.lit(1)).alias("n_present")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, result_dir)

    run_until_caught_up(present, f"{state_dir}/inventory", on_batch)


def archive_status(spark: SparkSession, source_id: str, n_members: int, present: DataFrame | None
                   ) -> DataFrame:
    """Expected and present counts per member and experiment."""
    expected = (au.archive_manifest(spark, source_id, n_members)
                .groupBy("member", "experiment_id").agg(F.count(F.lit(1)).cast("int").alias("n_expected")))
    out = expected if present is None else expected.join(present, ["member", "experiment_id"], "left")
    if present is None:
        out = out.withColumn("n_present", F.lit(0))
    out = out.withColumn("n_present", F.coalesce(F.col("n_present"), F.lit(0)).cast("int"))
    return out.withColumn("complete", F.col("n_present") == F.col("n_expected")).select(
        "member", "experiment_id", "n_expected", "n_present", "complete")


def inventory_audit_stream_job(spark: SparkSession, tables_dir: str,
                               source_id: str = "KELP-ESM1-0", n_members: int = 40) -> DataFrame:
    """Decade-archive completeness per member, from a stream of product listings."""
    base = scratch_dir(spark, "inventory-stream")
    inventory_audit_stream(spark, tables_dir, source_id, n_members, f"{base}/state", f"{base}/result")
    try:
        present = current_rows(spark, f"{base}/result", ["member", "experiment_id"])
    except Exception as exc:  # nothing listed yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        present = None
    return archive_status(spark, source_id, n_members, present)


INVENTORY_AUDIT_STREAM_SQL = """
WITH mem AS (SELECT CAST(range AS INTEGER) AS member FROM range(1, 41)),
ex(experiment_id, d0, d1, pre) AS (VALUES ('historical', 1850, 2010, 'HI-'), ('ssp370', 2010, 2090, 'SSP-370-')),
man AS (SELECT member, experiment_id, '/products/KELP-ESM1-0/' || experiment_id || '/' || pre
        || lpad(CAST(member + 4 AS VARCHAR), 2, '0') || '/month_' || v.variable || '_'
        || CAST(unnest(range(d0, d1 + 1, 10)) AS VARCHAR) || 's.nc' AS path
        FROM mem, ex, (VALUES ('tx_trans_gm'), ('ty_trans_gm'), ('tx_trans_submeso'), ('ty_trans_submeso')) v(variable)),
here AS (SELECT DISTINCT path FROM file_inventory WHERE length > 0)
SELECT member, experiment_id, CAST(count(*) AS INTEGER) AS n_expected, CAST(count(h.path) AS INTEGER) AS n_present,
       count(*) = count(h.path) AS complete
FROM man LEFT JOIN here h USING (path) GROUP BY ALL
"""
