"""Jobs over the monthly field and mixed-layer tables: time axes, weights,
time means, maxima, climatologies and rolling means.

Each job takes the Spark session and the folder holding the input tables,
plus keyword parameters. The defaults reduce every run over its whole series.
Each job's DuckDB statement (``*_SQL``) states the same result in plain SQL
for the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.operators import temporal as tm
from oceangrid.plans.sql_fragments import CLEAN_FIELD_CTE, CLEAN_SURFACE_CTE, nan_null, season_sql
from oceangrid.sources.fields import (FIELD_CELL_KEYS, FIELD_ROW_KEYS, SURFACE_CELL_KEYS,
                                      SURFACE_ROW_KEYS, distinct_per_cell, field_rows,
                                      run_table, surface_rows)
from oceangrid.sources.tables import FIELD_VARIABLES, RUN_KEYS, read_table

RUN = ", ".join(RUN_KEYS)


def _clean_fields(spark, tables_dir, variables=None, first_year=None, n_years=None,
                  cell_keys=FIELD_CELL_KEYS):
    rows = field_rows(spark, tables_dir, variables=variables,
                      first_year=first_year, n_years=n_years)
    return distinct_per_cell(rows, cell_keys, FIELD_ROW_KEYS)


# --------------------------------------------------------------------------- axis

def time_axis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's monthly time steps with month length and season."""
    rows = field_rows(spark, tables_dir, variables=[])
    return tm.time_axis(rows, RUN_KEYS).select(
        *RUN_KEYS, "year", "month", "t_idx", "calendar", "days_in_month", "season")


TIME_AXIS_SQL = f"""
WITH {CLEAN_FIELD_CTE}
SELECT DISTINCT {RUN}, year, month, CAST(12 * year + month - 1 AS INTEGER) AS t_idx,
       calendar, CAST(w AS INTEGER) AS days_in_month, {season_sql()} AS season
FROM frw
"""


def time_slice_job(spark: SparkSession, tables_dir: str, first_year: int = 2010,
                   n_years: int = 10) -> DataFrame:
    """Distinct field rows of all versions inside a window of whole years."""
    rows = field_rows(spark, tables_dir, first_year=first_year, n_years=n_years,
                      latest_only=False)
    return rows.select(
        *RUN_KEYS, "version", "year", "month", "k", "j", "i", *FIELD_VARIABLES).distinct()


TIME_SLICE_SQL = f"""
SELECT DISTINCT {RUN}, version, year, month, k, j, i,
       {", ".join(f"{nan_null(v)} AS {v}" for v in FIELD_VARIABLES)}
FROM field_monthly WHERE year BETWEEN 2010 AND 2019
"""


def group_weights_job(spark: SparkSession, tables_dir: str, grouping: str = "month") -> DataFrame:
    """Each time step's share of its calendar month (or year, or season)."""
    rows = field_rows(spark, tables_dir, variables=[])
    axis = tm.time_axis(rows, RUN_KEYS)
    return tm.group_weights(axis, RUN_KEYS, grouping).select(
        *RUN_KEYS, "year", "month", "group", "weight")


GROUP_WEIGHTS_SQL = f"""
WITH {CLEAN_FIELD_CTE},
ax AS (SELECT DISTINCT {RUN}, year, month, w FROM frw)
SELECT {RUN}, year, month, CAST(month AS VARCHAR) AS "group",
       w / sum(w) OVER (PARTITION BY {RUN}, month) AS weight
FROM ax
"""


def check_weights_job(spark: SparkSession, tables_dir: str, grouping: str = "season") -> DataFrame:
    """Per run and expected group: whether it occurs and its weights sum to 1."""
    rows = field_rows(spark, tables_dir, variables=[])
    weights = tm.group_weights(tm.time_axis(rows, RUN_KEYS), RUN_KEYS, grouping)
    return tm.check_weights(weights, RUN_KEYS, grouping)


CHECK_WEIGHTS_SQL = f"""
WITH {CLEAN_FIELD_CTE},
ax AS (SELECT DISTINCT {RUN}, year, month, w, {season_sql()} AS g FROM frw),
wt AS (SELECT {RUN}, g, w / sum(w) OVER (PARTITION BY {RUN}, g) AS weight FROM ax),
sums AS (SELECT {RUN}, g, sum(weight) AS s FROM wt GROUP BY ALL),
runs AS (SELECT DISTINCT {RUN} FROM ax),
expected AS (SELECT r.*, s.g FROM runs r,
             (VALUES ('DJF'), ('MAM'), ('JJA'), ('SON')) AS s(g))
SELECT e.source_id, e.experiment_id, e.member_id, e.g AS "group",
       s.s IS NOT NULL AS present, coalesce(s.s, 0.0) AS weight_sum,
       (s.s IS NOT NULL AND abs(coalesce(s.s, 0.0) - 1.0) <= 1e-9) AS ok
FROM expected e LEFT JOIN sums s USING ({RUN}, g)
"""


# --------------------------------------------------------------------- time means

def time_mean_weighted_job(spark: SparkSession, tables_dir: str, variable: str = "umo",
                           first_year: int | None = None, n_years: int | None = None) -> DataFrame:
    """Day-weighted mean over time per cell, renormalised over present months."""
    rows = _clean_fields(spark, tables_dir, [variable], first_year, n_years)
    rows = tm.with_month_weight(rows)
    out = tm.time_mean_weighted(rows, FIELD_CELL_KEYS, [variable])
    return out.select(*FIELD_CELL_KEYS, F.col(variable).alias("value"))


TIME_MEAN_WEIGHTED_SQL = f"""
WITH {CLEAN_FIELD_CTE}
SELECT {RUN}, k, j, i,
       sum(CAST(umo AS DOUBLE) * w) / sum(CASE WHEN umo IS NOT NULL THEN w END) AS value
FROM frw GROUP BY {RUN}, k, j, i
"""


def time_mean_job(spark: SparkSession, tables_dir: str, variable: str = "agessc",
                  first_year: int | None = None, n_years: int | None = None) -> DataFrame:
    """Plain mean over time per cell."""
    rows = _clean_fields(spark, tables_dir, [variable], first_year, n_years)
    out = tm.time_mean(rows, FIELD_CELL_KEYS, [variable])
    return out.select(*FIELD_CELL_KEYS, F.col(variable).alias("value"))


TIME_MEAN_SQL = f"""
WITH {CLEAN_FIELD_CTE}
SELECT {RUN}, k, j, i, avg(CAST(agessc AS DOUBLE)) AS value
FROM frw GROUP BY {RUN}, k, j, i
"""


def _clean_surface(spark, tables_dir, first_year=None, n_years=None):
    rows = surface_rows(spark, tables_dir, first_year=first_year, n_years=n_years)
    return distinct_per_cell(rows, SURFACE_CELL_KEYS, SURFACE_ROW_KEYS)


def time_max_job(spark: SparkSession, tables_dir: str, first_year: int | None = None,
                 n_years: int | None = None) -> DataFrame:
    """Window maximum of the mixed-layer depth per cell."""
    out = tm.time_max(_clean_surface(spark, tables_dir, first_year, n_years),
                      SURFACE_CELL_KEYS, ["mlotst"])
    return out.select(*SURFACE_CELL_KEYS, F.col("mlotst").alias("value"))


TIME_MAX_SQL = f"""
WITH {CLEAN_SURFACE_CTE}
SELECT {RUN}, j, i, max(CAST(mlotst AS DOUBLE)) AS value FROM sr GROUP BY ALL
"""


def yearly_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum mixed-layer depth per calendar year and cell."""
    out = tm.yearly_max(_clean_surface(spark, tables_dir), SURFACE_CELL_KEYS, ["mlotst"])
    return out.select(*RUN_KEYS, "year", "j", "i", F.col("mlotst").alias("value"))


YEARLY_MAX_SQL = f"""
WITH {CLEAN_SURFACE_CTE}
SELECT {RUN}, year, j, i, max(CAST(mlotst AS DOUBLE)) AS value FROM sr GROUP BY ALL
"""


def mean_of_yearly_max_job(spark: SparkSession, tables_dir: str, first_year: int | None = None,
                           n_years: int | None = None) -> DataFrame:
    """Plain mean over years of the yearly maximum mixed-layer depth per cell."""
    out = tm.mean_of_yearly_max(_clean_surface(spark, tables_dir, first_year, n_years),
                                SURFACE_CELL_KEYS, ["mlotst"])
    return out.select(*SURFACE_CELL_KEYS, F.col("mlotst").alias("value"))


MEAN_OF_YEARLY_MAX_SQL = f"""
WITH {CLEAN_SURFACE_CTE},
ym AS (SELECT {RUN}, j, i, year, max(CAST(mlotst AS DOUBLE)) AS m FROM sr GROUP BY ALL)
SELECT {RUN}, j, i, avg(m) AS value FROM ym GROUP BY ALL
"""


# ------------------------------------------------------------------- climatologies

def _period_means(spark, tables_dir, variable, period, first_year=None, n_years=None):
    raw = field_rows(spark, tables_dir, variables=[variable], first_year=first_year, n_years=n_years)
    rows = distinct_per_cell(raw, FIELD_CELL_KEYS, FIELD_ROW_KEYS)
    # the axis comes from the rows before de-duplication (same steps), so it is
    # a distinct that combines in every task rather than a second field shuffle
    axis = tm.time_axis(raw, RUN_KEYS)
    rows = tm.with_month_weight(rows)
    return tm.period_means(rows, axis, RUN_KEYS, FIELD_CELL_KEYS, [variable], period)


def yearly_means_job(spark: SparkSession, tables_dir: str, variable: str = "vmo") -> DataFrame:
    """Day-weighted mean per calendar year and cell; gaps count as zero."""
    out = _period_means(spark, tables_dir, variable, "year")
    return out.select(*RUN_KEYS, F.col("period").alias("year"), "k", "j", "i",
                      F.col(variable).alias("value"))


YEARLY_MEANS_SQL = f"""
WITH {CLEAN_FIELD_CTE},
ax AS (SELECT {RUN}, year, sum(w) AS wt FROM (SELECT DISTINCT {RUN}, year, month, w FROM frw)
       GROUP BY ALL),
s AS (SELECT {RUN}, year, k, j, i, coalesce(sum(CAST(vmo AS DOUBLE) * w), 0.0) AS num
      FROM frw GROUP BY ALL)
SELECT s.source_id, s.experiment_id, s.member_id, s.year, s.k, s.j, s.i, num / wt AS value
FROM s JOIN ax USING ({RUN}, year)
"""


def month_climatology_job(spark: SparkSession, tables_dir: str, variable: str = "thetao",
                          first_year: int | None = None, n_years: int | None = None) -> DataFrame:
    """Day-weighted mean per calendar month with the mean month length."""
    out = _period_means(spark, tables_dir, variable, "month", first_year, n_years)
    return out.select(*RUN_KEYS, F.col("period").alias("month"), "k", "j", "i",
                      F.col(variable).alias("value"), "mean_days_in_month")


MONTH_CLIMATOLOGY_SQL = f"""
WITH {CLEAN_FIELD_CTE},
ax AS (SELECT {RUN}, month, sum(w) AS wt, avg(w) AS md
       FROM (SELECT DISTINCT {RUN}, year, month, w FROM frw) GROUP BY ALL),
s AS (SELECT {RUN}, month, k, j, i, coalesce(sum(CAST(thetao AS DOUBLE) * w), 0.0) AS num
      FROM frw GROUP BY ALL)
SELECT s.source_id, s.experiment_id, s.member_id, s.month, s.k, s.j, s.i,
       num / wt AS value, md AS mean_days_in_month
FROM s JOIN ax USING ({RUN}, month)
"""


def season_climatology_job(spark: SparkSession, tables_dir: str, variable: str = "so",
                           first_year: int | None = None, n_years: int | None = None) -> DataFrame:
    """Day-weighted mean per season (DJF, MAM, JJA, SON) with the mean month length."""
    out = _period_means(spark, tables_dir, variable, "season", first_year, n_years)
    return out.select(*RUN_KEYS, F.col("period").alias("season"), "k", "j", "i",
                      F.col(variable).alias("value"), "mean_days_in_month")


SEASON_CLIMATOLOGY_SQL = f"""
WITH {CLEAN_FIELD_CTE},
frs AS (SELECT *, {season_sql()} AS season FROM frw),
ax AS (SELECT {RUN}, season, sum(w) AS wt, avg(w) AS md
       FROM (SELECT DISTINCT {RUN}, year, month, w, season FROM frs) GROUP BY ALL),
s AS (SELECT {RUN}, season, k, j, i, coalesce(sum(CAST(so AS DOUBLE) * w), 0.0) AS num
      FROM frs GROUP BY ALL)
SELECT s.source_id, s.experiment_id, s.member_id, s.season, s.k, s.j, s.i,
       num / wt AS value, md AS mean_days_in_month
FROM s JOIN ax USING ({RUN}, season)
"""


def rolling_mean_weighted_job(spark: SparkSession, tables_dir: str, variable: str = "vmo",
                              n: int = 12) -> DataFrame:
    """Trailing day-weighted mean over n months per cell, strict about gaps."""
    rows = tm.with_month_weight(_clean_fields(spark, tables_dir, [variable]))
    out = tm.rolling_mean_weighted(rows, FIELD_CELL_KEYS, [variable], n)
    return out.select(*RUN_KEYS, "year", "month", "k", "j", "i", F.col(variable).alias("value"))


ROLLING_MEAN_WEIGHTED_SQL = f"""
WITH {CLEAN_FIELD_CTE},
t AS (SELECT *, 12 * year + month - 1 AS t_idx FROM frw)
SELECT {RUN}, year, month, k, j, i,
  CASE WHEN count(vmo) OVER win = 12
       THEN sum(CAST(vmo AS DOUBLE) * w) OVER win / sum(w) OVER win END AS value
FROM t
WINDOW win AS (PARTITION BY {RUN}, k, j, i ORDER BY t_idx RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""


def last_n_years_job(spark: SparkSession, tables_dir: str, experiment_id: str = "piControl",
                     n_years: int = 30, source_id: str = "KELP-ESM1-0") -> DataFrame:
    """Per member, the trailing window of N years ending at its last umo year."""
    filters = {"experiment_id": experiment_id, "source_id": source_id}
    rows = field_rows(spark, tables_dir, filters=filters,
                      variables=["umo"]).distinct()
    return last_n_years(rows, n_years).select("member_id", "first_year", "last_year", "n_rows")


def last_n_years(rows: DataFrame, n_years: int, run_keys=RUN_KEYS) -> DataFrame:
    """Window bounds and row counts per run from distinct field rows.

    Both aggregates are grouped by run only and combine partially before the
    shuffle, so a run holding a third of all rows is still one small group per
    task; the per-run bounds (one row per run) are joined back to the rows.
    """
    last = (rows.where(F.col("umo").isNotNull()).groupBy(*run_keys)
            .agg(F.max("year").alias("last_year"))
            .withColumn("first_year", F.col("last_year") - F.lit(n_years - 1)))
    counted = (rows.join(run_table(last), list(run_keys))
               .where(F.col("year").between(F.col("first_year"), F.col("last_year")))
               .groupBy(*run_keys).agg(F.count(F.lit(1)).alias("n_rows")))
    return (last.join(counted, list(run_keys), "left")
            .select(*run_keys, "first_year", "last_year",
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


LAST_N_YEARS_SQL = f"""
WITH {CLEAN_FIELD_CTE},
p AS (SELECT * FROM frw WHERE experiment_id = 'piControl'),
l AS (SELECT member_id, max(year) AS last_year FROM p WHERE umo IS NOT NULL GROUP BY ALL)
SELECT l.member_id, l.last_year - 29 AS first_year, l.last_year,
       (SELECT count(*) FROM p WHERE p.member_id = l.member_id
          AND p.year BETWEEN l.last_year - 29 AND l.last_year) AS n_rows
FROM l
"""


# ------------------------------------------------------------------------- wind

def wind_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3-hourly wind with its month, NaN as NULL, exact repeats once (copies share
    (ts, j, i)). Repeats are removed within a cell's month, at most 248 samples."""
    from oceangrid.functions.labels import with_nan_as_null
    rows = with_nan_as_null(read_table(spark, tables_dir, "wind_3h"), ["uas", "vas"])
    rows = rows.withColumn("month_end", F.last_day(F.to_date("ts")))
    return distinct_per_cell(rows, ["j", "i", "month_end"], ["ts", "j", "i", "month_end"])


def month_grid(spark: SparkSession, cells: DataFrame, ts_bounds: tuple) -> DataFrame:
    """Every cell times every calendar month from the first to the last month.

    The two bounds are scalars read once; each cell row expands to its months,
    so no join is needed to build the grid.
    """
    first, last = ts_bounds
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"),
                        F.expr("INTERVAL 1 MONTH"))
    return cells.select("j", "i", F.explode(months).alias("_m")).select(
        F.last_day("_m").alias("month_end"), "j", "i")


def _ts_bounds(rows: DataFrame) -> tuple:
    """First and last month of the samples, as two scalars."""
    r = rows.agg(F.trunc(F.min("ts"), "month").alias("a"),
                 F.trunc(F.max("ts"), "month").alias("b")).first()
    return r["a"], r["b"]


def resample_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain monthly means of uas and vas per cell, labelled by the month's last day."""
    rows = wind_rows(spark, tables_dir)
    monthly = (rows.groupBy("j", "i", "month_end")
               .agg(F.avg(F.col("uas").cast("double")).alias("uas"),
                    F.avg(F.col("vas").cast("double")).alias("vas")))
    bounds = _ts_bounds(read_table(spark, tables_dir, "wind_3h"))
    if bounds[0] is None:
        return monthly
    grid = month_grid(spark, rows.select("j", "i").distinct(), bounds)
    return grid.join(monthly, ["month_end", "j", "i"], "left").select(
        "month_end", "j", "i", "uas", "vas")


_WIND_CTE = f"""
wr AS (SELECT DISTINCT ts, j, i, {nan_null('uas')} AS uas, {nan_null('vas')} AS vas FROM wind_3h),
b AS (SELECT date_trunc('month', min(ts)) AS a, date_trunc('month', max(ts)) AS z FROM wr),
cells AS (SELECT DISTINCT j, i FROM wr),
months AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
           FROM b, unnest(generate_series(b.a, b.z, INTERVAL 1 MONTH)) AS t(m)),
grid AS (SELECT month_end, j, i FROM months, cells)
"""

RESAMPLE_MONTHLY_SQL = f"""
WITH {_WIND_CTE},
agg AS (SELECT CAST(last_day(CAST(ts AS DATE)) AS DATE) AS month_end, j, i,
        avg(CAST(uas AS DOUBLE)) AS uas, avg(CAST(vas AS DOUBLE)) AS vas FROM wr GROUP BY ALL)
SELECT g.month_end, g.j, g.i, agg.uas, agg.vas FROM grid g LEFT JOIN agg USING (month_end, j, i)
"""


def wind_squared_monthly(rows: DataFrame) -> DataFrame:
    """Monthly mean of uas^2 + vas^2 over samples where both are present."""
    if "month_end" not in rows.columns:
        rows = rows.withColumn("month_end", F.last_day(F.to_date("ts")))
    sq = F.col("uas").cast("double") * F.col("uas") + F.col("vas").cast("double") * F.col("vas")
    return (rows.where(F.col("uas").isNotNull() & F.col("vas").isNotNull())
            .groupBy("j", "i", "month_end")
            .agg(F.avg(sq).alias("u2"), F.count(F.lit(1)).alias("n")))


def wind_squared_monthly_job(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Monthly mean squared wind speed per cell on the full month grid,
    written as a product partitioned by year and read back."""
    from oceangrid.session import scratch_dir
    rows = wind_rows(spark, tables_dir)
    monthly = wind_squared_monthly(rows)
    bounds = _ts_bounds(read_table(spark, tables_dir, "wind_3h"))
    grid = month_grid(spark, rows.select("j", "i").distinct(), bounds)
    out = grid.join(monthly, ["month_end", "j", "i"], "left").select("month_end", "j", "i", "u2")
    target = out_dir or scratch_dir(spark, "wind_squared_monthly")
    (out.withColumn("year", F.year("month_end"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(target))
    return spark.read.parquet(target).select("month_end", "j", "i", "u2")


WIND_SQUARED_MONTHLY_SQL = f"""
WITH {_WIND_CTE},
agg AS (SELECT CAST(last_day(CAST(ts AS DATE)) AS DATE) AS month_end, j, i,
        avg(CAST(uas AS DOUBLE) * uas + CAST(vas AS DOUBLE) * vas) AS u2
        FROM wr WHERE uas IS NOT NULL AND vas IS NOT NULL GROUP BY ALL)
SELECT g.month_end, g.j, g.i, agg.u2 FROM grid g LEFT JOIN agg USING (month_end, j, i)
"""
