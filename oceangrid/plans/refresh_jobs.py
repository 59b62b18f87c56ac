"""Keeping mean states current while new file versions arrive.

Each run's mean state is written once for every version that becomes its
newest, and logged. A refresh compares the newest versions with the log and
reads only the runs that have none yet. Products of earlier versions stay, so
a refresh can tell what it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators.commits import UNITS_PER_COMMIT, is_one_of, write_by_units
from oceangrid.operators.joins import broadcast_if_small
from oceangrid.operators.products import write_products
from oceangrid.plans.pipelines import field_means_long
from oceangrid.plans.sql_fragments import DAYS_IN_MONTH_SQL, FIELD_VALUES, nan_null
from oceangrid.session import scratch_dir
from oceangrid.sources.fields import FIELD_ROW_KEYS, newest_versions, run_table
from oceangrid.sources.run_index import VERSION_KEYS
from oceangrid.sources.tables import FIELD_VARIABLES, RUN_KEYS, read_table

TOLERANCE = 1e-6
FIRST_DELIVERY = "v20191231"


def refresh_mean_states(spark: SparkSession, fields: DataFrame, target: str,
                        runs_per_commit: int = UNITS_PER_COMMIT) -> DataFrame:
    """Write the mean state of every run in `fields` whose newest version has none under `target`.

    Returns each run's newest version, which is the one served from now on.
    After a stop, the same call writes only what is unfinished.
    """
    newest = broadcast_if_small(newest_versions(fields))

    def write(runs: list[Row]) -> None:
        rows = fields.where(is_one_of(runs, VERSION_KEYS)).select(*FIELD_ROW_KEYS, "calendar", *FIELD_VARIABLES)
        cell = [*VERSION_KEYS, "k", "j", "i"]
        # spread by cell first, so that removing copies and taking means share one shuffle of plain rows
        rows = with_nan_as_null(rows, FIELD_VARIABLES).repartition(*cell).distinct()
        write_products(spark, field_means_long(rows, cell, FIELD_VARIABLES).drop("reduction"), target,
                       keys=[*VERSION_KEYS, "variable"], sort_by=["k", "j", "i"])

    write_by_units(spark, target, newest, VERSION_KEYS, write, {"means": "newest versions"}, runs_per_commit, ends=False)
    return newest


def changed_mean_states(spark: SparkSession, target: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """What a refresh did to each run and variable, from the versions served `before` and `after` it.

    `action` is 'new', 'kept' or 'rewritten'. `n_changed` counts the cells that
    gained or lost their value, or whose value moved by more than a millionth
    of the larger one. Only the products of rewritten runs are compared.
    """
    old = before.select(*RUN_KEYS, F.col("version").alias("old"))
    runs = run_table(after.select(*VERSION_KEYS).join(old, RUN_KEYS, "left").withColumn(
        "action", F.when(F.col("old").isNull(), "new").when(F.col("old") == F.col("version"), "kept").otherwise("rewritten")))
    products = spark.read.parquet(target)
    counts = products.join(runs, VERSION_KEYS).groupBy(*VERSION_KEYS, "variable", "action").agg(
        F.count("value").alias("n_values"))
    both = runs.where("action = 'rewritten'").select(*RUN_KEYS, F.explode(F.array(
        F.struct("version", F.lit(True).alias("now")), F.struct(F.col("old").alias("version"), F.lit(False).alias("now"))
    )).alias("v")).select(*RUN_KEYS, "v.version", "v.now")
    values = products.join(run_table(both), VERSION_KEYS).groupBy(*RUN_KEYS, "variable", "k", "j", "i").agg(
        F.max(F.when(F.col("now"), F.col("value"))).alias("a"), F.max(F.when(~F.col("now"), F.col("value"))).alias("b"))
    moved = F.abs(F.col("a") - F.col("b")) > TOLERANCE * F.greatest(F.abs("a"), F.abs("b"))
    changed = values.groupBy(*RUN_KEYS, "variable").agg(
        F.count_if(F.coalesce(moved, F.col("a").isNull() != F.col("b").isNull())).alias("n_moved"))
    return counts.join(changed, [*RUN_KEYS, "variable"], "left").select(
        *RUN_KEYS, "variable", "version", "action", "n_values",
        F.when(F.col("action") == "new", F.col("n_values")).otherwise(F.coalesce("n_moved", F.lit(0)))
        .cast("long").alias("n_changed"))


def refresh_mean_states_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed in each run's mean state when the versions after 2019 arrived."""
    fields, target = read_table(spark, tables_dir, "field_monthly"), scratch_dir(spark, "served-mean-states")
    before = refresh_mean_states(spark, fields.where(F.col("version") <= FIRST_DELIVERY), target)
    after = refresh_mean_states(spark, fields, target)
    return changed_mean_states(spark, target, before, after)


REFRESH_MEAN_STATES_SQL = f"""
WITH rows AS (SELECT DISTINCT source_id, experiment_id, member_id, version, year, month, k, j, i,
              {DAYS_IN_MONTH_SQL.format(y="year", m="month", cal="calendar")} AS w,
              {", ".join(f"{nan_null(v)} AS {v}" for v in FIELD_VALUES)} FROM field_monthly),
long AS (FROM rows UNPIVOT INCLUDE NULLS (x FOR variable IN ({", ".join(FIELD_VALUES)}))),
means AS (SELECT source_id, experiment_id, member_id, version, variable, k, j, i,
          sum(CAST(x AS DOUBLE) * w) / sum(CASE WHEN x IS NOT NULL THEN w END) AS value FROM long GROUP BY ALL),
served AS (SELECT source_id, experiment_id, member_id, max(version) AS version,
           max(version) FILTER (WHERE version <= '{FIRST_DELIVERY}') AS old FROM field_monthly GROUP BY ALL),
now AS (SELECT m.*, s.old FROM means m JOIN served s USING (source_id, experiment_id, member_id, version)),
was AS (SELECT m.* FROM means m JOIN served s ON m.source_id = s.source_id AND m.experiment_id = s.experiment_id
        AND m.member_id = s.member_id AND m.version = s.old),
served_variables AS (SELECT DISTINCT source_id, experiment_id, member_id, variable, version, old FROM now),
cells AS (SELECT source_id, experiment_id, member_id, variable, now.value AS a, was.value AS b
          FROM now FULL JOIN was USING (source_id, experiment_id, member_id, variable, k, j, i))
SELECT source_id, experiment_id, member_id, variable, version,
       CASE WHEN old IS NULL THEN 'new' WHEN old = version THEN 'kept' ELSE 'rewritten' END AS action,
       count(a) AS n_values,
       count(*) FILTER (WHERE (a IS NULL) <> (b IS NULL) OR abs(a - b) > {TOLERANCE} * greatest(abs(a), abs(b))) AS n_changed
FROM served_variables JOIN cells USING (source_id, experiment_id, member_id, variable) GROUP BY ALL
"""
