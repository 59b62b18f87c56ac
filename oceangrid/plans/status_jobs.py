"""What is there, what is missing and how runs behave: expected products, build
stages, gaps between catalog and fields, drift of runs, change between experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions.calendar import month_span_label_col
from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators import audit as au
from oceangrid.operators import catalog as cat
from oceangrid.operators import temporal as tm
from oceangrid.operators.joins import broadcast_if_small
from oceangrid.plans.pipelines import clean_field_rows
from oceangrid.plans.sql_fragments import CLEAN_FIELD_CTE, FIELD_VALUES, nan_null
from oceangrid.sources.fields import FIELD_CELL_KEYS, latest_version_rows, newest_versions
from oceangrid.sources.tables import FIELD_VARIABLES, RUN_KEYS, read_table

CLIMATOLOGY_VARIABLES = ["umo", "vmo", "mlotst", "thetao", "so", "uo", "vo"]
MANIFEST_WINDOWS = [1990, 2030, 2090]
BUILD_WINDOWS = [1850, 1990, 2030, 2090]
N_MEMBERS = 40
DRIFT_VARIABLES = ["thetao", "so", "agessc"]
_RUN = "source_id, experiment_id, member_id"


# ------------------------------------------------------------ expected products

def expected_products(listing: DataFrame, windows: Sequence[int], n_members: int,
                      variables: Sequence[str]) -> DataFrame:
    """Every climatology product of every model in the product tree, with its listed length."""
    models = (listing.select(F.regexp_extract("path", "^/products/([^/]+)/", 1).alias("source_id"))
              .where("source_id != ''").distinct())
    wanted = (models.withColumn("member", F.explode(F.sequence(F.lit(1), F.lit(n_members))))
              .withColumn("first_year", F.explode(F.array(*[F.lit(y) for y in windows])))
              .withColumn("variable", F.explode(F.array(*[F.lit(v) for v in variables])))
              .select("source_id", au.window_experiment("first_year").alias("experiment_id"),
                      F.format_string("r%di1p1f1", "member").alias("member_id"),
                      month_span_label_col("first_year").alias("window"), "variable"))
    wanted = wanted.withColumn("path", F.format_string(
        "/products/%s/%s/%s/%s/cyclo_%s.nc", "source_id", "experiment_id", "member_id", "window", "variable"))
    listed = listing.groupBy("path").agg(F.max("length").alias("length"))
    return wanted.join(listed, "path", "left").select(
        *RUN_KEYS, "window", "variable", "path", "length",
        F.coalesce(F.col("length") > 0, F.lit(False)).alias("present"))


def product_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every climatology product expected of 40 members and three windows, and whether it is there."""
    return expected_products(read_table(spark, tables_dir, "file_inventory"), MANIFEST_WINDOWS, N_MEMBERS,
                             CLIMATOLOGY_VARIABLES)


_WINDOW_SQL = ("CASE WHEN y < 2010 THEN 'historical' ELSE 'ssp370' END AS experiment_id, "
               "'Jan' || y || '-Dec' || (y + 9) AS \"window\"")

PRODUCT_MANIFEST_SQL = f"""
WITH models AS (SELECT DISTINCT split_part(path, '/', 3) AS source_id FROM file_inventory
                WHERE regexp_matches(path, '^/products/[^/]+/')),
m AS (SELECT source_id, {_WINDOW_SQL}, 'r' || r.range || 'i1p1f1' AS member_id, variable
      FROM models, unnest({MANIFEST_WINDOWS}) t(y), range(1, {N_MEMBERS + 1}) r,
           unnest({CLIMATOLOGY_VARIABLES}) v(variable)),
p AS (SELECT *, concat_ws('/', '/products', source_id, experiment_id, member_id, "window",
                          'cyclo_' || variable || '.nc') AS path FROM m),
l AS (SELECT path, max(length) AS length FROM file_inventory GROUP BY path)
SELECT {_RUN}, "window", variable, path, length, coalesce(length > 0, false) AS present FROM p LEFT JOIN l USING (path)
"""


# ----------------------------------------------------------------- build stages

def build_status(catalog: DataFrame, listing: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Per eligible member and window: files of each stage present, and the first stage that lacks one."""
    eligible = cat.eligible_members(catalog, [sorted(set(cat.TRANSPORT_SET) | set(cat.VELOCITY_SET))])
    folders = (eligible.select(*RUN_KEYS, F.explode(F.array(*[F.lit(y) for y in windows])).alias("first_year"))
               .where(F.col("experiment_id") == au.window_experiment("first_year"))
               .withColumn("window", month_span_label_col("first_year")))
    stages = {"climatology": [f"cyclo_{v}.nc" for v in CLIMATOLOGY_VARIABLES],
              "matrix": [f"matrix_{m:02d}.jld2" for m in range(1, 13)],
              "stepper": [f"stepper_{m:02d}.jld2" for m in range(1, 13)]}
    files = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("name"))
                      for stage, names in stages.items() for name in names])
    wanted = folders.withColumn("file", F.explode(files)).withColumn("path", F.format_string(
        "/products/%s/%s/%s/%s/%s", "source_id", "experiment_id", "member_id", "window", "file.name"))
    here = F.col("_here").isNotNull()
    counts = wanted.join(au.present_paths(listing), "path", "left").groupBy(*RUN_KEYS, "window").agg(
        *[F.count_if(here & (F.col("file.stage") == stage)).cast("int").alias(f"n_{stage}") for stage in stages])
    following = F.coalesce(*[F.when(F.col(f"n_{stage}") < len(names), stage) for stage, names in stages.items()],
                           F.lit("done"))
    return counts.withColumn("next_stage", following)


def matrix_build_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files present and next stage to run, for every eligible member and ten-year window."""
    return build_status(read_table(spark, tables_dir, "file_catalog"),
                        read_table(spark, tables_dir, "file_inventory"), BUILD_WINDOWS)


MATRIX_BUILD_STATUS_SQL = f"""
WITH el AS (SELECT {_RUN} FROM file_catalog WHERE variable_id IN
            ('umo', 'vmo', 'uo', 'vo', 'mlotst', 'thetao', 'so', 'volcello', 'areacello')
            GROUP BY ALL HAVING count(DISTINCT variable_id) = 9),
w AS (SELECT {_WINDOW_SQL} FROM unnest({BUILD_WINDOWS}) t(y)),
f AS (SELECT DISTINCT path, parse_filename(path) AS name, parse_dirpath(path) AS folder
      FROM file_inventory WHERE length > 0),
c AS (SELECT {_RUN}, "window",
      count(*) FILTER (regexp_matches(name, '^cyclo_({"|".join(CLIMATOLOGY_VARIABLES)})[.]nc$')) AS a,
      count(*) FILTER (regexp_matches(name, '^matrix_(0[1-9]|1[0-2])[.]jld2$')) AS b,
      count(*) FILTER (regexp_matches(name, '^stepper_(0[1-9]|1[0-2])[.]jld2$')) AS c
      FROM el JOIN w USING (experiment_id)
      LEFT JOIN f ON folder = concat_ws('/', '/products', source_id, experiment_id, member_id, "window") GROUP BY ALL)
SELECT {_RUN}, "window", CAST(a AS INTEGER) AS n_climatology, CAST(b AS INTEGER) AS n_matrix,
       CAST(c AS INTEGER) AS n_stepper,
       CASE WHEN a < 7 THEN 'climatology' WHEN b < 12 THEN 'matrix' WHEN c < 12 THEN 'stepper' ELSE 'done' END
       AS next_stage FROM c
"""


# --------------------------------------------------- gaps between catalog and fields

def data_gaps(catalog: DataFrame, fields: DataFrame) -> DataFrame:
    """Months that the catalog lists without values, or that have values without being listed.

    Both sides count only their newest versions, and only runs that both know.
    The fields are first reduced to one row per run and month.
    """
    keys = [*RUN_KEYS, "variable_id"]
    files = catalog.where((F.col("table_id") == "Omon") & F.col("variable_id").isin(FIELD_VARIABLES))
    files = files.join(newest_versions(files, keys), [*keys, "version"], "left_semi")
    present = [F.bool_or(F.col(v).isNotNull() & ~F.isnan(v)).alias(v) for v in FIELD_VARIABLES]
    months = broadcast_if_small(latest_version_rows(fields, fields).groupBy(*RUN_KEYS, "year", "month").agg(*present))
    held = months.unpivot([*RUN_KEYS, "year", "month"], FIELD_VARIABLES, "variable", "has_value").join(
        catalog.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_semi")
    listed = listed_in(files, keys).join(months.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_semi")
    finding = (F.when(F.col("listed") & F.col("has_value").isNull(), "absent")
               .when(F.col("listed") & ~F.col("has_value"), "empty")
               .when(F.col("listed").isNull() & F.col("has_value"), "unlisted"))
    return (listed.join(held, [*RUN_KEYS, "variable", "year", "month"], "full_outer")
            .select(*RUN_KEYS, "variable", "year", "month", finding.alias("finding")).where("finding IS NOT NULL"))


def listed_in(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (cat.listed_months(files, keys).withColumnRenamed("variable_id", "variable")
            .withColumn("listed", F.lit(True)))


def catalog_data_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which the catalog and the monthly fields disagree."""
    return data_gaps(read_table(spark, tables_dir, "file_catalog"), read_table(spark, tables_dir, "field_monthly"))


_VALUES = ", ".join(FIELD_VALUES)

CATALOG_DATA_GAPS_SQL = f"""
WITH {CLEAN_FIELD_CTE},
both_know AS (SELECT {_RUN} FROM file_catalog INTERSECT SELECT {_RUN} FROM field_monthly),
om AS (SELECT *, max(version) OVER (PARTITION BY {_RUN}, variable_id) AS newest FROM file_catalog
       WHERE table_id = 'Omon' AND variable_id IN ({", ".join(f"'{v}'" for v in FIELD_VALUES)})),
sp AS (SELECT DISTINCT {_RUN}, variable_id AS variable,
       TRY_CAST(time_range[1:4] AS INT) * 12 + TRY_CAST(time_range[5:6] AS INT) - 1 AS a,
       TRY_CAST(time_range[8:11] AS INT) * 12 + TRY_CAST(time_range[12:13] AS INT) AS b
       FROM om WHERE version = newest AND regexp_matches(time_range, '^[0-9]{{6}}-[0-9]{{6}}$')),
li AS (SELECT DISTINCT {_RUN}, variable, unnest(range(a, b)) AS t FROM sp),
lo AS (FROM fr UNPIVOT INCLUDE NULLS (x FOR variable IN ({_VALUES}))),
fi AS (SELECT {_RUN}, variable, year * 12 + month - 1 AS t, count(x) AS n FROM lo GROUP BY ALL),
j AS (SELECT {_RUN}, variable, t, li.t IS NOT NULL AS listed, n FROM li FULL JOIN fi USING ({_RUN}, variable, t))
SELECT {_RUN}, variable, CAST(t // 12 AS INTEGER) AS year, CAST(t % 12 + 1 AS INTEGER) AS month,
       CASE WHEN NOT listed THEN 'unlisted' WHEN n IS NULL THEN 'absent' ELSE 'empty' END AS finding
FROM j JOIN both_know USING ({_RUN}) WHERE listed = (coalesce(n, 0) = 0)
"""


# --------------------------------------------------------------------- run drift

def run_drift(spark: SparkSession, tables_dir: str, variables: Sequence[str]) -> DataFrame:
    """Whole-ocean yearly means of each run, their mean and their trend per century.

    A yearly mean weighs every value by cell volume and month length. Months are
    summed per cell before the volumes are joined, on the shuffle that removed
    repeated rows.
    """
    rows = tm.with_month_weight(clean_field_rows(spark, tables_dir, None, variables=variables))
    cells = rows.groupBy(*FIELD_CELL_KEYS, "year").agg(
        *[F.sum(F.col(v).cast("double") * F.col("w")).alias(v) for v in variables],
        *[F.sum(F.when(F.col(v).isNotNull(), F.col("w"))).alias(f"{v}_w") for v in variables])
    volumes = with_nan_as_null(read_table(spark, tables_dir, "grid_cells"), ["volcello"]).select(
        "source_id", "k", "j", "i", F.col("volcello").cast("double").alias("volume"))
    yearly = cells.join(broadcast_if_small(volumes), ["source_id", "k", "j", "i"]).groupBy(*RUN_KEYS, "year").agg(
        *[F.try_divide(F.sum(F.col(v) * F.col("volume")), F.sum(F.col(f"{v}_w") * F.col("volume"))).alias(v)
          for v in variables])
    series = yearly.unpivot([*RUN_KEYS, "year"], list(variables), "variable", "y").where("y IS NOT NULL")
    return series.groupBy(*RUN_KEYS, "variable").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").alias("n_years"),
        F.avg("y").alias("mean"),
        F.when(F.count("*") > 1, F.regr_slope("y", F.col("year").cast("double")) * 100).alias("trend"))


def run_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and trend of every run's temperature, salinity and water age."""
    return run_drift(spark, tables_dir, DRIFT_VARIABLES)


RUN_DRIFT_SQL = f"""
WITH {CLEAN_FIELD_CTE},
g AS (SELECT source_id, k, j, i, CAST({nan_null("volcello")} AS DOUBLE) AS v FROM grid_cells),
lo AS (FROM (SELECT {_RUN}, year, k, j, i, w, {", ".join(DRIFT_VARIABLES)} FROM frw)
       UNPIVOT (x FOR variable IN ({", ".join(DRIFT_VARIABLES)}))),
ys AS (SELECT {_RUN}, variable, year, sum(x * v * w) / nullif(sum(v * w), 0) AS y
       FROM lo JOIN g USING (source_id, k, j, i) WHERE v IS NOT NULL GROUP BY ALL)
SELECT {_RUN}, variable, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years, avg(y) AS mean,
       CASE WHEN count(*) > 1 THEN regr_slope(y, year) * 100 END AS trend
FROM ys WHERE y IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------- change between experiments

def water_age_change(ages: DataFrame, source_id: str, variable: str, before: str, after: str) -> DataFrame:
    """Per cell, statistics over members of how their mean age differs between two experiments.

    A member counts only with a mean in both experiments.
    """
    rows = with_nan_as_null(ages.where((F.col("source_id") == source_id)
                                       & F.col("experiment_id").isin(before, after)), [variable])

    def mean_in(experiment: str):
        return F.avg(F.when(F.col("experiment_id") == experiment, F.col(variable)))

    change = rows.groupBy("k", "j", "i", "member").agg((mean_in(after) - mean_in(before)).alias("d"))
    return change.groupBy("k", "j", "i").agg(
        F.avg("d").alias("mean_change"), F.stddev_pop("d").alias("std_change"), F.min("d").alias("min_change"),
        F.max("d").alias("max_change"), F.count("d").alias("n_members"), F.count_if(F.col("d") > 0).alias("n_older"))


def water_age_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of water age from the historical to the ssp370 experiment."""
    return water_age_change(read_table(spark, tables_dir, "age_ensemble"), "KELP-ESM1-0", "age",
                            "historical", "ssp370")


WATER_AGE_CHANGE_SQL = f"""
WITH a AS (SELECT experiment_id, member, k, j, i, avg({nan_null("age")}) AS m FROM age_ensemble
           WHERE source_id = 'KELP-ESM1-0' AND experiment_id IN ('historical', 'ssp370') GROUP BY ALL),
d AS (SELECT k, j, i, member, max(m) FILTER (experiment_id = 'ssp370')
                              - max(m) FILTER (experiment_id = 'historical') AS d FROM a GROUP BY ALL)
SELECT k, j, i, avg(d) AS mean_change, stddev_pop(d) AS std_change, min(d) AS min_change, max(d) AS max_change,
       count(d) AS n_members, count(*) FILTER (d > 0) AS n_older FROM d GROUP BY ALL
"""
