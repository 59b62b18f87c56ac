"""Opening model output by catalog facets, and choosing and renaming its variables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators.catalog import listed_months
from oceangrid.operators.products import write_products
from oceangrid.operators.selection import rename_variables, select_variables
from oceangrid.plans.sql_fragments import FIELD_VALUES, nan_null
from oceangrid.sources.fields import FIELD_ROW_KEYS, facet_filter, run_table
from oceangrid.sources.tables import EDDY_VARIABLES, FIELD_VARIABLES, RUN_KEYS, read_table

EXAMPLE_FACETS = {"source_id": "KELP-ESM1-0", "experiment_id": ["historical", "ssp370"],
                  "member_id": ["r1i1p1f1", "r2i1p1f1"], "variable_id": ["thetao", "so", "umo"]}
RAW_VARIABLES = [*EDDY_VARIABLES, "temp", "salt"]


def store_by_run(fields: DataFrame, path: str) -> None:
    """Store field rows in one folder for each version of each run.

    Readers use the table like any other; jobs that need some runs open only
    their files. Large runs are split over several files.
    """
    write_products(fields.sparkSession, fields, path, keys=[*RUN_KEYS, "version"], sort_by=["year", "month", "k", "j", "i"])


def selected_values(spark: SparkSession, tables_dir: str, filters: Mapping[str, object]) -> DataFrame:
    """Field values that the catalog files matching all `filters` hold, one row a value.

    A file holds its variable, in its version of its run, for the months of its
    time range. All matching versions are opened. Only the variables held are
    read. Filters on the run or version reach the scan of the fields; the
    others act through a join with the months held, a table without cells.
    Where the fields are stored by run (see `store_by_run`), that join also
    names the files to read, so those of other runs stay closed.
    """
    files = read_table(spark, tables_dir, "file_catalog").where(
        facet_filter(filters) & F.col("variable_id").isin(FIELD_VARIABLES))
    version = [*RUN_KEYS, "version"]
    held = run_table(listed_months(files, [*version, "variable_id"]).groupBy(*version, "year", "month")
                     .agg(F.array_sort(F.collect_set("variable_id")).alias("held")))
    names = [r[0] for r in held.select(F.explode("held")).distinct().collect()]  # at most all field variables
    variables = [v for v in FIELD_VARIABLES if v in names] or FIELD_VARIABLES[:1]
    of_runs = {facet: wanted for facet, wanted in filters.items() if facet in version}
    rows = read_table(spark, tables_dir, "field_monthly").where(facet_filter(of_runs))
    # the filter on `held` holds for all its rows; it lets the planner prune partitions by them
    rows = rows.select(*FIELD_ROW_KEYS, *variables).join(held.where(F.size("held") > 0), [*version, "year", "month"])
    rows = with_nan_as_null(rows, variables).distinct()
    values = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in variables])
    return rows.select(*FIELD_ROW_KEYS, F.explode(F.filter(
        values, lambda x: F.array_contains("held", x["variable"]))).alias("_v")).select(
        *version, "_v.variable", "year", "month", "k", "j", "i", "_v.value")


def scan_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature, salinity and eastward transport of two members, opened through the catalog."""
    return selected_values(spark, tables_dir, EXAMPLE_FACETS)


SCAN_SELECTION_SQL = f"""
WITH files AS (SELECT source_id, experiment_id, member_id, version, variable_id,
               TRY_CAST(time_range[1:6] AS INTEGER) AS first, TRY_CAST(time_range[8:13] AS INTEGER) AS last
               FROM file_catalog WHERE source_id = 'KELP-ESM1-0' AND experiment_id IN ('historical', 'ssp370')
               AND member_id IN ('r1i1p1f1', 'r2i1p1f1') AND variable_id IN ('thetao', 'so', 'umo')
               AND regexp_matches(time_range, '^[0-9]{{6}}-[0-9]{{6}}$')),
rows AS (SELECT DISTINCT source_id, experiment_id, member_id, version, year, month, k, j, i,
         {", ".join(f"{nan_null(v)} AS {v}" for v in FIELD_VALUES)} FROM field_monthly),
long AS (FROM rows UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(FIELD_VALUES)})))
SELECT source_id, experiment_id, member_id, version, variable, year, month, k, j, i, value FROM long l
WHERE EXISTS (SELECT 1 FROM files f WHERE f.source_id = l.source_id AND f.experiment_id = l.experiment_id
              AND f.member_id = l.member_id AND f.version = l.version AND f.variable_id = l.variable
              AND l.year * 100 + l.month BETWEEN f.first AND f.last)
"""


def raw_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_nan_as_null(read_table(spark, tables_dir, "eddy_yearly"), RAW_VARIABLES)


def select_variables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yearly output without temperature, salinity and mixed-layer depth."""
    return select_variables(raw_output(spark, tables_dir), drop=["temp", "salt", "mld"])


_DIMENSIONS = "source_id, experiment_id, member, year, month, k, j, i"

SELECT_VARIABLES_SQL = f"""
SELECT {_DIMENSIONS}, {", ".join(f"{nan_null(v)} AS {v}" for v in EDDY_VARIABLES)} FROM eddy_yearly
"""


def rename_variables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yearly output with temperature and salinity under their standard names."""
    return rename_variables(raw_output(spark, tables_dir), {"temp": "thetao", "salt": "so"})


RENAME_VARIABLES_SQL = f"""
SELECT {_DIMENSIONS}, {", ".join(f"{nan_null(v)} AS {v}" for v in EDDY_VARIABLES)},
       {nan_null("temp")} AS thetao, {nan_null("salt")} AS so FROM eddy_yearly
"""
