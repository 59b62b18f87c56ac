"""Scans and writers: newest-version scans, product writes, the tiled
mixed-layer export and array-block decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions import calendar as cal
from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators.products import write_columns_as_products
from oceangrid.plans.sql_fragments import CLEAN_FIELD_CTE, FIELD_VALUES, nan_null
from oceangrid.session import scratch_dir
from oceangrid.sources.blocks import blocks_to_cells
from oceangrid.sources.fields import facet_filter, field_rows
from oceangrid.sources.tables import FIELD_VARIABLES, RUN_KEYS, read_table

DEFAULT_MODEL = "KELP-ESM1-0"
EXAMPLE_SELECTION = {"source_id": DEFAULT_MODEL, "experiment_id": "historical",
                     "member_id": ["r1i1p1f1", "r2i1p1f1", "r3i1p1f1"]}


def scan_latest(spark: SparkSession, tables_dir: str, filters: dict) -> DataFrame:
    """Field rows of a facet selection in its newest version only.

    The newest version is the greatest version string over the whole
    selection. The facet predicates reach the Parquet scan, so only the
    selected runs are read; an empty selection is an error.
    """
    raw = read_table(spark, tables_dir, "field_monthly").where(facet_filter(filters))
    latest = raw.select("version").distinct().agg(F.max("version").alias("v")).first()["v"]
    if latest is None:
        raise ValueError(f"no field rows match the selection {filters}")
    rows = with_nan_as_null(raw.where(F.col("version") == latest), FIELD_VARIABLES)
    return rows.distinct()


def scan_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field rows of three historical members in their newest version."""
    rows = scan_latest(spark, tables_dir, EXAMPLE_SELECTION)
    return rows.select(*RUN_KEYS, "version", "year", "month", "k", "j", "i", "calendar", *FIELD_VARIABLES)


SCAN_LATEST_SQL = f"""
WITH s AS (SELECT * FROM field_monthly WHERE source_id = '{DEFAULT_MODEL}' AND experiment_id = 'historical'
           AND member_id IN ('r1i1p1f1', 'r2i1p1f1', 'r3i1p1f1'))
SELECT DISTINCT source_id, experiment_id, member_id, version, year, month, k, j, i, calendar,
       {", ".join(f"{nan_null(v)} AS {v}" for v in FIELD_VALUES)}
FROM s WHERE version = (SELECT max(version) FROM s)
"""


def write_product_job(spark: SparkSession, tables_dir: str, window: str = "2010-2019",
                      rewrite_member: str = "r1i1p1f1") -> DataFrame:
    """Write every run's field rows as products, rewrite one member's products,
    and read the whole folder back: the rewrite must leave the rest untouched."""
    rows = field_rows(spark, tables_dir).distinct().withColumn("window", F.lit(window))
    target, run, step = scratch_dir(spark, "field-products"), [*RUN_KEYS, "window"], ["year", "month", "k", "j", "i"]
    for part in (rows, rows.where(F.col("member_id") == rewrite_member)):
        write_columns_as_products(spark, part, target, [*run, *step], FIELD_VARIABLES, run, sort_by=step)
    back = spark.read.parquet(target)
    return back.select(*RUN_KEYS, "window", "variable", "year", "month", "k", "j", "i", "value")


WRITE_PRODUCT_SQL = f"""
WITH {CLEAN_FIELD_CTE},
long AS (FROM fr UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(FIELD_VALUES)})))
SELECT source_id, experiment_id, member_id, '2010-2019' AS window, variable, year, month, k, j, i, value
FROM long
"""


def mld_series_export(spark: SparkSession, tables_dir: str, source_id: str, tile_j: int,
                      tile_i: int, target: str) -> DataFrame:
    """Rewrite a model's whole mixed-layer series so that each spatial tile
    holds all its time steps, each member's ordered by j, i, then time within a tile.

    Rows are split into ranges of cells, sized by the data: a small tile is one
    file however many members there are, and a large one is split between cells.
    """
    raw = read_table(spark, tables_dir, "surface_monthly").where(F.col("source_id") == source_id)
    rows = with_nan_as_null(raw, ["mlotst"]).distinct()
    out = (rows.withColumn("t_idx", cal.t_idx())
           .withColumn("tile_j", F.floor(F.col("j") / tile_j).cast("int"))
           .withColumn("tile_i", F.floor(F.col("i") / tile_i).cast("int")))
    (out.repartitionByRange("tile_j", "tile_i", "j", "i")
     .sortWithinPartitions("tile_j", "tile_i", "j", "i", "t_idx", "experiment_id", "member_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("tile_j", "tile_i").parquet(target))
    return spark.read.parquet(target)


def mld_series_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole mixed-layer series of the model rewritten in 2 x 2 tiles."""
    back = mld_series_export(spark, tables_dir, DEFAULT_MODEL, 2, 2, scratch_dir(spark, "mld-tiles"))
    return back.select("experiment_id", "member_id", "tile_j", "tile_i", "j", "i", "year", "month",
                       "t_idx", "mlotst")


MLD_SERIES_EXPORT_SQL = f"""
SELECT DISTINCT experiment_id, member_id, CAST(j // 2 AS INTEGER) AS tile_j, CAST(i // 2 AS INTEGER) AS tile_i,
       j, i, year, month, CAST(12 * year + month - 1 AS INTEGER) AS t_idx, {nan_null('mlotst')} AS mlotst
FROM surface_monthly WHERE source_id = '{DEFAULT_MODEL}'
"""


def blocks_to_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every array block expanded to one row per cell."""
    return blocks_to_cells(read_table(spark, tables_dir, "array_blocks"))
