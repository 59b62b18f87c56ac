"""Declared schemas of the input tables, and readers that use them.

Every job reads its tables with a declared schema rather than an inferred one,
so a file with a drifting type fails loudly at read time and Spark does not
have to open files just to learn their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from oceangrid.session import keep_tasks_small, size_shuffles

S, I, L, F, D = T.StringType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()
TS_NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Value columns of the monthly 3-D field table, in storage order.
FIELD_VARIABLES = ["umo", "vmo", "uo", "vo", "thetao", "so", "agessc"]
# The four parameterised eddy transports kept in the decade archive.
EDDY_VARIABLES = ["tx_trans_gm", "ty_trans_gm", "tx_trans_submeso", "ty_trans_submeso"]
# Identity of one model run (one ensemble member of one experiment).
RUN_KEYS = ["source_id", "experiment_id", "member_id"]

SCHEMAS: dict[str, T.StructType] = {
    "field_monthly": _schema(
        ("source_id", S), ("experiment_id", S), ("member_id", S), ("version", S),
        ("year", I), ("month", I), ("k", I), ("j", I), ("i", I), ("calendar", S),
        *[(v, F) for v in FIELD_VARIABLES]),
    "surface_monthly": _schema(
        ("source_id", S), ("experiment_id", S), ("member_id", S),
        ("year", I), ("month", I), ("j", I), ("i", I), ("mlotst", F)),
    "grid_cells": _schema(
        ("source_id", S), ("k", I), ("j", I), ("i", I), ("lev", D), ("dht", F),
        ("lon", D), ("lat", D),
        ("lon_v0", D), ("lon_v1", D), ("lon_v2", D), ("lon_v3", D),
        ("lat_v0", D), ("lat_v1", D), ("lat_v2", D), ("lat_v3", D),
        ("areacello", F), ("volcello", F)),
    "file_catalog": _schema(
        ("path", S), ("source_id", S), ("experiment_id", S), ("member_id", S),
        ("table_id", S), ("variable_id", S), ("grid_label", S), ("version", S),
        ("time_range", S), ("frequency", S), ("realm", S), ("file_type", S)),
    "cmip5_catalog": _schema(
        ("path", S), ("model", S), ("experiment", S), ("ensemble", S),
        ("variable", S), ("table", S), ("frequency", S), ("realm", S), ("version", S)),
    "raw_files": _schema(
        ("path", S), ("name", S), ("model", S), ("description", S),
        ("frequency", S), ("start_date", S), ("variable", S)),
    "density_transport": _schema(
        ("run_name", S), ("year", I), ("month", I), ("k", I), ("j", I), ("i", I),
        ("ty_trans_rho", F), ("ty_trans_rho_gm", F)),
    "eddy_yearly": _schema(
        ("source_id", S), ("experiment_id", S), ("member", S),
        ("year", I), ("month", I), ("k", I), ("j", I), ("i", I),
        *[(v, F) for v in EDDY_VARIABLES], ("temp", F), ("salt", F)),
    "file_inventory": _schema(("path", S), ("length", L), ("modified", TS_NTZ)),
    "wind_3h": _schema(("ts", TS_NTZ), ("j", I), ("i", I), ("uas", F), ("vas", F)),
    "age_ensemble": _schema(
        ("source_id", S), ("experiment_id", S), ("member", I), ("ti", I),
        ("k", I), ("j", I), ("i", I), ("age", D), ("adjointage", D)),
    "array_blocks": _schema(
        ("run_name", S), ("variable", S),
        ("origin_t", I), ("origin_k", I), ("origin_j", I), ("origin_i", I),
        ("shape_t", I), ("shape_k", I), ("shape_j", I), ("shape_i", I),
        ("values", T.BinaryType()), ("fill_value", F)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    The session's shuffle partition count is raised if the table needs more,
    and its tasks are kept small enough for their memory.
    """
    keep_tasks_small(spark, "spark.sql.files.maxPartitionBytes")
    keep_tasks_small(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    size_shuffles(spark, table_path(tables_dir, name))
    return table
