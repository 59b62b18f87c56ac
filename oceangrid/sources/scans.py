"""Opening data by catalog selection or by file-name pattern."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oceangrid.sources.fields import facet_filter


def scan_selection(spark: SparkSession, catalog: DataFrame, facets: Mapping[str, object],
                   schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read every file of the catalog rows matching `facets` as one table.

    Only the selected paths reach the driver (file names, not data); the read
    then covers exactly those files, with the declared schema, and each row
    keeps the path it came from.
    """
    paths = [r["path"] for r in catalog.where(facet_filter(facets)).select("path").distinct().collect()]
    if not paths:
        raise ValueError(f"no catalogued file matches {dict(facets)}")
    reader = spark.read.schema(schema).format(fmt)
    return reader.load(paths).withColumn("source_path", F.col("_metadata.file_path"))


def scan_glob(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
              recursive: bool = False, fmt: str = "parquet") -> DataFrame:
    """Read the files under `folder` whose names match a glob `pattern`, with
    the declared schema and the path each row came from."""
    reader = (spark.read.schema(schema).format(fmt).option("pathGlobFilter", pattern)
              .option("recursiveFileLookup", str(recursive).lower()))
    return reader.load(folder).withColumn("source_path", F.col("_metadata.file_path"))


def scan_names(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read all files whose whole name below `folder` matches `pattern`.

    `*` stands for any characters but `/`, `?` for one; everything else stands
    for itself. A folder that matches counts as one file. The column `file`
    holds the name below `folder`. A pattern that matches nothing is an error.
    """
    literal = re.sub(r"([\\\[\]{}])", r"\\\1", pattern)
    rows = spark.read.schema(schema).format(fmt).load(f"{folder.rstrip('/')}/{literal}")
    # file paths come as URLs, in which a plus sign stands for itself
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    scheme = "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    root = re.sub(scheme, "", folder).rstrip("/")
    below = F.substr(F.regexp_replace(path, scheme, ""), F.lit(len(root) + 2))
    return rows.withColumn("file", F.substring_index(below, "/", pattern.count("/") + 1))
