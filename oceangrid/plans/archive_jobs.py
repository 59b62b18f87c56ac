"""Jobs over raw yearly eddy output and its decade archive: member labels,
complete decades, the archive writer, its round-trip check, yearly scans and
standard variable names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions import calendar as cal
from oceangrid.functions.labels import member_id_from_label, with_nan_as_null
from oceangrid.operators import archive as ar
from oceangrid.plans.sql_fragments import nan_null
from oceangrid.session import scratch_dir
from oceangrid.sources.tables import EDDY_VARIABLES, read_table

DEFAULT_MODEL = "KELP-ESM1-0"


def eddy_rows(spark: SparkSession, tables_dir: str, source_id: str | None = None) -> DataFrame:
    """Raw yearly eddy output of one model, or of all. The table holds no row twice."""
    rows = read_table(spark, tables_dir, "eddy_yearly")
    return rows if source_id is None else rows.where(F.col("source_id") == source_id)


# --------------------------------------------------------------------- labels

def member_crosswalk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive labels and run member ids related both ways."""
    labels = eddy_rows(spark, tables_dir).select(
        "experiment_id", F.col("member").alias("label")).distinct()
    fields = (read_table(spark, tables_dir, "field_monthly")
              .where(F.col("experiment_id").isin("historical", "ssp370"))
              .select("experiment_id", "member_id").distinct())
    return ar.crosswalk_from_labels(labels).unionByName(ar.crosswalk_from_members(fields)).distinct()


MEMBER_CROSSWALK_SQL = """
WITH l AS (SELECT DISTINCT experiment_id, member AS label FROM eddy_yearly),
lm AS (SELECT experiment_id, label,
       CAST(regexp_extract(label, '([0-9]+)$', 1) AS INTEGER) - 4 AS m FROM l),
f AS (SELECT DISTINCT experiment_id, member_id FROM field_monthly
      WHERE experiment_id IN ('historical', 'ssp370')),
fm AS (SELECT experiment_id, member_id,
       CAST(regexp_extract(member_id, '^r([0-9]+)i', 1) AS INTEGER) AS m FROM f)
SELECT experiment_id, label, CASE WHEN m >= 1 THEN 'r' || m || 'i1p1f1' END AS member_id,
       CASE WHEN m >= 1 THEN m END AS member FROM lm
UNION
SELECT experiment_id, (CASE WHEN experiment_id = 'historical' THEN 'HI-' ELSE 'SSP-370-' END)
       || lpad(CAST(m + 4 AS VARCHAR), 2, '0') AS label, member_id, m AS member FROM fm
"""


def complete_decades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, the decades for which every expected yearly file exists."""
    return ar.complete_decades(eddy_rows(spark, tables_dir)).select(
        "source_id", "experiment_id", "member", "decade", "n_years")


_EXPECTED = """
CASE WHEN decade = 2010 AND experiment_id <> 'historical' THEN 2015 ELSE decade END AS y0,
CASE WHEN decade = 2010 AND experiment_id = 'historical' THEN 2014 ELSE decade + 9 END AS y1
"""

COMPLETE_DECADES_SQL = f"""
WITH y AS (SELECT DISTINCT source_id, experiment_id, member, year, year - year % 10 AS decade
           FROM eddy_yearly),
d AS (SELECT source_id, experiment_id, member, decade, {_EXPECTED} FROM (SELECT DISTINCT source_id,
      experiment_id, member, decade FROM y)),
c AS (SELECT d.source_id, d.experiment_id, d.member, d.decade, d.y1 - d.y0 + 1 AS n,
      count(y.year) FILTER (WHERE y.year BETWEEN d.y0 AND d.y1) AS have
      FROM d JOIN y USING (source_id, experiment_id, member, decade) GROUP BY ALL)
SELECT source_id, experiment_id, member, decade, CAST(n AS INTEGER) AS n_years FROM c WHERE have = n
"""

# Requested windows (first year, number of years) of the decade lookup.
EXAMPLE_REQUESTS = [(1995, 10), (1990, 10), (2000, 15), (2008, 3), (2013, 1)]


def decades_for_window(inventory: DataFrame, requests: DataFrame, source_id: str,
                       experiment_id: str, label: str, variable: str) -> DataFrame:
    """Decade archive files overlapping each requested window, and whether
    each is listed with a non-zero length."""
    lo = F.col("year_start") - F.pmod("year_start", F.lit(10))
    hi = F.col("year_start") + F.col("num_years") - 1
    expanded = requests.withColumn("decade", F.explode(F.sequence(lo, hi - F.pmod(hi - lo, F.lit(10)),
                                                                  F.lit(10))))
    expanded = expanded.withColumn("path", F.format_string(
        f"/products/{source_id}/{experiment_id}/{label}/month_{variable}_%ds.nc", F.col("decade")))
    present = inventory.where(F.col("length") > 0).select("path").distinct() \
        .withColumn("present", F.lit(True))
    return (expanded.join(present, "path", "left")
            .select("year_start", "num_years", F.col("decade").cast("int"), "path",
                    F.coalesce("present", F.lit(False)).alias("present")))


def decades_for_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decade archive files overlapping each example window, and whether each exists."""
    requests = spark.createDataFrame(EXAMPLE_REQUESTS, "year_start int, num_years int")
    if any(n < 1 for _, n in EXAMPLE_REQUESTS):
        raise ValueError("a window needs at least one year")
    return decades_for_window(read_table(spark, tables_dir, "file_inventory"), requests,
                              DEFAULT_MODEL, "historical", "HI-05", "tx_trans_gm")


DECADES_FOR_WINDOW_SQL = f"""
WITH r(year_start, num_years) AS (VALUES {", ".join(str(t) for t in EXAMPLE_REQUESTS)}),
d AS (SELECT year_start, num_years, CAST(unnest(range(year_start - year_start % 10,
      year_start + num_years, 10)) AS INTEGER) AS decade FROM r),
p AS (SELECT *, '/products/{DEFAULT_MODEL}/historical/HI-05/month_tx_trans_gm_' || decade || 's.nc' AS path
      FROM d)
SELECT year_start, num_years, decade, path,
       EXISTS (SELECT 1 FROM file_inventory f WHERE f.path = p.path AND f.length > 0) AS present
FROM p
"""


# -------------------------------------------------------------------- archive

def archive_by_decade_job(spark: SparkSession, tables_dir: str, first_decade: int = 2000,
                          end_decade: int = 2030, out_dir: str | None = None,
                          source_id: str = DEFAULT_MODEL) -> DataFrame:
    """Write the four eddy transports of every member of a model as decade products and
    return the rows of the decades asked for, read back from the archive folder, which may hold others."""
    target = out_dir or scratch_dir(spark, "eddy-archive")
    rows = eddy_rows(spark, tables_dir, source_id)
    plan = ar.plan_archive(rows, first_decade, end_decade)
    ar.archive_by_decade(spark, rows, EDDY_VARIABLES, first_decade, end_decade, target, plan)
    back = spark.read.parquet(target).withColumn("decade", F.col("decade").cast("int"))
    return back.join(plan.where("complete"), ["experiment_id", "member", "decade"], "left_semi").select(
        "experiment_id", "member", "variable", "decade", "year", "month", "k", "j", "i", "value")


def decade_manifest_job(spark: SparkSession, tables_dir: str, first_decade: int = 2000,
                        end_decade: int = 2030) -> DataFrame:
    """Expected yearly inputs of every member's decades, and whether each exists."""
    rows = eddy_rows(spark, tables_dir)
    members = rows.select("source_id", "experiment_id", "member").distinct()
    have = rows.select("source_id", "experiment_id", "member", "year").distinct() \
        .withColumn("exists", F.lit(True))
    manifest = ar.decade_manifest(members, first_decade, end_decade)
    return (manifest.join(have, ["source_id", "experiment_id", "member", "year"], "left")
            .select("source_id", "experiment_id", "member", F.col("decade").cast("int"),
                    F.col("year").cast("int"), F.coalesce("exists", F.lit(False)).alias("exists")))


DECADE_MANIFEST_SQL = """
WITH m AS (SELECT DISTINCT source_id, experiment_id, member FROM eddy_yearly),
d AS (SELECT m.*, dd.decade FROM m, (VALUES (2000), (2010), (2020)) dd(decade)),
y AS (SELECT d.*, CAST(unnest(range(
        CASE WHEN decade = 2010 AND experiment_id <> 'historical' THEN 2015 ELSE decade END,
        (CASE WHEN decade = 2010 AND experiment_id = 'historical' THEN 2014 ELSE decade + 9 END) + 1)) AS INTEGER)
      AS year FROM d),
h AS (SELECT DISTINCT source_id, experiment_id, member, year FROM eddy_yearly)
SELECT y.source_id, y.experiment_id, y.member, CAST(y.decade AS INTEGER) AS decade, y.year,
       h.year IS NOT NULL AS "exists"
FROM y LEFT JOIN h USING (source_id, experiment_id, member, year)
"""


def archive_skipped_decades_job(spark: SparkSession, tables_dir: str, first_decade: int = 2000,
                                end_decade: int = 2030) -> DataFrame:
    """Requested member decades that the archive job skips because a year is missing."""
    rows = eddy_rows(spark, tables_dir)
    done = ar.complete_decades(rows)
    members = rows.select("source_id", "experiment_id", "member").distinct()
    requested = members.withColumn("decade", F.explode(F.sequence(
        F.lit(first_decade), F.lit(end_decade - 1), F.lit(10))))
    return requested.join(done, ["source_id", "experiment_id", "member", "decade"], "left_anti") \
        .select("source_id", "experiment_id", "member", F.col("decade").cast("int"))


ARCHIVE_SKIPPED_DECADES_SQL = f"""
WITH m AS (SELECT DISTINCT source_id, experiment_id, member FROM eddy_yearly),
r AS (SELECT m.*, d.decade FROM m, (VALUES (2000), (2010), (2020)) d(decade)),
c AS ({COMPLETE_DECADES_SQL})
SELECT source_id, experiment_id, member, CAST(decade AS INTEGER) AS decade FROM r
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.source_id = r.source_id AND c.experiment_id = r.experiment_id
                  AND c.member = r.member AND c.decade = r.decade)
"""


_ARCHIVED = f"""
y AS (SELECT DISTINCT source_id, experiment_id, member, year, year - year % 10 AS decade FROM eddy_yearly),
d AS (SELECT DISTINCT source_id, experiment_id, member, decade FROM y),
dd AS (SELECT *, {_EXPECTED} FROM d),
c AS (SELECT dd.source_id, dd.experiment_id, dd.member, dd.decade, dd.y0, dd.y1 FROM dd
      WHERE (SELECT count(*) FROM y WHERE y.source_id = dd.source_id AND y.experiment_id = dd.experiment_id
             AND y.member = dd.member AND y.year BETWEEN dd.y0 AND dd.y1) = dd.y1 - dd.y0 + 1
        AND dd.decade >= 2000 AND dd.decade < 2030),
sel AS (SELECT e.*, c.decade FROM eddy_yearly e JOIN c ON e.source_id = c.source_id
         AND e.experiment_id = c.experiment_id AND e.member = c.member
         AND e.year BETWEEN c.y0 AND c.y1),
long AS (FROM sel UNPIVOT INCLUDE NULLS
         (value FOR variable IN (tx_trans_gm, ty_trans_gm, tx_trans_submeso, ty_trans_submeso)))
"""

ARCHIVE_BY_DECADE_SQL = f"""
WITH {_ARCHIVED}
SELECT experiment_id, member, variable, CAST(decade AS INTEGER) AS decade, year, month, k, j, i,
       {nan_null('value')} AS value FROM long
"""


def verify_archive_job(spark: SparkSession, tables_dir: str, first_decade: int = 2000,
                       end_decade: int = 2030, source_id: str = DEFAULT_MODEL) -> DataFrame:
    """Archive every member's decades, read the products back and compare them
    with their source rows exactly."""
    target = scratch_dir(spark, "eddy-archive-check")
    source = eddy_rows(spark, tables_dir, source_id)
    ar.archive_by_decade(spark, source, EDDY_VARIABLES, first_decade, end_decade, target)
    archived = spark.read.parquet(target).withColumn("decade", F.col("decade").cast("int"))
    members = source.select("experiment_id", "member").distinct()
    requested = (members.withColumn("decade", F.explode(F.sequence(
        F.lit(first_decade), F.lit(end_decade - 1), F.lit(10))))
        .withColumn("variable", F.explode(F.array(*[F.lit(v) for v in EDDY_VARIABLES]))))
    return ar.verify_archive(source, archived, requested, EDDY_VARIABLES)


VERIFY_ARCHIVE_SQL = f"""
WITH {_ARCHIVED},
m AS (SELECT DISTINCT experiment_id, member FROM eddy_yearly),
req AS (SELECT m.experiment_id, m.member, dec.decade, v.variable FROM m,
        (VALUES (2000), (2010), (2020)) AS dec(decade),
        (VALUES ('tx_trans_gm'), ('ty_trans_gm'), ('tx_trans_submeso'), ('ty_trans_submeso')) AS v(variable)),
src AS (SELECT e.experiment_id, e.member, e.year - e.year % 10 AS decade, count(*) AS n FROM eddy_yearly e
        WHERE e.year BETWEEN (CASE WHEN e.year - e.year % 10 = 2010 AND e.experiment_id <> 'historical'
                                   THEN 2015 ELSE e.year - e.year % 10 END)
                         AND (CASE WHEN e.year - e.year % 10 = 2010 AND e.experiment_id = 'historical'
                                   THEN 2014 ELSE e.year - e.year % 10 + 9 END)
        GROUP BY ALL),
arc AS (SELECT experiment_id, member, decade, variable, count(*) AS n FROM long GROUP BY ALL)
SELECT r.member, CAST(r.decade AS INTEGER) AS decade, r.variable, coalesce(a.n, 0) > 0 AS archived,
       CAST(coalesce(s.n, 0) AS BIGINT) AS n_source, CAST(coalesce(a.n, 0) AS BIGINT) AS n_archive,
       CAST(CASE WHEN coalesce(a.n, 0) > 0 THEN 0 ELSE coalesce(s.n, 0) END AS BIGINT) AS n_diff,
       coalesce(a.n, 0) > 0 AS equal
FROM req r LEFT JOIN src s USING (experiment_id, member, decade)
LEFT JOIN arc a USING (experiment_id, member, decade, variable)
"""


# ------------------------------------------------------------------- scanning

def scan_concat_time(rows: DataFrame, years: Sequence[int], variables: Sequence[str]) -> DataFrame:
    """Yearly slices of one member as one time series; absent years add nothing."""
    picked = rows.where(F.col("year").isin(sorted(set(years))))
    picked = with_nan_as_null(picked.select("year", "month", "k", "j", "i", *variables), variables)
    return (picked.distinct()
            .withColumn("t_idx", cal.t_idx())
            .select("year", "month", "t_idx", "k", "j", "i", *variables))


EXAMPLE_YEARS = list(range(1995, 2016))


def scan_concat_time_job(spark: SparkSession, tables_dir: str, label: str = "HI-05") -> DataFrame:
    """One member's yearly eddy output for a list of years as a single series."""
    rows = eddy_rows(spark, tables_dir).where(
        (F.col("source_id") == DEFAULT_MODEL) & (F.col("experiment_id") == "historical")
        & (F.col("member") == label))
    return scan_concat_time(rows, EXAMPLE_YEARS, EDDY_VARIABLES)


SCAN_CONCAT_TIME_SQL = f"""
SELECT DISTINCT year, month, CAST(12 * year + month - 1 AS INTEGER) AS t_idx, k, j, i,
  {", ".join(f"{nan_null(v)} AS {v}" for v in EDDY_VARIABLES)}
FROM eddy_yearly WHERE source_id = '{DEFAULT_MODEL}' AND experiment_id = 'historical'
  AND member = 'HI-05' AND year BETWEEN {EXAMPLE_YEARS[0]} AND {EXAMPLE_YEARS[-1]}
"""

# Mapping rows (raw name, compound name, scale, offset, units): the eddy
# transports from Sverdrups to kg/s, temperature and salinity unchanged.
EXAMPLE_MAPPING = [
    ("tx_trans_gm", "Omon.umo_gm", 1.0e9, 0.0, "kg s-1"),
    ("ty_trans_gm", "Omon.vmo_gm", 1.0e9, 0.0, "kg s-1"),
    ("temp", "Omon.thetao", 1.0, 0.0, "degC"),
    ("salt", "Omon.so", 1.0, 0.0, "0.001"),
]


def standardize_variable(rows: DataFrame, mapping: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Raw columns named in the mapping become (compound_name, units, value)
    rows with value = raw * scale + offset; unmapped columns are dropped.
    The mapping is a caller-supplied parameter list, broadcast to the rows."""
    raw_names = [r["raw_name"] for r in mapping.select("raw_name").distinct().collect()]
    present = [c for c in raw_names if c in rows.columns]
    if not present:
        raise ValueError("none of the mapped raw columns is present")
    long = rows.select(*ids, *[F.col(c).cast("double").alias(c) for c in present]) \
        .unpivot(list(ids), present, "raw_name", "_raw")
    long = long.withColumn("_raw", F.when(F.isnan("_raw"), F.lit(None)).otherwise(F.col("_raw")))
    return (long.join(F.broadcast(mapping), "raw_name")
            .withColumn("value", F.col("_raw") * F.col("scale") + F.col("offset")))


def standardize_variable_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw eddy output as standard compound-named variables with run facets."""
    rows = eddy_rows(spark, tables_dir).withColumn("member_id", member_id_from_label("member"))
    mapping = spark.createDataFrame(EXAMPLE_MAPPING, "raw_name string, compound_name string, "
                                    "scale double, offset double, units string")
    ids = ["source_id", "experiment_id", "member_id", "year", "month", "k", "j", "i"]
    out = standardize_variable(rows, mapping, ids)
    return out.select("source_id", "experiment_id", "member_id", "compound_name", "units",
                      "year", "month", "k", "j", "i", "value")


STANDARDIZE_VARIABLE_SQL = f"""
WITH mp(raw_name, compound_name, scale, "offset", units) AS (VALUES
  {", ".join(f"('{a}', '{b}', {c!r}, {d!r}, '{e}')" for a, b, c, d, e in EXAMPLE_MAPPING)}),
e AS (SELECT source_id, experiment_id,
      'r' || (CAST(regexp_extract(member, '([0-9]+)$', 1) AS INTEGER) - 4) || 'i1p1f1' AS member_id,
      year, month, k, j, i, CAST(tx_trans_gm AS DOUBLE) AS tx_trans_gm,
      CAST(ty_trans_gm AS DOUBLE) AS ty_trans_gm, CAST(temp AS DOUBLE) AS temp,
      CAST(salt AS DOUBLE) AS salt FROM eddy_yearly),
long AS (FROM e UNPIVOT INCLUDE NULLS (raw FOR raw_name IN (tx_trans_gm, ty_trans_gm, temp, salt)))
SELECT source_id, experiment_id, member_id, compound_name, units, year, month, k, j, i,
       {nan_null('raw')} * scale + "offset" AS value
FROM long JOIN mp USING (raw_name)
"""
