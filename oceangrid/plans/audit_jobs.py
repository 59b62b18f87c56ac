"""Audit jobs: completeness of the product tree and comparisons between
versions or sources of the same field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.operators import audit as au
from oceangrid.plans.sql_fragments import CLEAN_FIELD_CTE, FIELD_VALUES, nan_null
from oceangrid.sources.fields import distinct_per_cell, field_rows, run_table
from oceangrid.sources.tables import FIELD_VARIABLES, RUN_KEYS, read_table

DEFAULT_MODEL = "KELP-ESM1-0"
N_MEMBERS = 40
CLIMATOLOGY_WINDOWS = [1990, 2030, 2090]
CLIMATOLOGY_VARIABLES = ["umo", "vmo", "mlotst", "thetao", "so", "uo", "vo"]
MATRIX_WINDOWS = [1850, 1990, 2030, 2090]
STEPPER_WINDOWS = [1990, 2090]


def _listing(spark, tables_dir):
    return read_table(spark, tables_dir, "file_inventory")


def file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product-tree listing as products with facets parsed from their paths."""
    return au.parse_inventory(_listing(spark, tables_dir))


FILE_INVENTORY_SQL = f"""
WITH a AS (SELECT path, length, regexp_extract(path, '{au.ARCHIVE_PATH}', ['s','e','l','v','d']) AS m
           FROM file_inventory WHERE regexp_matches(path, '{au.ARCHIVE_PATH}')),
c AS (SELECT path, length, regexp_extract(path, '{au.CLIMATOLOGY_PATH}', ['s','e','l','w','y0','y1','v']) AS m
      FROM file_inventory WHERE regexp_matches(path, '{au.CLIMATOLOGY_PATH}')),
t AS (SELECT path, length, regexp_extract(path, '{au.MONTHLY_PATH}', ['s','e','l','w','y0','y1','k','mm']) AS m
      FROM file_inventory WHERE regexp_matches(path, '{au.MONTHLY_PATH}'))
SELECT path, 'archive' AS kind, m.s AS source_id, m.e AS experiment_id, m.l AS label, m.v AS variable,
       CAST(m.d AS INTEGER) AS decade, CAST(NULL AS VARCHAR) AS window, CAST(NULL AS INTEGER) AS month,
       length, length > 0 AS present FROM a
UNION ALL
SELECT path, 'climatology', m.s, m.e, m.l, m.v, NULL, m.w, NULL, length, length > 0 FROM c
WHERE CAST(m.y1 AS INTEGER) = CAST(m.y0 AS INTEGER) + 9
UNION ALL
SELECT path, m.k, m.s, m.e, m.l, NULL, NULL, m.w, CAST(m.mm AS INTEGER), length, length > 0 FROM t
WHERE CAST(m.y1 AS INTEGER) = CAST(m.y0 AS INTEGER) + 9
"""


def audit_archive_job(spark: SparkSession, tables_dir: str, n_members: int = N_MEMBERS) -> DataFrame:
    """Per member and experiment, whether the decade archive is complete."""
    manifest = au.archive_manifest(spark, DEFAULT_MODEL, n_members)
    return au.audit_archive(manifest, _listing(spark, tables_dir))


_ARCHIVE_MANIFEST = f"""
mem AS (SELECT CAST(range AS INTEGER) AS member FROM range(1, {N_MEMBERS} + 1)),
ex(experiment_id, d0, d1, pre) AS (VALUES ('historical', 1850, 2010, 'HI-'), ('ssp370', 2010, 2090, 'SSP-370-')),
man AS (SELECT member, experiment_id, pre || lpad(CAST(member + 4 AS VARCHAR), 2, '0') AS label,
        v.variable, CAST(unnest(range(d0, d1 + 1, 10)) AS INTEGER) AS decade FROM mem, ex,
        (VALUES ('tx_trans_gm'), ('ty_trans_gm'), ('tx_trans_submeso'), ('ty_trans_submeso')) v(variable)),
mf AS (SELECT *, 'month_' || variable || '_' || decade || 's.nc' AS file FROM man),
mp AS (SELECT *, '/products/{DEFAULT_MODEL}/' || experiment_id || '/' || label || '/' || file AS path FROM mf),
here AS (SELECT DISTINCT path FROM file_inventory WHERE length > 0)
"""

AUDIT_ARCHIVE_SQL = f"""
WITH {_ARCHIVE_MANIFEST}
SELECT member, experiment_id, CAST(count(*) AS INTEGER) AS n_expected,
       CAST(count(h.path) AS INTEGER) AS n_present, count(*) = count(h.path) AS complete,
       coalesce(array_to_string(list_sort(list(CASE WHEN h.path IS NULL THEN file END)), ','), '') AS missing
FROM mp LEFT JOIN here h USING (path) GROUP BY member, experiment_id
"""


def audit_products_job(spark: SparkSession, tables_dir: str, n_members: int = N_MEMBERS) -> DataFrame:
    """Each expected climatology product that is missing from the product tree."""
    manifest = au.product_manifest(spark, DEFAULT_MODEL, CLIMATOLOGY_WINDOWS, n_members,
                                   CLIMATOLOGY_VARIABLES)
    return au.audit_products(manifest, _listing(spark, tables_dir))


def _window_sql(windows):
    return f"""
mem AS (SELECT CAST(range AS INTEGER) AS member FROM range(1, {N_MEMBERS} + 1)),
win(y) AS (VALUES {", ".join(f"({w})" for w in windows)}),
wm AS (SELECT 'Jan' || lpad(CAST(y AS VARCHAR), 4, '0') || '-Dec' || lpad(CAST(y + 9 AS VARCHAR), 4, '0')
       AS "window", 'r' || member || 'i1p1f1' AS member_id,
       '/products/{DEFAULT_MODEL}/' || CASE WHEN y < 2010 THEN 'historical' ELSE 'ssp370' END
       || '/r' || member || 'i1p1f1/Jan' || lpad(CAST(y AS VARCHAR), 4, '0') || '-Dec'
       || lpad(CAST(y + 9 AS VARCHAR), 4, '0') AS folder FROM mem, win),
here AS (SELECT DISTINCT path FROM file_inventory WHERE length > 0)"""


AUDIT_PRODUCTS_SQL = f"""
WITH {_window_sql(CLIMATOLOGY_WINDOWS)},
v(variable) AS (VALUES {", ".join(f"('{v}')" for v in CLIMATOLOGY_VARIABLES)}),
p AS (SELECT "window", member_id, variable, folder || '/cyclo_' || variable || '.nc' AS path FROM wm, v)
SELECT "window", member_id, variable, path FROM p WHERE path NOT IN (SELECT path FROM here)
"""


def audit_monthly_sets_job(spark: SparkSession, tables_dir: str, kind: str = "matrix",
                           n_members: int = N_MEMBERS) -> DataFrame:
    """Each member's twelve monthly matrices per window: complete, partial or absent."""
    windows = MATRIX_WINDOWS if kind == "matrix" else STEPPER_WINDOWS
    manifest = au.window_member_manifest(spark, DEFAULT_MODEL, windows, n_members)
    return au.audit_monthly_sets(manifest, _listing(spark, tables_dir), kind)


AUDIT_MONTHLY_SETS_SQL = f"""
WITH {_window_sql(MATRIX_WINDOWS)},
f AS (SELECT "window", member_id, mm, folder || '/matrix_' || lpad(CAST(mm AS VARCHAR), 2, '0') || '.jld2' AS path
      FROM wm, range(1, 13) t(mm)),
j AS (SELECT f.*, h.path IS NOT NULL AS ok FROM f LEFT JOIN here h USING (path))
SELECT "window", member_id,
       CASE WHEN count(*) FILTER (WHERE ok) = 12 THEN 'complete'
            WHEN count(*) FILTER (WHERE ok) = 0 THEN 'absent' ELSE 'partial' END AS status,
       coalesce(array_to_string(list_sort(list(CASE WHEN NOT ok THEN lpad(CAST(mm AS VARCHAR), 2, '0') END)), ','), '')
       AS missing_months
FROM j GROUP BY "window", member_id
"""


# ---------------------------------------------------------------- comparisons

EXAMPLE_RUN = {"source_id": DEFAULT_MODEL, "experiment_id": "historical", "member_id": "r1i1p1f1"}
OTHER_RUN = {"source_id": DEFAULT_MODEL, "experiment_id": "historical", "member_id": "r2i1p1f1"}
STEP_KEYS = ["year", "month", "k", "j", "i"]


def verify_equal(rows: DataFrame, version_a: str, version_b: str | None) -> DataFrame:
    """Exact per-variable comparison of two versions of a run's rows.

    Without a second version, all coordinates are on the first side only.
    """
    a = rows.where(F.col("version") == version_a).distinct()
    b = rows.where(F.col("version") == F.lit(version_b)).distinct()
    return au.compare_versions(a, b, STEP_KEYS, FIELD_VARIABLES)


def two_newest_versions(rows: DataFrame) -> tuple[str, str | None]:
    """The two greatest version labels of a run (a handful of strings); the
    second is None if the run has been delivered only once."""
    vs = [r["version"] for r in rows.select("version").distinct()
          .orderBy(F.col("version").desc()).limit(2).collect()]
    if not vs:
        raise ValueError("the run has no rows to compare")
    return vs[0], vs[1] if len(vs) > 1 else None


def verify_equal_job(spark: SparkSession, tables_dir: str, run: dict | None = None,
                     versions: tuple[str, str] | None = None) -> DataFrame:
    """Compare the newest version of a run with the one before it, if there is one."""
    rows = field_rows(spark, tables_dir, filters=run or EXAMPLE_RUN, latest_only=False)
    va, vb = versions or two_newest_versions(rows)
    return verify_equal(rows, va, vb).select("variable", "only_a", "only_b", "n_diff", "equal")


def _run_where(run):
    return " AND ".join(f"{k} = '{v}'" for k, v in run.items())


VERIFY_EQUAL_SQL = f"""
WITH r AS (SELECT DISTINCT version, year, month, k, j, i,
           {", ".join(f"{nan_null(v)} AS {v}" for v in FIELD_VALUES)}
           FROM field_monthly WHERE {_run_where(EXAMPLE_RUN)}),
vs AS (SELECT version, row_number() OVER (ORDER BY version DESC) AS n FROM (SELECT DISTINCT version FROM r)),
a AS (SELECT * FROM r WHERE version = (SELECT version FROM vs WHERE n = 1)),
b AS (SELECT * FROM r WHERE version = (SELECT version FROM vs WHERE n = 2)),
j AS (SELECT a.umo AS a_umo, b.umo AS b_umo, a.vmo AS a_vmo, b.vmo AS b_vmo, a.uo AS a_uo, b.uo AS b_uo,
      a.vo AS a_vo, b.vo AS b_vo, a.thetao AS a_thetao, b.thetao AS b_thetao, a.so AS a_so, b.so AS b_so,
      a.agessc AS a_agessc, b.agessc AS b_agessc, a.year IS NOT NULL AS in_a, b.year IS NOT NULL AS in_b
      FROM a FULL OUTER JOIN b USING (year, month, k, j, i)),
c AS (SELECT count(*) FILTER (WHERE NOT in_b) AS only_a, count(*) FILTER (WHERE NOT in_a) AS only_b,
      {", ".join(f"count(*) FILTER (WHERE in_a AND in_b AND a_{v} IS DISTINCT FROM b_{v}) AS d_{v}"
                 for v in FIELD_VALUES)} FROM j)
{" UNION ALL ".join(f"SELECT '{v}' AS variable, only_a, only_b, d_{v} AS n_diff, "
                    f"(only_a = 0 AND only_b = 0 AND d_{v} = 0) AS equal FROM c" for v in FIELD_VALUES)}
"""


def mean_difference_job(spark: SparkSession, tables_dir: str, variable: str = "thetao") -> DataFrame:
    """Signed mean difference of a variable between two members, paired by position."""
    a = field_rows(spark, tables_dir, filters=EXAMPLE_RUN, variables=[variable]).distinct()
    b = field_rows(spark, tables_dir, filters=OTHER_RUN, variables=[variable]).distinct()
    return au.signed_mean_difference(a, b, STEP_KEYS, variable)


MEAN_DIFFERENCE_SQL = f"""
WITH {CLEAN_FIELD_CTE},
a AS (SELECT * FROM fr WHERE {_run_where(EXAMPLE_RUN)}),
b AS (SELECT * FROM fr WHERE {_run_where(OTHER_RUN)})
SELECT CAST(count(*) AS BIGINT) AS n_pairs, avg(CAST(a.thetao AS DOUBLE) - CAST(b.thetao AS DOUBLE))
       AS mean_difference
FROM a JOIN b USING (year, month, k, j, i) WHERE a.thetao IS NOT NULL AND b.thetao IS NOT NULL
"""


def cross_source_check(rows: DataFrame) -> DataFrame:
    """Per run with two or more versions: the newest against the one before it.

    Version ranks come from the small (run, version) table. The rows of both
    versions are partitioned once on (run, step, cell) by their
    de-duplication, which is also the join key of the two sides, so pairing
    them needs no further shuffle; the pairs stay wide (one column per
    variable) and are reduced per run with partial aggregation before the
    small result is turned into one row per variable.
    """
    versions = rows.select(*RUN_KEYS, "version").distinct().withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*RUN_KEYS).orderBy(F.col("version").desc())))
    keep = versions.where(F.col("_rank") <= 2)
    two = keep.groupBy(*RUN_KEYS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 2)
    keep = keep.join(two.select(*RUN_KEYS), RUN_KEYS, "left_semi")
    cell = [*RUN_KEYS, *STEP_KEYS]
    ranked = distinct_per_cell(rows.join(run_table(keep), [*RUN_KEYS, "version"])
                               .drop("version", "calendar"), cell, [*cell, "_rank"])
    a = ranked.where(F.col("_rank") == 1).select(*cell, *[F.col(v).alias(f"a_{v}") for v in FIELD_VARIABLES])
    b = ranked.where(F.col("_rank") == 2).select(*cell, *[F.col(v).alias(f"b_{v}") for v in FIELD_VARIABLES])
    pairs = a.join(b, cell)
    aggs = []
    for v in FIELD_VARIABLES:
        both = F.col(f"a_{v}").isNotNull() & F.col(f"b_{v}").isNotNull()
        diff = F.col(f"a_{v}").cast("double") - F.col(f"b_{v}").cast("double")
        aggs += [F.count_if(both).alias(f"n_{v}"), F.avg(F.when(both, diff)).alias(f"d_{v}")]
    per_run = pairs.groupBy(*RUN_KEYS).agg(*aggs)
    long = per_run.select(*RUN_KEYS, F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"n_{v}").alias("n_pairs"),
                 F.col(f"d_{v}").alias("mean_difference")) for v in FIELD_VARIABLES])).alias("r")) \
        .select(*RUN_KEYS, "r.*")
    frame = two.select(*RUN_KEYS, F.explode(F.array(*[F.lit(v) for v in FIELD_VARIABLES]))
                       .alias("variable"))
    return (frame.join(long, [*RUN_KEYS, "variable"], "left")
            .select(*RUN_KEYS, "variable", F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
                    "mean_difference"))


def cross_source_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest against superseded version of every run that has both."""
    return cross_source_check(field_rows(spark, tables_dir, latest_only=False))


CROSS_SOURCE_CHECK_SQL = f"""
WITH r AS (SELECT DISTINCT source_id, experiment_id, member_id, version, year, month, k, j, i,
           {", ".join(f"{nan_null(v)} AS {v}" for v in FIELD_VALUES)} FROM field_monthly),
vs AS (SELECT source_id, experiment_id, member_id, version,
       row_number() OVER (PARTITION BY source_id, experiment_id, member_id ORDER BY version DESC) AS n,
       count(*) OVER (PARTITION BY source_id, experiment_id, member_id) AS nv
       FROM (SELECT DISTINCT source_id, experiment_id, member_id, version FROM r)),
rr AS (SELECT r.*, vs.n FROM r JOIN vs USING (source_id, experiment_id, member_id, version)
       WHERE vs.nv >= 2 AND vs.n <= 2),
long AS (FROM rr UNPIVOT INCLUDE NULLS (x FOR variable IN ({", ".join(FIELD_VALUES)}))),
a AS (SELECT * FROM long WHERE n = 1), b AS (SELECT * FROM long WHERE n = 2),
d AS (SELECT a.source_id, a.experiment_id, a.member_id, a.variable, count(*) AS n_pairs,
      avg(CAST(a.x AS DOUBLE) - CAST(b.x AS DOUBLE)) AS mean_difference
      FROM a JOIN b ON a.source_id = b.source_id AND a.experiment_id = b.experiment_id
       AND a.member_id = b.member_id AND a.variable = b.variable AND a.year = b.year AND a.month = b.month
       AND a.k = b.k AND a.j = b.j AND a.i = b.i
      WHERE a.x IS NOT NULL AND b.x IS NOT NULL
      GROUP BY a.source_id, a.experiment_id, a.member_id, a.variable),
frame AS (SELECT DISTINCT source_id, experiment_id, member_id, v.variable FROM vs,
          (VALUES {", ".join(f"('{v}')" for v in FIELD_VALUES)}) v(variable) WHERE nv >= 2)
SELECT f.source_id, f.experiment_id, f.member_id, f.variable, CAST(coalesce(d.n_pairs, 0) AS BIGINT) AS n_pairs,
       d.mean_difference
FROM frame f LEFT JOIN d USING (source_id, experiment_id, member_id, variable)
"""
