"""Catalog jobs: opening and validating catalogs, searches, member discovery,
required-variable tests and the CSV reports built from them.

Defaults follow the standard transport-matrix workflow: historical monthly
ocean files, the transport and velocity variable sets, and the raw-output
variables a transport matrix needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions.labels import collect_members_in_order
from oceangrid.operators import catalog as cat
from oceangrid.plans.sql_fragments import member_key_sql, members_joined_sql
from oceangrid.session import scratch_dir
from oceangrid.sources.tables import SCHEMAS, read_table

COLS = ", ".join(cat.CATALOG_COLUMNS)


def _catalog(spark, tables_dir):
    return read_table(spark, tables_dir, "file_catalog")


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "raw_files")


# ------------------------------------------------------------------------ open

def open_catalog(spark: SparkSession, source: str, fmt: str = "parquet",
                 quarantine_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Read a CMIP6-style catalog with its declared schema, set malformed rows
    aside and drop repeated rows.

    `source` is a Parquet or CSV file or folder, or a JSON descriptor with a
    ``catalog_file`` entry naming the rows file. Returns the clean catalog and
    a status dictionary (rows read, malformed rows, repeats removed, and the
    quarantine folder).
    """
    schema = SCHEMAS["file_catalog"]
    if fmt == "json":
        desc = spark.read.option("multiLine", True).json(source).first().asDict()
        source = desc["catalog_file"]
        name = source.rstrip("/")
        fmt = desc.get("format") or ("csv" if name.endswith((".csv", ".csv.gz")) else "parquet")
    reader = spark.read.schema(schema)
    rows = reader.option("header", True).csv(source) if fmt == "csv" else reader.parquet(source)
    valid = cat.valid_catalog_row()
    bad = rows.where(~valid)
    target = quarantine_dir or scratch_dir(spark, "catalog-quarantine")
    bad.write.mode("errorifexists").parquet(target)
    counts = rows.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(~valid).alias("bad")).first()
    clean = rows.where(valid).distinct()
    n_clean = clean.count()
    status = {"rows_read": counts["n"], "malformed": counts["bad"],
              "repeats_removed": counts["n"] - counts["bad"] - n_clean,
              "quarantine": target}
    return clean, status


def catalog_open_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated, de-duplicated catalog (malformed rows go to quarantine)."""
    clean, _ = open_catalog(spark, f"{tables_dir.rstrip('/')}/file_catalog.parquet")
    return clean.select(*cat.CATALOG_COLUMNS)


def catalog_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The malformed catalog rows that opening the catalog set aside, read back
    from the quarantine table."""
    _, status = open_catalog(spark, f"{tables_dir.rstrip('/')}/file_catalog.parquet")
    return spark.read.parquet(status["quarantine"]).select(*cat.CATALOG_COLUMNS)


CATALOG_QUARANTINE_SQL = f"""
SELECT {COLS} FROM file_catalog
WHERE NOT (coalesce(length(path) > 0, false) AND coalesce(regexp_full_match(version, 'v[0-9]+'), false)
  AND coalesce(time_range = 'na' OR regexp_full_match(time_range, '[0-9]{{6}}-[0-9]{{6}}'), false))
"""

CATALOG_OPEN_SQL = f"""
SELECT DISTINCT {COLS} FROM file_catalog
WHERE coalesce(length(path) > 0, false) AND coalesce(regexp_full_match(version, 'v[0-9]+'), false)
  AND coalesce(time_range = 'na' OR regexp_full_match(time_range, '[0-9]{{6}}-[0-9]{{6}}'), false)
"""


# ---------------------------------------------------------------------- search

def catalog_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly historical files of umo, vmo or thetao, as two chained searches."""
    first = cat.search(_catalog(spark, tables_dir), {"experiment_id": "historical",
                                                     "variable_id": ["umo", "vmo", "thetao", "so"]})
    return cat.search(first, {"table_id": "Omon", "variable_id": ["umo", "vmo", "thetao"]}) \
        .select(*cat.CATALOG_COLUMNS)


CATALOG_SEARCH_SQL = f"""
SELECT DISTINCT {COLS} FROM file_catalog
WHERE experiment_id = 'historical' AND table_id = 'Omon' AND variable_id IN ('umo', 'vmo', 'thetao')
"""

EXAMPLE_PATTERNS = {"variable_id": ["^[uv]mo$", "^thk"], "member_id": ["^r1[0-9]*i1p1f1$"]}


def catalog_search_pattern_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose variable and member labels match regular expressions."""
    return cat.search_pattern(_catalog(spark, tables_dir), EXAMPLE_PATTERNS) \
        .select(*cat.CATALOG_COLUMNS)


CATALOG_SEARCH_PATTERN_SQL = f"""
SELECT DISTINCT {COLS} FROM file_catalog
WHERE (regexp_matches(variable_id, '^[uv]mo$') OR regexp_matches(variable_id, '^thk'))
  AND regexp_matches(member_id, '^r1[0-9]*i1p1f1$')
"""

EXAMPLE_RAW_VARIABLES = ["ty_trans_rho", "ty_trans_rho_gm", "mld"]


def catalog_search_variables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-output files holding any of the transport-by-density or MLD variables."""
    out = cat.files_with_any(_raw(spark, tables_dir), EXAMPLE_RAW_VARIABLES)
    return out.select("path", "name", "model", "frequency", "matched")


CATALOG_SEARCH_VARIABLES_SQL = """
WITH r AS (SELECT DISTINCT ON (path) path, name, model, frequency,
           list_filter(string_split(coalesce(variable, ''), ','), lambda x: x <> '') AS vs FROM raw_files),
m AS (SELECT *, list_sort(list_distinct(list_filter(vs, lambda x: x IN ('ty_trans_rho', 'ty_trans_rho_gm', 'mld'))))
      AS hit FROM r)
SELECT path, name, model, frequency, array_to_string(hit, ',') AS matched FROM m WHERE len(hit) > 0
"""


def catalog_harmonize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CMIP5 and CMIP6 catalogs as one table with CMIP6 facet names."""
    return cat.harmonize(_catalog(spark, tables_dir), read_table(spark, tables_dir, "cmip5_catalog"))


CATALOG_HARMONIZE_SQL = f"""
SELECT DISTINCT {COLS}, 'CMIP6' AS cmip_version FROM file_catalog
UNION ALL
SELECT path, model AS source_id, experiment AS experiment_id, ensemble AS member_id,
       CASE WHEN "table" = 'fx' THEN 'Ofx' ELSE "table" END AS table_id, variable AS variable_id,
       CAST(NULL AS VARCHAR) AS grid_label, version, CAST(NULL AS VARCHAR) AS time_range, frequency,
       realm, CAST(NULL AS VARCHAR) AS file_type, 'CMIP5' AS cmip_version
FROM cmip5_catalog
"""


def catalog_distinct_job(spark: SparkSession, tables_dir: str, facet: str = "variable_id",
                         filters: dict | None = None) -> DataFrame:
    """Sorted distinct variables of the monthly files."""
    rows = cat.search(_catalog(spark, tables_dir), filters or {"table_id": "Omon"})
    return cat.distinct_values(rows, facet)


CATALOG_DISTINCT_SQL = """
SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS rank
FROM (SELECT DISTINCT variable_id AS value FROM file_catalog WHERE table_id = 'Omon')
"""

# Routing rows (era, model or NULL for the era default, catalog).
EXAMPLE_ROUTES = [("CMIP6", None, "catalogs/cmip6-main.json"),
                  ("CMIP5", None, "catalogs/cmip5-main.json"),
                  ("CMIP6", "MARLIN-CM1-0", "catalogs/cmip6-marlin.json")]


def catalog_route(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Each (era, model) request gets the catalog of its model's routing row,
    else its era's default row, else NULL. The routing table is a parameter
    list, broadcast to the requests."""
    exact = routes.where(F.col("model").isNotNull()).withColumnRenamed("catalog", "_exact")
    default = (routes.where(F.col("model").isNull()).drop("model")
               .withColumnRenamed("catalog", "_default"))
    return (requests.join(F.broadcast(exact), ["era", "model"], "left")
            .join(F.broadcast(default), ["era"], "left")
            .select("era", "model", F.coalesce("_exact", "_default").alias("catalog")))


def catalog_route_job(spark: SparkSession, tables_dir: str, routes: list | None = None) -> DataFrame:
    """Route every model of both catalogs to the catalog that holds it."""
    c6 = _catalog(spark, tables_dir).select(F.lit("CMIP6").alias("era"),
                                            F.col("source_id").alias("model"))
    c5 = read_table(spark, tables_dir, "cmip5_catalog").select(F.lit("CMIP5").alias("era"), "model")
    requests = c6.unionByName(c5).distinct()
    table = spark.createDataFrame(routes or EXAMPLE_ROUTES, "era string, model string, catalog string")
    return catalog_route(requests, table)


CATALOG_ROUTE_SQL = """
WITH req AS (SELECT DISTINCT 'CMIP6' AS era, source_id AS model FROM file_catalog
             UNION SELECT DISTINCT 'CMIP5', model FROM cmip5_catalog),
rt(era, model, catalog) AS (VALUES ('CMIP6', NULL, 'catalogs/cmip6-main.json'),
      ('CMIP5', NULL, 'catalogs/cmip5-main.json'), ('CMIP6', 'MARLIN-CM1-0', 'catalogs/cmip6-marlin.json'))
SELECT r.era, r.model, coalesce(e.catalog, d.catalog) AS catalog
FROM req r LEFT JOIN rt e ON e.era = r.era AND e.model = r.model
LEFT JOIN rt d ON d.era = r.era AND d.model IS NULL
"""


SELECTION = ["source_id", "experiment_id", "member_id", "variable_id"]


def latest_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the greatest version per model, experiment, member and variable."""
    return cat.latest_version(_catalog(spark, tables_dir), SELECTION).select(*cat.CATALOG_COLUMNS)


LATEST_VERSION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM file_catalog),
l AS (SELECT source_id, experiment_id, member_id, variable_id, max(version) AS version FROM d GROUP BY ALL)
SELECT {COLS} FROM d JOIN l USING (source_id, experiment_id, member_id, variable_id, version)
"""


def time_coverage_job(spark: SparkSession, tables_dir: str,
                      filters: dict | None = None) -> DataFrame:
    """Per variable of the historical files, the time ranges in start-year order."""
    rows = cat.search(_catalog(spark, tables_dir), filters or {"experiment_id": "historical"})
    return cat.time_coverage(rows).select("variable_id", "time_range", "start_year", "rank")


TIME_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT variable_id, time_range, TRY_CAST(substr(time_range, 1, 4) AS INTEGER) AS start_year
           FROM file_catalog WHERE experiment_id = 'historical' AND time_range <> 'na')
SELECT variable_id, time_range, start_year,
       CAST(row_number() OVER (PARTITION BY variable_id ORDER BY start_year, time_range) AS INTEGER) AS rank
FROM r
"""


def sort_members_job(spark: SparkSession, tables_dir: str, n: int | None = None,
                     skip_static: bool = True) -> DataFrame:
    """Each model's members in numeric label order."""
    return cat.sort_members(_catalog(spark, tables_dir), n, skip_static) \
        .select("source_id", "member_id", "rank")


SORT_MEMBERS_SQL = f"""
SELECT source_id, member_id, CAST(row_number() OVER (PARTITION BY source_id
       ORDER BY {member_key_sql('member_id')}, member_id) AS INTEGER) AS rank
FROM (SELECT DISTINCT source_id, member_id FROM file_catalog WHERE member_id <> 'r0i0p0')
"""


def members_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, the members with umo or vmo in the historical experiment."""
    rows = cat.search(_catalog(spark, tables_dir), {"experiment_id": "historical"})
    return cat.members_by_model(rows, ["umo", "vmo"])


MEMBERS_BY_MODEL_SQL = f"""
SELECT source_id, {members_joined_sql('member_id')} AS members
FROM file_catalog WHERE experiment_id = 'historical' AND variable_id IN ('umo', 'vmo')
GROUP BY source_id
"""

EXAMPLE_ALL_VARIABLES = ["thetao", "so", "umo", "vmo", "agessc"]


def members_with_all_variables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and member pairs holding every variable, pooled over experiments."""
    return cat.members_with_all(_catalog(spark, tables_dir), EXAMPLE_ALL_VARIABLES)


MEMBERS_WITH_ALL_VARIABLES_SQL = """
SELECT source_id, member_id FROM file_catalog
WHERE variable_id IN ('thetao', 'so', 'umo', 'vmo', 'agessc')
GROUP BY source_id, member_id HAVING count(DISTINCT variable_id) = 5
"""

# What a transport matrix needs from raw output: plain names and patterns.
MATRIX_NAMES = ["tx_trans", "ty_trans", "mld", "area_t"]
MATRIX_PATTERNS = ["^d[hz]t$"]


def runs_with_all_variables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw runs whose files together hold every transport-matrix variable."""
    return cat.runs_with_all(_raw(spark, tables_dir), MATRIX_NAMES, MATRIX_PATTERNS)


_RAW_EXPLODED = """
r AS (SELECT DISTINCT ON (path) * FROM raw_files),
x AS (SELECT name, model, description, frequency, path,
      unnest(list_filter(string_split(coalesce(variable, ''), ','), lambda v: v <> '')) AS v FROM r),
ok AS (SELECT name FROM x GROUP BY name
       HAVING bool_or(v = 'tx_trans') AND bool_or(v = 'ty_trans') AND bool_or(v = 'mld')
          AND bool_or(v = 'area_t') AND bool_or(regexp_matches(v, '^d[hz]t$')))
"""

RUNS_WITH_ALL_VARIABLES_SQL = f"""
WITH {_RAW_EXPLODED}
SELECT r.name, any_value(r.model) AS model, count(DISTINCT r.path) AS n_files
FROM r JOIN ok USING (name) GROUP BY r.name
"""


def files_with_all_variables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files holding both the density-binned transport and its eddy term."""
    out = cat.files_with_all(_raw(spark, tables_dir), ["ty_trans_rho", "ty_trans_rho_gm"])
    return out.select("path", "name", "model", "frequency")


FILES_WITH_ALL_VARIABLES_SQL = """
WITH r AS (SELECT DISTINCT ON (path) path, name, model, frequency,
           string_split(coalesce(variable, ''), ',') AS vs FROM raw_files)
SELECT path, name, model, frequency FROM r
WHERE list_contains(vs, 'ty_trans_rho') AND list_contains(vs, 'ty_trans_rho_gm')
"""


def availability_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and experiment, the members having each required variable set."""
    out = cat.availability_summary(_catalog(spark, tables_dir),
                                   {"transport": cat.TRANSPORT_SET, "velocity": cat.VELOCITY_SET})
    return out.select("source_id", "experiment_id", "transport_members", "velocity_members")


def _has_set_sql(req):
    return " AND ".join(f"list_contains(vs, '{v}')" for v in req)


_MEMBER_SETS = """
ms AS (SELECT source_id, experiment_id, member_id, list(DISTINCT variable_id) AS vs
       FROM file_catalog GROUP BY ALL)
"""

AVAILABILITY_SUMMARY_SQL = f"""
WITH {_MEMBER_SETS},
t AS (SELECT source_id, experiment_id,
      {members_joined_sql(f"CASE WHEN {_has_set_sql(cat.TRANSPORT_SET)} THEN member_id END")} AS tm,
      {members_joined_sql(f"CASE WHEN {_has_set_sql(cat.VELOCITY_SET)} THEN member_id END")} AS vm
      FROM ms GROUP BY ALL)
SELECT source_id, experiment_id, nullif(tm, '') AS transport_members, nullif(vm, '') AS velocity_members
FROM t
"""


def eligible_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with both the transport and the velocity sets, ranked in member order."""
    return cat.eligible_members(_catalog(spark, tables_dir)).select(
        "source_id", "experiment_id", "member_id", "rank")


ELIGIBLE_MEMBERS_SQL = f"""
WITH {_MEMBER_SETS}
SELECT source_id, experiment_id, member_id,
       CAST(row_number() OVER (PARTITION BY source_id, experiment_id
            ORDER BY {member_key_sql('member_id')}, member_id) AS INTEGER) AS rank
FROM ms WHERE {_has_set_sql(cat.TRANSPORT_SET)} AND {_has_set_sql(cat.VELOCITY_SET)}
"""


# ----------------------------------------------------------------- static files

STATIC_VARIABLES = ["areacello", "volcello"]


def static_fields(cmip6: DataFrame, cmip5: DataFrame) -> DataFrame:
    """For each member with monthly files, its newest cell-area and cell-volume
    files; CMIP5 members take those of the static pseudo-member r0i0p0.

    Static rows are keyed by a derived source member (the member itself for
    CMIP6, r0i0p0 for CMIP5), so one equi-join gives every member its files.
    """
    h = cat.harmonize(cmip6, cmip5)
    members = (h.where(F.col("frequency") == "mon")
               .select("source_id", "experiment_id", "member_id", "cmip_version").distinct()
               .withColumn("static_member", F.when(F.col("cmip_version") == "CMIP5", F.lit("r0i0p0"))
                           .otherwise(F.col("member_id"))))
    static = (h.where((F.col("table_id") == "Ofx") & F.col("variable_id").isin(STATIC_VARIABLES))
              .select("source_id", "experiment_id", F.col("member_id").alias("static_member"),
                      "cmip_version", "variable_id", "version", "path"))
    newest = static.groupBy("source_id", "experiment_id", "static_member", "cmip_version",
                            "variable_id").agg(F.max("version").alias("version"))
    static = static.join(newest, ["source_id", "experiment_id", "static_member", "cmip_version",
                                  "variable_id", "version"], "left_semi")
    out = members.join(static, ["source_id", "experiment_id", "static_member", "cmip_version"])
    return out.select("source_id", "experiment_id", "member_id", "variable_id", "path").distinct()


def static_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell-area and cell-volume files of every member of both catalogs."""
    return static_fields(_catalog(spark, tables_dir), read_table(spark, tables_dir, "cmip5_catalog"))


STATIC_FIELDS_SQL = """
WITH h AS (SELECT DISTINCT source_id, experiment_id, member_id, table_id, variable_id, version, path,
                  frequency, 'CMIP6' AS era, member_id AS sm FROM file_catalog
           UNION ALL
           SELECT model, experiment, ensemble, CASE WHEN "table" = 'fx' THEN 'Ofx' ELSE "table" END,
                  variable, version, path, frequency, 'CMIP5', ensemble FROM cmip5_catalog),
m AS (SELECT DISTINCT source_id, experiment_id, member_id, era,
      CASE WHEN era = 'CMIP5' THEN 'r0i0p0' ELSE member_id END AS sm FROM h WHERE frequency = 'mon'),
s AS (SELECT * FROM h WHERE table_id = 'Ofx' AND variable_id IN ('areacello', 'volcello')),
sl AS (SELECT * FROM s WHERE version = (SELECT max(version) FROM s s2 WHERE s2.source_id = s.source_id
       AND s2.experiment_id = s.experiment_id AND s2.sm = s.sm AND s2.era = s.era
       AND s2.variable_id = s.variable_id))
SELECT DISTINCT m.source_id, m.experiment_id, m.member_id, sl.variable_id, sl.path
FROM m JOIN sl ON m.source_id = sl.source_id AND m.experiment_id = sl.experiment_id
 AND m.sm = sl.sm AND m.era = sl.era
"""


# ----------------------------------------------------------------------- reports

def catalog_availability_report(catalog: DataFrame) -> DataFrame:
    """Per model, experiment and variable: members in order and time ranges by start year."""
    rows = catalog.distinct()
    tr = F.when(F.col("time_range") != "na", F.struct(
        F.expr("try_cast(substring(time_range, 1, 4) AS INT)").alias("y"),
        F.col("time_range").alias("t")))
    return (rows.groupBy("source_id", "experiment_id", "variable_id")
            .agg(F.count_distinct("member_id").cast("int").alias("n_members"),
                 collect_members_in_order("member_id").alias("members"),
                 F.array_join(F.transform(F.array_sort(F.collect_set(tr)), lambda s: s["t"]), ",")
                 .alias("time_ranges")))


def catalog_availability_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, experiment and variable: members in numeric order and time ranges."""
    out = catalog_availability_report(_catalog(spark, tables_dir))
    return out.select("source_id", "experiment_id", "variable_id", "n_members", "members", "time_ranges")


CATALOG_AVAILABILITY_REPORT_SQL = f"""
SELECT source_id, experiment_id, variable_id, CAST(count(DISTINCT member_id) AS INTEGER) AS n_members,
  {members_joined_sql('member_id')} AS members,
  coalesce(array_to_string(list_transform(list_sort(list_distinct(list(
     CASE WHEN time_range <> 'na' THEN {{'y': TRY_CAST(substr(time_range, 1, 4) AS INTEGER), 't': time_range}} END
  ))), lambda x: x.t), ','), '') AS time_ranges
FROM file_catalog GROUP BY ALL
"""


def runs_for_matrices_report(raw: DataFrame, names, patterns, model_pattern: str) -> DataFrame:
    """Qualifying raw runs with description, frequencies and the matching variables."""
    ok = cat.runs_with_all(raw, names, patterns, model_pattern).select("name")
    rows = raw.distinct().join(ok, "name", "left_semi")
    exploded = rows.select("name", "model", "description", "frequency",
                           F.explode_outer(cat.variable_list()).alias("v"))
    met = cat.requirement_met(F.col("v"), names, patterns)
    any_met = F.lit(False)
    for c in met:
        any_met = any_met | F.coalesce(c, F.lit(False))
    # a run's files share its model and (where given) its description, so the
    # description comes from a distinct of its non-NULL values, joined back
    described = (rows.where(F.col("description").isNotNull())
                 .select("name", "description").distinct())
    return (exploded.groupBy("name", "model")
            .agg(F.array_join(F.array_sort(F.collect_set("frequency")), ",").alias("frequency"),
                 F.array_join(F.array_sort(F.collect_set(F.when(any_met, F.col("v")))), ",")
                 .alias("variable"))
            .join(described, "name", "left")
            .select("name", "model", "description", "frequency", "variable"))


def runs_for_matrices_report_job(spark: SparkSession, tables_dir: str,
                                 model_pattern: str = "-OM", out_dir: str | None = None) -> DataFrame:
    """Raw runs able to build transport matrices, saved as CSV with a header."""
    out = runs_for_matrices_report(_raw(spark, tables_dir), MATRIX_NAMES, MATRIX_PATTERNS,
                                   model_pattern)
    target = out_dir or scratch_dir(spark, "runs-for-matrices")
    # A report is one small file, made by the last task alone; values are written exactly, spaces included.
    (out.repartition(1).write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(target))
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).schema(
        "name string, model string, description string, frequency string, variable string"
    ).csv(target)


RUNS_FOR_MATRICES_REPORT_SQL = f"""
WITH {_RAW_EXPLODED}
SELECT x.name, any_value(x.model) AS model, any_value(x.description) AS description,
  array_to_string(list_sort(list_distinct(list(x.frequency))), ',') AS frequency,
  array_to_string(list_sort(list_distinct(list(CASE WHEN v IN ('tx_trans', 'ty_trans', 'mld', 'area_t')
     OR regexp_matches(v, '^d[hz]t$') THEN v END))), ',') AS variable
FROM x JOIN ok USING (name) WHERE regexp_matches(x.model, '-OM') GROUP BY x.name
"""
