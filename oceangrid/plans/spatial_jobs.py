"""Jobs over space: overturning streamfunction and its summaries, depth
means, cell-wise arithmetic, positional pairing, boxes and level lookup.

Jobs that inspect one time step of one run default to the first month of
2014 of member r1i1p1f1 of the historical experiment of KELP-ESM1-0, the
standard example run of these reports; every parameter can be passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.functions import calendar as cal
from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators import spatial as sp
from oceangrid.operators import temporal as tm
from oceangrid.plans.sql_fragments import CLEAN_FIELD_CTE, CLEAN_SURFACE_CTE, nan_null
from oceangrid.operators.products import write_columns_as_products, write_products
from oceangrid.operators.joins import broadcast_if_small
from oceangrid.session import checkpoint_dir, scratch_dir
from oceangrid.sources.fields import (FIELD_ROW_KEYS, SURFACE_ROW_KEYS, distinct_per_cell,
                                      field_rows, latest_version_rows, surface_rows)
from oceangrid.sources.tables import FIELD_VARIABLES, RUN_KEYS, read_table

EXAMPLE_RUN = {"source_id": "KELP-ESM1-0", "experiment_id": "historical",
               "member_id": "r1i1p1f1"}
EXAMPLE_STEP = (2014, 1)
TIME = ["year", "month"]
ZKEYS = ["run_name", "year", "month", "k", "j"]


# ------------------------------------------------------------------ overturning

def transport_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density-binned transport with NaN as NULL.

    Exact repeats count once. They are removed per zonal row, on the keys of the
    zonal sum that follows, so both share one shuffle.
    """
    rows = with_nan_as_null(read_table(spark, tables_dir, "density_transport"),
                            ["ty_trans_rho", "ty_trans_rho_gm"])
    return distinct_per_cell(rows, ZKEYS, [*ZKEYS, "i"])


def zonal_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum along longitude of the transport and its eddy term."""
    z = sp.zonal_sum(transport_rows(spark, tables_dir), ZKEYS, ["ty_trans_rho", "ty_trans_rho_gm"])
    return z.select(*ZKEYS, F.col("ty_trans_rho").alias("z"), F.col("ty_trans_rho_gm").alias("z_gm"))


_DT = f"""dt AS (SELECT DISTINCT run_name, year, month, k, j, i, {nan_null('ty_trans_rho')} AS t,
       {nan_null('ty_trans_rho_gm')} AS g FROM density_transport)"""

ZONAL_SUM_SQL = f"""
WITH {_DT}
SELECT run_name, year, month, k, j, coalesce(sum(CAST(t AS DOUBLE)), 0.0) AS z,
       coalesce(sum(CAST(g AS DOUBLE)), 0.0) AS z_gm
FROM dt GROUP BY ALL
"""


def overturning(rows: DataFrame) -> DataFrame:
    """Monthly streamfunction by density class and latitude row.

    psi accumulates the zonal transport over density classes minus the column
    total; the eddy term is summed zonally but not accumulated; psi_gm is NULL
    for runs whose eddy column is NULL throughout. Reducing along longitude
    first shrinks the data by the number of longitudes before any window.
    """
    # the count of eddy values rides along in the zonal sum, so finding the runs
    # without an eddy term needs no second scan of the transport table
    z = rows.groupBy(*ZKEYS).agg(
        F.coalesce(F.sum(F.col("ty_trans_rho").cast("double")), F.lit(0.0)).alias("ty_trans_rho"),
        F.coalesce(F.sum(F.col("ty_trans_rho_gm").cast("double")), F.lit(0.0)).alias("ty_trans_rho_gm"),
        F.count("ty_trans_rho_gm").alias("_n_gm"))
    # the zonal sum (longitude summed away) is read by the grid builder, the
    # per-run tables and the fill join: materialised once, the transport is
    # scanned once
    checkpoint_dir(rows.sparkSession)
    z = z.checkpoint(eager=True)
    has_gm = z.groupBy("run_name").agg((F.sum("_n_gm") > 0).alias("_has_gm"))
    z = z.drop("_n_gm")
    dense = sp.dense_levels(z, "run_name", TIME, ["ty_trans_rho", "ty_trans_rho_gm"])
    psi = sp.streamfunction(dense, ["run_name", *TIME, "j"], "ty_trans_rho")
    psi = psi.join(broadcast_if_small(has_gm), "run_name")
    psi_gm = F.when(F.col("_has_gm"), F.col("ty_trans_rho_gm"))
    return psi.select(*ZKEYS, "psi", psi_gm.alias("psi_gm"),
                      (F.col("psi") + F.coalesce(psi_gm, F.lit(0.0))).alias("psi_tot"))


def streamfunction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum of the zonal transport over density classes minus the total."""
    rows = transport_rows(spark, tables_dir)
    checkpoint_dir(spark)
    z = sp.zonal_sum(rows, ZKEYS, ["ty_trans_rho"]).checkpoint(eager=True)
    dense = sp.dense_levels(z, "run_name", TIME, ["ty_trans_rho"])
    return sp.streamfunction(dense, ["run_name", *TIME, "j"], "ty_trans_rho").select(*ZKEYS, "psi")


_PSI_CTE = f"""{_DT},
z AS (SELECT run_name, year, month, k, j, coalesce(sum(CAST(t AS DOUBLE)), 0.0) AS z,
      coalesce(sum(CAST(g AS DOUBLE)), 0.0) AS zg FROM dt GROUP BY ALL),
steps AS (SELECT DISTINCT run_name, year, month FROM z),
rowsj AS (SELECT DISTINCT run_name, j FROM z),
top AS (SELECT run_name, max(k) AS kmax, count(g) > 0 AS has_gm FROM dt GROUP BY ALL),
grid AS (SELECT s.run_name, s.year, s.month, r.j, UNNEST(range(0, t.kmax + 1)) AS k, t.has_gm
         FROM steps s JOIN rowsj r USING (run_name) JOIN top t USING (run_name)),
dense AS (SELECT g.run_name, g.year, g.month, CAST(g.k AS INTEGER) AS k, g.j, g.has_gm,
          coalesce(z.z, 0.0) AS z, coalesce(z.zg, 0.0) AS zg
          FROM grid g LEFT JOIN z ON g.run_name = z.run_name AND g.year = z.year
          AND g.month = z.month AND g.k = z.k AND g.j = z.j),
psi AS (SELECT run_name, year, month, k, j,
        sum(z) OVER (PARTITION BY run_name, year, month, j ORDER BY k
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - sum(z) OVER (PARTITION BY run_name, year, month, j) AS psi,
        CASE WHEN has_gm THEN zg END AS psi_gm FROM dense)"""

STREAMFUNCTION_SQL = f"""
WITH {_PSI_CTE}
SELECT run_name, year, month, k, j, psi FROM psi
"""

OVERTURNING_SQL = f"""
WITH {_PSI_CTE}
SELECT run_name, year, month, k, j, psi, psi_gm, psi + coalesce(psi_gm, 0.0) AS psi_tot FROM psi
"""


def overturning_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write psi, psi_gm and psi_tot per run (partitioned by run) and return the table they were written from."""
    target = out_dir or scratch_dir(spark, "overturning")
    psi = overturning(transport_rows(spark, tables_dir)).checkpoint(eager=True)
    write_columns_as_products(spark, psi, target, ZKEYS, PSI_COLUMNS, keys=["run_name"],
                              sort_by=["year", "month", "j", "k"])
    return psi


PSI_COLUMNS = ["psi", "psi_gm", "psi_tot"]


def overturning_time_mean(psi: DataFrame) -> DataFrame:
    """Whole-run day-weighted mean of psi, psi_gm and psi_tot per (k, j).

    Rows are grouped by run and water cell (k, j), a small group (the run's
    months), and combine partially before the shuffle."""
    rows = psi.withColumn("w", cal.gregorian_days_in_month("year", "month"))
    return tm.time_mean_weighted(rows, ["run_name", "k", "j"], PSI_COLUMNS)


def overturning_time_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-mean overturning streamfunction of every raw run."""
    out = overturning_time_mean(overturning(transport_rows(spark, tables_dir)))
    return out.select("run_name", "k", "j", *PSI_COLUMNS)


OVERTURNING_TIME_MEAN_SQL = f"""
WITH {_PSI_CTE},
p AS (SELECT *, psi + coalesce(psi_gm, 0.0) AS psi_tot, day(last_day(make_date(year, month, 1))) AS w FROM psi)
SELECT run_name, k, j, sum(psi * w) / sum(w) AS psi,
       sum(psi_gm * w) / sum(CASE WHEN psi_gm IS NOT NULL THEN w END) AS psi_gm,
       sum(psi_tot * w) / sum(w) AS psi_tot
FROM p GROUP BY run_name, k, j
"""


def overturning_summaries(psi: DataFrame) -> DataFrame:
    """Yearly means, whole-run mean and trailing 12- and 120-month means of psi_tot.

    `psi` should be a materialised table (a written product): four reductions
    read it, and recomputing the streamfunction four times would cost four
    scans of the raw transport.
    """
    # one shuffle by water cell (run, k, j): the yearly and whole-run means and
    # both rolling windows are grouped by supersets of it and reuse it
    rows = (psi.repartition("run_name", "k", "j")
            .withColumn("w", cal.gregorian_days_in_month("year", "month"))
            .withColumn("t_idx", cal.t_idx()))
    axis = rows.select("run_name", "year", "month", "w").distinct()
    num = F.sum(F.col("psi_tot") * F.col("w"))
    yearly_w = axis.groupBy("run_name", "year").agg(F.sum("w").alias("_wt"))
    yearly = (rows.groupBy("run_name", "year", "k", "j").agg(F.coalesce(num, F.lit(0.0)).alias("_n"))
              .join(broadcast_if_small(yearly_w), ["run_name", "year"])
              .select("run_name", F.lit("yearly").alias("product"), "year",
                      F.lit(None).cast("int").alias("month"), "k", "j",
                      (F.col("_n") / F.col("_wt")).alias("value")))
    whole = (rows.groupBy("run_name", "k", "j")
             .agg(F.try_divide(num, F.sum(F.when(F.col("psi_tot").isNotNull(), F.col("w")))).alias("value"))
             .select("run_name", F.lit("mean").alias("product"), F.lit(None).cast("int").alias("year"),
                     F.lit(None).cast("int").alias("month"), "k", "j", "value"))
    parts = [yearly, whole]
    for n in (12, 120):
        r = tm.rolling_mean_weighted(rows, ["run_name", "k", "j"], ["psi_tot"], n)
        parts.append(r.select("run_name", F.lit(f"rolling{n}").alias("product"), "year", "month",
                              "k", "j", F.col("psi_tot").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overturning_summaries_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Compute the streamfunction once, write it, then write four summary
    products per run from the written table and read them back."""
    base = out_dir or scratch_dir(spark, "overturning-summaries")
    psi_dir, sums_dir = f"{base}/psi", f"{base}/summaries"
    write_columns_as_products(spark, overturning(transport_rows(spark, tables_dir)), psi_dir, ZKEYS,
                              PSI_COLUMNS, keys=["run_name"], sort_by=["year", "month", "j", "k"])
    # only the psi_tot products are read; partition pruning skips the others
    psi_tot = (spark.read.parquet(psi_dir).where(F.col("variable") == "psi_tot")
               .select(*ZKEYS, F.col("value").alias("psi_tot")))
    write_products(spark, overturning_summaries(psi_tot), sums_dir,
                   keys=["product", "run_name"], sort_by=["year", "month", "k", "j"], resume=False)
    return spark.read.parquet(sums_dir).select("run_name", "product", "year", "month", "k", "j", "value")


OVERTURNING_SUMMARIES_SQL = f"""
WITH {_PSI_CTE},
pt AS (SELECT run_name, year, month, k, j, psi + coalesce(psi_gm, 0.0) AS v,
       day(last_day(make_date(year, month, 1))) AS w, 12 * year + month - 1 AS t FROM psi),
yw AS (SELECT run_name, year, sum(w) AS wt FROM (SELECT DISTINCT run_name, year, month, w FROM pt)
       GROUP BY ALL),
yearly AS (SELECT p.run_name, 'yearly' AS product, p.year, CAST(NULL AS INTEGER) AS month, k, j,
           coalesce(sum(v * w), 0.0) / any_value(yw.wt) AS value
           FROM pt p JOIN yw USING (run_name, year) GROUP BY p.run_name, p.year, k, j),
whole AS (SELECT run_name, 'mean' AS product, CAST(NULL AS INTEGER) AS year,
          CAST(NULL AS INTEGER) AS month, k, j, sum(v * w) / sum(w) AS value
          FROM pt GROUP BY run_name, k, j),
r12 AS (SELECT run_name, 'rolling12' AS product, year, month, k, j,
        CASE WHEN count(v) OVER w12 = 12 THEN sum(v * w) OVER w12 / sum(w) OVER w12 END AS value
        FROM pt WINDOW w12 AS (PARTITION BY run_name, k, j ORDER BY t
                               RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)),
r120 AS (SELECT run_name, 'rolling120' AS product, year, month, k, j,
         CASE WHEN count(v) OVER w120 = 120 THEN sum(v * w) OVER w120 / sum(w) OVER w120 END AS value
         FROM pt WINDOW w120 AS (PARTITION BY run_name, k, j ORDER BY t
                                 RANGE BETWEEN 119 PRECEDING AND CURRENT ROW))
SELECT * FROM yearly UNION ALL SELECT * FROM whole UNION ALL SELECT * FROM r12
UNION ALL SELECT * FROM r120
"""


# ------------------------------------------------------------ fields and geometry

def _grid_rows(spark, tables_dir, source_id=None):
    g = read_table(spark, tables_dir, "grid_cells")
    if source_id is not None:
        g = g.where(F.col("source_id") == source_id)
    return with_nan_as_null(g, ["dht", "areacello", "volcello"])


def _volume_weighted(rows: DataFrame, grid: DataFrame) -> DataFrame:
    out = rows.join(grid, ["source_id", "k", "j", "i"], "inner")
    return out.select(*RUN_KEYS, "year", "month", "k", "j", "i",
                      (F.col("thetao").cast("double") * F.col("volcello")).alias("value"))


def combine_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted temperature: thetao times the cell volume, per field row.

    Repeated rows are dropped row by row, so nothing gathers the runs of a cell.
    The geometry (one row per grid cell) is broadcast if it is measured small.
    """
    rows = field_rows(spark, tables_dir, variables=["thetao"])
    grid = _grid_rows(spark, tables_dir).select("source_id", "k", "j", "i", "volcello")
    return _volume_weighted(rows.distinct(), broadcast_if_small(grid))


def combine_stored_fields(spark: SparkSession, fields: str, grid: str) -> DataFrame:
    """As `combine_fields_job`, from a field and a geometry table stored by cell.

    Both tables come from `oceangrid.sources.cells.store_by_cell` with the same
    number of buckets. They are joined bucket by bucket, so the field is not
    shuffled, however large the grid is.
    """
    raw = spark.table(fields)
    rows = latest_version_rows(raw.select(*FIELD_ROW_KEYS, "thetao"), raw)
    cells = with_nan_as_null(spark.table(grid), ["volcello"]).select("source_id", "k", "j", "i", "volcello")
    return _volume_weighted(with_nan_as_null(rows, ["thetao"]).distinct(), cells.hint("merge"))


COMBINE_FIELDS_SQL = f"""
WITH {CLEAN_FIELD_CTE}
SELECT f.source_id, f.experiment_id, f.member_id, f.year, f.month, f.k, f.j, f.i,
       CAST(f.thetao AS DOUBLE) * CAST({nan_null('g.volcello')} AS DOUBLE) AS value
FROM fr f JOIN grid_cells g ON f.source_id = g.source_id AND f.k = g.k AND f.j = g.j AND f.i = g.i
"""


def _one_step(spark, tables_dir, run, year, month, variables):
    rows = field_rows(spark, tables_dir, filters=run, first_year=year, n_years=1,
                      variables=variables).where(F.col("month") == month)
    return rows.distinct()


def align_by_position_job(spark: SparkSession, tables_dir: str, run: dict | None = None,
                          year: int = EXAMPLE_STEP[0], month: int = EXAMPLE_STEP[1]) -> DataFrame:
    """Pair one step of uo with the model's cell thickness by index position."""
    run = run or EXAMPLE_RUN
    a = _one_step(spark, tables_dir, run, year, month, ["uo"])
    b = _grid_rows(spark, tables_dir, run["source_id"])
    return sp.align_by_position(a, b, ["k", "j", "i"], "uo", "dht")


def _step_sql(extra_cols: str = "") -> str:
    s, e, m = EXAMPLE_RUN["source_id"], EXAMPLE_RUN["experiment_id"], EXAMPLE_RUN["member_id"]
    y, mo = EXAMPLE_STEP
    return (f"a AS (SELECT * FROM fr WHERE source_id = '{s}' AND experiment_id = '{e}' "
            f"AND member_id = '{m}' AND year = {y} AND month = {mo}), "
            f"g AS (SELECT k, j, i, lon, lat, {nan_null('dht')} AS dht FROM grid_cells "
            f"WHERE source_id = '{s}')")


ALIGN_BY_POSITION_SQL = f"""
WITH {CLEAN_FIELD_CTE}, {_step_sql()},
ak AS (SELECT k, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS kp FROM (SELECT DISTINCT k FROM a)),
aj AS (SELECT j, CAST(row_number() OVER (ORDER BY j) AS INTEGER) AS jp FROM (SELECT DISTINCT j FROM a)),
ai AS (SELECT i, CAST(row_number() OVER (ORDER BY i) AS INTEGER) AS ip FROM (SELECT DISTINCT i FROM a)),
bk AS (SELECT k, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS kp FROM (SELECT DISTINCT k FROM g)),
bj AS (SELECT j, CAST(row_number() OVER (ORDER BY j) AS INTEGER) AS jp FROM (SELECT DISTINCT j FROM g)),
bi AS (SELECT i, CAST(row_number() OVER (ORDER BY i) AS INTEGER) AS ip FROM (SELECT DISTINCT i FROM g)),
pa AS (SELECT kp, jp, ip, CAST(uo AS DOUBLE) AS a FROM a JOIN ak USING (k) JOIN aj USING (j) JOIN ai USING (i)),
pb AS (SELECT kp, jp, ip, CAST(dht AS DOUBLE) AS b FROM g JOIN bk USING (k) JOIN bj USING (j) JOIN bi USING (i))
SELECT kp AS k_pos, jp AS j_pos, ip AS i_pos, a, b FROM pa JOIN pb USING (kp, jp, ip)
"""


def depth_flow_comparison(spark: SparkSession, tables_dir: str, run: dict, year: int,
                          month: int, variable: str, box=None) -> DataFrame:
    """Plain, thickness-weighted and zero-filled depth means per (j, i).

    Thickness (NULL as 0) is paired with the velocity by index. plain and
    weighted run over the field's levels; zero_filled runs over all grid
    levels of the cell with a missing velocity counted as 0. Both sides are
    one time step of one run, so the joins are on small tables.
    """
    a = _one_step(spark, tables_dir, run, year, month, [variable]).select("k", "j", "i", variable)
    g = _grid_rows(spark, tables_dir, run["source_id"])
    if box is not None:
        g = g.where(sp.in_lon_lat_box("lon", "lat", *box))
    g = g.select("k", "j", "i", F.coalesce(F.col("dht").cast("double"), F.lit(0.0)).alias("dz"))
    x = F.col(variable).cast("double")
    on_field = (a.join(g, ["k", "j", "i"], "left" if box is None else "inner")
                .withColumn("dz", F.coalesce("dz", F.lit(0.0))))
    pw = on_field.groupBy("j", "i").agg(
        F.avg(x).alias("plain"),
        F.try_divide(F.sum(x * F.col("dz")),
                     F.sum(F.when(x.isNotNull(), F.col("dz")))).alias("weighted"))
    zf = (g.join(a, ["k", "j", "i"], "left").groupBy("j", "i")
          .agg(F.try_divide(F.sum(F.coalesce(x, F.lit(0.0)) * F.col("dz")),
                            F.sum("dz")).alias("zero_filled")))
    return pw.join(zf, ["j", "i"], "left").select("j", "i", "plain", "weighted", "zero_filled")


def depth_mean_job(spark: SparkSession, tables_dir: str, variable: str = "uo") -> DataFrame:
    """Plain mean over depth levels of one step of a velocity."""
    y, m = EXAMPLE_STEP
    out = depth_flow_comparison(spark, tables_dir, EXAMPLE_RUN, y, m, variable)
    return out.select("j", "i", F.col("plain").alias("value"))


def depth_mean_weighted_job(spark: SparkSession, tables_dir: str, variable: str = "uo") -> DataFrame:
    """Thickness-weighted mean over the levels that have a value."""
    y, m = EXAMPLE_STEP
    out = depth_flow_comparison(spark, tables_dir, EXAMPLE_RUN, y, m, variable)
    return out.select("j", "i", F.col("weighted").alias("value"))


def depth_mean_zero_filled_job(spark: SparkSession, tables_dir: str,
                               variable: str = "uo") -> DataFrame:
    """Thickness-weighted mean over all levels, a missing value counting as 0."""
    y, m = EXAMPLE_STEP
    out = depth_flow_comparison(spark, tables_dir, EXAMPLE_RUN, y, m, variable)
    return out.select("j", "i", F.col("zero_filled").alias("value"))


EXAMPLE_BOX = (30.0, 150.0, -30.0, 30.0)


def depth_flow_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three depth means of vo over a longitude-latitude box at one step."""
    y, m = EXAMPLE_STEP
    return depth_flow_comparison(spark, tables_dir, EXAMPLE_RUN, y, m, "vo", EXAMPLE_BOX)


def _depth_sql(var: str, box: bool) -> str:
    w, d, s, n = EXAMPLE_BOX
    gfilter = (f"WHERE ((lon - {w}) - 360.0 * floor((lon - {w}) / 360.0)) <= {d} "
               f"AND lat BETWEEN {s} AND {n}") if box else ""
    join = "JOIN" if box else "LEFT JOIN"
    return f"""
WITH {CLEAN_FIELD_CTE}, {_step_sql()},
gb AS (SELECT k, j, i, coalesce(CAST(dht AS DOUBLE), 0.0) AS dz FROM g {gfilter}),
pw AS (SELECT a.j, a.i, avg(CAST(a.{var} AS DOUBLE)) AS plain,
       CASE WHEN sum(CASE WHEN a.{var} IS NOT NULL THEN coalesce(gb.dz, 0.0) END) <> 0 THEN
       sum(CAST(a.{var} AS DOUBLE) * coalesce(gb.dz, 0.0))
       / sum(CASE WHEN a.{var} IS NOT NULL THEN coalesce(gb.dz, 0.0) END) END AS weighted
       FROM a {join} gb ON a.k = gb.k AND a.j = gb.j AND a.i = gb.i GROUP BY a.j, a.i),
zf AS (SELECT gb.j, gb.i, CASE WHEN sum(gb.dz) <> 0 THEN
       sum(coalesce(CAST(a.{var} AS DOUBLE), 0.0) * gb.dz) / sum(gb.dz) END AS zero_filled
       FROM gb LEFT JOIN a ON a.k = gb.k AND a.j = gb.j AND a.i = gb.i GROUP BY gb.j, gb.i)
SELECT pw.j, pw.i, plain, weighted, zero_filled FROM pw LEFT JOIN zf USING (j, i)
"""


DEPTH_FLOW_COMPARISON_SQL = _depth_sql("vo", True)
_DEPTH_SQL = _depth_sql("uo", False)
DEPTH_MEAN_SQL = f"SELECT j, i, plain AS value FROM ({_DEPTH_SQL})"
DEPTH_MEAN_WEIGHTED_SQL = f"SELECT j, i, weighted AS value FROM ({_DEPTH_SQL})"
DEPTH_MEAN_ZERO_FILLED_SQL = f"SELECT j, i, zero_filled AS value FROM ({_DEPTH_SQL})"


def region_subset_job(spark: SparkSession, tables_dir: str, box=EXAMPLE_BOX) -> DataFrame:
    """Mixed-layer rows of the cells inside a longitude-latitude box."""
    cells = (_grid_rows(spark, tables_dir).where(F.col("k") == 0)
             .where(sp.in_lon_lat_box("lon", "lat", *box)).select("source_id", "j", "i"))
    rows = surface_rows(spark, tables_dir).join(cells, ["source_id", "j", "i"], "left_semi")
    return rows.dropDuplicates(SURFACE_ROW_KEYS).select(
        *RUN_KEYS, "year", "month", "j", "i", "mlotst")


REGION_SUBSET_SQL = f"""
WITH {CLEAN_SURFACE_CTE},
c AS (SELECT DISTINCT source_id, j, i FROM grid_cells WHERE k = 0
      AND ((lon - {EXAMPLE_BOX[0]}) - 360.0 * floor((lon - {EXAMPLE_BOX[0]}) / 360.0)) <= {EXAMPLE_BOX[1]}
      AND lat BETWEEN {EXAMPLE_BOX[2]} AND {EXAMPLE_BOX[3]})
SELECT sr.* FROM sr WHERE EXISTS (SELECT 1 FROM c WHERE c.source_id = sr.source_id
                                  AND c.j = sr.j AND c.i = sr.i)
"""


# Coordinate names used by other model outputs and their common names here.
GRID_ALIASES = {"xt_ocean": "lon", "yt_ocean": "lat", "st_ocean": "lev",
                "longitude": "lon", "latitude": "lat", "olevel": "lev", "nav_lon": "lon",
                "nav_lat": "lat", "deptht": "lev"}


def normalize_grid(grid: DataFrame, depth_factor: float = 1.0,
                   aliases: dict | None = None) -> DataFrame:
    """Common column names, longitudes in [0, 360), depth in metres, and NaN as
    NULL in area and volume. `aliases` maps other coordinate names to the
    common ones (by default GRID_ALIASES, applied to the columns present)."""
    names = {k: v for k, v in (aliases or GRID_ALIASES).items()
             if k in grid.columns and v not in grid.columns}
    grid = grid.withColumnsRenamed(names)
    lons = [c for c in ["lon", "lon_v0", "lon_v1", "lon_v2", "lon_v3"] if c in grid.columns]
    out = grid.withColumns({c: F.pmod(F.col(c), F.lit(360.0)) for c in lons})
    if "lev" in out.columns:
        out = out.withColumn("lev", F.col("lev") * F.lit(float(depth_factor)))
    return with_nan_as_null(out, [c for c in ["areacello", "volcello"] if c in out.columns])


def normalize_grid_job(spark: SparkSession, tables_dir: str, depth_factor: float = 1.0) -> DataFrame:
    """Model geometry on common conventions: longitudes in [0, 360), depth in metres."""
    out = normalize_grid(read_table(spark, tables_dir, "grid_cells"), depth_factor)
    return out.select("source_id", "k", "j", "i", "lev", "lon", "lat",
                      "lon_v0", "lon_v1", "lon_v2", "lon_v3",
                      "lat_v0", "lat_v1", "lat_v2", "lat_v3", "areacello", "volcello")


def _mod360(c):
    return f"({c} - 360.0 * floor({c} / 360.0))"


NORMALIZE_GRID_SQL = f"""
SELECT source_id, k, j, i, lev * 1.0 AS lev, {_mod360('lon')} AS lon, lat,
       {_mod360('lon_v0')} AS lon_v0, {_mod360('lon_v1')} AS lon_v1,
       {_mod360('lon_v2')} AS lon_v2, {_mod360('lon_v3')} AS lon_v3,
       lat_v0, lat_v1, lat_v2, lat_v3, {nan_null('areacello')} AS areacello,
       {nan_null('volcello')} AS volcello
FROM grid_cells
"""


# ------------------------------------------------------------------- selection

def select_index_job(spark: SparkSession, tables_dir: str, run: dict | None = None,
                     n: int = 3) -> DataFrame:
    """The n-th (zero-based) time step of a run, without its time columns."""
    rows = field_rows(spark, tables_dir, filters=run or EXAMPLE_RUN)
    return select_index(rows, n)


def select_index(rows: DataFrame, n: int) -> DataFrame:
    """Cells of the n-th step in time order; no rows when there are n or fewer steps.

    The steps of one run form a tiny axis, ranked in a single window; the
    chosen step is then applied with a semi join, never a window over cells.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    steps = rows.select("year", "month").distinct().withColumn(
        "_pos", F.row_number().over(Window.orderBy("year", "month")) - 1)
    chosen = steps.where(F.col("_pos") == n).select("year", "month")
    # at most one row (the step at position n), so broadcasting it is always safe
    picked = rows.join(F.broadcast(chosen), ["year", "month"], "left_semi")
    return picked.select("k", "j", "i", *FIELD_VARIABLES).distinct()


SELECT_INDEX_SQL = f"""
WITH {CLEAN_FIELD_CTE},
r AS (SELECT * FROM fr WHERE source_id = '{EXAMPLE_RUN["source_id"]}'
      AND experiment_id = '{EXAMPLE_RUN["experiment_id"]}' AND member_id = '{EXAMPLE_RUN["member_id"]}'),
s AS (SELECT year, month, row_number() OVER (ORDER BY year, month) - 1 AS pos
      FROM (SELECT DISTINCT year, month FROM r))
SELECT k, j, i, {", ".join(FIELD_VARIABLES)} FROM r JOIN s USING (year, month) WHERE pos = 3
"""


def select_nearest(axis: DataFrame, targets: list[float], value: str = "lev") -> DataFrame:
    """For each target, the axis entry with the closest value; a tie goes to the
    greater value and a target outside the axis takes the end entry.

    Each axis entry owns the interval between the midpoints to its
    neighbours, so every target matches exactly one entry and no target is
    compared with the whole axis.
    """
    spark = axis.sparkSession
    ordered = Window.orderBy(value)
    bounds = (axis.withColumn("_prev", F.lag(value).over(ordered))
              .withColumn("_next", F.lead(value).over(ordered))
              .withColumn("_lo", (F.col("_prev") + F.col(value)) / 2)
              .withColumn("_hi", (F.col(value) + F.col("_next")) / 2))
    t = spark.createDataFrame([(float(x),) for x in sorted(set(targets))], "target double")
    cond = ((F.col("_lo").isNull() | (F.col("target") >= F.col("_lo")))
            & (F.col("_hi").isNull() | (F.col("target") < F.col("_hi"))))
    return t.join(broadcast_if_small(bounds), cond, "inner")


EXAMPLE_TARGETS = [0.0, 10.0, 20.0, 50.0, 100.0, 1000.0]


def select_nearest_job(spark: SparkSession, tables_dir: str, source_id: str = "KELP-ESM1-0",
                       targets: list[float] | None = None) -> DataFrame:
    """Closest model level to each target depth."""
    axis = (read_table(spark, tables_dir, "grid_cells").where(F.col("source_id") == source_id)
            .select("k", "lev").distinct())
    out = select_nearest(axis, targets or EXAMPLE_TARGETS)
    return out.select("target", "k", "lev")


SELECT_NEAREST_SQL = f"""
WITH ax AS (SELECT DISTINCT k, lev FROM grid_cells WHERE source_id = 'KELP-ESM1-0'),
t AS (SELECT CAST(unnest([{", ".join(str(x) for x in EXAMPLE_TARGETS)}]) AS DOUBLE) AS target)
SELECT target, arg_min(k, [abs(lev - target), -lev]) AS k, arg_min(lev, [abs(lev - target), -lev]) AS lev
FROM t, ax GROUP BY target
"""
