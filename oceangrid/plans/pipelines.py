"""End-to-end reduction jobs: catalog to products.

Each job handles every member in one Spark plan per table: the member loop of
a batch script becomes a grouping key. Field rows are shuffled once, on their
cells, and all variables are reduced in the same aggregate; results are
unpivoted to one row per variable only after the reduction, when they are
smaller than the input by the number of time steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions import calendar as cal
from oceangrid.functions.labels import member_id_from_label, with_nan_as_null
from oceangrid.operators import catalog as cat
from oceangrid.operators import temporal as tm
from oceangrid.operators.commits import UNITS_PER_COMMIT, write_by_units
from oceangrid.operators.joins import broadcast_if_small
from oceangrid.operators.products import product_status, write_products
from oceangrid.plans.sql_fragments import (CLEAN_FIELD_CTE, CLEAN_SURFACE_CTE, DAYS_IN_MONTH_SQL, FIELD_VALUES,
                                           nan_null)
from oceangrid.session import input_bytes, scratch_dir
from oceangrid.sources.fields import (FIELD_CELL_KEYS, FIELD_ROW_KEYS, SURFACE_CELL_KEYS,
                                      SURFACE_ROW_KEYS, distinct_per_cell, facet_filter,
                                      latest_version_rows, run_table, year_window)
from oceangrid.sources.run_index import VERSION_KEYS, month_table, newest_months
from oceangrid.sources.tables import EDDY_VARIABLES, FIELD_VARIABLES, RUN_KEYS, read_table, table_path

# The model whose climatologies and eddy means the jobs make by default.
EXAMPLE_MODEL = "KELP-ESM1-0"
MEAN_STATE_COLUMNS = [*RUN_KEYS, "variable", "reduction", "k", "j", "i", "value"]


# ------------------------------------------------------------------ building blocks

def clean_field_rows(spark: SparkSession, tables_dir: str, runs: DataFrame | None,
                     filters: dict | None = None, window: DataFrame | tuple | None = None,
                     variables: Sequence[str] = FIELD_VARIABLES, dedup: bool = True,
                     versions_of: DataFrame | None = None) -> DataFrame:
    """Field rows of the selected runs: newest version per run, NaN as NULL,
    inside the window, copies removed on a cell partitioning.

    The versions are those in `versions_of`, such as a month table; without it
    the field is scanned for them.

    `runs` (one row per run, small) restricts the runs with a semi join.
    `window` is (first_year, n_years) for all runs, or a per-run table with
    columns first_year and last_year.
    """
    raw = read_table(spark, tables_dir, "field_monthly").where(facet_filter(filters))
    if runs is not None:
        raw = raw.join(run_table(runs.select(*RUN_KEYS).distinct()), RUN_KEYS, "left_semi")
    rows = raw.select(*FIELD_ROW_KEYS, "calendar", *variables)
    if isinstance(window, tuple):
        y0, n = window
        rows = rows.where(F.col("year").between(y0, y0 + n - 1))
    elif window is not None:
        rows = (rows.join(run_table(window.select(*RUN_KEYS, "first_year", "last_year")), RUN_KEYS)
                .where(F.col("year").between(F.col("first_year"), F.col("last_year")))
                .drop("first_year", "last_year"))
    rows = latest_version_rows(rows, raw if versions_of is None else versions_of)
    rows = with_nan_as_null(rows, variables)
    return distinct_per_cell(rows, FIELD_CELL_KEYS, FIELD_ROW_KEYS) if dedup else rows


def clean_surface_rows(spark: SparkSession, tables_dir: str, runs: DataFrame | None,
                       filters: dict | None = None, window=None, dedup: bool = True) -> DataFrame:
    raw = read_table(spark, tables_dir, "surface_monthly").where(facet_filter(filters))
    if runs is not None:
        raw = raw.join(run_table(runs.select(*RUN_KEYS).distinct()), RUN_KEYS, "left_semi")
    if isinstance(window, tuple):
        y0, n = window
        raw = raw.where(F.col("year").between(y0, y0 + n - 1))
    elif window is not None:
        raw = (raw.join(run_table(window.select(*RUN_KEYS, "first_year", "last_year")), RUN_KEYS)
               .where(F.col("year").between(F.col("first_year"), F.col("last_year")))
               .drop("first_year", "last_year"))
    rows = with_nan_as_null(raw, ["mlotst"])
    return distinct_per_cell(rows, SURFACE_CELL_KEYS, SURFACE_ROW_KEYS) if dedup else rows


def field_means_long(rows: DataFrame, keys: Sequence[str], variables: Sequence[str]) -> DataFrame:
    """Day-weighted window means of every variable, one row per variable."""
    means = tm.time_mean_weighted(tm.with_month_weight(rows), keys, variables)
    long = means.unpivot(list(keys), list(variables), "variable", "value")
    return long.withColumn("reduction", F.lit("mean"))


def mld_reductions_long(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of yearly maxima and window maximum of the mixed-layer depth."""
    yearly = tm.yearly_max(rows, keys, ["mlotst"])
    per_cell = yearly.groupBy(*keys).agg(F.avg("mlotst").alias("mean_of_yearly_max"),
                                         F.max("mlotst").alias("max"))
    long = per_cell.unpivot(list(keys), ["mean_of_yearly_max", "max"], "reduction", "value")
    return (long.withColumn("variable", F.lit("mlotst"))
            .withColumn("k", F.lit(None).cast("int")))


def static_long(spark: SparkSession, tables_dir: str, members: DataFrame,
                member_keys: Sequence[str]) -> DataFrame:
    """Cell area (k NULL, from the surface level) and cell volume, copied to
    every member of the model. The member table is small (one row per member)."""
    grid = with_nan_as_null(read_table(spark, tables_dir, "grid_cells"), ["areacello", "volcello"])
    area = grid.where(F.col("k") == 0).select(
        "source_id", F.lit(None).cast("int").alias("k"), "j", "i",
        F.lit("areacello").alias("variable"), F.col("areacello").cast("double").alias("value"))
    vol = grid.select("source_id", "k", "j", "i", F.lit("volcello").alias("variable"),
                      F.col("volcello").cast("double").alias("value"))
    static = area.unionByName(vol).withColumn("reduction", F.lit("static"))
    return static.join(run_table(members.select(*member_keys).distinct()), "source_id")


def _read_products(spark: SparkSession, target: str, window: str, filters: dict | None = None,
                   runs: DataFrame | None = None) -> DataFrame:
    """The products of one window and of the filtered runs; the folder may hold others.

    `runs` restricts them further to the runs it lists.
    """
    found = spark.read.parquet(target).where(facet_filter(filters) & (F.col("window") == window))
    return found if runs is None else found.join(run_table(runs.select(*RUN_KEYS).distinct()), RUN_KEYS, "left_semi")


# ------------------------------------------------------------------- mean state

def mean_state(spark: SparkSession, tables_dir: str, first_year: int, n_years: int,
               source_id: str | None = None, experiment_id: str | None = None,
               target: str | None = None, runs_per_commit: int = UNITS_PER_COMMIT) -> tuple[DataFrame, DataFrame]:
    """Mean state of every eligible member over a window of whole years.

    Eligible members hold all of mlotst, thetao, so, umo, vmo, uo, vo,
    volcello and areacello in the catalog. Returns their products read back
    and a status table naming the variables absent for a member.

    Runs are written and logged `runs_per_commit` at a time. After a stop, the
    same call goes on with the runs that are not finished.
    """
    filters = {k: v for k, v in (("source_id", source_id), ("experiment_id", experiment_id)) if v}
    catalog = read_table(spark, tables_dir, "file_catalog").where(facet_filter(filters))
    eligible = cat.eligible_members(catalog, [sorted(set(cat.TRANSPORT_SET) | set(cat.VELOCITY_SET))])
    eligible = broadcast_if_small(eligible.select(*RUN_KEYS))
    window = (first_year, n_years)
    label = cal.window_label(first_year, n_years)
    target = target or scratch_dir(spark, "mean-state")

    def write(runs: list[Row]) -> None:
        chosen = spark.createDataFrame([tuple(r[k] for k in RUN_KEYS) for r in runs], eligible.schema)
        facets = {k: sorted({r[k] for r in runs}) for k in RUN_KEYS}  # these reach the scans
        fields = field_means_long(clean_field_rows(spark, tables_dir, chosen, facets, window),
                                  FIELD_CELL_KEYS, FIELD_VARIABLES)
        mld = mld_reductions_long(clean_surface_rows(spark, tables_dir, chosen, facets, window), SURFACE_CELL_KEYS)
        static = static_long(spark, tables_dir, chosen, RUN_KEYS)
        out = (fields.select(*MEAN_STATE_COLUMNS).unionByName(mld.select(*MEAN_STATE_COLUMNS))
               .unionByName(static.select(*MEAN_STATE_COLUMNS)).withColumn("window", F.lit(label)))
        write_products(spark, out, target, sort_by=["reduction", "k", "j", "i"])

    inputs = {t: input_bytes(spark, table_path(tables_dir, t)) for t in ("field_monthly", "surface_monthly", "grid_cells")}
    write_by_units(spark, target, eligible, RUN_KEYS, write, {"means": label, "from": tables_dir, "bytes": inputs, **filters},
                   runs_per_commit)
    written = _read_products(spark, target, label, filters, eligible)
    expected = eligible.withColumn("variable", F.explode(F.array(*[
        F.lit(v) for v in [*FIELD_VARIABLES, "mlotst", "areacello", "volcello"]])))
    status = product_status(written, expected, RUN_KEYS + ["variable"])
    return written.select(*MEAN_STATE_COLUMNS), status


def mean_state_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per eligible member and variable of the 2010-2019 mean state: rows
    written, values present, and 'absent' where no value exists."""
    _, status = mean_state(spark, tables_dir, 2010, 10)
    return status.select(*RUN_KEYS, "variable", F.col("n_rows").cast("bigint"),
                         F.col("n_values").cast("bigint"), "status")


def mean_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean state of 2010-2019 for every eligible member of every model and experiment."""
    out, _ = mean_state(spark, tables_dir, 2010, 10)
    return out


def control_mean_state(spark: SparkSession, tables_dir: str, n_years: int,
                       source_id: str | None = None, target: str | None = None) -> DataFrame:
    """Mean state over the trailing N years of each piControl member, the window
    ending at the member's last year with a umo value. The window bounds are a
    one-row-per-member table, made once from the months that have a value."""
    filters = {"experiment_id": "piControl"}
    if source_id:
        filters["source_id"] = source_id
    months = newest_months(month_table(
        read_table(spark, tables_dir, "field_monthly").where(facet_filter(filters)), ["umo"]))
    bounds = broadcast_if_small(months.where("umo").groupBy(*RUN_KEYS).agg(F.max("year").alias("last_year"))
                                .withColumn("first_year", F.col("last_year") - F.lit(n_years - 1)))
    fields = field_means_long(clean_field_rows(spark, tables_dir, None, filters, bounds, versions_of=months),
                              FIELD_CELL_KEYS, FIELD_VARIABLES)
    mld = mld_reductions_long(clean_surface_rows(spark, tables_dir, None, filters, bounds),
                              SURFACE_CELL_KEYS)
    static = static_long(spark, tables_dir, bounds, RUN_KEYS)
    out = (fields.select(*MEAN_STATE_COLUMNS).unionByName(mld.select(*MEAN_STATE_COLUMNS))
           .unionByName(static.select(*MEAN_STATE_COLUMNS))
           .join(run_table(bounds.select(*RUN_KEYS, F.col("first_year").alias("window_start"))), RUN_KEYS)
           .withColumn("window", F.format_string("last%d", F.lit(n_years))))
    target = target or scratch_dir(spark, "control-mean-state")
    write_products(spark, out, target, sort_by=["reduction", "k", "j", "i"])
    back = _read_products(spark, target, f"last{n_years}", filters)
    return back.select("source_id", "member_id", "window_start", "variable", "reduction",
                       "k", "j", "i", "value")


def control_mean_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean state of the last 30 years of every piControl member."""
    return control_mean_state(spark, tables_dir, 30)


def multimodel_mean_state(spark: SparkSession, tables_dir: str, experiment_id: str,
                          first_year: int, n_years: int, variables: Sequence[str] = ("umo", "vmo"),
                          target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Window means of the transport variables for every model and member that
    the catalog lists with them; no eligibility test. A member gets rows only
    for the variables the catalog lists for it. Returns the products and a
    status table of catalogued variables that produced no rows."""
    variables = list(variables)
    listed = (read_table(spark, tables_dir, "file_catalog")
              .where((F.col("experiment_id") == experiment_id) & F.col("variable_id").isin(variables))
              .select(*RUN_KEYS, F.col("variable_id").alias("variable")).distinct())
    runs = listed.select(*RUN_KEYS).distinct()
    rows = clean_field_rows(spark, tables_dir, runs, {"experiment_id": experiment_id},
                            (first_year, n_years), variables)
    means = field_means_long(rows, FIELD_CELL_KEYS, variables).join(
        run_table(listed), [*RUN_KEYS, "variable"], "left_semi")
    out = means.withColumn("window", F.lit(cal.window_label(first_year, n_years)))
    target = target or scratch_dir(spark, "multimodel-mean-state")
    write_products(spark, out, target, sort_by=["k", "j", "i"])
    back = _read_products(spark, target, cal.window_label(first_year, n_years),
                          {"experiment_id": experiment_id}).where(F.col("variable").isin(variables))
    status = product_status(back, listed, [*RUN_KEYS, "variable"])
    return back.select("source_id", "member_id", "variable", "k", "j", "i", "value"), status


def multimodel_mean_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport means of 2010-2019 for every historical model and member the catalog lists."""
    out, _ = multimodel_mean_state(spark, tables_dir, "historical", 2010, 10)
    return out


# ------------------------------------------------------------------ climatology

def _climatology_long(rows: DataFrame, axis_rows: DataFrame, run_keys: Sequence[str],
                      cell_keys: Sequence[str], variables: Sequence[str], lumpby: str,
                      calendar_col: str | None) -> tuple[DataFrame, DataFrame]:
    """Climatology of de-duplicated `rows`, and the weight findings that fail.

    The time axis comes from `axis_rows`, the same rows before de-duplication,
    so it needs no second field shuffle; it is made once. Runs with a failing
    finding get no rows.
    """
    axis = broadcast_if_small(tm.time_axis(axis_rows, run_keys, calendar_col))
    failing = tm.check_weights(tm.group_weights(axis, run_keys, lumpby), run_keys, lumpby).where(~F.col("ok"))
    axis = axis.join(failing, list(run_keys), "left_anti")
    rows = tm.with_month_weight(rows, calendar_col)
    means = tm.period_means(rows, axis, run_keys, cell_keys, variables, lumpby)
    long = means.unpivot([*cell_keys, "period", "mean_days_in_month"], list(variables),
                         "variable", "value")
    return long.withColumn("period", F.col("period").cast("string")), failing


CYCLO_COLUMNS = ["member_id", "variable", "period", "k", "j", "i", "value", "mean_days_in_month"]


def cyclo_state(spark: SparkSession, tables_dir: str, source_id: str, experiment_id: str,
                first_year: int, n_years: int, lumpby: str = "month", target: str | None = None,
                months: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Monthly or seasonal climatology of every ocean variable and the
    mixed-layer depth, per member, over a window of whole years.

    Each period's weights must sum to one and all 12 months or 4 seasons must
    occur. A member that fails this for the ocean variables or the mixed-layer
    depth gets no rows for them; the rest continue. Returns the products and a
    table of the members and variables left out, with the failing periods.

    `months` is the month table that a run index keeps; versions, calendars and
    time axes come from it. Without one, the field's key columns are scanned
    for it once.
    """
    if lumpby not in ("month", "season"):
        raise ValueError("lumpby must be 'month' or 'season'")
    filters = {"source_id": source_id, "experiment_id": experiment_id}
    label = f"{cal.window_label(first_year, n_years)} by {lumpby}"
    window = (first_year, n_years)
    if months is None:
        months = month_table(read_table(spark, tables_dir, "field_monthly"), ())
    months = broadcast_if_small(months.where(facet_filter(filters)).select(
        *VERSION_KEYS, "calendar", "year", "month").distinct())
    served = newest_months(months).where(year_window(first_year, n_years))
    fields, fields_failing = _climatology_long(
        clean_field_rows(spark, tables_dir, None, filters, window, versions_of=months), served, RUN_KEYS,
        FIELD_CELL_KEYS, FIELD_VARIABLES, lumpby, "calendar")
    calendars = months.groupBy(*RUN_KEYS).agg(F.min("calendar").alias("calendar"))
    s_raw = (clean_surface_rows(spark, tables_dir, None, filters, window, dedup=False)
             .join(run_table(calendars), RUN_KEYS, "left").fillna("proleptic_gregorian", ["calendar"]))
    surface, surface_failing = _climatology_long(
        distinct_per_cell(s_raw, SURFACE_CELL_KEYS, SURFACE_ROW_KEYS), s_raw, RUN_KEYS, SURFACE_CELL_KEYS,
        ["mlotst"], lumpby, "calendar")
    surface = surface.withColumn("k", F.lit(None).cast("int"))
    left_out = fields_failing.withColumn("variable", F.explode(F.array(*[F.lit(v) for v in FIELD_VARIABLES]))) \
        .unionByName(surface_failing.withColumn("variable", F.lit("mlotst"))) \
        .groupBy(*RUN_KEYS, "variable").agg(F.array_sort(F.collect_set("group")).alias("periods"))
    cols = [*RUN_KEYS, "variable", "period", "k", "j", "i", "value", "mean_days_in_month"]
    out = (fields.select(*cols).unionByName(surface.select(*cols))
           .withColumn("window", F.lit(label)))
    target = target or scratch_dir(spark, f"cyclo-state-{lumpby}")
    write_products(spark, out, target, sort_by=["period", "k", "j", "i"])
    runs = served.select(*RUN_KEYS).unionByName(s_raw.select(*RUN_KEYS).distinct())
    written = _read_products(spark, target, label, filters, runs).join(run_table(left_out), [*RUN_KEYS, "variable"], "left_anti")
    return written.select(*CYCLO_COLUMNS), left_out


def cyclo_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climatology of 2010-2019 for every historical member."""
    out, _ = cyclo_state(spark, tables_dir, EXAMPLE_MODEL, "historical", 2010, 10, "month")
    return out


# ---------------------------------------------------------------- eddy transports

def eddy_rows(spark: SparkSession, tables_dir: str, experiment_id: str, first_year: int,
              n_years: int, source_id: str | None = None,
              members: Sequence[int] | None = None) -> DataFrame:
    """Archived eddy transports of the decades overlapping the window, members
    named by run id. The year predicate prunes the decade files; the table holds
    no row twice, so no de-duplication is needed."""
    cond = (F.col("experiment_id") == experiment_id) & \
        F.col("year").between(first_year, first_year + n_years - 1)
    rows = read_table(spark, tables_dir, "eddy_yearly").where(cond)
    if source_id:
        rows = rows.where(F.col("source_id") == source_id)
    rows = rows.withColumn("member_id", member_id_from_label("member"))
    if members is not None:
        rows = rows.where(F.col("member_id").isin([f"r{m}i1p1f1" for m in members]))
    return with_nan_as_null(rows, EDDY_VARIABLES)


def eddy_mean_state(spark: SparkSession, tables_dir: str, source_id: str, experiment_id: str, first_year: int,
                    n_years: int, members: Sequence[int] | None = None,
                    target: str | None = None) -> DataFrame:
    """Day-weighted window mean of the four eddy transports per member."""
    label = cal.window_label(first_year, n_years)
    rows = eddy_rows(spark, tables_dir, experiment_id, first_year, n_years, source_id, members)
    keys = ["source_id", "experiment_id", "member_id", "k", "j", "i"]
    means = field_means_long(rows.withColumn("calendar", F.lit("proleptic_gregorian")), keys,
                             EDDY_VARIABLES)
    out = means.withColumn("window", F.lit(label))
    target = target or scratch_dir(spark, "eddy-mean-state")
    write_products(spark, out, target, sort_by=["k", "j", "i"])
    facets = {"source_id": source_id, "experiment_id": experiment_id}
    if members is not None:
        facets["member_id"] = [f"r{m}i1p1f1" for m in members]
    return _read_products(spark, target, label, facets, rows).select("member_id", "variable", "k", "j", "i", "value")


def eddy_mean_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window mean of 2000-2014 of the eddy transports of every historical member."""
    return eddy_mean_state(spark, tables_dir, EXAMPLE_MODEL, "historical", 2000, 15)


def eddy_cyclo_state(spark: SparkSession, tables_dir: str, source_id: str, experiment_id: str, first_year: int,
                     n_years: int, target: str | None = None) -> DataFrame:
    """Monthly climatology of the four eddy transports per member; all 12
    months must occur with weights summing to one."""
    label = f"{cal.window_label(first_year, n_years)} by month"
    rows = eddy_rows(spark, tables_dir, experiment_id, first_year, n_years, source_id)
    keys = ["source_id", "experiment_id", "member_id"]
    long, failing = _climatology_long(rows, rows, keys, [*keys, "k", "j", "i"], EDDY_VARIABLES, "month", None)
    tm.require_weights_ok(failing, "eddy transports")
    out = long.withColumn("window", F.lit(label))
    target = target or scratch_dir(spark, "eddy-cyclo-state")
    write_products(spark, out, target, sort_by=["period", "k", "j", "i"])
    back = _read_products(spark, target, label, {"source_id": source_id, "experiment_id": experiment_id})
    return back.select("member_id", "variable", F.col("period").cast("int").alias("month"),
                       "k", "j", "i", "value", "mean_days_in_month")


def eddy_cyclo_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climatology of 2000-2014 of the eddy transports of every historical member."""
    return eddy_cyclo_state(spark, tables_dir, EXAMPLE_MODEL, "historical", 2000, 15)


# --------------------------------------------------------------------- raw runs

def raw_run_mean_state(spark: SparkSession, raw_files: DataFrame, transport: DataFrame,
                       run_name: str, first_year: int, n_years: int,
                       target: str | None = None) -> DataFrame:
    """Day-weighted window mean of the density-binned transports of one raw run.

    The catalog may know the run under another word in the last place but one
    of its name (1deg_x_cycle1_spinup_p00 as 1deg_x_cycle1_tuned_p00). It must
    have a catalogued file listing ty_trans_rho, else the job fails; the eddy
    term is reduced only when the run's files list it.
    """
    words, found = run_name.split("_"), F.split("name", "_")
    same_run = F.size(found) == len(words)
    for place, word in enumerate(words):
        if place != len(words) - 2:
            same_run = same_run & (F.get(found, F.lit(place)) == word)
    listed = (raw_files.where(same_run)
              .select(F.explode(cat.variable_list()).alias("v")).distinct()
              .where(F.col("v").isin("ty_trans_rho", "ty_trans_rho_gm")).collect())
    names = {r["v"] for r in listed}
    if "ty_trans_rho" not in names:
        raise ValueError(f"the raw-output catalog lists no ty_trans_rho for run {run_name!r}")
    variables = [v for v in ("ty_trans_rho", "ty_trans_rho_gm") if v in names]
    rows = (transport.where((F.col("run_name") == run_name)
                            & F.col("year").between(first_year, first_year + n_years - 1)))
    rows = with_nan_as_null(rows, variables).withColumn("calendar", F.lit("proleptic_gregorian"))
    means = field_means_long(rows, ["run_name", "k", "j", "i"], variables)
    out = means.withColumn("window", F.lit(cal.window_label(first_year, n_years)))
    target = target or scratch_dir(spark, "raw-run-mean-state")
    write_products(spark, out, target, keys=["run_name", "window", "variable"], sort_by=["k", "j", "i"])
    back = _read_products(spark, target, cal.window_label(first_year, n_years),
                          {"run_name": run_name, "variable": variables})
    return back.select("variable", "k", "j", "i", "value")


RAW_RUN, RAW_FIRST_YEAR, RAW_YEARS = "1deg_rean_iaf_cycle1_spinup_p00", 1990, 15


def raw_run_mean_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transport means of 1990-2004 of one raw run found through its catalog."""
    return raw_run_mean_state(spark, read_table(spark, tables_dir, "raw_files"),
                              read_table(spark, tables_dir, "density_transport"), RAW_RUN, RAW_FIRST_YEAR, RAW_YEARS)


# ------------------------------------------------------- statements of the results

_ALL_SET = sorted(set(cat.TRANSPORT_SET) | set(cat.VELOCITY_SET))
_RUN = "source_id, experiment_id, member_id"
_X = "CASE v.variable " + " ".join(
    f"WHEN '{x}' THEN CAST({x} AS DOUBLE)" for x in FIELD_VALUES) + " END"
_UNPIVOT_MEANS = (
    "SELECT {keys}, v.variable, 'mean' AS reduction, k, j, i, "
    f"sum(({_X}) * w) / sum(CASE WHEN ({_X}) IS NOT NULL THEN w END) AS value "
    "FROM {src}, (VALUES " + ", ".join(f"('{x}')" for x in FIELD_VALUES) + ") v(variable) "
    "GROUP BY {keys}, v.variable, k, j, i")

_MLD_STATIC = """
ym AS (SELECT {keys}, j, i, year, max(CAST(mlotst AS DOUBLE)) AS m FROM {surf} GROUP BY ALL),
mld AS (SELECT {keys}, 'mlotst' AS variable, 'max' AS reduction, CAST(NULL AS INTEGER) AS k, j, i,
        max(m) AS value FROM ym GROUP BY {keys}, j, i
        UNION ALL
        SELECT {keys}, 'mlotst', 'mean_of_yearly_max', CAST(NULL AS INTEGER), j, i, avg(m)
        FROM ym GROUP BY {keys}, j, i),
g AS (SELECT source_id, k, j, i, """ + nan_null("areacello") + """ AS areacello,
      """ + nan_null("volcello") + """ AS volcello FROM grid_cells),
st AS (SELECT {mkeys}, 'areacello' AS variable, 'static' AS reduction, CAST(NULL AS INTEGER) AS k, g.j, g.i,
       CAST(g.areacello AS DOUBLE) AS value FROM {members} m JOIN g ON g.source_id = m.source_id WHERE g.k = 0
       UNION ALL
       SELECT {mkeys}, 'volcello', 'static', g.k, g.j, g.i, CAST(g.volcello AS DOUBLE)
       FROM {members} m JOIN g ON g.source_id = m.source_id)
"""

MEAN_STATE_SQL = f"""
WITH {CLEAN_FIELD_CTE}, {CLEAN_SURFACE_CTE},
ms AS (SELECT source_id, experiment_id, member_id, list(DISTINCT variable_id) AS vs FROM file_catalog GROUP BY ALL),
el AS (SELECT source_id, experiment_id, member_id FROM ms
       WHERE {" AND ".join(f"list_contains(vs, '{v}')" for v in _ALL_SET)}),
f AS (SELECT frw.* FROM frw JOIN el USING (source_id, experiment_id, member_id) WHERE year BETWEEN 2010 AND 2019),
srf AS (SELECT sr.* FROM sr JOIN el USING (source_id, experiment_id, member_id) WHERE year BETWEEN 2010 AND 2019),
means AS ({_UNPIVOT_MEANS.format(keys=_RUN, src="f")}),
{_MLD_STATIC.format(keys=_RUN, surf="srf", members="el",
                    mkeys="m.source_id, m.experiment_id, m.member_id")}
SELECT * FROM means UNION ALL SELECT * FROM mld UNION ALL SELECT * FROM st
"""

CONTROL_MEAN_STATE_SQL = f"""
WITH {CLEAN_FIELD_CTE}, {CLEAN_SURFACE_CTE},
b AS (SELECT {_RUN}, max(year) AS last_year, max(year) - 29 AS first_year FROM fr
      WHERE experiment_id = 'piControl' AND umo IS NOT NULL GROUP BY ALL),
f AS (SELECT frw.* FROM frw JOIN b USING ({_RUN}) WHERE year BETWEEN b.first_year AND b.last_year),
srf AS (SELECT sr.* FROM sr JOIN b USING ({_RUN}) WHERE year BETWEEN b.first_year AND b.last_year),
means AS ({_UNPIVOT_MEANS.format(keys=_RUN, src="f")}),
{_MLD_STATIC.format(keys=_RUN, surf="srf", members="b",
                    mkeys="m.source_id, m.experiment_id, m.member_id")},
allr AS (SELECT * FROM means UNION ALL SELECT * FROM mld UNION ALL SELECT * FROM st)
SELECT a.source_id, a.member_id, CAST(b.first_year AS INTEGER) AS window_start, a.variable, a.reduction,
       a.k, a.j, a.i, a.value
FROM allr a JOIN b USING ({_RUN})
"""

MULTIMODEL_MEAN_STATE_SQL = f"""
WITH {CLEAN_FIELD_CTE},
lst AS (SELECT DISTINCT {_RUN}, variable_id AS variable FROM file_catalog
        WHERE experiment_id = 'historical' AND variable_id IN ('umo', 'vmo')),
f AS (SELECT * FROM frw WHERE experiment_id = 'historical' AND year BETWEEN 2010 AND 2019),
m AS ({_UNPIVOT_MEANS.format(keys=_RUN, src="f")})
SELECT m.source_id, m.member_id, m.variable, m.k, m.j, m.i, m.value
FROM m JOIN lst USING ({_RUN}, variable)
"""

CYCLO_STATE_SQL = f"""
WITH {CLEAN_FIELD_CTE}, {CLEAN_SURFACE_CTE},
f AS (SELECT * FROM frw WHERE source_id = '{EXAMPLE_MODEL}' AND experiment_id = 'historical' AND year BETWEEN 2010 AND 2019),
fax AS (SELECT {_RUN}, month, sum(w) AS wt, avg(w) AS md FROM (SELECT DISTINCT {_RUN}, year, month, w FROM f)
        GROUP BY {_RUN}, month QUALIFY count(*) OVER (PARTITION BY {_RUN}) = 12),
fm AS (SELECT {_RUN}, v.variable, month, k, j, i,
       coalesce(sum(CASE v.variable {" ".join(f"WHEN '{x}' THEN CAST({x} AS DOUBLE)" for x in FIELD_VALUES)} END
                    * w), 0.0) AS num
       FROM f, (VALUES {", ".join(f"('{x}')" for x in FIELD_VALUES)}) v(variable) GROUP BY ALL),
cal AS (SELECT {_RUN}, min(calendar) AS calendar FROM field_monthly GROUP BY ALL),
s AS (SELECT *, {DAYS_IN_MONTH_SQL.format(y="year", m="month", cal="calendar")} AS w
      FROM sr LEFT JOIN cal USING ({_RUN})
      WHERE source_id = '{EXAMPLE_MODEL}' AND experiment_id = 'historical' AND year BETWEEN 2010 AND 2019),
sax AS (SELECT {_RUN}, month, sum(w) AS wt, avg(w) AS md FROM (SELECT DISTINCT {_RUN}, year, month, w FROM s)
        GROUP BY {_RUN}, month QUALIFY count(*) OVER (PARTITION BY {_RUN}) = 12),
sm AS (SELECT {_RUN}, 'mlotst' AS variable, month, CAST(NULL AS INTEGER) AS k, j, i,
       coalesce(sum(CAST(mlotst AS DOUBLE) * w), 0.0) AS num FROM s GROUP BY ALL)
SELECT fm.member_id, fm.variable, CAST(fm.month AS VARCHAR) AS period, fm.k, fm.j, fm.i, num / wt AS value,
       md AS mean_days_in_month FROM fm JOIN fax USING ({_RUN}, month)
UNION ALL
SELECT sm.member_id, sm.variable, CAST(sm.month AS VARCHAR), sm.k, sm.j, sm.i, num / wt, md
FROM sm JOIN sax USING ({_RUN}, month)
"""

_EDDY = """
e AS (SELECT 'r' || (CAST(regexp_extract(member, '([0-9]+)$', 1) AS INTEGER) - 4) || 'i1p1f1' AS member_id,
      year, month, k, j, i, day(last_day(make_date(year, month, 1))) AS w, """ + ", ".join(
    f"{nan_null(v)} AS {v}" for v in EDDY_VARIABLES) + """
      FROM eddy_yearly WHERE experiment_id = 'historical' AND year BETWEEN 2000 AND 2014),
ev(variable) AS (VALUES """ + ", ".join(f"('{v}')" for v in EDDY_VARIABLES) + """)
"""
_EDDY_X = "CASE ev.variable " + " ".join(f"WHEN '{v}' THEN CAST({v} AS DOUBLE)" for v in EDDY_VARIABLES) + " END"

EDDY_MEAN_STATE_SQL = f"""
WITH {_EDDY}
SELECT member_id, ev.variable, k, j, i,
       sum({_EDDY_X} * w) / sum(CASE WHEN {_EDDY_X} IS NOT NULL THEN w END) AS value
FROM e, ev GROUP BY ALL
"""

EDDY_CYCLO_STATE_SQL = f"""
WITH {_EDDY},
ax AS (SELECT member_id, month, sum(w) AS wt, avg(w) AS md FROM (SELECT DISTINCT member_id, year, month, w FROM e)
       GROUP BY ALL),
m AS (SELECT member_id, ev.variable, month, k, j, i, coalesce(sum({_EDDY_X} * w), 0.0) AS num
      FROM e, ev GROUP BY ALL)
SELECT member_id, variable, month, k, j, i, num / wt AS value, md AS mean_days_in_month
FROM m JOIN ax USING (member_id, month)
"""

MEAN_STATE_STATUS_SQL = f"""
WITH ms AS (SELECT source_id, experiment_id, member_id, list(DISTINCT variable_id) AS vs FROM file_catalog
            GROUP BY ALL),
el AS (SELECT source_id, experiment_id, member_id FROM ms
       WHERE {" AND ".join(f"list_contains(vs, '{v}')" for v in _ALL_SET)}),
ex AS (SELECT el.*, v.variable FROM el, (VALUES {", ".join(f"('{v}')" for v in [*FIELD_VALUES, "mlotst",
                                                                                  "areacello", "volcello"])}) v(variable)),
res AS ({MEAN_STATE_SQL}),
c AS (SELECT source_id, experiment_id, member_id, variable, count(*) AS n_rows, count(value) AS n_values
      FROM res GROUP BY ALL)
SELECT ex.source_id, ex.experiment_id, ex.member_id, ex.variable, CAST(coalesce(c.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(c.n_values, 0) AS BIGINT) AS n_values,
       CASE WHEN coalesce(c.n_values, 0) > 0 THEN 'written' ELSE 'absent' END AS status
FROM ex LEFT JOIN c USING (source_id, experiment_id, member_id, variable)
"""

RAW_RUN_MEAN_STATE_SQL = f"""
WITH names AS (SELECT DISTINCT unnest(string_split(variable, ',')) AS variable FROM raw_files
               WHERE regexp_matches(name, '^1deg_rean_iaf_cycle1_[^_]*_p00$')),
t AS (FROM (SELECT k, j, i, day(last_day(make_date(year, month, 1))) AS w, {nan_null("ty_trans_rho")} AS ty_trans_rho,
            {nan_null("ty_trans_rho_gm")} AS ty_trans_rho_gm FROM density_transport
            WHERE run_name = '{RAW_RUN}' AND year BETWEEN {RAW_FIRST_YEAR} AND {RAW_FIRST_YEAR + RAW_YEARS - 1})
      UNPIVOT INCLUDE NULLS (x FOR variable IN (ty_trans_rho, ty_trans_rho_gm)))
SELECT variable, k, j, i, sum(CAST(x AS DOUBLE) * w) / sum(CASE WHEN x IS NOT NULL THEN w END) AS value
FROM t JOIN names USING (variable) GROUP BY ALL
"""
