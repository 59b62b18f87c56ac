"""Operators against an independent dense NumPy model on random masked grids,
results that must not depend on partitioning, and the selection helpers."""

import os

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oceangrid.operators import spatial as sp
from oceangrid.operators import temporal as tm
from oceangrid.operators.selection import rename_variables, select_variables
from oceangrid.plans.temporal_jobs import time_mean_weighted_job
from oceangrid.sources.scans import scan_glob, scan_selection
from oceangrid.sources.tables import SCHEMAS, read_table

RUN = ["source_id", "experiment_id", "member_id"]
CELL = [*RUN, "k", "j", "i"]
MONTH_DAYS = np.array([31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31], dtype=float)


def _days(year, month):
    leap = (year % 4 == 0 and year % 100 != 0) or year % 400 == 0
    return 29.0 if (month == 2 and leap) else MONTH_DAYS[month - 1]


def _grid_rows(seed, n_years, nk, nj, ni, missing):
    """A dense field (time, k, j, i) with missing values, as NumPy and as rows."""
    rng = np.random.default_rng(seed)
    nt = 12 * n_years
    x = rng.integers(-50, 50, size=(nt, nk, nj, ni)).astype(float)
    x[rng.random(x.shape) < missing] = np.nan
    rows = []
    for t in range(nt):
        y, m = 2000 + t // 12, t % 12 + 1
        for (k, j, i), v in np.ndenumerate(x[t]):
            rows.append(("M", "e", "r1", y, m, k, j, i, "proleptic_gregorian",
                         None if np.isnan(v) else float(v)))
    return x, rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "source_id string, experiment_id string, member_id string, "
                                       "year int, month int, k int, j int, i int, calendar string, x double")


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), missing=st.sampled_from([0.0, 0.3, 0.9]))
def test_weighted_mean_and_climatology_match_a_dense_model(spark, seed, missing):
    x, rows = _grid_rows(seed, 2, 2, 2, 3, missing)
    df = _frame(spark, rows)
    w = np.array([_days(2000 + t // 12, t % 12 + 1) for t in range(x.shape[0])])
    present = ~np.isnan(x)
    num = np.nansum(x * w[:, None, None, None], axis=0)
    den = np.sum(present * w[:, None, None, None], axis=0)
    with np.errstate(invalid="ignore", divide="ignore"):
        want = np.where(den > 0, num / den, np.nan)
    got = tm.time_mean_weighted(tm.with_month_weight(df), CELL, ["x"]).collect()
    for r in got:
        expect = want[r["k"], r["j"], r["i"]]
        assert (r["x"] is None and np.isnan(expect)) or r["x"] == pytest.approx(expect)
    # monthly climatology: no renormalisation, denominator from the time axis
    clim = tm.period_means(tm.with_month_weight(df), tm.time_axis(df, RUN), RUN, CELL, ["x"], "month")
    for r in clim.collect():
        ts = [t for t in range(x.shape[0]) if t % 12 + 1 == r["period"]]
        vals = x[ts, r["k"], r["j"], r["i"]]
        expect = np.nansum(vals * w[ts]) / w[ts].sum()
        assert r["x"] == pytest.approx(expect)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000))
def test_streamfunction_matches_a_dense_model(spark, seed):
    rng = np.random.default_rng(seed)
    nk, nj, ni = 4, 3, 5
    z = rng.integers(-9, 9, size=(nk, nj, ni)).astype(float)
    z[rng.random(z.shape) < 0.3] = np.nan
    rows = [("run", 2000, 1, k, j, i, None if np.isnan(v) else float(v))
            for (k, j, i), v in np.ndenumerate(z) if not (k == 1 and j == 0)]  # a level row absent
    df = spark.createDataFrame(rows, "run_name string, year int, month int, k int, j int, i int, t double")
    zs = sp.zonal_sum(df, ["run_name", "year", "month", "k", "j"], ["t"])
    dense = sp.dense_levels(zs, "run_name", ["year", "month"], ["t"])
    psi = {(r["k"], r["j"]): r["psi"] for r in
           sp.streamfunction(dense, ["run_name", "year", "month", "j"], "t").collect()}
    zz = np.nansum(z, axis=2)
    zz[1, 0] = 0.0
    want = np.cumsum(zz, axis=0) - zz.sum(axis=0)
    for (k, j), v in psi.items():
        assert v == pytest.approx(want[k, j])
    assert all(psi[(nk - 1, j)] == pytest.approx(0.0) for j in range(nj))


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    base = sorted(time_mean_weighted_job(spark, mid_dir).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(time_mean_weighted_job(spark, mid_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(base) == len(other)
    for a, b in zip(base, other):
        assert a[:6] == b[:6]
        assert (a[6] is None and b[6] is None) or a[6] == pytest.approx(b[6])


def test_select_and_rename_variables(spark, small_dir):
    field = read_table(spark, small_dir, "field_monthly")
    kept = select_variables(field, keep=["umo", "vmo"])
    assert [c for c in kept.columns if c not in ("umo", "vmo")] == \
        [c for c in field.columns if c not in ("umo", "vmo", "uo", "vo", "thetao", "so", "agessc")]
    dropped = select_variables(field, drop=["agessc"])
    assert "agessc" not in dropped.columns and "thetao" in dropped.columns
    assert "mlotst" in rename_variables(field.withColumnRenamed("thetao", "mld"), {"mld": "mlotst"}).columns
    with pytest.raises(ValueError):
        select_variables(field, keep=["nope"])


def test_scan_by_catalog_selection_and_by_pattern(spark, small_dir, workdir):
    field = read_table(spark, small_dir, "field_monthly")
    members = ["r1i1p1f1", "r2i1p1f1"]
    catalog_rows = []
    for m in members:
        for exp in ["historical", "ssp370"]:
            path = os.path.join(workdir, f"{exp}_{m}.parquet")
            field.where((F.col("member_id") == m) & (F.col("experiment_id") == exp)).coalesce(1) \
                .write.parquet(path)
            catalog_rows.append((path, "KELP-ESM1-0", exp, m, "Omon", "thetao", "gn", "v1", "na",
                                 "mon", "ocean", "parquet"))
    catalog = spark.createDataFrame(catalog_rows, SCHEMAS["file_catalog"])
    got = scan_selection(spark, catalog, {"experiment_id": "historical", "member_id": members},
                         SCHEMAS["field_monthly"])
    want = field.where((F.col("experiment_id") == "historical") & F.col("member_id").isin(members))
    assert got.drop("source_path").exceptAll(want).count() == 0
    assert want.exceptAll(got.drop("source_path")).count() == 0
    with pytest.raises(ValueError):
        scan_selection(spark, catalog, {"member_id": "r99i1p1f1"}, SCHEMAS["field_monthly"])
    by_glob = scan_glob(spark, small_dir, "eddy_*.parquet", SCHEMAS["eddy_yearly"])
    assert by_glob.count() == read_table(spark, small_dir, "eddy_yearly").count()
    assert by_glob.select("source_path").distinct().collect()[0][0].endswith("eddy_yearly.parquet")
