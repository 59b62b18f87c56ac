"""Worked examples of the exact reduction, search and labelling rules, on
small rows built here (including NULL and NaN cells)."""

import math

import pytest
from pyspark.sql import functions as F

from oceangrid.functions import calendar as cal
from oceangrid.functions.labels import label_from_member, member_id_from_label, member_order_key
from oceangrid.operators import catalog as cat
from oceangrid.operators import spatial as sp
from oceangrid.operators import temporal as tm
from oceangrid.operators.audit import compare_versions
from oceangrid.operators.ensemble import ensemble_stats
from oceangrid.plans.archive_jobs import decades_for_window
from oceangrid.plans.spatial_jobs import overturning, select_nearest
from oceangrid.plans.temporal_jobs import wind_squared_monthly

RUN = ["source_id", "experiment_id", "member_id"]
CELL = [*RUN, "k", "j", "i"]


def field(spark, rows, calendar="proleptic_gregorian"):
    """rows: (year, month, value) of one cell of one run."""
    data = [("M", "historical", "r1i1p1f1", y, m, 0, 0, 0, calendar, v) for y, m, v in rows]
    return spark.createDataFrame(
        data, "source_id string, experiment_id string, member_id string, year int, month int, "
              "k int, j int, i int, calendar string, x double")


def one(df, col="x"):
    return df.collect()[0][col]


def test_weighted_time_mean_renormalises(spark):
    rows = tm.with_month_weight(field(spark, [(1999, 1, 10.0), (1999, 2, None), (1999, 3, 40.0)]))
    assert one(tm.time_mean_weighted(rows, CELL, ["x"])) == pytest.approx(25.0)


def test_weighted_time_mean_of_all_missing_cell_is_null(spark):
    rows = tm.with_month_weight(field(spark, [(1999, 1, None), (1999, 2, None)]))
    assert one(tm.time_mean_weighted(rows, CELL, ["x"])) is None


def test_constant_field_keeps_its_value(spark):
    rows = tm.with_month_weight(field(spark, [(2000, m, 7.5) for m in range(1, 13)]))
    assert one(tm.time_mean_weighted(rows, CELL, ["x"])) == pytest.approx(7.5)


def test_yearly_mean_does_not_renormalise(spark):
    rows = field(spark, [(1999, 1, 10.0), (1999, 2, None), (1999, 3, 40.0)])
    axis = tm.time_axis(rows, RUN)
    out = tm.period_means(tm.with_month_weight(rows), axis, RUN, CELL, ["x"], "year")
    assert one(out) == pytest.approx(1550 / 90)


def test_yearly_mean_of_all_missing_cell_is_zero(spark):
    rows = field(spark, [(1999, 1, None), (1999, 2, None)])
    axis = tm.time_axis(rows, RUN)
    out = tm.period_means(tm.with_month_weight(rows), axis, RUN, CELL, ["x"], "year")
    assert one(out) == 0.0


@pytest.mark.parametrize("calendar,value,days", [
    ("proleptic_gregorian", 860 / 57, 28.5), ("noleap", 15.0, 28.0)])
def test_month_climatology_on_both_calendars(spark, calendar, value, days):
    rows = field(spark, [(1999, 2, 10.0), (2000, 2, 20.0)], calendar)
    axis = tm.time_axis(rows, RUN)
    out = tm.period_means(tm.with_month_weight(rows), axis, RUN, CELL, ["x"], "month").collect()[0]
    assert out["x"] == pytest.approx(value)
    assert out["mean_days_in_month"] == pytest.approx(days)


def test_season_climatology_keeps_december_in_its_year(spark):
    rows = field(spark, [(1999, m, float(m)) for m in range(1, 13)])
    axis = tm.time_axis(rows, RUN)
    out = tm.period_means(tm.with_month_weight(rows), axis, RUN, CELL, ["x"], "season")
    djf = out.where(F.col("period") == "DJF").collect()[0]["x"]
    assert djf == pytest.approx(459 / 90)


def test_unknown_calendar_is_an_error(spark):
    rows = tm.with_month_weight(field(spark, [(1999, 1, 1.0)], "julian"))
    with pytest.raises(Exception, match="unsupported calendar"):
        rows.collect()


def test_weights_check_finds_a_missing_season(spark):
    rows = field(spark, [(1999, m, 1.0) for m in range(1, 9)])
    weights = tm.group_weights(tm.time_axis(rows, RUN), RUN, "season")
    found = {r["group"]: r for r in tm.check_weights(weights, RUN, "season").collect()}
    assert not found["SON"]["present"] and not found["SON"]["ok"]
    assert found["DJF"]["ok"] and found["MAM"]["ok"] and found["JJA"]["ok"]


def test_mean_of_yearly_max_and_time_max(spark):
    rows = field(spark, [(1, 1, 10.0), (1, 2, 50.0), (2, 1, 30.0), (2, 2, None)])
    assert one(tm.mean_of_yearly_max(rows, CELL, ["x"])) == pytest.approx(40.0)
    assert one(tm.time_max(rows, CELL, ["x"])) == pytest.approx(50.0)


def test_rolling_mean_is_trailing_and_strict(spark):
    rows = tm.with_month_weight(field(spark, [(1999, 1, 1.0), (1999, 2, 2.0), (1999, 3, 3.0),
                                              (1999, 4, None), (1999, 5, 5.0)]))
    got = {r["month"]: r["x"] for r in tm.rolling_mean_weighted(rows, CELL, ["x"], 3).collect()}
    w = [31, 28, 31]
    assert got[1] is None and got[2] is None and got[4] is None and got[5] is None
    assert got[3] == pytest.approx((1 * w[0] + 2 * w[1] + 3 * w[2]) / sum(w))


def test_rolling_mean_counts_months_not_rows(spark):
    # March is absent from the axis, so the frame ending in April misses a month
    rows = tm.with_month_weight(field(spark, [(1999, 1, 1.0), (1999, 2, 2.0), (1999, 4, 4.0)]))
    got = {r["month"]: r["x"] for r in tm.rolling_mean_weighted(rows, CELL, ["x"], 2).collect()}
    assert got[2] is not None and got[4] is None


def test_rolling_mean_of_120_months_on_a_long_series(spark):
    rows = tm.with_month_weight(field(spark, [(1900 + t // 12, t % 12 + 1, 2.0) for t in range(130)]))
    got = tm.rolling_mean_weighted(rows, CELL, ["x"], 120).where(F.col("x").isNotNull())
    assert got.count() == 11
    assert got.agg(F.min("x"), F.max("x")).collect()[0] == (pytest.approx(2.0), pytest.approx(2.0))


@pytest.mark.parametrize("n", [1, 3, 12])
def test_rolling_means_in_blocks_equal_sliding_frames(spark, n):
    rows = (spark.range(400).select((F.col("id") % 2).alias("cell"), (F.col("id") / 2).cast("int").alias("t"))
            .where("t % 37 != 5").select(  # absent months, and below missing values
                "cell", (F.floor(F.col("t") / 12) + 1).cast("int").alias("year"), (F.col("t") % 12 + 1).alias("month"),
                F.when(F.col("t") % 41 != 7, F.sin("t") * 1e9).alias("x"), (28 + F.col("t") % 4).alias("w")))
    found = [{tuple(r)[:3]: r["x"] for r in tm.rolling_mean_weighted(rows, ["cell"], ["x"], n, short_frame=short).collect()}
             for short in (0, 100)]
    assert found[0].keys() == found[1].keys() and any(v is not None for v in found[0].values())
    for key, value in found[1].items():
        assert found[0][key] == (value if value is None else pytest.approx(value, rel=1e-9, abs=1e-3))


def test_streamfunction_with_eddy_term(spark):
    # zonal sums by level 1, 2, -4 spread over two longitudes, eddy term 0.5 per level
    data = [("run", 2000, 1, 0, 0, 0, 0.5, 0.25), ("run", 2000, 1, 0, 0, 1, 0.5, 0.25),
            ("run", 2000, 1, 1, 0, 0, 2.0, 0.5), ("run", 2000, 1, 2, 0, 0, -4.0, 0.5)]
    rows = spark.createDataFrame(data, "run_name string, year int, month int, k int, j int, i int, "
                                       "ty_trans_rho float, ty_trans_rho_gm float")
    got = {r["k"]: r for r in overturning(rows).collect()}
    assert [got[k]["psi"] for k in range(3)] == pytest.approx([2.0, 4.0, 0.0])
    assert [got[k]["psi_tot"] for k in range(3)] == pytest.approx([2.5, 4.5, 0.5])


def test_streamfunction_fills_absent_levels_and_has_no_eddy_term_without_one(spark):
    data = [("run", 2000, 1, 0, 0, 0, 1.0, None), ("run", 2000, 1, 2, 0, 0, float("nan"), None)]
    rows = spark.createDataFrame(data, "run_name string, year int, month int, k int, j int, i int, "
                                       "ty_trans_rho float, ty_trans_rho_gm float")
    from oceangrid.functions.labels import with_nan_as_null
    got = {r["k"]: r for r in overturning(with_nan_as_null(rows, ["ty_trans_rho"])).collect()}
    assert sorted(got) == [0, 1, 2]
    assert [got[k]["psi"] for k in range(3)] == pytest.approx([0.0, 0.0, 0.0])
    assert all(got[k]["psi_gm"] is None for k in range(3))


def test_ensemble_spread_is_the_population_deviation(spark):
    rows = spark.createDataFrame([(1, 0, 1.0), (2, 0, 3.0), (3, 0, None)], "member int, ti int, age double")
    r = ensemble_stats(rows, ["ti"], "age").collect()[0]
    assert (r["mean"], r["std"], r["max"], r["min"]) == (2.0, 1.0, 3.0, 1.0)


def test_three_depth_means(spark):
    rows = spark.createDataFrame([(0, 0, 0, 2.0, 10.0), (1, 0, 0, 4.0, 30.0), (2, 0, 0, None, 60.0)],
                                 "k int, j int, i int, u double, dz double")
    r = sp.weighted_level_means(rows, ["j", "i"], "u").collect()[0]
    assert (r["plain"], r["weighted"], r["zero_filled"]) == pytest.approx((3.0, 3.5, 1.4))


def test_select_nearest_takes_end_points_and_breaks_ties_upward(spark):
    axis = spark.createDataFrame([(0, 5.0), (1, 15.0), (2, 25.0)], "k int, lev double")
    got = {r["target"]: r["lev"] for r in select_nearest(axis, [10.0, 1000.0, -3.0, 20.0]).collect()}
    assert got == {10.0: 15.0, 1000.0: 25.0, -3.0: 5.0, 20.0: 25.0}


def test_pattern_search_respects_anchors(spark):
    rows = spark.createDataFrame([("a", "dht"), ("b", "dzt"), ("c", "rho_dzt")], "path string, variable_id string")
    got = sorted(r["variable_id"] for r in cat.search_pattern(rows, {"variable_id": ["^d[hz]t$"]}).collect())
    assert got == ["dht", "dzt"]


def test_chained_searches_equal_one_search(spark):
    rows = spark.createDataFrame([("a", "x", "umo"), ("b", "x", "vmo"), ("c", "y", "umo"), ("c", "y", "umo")],
                                 "path string, experiment_id string, variable_id string")
    chained = cat.search(cat.search(rows, {"variable_id": ["umo", "vmo"]}), {"variable_id": "umo",
                                                                              "experiment_id": "y"})
    single = cat.search(rows, {"variable_id": "umo", "experiment_id": "y"})
    assert sorted(chained.collect()) == sorted(single.collect()) and single.count() == 1


def test_latest_version_is_the_greatest_text(spark):
    rows = spark.createDataFrame([("p1", "m", "v20191115", "2000-2009"), ("p2", "m", "v9", "2010-2019")],
                                 "path string, member_id string, version string, time_range string")
    got = [r["path"] for r in cat.latest_version(rows, ["member_id"]).collect()]
    assert got == ["p2"]


def test_member_order_uses_the_numbers_in_labels(spark):
    rows = spark.createDataFrame([("r10i1p1f1",), ("r2i1p1f1",), ("r1i1p1f2",)], "m string")
    got = [r["m"] for r in rows.orderBy(member_order_key("m")).collect()]
    assert got == ["r1i1p1f2", "r2i1p1f1", "r10i1p1f1"]


def test_member_crosswalk_both_ways(spark):
    rows = spark.createDataFrame([("historical", 1), ("ssp370", 40)], "e string, m int")
    labels = [r[0] for r in rows.select(label_from_member("e", "m")).collect()]
    assert labels == ["HI-05", "SSP-370-44"]
    back = spark.createDataFrame([("HI-05",), ("SSP-370-44",), ("HI-03",)], "l string")
    assert [r[0] for r in back.select(member_id_from_label("l")).collect()] == ["r1i1p1f1", "r40i1p1f1", None]


def test_decades_for_a_window(spark):
    requests = spark.createDataFrame([(1995, 10), (1990, 10)], "year_start int, num_years int")
    listing = spark.createDataFrame([("/products/S/historical/HI-05/month_v_1990s.nc", 5)],
                                    "path string, length bigint")
    got = sorted((r["year_start"], r["decade"], r["present"]) for r in
                 decades_for_window(listing, requests, "S", "historical", "HI-05", "v").collect())
    assert got == [(1990, 1990, True), (1995, 1990, True), (1995, 2000, False)]


def test_equality_treats_missing_as_equal_only_to_missing(spark):
    schema = "year int, month int, k int, j int, i int, x double"
    a = spark.createDataFrame([(1, 1, 0, 0, 0, None), (1, 2, 0, 0, 0, None)], schema)
    b = spark.createDataFrame([(1, 1, 0, 0, 0, None), (1, 2, 0, 0, 0, 0.0)], schema)
    r = compare_versions(a, b, ["year", "month", "k", "j", "i"], ["x"]).collect()[0]
    assert (r["only_a"], r["only_b"], r["n_diff"], r["equal"]) == (0, 0, 1, False)


def test_wind_is_squared_before_averaging(spark):
    rows = spark.createDataFrame([("2000-01-01 00:00:00", 0, 0, 3.0, 4.0), ("2000-01-01 03:00:00", 0, 0, -3.0, -4.0)],
                                 "ts string, j int, i int, uas float, vas float") \
        .withColumn("ts", F.to_timestamp("ts"))
    assert wind_squared_monthly(rows).collect()[0]["u2"] == pytest.approx(25.0)


def test_days_in_month(spark):
    rows = spark.createDataFrame([(2000, 2, "proleptic_gregorian"), (1900, 2, "proleptic_gregorian"),
                                  (2000, 2, "noleap"), (401, 2, "proleptic_gregorian")],
                                 "year int, month int, calendar string")
    got = [r[0] for r in rows.select(cal.days_in_month()).collect()]
    assert got == [29, 28, 28, 28]
    assert not math.isnan(got[0])


def test_normalize_grid_renames_and_wraps(spark):
    from oceangrid.plans.spatial_jobs import normalize_grid
    rows = spark.createDataFrame([(0, 0, -280.0, 10.0, 5.0), (0, 1, 370.0, 11.0, 0.5)],
                                 "j int, i int, xt_ocean double, yt_ocean double, st_ocean double")
    got = normalize_grid(rows, depth_factor=100.0).orderBy("i").collect()
    assert [(r["lon"], r["lat"], r["lev"]) for r in got] == [(80.0, 10.0, 500.0), (10.0, 11.0, 50.0)]


def test_global_rank_numbers_values_across_partitions(spark):
    import random
    rng = random.Random(7)
    values = sorted({"".join(rng.choice("abcdefgh_/0123") for _ in range(12)) for _ in range(3000)})
    df = spark.createDataFrame([(v,) for v in reversed(values)], "value string").repartition(13)
    got = {r["value"]: r["rank"] for r in cat.global_rank(df, "value").collect()}
    assert got == {v: n + 1 for n, v in enumerate(values)}
