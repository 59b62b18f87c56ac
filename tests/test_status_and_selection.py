"""Worked examples of the status reports, variable selection and files opened by name."""

import pytest

from oceangrid.operators.selection import rename_variables, select_variables
from oceangrid.plans import audit_jobs, selection_jobs
from oceangrid.plans.pipelines import raw_run_mean_state
from oceangrid.plans.status_jobs import build_status, data_gaps, expected_products, water_age_change
from oceangrid.sources.scans import scan_names
from oceangrid.sources.tables import SCHEMAS, read_table
from oceangrid.streaming.jobs import append_changes, current_rows


def test_variables_are_dropped_if_there_and_renamed_all_at_once(spark):
    field = spark.createDataFrame([(1, 2.0, 3.0)], "k int, temp double, salt double")
    assert select_variables(field, drop=["salt", "mld"]).columns == ["k", "temp"]
    with pytest.raises(ValueError):
        select_variables(field, keep=["mld"])
    swapped = rename_variables(field, {"temp": "salt", "salt": "temp"})
    assert swapped.first().asDict() == {"k": 1, "salt": 2.0, "temp": 3.0}
    with pytest.raises(ValueError):
        rename_variables(field, {"temp": "salt"})


def test_files_open_by_whole_name(spark, workdir):
    for name in ("a/x-1", "a/x-22", "a/X-3", "b+c d/x-1", "a/[x]-1"):
        spark.createDataFrame([(name,)], "name string").write.parquet(f"{workdir}/{name}")

    def opened(pattern):
        rows = scan_names(spark, workdir, pattern, spark.createDataFrame([], "name string").schema).collect()
        assert all(r["file"] == r["name"] for r in rows)
        return {r["file"] for r in rows}

    assert opened("a/x-?") == {"a/x-1"}
    assert opened("*/x-*") == {"a/x-1", "a/x-22", "b+c d/x-1"}
    assert opened("a/[x]-*") == {"a/[x]-1"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        opened("x-*")


def test_water_age_change_pairs_members(spark):
    rows = [("S", e, m, t, 0, 0, 0, age, None) for e, m, t, age in [
        ("historical", 1, 0, 10.0), ("historical", 1, 1, 20.0), ("ssp370", 1, 0, 18.0),
        ("historical", 2, 0, 10.0), ("ssp370", 2, 0, 9.0), ("ssp370", 2, 1, float("nan")),
        ("historical", 3, 0, 50.0)]]
    ages = spark.createDataFrame(rows, SCHEMAS["age_ensemble"])
    row = water_age_change(ages, "S", "age", "historical", "ssp370").first()
    assert tuple(row)[3:] == (1.0, 2.0, -1.0, 3.0, 2, 1)
    nothing = water_age_change(ages.where("member = 3"), "S", "age", "historical", "ssp370").first()
    assert tuple(nothing)[3:] == (None, None, None, None, 0, 0)


def catalog(spark, files):
    rows = [(f"/{n}", "S", "historical", "r1i1p1f1", "Omon", variable, "gn", version, months, "mon", "ocean", "nc")
            for n, (variable, version, months) in enumerate(files)]
    return spark.createDataFrame(rows, SCHEMAS["file_catalog"])


def test_gaps_between_catalog_and_fields(spark):
    files = catalog(spark, [("thetao", "v1", "200001-200012"), ("thetao", "v2", "200001-200003"), ("so", "v1", "na")])
    values = [(1, None, 1.0), (2, 5.0, None), (4, 5.0, None)]  # month, thetao, so
    rows = [("S", "historical", "r1i1p1f1", "v1", 2000, month, 0, 0, 0, "noleap", None, None, None, None, t, s, None)
            for month, t, s in values]
    found = data_gaps(files, spark.createDataFrame(rows, SCHEMAS["field_monthly"])).collect()
    assert {(r["variable"], r["month"], r["finding"]) for r in found} == {
        ("thetao", 1, "empty"), ("thetao", 3, "absent"), ("thetao", 4, "unlisted"), ("so", 1, "unlisted")}


def test_expected_products_and_the_next_stage(spark):
    folder = "/products/S/historical/r1i1p1f1/Jan1990-Dec1999"
    climatologies = [f"{folder}/cyclo_{v}.nc" for v in ("umo", "vmo", "mlotst", "thetao", "so", "uo", "vo")]
    listing = spark.createDataFrame([(p, 1, None) for p in climatologies] + [(f"{folder}/matrix_01.jld2", 0, None)],
                                    SCHEMAS["file_inventory"])
    products = expected_products(listing, [1990, 2030], 2, ["umo", "agessc"])
    assert products.count() == 8
    assert [r["path"] for r in products.where("present").collect()] == [climatologies[0]]
    everything = ["umo", "vmo", "uo", "vo", "mlotst", "thetao", "so", "volcello", "areacello"]
    status = build_status(catalog(spark, [(v, "v1", "na") for v in everything]), listing, [1850, 1990, 2030])
    assert {tuple(r)[3:] for r in status.collect()} == {
        ("Jan1850-Dec1859", 0, 0, 0, "climatology"), ("Jan1990-Dec1999", 7, 0, 0, "matrix")}


def test_a_raw_run_is_found_under_its_other_name(spark, workdir):
    files = spark.createDataFrame([("/a", "x_1_tuned_p0", "m", "", "1mon", "", "ty_trans_rho,temp")],
                                  SCHEMAS["raw_files"])
    transport = spark.createDataFrame([("x_1_spinup_p0", 2000, 1, 0, 0, 0, 2.0, 1.0)], SCHEMAS["density_transport"])
    out = raw_run_mean_state(spark, files, transport, "x_1_spinup_p0", 2000, 1, f"{workdir}/out")
    assert [tuple(r) for r in out.collect()] == [("ty_trans_rho", 0, 0, 0, 2.0)]
    with pytest.raises(ValueError, match="lists no ty_trans_rho"):
        raw_run_mean_state(spark, files, transport, "x_2_spinup_p0", 2000, 1, f"{workdir}/other")


def test_a_batch_that_runs_again_changes_no_other_row(spark, workdir):
    def batch(*rows):
        return spark.createDataFrame(rows, "k int, n int")

    append_changes(batch((1, 1), (2, 1)), 0, workdir)
    append_changes(batch((2, 2)), 1, workdir)
    append_changes(batch((2, 2), (3, 2)), 1, workdir)  # the second batch had stopped half-way
    assert {tuple(r) for r in current_rows(spark, workdir, ["k"]).collect()} == {(1, 1), (2, 2), (3, 2)}


def test_selection_opens_only_the_runs_and_variables_listed(spark, odd_dir, workdir):
    for name in ("file_catalog", "field_monthly"):
        rows = read_table(spark, odd_dir, name)
        path = f"{workdir}/{name}.parquet"
        selection_jobs.store_by_run(rows, path) if name == "field_monthly" else rows.write.parquet(path)
    # a time range says nothing of runs by itself: only the catalog knows which have it
    listed = read_table(spark, odd_dir, "file_catalog").where("variable_id in ('thetao', 'so')")
    rarest = listed.groupBy("time_range").count().orderBy("count", "time_range").first()["time_range"]
    facets = {"variable_id": ["thetao", "so"], "time_range": rarest}
    found = selection_jobs.selected_values(spark, workdir, facets)
    plan = found._jdf.queryExecution().executedPlan().toString()
    [scan] = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert "SubqueryAdaptiveBroadcast dynamicpruning" in plan
    assert "thetao" in scan and "so#" in scan and "umo" not in scan
    expected = selection_jobs.selected_values(spark, odd_dir, facets)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty() and not found.isEmpty()


def test_a_run_with_one_version_differs_from_none_in_every_cell(spark, workdir):
    rows = [("S", "h", "r1", version, 2000, month, 0, 0, 0, "noleap", 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0)
            for version, month in [("v2", 1), ("v2", 2), ("v2", 2)]]
    spark.createDataFrame(rows, SCHEMAS["field_monthly"]).write.parquet(f"{workdir}/field_monthly.parquet")
    run = {"source_id": "S", "experiment_id": "h", "member_id": "r1"}
    found = audit_jobs.verify_equal_job(spark, workdir, run).collect()
    assert len(found) == 7 and {tuple(r)[1:] for r in found} == {(2, 0, 0, False)}
    with pytest.raises(ValueError):
        audit_jobs.verify_equal_job(spark, workdir, run | {"member_id": "r2"})
