"""Jobs on small built tables: repeats, several models, many members, shared folders."""

import pytest
from pyspark.sql import functions as F
from oceangrid.plans import ensemble_jobs, pipelines, refresh_jobs, spatial_jobs
from oceangrid.session import size_shuffles
from oceangrid.sources.tables import SCHEMAS, read_table
from oceangrid.streaming import jobs as streams
from oceangrid.streaming.jobs import run_until_caught_up, table_stream


def write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_every_member_counts(spark, workdir):
    write(spark, workdir, "age_ensemble", [
        (ensemble_jobs.DEFAULT_MODEL, "historical", m, 1, 0, 0, 0, float(m), 0.0) for m in (1, 41)])
    row = ensemble_jobs.ensemble_diagnostics_job(spark, workdir).first()
    assert (row["mean"], row["max"], row["n_members"]) == (21.0, 41.0, 2)


def test_repeated_transport_rows_count_once(spark, workdir):
    rows = [("run", 2000, 1, k, 0, i, float(k + i), None) for k in (0, 1) for i in (0, 1)]
    write(spark, workdir, "density_transport", rows * 2)
    got = {r["k"]: r["psi"] for r in spatial_jobs.overturning_job(spark, workdir).collect()}
    assert got == {0: 1.0 - 4.0, 1: 0.0}


def test_shared_folder_returns_own_model_and_window(spark, workdir):
    write(spark, workdir, "eddy_yearly", [
        (model, "historical", "HI-05", year, 1, 0, 0, 0, value, value, value, value, 0.0, 0.0)
        for model, year, value in (("A", 2000, 1.0), ("B", 2000, 5.0), ("A", 2001, 3.0))])
    target = f"{workdir}/products"

    def mean(model, year):
        rows = pipelines.eddy_mean_state(spark, workdir, model, "historical", year, 1, target=target).collect()
        return {r["variable"]: r["value"] for r in rows}, len(rows)

    for model, year, value in (("A", 2000, 1.0), ("B", 2000, 5.0), ("A", 2001, 3.0)):
        values, count = mean(model, year)
        assert count == 4 and set(values.values()) == {value}


def test_streams_read_tables_stored_as_folders(spark, workdir):
    rows = spark.range(100).select(
        F.expr("timestamp_ntz '2000-01-01 00:00:00'").alias("ts"), F.col("id").cast("int").alias("j"),
        F.lit(0).alias("i"), F.lit(1.0).cast("float").alias("uas"), F.lit(1.0).cast("float").alias("vas"))
    rows.repartition(3).write.parquet(f"{workdir}/wind_3h.parquet")
    seen = []
    run_until_caught_up(table_stream(spark, workdir, "wind_3h"), f"{workdir}/state",
                        lambda batch, _: seen.append(batch.count()), "append")
    assert sum(seen) == 100


def test_reading_a_table_sizes_shuffles(spark, workdir):
    write(spark, workdir, "density_transport", [("run", 2000, 1, 0, 0, 0, 1.0, None)])
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1")
        read_table(spark, workdir, "density_transport")
        assert spark.conf.get(setting) == "8"
        assert size_shuffles(spark, workdir, target_bytes=100) > 8
        raised = spark.conf.get(setting)
        read_table(spark, workdir, "density_transport")
        assert spark.conf.get(setting) == raised  # never lowered
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("setting", ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"])
def test_reading_a_table_keeps_tasks_small(spark, workdir, setting):
    write(spark, workdir, "density_transport", [("run", 2000, 1, 0, 0, 0, 1.0, None)])
    before = spark.conf.get(setting)
    try:
        for given, kept in (("256MB", str(16 << 20)), ("1m", "1m")):  # never raised
            spark.conf.set(setting, given)
            read_table(spark, workdir, "density_transport")
            assert spark.conf.get(setting) == kept
    finally:
        spark.conf.set(setting, before)


def test_running_means_are_added_up_in_small_tasks(spark, workdir, monkeypatch):
    write(spark, workdir, "field_monthly", [("S", "h", "r1", "v1", 2000, 1, 0, 0, i, "noleap", *[1.0] * 7) for i in range(500)])
    sizes = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {s: spark.conf.get(s) for s in [*sizes, "spark.sql.shuffle.partitions"]}
    seen = []
    add_months = streams.add_months

    def watched(batch, batch_id, target):
        seen.append({s: batch.sparkSession.conf.get(s) for s in before})
        add_months(batch, batch_id, target)

    monkeypatch.setattr(streams, "add_months", watched)
    monkeypatch.setattr(streams, "ADDED_BYTES", 100)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        streams.field_running_mean_stream(spark, workdir, f"{workdir}/state", f"{workdir}/result")
        assert [seen[0][s] for s in sizes] == ["100", "100"] and int(seen[0]["spark.sql.shuffle.partitions"]) > 8
        assert {s: spark.conf.get(s) for s in sizes} == {s: before[s] for s in sizes}  # later jobs keep their own
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before["spark.sql.shuffle.partitions"])


def planned_write(monkeypatch, module):
    """Collects the plans of the products that `module` would write."""
    plans = []
    monkeypatch.setattr(module, "write_products", lambda spark, rows, *args, **options: plans.append(
        spark._jvm.PythonSQLUtils.explainString(rows._jdf.queryExecution(), "extended")))
    return plans


def test_refreshed_means_gather_no_rows_of_a_cell(spark, workdir, monkeypatch):
    plans = planned_write(monkeypatch, refresh_jobs)
    fields = spark.createDataFrame([("S", "h", "r1", "v1", 2000, 1, 0, 0, 0, "noleap", *[1.0] * 7)], SCHEMAS["field_monthly"])
    refresh_jobs.refresh_mean_states(spark, fields, workdir)
    physical = plans[0].split("== Physical Plan ==")[1]
    assert "collect_set" not in physical and physical.count("Exchange hashpartitioning") == 1
