"""Sources, sinks and streams: block decoding against NumPy, product
rewrites, archive round trips, catalog validation and stream resumption."""

import os
import shutil
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from oceangrid.operators import archive as ar
from oceangrid.plans.catalog_jobs import open_catalog
from oceangrid.sources.blocks import blocks_to_cells
from oceangrid.sources.tables import EDDY_VARIABLES, SCHEMAS, read_table
from oceangrid.streaming import jobs as st
from oceangrid.testing import compare


def _cells_by_numpy(rows):
    out = {}
    for r in rows:
        shape = (r["shape_t"], r["shape_k"], r["shape_j"], r["shape_i"])
        arr = np.frombuffer(r["values"], dtype="<f4").reshape(shape)
        fill = np.float32(r["fill_value"])
        for (t, k, j, i), v in np.ndenumerate(arr):
            key = (r["run_name"], r["variable"], r["origin_t"] + t, r["origin_k"] + k,
                   r["origin_j"] + j, r["origin_i"] + i)
            out[key] = None if (np.isnan(v) or v == fill) else float(v)
    return out


def test_blocks_decode_like_numpy_on_the_tables(spark, odd_dir):
    blocks = read_table(spark, odd_dir, "array_blocks")
    want = _cells_by_numpy(blocks.collect())
    got = {(r["run_name"], r["variable"], r["t"], r["k"], r["j"], r["i"]): r["value"]
           for r in blocks_to_cells(blocks).collect()}
    assert got.keys() == want.keys()
    for key, v in want.items():
        assert (got[key] is None and v is None) or got[key] == pytest.approx(v, rel=0, abs=0)


def test_blocks_decode_special_values(spark):
    values = [0.0, -0.0, 1.5, -2.25, 1e-40, -1e20, float("inf"), float("nan"), 3.4e38, 7.0, 1e20, 6.0]
    blob = b"".join(struct.pack("<f", v) for v in values)
    block = spark.createDataFrame(
        [("r", "v", 10, 0, 0, 0, 1, 1, 3, 4, bytearray(blob), float(np.float32(-1e20)))],
        SCHEMAS["array_blocks"])
    got = {(r["j"], r["i"]): r["value"] for r in blocks_to_cells(block).collect()}
    want = np.array(values, dtype=np.float32).reshape(3, 4)
    for j in range(3):
        for i in range(4):
            v = want[j, i]
            if np.isnan(v) or v == np.float32(-1e20):
                assert got[(j, i)] is None
            else:
                assert got[(j, i)] == float(v)


def test_block_with_wrong_length_fails(spark):
    block = spark.createDataFrame([("r", "v", 0, 0, 0, 0, 1, 1, 1, 2, bytearray(b"\x00" * 4), 0.0)],
                                  SCHEMAS["array_blocks"])
    with pytest.raises(Exception, match="does not match its shape"):
        blocks_to_cells(block).collect()


def test_archive_round_trip_and_planted_change(spark, odd_dir, workdir):
    source = read_table(spark, odd_dir, "eddy_yearly")
    status = ar.archive_by_decade(spark, source, EDDY_VARIABLES, 2000, 2030, workdir)
    archived = spark.read.parquet(workdir).withColumn("decade", F.col("decade").cast("int"))
    members = source.select("experiment_id", "member").distinct()
    requested = (members.withColumn("decade", F.explode(F.array(F.lit(2000), F.lit(2010), F.lit(2020))))
                 .withColumn("variable", F.explode(F.array(*[F.lit(v) for v in EDDY_VARIABLES]))))
    result = ar.verify_archive(source, archived, requested, EDDY_VARIABLES)
    written = result.where("archived")
    assert written.count() > 0 and written.where(~F.col("equal")).count() == 0
    skipped = {tuple(r) for r in status.collect()}
    assert result.where(~F.col("archived")).count() == 4 * len(skipped)
    # change one archived value: exactly that product must report one difference
    row = archived.where(F.col("value").isNotNull()).orderBy("member", "variable", "year", "month", "k", "j", "i").first()
    changed = archived.withColumn("value", F.when(
        (F.col("member") == row["member"]) & (F.col("variable") == row["variable"])
        & (F.col("year") == row["year"]) & (F.col("month") == row["month"]) & (F.col("k") == row["k"])
        & (F.col("j") == row["j"]) & (F.col("i") == row["i"]), F.col("value") + 1).otherwise(F.col("value")))
    bad = ar.verify_archive(source, changed, requested, EDDY_VARIABLES).where(~F.col("equal") & F.col("archived"))
    assert [(r["member"], r["variable"], r["n_diff"]) for r in bad.collect()] == \
        [(row["member"], row["variable"], 1)]


def test_catalog_open_sets_malformed_rows_aside(spark, workdir):
    # made-up catalog rows: two malformed (bad version, bad time range) and one repeated
    rows = [("/a.nc", "S", "h", "r1", "Omon", "umo", "gn", "v20200101", "200001-200912", "mon", "ocean", "nc"),
            ("/a.nc", "S", "h", "r1", "Omon", "umo", "gn", "v20200101", "200001-200912", "mon", "ocean", "nc"),
            ("/b.nc", "S", "h", "r1", "Omon", "vmo", "gn", "latest", "200001-200912", "mon", "ocean", "nc"),
            ("/c.nc", "S", "h", "r1", "Ofx", "areacello", "gn", "v1", "na", "fx", "ocean", "nc"),
            ("/d.nc", "S", "h", "r1", "Omon", "so", "gn", "v1", "2000-2009", "mon", "ocean", "nc")]
    src = os.path.join(workdir, "catalog")
    spark.createDataFrame(rows, SCHEMAS["file_catalog"]).write.parquet(src)
    clean, status = open_catalog(spark, src, quarantine_dir=os.path.join(workdir, "quarantine"))
    assert sorted(r["path"] for r in clean.collect()) == ["/a.nc", "/c.nc"]
    assert (status["rows_read"], status["malformed"], status["repeats_removed"]) == (5, 2, 1)
    assert spark.read.parquet(status["quarantine"]).count() == 2


def test_wind_stream_resumes_and_counts_late_and_repeated_samples_once(spark, mid_dir, workdir):
    inbox = os.path.join(workdir, "inbox")
    os.makedirs(inbox)
    wind = read_table(spark, mid_dir, "wind_3h")
    late = wind.where(F.month("ts") <= 3)
    early_part = wind.where(F.month("ts") > 3)
    early_part.coalesce(1).write.parquet(os.path.join(workdir, "p1"))
    _move_parquet(os.path.join(workdir, "p1"), inbox, "wind_3h-1.parquet")
    st.wind_monthly_stream(spark, inbox, os.path.join(workdir, "state"), os.path.join(workdir, "result"))
    # a second file arrives: late samples of earlier months plus repeats of seen ones
    late.unionByName(early_part.limit(50)).coalesce(1).write.parquet(os.path.join(workdir, "p2"))
    _move_parquet(os.path.join(workdir, "p2"), inbox, "wind_3h-2.parquet")
    st.wind_monthly_stream(spark, inbox, os.path.join(workdir, "state"), os.path.join(workdir, "result"))
    got = st.current_rows(spark, os.path.join(workdir, "result"), ["month_end", "j", "i"])
    ok, msg = compare(got, st.WIND_MONTHLY_STREAM_SQL, mid_dir)
    assert ok, msg


def _move_parquet(folder, inbox, name):
    part = [p for p in os.listdir(folder) if p.endswith(".parquet")][0]
    shutil.copy(os.path.join(folder, part), os.path.join(inbox, name))


def test_field_stream_replaces_an_older_version(spark, odd_dir, workdir):
    inbox = os.path.join(workdir, "inbox")
    os.makedirs(inbox)
    rows = read_table(spark, odd_dir, "field_monthly")
    newest = rows.groupBy("source_id", "experiment_id", "member_id").agg(F.max("version").alias("version"))
    new = rows.join(newest, ["source_id", "experiment_id", "member_id", "version"], "left_semi")
    old = rows.join(new.select("version").distinct(), "version", "left_anti")
    for n, part in enumerate([new, old]):
        part.coalesce(1).write.parquet(os.path.join(workdir, f"p{n}"))
        _move_parquet(os.path.join(workdir, f"p{n}"), inbox, f"field_monthly-{n}.parquet")
        st.field_running_mean_stream(spark, inbox, os.path.join(workdir, "state"),
                                     os.path.join(workdir, "result"))
    got = st.running_means(st.current_rows(spark, os.path.join(workdir, "result"), st.RUNNING_SUM_KEYS))
    ok, msg = compare(got, st.FIELD_RUNNING_MEAN_STREAM_SQL, odd_dir)
    assert ok, msg


def test_field_stream_counts_late_and_repeated_months_once(spark, workdir):
    inbox, state, result = (os.path.join(workdir, name) for name in ("inbox", "state", "result"))
    os.makedirs(inbox)
    deliveries = [[(2001, 3), (2001, 3), (2002, 1)], [(2001, 1), (2001, 3)], [(2001, 1), (2001, 2), (2002, 1)]]
    for n, months in enumerate(deliveries):
        rows = [("S", "h", "r1", "v1", year, month, 0, 0, 0, "noleap", float(month), None, *[1.0] * 5) for year, month in months]
        spark.createDataFrame(rows, SCHEMAS["field_monthly"]).coalesce(1).write.parquet(os.path.join(workdir, f"p{n}"))
        _move_parquet(os.path.join(workdir, f"p{n}"), inbox, f"field_monthly-{n}.parquet")
        st.field_running_mean_stream(spark, inbox, state, result)
    got = {r["variable"]: (r["value"], r["n_months"]) for r in
           st.running_means(st.current_rows(spark, result, st.RUNNING_SUM_KEYS)).collect()}
    assert got["umo"] == (pytest.approx((31 * 1 + 28 * 2 + 31 * 3 + 31 * 1) / (31 + 28 + 31 + 31)), 4)
    assert got["vmo"] == (None, 0) and got["so"] == (1.0, 4)
    assert not os.path.exists(os.path.join(state, "fields", "state"))  # no row is kept to know repeats by


def test_catalog_opens_from_a_json_descriptor_naming_a_csv(spark, workdir):
    import json
    # made-up catalog rows for the test, one of them repeated
    rows = [("/x/a.nc", "S", "h", "r1", "Omon", "umo", "gn", "v2", "200001-200912", "mon", "ocean", "nc"),
            ("/x/a.nc", "S", "h", "r1", "Omon", "umo", "gn", "v2", "200001-200912", "mon", "ocean", "nc"),
            ("/x/b.nc", "S", "h", "r2", "Ofx", "areacello", "gn", "v1", "na", "fx", "ocean", "nc")]
    csv_dir = os.path.join(workdir, "rows.csv")
    spark.createDataFrame(rows, SCHEMAS["file_catalog"]).coalesce(1).write.option("header", True).csv(csv_dir)
    descriptor = os.path.join(workdir, "catalog.json")
    with open(descriptor, "w") as fh:
        json.dump({"catalog_file": csv_dir + "/", "id": "test-catalog"}, fh)
    clean, status = open_catalog(spark, descriptor, fmt="json",
                                 quarantine_dir=os.path.join(workdir, "quarantine"))
    assert sorted(r["path"] for r in clean.collect()) == ["/x/a.nc", "/x/b.nc"]
    assert (status["rows_read"], status["malformed"], status["repeats_removed"]) == (3, 0, 1)
