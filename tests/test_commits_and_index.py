"""Stopped jobs go on where they stopped, shared folders return only what was asked for, and the run index."""

import os

import pytest
from pyspark.sql import functions as F
from oceangrid.plans import archive_jobs, pipelines
from oceangrid.sources.tables import SCHEMAS, read_table


def data_files(folder):
    """Every product file with the time it was last written."""
    return {os.path.join(where, name): os.stat(os.path.join(where, name)).st_mtime_ns
            for where, _, names in os.walk(folder) if "_commits" not in where for name in names
            if name.endswith(".parquet")}


class Stopped(Exception):
    pass


def test_archive_returns_only_the_decades_asked_for(spark, odd_dir, workdir):
    archive_jobs.archive_by_decade_job(spark, odd_dir, 2000, 2010, workdir)
    later = archive_jobs.archive_by_decade_job(spark, odd_dir, 2010, 2020, workdir)
    assert {r["decade"] for r in later.select("decade").distinct().collect()} == {2010}
    assert spark.read.parquet(workdir).select("decade").distinct().count() == 2


def test_eddy_means_return_only_the_members_asked_for(spark, odd_dir, workdir):
    found = [pipelines.eddy_mean_state(spark, odd_dir, pipelines.EXAMPLE_MODEL, "historical", 2000, 15, members,
                                       workdir).select("member_id").distinct().collect() for members in ([1, 2], [1])]
    assert [{r[0] for r in rows} for rows in found] == [{"r1i1p1f1", "r2i1p1f1"}, {"r1i1p1f1"}]


def test_products_of_members_that_no_longer_qualify_stay_out(spark, odd_dir, workdir):
    model = {"source_id": pipelines.EXAMPLE_MODEL, "experiment_id": "historical"}
    tables = f"{workdir}/tables"
    for name in ("file_catalog", "field_monthly", "surface_monthly", "grid_cells"):
        rows = read_table(spark, odd_dir, name)
        if name != "grid_cells":
            rows = rows.where(F.col("member_id") != "r1i1p1f1")
        rows.write.parquet(f"{tables}/{name}.parquet")
    for job in (lambda folder: pipelines.mean_state(spark, folder, 2010, 10, **model, target=f"{workdir}/mean"),
                lambda folder: pipelines.cyclo_state(spark, folder, **model, first_year=2010, n_years=10,
                                                     target=f"{workdir}/cyclo")):
        both = [{r[0] for r in job(folder)[0].select("member_id").distinct().collect()} for folder in (odd_dir, tables)]
        assert both[1] and both[1] == both[0] - {"r1i1p1f1"} != both[0]


def field_rows(spark, rows):
    """Rows of (run, version, year, month, calendar, umo, so), made up for the test; other variables are null."""
    return spark.createDataFrame(
        [("S", "h", run, version, year, month, 0, 0, 0, calendar, umo, None, None, None, None, so, None)
         for run, version, year, month, calendar, umo, so in rows], SCHEMAS["field_monthly"])
