"""Worked examples of northward transports and the water mass census, and joins of tables stored by cell."""

import glob

import pytest

from oceangrid.plans import spatial_jobs
from oceangrid.plans.io_jobs import mld_series_export
from oceangrid.plans.transport_jobs import northward_transports, water_mass_census
from oceangrid.sources.cells import store_by_cell
from oceangrid.sources.tables import read_table
from oceangrid.testing import compare

FIELDS = ("source_id string, experiment_id string, member_id string, version string, year int, month int, k int, "
          "j int, i int, calendar string, vmo float, thetao float, so float, agessc float")


def fields(spark, *rows):
    """Rows of (month, j, vmo, thetao, so, agessc) of one run in 2001."""
    return spark.createDataFrame([("S", "e", "m", "v", 2001, month, 0, j, 0, "noleap", *values)
                                  for month, j, *values in rows], FIELDS)


def test_water_at_a_face_is_the_mean_of_both_sides(spark):
    rows = fields(spark, (1, 0, 2.0, 10.0, 30.0, None), (1, 0, 2.0, 10.0, 30.0, None), (1, 1, 5.0, 20.0, None, None),
                  (2, 0, 1.0, None, None, None), (2, 2, 1.0, 1.0, 1.0, None), (1, 3, None, 1.0, 1.0, None))
    found = {r["j"]: tuple(r)[5:] for r in northward_transports(rows).collect()}
    # row 0: mean of 10 and 20 degrees, salinity of one side; row 1 has no salinity; row 3 no flow
    assert found == {0: (1, 2.0, pytest.approx(3992 * 30.0), pytest.approx(0.06)),
                     2: (1, 1.0, pytest.approx(3992.0), pytest.approx(0.001))}


def test_values_on_a_limit_belong_to_the_class_above(spark):
    rows = fields(spark, (1, 0, None, 20.5, 35.0, 4.0), (1, 0, None, 20.5, 35.0, 4.0), (1, 1, None, -0.2, 34.9, None),
                  (2, 0, None, None, 35.0, 9.0), (1, 2, None, 1.0, 1.0, 1.0))
    volumes = spark.createDataFrame([("S", 0, 0, 0, 59.0), ("S", 0, 1, 0, 118.0), ("S", 0, 2, 0, None)],
                                    "source_id string, k int, j int, i int, volume double")
    found = {tuple(r)[4:6]: tuple(r)[6:] for r in water_mass_census(rows, volumes).collect()}
    # January is 31 of the 59 days that the run has rows in
    assert found == {(20.5, 35.0): (pytest.approx(31.0), 4.0), (-0.5, 34.75): (pytest.approx(62.0), None)}


def test_fields_stored_by_cell_join_without_a_shuffle(spark, odd_dir, workdir):
    stored = {"cells_field": "field_monthly", "cells_grid": "grid_cells"}
    try:
        for table, name in stored.items():
            store_by_cell(read_table(spark, odd_dir, name), table, 4, f"{workdir}/{table}")
        joined = spatial_jobs.combine_stored_fields(spark, *stored)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        ok, msg = compare(joined, spatial_jobs.COMBINE_FIELDS_SQL, odd_dir)
        assert ok, msg
    finally:
        for table in stored:
            spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_a_tile_is_one_file_for_all_members(spark, small_dir, workdir):
    mld_series_export(spark, small_dir, "KELP-ESM1-0", 2, 2, f"{workdir}/tiles")
    folders = glob.glob(f"{workdir}/tiles/tile_j=*/tile_i=*")
    files = glob.glob(f"{workdir}/tiles/tile_j=*/tile_i=*/*.parquet")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert folders and len(files) < len(folders) + partitions
