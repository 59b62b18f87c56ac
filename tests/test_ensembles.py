"""Ensemble statistics that grow by members, on values made up for the tests."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from oceangrid.operators.ensemble import convergence, merge_moments, moments
from oceangrid.plans.ensemble_jobs import CELL, ensemble_diagnostics


def test_moments_merge_like_one_group(spark):
    draw = random.Random(4)
    rows = [(m, c, None if draw.random() < 0.3 or c == 5 else 1e8 + draw.random()) for m in range(9) for c in range(6)]
    table = spark.createDataFrame(rows, "m int, c int, x double")
    parts = [moments(table.where(F.col("m") % 3 == k), ["c"], "x") for k in range(3)]
    found = {r["c"]: r for r in merge_moments(parts[0].unionByName(parts[1]).unionByName(parts[2]), ["c"]).collect()}
    for cell in range(6):
        values = [x for _, c, x in rows if c == cell and x is not None]
        row = found[cell]
        assert (row["n"], row["max"], row["min"]) == (len(values), max(values, default=None), min(values, default=None))
        if values:
            assert row["mean"] == pytest.approx(statistics.fmean(values), rel=1e-15)
            assert math.sqrt(row["squares"] / row["n"]) == pytest.approx(statistics.pstdev(values), rel=1e-5)
        else:
            assert row["mean"] is None and row["squares"] is None


def test_adding_a_member_reads_only_that_member(spark, workdir):
    def members(numbers):
        return spark.createDataFrame([(m, ti, 0, 0, i, float(m * m + ti + i)) for m in numbers for ti in (1, 2) for i in range(3)],
                                     "member int, ti int, k int, j int, i int, age double")

    ensemble_diagnostics(spark, members([1, 2, 4]), "age", f"{workdir}/grown")
    # the earlier members would fail if their values were read again
    broken = members([1, 2, 4]).withColumn("age", F.raise_error(F.lit("read again")).cast("double"))
    grown = ensemble_diagnostics(spark, members([7]).unionByName(broken), "age", f"{workdir}/grown")
    whole = ensemble_diagnostics(spark, members([1, 2, 4, 7]), "age", f"{workdir}/whole")
    for a, b in zip(grown.orderBy(*CELL).collect(), whole.orderBy(*CELL).collect(), strict=True):
        assert tuple(a) == pytest.approx(tuple(b)) and a["n_members"] == 4


def test_convergence_skips_members_without_a_value(spark):
    means = spark.createDataFrame([(1, 0, 10.0), (3, 0, 12.0), (5, 0, 11.0), (3, 1, None), (5, 1, 4.0)], "m int, c int, x double")
    found = [tuple(r) for r in convergence(means, "m", ["c"], "x", 0.01).orderBy("n").collect()]
    assert [r[:2] + r[3:] for r in found] == [(1, 1, 1, 0), (2, 3, 1, 1), (3, 5, 2, 2)]
    assert [r[2] for r in found] == pytest.approx([0.0, 1.0, statistics.pstdev([10, 12, 11]) / 2])
    assert convergence(means.where("false"), "m", ["c"], "x", 0.01).isEmpty()
