"""Reductions and alignment over space: zonal sums, the overturning
streamfunction, depth means, cell-wise arithmetic and positional pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.operators.joins import broadcast_if_small


def _dbl(c):
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def zonal_sum(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sum along longitude (over i) per key; missing values count as 0, so an
    all-land row gives 0. Partial aggregation runs before the shuffle, which
    cuts the rows moved by the number of longitudes held in each task."""
    return rows.groupBy(*keys).agg(
        *[F.coalesce(F.sum(_dbl(v)), F.lit(0.0)).alias(v) for v in values])


def dense_levels(z: DataFrame, run_key: str, time_keys: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """Fill (time, k, j) rows absent from a zonal sum with 0.

    Rows: every time step present in the run, every j present in the run and k
    from 0 to the run's greatest k. The three per-run tables are small (steps,
    rows and one number per run); their product is exactly the output grid.
    """
    steps = z.select(run_key, *time_keys).distinct()
    rows_j = z.select(run_key, "j").distinct()
    top = z.groupBy(run_key).agg(F.max("k").alias("_kmax"))
    # rows and level counts per run are small and broadcast once measured; the
    # steps stay spread over the tasks of their distinct, so the grid is built
    # in parallel. `z` should be materialised: it is read four times.
    grid = (steps.join(broadcast_if_small(rows_j), run_key).join(broadcast_if_small(top), run_key)
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.col("_kmax")))).drop("_kmax"))
    filled = grid.join(z, [run_key, *time_keys, "k", "j"], "left")
    return filled.select(run_key, *time_keys, "k", "j",
                         *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in values])


def streamfunction(z: DataFrame, column_keys: Sequence[str], value: str,
                   out: str = "psi") -> DataFrame:
    """psi(k) = sum of Z(k') for k' <= k minus the column total (0 at the last k).

    The window is partitioned by one water column (run, time step, j), whose
    size is the number of density classes.
    """
    col = Window.partitionBy(*column_keys)
    running = col.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return z.withColumn(out, F.sum(value).over(running) - F.sum(value).over(col))


def weighted_level_means(rows: DataFrame, keys: Sequence[str], value: str,
                         thickness: str = "dz") -> DataFrame:
    """Three depth means per horizontal cell over the levels of `rows`.

    plain: mean of present values; weighted: sum(x*dz)/sum(dz) over levels with
    a value; zero_filled: sum(x*dz, missing x as 0)/sum(dz) over all levels.
    A zero or missing denominator gives NULL.
    """
    x, dz = _dbl(value), _dbl(thickness)
    return rows.groupBy(*keys).agg(
        F.avg(x).alias("plain"),
        F.try_divide(F.sum(x * dz), F.sum(F.when(F.col(value).isNotNull(), dz))).alias("weighted"),
        F.try_divide(F.sum(F.coalesce(x, F.lit(0.0)) * dz), F.sum(dz)).alias("zero_filled"))


def axis_positions(values: DataFrame, column: str, out: str) -> DataFrame:
    """1-based ascending position of each distinct value of one axis.

    The axis of distinct labels is tiny next to the field, so ranking it in a
    single window is cheap; the field itself never enters this window.
    """
    axis = values.select(column).distinct()
    return axis.withColumn(out, F.row_number().over(Window.orderBy(column)).cast("int"))


def align_by_position(a: DataFrame, b: DataFrame, dims: Sequence[str],
                      a_value: str, b_value: str) -> DataFrame:
    """Pair two fields by index position along each dimension.

    Each side's axes are ranked separately; unequal axis lengths raise an
    error, as positional pairing would silently misalign them.
    """
    shape_a = a.agg(*[F.count_distinct(d).alias(d) for d in dims]).first()
    shape_b = b.agg(*[F.count_distinct(d).alias(d) for d in dims]).first()
    bad = [(d, shape_a[d], shape_b[d]) for d in dims if shape_a[d] != shape_b[d]]
    if bad:
        raise ValueError(f"fields differ in shape (dimension, left, right): {bad}")
    a_axes = {d: axis_positions(a, d, f"{d}_pos") for d in dims}
    b_axes = {d: axis_positions(b, d, f"{d}_pos") for d in dims}
    pa, pb = a, b
    for d in dims:
        pa = pa.join(broadcast_if_small(a_axes[d]), d)
        pb = pb.join(broadcast_if_small(b_axes[d]), d)
    pos = [f"{d}_pos" for d in dims]
    pa = pa.select(*pos, _dbl(a_value).alias("a"))
    pb = pb.select(*pos, _dbl(b_value).alias("b"))
    return pa.join(pb, pos, "inner")


def in_lon_lat_box(lon: str, lat: str, west: float, width: float,
                   south: float, north: float):
    """Longitude within [west, west + width] allowing whole turns; latitude in
    [south, north]; both ends included."""
    if not 0 <= width <= 360:
        raise ValueError("width must be between 0 and 360 degrees")
    return ((F.pmod(F.col(lon) - F.lit(float(west)), F.lit(360.0)) <= F.lit(float(width)))
            & F.col(lat).between(float(south), float(north)))
