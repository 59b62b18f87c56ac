"""Reductions over time: weighted means, maxima, climatologies, rolling means.

Three missing-value rules meet here, each stated where it is used:

* a time mean *renormalises*: sum(x*w) / sum(w) over the steps where x exists;
* yearly means and climatologies *do not*: the denominator is the month
  lengths of the period on the run's time axis, so a gap adds 0 and an
  all-missing cell gives 0;
* rolling means *propagate*: a frame with any missing month is missing.

All functions take the names of the key and value columns, so the same code
reduces 2-D, 3-D and ensemble fields, and several variables in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.functions import calendar as cal
from oceangrid.operators.joins import broadcast_if_small


def _dbl(c: str):
    return F.col(c).cast("double")


def with_month_weight(rows: DataFrame, calendar_col: str | None = "calendar",
                      out: str = "w") -> DataFrame:
    """Add the month length of each row; Gregorian when there is no calendar column."""
    cal_expr = F.col(calendar_col) if calendar_col else F.lit("proleptic_gregorian")
    return rows.withColumn(out, cal.days_in_month("year", "month", cal_expr))


def time_axis(rows: DataFrame, run_keys: Sequence[str],
              calendar_col: str | None = "calendar") -> DataFrame:
    """Each run's distinct (year, month) with t_idx, calendar, month length and season."""
    cols = [*run_keys, "year", "month"] + ([calendar_col] if calendar_col else [])
    axis = rows.select(*cols).distinct()
    if not calendar_col:
        axis = axis.withColumn("calendar", F.lit("proleptic_gregorian"))
        calendar_col = "calendar"
    return (axis.withColumn("t_idx", cal.t_idx())
            .withColumn("days_in_month", cal.days_in_month("year", "month", calendar_col))
            .withColumn("season", cal.season()))


def _group_expr(grouping: str):
    if grouping == "year":
        return F.col("year").cast("string")
    if grouping == "month":
        return F.col("month").cast("string")
    if grouping == "season":
        return cal.season()
    raise ValueError(f"grouping must be 'year', 'month' or 'season', not {grouping!r}")


def group_weights(axis: DataFrame, run_keys: Sequence[str], grouping: str) -> DataFrame:
    """Each time step's share of its year, calendar month or season.

    The axis has one row per run and month, so the window below partitions a
    table that is smaller than the field by the number of cells.
    """
    g = axis.withColumn("group", _group_expr(grouping))
    total = F.sum("days_in_month").over(Window.partitionBy(*run_keys, "group"))
    return g.withColumn("weight", F.col("days_in_month").cast("double") / total)


def check_weights(weights: DataFrame, run_keys: Sequence[str], grouping: str) -> DataFrame:
    """One row per run and expected group: present, weight_sum, ok.

    Expected groups are months 1..12, the four seasons, or the years present.
    """
    sums = weights.groupBy(*run_keys, "group").agg(F.sum("weight").alias("weight_sum"))
    runs = weights.select(*run_keys).distinct()
    if grouping == "month":
        expected = runs.withColumn("group", F.explode(F.array(*[F.lit(str(m)) for m in range(1, 13)])))
    elif grouping == "season":
        expected = runs.withColumn("group", F.explode(F.array(*[F.lit(s) for s in cal.SEASONS])))
    elif grouping == "year":
        expected = weights.select(*run_keys, "group").distinct()
    else:
        raise ValueError(f"grouping must be 'year', 'month' or 'season', not {grouping!r}")
    out = expected.join(sums, on=[*run_keys, "group"], how="left")
    return (out.withColumn("present", F.col("weight_sum").isNotNull())
            .withColumn("weight_sum", F.coalesce("weight_sum", F.lit(0.0)))
            .withColumn("ok", F.col("present") & (F.abs(F.col("weight_sum") - 1.0) <= 1e-9))
            .select(*run_keys, "group", "present", "weight_sum", "ok"))


def require_weights_ok(findings: DataFrame, what: str) -> None:
    """Stop the calling job when any group fails its weight check."""
    bad = findings.where(~F.col("ok")).limit(5).collect()
    if bad:
        raise ValueError(f"weight check failed for {what}: {[r.asDict() for r in bad]}")


def weighted_mean_aggs(values: Sequence[str], weight: str = "w") -> list:
    """R1 aggregates: sum(x*w) / sum(w over steps where x exists), NULL if none."""
    out = []
    for v in values:
        num = F.sum(_dbl(v) * F.col(weight))
        den = F.sum(F.when(F.col(v).isNotNull(), F.col(weight)))
        out.append(F.try_divide(num, den).alias(v))
    return out


def time_mean_weighted(rows: DataFrame, cell_keys: Sequence[str], values: Sequence[str],
                       weight: str = "w") -> DataFrame:
    """Day-weighted mean over time per cell, renormalised over present steps."""
    return rows.groupBy(*cell_keys).agg(*weighted_mean_aggs(values, weight))


def time_mean(rows: DataFrame, cell_keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Plain mean over time of the present values per cell."""
    return rows.groupBy(*cell_keys).agg(*[F.avg(_dbl(v)).alias(v) for v in values])


def time_max(rows: DataFrame, cell_keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return rows.groupBy(*cell_keys).agg(*[F.max(_dbl(v)).alias(v) for v in values])


def yearly_max(rows: DataFrame, cell_keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return rows.groupBy(*cell_keys, "year").agg(*[F.max(_dbl(v)).alias(v) for v in values])


def mean_of_yearly_max(rows: DataFrame, cell_keys: Sequence[str],
                       values: Sequence[str]) -> DataFrame:
    """Plain mean over years of each year's maximum. The yearly maxima are
    grouped by a superset of the cell keys, so the second aggregate reuses the
    first one's partitioning when the rows arrive partitioned by cell."""
    yearly = yearly_max(rows, cell_keys, values)
    return yearly.groupBy(*cell_keys).agg(*[F.avg(v).alias(v) for v in values])


def period_means(rows: DataFrame, axis: DataFrame, run_keys: Sequence[str],
                 cell_keys: Sequence[str], values: Sequence[str], period: str,
                 weight: str = "w") -> DataFrame:
    """Sum of x*w over a cell's present steps of each period, divided by the
    month lengths of the period on the run's time axis (no renormalisation).

    `period` is 'year', 'month' or 'season'. The result has a column `period`
    (year and month as integers, season as text) and `mean_days_in_month`.
    The per-run axis totals are tiny (runs x periods) and are joined to the
    per-cell sums after the aggregate, never to the raw field; they are
    broadcast once measured, so the cell sums are not shuffled again by run.
    """
    pcol = {"year": F.col("year"), "month": F.col("month"), "season": cal.season()}[period]
    sums = (rows.withColumn("period", pcol)
            .groupBy(*cell_keys, "period")
            .agg(*[F.coalesce(F.sum(_dbl(v) * F.col(weight)), F.lit(0.0)).alias(v)
                   for v in values]))
    totals = (axis.withColumn("period", pcol)
              .groupBy(*run_keys, "period")
              .agg(F.sum("days_in_month").cast("double").alias("_w_total"),
                   F.avg("days_in_month").alias("mean_days_in_month")))
    out = sums.join(broadcast_if_small(totals), on=[*run_keys, "period"], how="inner")
    return out.select(*cell_keys, "period",
                      *[(F.col(v) / F.col("_w_total")).alias(v) for v in values],
                      "mean_days_in_month")


def rolling_mean_weighted(rows: DataFrame, cell_keys: Sequence[str], values: Sequence[str],
                          n: int, weight: str = "w", short_frame: int = 24) -> DataFrame:
    """Trailing day-weighted mean over the step and the n-1 calendar months
    before it, NULL unless all n months have a present value.

    An absent month counts as missing. The windows are partitioned by cell, a
    small group (its time steps only).

    Spark adds up a sliding frame again for each row, which is quickest for
    frames of up to `short_frame` months. For longer ones, months are cut into
    blocks of n. A frame is the end of one block and the beginning of the next,
    so its sum is a running sum plus what was left of the block before when the
    frame began: the cost of a row does not depend on n. Nothing is subtracted
    but parts of one block, so long series lose no precision.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = rows.withColumn("t_idx", cal.t_idx())
    if n <= short_frame:
        frame = Window.partitionBy(*cell_keys).orderBy("t_idx").rangeBetween(1 - n, 0)
        return rows.select(*cell_keys, "year", "month", *[
            F.when(F.count(v).over(frame) == n, F.sum(_dbl(v) * F.col(weight)).over(frame)
                   / F.sum(F.when(F.col(v).isNotNull(), F.col(weight))).over(frame)).alias(v) for v in values])
    rows = rows.withColumn("_block", F.floor(F.col("t_idx") / n))
    block = Window.partitionBy(*cell_keys, "_block")
    so_far = block.orderBy("t_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begin = Window.partitionBy(*cell_keys).orderBy("t_idx").rangeBetween(1 - n, 1 - n)
    out = []
    for v in values:
        parts = {"sum": F.coalesce(_dbl(v) * F.col(weight), F.lit(0.0)),
                 "weight": F.when(F.col(v).isNotNull(), F.col(weight)).otherwise(0), "count": F.col(v).isNotNull().cast("int")}
        rows = rows.withColumn(f"_{v}", F.struct(*[F.sum(x).over(so_far).alias(k) for k, x in parts.items()])).withColumn(
            f"_{v}_left", F.struct(*[(F.sum(x).over(block) - F.col(f"_{v}")[k] + x).alias(k) for k, x in parts.items()]))
        before = F.first(f"_{v}_left").over(begin)
        ends_block = F.pmod(F.col("t_idx") + 1, F.lit(n)) == 0  # the frame is the block
        total, weights, count = (F.col(f"_{v}")[k] + F.when(ends_block, 0).otherwise(before[k]) for k in parts)
        out.append(F.when(count == n, total / weights).alias(v))
    return rows.select(*cell_keys, "year", "month", *out)
