"""Statistics across ensemble members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def ensemble_stats(rows: DataFrame, cell_keys: Sequence[str], value: str) -> DataFrame:
    """Mean, population standard deviation, maximum and minimum over members
    with a present value, per cell. The spread divides by the count (population
    form), not by count - 1. One aggregate pass, combined partially per task."""
    x = F.col(value).cast("double")
    return rows.groupBy(*cell_keys).agg(
        F.avg(x).alias("mean"), F.stddev_pop(x).alias("std"),
        F.max(x).alias("max"), F.min(x).alias("min"))


def member_time_means(rows: DataFrame, member_key: str, cell_keys: Sequence[str],
                      value: str, step: str = "ti") -> DataFrame:
    """Plain mean over the cyclic steps per member and cell (NULL if none)."""
    return rows.groupBy(member_key, *cell_keys).agg(F.avg(F.col(value).cast("double")).alias(value))


def moments(rows: DataFrame, cell_keys: Sequence[str], value: str) -> DataFrame:
    """Per cell the count, mean, sum of squared deviations and extremes of the present values.

    Moments of different members can be merged without their values.
    """
    x = F.col(value).cast("double")
    return rows.groupBy(*cell_keys).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("squares"),
        F.max(x).alias("max"), F.min(x).alias("min"))


def merge_moments(parts: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """One row of moments per cell from those of several groups of members.

    Two groups merge by the difference of their means, so large values with a
    small spread keep their precision.
    """
    def merge(a, b):
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                        (a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / n).alias("squares"))

    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    groups = F.collect_list(F.when(F.col("n") > 0, F.struct("n", "mean", "squares")))  # one for each addition
    merged = parts.groupBy(*cell_keys).agg(F.reduce(groups, none, merge).alias("_m"), F.max("max").alias("max"),
                                           F.min("min").alias("min"))
    some = F.col("_m.n") > 0
    return merged.select(*cell_keys, F.col("_m.n").alias("n"), F.when(some, F.col("_m.mean")).alias("mean"),
                         F.when(some, F.col("_m.squares")).alias("squares"), "max", "min")


def convergence(means: DataFrame, member_key: str, cell_keys: Sequence[str], value: str, closeness: float) -> DataFrame:
    """How far mean and spread have settled with the first n members, for every n.

    `means` has one value per member and cell. Returns `n`, the n-th member,
    `spread` (the deviation across members, averaged over the cells that have a
    value), `n_cells` (these cells) and `n_settled` (those whose mean is within
    `closeness` of the final one, relatively).
    """
    members = sorted(r[0] for r in means.select(member_key).distinct().collect())  # one number each
    if not members:
        return means.limit(0).select(F.lit(0).alias("n"), member_key, F.lit(0.0).alias("spread"),
                                     F.lit(0).cast("long").alias("n_cells"), F.lit(0).cast("long").alias("n_settled"))
    held = means.groupBy(*cell_keys).agg(F.map_from_entries(F.collect_list(F.struct(member_key, value))).alias("_held"))
    steps = held.select(*cell_keys, "_held", F.posexplode(F.array(*[F.lit(m) for m in members])).alias("n", member_key))
    cell = Window.partitionBy(*cell_keys).orderBy("n")  # as many rows as there are members
    first_n = cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_members = cell.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = F.try_element_at("_held", F.col(member_key))
    running = steps.select(*cell_keys, "n", member_key, F.avg(x).over(first_n).alias("_mean"),
                           F.stddev_pop(x).over(first_n).alias("_spread")).withColumn(
        "_final", F.last("_mean").over(all_members))
    return running.groupBy((F.col("n") + 1).alias("n"), member_key).agg(
        F.avg("_spread").alias("spread"), F.count("_mean").alias("n_cells"),
        F.count_if(F.abs(F.col("_mean") - F.col("_final")) <= closeness * F.abs("_final")).alias("n_settled"))
