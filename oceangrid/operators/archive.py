"""Decade archives of eddy transports: member labels, expected years,
complete decades, the archive writer and its round-trip check."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions.labels import (label_from_member, member_id_from_label,
                                        member_number_from_id, member_number_from_label)
from oceangrid.operators.commits import UNITS_PER_COMMIT, write_by_units
from oceangrid.operators.joins import broadcast_if_small
from oceangrid.operators.products import write_products

MEMBER_KEYS = ["source_id", "experiment_id", "member"]
ARCHIVE_KEYS = ["experiment_id", "member", "variable", "decade"]


def decade_of(year) -> Column:
    y = F.col(year) if isinstance(year, str) else year
    return (y - F.pmod(y, F.lit(10))).cast("int")


def decade_first_year(experiment, decade) -> Column:
    """First expected year of a decade: the 2010s of a scenario start in 2015."""
    e = F.col(experiment) if isinstance(experiment, str) else experiment
    d = F.col(decade) if isinstance(decade, str) else decade
    return F.when((d == 2010) & (e != "historical"), F.lit(2015)).otherwise(d).cast("int")


def decade_last_year(experiment, decade) -> Column:
    """Last expected year: the historical 2010s end in 2014, a scenario's in 2019."""
    e = F.col(experiment) if isinstance(experiment, str) else experiment
    d = F.col(decade) if isinstance(decade, str) else decade
    return F.when((d == 2010) & (e == "historical"), F.lit(2014)).otherwise(d + 9).cast("int")


def crosswalk_from_labels(pairs: DataFrame) -> DataFrame:
    """(experiment_id, label) rows with their run member id and number."""
    return pairs.select("experiment_id", "label",
                        member_id_from_label("label").alias("member_id"),
                        member_number_from_label("label").alias("member"))


def crosswalk_from_members(pairs: DataFrame) -> DataFrame:
    """(experiment_id, member_id) rows with their archive label and number."""
    m = member_number_from_id("member_id")
    return pairs.select("experiment_id", label_from_member("experiment_id", m).alias("label"),
                        "member_id", m.alias("member"))


def decade_manifest(members: DataFrame, first_decade: int, end_decade: int) -> DataFrame:
    """Expected yearly inputs of every member's decades in [first_decade, end_decade).

    The 2010s hold 2010-2014 for historical runs and 2015-2019 otherwise. The
    manifest is generated on the executors from the member table.
    """
    if end_decade <= first_decade:
        return members.withColumn("decade", F.lit(None).cast("int")).withColumn(
            "year", F.lit(None).cast("int")).where(F.lit(False))
    m = members.withColumn("decade", F.explode(F.sequence(F.lit(first_decade), F.lit(end_decade - 1),
                                                          F.lit(10))))
    years = F.sequence(decade_first_year("experiment_id", "decade"), decade_last_year("experiment_id", "decade"))
    return m.withColumn("year", F.explode(years))


def complete_decades(rows: DataFrame, keys: Sequence[str] = ("source_id", "experiment_id", "member")
                     ) -> DataFrame:
    """Per member, the decades whose every expected year has rows.

    Years present are found with a distinct over (member, year), which
    combines partially in each task, so the shuffle moves one row per member,
    year and task rather than the field itself.
    """
    keys = list(keys)
    years = rows.select(*keys, "year").distinct().withColumn("decade", decade_of("year"))
    first, last = decade_first_year("experiment_id", "decade"), decade_last_year("experiment_id", "decade")
    counted = (years.groupBy(*keys, "decade")
               .agg(F.count_if(F.col("year").between(first, last)).alias("_have"))
               .withColumn("n_years", (last - first + 1).cast("int")))
    return counted.where(F.col("_have") == F.col("n_years")).select(*keys, "decade", "n_years")


def unpivot_variables(rows: DataFrame, ids: Sequence[str], variables: Sequence[str],
                      value_name: str = "value") -> DataFrame:
    """One row per input row and variable, NaN as NULL, value type unchanged."""
    long = rows.unpivot(list(ids), list(variables), "variable", value_name)
    v = F.col(value_name)
    return long.withColumn(value_name, F.when(F.isnan(v), F.lit(None)).otherwise(v).cast("float"))


def plan_archive(rows: DataFrame, first_decade: int, end_decade: int) -> DataFrame:
    """For every member in `rows` the decades in [first_decade, end_decade), and whether each is `complete`.

    One row per member and decade; only the year and the members' names are read.
    """
    members = rows.select(*MEMBER_KEYS).distinct()
    decades = F.sequence(F.lit(first_decade), F.lit(end_decade - 1), F.lit(10)) \
        if end_decade > first_decade else F.array().cast("array<int>")
    whole = complete_decades(rows, MEMBER_KEYS).select(*MEMBER_KEYS, "decade", F.lit(True).alias("complete"))
    return broadcast_if_small(members.withColumn("decade", F.explode(decades)).join(
        whole, [*MEMBER_KEYS, "decade"], "left").fillna(False, ["complete"]))


def archive_by_decade(spark: SparkSession, rows: DataFrame, variables: Sequence[str],
                      first_decade: int, end_decade: int, target: str, plan: DataFrame | None = None,
                      decades_per_commit: int = UNITS_PER_COMMIT) -> DataFrame:
    """Write one product per experiment, member, variable and decade for the
    complete decades in [first_decade, end_decade); return the requested decades
    (experiment_id, member, decade) that were skipped because a year is missing.

    `rows` are those of one model, and `plan` is what `plan_archive` says of
    them. Products already under `target` are replaced where they are written
    anew; all others stay. Member decades are read, written and logged
    `decades_per_commit` at a time, so after a stop the same call reads and
    writes only those that are not finished.
    """
    plan = plan_archive(rows, first_decade, end_decade) if plan is None else plan

    def write(decades: list[Row]) -> None:
        wanted = reduce(Column.__or__, [
            reduce(Column.__and__, [F.col(k) == d[k] for k in MEMBER_KEYS]) & F.col("year").between(d["first"], d["last"])
            for d in decades])
        long = unpivot_variables(rows.where(wanted).withColumn("decade", decade_of("year")),
                                 ["experiment_id", "member", "decade", "year", "month", "k", "j", "i"], variables)
        # The yearly input files already hold one member's years, so each scan task
        # writes its own products directly: no shuffle of the raw rows, and each
        # task writes at most one file per variable and decade it holds.
        write_products(spark, long, target, keys=ARCHIVE_KEYS, sort_by=["year", "month", "k", "j", "i"],
                       shuffle=False)

    units = plan.where("complete").withColumn("first", decade_first_year("experiment_id", "decade")).withColumn(
        "last", decade_last_year("experiment_id", "decade"))
    state = plan.agg(F.bit_xor(F.xxhash64(*plan.columns))).first()[0]  # other input, other job
    settings = {"archive": list(variables), "decades": [first_decade, end_decade], "plan": state}
    write_by_units(spark, target, units, [*MEMBER_KEYS, "decade"], write, settings, decades_per_commit)
    return plan.where(~F.col("complete")).select("experiment_id", "member", "decade")


def verify_archive(source: DataFrame, archived: DataFrame, requested: DataFrame,
                   variables: Sequence[str]) -> DataFrame:
    """Exact round-trip check per member, decade and variable.

    Source rows are unpivoted like the archive and the two sides are joined on
    their full coordinates (a fine-grained key, so no hot group); NULL and NaN
    equal each other and nothing else; there is no tolerance.
    """
    coords = ["experiment_id", "member", "variable", "decade", "year", "month", "k", "j", "i"]
    src = (source.withColumn("decade", decade_of("year"))
           .where(F.col("year").between(decade_first_year("experiment_id", "decade"),
                                        decade_last_year("experiment_id", "decade"))))
    src = unpivot_variables(src, ["experiment_id", "member", "decade", "year", "month", "k", "j", "i"],
                            variables).withColumnRenamed("value", "_s").withColumn("_in_s", F.lit(1))
    arc = archived.select(*coords, F.col("value").alias("_a")).withColumn("_in_a", F.lit(1))
    both = src.join(arc, coords, "full_outer")
    differs = (F.col("_in_s").isNull() | F.col("_in_a").isNull()
               | ~F.col("_s").eqNullSafe(F.col("_a")))
    per = both.groupBy("experiment_id", "member", "decade", "variable").agg(
        F.count("_in_s").alias("n_source"), F.count("_in_a").alias("n_archive"),
        F.count_if(differs).alias("n_diff"))
    out = requested.join(per, ["experiment_id", "member", "decade", "variable"], "left")
    return out.select(
        "member", "decade", "variable",
        (F.coalesce("n_archive", F.lit(0)) > 0).alias("archived"),
        F.coalesce("n_source", F.lit(0)).cast("bigint").alias("n_source"),
        F.coalesce("n_archive", F.lit(0)).cast("bigint").alias("n_archive"),
        F.coalesce("n_diff", F.lit(0)).cast("bigint").alias("n_diff"),
    ).withColumn("equal", F.col("archived") & (F.col("n_diff") == 0))
