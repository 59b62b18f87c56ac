"""Ensemble jobs over per-member water-age diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators.ensemble import convergence, ensemble_stats, member_time_means, merge_moments, moments
from oceangrid.operators.products import existing_products, write_columns_as_products, write_products
from oceangrid.plans.sql_fragments import nan_null
from oceangrid.session import checkpoint_dir, scratch_dir
from oceangrid.sources.tables import read_table

DEFAULT_MODEL = "KELP-ESM1-0"
DEFAULT_EXPERIMENT = "historical"
MAX_MEMBERS = 40
CELL = ["k", "j", "i"]


def ensemble_rows(spark: SparkSession, tables_dir: str, source_id: str, experiment_id: str,
                  members: Sequence[int] | None = None) -> DataFrame:
    """Diagnostic rows of one model and experiment, NaN as NULL. The table holds
    no row twice, so aggregates combine partially without a de-duplication step."""
    rows = read_table(spark, tables_dir, "age_ensemble").where(
        (F.col("source_id") == source_id) & (F.col("experiment_id") == experiment_id))
    if members is not None:
        rows = rows.where(F.col("member").isin(list(members)))
    return with_nan_as_null(rows, ["age", "adjointage"])


def stack_member_products(spark: SparkSession, base_path: str,
                          members: Sequence[int] | None = None) -> DataFrame:
    """Read per-member products written under ``base_path/member=<m>/`` as one
    table with a member column; members without a folder contribute nothing."""
    rows = spark.read.option("basePath", base_path).parquet(base_path)
    if members is not None:
        rows = rows.where(F.col("member").isin(list(members)))
    return rows


def scan_stack_members_job(spark: SparkSession, tables_dir: str,
                           members: Sequence[int] | None = None) -> DataFrame:
    """All diagnostic rows of the ensemble, stacked with their member number."""
    wanted = list(members) if members is not None else list(range(1, MAX_MEMBERS + 1))
    rows = ensemble_rows(spark, tables_dir, DEFAULT_MODEL, DEFAULT_EXPERIMENT, wanted)
    return rows.select("member", "ti", "k", "j", "i", "age", "adjointage")


_AGE = f"""a AS (SELECT member, ti, k, j, i, {nan_null('age')} AS age,
             {nan_null('adjointage')} AS adjointage FROM age_ensemble
             WHERE source_id = '{DEFAULT_MODEL}' AND experiment_id = '{DEFAULT_EXPERIMENT}')"""

SCAN_STACK_MEMBERS_SQL = f"""
WITH {_AGE} SELECT * FROM a WHERE member BETWEEN 1 AND {MAX_MEMBERS}
"""


def members_with_product_job(spark: SparkSession, tables_dir: str,
                             n_members: int = MAX_MEMBERS) -> DataFrame:
    """Member numbers 1..M that have a diagnostic product."""
    have = ensemble_rows(spark, tables_dir, DEFAULT_MODEL, DEFAULT_EXPERIMENT).select("member")
    wanted = spark.range(1, n_members + 1).select(F.col("id").cast("int").alias("member"))
    return wanted.join(have, "member", "left_semi")


MEMBERS_WITH_PRODUCT_SQL = f"""
WITH {_AGE} SELECT DISTINCT member FROM a WHERE member BETWEEN 1 AND {MAX_MEMBERS}
"""


def ensemble_stats_job(spark: SparkSession, tables_dir: str, variable: str = "age") -> DataFrame:
    """Across members: mean, population deviation, maximum and minimum per cell and step."""
    rows = ensemble_rows(spark, tables_dir, DEFAULT_MODEL, DEFAULT_EXPERIMENT)
    return ensemble_stats(rows, ["ti", *CELL], variable).select(
        "ti", *CELL, "mean", "std", "max", "min")


ENSEMBLE_STATS_SQL = f"""
WITH {_AGE}
SELECT ti, k, j, i, avg(age) AS mean, stddev_pop(age) AS std, max(age) AS max, min(age) AS min
FROM a GROUP BY ti, k, j, i
"""


def ensemble_diagnostics(spark: SparkSession, rows: DataFrame, variable: str,
                         out_dir: str) -> DataFrame:
    """Per-member cyclic-year means written as products, and the four
    statistics across all members in `out_dir`.

    The moments of each lot of new members are kept beside their products, in a
    folder that names the members. Members that are there already are neither
    read nor reduced again, so adding one to an ensemble reads only that one.
    """
    checkpoint_dir(spark)
    parts = f"{out_dir}/moments"
    known = existing_products(spark, parts, ["members"])
    before = {int(m) for r in known.collect() for m in r["members"].split(" ")} if known else set()
    new = sorted({r["member"] for r in rows.select("member").distinct().collect()} - before)  # numbers alone
    for at in range(0, len(new), MEMBERS_PER_PART):
        lot = new[at:at + MEMBERS_PER_PART]
        means = member_time_means(rows.where(F.col("member").isin(lot)), "member", CELL, variable)
        write_products(spark, means, f"{out_dir}/member_means", keys=["member"], sort_by=CELL, resume=False)
        stacked = stack_member_products(spark, f"{out_dir}/member_means", lot)
        write_products(spark, moments(stacked, CELL, variable).withColumn("members", F.lit(" ".join(map(str, lot)))),
                       parts, keys=["members"], sort_by=CELL)
    if not before and not new:
        return ensemble_stats(rows, CELL, variable).withColumn("n_members", F.lit(0))
    stats = merge_moments(spark.read.parquet(parts), CELL).select(
        *CELL, "mean", F.sqrt(F.col("squares") / F.col("n")).alias("std"), "max", "min").checkpoint(eager=True)
    write_columns_as_products(spark, stats, f"{out_dir}/statistics", CELL, STATISTICS, keys=[],
                              name="statistic", sort_by=CELL)
    return stats.withColumn("n_members", F.lit(len(before) + len(new)))


STATISTICS = ["mean", "std", "max", "min"]
MEMBERS_PER_PART = 40  # their numbers make a folder name


def ensemble_diagnostics_job(spark: SparkSession, tables_dir: str,
                             variable: str = "age") -> DataFrame:
    """Statistics across members of each member's cyclic-year mean age."""
    rows = ensemble_rows(spark, tables_dir, DEFAULT_MODEL, DEFAULT_EXPERIMENT)
    out = ensemble_diagnostics(spark, rows, variable, scratch_dir(spark, "ensemble-diagnostics"))
    return out.select(*CELL, "mean", "std", "max", "min", "n_members")


ENSEMBLE_DIAGNOSTICS_SQL = f"""
WITH {_AGE},
m AS (SELECT member, k, j, i, avg(age) AS m FROM a GROUP BY ALL)
SELECT k, j, i, avg(m) AS mean, stddev_pop(m) AS std, max(m) AS max, min(m) AS min,
       CAST((SELECT count(DISTINCT member) FROM a) AS INTEGER)
       AS n_members
FROM m GROUP BY k, j, i
"""


CLOSENESS = 0.01


def ensemble_convergence_job(spark: SparkSession, tables_dir: str, variable: str = "age") -> DataFrame:
    """How mean age and spread settle as members are added, to judge how many members are enough."""
    rows = ensemble_rows(spark, tables_dir, DEFAULT_MODEL, DEFAULT_EXPERIMENT)
    return convergence(member_time_means(rows, "member", CELL, variable), "member", CELL, variable, CLOSENESS)


ENSEMBLE_CONVERGENCE_SQL = f"""
WITH {_AGE},
m AS (SELECT member, k, j, i, avg(age) AS m FROM a GROUP BY ALL),
members AS (SELECT member, CAST(row_number() OVER (ORDER BY member) AS INTEGER) AS n FROM (SELECT DISTINCT member FROM a)),
final AS (SELECT k, j, i, avg(m) AS last FROM m GROUP BY ALL),
so_far AS (SELECT b.n, b.member, k, j, i, avg(m) AS mean, stddev_pop(m) AS spread
           FROM m JOIN members c USING (member) JOIN members b ON c.n <= b.n GROUP BY ALL)
SELECT n, member, avg(spread) AS spread, count(mean) AS n_cells,
       count(*) FILTER (WHERE abs(mean - last) <= {CLOSENESS} * abs(last) OR n = (SELECT max(n) FROM members) AND mean IS NOT NULL)
       AS n_settled
FROM so_far JOIN final USING (k, j, i) GROUP BY n, member
"""
