"""Audits: product-tree listings parsed into facets, expected-file manifests
left-joined to them, and exact or signed comparisons between field versions.

Every audit returns a table of findings instead of printing or asserting.
Manifests are generated on the executors from a member range and literal
lists, so they never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oceangrid.functions.calendar import month_span_label_col
from oceangrid.functions.labels import label_from_member

# Path layouts of the product tree under /products/<source_id>/<experiment_id>/.
ARCHIVE_PATH = r"^/products/([^/]+)/([^/]+)/([^/]+)/month_([^/]+)_([0-9]{4})s\.nc$"
CLIMATOLOGY_PATH = r"^/products/([^/]+)/([^/]+)/([^/]+)/(Jan([0-9]{4})-Dec([0-9]{4}))/cyclo_([^/]+)\.nc$"
MONTHLY_PATH = (r"^/products/([^/]+)/([^/]+)/([^/]+)/(Jan([0-9]{4})-Dec([0-9]{4}))/"
                r"(matrix|stepper)_(0[1-9]|1[0-2])\.jld2$")

EDDY_VARIABLES = ["tx_trans_gm", "ty_trans_gm", "tx_trans_submeso", "ty_trans_submeso"]


def _x(pattern: str, group: int) -> Column:
    return F.regexp_extract("path", pattern, group)


def _window_ok(pattern: str) -> Column:
    """The window label spans ten years: Dec year = Jan year + 9."""
    return _x(pattern, 6).cast("int") == _x(pattern, 5).cast("int") + 9


def parse_inventory(listing: DataFrame) -> DataFrame:
    """One row per listed path that matches a product layout exactly, with its
    kind and facets; other paths (hidden, temporary, marker files) are dropped."""
    is_arch = F.col("path").rlike(ARCHIVE_PATH)
    is_clim = F.col("path").rlike(CLIMATOLOGY_PATH) & _window_ok(CLIMATOLOGY_PATH)
    is_mon = F.col("path").rlike(MONTHLY_PATH) & _window_ok(MONTHLY_PATH)
    kind = (F.when(is_arch, "archive").when(is_clim, "climatology")
            .when(is_mon, _x(MONTHLY_PATH, 7)))

    def shared(group: int) -> Column:
        return (F.when(is_arch, _x(ARCHIVE_PATH, group)).when(is_clim, _x(CLIMATOLOGY_PATH, group))
                .when(is_mon, _x(MONTHLY_PATH, group)))

    out = listing.withColumn("kind", kind).where(F.col("kind").isNotNull())
    return out.select(
        "path", "kind", shared(1).alias("source_id"), shared(2).alias("experiment_id"),
        shared(3).alias("label"),
        F.when(is_arch, _x(ARCHIVE_PATH, 4)).when(is_clim, _x(CLIMATOLOGY_PATH, 7)).alias("variable"),
        F.when(is_arch, _x(ARCHIVE_PATH, 5).cast("int")).alias("decade"),
        F.when(is_clim, _x(CLIMATOLOGY_PATH, 4)).when(is_mon, _x(MONTHLY_PATH, 4)).alias("window"),
        F.when(is_mon, _x(MONTHLY_PATH, 8).cast("int")).alias("month"),
        "length", (F.col("length") > 0).alias("present"))


def present_paths(listing: DataFrame) -> DataFrame:
    """Listed paths with a non-zero length (an empty file counts as missing)."""
    return listing.where(F.col("length") > 0).select("path").distinct().withColumn("_here", F.lit(True))


def members(spark: SparkSession, n_members: int) -> DataFrame:
    return spark.range(1, n_members + 1).select(F.col("id").cast("int").alias("member"))


def archive_manifest(spark: SparkSession, source_id: str, n_members: int) -> DataFrame:
    """Expected decade-archive files: historical decades 1850..2010 and ssp370
    decades 2010..2090 for every member and eddy variable."""
    exps = F.explode(F.array(
        F.struct(F.lit("historical").alias("experiment_id"), F.lit(1850).alias("d0"), F.lit(2010).alias("d1")),
        F.struct(F.lit("ssp370").alias("experiment_id"), F.lit(2010).alias("d0"), F.lit(2090).alias("d1"))))
    m = members(spark, n_members).select("member", exps.alias("e")).select("member", "e.*")
    m = (m.withColumn("decade", F.explode(F.sequence("d0", "d1", F.lit(10))))
         .withColumn("variable", F.explode(F.array(*[F.lit(v) for v in EDDY_VARIABLES])))
         .withColumn("label", label_from_member("experiment_id", "member")))
    name = F.format_string("month_%s_%ds.nc", F.col("variable"), F.col("decade"))
    return m.select("member", "experiment_id", "label", "variable", "decade", name.alias("file"),
                    F.concat(F.lit(f"/products/{source_id}/"), F.col("experiment_id"), F.lit("/"),
                             F.col("label"), F.lit("/"), name).alias("path"))


def audit_archive(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Per member and experiment: files expected and present, and the missing names."""
    joined = manifest.join(present_paths(listing), "path", "left")
    here = F.col("_here").isNotNull()
    return (joined.groupBy("member", "experiment_id")
            .agg(F.count(F.lit(1)).cast("int").alias("n_expected"),
                 F.count_if(here).cast("int").alias("n_present"),
                 F.array_join(F.array_sort(F.collect_list(F.when(~here, F.col("file")))), ",")
                 .alias("missing"))
            .withColumn("complete", F.col("n_expected") == F.col("n_present"))
            .select("member", "experiment_id", "n_expected", "n_present", "complete", "missing"))


def window_experiment(first_year) -> Column:
    """A window before 2010 belongs to the historical run, later ones to ssp370."""
    y = F.col(first_year) if isinstance(first_year, str) else first_year
    return F.when(y < 2010, F.lit("historical")).otherwise(F.lit("ssp370"))


def window_member_manifest(spark: SparkSession, source_id: str, windows: Sequence[int],
                           n_members: int) -> DataFrame:
    """Every (window, member) folder expected in the product tree."""
    m = members(spark, n_members).withColumn(
        "first_year", F.explode(F.array(*[F.lit(int(w)) for w in windows])))
    return (m.withColumn("window", month_span_label_col("first_year"))
            .withColumn("member_id", F.format_string("r%di1p1f1", F.col("member")))
            .withColumn("folder", F.concat(F.lit(f"/products/{source_id}/"),
                                           window_experiment("first_year"), F.lit("/"),
                                           F.col("member_id"), F.lit("/"), F.col("window"))))


def product_manifest(spark: SparkSession, source_id: str, windows: Sequence[int],
                     n_members: int, variables: Sequence[str]) -> DataFrame:
    """Expected climatology products: one per window, member and variable."""
    m = window_member_manifest(spark, source_id, windows, n_members)
    m = m.withColumn("variable", F.explode(F.array(*[F.lit(v) for v in variables])))
    return m.withColumn("path", F.format_string("%s/cyclo_%s.nc", F.col("folder"), F.col("variable")))


def audit_products(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Each expected product that is missing or empty."""
    return (manifest.join(present_paths(listing), "path", "left_anti")
            .select("window", "member_id", "variable", "path"))


def audit_monthly_sets(manifest: DataFrame, listing: DataFrame, kind: str) -> DataFrame:
    """Classify each (window, member) set of twelve monthly files."""
    if kind not in ("matrix", "stepper"):
        raise ValueError("kind must be 'matrix' or 'stepper'")
    files = (manifest.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
             .withColumn("path", F.format_string(f"%s/{kind}_%02d.jld2", F.col("folder"), F.col("month"))))
    joined = files.join(present_paths(listing), "path", "left")
    here = F.col("_here").isNotNull()
    per = joined.groupBy("window", "member_id").agg(
        F.count_if(here).alias("_n"),
        F.array_sort(F.collect_list(F.when(~here, F.col("month")))).alias("_missing"))
    status = F.when(F.col("_n") == 12, "complete").when(F.col("_n") == 0, "absent").otherwise("partial")
    return per.select("window", "member_id", status.alias("status"),
                      F.array_join(F.transform("_missing", lambda m: F.format_string("%02d", m)), ",")
                      .alias("missing_months"))


def compare_versions(rows_a: DataFrame, rows_b: DataFrame, keys: Sequence[str],
                     variables: Sequence[str]) -> DataFrame:
    """Per variable: coordinates only in A, only in B, and shared coordinates
    whose values differ (NULL equals NULL, no tolerance)."""
    a = rows_a.select(*keys, *[F.col(v).alias(f"a_{v}") for v in variables]).withColumn("_a", F.lit(1))
    b = rows_b.select(*keys, *[F.col(v).alias(f"b_{v}") for v in variables]).withColumn("_b", F.lit(1))
    j = a.join(b, list(keys), "full_outer")
    only_a = F.count_if(F.col("_b").isNull())
    only_b = F.count_if(F.col("_a").isNull())
    aggs = [only_a.alias("_only_a"), only_b.alias("_only_b")]
    for v in variables:
        shared = F.col("_a").isNotNull() & F.col("_b").isNotNull()
        aggs.append(F.count_if(shared & ~F.col(f"a_{v}").eqNullSafe(F.col(f"b_{v}"))).alias(f"d_{v}"))
    counts = j.agg(*aggs)
    per_var = counts.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col("_only_a").alias("only_a"),
                 F.col("_only_b").alias("only_b"), F.col(f"d_{v}").alias("n_diff"))
        for v in variables])).alias("r")).select("r.*")
    return per_var.withColumn(
        "equal", (F.col("only_a") == 0) & (F.col("only_b") == 0) & (F.col("n_diff") == 0))


def signed_mean_difference(a: DataFrame, b: DataFrame, keys: Sequence[str], value: str,
                           group: Sequence[str] = ()) -> DataFrame:
    """Pairs on equal coordinates; the mean of a - b where both are present."""
    pa = a.select(*group, *keys, F.col(value).cast("double").alias("_a"))
    pb = b.select(*group, *keys, F.col(value).cast("double").alias("_b"))
    both = pa.join(pb, [*group, *keys], "inner").where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    agg = [F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
           F.avg(F.col("_a") - F.col("_b")).alias("mean_difference")]
    return both.groupBy(*group).agg(*agg) if group else both.agg(*agg)
