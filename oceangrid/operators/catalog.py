"""Operators on file catalogs: search, harmonisation, versions, member lists
and variable requirements.

A catalog is a DataFrame with one row per file. Catalogs are small next to
the fields they describe, but the operators below still avoid collecting
them: member lists are built with collect_set per (model, experiment, member)
group, whose size is bounded by the number of variables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.functions.labels import collect_members_in_order, member_order_key
from oceangrid.session import checkpoint_dir
from oceangrid.sources.fields import facet_filter, newest_versions

CATALOG_COLUMNS = ["path", "source_id", "experiment_id", "member_id", "table_id", "variable_id",
                   "grid_label", "version", "time_range", "frequency", "realm", "file_type"]

# Required variable sets of a member (both also need cell area and volume).
TRANSPORT_SET = ["mlotst", "thetao", "so", "umo", "vmo", "volcello", "areacello"]
VELOCITY_SET = ["mlotst", "thetao", "so", "uo", "vo", "volcello", "areacello"]

# CMIP5 facet names and their CMIP6 equivalents.
CMIP5_TO_CMIP6 = {"model": "source_id", "experiment": "experiment_id", "ensemble": "member_id",
                  "variable": "variable_id", "table": "table_id"}


def valid_catalog_row() -> Column:
    """A usable catalog row: a path, a version v<digits> and a time range that is
    'na' or YYYYMM-YYYYMM."""
    return (F.coalesce(F.length("path") > 0, F.lit(False))
            & F.coalesce(F.col("version").rlike(r"^v[0-9]+$"), F.lit(False))
            & F.coalesce((F.col("time_range") == "na")
                         | F.col("time_range").rlike(r"^[0-9]{6}-[0-9]{6}$"), F.lit(False)))


def search(catalog: DataFrame, facets: Mapping[str, object] | None = None) -> DataFrame:
    """Exact facet search: AND across facets, OR within a facet's values.
    Repeated rows appear once. Searches chain by calling search again."""
    return catalog.where(facet_filter(facets)).distinct()


def search_pattern(catalog: DataFrame, patterns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Facets matched by regular expressions, found anywhere unless anchored."""
    cond = F.lit(True)
    for facet, exprs in patterns.items():
        any_match = F.lit(False)
        for p in exprs:
            any_match = any_match | F.coalesce(F.col(facet).rlike(p), F.lit(False))
        cond = cond & any_match
    return catalog.where(cond).distinct()


def variable_list(col: str = "variable") -> Column:
    """The comma-separated variable names of a raw-output file as an array."""
    return F.filter(F.split(F.coalesce(F.col(col), F.lit("")), ","), lambda v: v != "")


def harmonize(cmip6: DataFrame, cmip5: DataFrame) -> DataFrame:
    """CMIP5 rows renamed to CMIP6 facets (table fx becomes Ofx), unioned with
    the CMIP6 rows, tagged by cmip_version."""
    c5 = (cmip5.withColumnsRenamed(CMIP5_TO_CMIP6)
          .withColumn("table_id", F.when(F.col("table_id") == "fx", "Ofx").otherwise(F.col("table_id")))
          .withColumn("grid_label", F.lit(None).cast("string"))
          .withColumn("time_range", F.lit(None).cast("string"))
          .withColumn("file_type", F.lit(None).cast("string"))
          .withColumn("cmip_version", F.lit("CMIP5")))
    c6 = cmip6.distinct().withColumn("cmip_version", F.lit("CMIP6"))
    return c6.select(*CATALOG_COLUMNS, "cmip_version").unionByName(
        c5.select(*CATALOG_COLUMNS, "cmip_version"))


def global_rank(df: DataFrame, column: str, out: str = "rank") -> DataFrame:
    """1-based position of each row in ascending order of `column`, computed
    without gathering the rows into one task.

    The rows are range-partitioned and sorted; each partition's row count (one
    number per partition) gives its offset, and positions are numbered within
    the partitions. A facet such as a file path can have as many values as
    there are files, so a single unpartitioned window would not scale.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    # materialised once in the shared checkpoint folder, so the counts and the
    # numbering below see the same partitions
    tagged = (df.repartitionByRange(column).sortWithinPartitions(column)
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    counts = sorted((r["_part"], r["n"]) for r in
                    tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets.append((part, total))
        total += n
    offset_table = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset long")
    within = Window.partitionBy("_part").orderBy(column)
    return (tagged.join(F.broadcast(offset_table), "_part")
            .withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("int"))
            .drop("_part", "_offset"))


def distinct_values(catalog: DataFrame, facet: str) -> DataFrame:
    """Sorted distinct values of one facet with their 1-based rank (text order)."""
    values = catalog.select(F.col(facet).alias("value")).distinct()
    return global_rank(values, "value")


def latest_version(catalog: DataFrame, group: Sequence[str]) -> DataFrame:
    """Every file of the greatest version (as text) within each selection group.

    The greatest version per group comes from an aggregate, joined back with a
    semi join, so no group ever has to fit in one window partition.
    """
    rows = catalog.distinct()
    return rows.join(newest_versions(rows, group), [*group, "version"], "left_semi")


def time_coverage(catalog: DataFrame) -> DataFrame:
    """Per variable, distinct file time ranges (without 'na') ranked by start year."""
    ranges = (catalog.where(F.col("time_range") != "na")
              .select("variable_id", "time_range").distinct()
              .withColumn("start_year", F.expr("try_cast(substring(time_range, 1, 4) AS INT)")))
    w = Window.partitionBy("variable_id").orderBy("start_year", "time_range")
    return ranges.withColumn("rank", F.row_number().over(w).cast("int"))


def listed_months(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every month that the files' time ranges cover, once per `keys`.

    A range YYYYMM-YYYYMM covers both its ends; any other form covers nothing.
    """
    month = "[0-9]{4}(0[1-9]|1[0-2])"

    def index(at: int) -> Column:
        return F.expr(f"try_cast(substring(time_range, {at}, 4) AS INT) * 12 "
                      f"+ try_cast(substring(time_range, {at + 4}, 2) AS INT) - 1")

    spans = (files.where(F.col("time_range").rlike(f"^{month}-{month}$"))
             .select(*keys, index(1).alias("_first"), index(8).alias("_last"))
             .where("_first <= _last").distinct())
    months = spans.select(*keys, F.explode(F.sequence("_first", "_last")).alias("_month"))
    return months.select(*keys, F.floor(F.col("_month") / 12).cast("int").alias("year"),
                         (F.col("_month") % 12 + 1).alias("month")).distinct()


def sort_members(catalog: DataFrame, n: int | None = None,
                 skip_static: bool = False) -> DataFrame:
    """Members of each model in numeric label order with their rank."""
    pairs = catalog.select("source_id", "member_id").distinct()
    if skip_static:
        pairs = pairs.where(F.col("member_id") != "r0i0p0")
    w = Window.partitionBy("source_id").orderBy(member_order_key("member_id"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked


def members_by_model(catalog: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Per model, the members with any of the variables, in member order."""
    rows = catalog.where(F.col("variable_id").isin(list(variables)))
    per_member = rows.select("source_id", "member_id").distinct()
    return per_member.groupBy("source_id").agg(collect_members_in_order("member_id").alias("members"))


def members_with_all(catalog: DataFrame, variables: Sequence[str],
                     keys: Sequence[str] = ("source_id", "member_id")) -> DataFrame:
    """Key tuples whose rows include every listed variable (relational division)."""
    wanted = sorted(set(variables))
    if not wanted:
        return catalog.select(*keys).distinct()
    have = (catalog.where(F.col("variable_id").isin(wanted))
            .groupBy(*keys).agg(F.count_distinct("variable_id").alias("_n")))
    return have.where(F.col("_n") == len(wanted)).select(*keys)


def member_variable_sets(catalog: DataFrame) -> DataFrame:
    """One row per model, experiment and member with its set of variables."""
    return (catalog.select("source_id", "experiment_id", "member_id", "variable_id").distinct()
            .groupBy("source_id", "experiment_id", "member_id")
            .agg(F.collect_set("variable_id").alias("variables")))


def has_all(variables_col: str, required: Sequence[str]) -> Column:
    return F.size(F.array_except(F.array(*[F.lit(v) for v in required]), F.col(variables_col))) == 0


def availability_summary(catalog: DataFrame, sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per model and experiment, the members having each required set, in
    member order; NULL where no member qualifies."""
    m = member_variable_sets(catalog)
    aggs = []
    for name, req in sets.items():
        joined = collect_members_in_order(F.when(has_all("variables", req), F.col("member_id")))
        aggs.append(F.when(joined != "", joined).alias(f"{name}_members"))
    return m.groupBy("source_id", "experiment_id").agg(*aggs)


def eligible_members(catalog: DataFrame,
                     sets: Sequence[Sequence[str]] = (TRANSPORT_SET, VELOCITY_SET)) -> DataFrame:
    """Members holding every variable of every set, ranked in member order."""
    m = member_variable_sets(catalog)
    cond = F.lit(True)
    for req in sets:
        cond = cond & has_all("variables", req)
    ok = m.where(cond).select("source_id", "experiment_id", "member_id")
    w = Window.partitionBy("source_id", "experiment_id").orderBy(member_order_key("member_id"))
    return ok.withColumn("rank", F.row_number().over(w).cast("int"))


def requirement_met(var: Column, names: Sequence[str], patterns: Sequence[str]) -> list[Column]:
    """One boolean per requirement: plain names match exactly, patterns as
    regular expressions found anywhere unless anchored."""
    return [var == F.lit(n) for n in names] + [var.rlike(p) for p in patterns]


def runs_with_all(raw: DataFrame, names: Sequence[str], patterns: Sequence[str] = (),
                  model_pattern: str | None = None) -> DataFrame:
    """Runs whose files together meet every requirement.

    Files are exploded to one row per variable, and each requirement becomes a
    bool_or aggregate per run, which combines partially before the shuffle.
    """
    rows = raw.distinct()
    if model_pattern:
        rows = rows.where(F.col("model").rlike(model_pattern))
    exploded = rows.select("name", "model", "path", F.explode_outer(variable_list()).alias("v"))
    met = requirement_met(F.col("v"), names, patterns)
    aggs = [F.bool_or(F.coalesce(c, F.lit(False))).alias(f"_r{n}") for n, c in enumerate(met)]
    # a run's files share its model, so the model is a grouping key, not a text aggregate
    per_run = exploded.groupBy("name", "model").agg(F.count_distinct("path").alias("n_files"), *aggs)
    cond = F.lit(True)
    for n in range(len(met)):
        cond = cond & F.col(f"_r{n}")
    return per_run.where(cond).select("name", "model", F.col("n_files").cast("bigint"))


def files_with_all(raw: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Files whose variable list holds every requested name."""
    rows = raw.distinct()
    need = F.array(*[F.lit(v) for v in variables]) if variables else F.array().cast("array<string>")
    return rows.where(F.size(F.array_except(need, variable_list())) == 0)


def files_with_any(raw: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Files holding any requested variable, with the names matched."""
    rows = raw.distinct()
    need = F.array(*[F.lit(v) for v in variables])
    return (rows.where(F.arrays_overlap(variable_list(), need))
            .withColumn("matched", F.array_join(F.array_sort(F.array_distinct(
                F.array_intersect(variable_list(), need))), ",")))
