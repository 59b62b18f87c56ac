"""Plan checks: predicates reach the Parquet scan, only needed columns are
read, no Python function runs per row, and reductions shuffle once."""

from oceangrid.plans import pipelines, spatial_jobs, temporal_jobs
from oceangrid.plans.io_jobs import scan_latest


def plan_of(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_window_and_facets_reach_the_scan(spark, mid_dir):
    df = scan_latest(spark, mid_dir, {"source_id": "KELP-ESM1-0", "experiment_id": "historical"})
    text = plan_of(df)
    assert "PushedFilters" in text and "EqualTo(experiment_id,historical)" in text
    assert "SortAggregate" not in text


def test_weighted_mean_reads_only_needed_columns(spark, mid_dir):
    text = plan_of(temporal_jobs.time_mean_weighted_job(spark, mid_dir, first_year=2013, n_years=1))
    assert "GreaterThanOrEqual(year,2013)" in text
    scan_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan_schemas and all("thetao" not in s and "agessc" not in s for s in scan_schemas)


def test_no_python_functions_in_any_plan(spark, mid_dir):
    for df in [temporal_jobs.month_climatology_job(spark, mid_dir),
               spatial_jobs.overturning(spatial_jobs.transport_rows(spark, mid_dir)),
               pipelines.eddy_mean_state_job(spark, mid_dir)]:
        text = plan_of(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEvalPython" not in text


def test_cell_reduction_shuffles_the_field_once(spark, mid_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = temporal_jobs.time_mean_weighted_job(spark, mid_dir)
        text = plan_of(df)
        # one exchange for the cells, one for the small per-run newest-version table
        assert text.count("Exchange hashpartitioning") <= 2
        assert "SortAggregate" not in text
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_shuffle_count_follows_input_size(spark, mid_dir):
    from oceangrid.session import input_bytes, size_shuffles
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        n = size_shuffles(spark, mid_dir, target_bytes=1 << 20)
        assert n == max(8, -(-input_bytes(spark, mid_dir) // (1 << 20)))
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_run_keyed_tables_are_broadcast_whatever_their_estimate(spark, mid_dir):
    # with automatic broadcasts off, as when a huge input inflates the size
    # estimates, the newest-version table must still be broadcast rather than
    # shuffling the field by run
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_of(temporal_jobs.time_mean_weighted_job(spark, mid_dir))
        assert "BroadcastHashJoin LeftSemi" in text
        assert "SortMergeJoin" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_small_tables_are_broadcast_only_under_their_size_bound(spark, mid_dir):
    from oceangrid.operators.joins import broadcast_if_small
    from oceangrid.sources.fields import newest_versions
    from oceangrid.sources.tables import RUN_KEYS, read_table
    rows = read_table(spark, mid_dir, "field_monthly").select(*RUN_KEYS, "version", "k")
    newest = newest_versions(rows)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = rows.join(broadcast_if_small(newest), [*RUN_KEYS, "version"], "left_semi")
        # a bound of one byte admits no row, so the join must be shuffled
        large = rows.join(broadcast_if_small(newest, max_bytes=1), [*RUN_KEYS, "version"], "left_semi")
        assert "BroadcastHashJoin LeftSemi" in plan_of(small)
        assert "BroadcastHashJoin" not in plan_of(large) and "SortMergeJoin" in plan_of(large)
        assert sorted(small.collect()) == sorted(large.collect())
        assert small.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_period_totals_are_broadcast_whatever_their_estimate(spark, mid_dir):
    # the per-run month totals must reach the per-cell sums by broadcast, not by
    # shuffling the cell sums again by run
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_of(temporal_jobs.month_climatology_job(spark, mid_dir))
        assert "BroadcastHashJoin Inner" in text
        assert "SortMergeJoin" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
