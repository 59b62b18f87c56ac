"""Clean field rows: the newest version of each run, NaN read as NULL, copies once.

The newest version is taken per run from a per-run aggregate (partial
aggregation, so a run holding a third of all rows costs one small group per
task) and applied with a semi join. That one-row-per-run table is measured
once materialised and broadcast only under a size bound; beyond it the join
is shuffled, with adaptive skew-join splitting.

Repeated rows are removed *inside* the reduction that follows: the rows are
hash-partitioned once on the cells being reduced, and both the de-duplication
and the per-cell aggregate run on that partitioning, so the field is shuffled
once instead of twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from oceangrid.functions.labels import with_nan_as_null
from oceangrid.operators.joins import broadcast_if_small
from oceangrid.sources.tables import FIELD_VARIABLES, RUN_KEYS, read_table


def facet_filter(filters: Mapping[str, object] | None) -> Column:
    """AND across facets, OR within a facet's list of values; exact matches."""
    cond = F.lit(True)
    for facet, wanted in (filters or {}).items():
        values = list(wanted) if isinstance(wanted, (list, tuple, set, frozenset)) else [wanted]
        cond = cond & F.col(facet).isin(values)
    return cond


def year_window(first_year: int | None, n_years: int | None, year_col: str = "year") -> Column:
    """Whole years first_year .. first_year + n_years - 1, both ends included."""
    if first_year is None:
        return F.lit(True)
    if n_years is None or n_years < 1:
        raise ValueError("a window needs at least one year")
    return F.col(year_col).between(first_year, first_year + n_years - 1)


def run_table(df: DataFrame) -> DataFrame:
    """A table keyed by run, member or product, broadcast if measured small.

    Such tables have as many rows as the catalog has runs (or products),
    never as many as the field has cells, so sending them to every task is
    cheap; joining them by a shuffle instead would move the whole field by
    run and put a run that holds a third of all rows into one task. The size
    is checked (see `oceangrid.operators.joins`), with a shuffled join beyond
    the bound.
    """
    return broadcast_if_small(df)


def latest_version_rows(rows: DataFrame, versions_of: DataFrame,
                        run_keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Keep the rows of `rows` whose version is the greatest (as text) version
    that `versions_of` holds for the same run.

    The distinct (run, version) pairs are found first with a hash aggregate
    that combines in every task; that small table (a few versions per run) is
    then ranked in a window. A maximum over text would instead need a sort-
    based aggregate over the whole scan.
    """
    return rows.join(run_table(newest_versions(versions_of, run_keys)), on=[*run_keys, "version"],
                     how="left_semi")


def newest_versions(versions_of: DataFrame, run_keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """One row per run with its greatest version (text order)."""
    pairs = versions_of.select(*run_keys, "version").distinct()
    rank = F.row_number().over(Window.partitionBy(*run_keys).orderBy(F.col("version").desc()))
    return pairs.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def field_rows(spark: SparkSession, tables_dir: str, *,
               filters: Mapping[str, object] | None = None,
               first_year: int | None = None, n_years: int | None = None,
               variables: Iterable[str] | None = None,
               latest_only: bool = True) -> DataFrame:
    """Field rows of the newest version per run, NaN as NULL, copies NOT yet removed.

    Facet filters and the year window are applied to the scan so they reach the
    Parquet reader; the newest version is decided over all of the run's rows.
    """
    raw = read_table(spark, tables_dir, "field_monthly")
    cond = facet_filter(filters)
    selected = raw.where(cond & year_window(first_year, n_years))
    values = list(variables) if variables is not None else list(FIELD_VARIABLES)
    keep = [*RUN_KEYS, "version", "year", "month", "k", "j", "i", "calendar", *values]
    selected = selected.select(*keep)
    if latest_only:
        selected = latest_version_rows(selected, raw.where(cond).select(*RUN_KEYS, "version"))
    return with_nan_as_null(selected, values)


def distinct_per_cell(rows: DataFrame, cell_keys: Sequence[str],
                      row_keys: Sequence[str]) -> DataFrame:
    """Drop repeated rows with one shuffle, leaving the rows partitioned on
    `cell_keys` so that a following aggregate grouped by them (or by more
    columns) needs no further shuffle.

    Rows equal in `row_keys` are exact copies. Each cell's distinct rows are
    gathered as a set: the set is built partially in every task before the
    shuffle, so copies collapse where they are read and even a group of copies
    holding a large share of all rows never reaches one task whole. A cell's
    set holds only its own time steps. `cell_keys` must be a subset of
    `row_keys`.
    """
    missing = set(cell_keys) - set(row_keys)
    if missing:
        raise ValueError(f"cell keys {sorted(missing)} are not part of the row keys")
    others = [c for c in rows.columns if c not in set(cell_keys)]
    packed = rows.groupBy(*cell_keys).agg(F.collect_set(F.struct(*others)).alias("_rows"))
    return (packed.select(*cell_keys, F.explode("_rows").alias("_row"))
            .select(*cell_keys, *[F.col("_row")[c].alias(c) for c in others]))


FIELD_ROW_KEYS = [*RUN_KEYS, "version", "year", "month", "k", "j", "i"]
FIELD_CELL_KEYS = [*RUN_KEYS, "k", "j", "i"]


def surface_rows(spark: SparkSession, tables_dir: str, *,
                 filters: Mapping[str, object] | None = None,
                 first_year: int | None = None, n_years: int | None = None) -> DataFrame:
    """Mixed-layer depth rows with NaN as NULL, copies not yet removed."""
    raw = read_table(spark, tables_dir, "surface_monthly")
    rows = raw.where(facet_filter(filters) & year_window(first_year, n_years))
    return with_nan_as_null(rows, ["mlotst"])


SURFACE_ROW_KEYS = [*RUN_KEYS, "year", "month", "j", "i"]
SURFACE_CELL_KEYS = [*RUN_KEYS, "j", "i"]
