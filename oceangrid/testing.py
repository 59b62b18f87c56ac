"""Compare a Spark result with a DuckDB statement over the same input tables.

Used by the test-suite: the input tables are registered in DuckDB as views
under their names, the statement runs there, and both results are compared
as multisets of rows with a relative tolerance on floating-point values.
"""

from __future__ import annotations

import math
import os

import pandas as pd

INPUT_TABLES = ["field_monthly", "surface_monthly", "grid_cells", "file_catalog",
                "cmip5_catalog", "raw_files", "density_transport", "eddy_yearly",
                "file_inventory", "wind_3h", "age_ensemble", "array_blocks"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    import duckdb
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float) and math.isnan(v):
            return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=_sort_key)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """True when the Spark result equals the DuckDB result as a multiset."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, tables_dir)
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: spark {cols} vs sql {list(want.columns)}"
    if len(got) != len(want):
        return False, f"row counts differ: spark {len(got)} vs sql {len(want)}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: spark {ra} vs sql {rb}"
    return True, f"{len(a)} rows equal"
