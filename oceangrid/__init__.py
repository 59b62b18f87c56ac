"""oceangrid: Spark jobs that reduce gridded ocean-model output.

Fields are DataFrames with one row per cell and time step, file catalogs are
DataFrames with one row per file, and every job is a composition of built-in
Spark operations (joins, grouped aggregates, windows, array functions).
"""

from oceangrid.session import get_session, scratch_dir

__all__ = ["get_session", "scratch_dir"]
