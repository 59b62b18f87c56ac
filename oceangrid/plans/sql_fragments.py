"""Shared pieces of the DuckDB statements that state what each job returns.

The statements run over the input tables registered as views under their
names. They are written independently of the Spark code and are used by the
tests as a second, plain-SQL statement of each result.
"""

# Month length on the row's calendar (noleap: February always 28).
DAYS_IN_MONTH_SQL = (
    "CASE WHEN {cal} = 'noleap' "
    "THEN [31,28,31,30,31,30,31,31,30,31,30,31][{m}] "
    "ELSE day(last_day(make_date({y}, {m}, 1))) END"
)


def nan_null(c: str) -> str:
    """NaN as NULL. Written as 'neither finite nor infinite' so that every NaN
    bit pattern is caught, not only the canonical one."""
    return f"CASE WHEN NOT isfinite({c}) AND NOT isinf({c}) THEN NULL ELSE {c} END"


FIELD_VALUES = ["umo", "vmo", "uo", "vo", "thetao", "so", "agessc"]

# Field rows: newest version per run, NaN as NULL, exact repeats once.
CLEAN_FIELD_CTE = (
    "latest AS (SELECT source_id, experiment_id, member_id, max(version) AS version "
    "FROM field_monthly GROUP BY source_id, experiment_id, member_id), "
    "fr AS (SELECT DISTINCT f.source_id, f.experiment_id, f.member_id, f.version, "
    "f.year, f.month, f.k, f.j, f.i, f.calendar, "
    + ", ".join(f"{nan_null('f.' + v)} AS {v}" for v in FIELD_VALUES)
    + " FROM field_monthly f JOIN latest l ON f.source_id = l.source_id "
    "AND f.experiment_id = l.experiment_id AND f.member_id = l.member_id "
    "AND f.version = l.version), "
    "frw AS (SELECT *, " + DAYS_IN_MONTH_SQL.format(y="year", m="month", cal="calendar")
    + " AS w FROM fr)"
)

# Mixed-layer rows: NaN as NULL, exact repeats once.
CLEAN_SURFACE_CTE = (
    "sr AS (SELECT DISTINCT source_id, experiment_id, member_id, year, month, j, i, "
    f"{nan_null('mlotst')} AS mlotst FROM surface_monthly)"
)

SEASON_SQL = ("CASE WHEN {m} IN (12, 1, 2) THEN 'DJF' WHEN {m} IN (3, 4, 5) THEN 'MAM' "
              "WHEN {m} IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END")


def season_sql(m: str = "month") -> str:
    return SEASON_SQL.format(m=m)


# Numeric member order: runs of digits as integers, then the label text.
def member_key_sql(m: str) -> str:
    return (f"list_transform(regexp_extract_all({m}, '[0-9]+'), "
            f"lambda x: CAST(x AS DECIMAL(38,0)))")


def members_joined_sql(m: str) -> str:
    """Aggregate: distinct members joined by commas in numeric member order."""
    return (f"array_to_string(list_transform(list_sort(list_distinct(list("
            f"CASE WHEN ({m}) IS NOT NULL THEN {{'n': {member_key_sql(m)}, 'm': {m}}} END"
            f"))), lambda x: x.m), ',')")
