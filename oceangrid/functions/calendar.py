"""Column expressions for model calendars and time labels.

Model years can be in the hundreds and a 365-day calendar has no leap days,
so dates are never built from (year, month): month length comes from integer
arithmetic on the calendar name instead of Spark's proleptic Gregorian dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days in January .. December of a non-leap year.
MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

# Meteorological seasons in calendar order; December stays in its own year.
SEASONS = ["DJF", "MAM", "JJA", "SON"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_gregorian_leap(year) -> Column:
    y = _col(year)
    return ((F.pmod(y, 4) == 0) & (F.pmod(y, 100) != 0)) | (F.pmod(y, 400) == 0)


def days_in_month(year="year", month="month", calendar="calendar") -> Column:
    """Month length on the row's calendar; an unknown calendar raises an error."""
    y, m, cal = _col(year), _col(month), _col(calendar)
    base = F.element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]), m)
    leap_feb = (m == 2) & is_gregorian_leap(y)
    return (F.when(cal == "noleap", base)
            .when(cal == "proleptic_gregorian", F.when(leap_feb, F.lit(29)).otherwise(base))
            .otherwise(F.raise_error(F.concat(F.lit("unsupported calendar: "),
                                              F.coalesce(cal.cast("string"), F.lit("NULL")))))
            .cast("int"))


def gregorian_days_in_month(year="year", month="month") -> Column:
    return days_in_month(year, month, F.lit("proleptic_gregorian"))


def season(month="month") -> Column:
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), "DJF").when(m.isin(3, 4, 5), "MAM")
            .when(m.isin(6, 7, 8), "JJA").when(m.isin(9, 10, 11), "SON"))


def t_idx(year="year", month="month") -> Column:
    """Months since year 0: 12 * year + month - 1."""
    return (F.lit(12) * _col(year) + _col(month) - F.lit(1)).cast("int")


def window_label(first_year: int, n_years: int) -> str:
    """Label of a window of whole years, years always written with four digits."""
    return f"{first_year:04d}-{first_year + n_years - 1:04d}"


def month_span_label_col(first_year) -> Column:
    """Product-tree folder label of a ten-year window, such as Jan1990-Dec1999."""
    y = _col(first_year)
    return F.format_string("Jan%04d-Dec%04d", y, y + F.lit(9))
