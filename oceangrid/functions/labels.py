"""Column expressions for missing values, member labels and sorted lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_nan_as_null(df, columns):
    """Replace NaN by NULL in the given columns, keeping names and types."""
    return df.withColumns({c: F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))
                           .cast(df.schema[c].dataType) for c in columns})


def member_order_key(member) -> Column:
    """Sort key for member labels: the runs of digits as integers, left to right,
    then the label text, so r2i1p1f1 precedes r10i1p1f1."""
    m = _col(member)
    numbers = F.transform(F.regexp_extract_all(m, F.lit(r"[0-9]+"), 0),
                          lambda x: x.cast("decimal(38,0)"))
    return F.struct(numbers.alias("numbers"), m.alias("label"))


def join_in_member_order(members_set: Column, sep: str = ",") -> Column:
    """Join an array of member labels in numeric member order."""
    keyed = F.transform(members_set, lambda m: member_order_key(m))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["label"]), sep)


def collect_members_in_order(member, sep: str = ",") -> Column:
    """Aggregate: distinct members of a group joined in numeric member order."""
    return join_in_member_order(F.collect_set(_col(member)), sep)


def label_from_member(experiment, member_number) -> Column:
    """Archive label of a member: HI-nn for historical, SSP-370-nn otherwise,
    nn = member number + 4 in at least two digits."""
    prefix = F.when(_col(experiment) == "historical", F.lit("HI-")).otherwise(F.lit("SSP-370-"))
    return F.concat(prefix, F.format_string("%02d", _col(member_number) + F.lit(4)))


def member_number_from_label(label) -> Column:
    """Member number of an archive label (its number minus 4); NULL below 1."""
    n = F.regexp_extract(_col(label), r"([0-9]+)$", 1)
    m = F.when(n != "", n.cast("int") - F.lit(4))
    return F.when(m >= 1, m).cast("int")


def member_id_from_label(label) -> Column:
    m = member_number_from_label(label)
    return F.when(m.isNotNull(), F.format_string("r%di1p1f1", m))


def member_number_from_id(member_id) -> Column:
    """m of a run member id r<m>i1p1f1."""
    n = F.regexp_extract(_col(member_id), r"^r([0-9]+)i", 1)
    return F.when(n != "", n.cast("int"))
