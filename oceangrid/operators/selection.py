"""Keeping, dropping and renaming variables of a field.

Dimension columns always stay: a variable selection never changes which
cells a field describes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("source_id", "experiment_id", "member_id", "member", "version", "run_name",
              "year", "month", "t_idx", "ti", "ts", "k", "j", "i", "calendar")


def select_variables(field: DataFrame, keep: Sequence[str] | None = None,
                     drop: Sequence[str] | None = None,
                     dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Keep the listed variables, or all but the dropped ones, plus every
    dimension column present. Keeping an absent variable is an error; dropping
    one changes nothing."""
    if (keep is None) == (drop is None):
        raise ValueError("name either the variables to keep or those to drop")
    variables = [c for c in field.columns if c not in set(dimensions)]
    missing = sorted(set(keep or []) - set(variables))
    if missing:
        raise ValueError(f"variables not in the field: {missing}")
    gone = set(drop) if keep is None else set(variables) - set(keep)
    return field.select(*[c for c in field.columns if c in set(dimensions) or c not in gone])


def rename_variables(field: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Give columns new names, all at once, so that two can swap theirs.
    An absent old name is an error, and so is a result with one name twice."""
    bad = sorted(set(names) - set(field.columns))
    if bad:
        raise ValueError(f"variables not in the field: {bad}")
    renamed = [names.get(c, c) for c in field.columns]
    if len(set(renamed)) < len(renamed):
        raise ValueError(f"two columns would share a name: {sorted(renamed)}")
    return field.select(*[F.col(old).alias(new) for old, new in zip(field.columns, renamed)])
