"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text becomes null."""
    c = as_col(c)
    return F.when(c != "", c)


def null_string() -> Column:
    return F.lit(None).cast("string")
