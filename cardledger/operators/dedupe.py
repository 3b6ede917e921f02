"""Keeping one row per key.

Which duplicate survives is always decided by an explicit order, never by
``dropDuplicates``.  The survivor is found with one aggregate over a struct
whose leading fields are the order: ``min`` keeps the first row, ``max`` the
last.  The struct holds text, so Spark plans a sort-based aggregate, which
spills instead of failing when a task's rows exceed memory.  Partial
aggregation runs before the shuffle, so a key that holds a large share of
the rows is reduced map-side instead of landing whole in one task.  Null
keys form one group, as in dataframe libraries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool,
          keep_order: bool) -> DataFrame:
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    chosen = (F.max if last else F.min)(packed).alias("_kept")
    out = df.groupBy(*keys).agg(chosen)
    cols = [c for c in df.columns if keep_order or c not in order]
    return out.select(*[F.col(c) if c in keys else F.col(f"_kept.{c}").alias(c) for c in cols])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  keep_order: bool = False) -> DataFrame:
    """The first whole row per key, by ascending ``order`` (nulls first)."""
    return _pick(df, keys, order, last=False, keep_order=keep_order)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 keep_order: bool = False) -> DataFrame:
    """The last whole row per key, by ascending ``order`` (nulls first)."""
    return _pick(df, keys, order, last=True, keep_order=keep_order)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of every column; nulls equal nulls.

    Planned as a hash aggregate on all columns with a map-side partial step,
    so repeated rows are dropped before the shuffle.
    """
    return df.distinct()
