"""Row filters and column shaping used across the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPROVED = "Aprovada"


def approved_only(df: DataFrame, status: str = "status") -> DataFrame:
    """Keep status exactly ``Aprovada``."""
    return df.filter(F.col(status) == APPROVED)


def positive_through(df: DataFrame, amount: str | None = "amount", date: str | None = None,
                     cutoff: str | None = None) -> DataFrame:
    """Keep amounts above zero, dates up to an inclusive cutoff, or both."""
    if amount:
        df = df.filter(F.col(amount) > 0)
    if date and cutoff:
        df = df.filter(F.col(date) <= F.lit(cutoff).cast("date"))
    return df


def exclude_matching(df: DataFrame, col: str, text: str) -> DataFrame:
    """Drop rows whose text contains ``text`` (case-sensitive); nulls stay."""
    return df.filter(~F.coalesce(F.col(col).contains(text), F.lit(False)))


def drop_incomplete(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with any null, with only nulls, or with a null in ``subset``."""
    return df.dropna(how=how, subset=list(subset) if subset else None)


def conform(df: DataFrame, mapping: Mapping[str, str | int | None], types: Mapping[str, str] | None = None) -> DataFrame:
    """Select, rename and order columns: each output name takes a source
    column by name or 0-based position; absent sources become null."""
    types = types or {}
    cols: list[Column] = []
    for out, src in mapping.items():
        if isinstance(src, int):
            src = df.columns[src] if src < len(df.columns) else None
        if src is None or src not in df.columns:
            cols.append(F.lit(None).cast(types.get(out, "string")).alias(out))
        else:
            cols.append(F.col(f"`{src}`").alias(out))
    return df.select(*cols)


def coerce_types(df: DataFrame, schema: Mapping[str, str], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Cast leniently (bad values become null), then fill defaults.

    Text like ``2.0`` is a whole number too.
    """
    def typed(c: str):
        whole = schema[c] in ("int", "integer", "bigint", "long") and dict(df.dtypes)[c] == "string"
        return (F.col(c).try_cast("decimal(38,6)") if whole else F.col(c)).try_cast(schema[c]).alias(c)

    out = df.select(*[typed(c) if c in schema else F.col(c) for c in df.columns])
    defaults = defaults or {}
    return out.select(*[F.coalesce(F.col(c), F.lit(defaults[c]).cast(schema.get(c, "string"))).alias(c)
                        if c in defaults else F.col(c) for c in out.columns])


def sort_report(df: DataFrame, keys: Sequence[str], limit: int | None = None) -> DataFrame:
    """Ascending by the keys with nulls last; optionally the first n rows
    (planned as a top-k, so only n rows per task are shuffled)."""
    out = df.orderBy(*[F.asc_nulls_last(k) for k in keys])
    return out.limit(limit) if limit else out


def top_values(df: DataFrame, col: str, k: int = 10, where: Column | None = None) -> DataFrame:
    """The k most frequent values of ``col`` (ties by value), optionally
    among the rows matching ``where``."""
    rows = df.filter(where) if where is not None else df
    counts = rows.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("value")).limit(k)
