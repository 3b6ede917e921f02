"""Contiguous shards of near-equal size.

Rows are put in key order without one global sort: ranges of the key are
totalled, the totals are summed up range by range, and each row's place in the
whole is its range's start plus the running size inside the range.  Cutting
that line at equal distances gives the shards.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMS = ("bytes", "rows")


def _ranged(rows: DataFrame, ranges: int) -> DataFrame:
    """Add ``range``: the part of the key's order that a row lies in; null keys come last."""
    value = F.coalesce(F.col("key").cast("double"), F.lit(float("inf")))
    cuts = rows.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] or []
    splits = [-float("inf"), *sorted({float(c) for c in cuts}), float("inf")]
    if len(splits) < 3:
        return rows.withColumn("range", F.lit(0.0))
    return Bucketizer(splits=splits, inputCol="value", outputCol="range").transform(rows.withColumn("value", value)).drop("value")


def balanced_shards(rows: DataFrame, shards: int, size: str, order: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards follow the order of the numeric column ``order`` and differ in the
    sum of ``size`` by no more than one row at each cut.  Rows with equal keys
    are ordered by size; null keys come last.  A null size counts as 0.  Columns
    already named ``shard`` or ``slot`` are replaced.  An empty table stays
    empty; with fewer rows than shards, some shards stay empty.

    Only one total per range (the shuffle width, unless ``ranges`` is given)
    and one start per shard are shared with all tasks.
    """
    ranges = ranges or max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = _ranged(rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(order).alias("key"),
                                 F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("bytes")), ranges)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("range").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    whole = totals.agg(F.sum("bytes")).first()[0] or 0
    starts = totals.select("range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in SUMS])

    inside = Window.partitionBy("range").orderBy(F.col("key").asc_nulls_last(), "bytes")
    middle = F.col("bytes_before") + F.sum("bytes").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("bytes") / 2
    cut = F.least(F.floor(middle * shards / F.lit(max(whole, 1))), F.lit(shards - 1)).cast("int")

    def numbered(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(starts), "range").withColumns(
            {"shard": cut, "place": F.col("rows_before") + F.row_number().over(inside) - 1})

    firsts = numbered(placed.drop("row")).groupBy("shard").agg(F.min("place").alias("first"))
    return numbered(placed).join(F.broadcast(firsts), "shard").select(
        "row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))
