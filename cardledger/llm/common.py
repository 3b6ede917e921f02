"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.joins import join_measured
from cardledger.session import new_work_dir
from cardledger.sinks.files import persist_table

# Largest side, in bytes, that these operators broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 * 1024 * 1024


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and continue from the copy."""
    return persist_table(df, new_work_dir(df.sparkSession, job))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, size: int, per: str | None = None) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key`` so that reruns agree.

    With ``per``, each value of that column gets an equal share of ``size``
    and a value with fewer rows keeps all of them.
    """
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    if per is None:
        return rows.filter(place < F.lit(size / max(1, rows.count())))
    counts = rows.groupBy(per).agg(F.count(F.lit(1)).alias("_rows"))
    share = size / max(1, counts.count())
    kept = counts.select(F.col(per), (F.lit(share) / F.col("_rows")).alias("_share"))
    chosen = join_measured(rows, stored(kept, "sample"), per, "inner", BROADCAST_BYTES)
    return chosen.filter(place < F.col("_share")).drop("_share")


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``dropped`` (a stored table); rows without a key stay."""
    return join_measured(rows, dropped.select(key), key, "left_anti", BROADCAST_BYTES)
