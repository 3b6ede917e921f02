"""Joins against a side whose size is measured before it is broadcast.

A side that is small relative to the data but still grows with it (one row
per input split, say) can exceed the planner's broadcast threshold on a large
input, and the join then shuffles the large side too.  Here the small side is
materialised first, its size is measured exactly, and it is broadcast only
under a fixed limit; above the limit the join is left to the planner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Largest side, in bytes of its row contents, that is broadcast to every task.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
# Bytes counted per row on top of its values (row header and offsets).
ROW_OVERHEAD_BYTES = 16
FIXED_FIELD_BYTES = 8


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and continue
    from that copy (its lineage is cut there)."""
    from cardledger.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def measured_bytes(df: DataFrame) -> int:
    """The size of ``df``'s rows: text and binary by their byte length, other
    fields at a fixed width, plus a per-row overhead.  One aggregate job."""
    widths = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) if isinstance(f.dataType, (StringType, BinaryType))
        else F.lit(FIXED_FIELD_BYTES)
        for f in df.schema.fields
    ]
    row = F.lit(ROW_OVERHEAD_BYTES)
    for w in widths:
        row = row + w
    total = df.agg(F.sum(row.cast("bigint")).alias("b")).first()["b"]
    return int(total or 0)


def join_measured(big: DataFrame, small: DataFrame, on: Sequence[str] | str | Column, how: str = "inner",
                  limit: int | None = None) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting ``small`` when its measured
    size is at most ``limit`` bytes (:data:`BROADCAST_LIMIT_BYTES` unless
    given).

    ``on`` is column names or a condition over both sides.  ``small`` should
    already be materialised (see :func:`materialize`) so the measuring job
    and the join read the same rows.
    """
    bound = BROADCAST_LIMIT_BYTES if limit is None else limit
    side = F.broadcast(small) if measured_bytes(small) <= bound else small
    return big.join(side, on, how)
