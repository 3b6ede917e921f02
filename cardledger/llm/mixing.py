"""Mixing sources to target weights without sorting.

Each document has a fixed place between 0 and 1, a hash of its id.  A source
that must give part of its words gives the documents below a threshold.  The
threshold comes from a histogram: words are summed by source and hash bucket,
the bucket where the budget runs out is found, and only that bucket is counted
again at a finer grain.  A smaller budget always takes a subset of a larger
one's documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.common import BROADCAST_BYTES, stored
from cardledger.operators.joins import join_measured

# Hash bits told apart at each grain, and the number of grains.
GRAIN_BITS, GRAINS = 12, 4


def place_of(doc_id: Column) -> Column:
    """The document's fixed place, from 0 up to 2**48."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - GRAIN_BITS * GRAINS)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to rows ``(source, source_size)``.

    Sources in code point order, null last, take ``weights`` in turn and share
    the sum of all sizes.  No target exceeds ``most`` times its source; what a
    capped source leaves is shared by the others.  One row per source.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    caps = sizes.withColumns({"weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1),
                              "cap": F.col("source_size") * F.lit(float(most))})
    # By rising cap per weight: a source is capped when an even share of what is left would exceed its cap.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = caps.withColumn("share", share).withColumn("capped", F.col("cap") <= F.col("share") * F.col("weight"))
    even = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "share"))).over(everything)["share"]
    return level.withColumn("even", even).select(
        "source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(F.least("cap", F.col("even") * F.col("weight"))).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``whole`` (full copies of the source) and ``below`` (the place up to which one more is taken)."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("whole", whole).withColumns(
        {"need": F.col("target") - F.col("whole") * F.col("source_size"), "bucket": F.lit(0).cast("long")})
    for grain in range(1, GRAINS + 1):
        shift = GRAIN_BITS * (GRAINS - grain)
        state = stored(state, "mixing")
        inside = join_measured(sized, state.select(F.col("source").alias("of"), "bucket"), F.col("source").eqNullSafe(F.col("of")) & (
            F.shiftright("place", shift + GRAIN_BITS) == F.col("bucket")), "inner", BROADCAST_BYTES)
        counts = inside.groupBy("of", F.shiftright("place", shift).alias("fine")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("fine"))
        counts = counts.withColumn("upto", running)
        reached = counts.join(F.broadcast(state.select(F.col("source").alias("s"), "need")), F.col("of").eqNullSafe(F.col("s"))).filter(
            F.col("upto") > F.col("need")).groupBy("of").agg(F.min(F.struct("fine", "upto", "words")).alias("at"))
        joined = state.join(F.broadcast(reached), F.col("source").eqNullSafe(F.col("of")), "left")
        left = F.col("need") - (F.col("at.upto") - F.col("at.words"))
        # At the last grain the bucket is one document: take it if that comes nearer to the budget.
        last = F.when((F.lit(grain == GRAINS)) & (F.col("at.words") < 2 * left), 1).otherwise(0)
        state = joined.select("source", "source_size", "target", "whole",
                              F.coalesce(left, F.lit(0.0)).alias("need"),
                              F.coalesce(F.col("at.fine") + last, F.shiftleft(F.col("bucket") + 1, GRAIN_BITS)).alias("bucket"))
    return stored(state.withColumnRenamed("bucket", "below"), "mixing")


def source_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """How much of each source the mix takes: one row per source of ``sized``.

    ``sized`` has ``doc_id``, ``source`` and ``size``.  A source below its
    target gives all its documents ``whole`` times, and those whose place is
    under ``below`` once more.  Sources without words have target 0; null is a
    source of its own and a null size counts as 0.
    """
    sized = stored(sized.select(F.col("source"), F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                                place_of(F.col("doc_id")).alias("place")), "mixing")
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing")
    return _thresholds(sized, source_targets(sources, weights, most))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` as struct ``doc`` with ``source_size``, ``target`` and ``copies``,
    the number of times the mix takes the document (0 to the cap).

    Repeated ids have the same place and are taken alike.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    joined = join_measured(own, plan.select(F.col("source").alias("of"), "source_size", "target", "whole", "below"),
                           F.col("doc.source").eqNullSafe(F.col("of")), "inner", BROADCAST_BYTES)
    extra = (place_of(F.col("doc.doc_id")) < F.col("below")).cast("int")
    return joined.select("doc", "source_size", "target", (F.col("whole") + extra).cast("int").alias("copies"))
