"""Connected components of a link table, kept as Spark tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import stored


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the least node it touches."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("m")).select(
        F.col("node").alias("root"), F.least("node", "m").alias("least"))
    return links.join(least, "root").select("node", F.col("least").alias("root"))


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the least of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").filter("root != least").select(
        F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node, ``root`` being the least node
    reachable; roots themselves have no row.

    ``links`` has two long columns, in any order and with repeats.  Two
    alternating steps pull neighbours towards the least node until nothing
    changes; each step is a grouped minimum and a join, and its result is
    written to the shared folder, so neither the driver nor one task ever
    holds a component and a lost executor costs one step at most.
    """
    a, b = links.columns
    links = stored(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "components")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        links = stored(_smaller_to_least(_larger_to_least(links)), "components")
