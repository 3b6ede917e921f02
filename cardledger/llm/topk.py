"""Exact top-k search by inner product, pruned by vector length.

Vectors and queries are dealt out in blocks, and each task searches one block
of vectors for one block of queries.  Inside a task the vectors are grouped by
length, longest first.  A query's k-th best score so far, divided by its own
length and a group's greatest length, is the cosine that a vector of the group
must reach: above 1 the group and all later ones are skipped; close to 1 the
query's strongest coordinate rules out most vectors; otherwise the vectors too
short for the score are left out.  What remains is multiplied out exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one task at most.
BLOCK_VECTORS, BLOCK_QUERIES = 32_768, 4_096
# Vectors of similar length that share a pruning decision.
GROUP = 2_048
# Local cosine from which one coordinate prunes better than length does.
COORDINATE_COSINE = 0.8
ROUNDING = 1e-9


def quantized(vector: Column, scale: int) -> Column:
    """Each component as the whole number at or under ``scale`` times it."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """False for null vectors and those with a null, infinite or NaN component."""
    return vector.isNotNull() & F.coalesce(F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _by_coordinate(query: np.ndarray, length: float, vectors: np.ndarray, lengths: np.ndarray, cosine: float) -> np.ndarray:
    """Vectors whose value at the query's strongest coordinate allows ``cosine``."""
    at = int(np.argmax(np.abs(query)))
    own, turn = np.arccos(np.clip(query[at] / length, -1, 1)), np.arccos(min(1.0, cosine))
    value = vectors[:, at] / np.maximum(lengths, ROUNDING)
    return np.flatnonzero((value >= np.cos(min(np.pi, own + turn)) - ROUNDING) & (value <= np.cos(max(0.0, own - turn)) + ROUNDING))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores and ids of each query, greatest first and ties by id; missing places have score -inf."""
    lengths, own = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    scores, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), dtype=np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(vectors), GROUP):
        group = longest_first[start:start + GROUP]
        greatest = lengths[group[0]]
        group = group[np.argsort(ids[group], kind="stable")]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(scores[:, -1] > 0, scores[:, -1] / (own * greatest), -1.0)
        alive = np.flatnonzero(cosine <= 1 + ROUNDING)
        if not len(alive):
            break
        narrow = cosine[alive] >= COORDINATE_COSINE
        for q in alive[narrow]:
            near = group[_by_coordinate(queries[q], own[q], vectors[group], lengths[group], cosine[q] - ROUNDING)]
            _merge(scores, found, np.array([q]), ids[near], queries[q:q + 1] @ vectors[near].T, query_ids)
        wide = alive[~narrow]
        for at in range(0, len(wide), 512):
            some = wide[at:at + 512]
            with np.errstate(divide="ignore", invalid="ignore"):
                shortest = np.where(scores[some, -1] > 0, scores[some, -1] / own[some], 0.0).min()
            long = group[lengths[group] >= shortest * (1 - ROUNDING)]
            _merge(scores, found, some, ids[long], queries[some] @ vectors[long].T, query_ids)
    return scores, found


def _merge(scores: np.ndarray, found: np.ndarray, rows: np.ndarray, ids: np.ndarray, products: np.ndarray, query_ids: np.ndarray) -> None:
    """Put the products of ``rows`` with vectors in id order into the best lists."""
    if not products.size:
        return
    products = np.where(ids[None, :] == query_ids[rows][:, None], -np.inf, products)
    better = products.max(1) >= scores[rows, -1]
    rows, products = rows[better], products[better]
    top = np.argsort(-products, axis=1, kind="stable")[:, :scores.shape[1]]
    both = np.concatenate([scores[rows], np.take_along_axis(products, top, 1)], axis=1)
    names = np.concatenate([found[rows], ids[top]], axis=1)
    order = np.argsort(names, axis=1, kind="stable")
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(both, order, 1), axis=1, kind="stable"), 1)[:, :scores.shape[1]]
    scores[rows], found[rows] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)


def top_products(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that ``is_query`` picks,
    the ``k`` other rows with the greatest inner product, ties to the lesser id.

    Vectors that are null or hold a null, infinite or NaN component take no
    part, nor do rows without an id.  A vector meets only vectors of its own
    length in components.  Whole-number vectors give exact scores as long as
    the product of two vector lengths stays below 2**53.
    """
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("asks")).filter(
        F.col("id").isNotNull() & usable(F.col("v")))
    rows, asking = own.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    across = max(-(-rows // BLOCK_VECTORS), min(cores, -(-rows // GROUP)), 1)
    down = max(-(-asking // BLOCK_QUERIES), 1)

    def cells(n: int, at: Column, asks: bool) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(
            (i if asks else at).cast("int").alias("across"), (at if asks else i).cast("int").alias("down"), F.lit(asks).alias("query")))

    def place(n: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n))

    asked = F.when(F.col("asks"), cells(across, place(down), True)).otherwise(F.array().cast("array<struct<across:int,down:int,query:boolean>>"))
    dealt = own.select("id", "v", F.size("v").alias("dims"), F.explode(F.concat(cells(down, place(across), False), asked)).alias("cell"))

    def search(table: pa.Table) -> pa.Table:
        is_q = table["query"].to_numpy()
        ids = table["id"].to_numpy()
        values = table["v"].combine_chunks()
        flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        scores, found = search_block(ids[~is_q], flat[~is_q], ids[is_q], flat[is_q], k)
        kept = scores > -np.inf
        return pa.table({"query_id": np.repeat(ids[is_q], kept.sum(1)), "vec_id": found[kept], "score": scores[kept].astype(np.float64)})

    best = dealt.select("cell.*", "dims", "id", "v").groupBy("across", "down", "dims").applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
