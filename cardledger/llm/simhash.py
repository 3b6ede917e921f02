"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each bit is the majority vote of the document's
word shingles.  Two texts are linked when their fingerprints differ in at most
``distance`` bits.  Pairs are found by the general pigeonhole principle: the
bits are cut into parts, part *i* gets a threshold ``t_i`` and the thresholds
sum to ``distance - parts + 1``.  Any linked pair then differs by at most
``t_i`` bits in some part *i*, so it meets when one side is filed under its own
value of that part and the other under every value within ``t_i`` bits.

Bits that tend to agree together share a part, and the thresholds come from a
dynamic program over the keys they create and the candidates they let through,
both estimated from bit counts over all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import BROADCAST_BYTES, stored
from cardledger.llm.components import connected_components
from cardledger.operators.joins import join_measured

BITS = 64
SEED = 42
# Shingles voted on at a time, so that a very long text needs little memory.
VOTES_AT_ONCE = 1 << 16
# Fingerprints compared within one task; larger buckets are split in blocks.
BLOCK_ROWS = 20_000
# Buckets up to this size are compared together, larger ones one by one.
SMALL_BUCKET = 48
# Cost of writing and shuffling a key, in comparisons of two fingerprints.
KEY_COST = 100


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The fingerprint of one text as an unsigned number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    digest, total = xxhash.xxh64_intdigest, len(words) - width + 1
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, VOTES_AT_ONCE):
        stop = min(total, start + VOTES_AT_ONCE)
        grams = zip(*(words[start + i:stop + i] for i in range(width)), strict=True)
        hashes = np.array([digest(g, SEED) for g in map(b" ".join, grams)], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(doc_id, fp)`` for every row, ``fp`` being the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fp"))


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_counts(fps: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many set both."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            b = _bits(batch.column(0).to_numpy(zero_copy_only=False)).astype(np.float32)
            n, both = n + len(b), both + b.T @ b
        if n:
            yield pa.RecordBatch.from_pydict({"bit": list(range(BITS)), "n": [n] * BITS} | {
                f"b{j}": both[:, j].astype(np.int64) for j in range(BITS)})

    cols = [f"b{j}" for j in range(BITS)]
    sums = fps.select("fp").mapInArrow(partial, "bit long, n long, " + ", ".join(f"{c} long" for c in cols)).groupBy(
        "bit").agg(*[F.sum(c).alias(c) for c in ("n", *cols)]).orderBy("bit").collect()
    return (sums[0]["n"], np.array([[r[c] for c in cols] for r in sums], dtype=float)) if sums else (0, np.zeros((BITS, BITS)))


def _pair_odds(n: int, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For two random fingerprints: the chance that bit j differs, and that bits j and k both do."""
    p11 = both / n
    p = np.diag(p11)
    p10 = p[:, None] - p11
    p01 = p[None, :] - p11
    p00 = 1 - p11 - p10 - p01
    return 2 * p * (1 - p), 2 * (p11 * p00 + p10 * p01)


def _at_most(part: list[int], differs: np.ndarray, both_differ: np.ndarray, most: int) -> list[float]:
    """Chance that two random fingerprints differ in at most 0, 1, ... ``most``
    bits of ``part``, each bit depending on the one before it."""
    state = np.zeros((most + 2, 2))
    state[0, 0], state[1, 1] = 1 - differs[part[0]], differs[part[0]]
    for before, bit in zip(part, part[1:], strict=False):
        d, e, de = differs[before], differs[bit], both_differ[before, bit]
        after_same = (e - de) / (1 - d) if d < 1 else 0.0
        after_diff = de / d if d > 0 else 0.0
        new = np.zeros_like(state)
        new[:, 0] = state[:, 0] * (1 - after_same) + state[:, 1] * (1 - after_diff)
        new[1:, 1] = state[:-1, 0] * after_same + state[:-1, 1] * after_diff
        state = new
    return list(np.clip(np.cumsum(state.sum(1)), 0, 1)[:most + 1])


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The parts (bits and threshold) that find all pairs within ``distance`` at the least estimated cost."""
    if not n:
        return []
    differs, both_differ = _pair_odds(n, both)
    tied = np.abs(both_differ - differs[:, None] * differs[None, :])
    order, left = [0], set(range(1, BITS))
    while left:
        order.append(max(left, key=lambda j: (tied[order[-1], j], -j)))
        left.remove(order[-1])
    best: tuple[float, list] = (float("inf"), [])
    for m in range(1, distance + 2):
        parts = [[int(b) for b in p] for p in np.array_split(order, m)]
        plans = {0: (0.0, [])}  # by the sum of threshold + 1 so far
        for part in parts:
            odds = _at_most(part, differs, both_differ, distance)
            grown: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, distance - used + 1):
                    keys = sum(comb(len(part), i) for i in range(t + 1))
                    now = cost + (KEY_COST * keys + n * odds[t] if t >= 0 else 0)
                    if now < grown.get(used + t + 1, (float("inf"),))[0]:
                        grown[used + t + 1] = (now, [*chosen, (part, t)])
            plans = grown
        best = min(best, plans.get(distance + 1, best), key=lambda x: x[0])
    return [(part, t) for part, t in best[1] if t >= 0]


def _keyed(fps: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint under every part value within the part's threshold."""
    masks = [(sum(1 << b for b in bits), [sum(1 << b for b in flip) for k in range(t + 1) for flip in combinations(bits, k)])
             for bits, t in parts]

    def signed(x: int) -> int:
        return x - (1 << BITS) if x >> (BITS - 1) else x

    keys = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(signed(flip))).alias("value"))
            for i, (mask, flips) in enumerate(masks) for flip in flips]
    return fps.select("fp", "rep", F.explode(F.array(*keys)).alias("key")).select("key.part", "key.value", "fp", "rep")


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first row it is connected to by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _bucket_links(bucket: np.ndarray, fp: np.ndarray, distance: int) -> np.ndarray:
    """Rows sorted by ``bucket``: for each row the first row of its bucket reachable by links."""
    fp, n = fp.astype(np.int64).view(np.uint64), len(fp)  # the bit count of a signed number is that of its magnitude
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, n])
    size_of = np.repeat(sizes, sizes)
    small = np.where(size_of <= SMALL_BUCKET, bucket, -1 - np.arange(n))
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for gap in range(1, int(min(SMALL_BUCKET, sizes.max()))):
        at = np.flatnonzero(small[gap:] == small[:-gap])
        at = at[np.bitwise_count(fp[at] ^ fp[at + gap]) <= distance]
        pairs.append((at, at + gap))
    root = _spanning(*(np.concatenate(x) for x in zip(*pairs, strict=True)), n)
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
        rest = np.arange(start, start + size)
        while len(rest):
            first, rest, reached = rest[0], rest[1:], [rest[0]]
            while reached and len(rest):
                near = np.bitwise_count(fp[rest] ^ fp[reached.pop()]) <= distance
                root[rest[near]] = first
                reached.extend(rest[near])
                rest = rest[~near]
    return root


def _links(distance: int):
    """Streams rows sorted by bucket and yields one link per row to the first row it is connected to there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            held = now if held is None else np.concatenate([held, now], axis=1)
            if not held.shape[1]:
                continue
            last = int(np.argmax((held[:-2] == held[:-2, -1:]).all(0)))
            if last:
                yield from linked(held[:, :last])
                held = held[:, last:]
        if held is not None and held.shape[1]:
            yield from linked(held)

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, fp, rep = rows[:-2], rows[-2], rows[-1]
        bucket = np.cumsum(np.r_[False, (keys[:, 1:] != keys[:, :-1]).any(0)])
        root = _bucket_links(bucket, fp, distance)
        own = np.flatnonzero(root != np.arange(len(root)))
        if len(own):
            yield pa.RecordBatch.from_pydict({"a": rep[own], "b": rep[root[own]]})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the least id
    reachable over links, the document's own included.  Texts that are null or
    hold no word all have fingerprint zero and so belong together.  Repeated
    ids are kept as rows of their own; a null id is reported with the component
    of its fingerprint.  Only the id and text columns are read.

    Equal fingerprints are one row in the search.  A bucket of the search gives
    one link per member, never all its pairs, and a bucket with more than
    ``BLOCK_ROWS`` members is compared block against block in separate tasks.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    fps = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "fingerprints")
    known = fps.filter("rep is not null")
    keyed = _keyed(known, plan_parts(*bit_counts(known), distance) or [(list(range(BITS)), 0)])
    large = stored(keyed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK_ROWS), "buckets")
    keys = ["part", "value"]
    if not large.isEmpty():
        blocks = F.coalesce(F.ceil(F.col("n") / BLOCK_ROWS), F.lit(1))
        own = F.pmod(F.xxhash64("fp"), blocks)
        cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
        keyed = join_measured(keyed, large, keys, "left", BROADCAST_BYTES).select(*keys, F.explode(cells).alias("cell"), "fp", "rep")
        keys = [*keys, "cell"]
    links = keyed.repartition(*keys).sortWithinPartitions(*keys, "rep").mapInArrow(_links(distance), "a long, b long")
    roots = connected_components(links)
    classes = stored(fps.join(roots.withColumnRenamed("node", "rep"), "rep", "left").select(
        "fp", F.coalesce("root", "rep").alias("component_id")), "fingerprints")
    return join_measured(prints, classes, "fp", "inner", BROADCAST_BYTES).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
