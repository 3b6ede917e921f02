"""Removing passages that occur earlier in the corpus.

A passage is a window of consecutive words.  Most windows occur once, so they
are counted roughly first: each partition of the input counts its windows in a
count-min sketch, and the merged sketch never estimates a count too low.  Only
windows estimated to repeat go into the exact search, which groups them by
their words and finds the first document of each.  A second look at every text
then removes the words of all windows that start earlier elsewhere.

A window is filed in the sketch under the least hash among the shorter runs of
words inside it.  Neighbouring windows mostly share that run, so the sketch
holds far fewer entries than there are windows, and equal windows always meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import stored
from cardledger.llm.word_hashes import Words, blocks, byte_kinds, byte_values, hashed_words, runs

KINDS, VALUES = byte_kinds(), byte_values()
# Independent counters for each entry; the least of them is the estimate.
ROWS = 2
# Parts of the counter space that are merged in separate tasks.
SLICES = 64
# Counters per byte of text, and the bounds (as powers of two) on counters in a row:
# the largest sketch sent to every task is 2 x 2**29 bits, 128 MB.
COUNTERS_PER_BYTE, LEAST_BITS, MOST_BITS = 1 / 8, 12, 29
# Entries that a task holds before it passes them on.
HELD_ENTRIES = 4 << 20
NO_ID = (1 << 63) - 1


def _sliding(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = pick(values[:-size], values[size:]), 2 * size
    rest = width - size
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


class Windows:
    """The windows of some texts: ``start`` (a word's number), the hashes ``first`` and
    ``last`` of the window's two halves, and ``entry``, what the sketch files it under."""

    def __init__(self, words: Words, width: int):
        half = (width + 1) // 2
        grams = runs(words.hash, half)
        total = max(0, len(words.hash) - width + 1)
        self.start = np.flatnonzero(words.text[:total] == words.text[width - 1:]) if total else np.zeros(0, np.int64)
        self.least = _sliding(np.minimum, grams, width - half + 1) if total else np.zeros(0, np.uint64)
        self.grams, self.span = grams, width - half + 1
        self.first, self.last = grams[self.start], grams[self.start + width - half]
        self.entry = self.least[self.start]

    def entries(self) -> np.ndarray:
        """Every run of words that some window is filed under, as often as it occurs."""
        least = np.zeros(len(self.least) + 2 * (self.span - 1), dtype=np.uint64)
        least[self.span - 1 + self.start] = self.entry
        return self.grams[_sliding(np.maximum, least, self.span) == self.grams] if len(self.start) else self.entry

    def key(self) -> np.ndarray:
        """One number for each window, as :func:`_key` makes it."""
        return self.first ^ ((self.last << np.uint64(1)) | (self.last >> np.uint64(63)))


def _key(first: str, last: str) -> F.Column:
    return F.col(first).bitwiseXOR(F.shiftleft(last, 1).bitwiseOR(F.shiftrightunsigned(last, 63)))


def _places(entries: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each entry in each row of the sketch."""
    return [(entries >> np.uint64(32 * row)) & np.uint64((1 << bits) - 1) | np.uint64(row << bits) for row in range(ROWS)]


def _partition_sketch(width: int, bits: int):
    """Counts the entries of a partition: sorted counters, each with a mark if it was met twice."""
    size = (ROWS << bits) // SLICES

    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        places = np.sort(np.concatenate(held))
        new = np.r_[True, places[1:] != places[:-1]]
        twice = np.r_[~new[1:], False][new]
        places = places[new]
        cuts = np.searchsorted(places, np.arange(SLICES + 1, dtype=np.uint64) * np.uint64(size))
        packed = ((places % np.uint64(size)) * np.uint64(2) + twice.astype(np.uint64)).astype("<u4")
        own = np.flatnonzero(np.diff(cuts))
        yield pa.RecordBatch.from_pydict({"slice": pa.array(own, pa.int32()), "counters": pa.array(
            [packed[cuts[i]:cuts[i + 1]].tobytes() for i in own], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for _, data, bounds in blocks(batch.column(0)):
                entries = Windows(hashed_words(data, bounds, KINDS, VALUES), width).entries()
                held += _places(entries, bits)
                count += ROWS * len(entries)
                if count > HELD_ENTRIES:
                    yield from counted(held)
                    held, count = [], 0
        if count:
            yield from counted(held)

    return run


def _merged_slices(size: int):
    """Adds up the partitions' counters of each slice, up to two, and keeps a bit for each that reached two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counters in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packed = np.frombuffer(counters.as_buffer(), dtype="<u4")
                total, places = slices.setdefault(part, np.zeros(size, dtype=np.uint8)), packed >> 1
                total[places] = np.minimum(total[places] + 1 + (packed & 1).astype(np.uint8), 2)
        for part, total in slices.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([part], pa.int32()), "repeated": pa.array(
                [np.packbits(total == 2, bitorder="little").tobytes()], pa.binary())})

    return run


class Sketch:
    """The merged sketch, sent to every task: one bit per counter, set if the counter reached two."""

    def __init__(self, texts: DataFrame, width: int):
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.bits = min(MOST_BITS, max(LEAST_BITS, int(size * COUNTERS_PER_BYTE).bit_length()))
        slice_size = (ROWS << self.bits) // SLICES
        parts = texts.select("text").mapInArrow(_partition_sketch(width, self.bits), "slice int, counters binary").repartition(
            "slice").mapInArrow(_merged_slices(slice_size), "slice int, repeated binary").toLocalIterator()
        seen = np.zeros((SLICES, slice_size // 8), dtype=np.uint8)
        for row in parts:
            seen[row["slice"]] = np.frombuffer(row["repeated"], dtype=np.uint8)
        self.seen = texts.sparkSession.sparkContext.broadcast(seen.reshape(-1))

    def repeated(self, entries: np.ndarray) -> np.ndarray:
        """True where an entry is estimated to occur at least twice."""
        seen, out = self.seen.value, np.ones(len(entries), dtype=bool)
        for place in _places(entries, self.bits):
            out &= (seen[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return out


def _candidates(width: int, sketch: Sketch):
    """The windows estimated to repeat, with their document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in blocks(batch.column(1)):
                words = hashed_words(data, bounds, KINDS, VALUES)
                windows = Windows(words, width)
                at = np.flatnonzero(sketch.repeated(windows.entry))
                if len(at):
                    yield pa.RecordBatch.from_pydict({
                        "first": windows.first[at].view(np.int64), "last": windows.last[at].view(np.int64),
                        "doc": ids[first + words.text[windows.start[at]]]})

    return run


def _kept_text(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> str:
    """The words between ``start`` and ``end``, joined by one space."""
    if not len(start):
        return ""
    text, edge = np.append(data, np.uint8(32)), np.zeros(len(data) + 2, dtype=np.int8)
    text[end] = 32
    edge[start] += 1
    edge[end + 1] -= 1
    return text[np.cumsum(edge[:-1], dtype=np.int8).view(bool)][:-1].tobytes().decode("utf-8", "replace")


def _kept(width: int, sketch: Sketch):
    """Removes from each text the repeated windows of which it doesn't hold the first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owned = batch.column(2).fill_null([])
            own_at = np.frombuffer(owned.buffers()[1], dtype=np.int32)[owned.offset:owned.offset + len(owned) + 1]
            own_keys = owned.values.to_numpy(zero_copy_only=False).view(np.uint64)
            for first, data, bounds in blocks(batch.column(1)):
                words = hashed_words(data, bounds, KINDS, VALUES)
                windows, texts = Windows(words, width), len(bounds) - 1
                at = np.flatnonzero(sketch.repeated(windows.entry))
                start = windows.start[at]
                # Keys of different texts are told apart by a number drawn for the text.
                drawn = np.random.default_rng(5).integers(0, 1 << 63, texts, dtype=np.uint64)
                mine = own_keys[own_at[first]:own_at[first + texts]] ^ np.repeat(drawn, np.diff(own_at[first:first + texts + 1]))
                keys, earliest = np.unique(windows.key()[at] ^ drawn[words.text[start]], return_index=True)
                removed = np.ones(len(at), dtype=bool)
                removed[earliest[np.isin(keys, mine)]] = False
                edge = np.zeros(len(words.start) + 1, dtype=np.int64)
                np.add.at(edge, start[removed], 1)
                np.add.at(edge, start[removed] + width, -1)
                stays = np.cumsum(edge[:-1]) == 0
                word_at = np.searchsorted(words.text, np.arange(texts + 1))
                rows = []
                for i in range(texts):
                    a, b = word_at[i], word_at[i + 1]
                    own = stays[a:b]
                    rows.append((b - a, b - a - np.count_nonzero(own), _kept_text(
                        data[bounds[i]:bounds[i + 1]], words.start[a:b][own] - bounds[i], words.end[a:b][own] - bounds[i])))
                n_words, n_removed, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:first + texts], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                    pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``.

    Words are runs of anything but ASCII white space.  A word goes if it lies in
    a window of ``width`` words that also starts earlier: in a document with a
    smaller id, or before it in the same text.  All windows are judged on the
    texts as they came.  ``kept`` holds the words that stay, joined by one space.

    Ids are whole numbers; a null id counts as the greatest.  Rows that share an
    id count as one document: they don't remove each other's words.  A null
    text has no words, and a text shorter than a window stays whole.  Only the
    id and text columns are read.  Two windows count as equal if the 64-bit
    hashes of both their halves agree.

    The sketch has a fixed largest size.  On a corpus that overfills it, more
    windows that occur once reach the exact search; the result is the same.
    """
    if width < 2:
        raise ValueError("a window has at least two words")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.col(text_col).alias("text"))
    sketch = Sketch(texts, width)
    firsts = texts.select("doc", "text").mapInArrow(_candidates(width, sketch), "first long, last long, doc long").groupBy(
        "first", "last").agg(F.min("doc").alias("doc"))
    owned = stored(firsts.groupBy("doc").agg(F.collect_list(_key("first", "last")).alias("owned")), "passages")
    return texts.join(owned, "doc", "left").select("doc_id", "text", "owned").mapInArrow(
        _kept(width, sketch), "doc_id long, n_words long, n_removed long, kept string")
