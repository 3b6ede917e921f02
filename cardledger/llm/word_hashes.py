"""64-bit hashes of the words of many texts at once.

Texts arrive as an Arrow column.  Its bytes are hashed as they lie there, all
words together, without making Python strings.  A word's hash is a polynomial
over its bytes, read off a running sum at the word's start and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# What a byte is: part of a word, a blank between words, or the end of a piece of text.
LETTER, BLANK, CUT = 0, 1, 2
BLANKS = b" \t\n\x0b\x0c\r"
# Bytes summed at a time, and bytes of text handled together.
SPAN = 1 << 16
BLOCK_BYTES = 4 << 20

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(SPAN, base, dtype=np.uint64)], dtype=np.uint64)


POWERS, INVERSES = _powers(BASE), _powers(INVERSE)


def byte_values(fold_case: bool = False) -> np.ndarray:
    """A random number for each byte; with ``fold_case`` A-Z count as a-z."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def byte_kinds(blanks: bytes = BLANKS, cuts: bytes = b"") -> np.ndarray:
    """The kind of each byte: :data:`BLANK` for ``blanks``, :data:`CUT` for ``cuts``, else :data:`LETTER`."""
    kinds = np.full(256, LETTER, dtype=np.uint8)
    kinds[list(blanks)] = BLANK
    kinds[list(cuts)] = CUT
    return kinds


class Words(NamedTuple):
    """The words of several texts, in order: where each starts and ends in ``data``, its hash and its text's number."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


def blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of texts of about ``most`` bytes: the first row, the bytes and each text's bounds.

    A longer text is a block of its own; null texts are empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hashed_words(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray, values: np.ndarray) -> Words:
    """All words of the texts that lie in ``data`` between ``bounds``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = kinds[data] == LETTER
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    sums = np.zeros((2, len(start)), dtype=np.uint64)
    scale = np.empty(len(start), dtype=np.uint64)
    total, up, down = 0, 1, 1
    for at in range(0, len(data) + 1, SPAN):
        part = values.take(data[at:at + SPAN])
        part *= POWERS[:len(part)]
        part *= np.uint64(up)
        running = np.empty(len(part) + 1, dtype=np.uint64)
        running[0] = total
        np.cumsum(part, out=running[1:])
        running[1:] += running[0]
        for side, (places, own) in enumerate(((start, sums[0]), (end, sums[1]))):
            a, b = np.searchsorted(places, (at, at + SPAN))
            own[a:b] = running[places[a:b] - at]
            if side == 0:
                scale[a:b] = INVERSES[places[a:b] - at] * np.uint64(down)
        total = int(running[-1])
        up, down = up * int(POWERS[SPAN]) % (1 << 64), down * int(INVERSES[SPAN]) % (1 << 64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(start, bounds)))
    return Words(data, start, end, (sums[1] - sums[0]) * scale, text)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in their order."""
    x = (a * np.uint64(0xD6E8FEB86659FD93)) ^ b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive words, built from runs of doubled length."""
    count = max(0, len(hashes) - width + 1)
    out, done, run, size = None, 0, hashes, 1
    while True:
        if width & size:
            own = run[done:done + count]
            out, done = own if out is None else mixed(out, own), done + size
        if 2 * size > width or not count:
            return np.zeros(0, np.uint64) if out is None or not count else out
        run, size = mixed(run[:-size], run[size:]), 2 * size
