"""Hashed character n-grams, the inputs of the text classifiers."""

from __future__ import annotations

import numpy as np

# Multipliers that mix the characters of an n-gram.
MIX = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917), np.uint32(668265263))
# Characters counted at a time, so that a very long text needs little memory.
CHARS_AT_ONCE = 1 << 18


def gram_counts(text: str, bits: int, longest: int = 3, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of all n-grams of 1 to ``longest`` characters, in ``2**bits`` buckets.

    The whole text is counted, in pieces that overlap so that no n-gram is lost.
    """
    total = np.zeros(1 << bits, dtype=np.int64)
    text = f" {text.lower() if fold_case else text} "
    for start in range(0, len(text), CHARS_AT_ONCE):
        codes = np.frombuffer(text[start:start + CHARS_AT_ONCE + longest - 1].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        own = min(CHARS_AT_ONCE, len(text) - start)
        mixed = np.zeros(len(codes), dtype=np.uint32)
        for n in range(longest):
            if len(codes) <= n:
                break
            mixed = mixed[:len(codes) - n] * np.uint32(31) + codes[n:] * MIX[n]
            total += np.bincount(((mixed[:own] * MIX[0]) >> np.uint32(32 - bits)), minlength=1 << bits)
    at = np.flatnonzero(total)
    return at, total[at]


def scaled(counts: np.ndarray, weights: np.ndarray | float = 1.0) -> np.ndarray:
    """Damped, weighted counts of length 1."""
    values = np.log1p(counts) * weights
    return (values / max(1e-12, float(np.sqrt(values @ values)))).astype(np.float32)
