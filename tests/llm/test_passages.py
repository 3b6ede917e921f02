"""Repeated passages against a brute-force search, on made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cardledger.llm import passages


def expected(rows, width):
    """What the operator returns, by comparing every window with all earlier ones."""
    texts = [(10**19 if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for doc, words in sorted(texts, key=lambda r: r[0]):
        for at in range(len(words) - width + 1):
            first.setdefault(tuple(words[at:at + width]), (doc, at))
            first[tuple(words[at:at + width])] = min(first[tuple(words[at:at + width])], (doc, at))
    out = []
    for (i, _), (doc, words) in zip(rows, texts, strict=True):
        gone = {w for at in range(len(words) - width + 1) if first[tuple(words[at:at + width])] < (doc, at) for w in range(at, at + width)}
        out.append((i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("width", [2, 5, 20])
def test_equals_a_brute_force_search(spark, width):
    rng = random.Random(width)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(60)] for _ in range(4)]

    def text():
        parts = [rng.choice(shared)[rng.randint(0, 20):rng.randint(20, 60)] if rng.random() < 0.5 else
                 ["".join(rng.choices("xyzé ", k=4)) for _ in range(rng.randint(0, 30))] for _ in range(4)]
        return "".join(w + rng.choice([" ", "  ", "\t", "\n", "\x0b "]) for p in parts for w in p)

    rows = [(i, text()) for i in range(120)]
    rows += [(500, "ab ab " * 40), (501, "ab " * 200), (502, None), (503, ""), (504, " \n"), (505, "one"), (None, rows[3][1]), (None, None)]
    rows += [(-7, rows[5][1]), (506, rows[5][1]), (506, rows[5][1]), (507, "w" * 300_000 + " " + rows[6][1])]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, kept string").repartition(5)
    got = passages.without_repeats(frame, width=width)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(rows, width)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("abc", k=80))) for i in range(60)]
    monkeypatch.setattr(passages, "MOST_BITS", 8)
    monkeypatch.setattr(passages, "LEAST_BITS", 8)
    got = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), width=6)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(rows, 6)


def test_a_sketch_passed_on_in_parts_counts_the_same(monkeypatch):
    rng = random.Random(2)
    texts = pa.RecordBatch.from_pydict({"text": [" ".join(rng.choices("abcdef", k=90)) for _ in range(50)]})
    monkeypatch.setattr(passages, "SLICES", 4)
    monkeypatch.setattr("cardledger.llm.word_hashes.BLOCK_BYTES", 300)

    def merged(held):
        monkeypatch.setattr(passages, "HELD_ENTRIES", held)
        parts = passages._partition_sketch(6, 10)(texts.slice(i, 10) for i in range(0, 50, 10))
        return {r["slice"]: r["repeated"] for b in passages._merged_slices(512)(parts) for r in b.to_pylist()}

    assert merged(10) == merged(1 << 20) and len(merged(10)) == 4


def test_empty_table(spark):
    assert passages.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
