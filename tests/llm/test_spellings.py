"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from cardledger.llm import spellings


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[at:] == b[at + 1:])


def expected(words, least, seen, ratio):
    count = {w: n for w, n in Counter(w for w in words if w is not None).items() if n >= seen and len(w) >= least}
    near = {w: [v for v in count if one_apart(w, v)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= ratio * count[w] else None
    out = []
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), count.get(form[w])))
    return sorted(out, key=repr)


def test_equals_comparing_all_words(spark):
    rng = random.Random(3)
    words = []
    for _ in range(150):
        word = "".join(rng.choices("abé", k=rng.randint(3, 8)))
        words += [word] * rng.choice([1, 1, 2, 3, 30, 300])
    words += ["aaaaaaa"] * 2 + ["aaaaaa"] * 40 + ["aaaaaaaa"] * 900 + ["x" * 20_000] * 2 + ["x" * 19_999 + "y"] * 40 + [None, None, "", ""]
    for least, seen in ((4, 2), (7, 1)):
        frame = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
        got = spellings.spelling_variants(frame, least=least, seen=seen)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(words, least, seen, 10)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, ÀBCDEFG-abcdefgh abc", "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, word string")
    assert {tuple(r) for r in spellings.text_words(docs, least=6).collect()} == {(1, "straße"), (1, "Àbcdefg"), (1, "abcdefgh")}


def test_empty_table(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
