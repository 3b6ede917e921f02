"""Collocations against counting every phrase in plain Python, on made-up texts."""

from __future__ import annotations

import pickle
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from cardledger.llm import collocations

SCHEMA = "text string, lang string, phrase string"


def expected(rows, least, most):
    counts, total = {}, Counter()
    for text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        drop = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        best = []
        for p, a in phrases.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in drop:
                best.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:most])]
    return sorted(out)


def made_up(seed, docs=300):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "City", "é", "rare", "x" * 50, "a-b", "\x00"]
    joints = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]
    return [("".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randint(0, 60))), rng.choice(["en", "en", "de", None]), "clash") for _ in range(docs)]


def test_equals_plain_counting(spark):
    rows = made_up(1) + [(None, "en", None), ("", "fr", None), (" . ", None, None), ("lone", "pt", None), ("to be " * 5000, "en", None)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for least, most in ((10, 2000), (3, 7)):
        got = collocations.collocations(frame, least=least, most=most)
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, least, most)


def test_small_chunks_and_many_unions_change_nothing(monkeypatch):
    rows = [(t, g or "und") for t, g, _ in made_up(2, 100)]
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 500)
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 7)
    monkeypatch.setattr(collocations, "HELD_ARCS", 20)
    texts = pa.RecordBatch.from_pydict({"lang": [g for _, g in rows], "text": [t for t, _ in rows]})
    shards = list(collocations._shards(3)(iter([texts])))
    assert len(shards) > 300
    united = [r for b in collocations._united(1)(iter(shards)) for r in b.to_pylist()]
    for lang in {g for _, g in rows}:
        own = {r["part"]: pickle.loads(r["automaton"]) for r in united if r["lang"] == lang}
        names = {w.encode(): s % (1 << 64) for r in united if r["lang"] == lang for s, w in zip(r["symbols"], r["words"], strict=True)}
        count = Counter()
        for text, _ in [r for r in rows if r[1] == lang]:
            for piece in re.split(rb"[.,;:!?\n-\r]", text.encode().lower()):
                words = re.findall(rb"[^ \t]+", piece)
                count.update(tuple(words[i:i + k]) for k in (1, 2) for i in range(len(words) - k + 1))
        for phrase, n in count.items():
            a, b = (np.array([names[w]], np.uint64) for w in (phrase * 2)[:2])
            b = b if len(phrase) == 2 else b * np.uint64(0)
            assert collocations.weights_of(own[int(collocations.prefix_range(a, b, 3)[0])], a, b)[0] == n


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("ab cd " * 40_000 + ". ab ef . gh cd", "en", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in collocations.collocations(frame).collect()) == expected(rows, 10, 2000)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(None, "en", None)], SCHEMA)).count() == 0
