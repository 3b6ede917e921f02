"""Name matching gives the best candidate without pairing names on common words."""

from __future__ import annotations

import random

import pytest

from cardledger.plans import terminals


def names(spark, col, values):
    return spark.createDataFrame([(v,) for v in sorted(set(values))], f"{col} string")


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_pairs_hold_the_best_candidate(spark, common):
    rng = random.Random(7)
    words = ["ltda", "ltda", "ltda", "comercio", "comercio", "da", *"abcdefgh"]

    def made():
        return [" ".join([rng.choice(["loja", "bar"]), *rng.choices(words, k=rng.randint(0, 4))]) for _ in range(120)]

    left, candidates = made(), made()
    want = {}
    for name in left:
        first, *rest = name.split()
        scored = [(-sum(w in c.split()[1:] for w in rest), c) for c in candidates if c.split()[0] == first]
        if scored and min(scored)[0] < 0:
            want[name] = min(scored)
    got = {}
    for r in terminals.name_pairs(names(spark, "left_name", left), names(spark, "candidate", candidates), common).collect():
        pair = (-r["score"], r["candidate"])
        got[r["left_name"]] = min(pair, got.get(r["left_name"], pair))
    assert got == want


def test_a_common_word_does_not_pair_all_names(spark):
    left = names(spark, "left_name", [f"loja l{i} ltda" for i in range(300)])
    candidates = names(spark, "candidate", [f"loja c{i} ltda" for i in range(300)])
    assert terminals.name_pairs(left, candidates).count() == 300
