"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, labels and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardledger.llm import chat, decontaminate, jobs, languages, mixing, quality, shards, simhash, topk, toxicity, url_rules
from cardledger.llm.components import connected_components

DOCS = "doc_id long, text string"


def invented(rng: random.Random, words: int, letters: str = "abcdefghij") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


# Chat formatting

TURNS = "conv_id long, turn long, role string, text string, rendered string"


def test_templates_see_every_earlier_turn(spark):
    def forgetful(turns, first=0):
        """Drops all but the last answer, as some templates drop old reasoning."""
        last = max((i for i, (role, _) in enumerate(turns) if role == "assistant"), default=-1)
        return "".join(f"{role}:{text if role == 'user' or i == last else ''};" for i, (role, text) in enumerate(turns))

    data = [(1, i, ("user", "assistant")[i % 2], f"t{i}", "") for i in range(24)]
    got = rows(chat.format_conversations(spark.createDataFrame(data, TURNS), forgetful), "position", "rewrites_history")
    assert [p for p, changed in sorted(got) if changed] == list(range(3, 24, 2))


def test_chat_texts_survive_formatting(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user", "\\<|", "a\\\\", "", "é\n" * 3000]
    data = [(1, i, ("user", "assistant")[i % 2], t, "clash") for i, t in enumerate(texts * 5)] + [(2, None, None, None, "clash"), (2, 0, "user", "x", "clash")]
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(spark.createDataFrame(data, TURNS))).collect()}
    said = "".join(t for _, i, r, t, _ in data[:30] if r == "assistant")
    assert got[1]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest() and got[1]["loss_chars"] == len(said)
    assert got[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t, _ in data[:30]).encode()).hexdigest()
    assert got[2]["n_turns"] == 2 and got[2]["turns_sha256"] == hashlib.sha256(b"user\nx\n\n\n").hexdigest()
    assert chat.read_back(chat.format_conversations(spark.createDataFrame([], TURNS))).count() == 0


def test_template_that_rewrites_history_is_found():
    def forgetful(turns, first):  # keeps only the last answer
        return "".join(f"[{r}]{t if r != 'a' or i == len(turns) - 1 else ''}\n" for i, (r, t) in enumerate(turns))

    r = chat.Renderer(forgetful, 4)
    assert [r.add(*t)[3] for t in [("u", "hi"), ("a", "yes"), ("u", "so"), ("a", "no")]] == [False, False, True, False]


def test_turn_text_is_located_in_any_template():
    r = chat.Renderer(lambda turns, first: "".join(f"<{role}> {t} </{role}>" for role, t in turns), 2)
    for i in range(12):
        piece, start, end, _ = r.add("a", f" text {i}")
        assert piece[start:end] == f" text {i}"


# Near duplicates

def brute_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    base = [invented(rng, 150) for _ in range(12)]
    texts = base + [b + " " + invented(rng, 1 + i % 3) for i, b in enumerate(base * 5)] + base[:3] + [None, "", " \t", "One", "one", "ÉTÉ été"]
    data = list(enumerate(texts))
    got = {d: (int(f, 16), c) for d, f, c in rows(simhash.near_duplicates(spark.createDataFrame(data, DOCS)), "doc_id", "fingerprint", "component_id")}
    assert {d: f for d, (f, _) in got.items()} == {d: simhash.fingerprint(t) for d, t in data}
    assert {d: c for d, (_, c) in got.items()} == brute_components({d: f for d, (f, _) in got.items()}, 4)
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 10)
    rng = random.Random(5)
    base = invented(rng, 400)
    data = [(i, base + " " + invented(rng, 2)) for i in range(120)]
    got = {d: (int(f, 16), c) for d, f, c in rows(simhash.near_duplicates(spark.createDataFrame(data, DOCS)), "doc_id", "fingerprint", "component_id")}
    assert {d: c for d, (_, c) in got.items()} == brute_components({d: f for d, (f, _) in got.items()}, 4)


def test_bucket_links_reach_every_linked_row():
    rng = np.random.default_rng(1)
    fp = np.r_[rng.integers(-2**63, 2**63 - 1, 80), np.full(80, -1) ^ (1 << rng.integers(0, 64, 80).astype(np.uint64)).view(np.int64)]
    root = simhash._bucket_links(np.zeros(160, np.int64), fp, 4)
    assert (root[:80] == np.arange(80)).all() and (root[80:] == 80).all()


@pytest.mark.parametrize("n", [10**3, 10**7, 10**12])
def test_part_thresholds_keep_the_pigeonhole_sum(n):
    bits = np.random.default_rng(0).integers(0, 2, (500, 64))
    parts = simhash.plan_parts(n, (bits.T @ bits) * (n / 500), 4)
    assert sum(t + 1 for _, t in parts) == 5 and len({b for p, _ in parts for b in p}) == sum(len(p) for p, _ in parts)


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    assert dict(rows(connected_components(spark.createDataFrame(chain, "a long, b long")), "node", "root")) == {
        **{i: 0 for i in range(1, 41)}, 101: 100}


# Benchmark decontamination

ITEM = "A farmer named Maria sold 12 kg of ripe apples to Peter, and then Maria gave 12 more apples away for free."


def test_reparameterised_questions_are_found(spark):
    other = ITEM.replace("Maria", "Julia").replace("12", "57").replace("kg", "lb").replace("Peter", "Oscar")
    mixed = ITEM.replace("Maria sold 12", "Julia sold 57").replace("Peter", "Maria")
    docs = [(1, f"Some words before. {ITEM} And more."), (2, f"Intro here. {other} Outro."), (3, "A farmer sold apples."), (4, None), (5, ""),
            (6, ITEM.upper()), (7, "7 kg 8 kg 9 kg " * 50), (None, ITEM), (8, mixed), (14, f"so {ITEM.lower()} and")]
    bench = spark.createDataFrame([(9, ITEM), (10, ITEM), (11, None), (12, "Yes no"), (13, "1 2 3 4 5 6 7 8 9")], "item_id long, text string")
    got = {d: (i, c, v) for d, i, c, v in rows(decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench), "doc_id", "item_id", "covered", "verbatim")}
    assert set(got) == {1, 2, 6, 8, 14} and {g[0] for g in got.values()} == {9}
    assert min(got[i][2] for i in (1, 6, 14)) > 0.95 and got[2][2] < got[2][1]
    assert decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench.limit(0)).count() == 0


def test_short_items_and_items_of_numbers_are_found_word_for_word(spark):
    items = ["Name three noble gases", "add 3 and 4", "solve the riddle of sand", "what colour is a ripe lemon", "list all rivers that cross the border", "1 2 3 5 8 13 21 34 55"]
    rng = random.Random(5)
    docs = [(10 * k + i, f"{invented(rng, 3 + i)} {text} {invented(rng, 4)}") for k, text in enumerate(items) for i in range(4)]
    docs += [(100, "name two noble metals"), (101, "9 8 7 6 5 4 3 2 1")]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = rows(decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench), "doc_id", "item_id")
    assert sorted(got) == [(10 * k + i, k) for k in range(len(items)) for i in range(4)]


def test_names_that_begin_sentences_may_be_replaced(spark):
    item = "Tom has 12 marbles and 7 coins. Tom gives 5 marbles to Sue. Tom finds 9 more coins at school. Tom now has how many coins?"
    other = item.replace("Tom", "Ann").replace("Sue", "Eve").replace("12", "31").replace("7", "8").replace("5", "6").replace("9", "4")
    docs = [(1, f"Some words. {other}"), (2, f"so {other} And more."), (3, "Ann has 31 marbles.")]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = rows(decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench), "doc_id", "covered")
    assert sorted(got) == [(1, 1.0), (2, 1.0)]


def test_shared_runs_are_found_wherever_they_begin(spark):
    rng = random.Random(11)
    long, short = invented(rng, 18), invented(rng, 8)
    docs = [(10 * k + i, f"{invented(rng, 3 + i)} {text} {invented(rng, 5)}") for k, text in enumerate((" ".join(long.split()[4:14]), short)) for i in range(6)]
    bench = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    got = rows(decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench), "doc_id", "item_id")
    assert sorted(got) == [(i, 1) for i in range(6)] + [(10 + i, 2) for i in range(6)]
    # The short item makes no difference to the long one.
    got = rows(decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench.filter("item_id = 1")), "doc_id", "item_id")
    assert sorted(got) == [(i, 1) for i in range(6)]
    # Every ninth word changed: no shared run is longer than a window.
    edited = " ".join("zzz" if i % 9 == 8 else w for i, w in enumerate(long.split()))
    docs = [(i, f"{invented(rng, 3 + i)} {edited} {invented(rng, 5)}") for i in range(6)]
    got = rows(decontaminate.contaminated(spark.createDataFrame(docs, DOCS), bench.filter("item_id = 1")), "doc_id", "item_id")
    assert sorted(got) == [(i, 1) for i in range(6)]


# URL rules

def test_mined_rules_follow_one_law_at_every_size(spark):
    def mined(times):
        pages = [(["host:ads"], i < 18) for i in range(20)] + [(["host:few"], True)] * 2 + [(["host:news"], i < 5) for i in range(78)]
        return {r["post"] for r in url_rules.mine_rules(spark.createDataFrame(pages * times, "tokens array<string>, bad boolean")).collect()}

    assert mined(1) == {"host:ads"} and mined(20) == {"host:ads", "host:few"}


def test_url_rules_and_mined_tokens(spark):
    urls = [(i, f"http://{'ads' if i % 2 else 'news'}.site.net/en/{i}") for i in range(200)]
    odd = [(900, None), (901, "no scheme"), (902, "HTTP://A.EXAMPLE.ORG/es/1?x#y"), (903, "x://notexample.org/en/12"), (904, "http://b.com?q=/de/"), (905, "http://b.com/de/1")]
    pages = spark.createDataFrame(urls + odd, "page_id long, url string").withColumn("rule", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(160)] + [(161, None)], "page_id long, bad boolean")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("allow", "example.org/en/1"), ("block", "com/de/")]
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, labels, rules).collect()}
    assert all(got[i][3] == ("block" if i % 2 else "allow") for i in range(200))
    assert got[900] == got[901] == ("", "", None, "allow")
    assert got[902] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[903] == ("notexample.org", "/en/12", "org/", "allow")
    assert got[904] == ("b.com", "", None, "allow") and got[905][2:] == ("com/de/", "block")
    assert url_rules.judge_urls(pages.limit(0), labels, []).count() == 0


def test_pages_are_rated_by_the_document_in_their_url(spark, tmp_path):
    urls = [(i, f"http://{'ads' if i % 2 else 'news'}.site.net/en/{1000 - i}?page=2") for i in range(200)] + [(900, None), (901, "http://a.net/" + "9" * 30)]
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    # The documents with the pages' own ids are rated the other way round.
    labels = [(1000 - i, 2, i % 2) for i in range(200)] + [(i, 2, 1 - i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = dict(rows(jobs.url_verdicts(spark, str(tmp_path)), "page_id", "verdict"))
    assert got == {i: "block" if i < 200 and i % 2 else "allow" for i, _ in urls}


# Toxicity

def test_insults_do_not_depend_on_how_rows_are_dealt(spark):
    rng = random.Random(8)
    data = [(i, invented(rng, 30, "abcdef") + (f" you zorkel{rng.choice(['s', 'ing', ''])}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(data, "doc_id long, text string, toxic int")
    learned = [toxicity.train(f.select("doc_id", "text"), f.select("doc_id", "toxic")) for f in (frame.repartition(1), frame.repartition(7), frame.orderBy(F.rand(3)))]
    assert learned[0].stems or learned[0].words
    assert all((g.words, g.stems) == (learned[0].words, learned[0].stems) for g in learned)


# Exact search

def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    v = rng.integers(-5, 6, (300, 6)) * rng.integers(1, 12, (300, 1))
    v[50:90] = v[50]
    data = [(i, [float(x) for x in r]) for i, r in enumerate(v)]
    odd = [(1000, None), (1001, [1.0, None, 1, 1, 1, 1]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (None, [1.0] * 6), (1005, [2.0])]
    df = spark.createDataFrame(data + [(i, x and [None if y is None else float(y) for y in x]) for i, x in odd], "vec_id long, embedding array<double>")
    got = rows(topk.top_products(df, F.col("vec_id") % 10 == 0, 7).orderBy("query_id", "rank"), "query_id", "vec_id", "score")
    want = []
    for q in range(0, 300, 10):
        s = (v @ v[q]).astype(float)
        s[q] = -np.inf
        want += [(q, int(i), float(s[i])) for i in np.lexsort((np.arange(300), -s))[:7]]
    assert got == want


def test_coordinate_pruning_loses_nothing(monkeypatch):
    monkeypatch.setattr(topk, "GROUP", 50)
    rng = np.random.default_rng(4)
    v = np.repeat(rng.normal(size=(40, 8)), 25, axis=0) + rng.normal(size=(1000, 8)) * 0.02
    ids = np.arange(1000)
    scores, found = topk.search_block(ids, v, ids[:100], v[:100], 5)
    exact = v[:100] @ v.T
    exact[ids[:100], ids[:100]] = -np.inf
    assert (found == np.argsort(-exact, axis=1, kind="stable")[:, :5]).all() and np.allclose(scores, -np.sort(-exact, axis=1)[:, :5])


# Sharding and mixing

def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(1)
    data = [(i, rng.randint(1, 100), "clash") for i in range(3000)] + [(7, 50, "x"), (None, None, "x"), (None, 3, None)]
    df = spark.createDataFrame(data, "doc_id long, size long, shard string")
    got = shards.balanced_shards(df, 8, "size").collect()
    sums, slots = [0] * 8, [[] for _ in range(8)]
    for r in got:
        sums[r["shard"]] += r["size"] or 0
        slots[r["shard"]].append(r["slot"])
    assert len(got) == len(data) and max(sums) - min(sums) <= 200
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    first = [min(r["doc_id"] for r in got if r["shard"] == s and r["doc_id"] is not None) for s in range(8)]
    assert first == sorted(first)
    assert shards.balanced_shards(df.limit(0), 8, "size").count() == 0
    assert rows(shards.balanced_shards(df.limit(1), 8, "size"), "slot") == [(0,)]


def even_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share out by weight again and again until no target is above its cap."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        share = left / sum(weights[i] for i in free)
        over = {i for i in free if share * weights[i] >= most * sizes[i]}
        for i in over or free:
            targets[i] = most * sizes[i] if over else share * weights[i]
            left -= targets[i] if over else 0
        free = free - over if over else set()
    return targets


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    names, counts = ["B", "a", "é", "z", None], [2000, 20, 300, 500, 100]
    data = [(1000 * n + i, s, rng.randint(0, 20)) for n, (s, c) in enumerate(zip(names, counts, strict=True)) for i in range(c)] + [(9000, "zero", 0), (9001, "zero", None)]
    df = spark.createDataFrame(data, "doc_id long, source string, size long").withColumn("target", F.lit("clash"))
    mix = mixing.with_copies(df, mixing.source_plan(df)).select("doc.source", "doc.size", "source_size", F.col("target"), "copies").collect()
    order = ["B", "a", "z", "zero", "é", None]
    sizes = [sum(z or 0 for _, s, z in data if s == name) for name in order]
    for name, size, want in zip(order, sizes, even_targets(sizes, [5, 2, 1, 5, 2, 1], 3), strict=True):
        own = [r for r in mix if r["source"] == name]
        assert len(own) == sum(s == name for _, s, _ in data) and {r["source_size"] for r in own} == {size}
        assert own[0]["target"] == pytest.approx(want)
        assert abs(sum((r["size"] or 0) * r["copies"] for r in own) - want) <= 20 and max(r["copies"] for r in own) <= 3
    assert mixing.with_copies(df.limit(0), mixing.source_plan(df.limit(0))).count() == 0


# Classifiers

def test_toxicity_learns_words_and_beginnings(spark):
    rng = random.Random(2)
    data = []
    for i in range(400):
        bad = i % 4 == 0
        words = invented(rng, 60).split()
        if bad:
            for k in range(4):
                words[rng.randrange(60)] = "zorkel" if i % 8 else "vrix" + invented(rng, 1)
        data.append((i, " ".join(words), int(bad)))
    df = spark.createDataFrame(data + [(900, None, 0), (901, "", None), (902, "zorkel " * 40_000, None)], "doc_id long, text string, toxic int")
    grammar = toxicity.train(df.filter("doc_id < 300"), df.select("doc_id", "toxic"))
    got = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(df.withColumn("score", F.lit("clash")), grammar).collect()}
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400)) and got[900] == got[901] == 0 and got[902] > 0.99
    assert toxicity.with_toxicity(df.limit(0), toxicity.train(df.limit(0), df.limit(0))).count() == 0


def test_a_beginning_that_is_often_innocent_must_recur():
    rng = random.Random(12)

    def text(insults):  # made-up words, some of which begin with the made-up insult "zork"
        return " ".join([*invented(rng, 40).split(), *("zork" + invented(rng, 1) for _ in range(insults))])

    found = toxicity.learn_insults(iter([(text(4), True) for _ in range(60)] + [(text(i % 8 == 0), False) for i in range(480)]))
    g = toxicity.Grammar({m[:-1]: w for m, w in found.items() if m.endswith("$")}, {m: w for m, w in found.items() if not m.endswith("$")})
    assert 0.3 < g.stems["zork"] < 0.7
    assert all(g.score(text(1)) < 0.7 <= g.score(text(5)) for _ in range(50)) and max(g.score(text(0)) for _ in range(50)) < 0.7


def test_context_changes_what_an_insult_weighs():
    g = toxicity.Grammar({"zorkel": 0.95}, {})
    aimed, lone, negated, quoted = map(g.score, ["you zorkel", "a zorkel", "not a zorkel", "she said zorkel"])
    assert aimed > lone > quoted > 0 and lone > negated > 0 and g.score("kill time") < 0.2 < g.score("i will kill you")


def test_language_and_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ñéüabcij"}
    data = [(i, invented(rng, 40, alphabets[lang]) + (" !!$$" * 20 if i % 5 == 0 else ""), lang, [0, 2, 4][(i % 5 > 0) + (i % 5 > 2)])
            for i in range(450) for lang in [list(alphabets)[i % 3]]]
    data = [(i, t + (" ##" * 10 if g == 2 else ""), lang, g) for i, t, lang, g in data]
    df = spark.createDataFrame(data + [(900, None, "aa", 0), (901, "", None, None), (902, "12 !", "bb", None), (903, "abc efh " * 50_000, None, 4)],
                               "doc_id long, text string, lang string, grade int")
    named = {r["doc_id"]: r for r in languages.identify(df, languages.train(df.filter("doc_id < 300"))).collect()}
    assert np.mean([named[i]["lang_pred"] == list(alphabets)[i % 3] for i in range(300, 450)]) > 0.95
    assert all(named[i]["lang_pred"] == "und" for i in (900, 901, 902)) and all(0 <= r["score"] <= 1 for r in named.values())
    model = quality.train(df.filter("doc_id < 300"), df.select("doc_id", "grade"))
    graded = {r["doc_id"]: r for r in quality.grade(df, model).collect()}
    assert list(model.grades) == [0, 2, 4] and (np.diff(model.thresholds) >= 0).all()
    assert np.mean([abs(graded[i]["expected_grade"] - data[i][3]) < 1 for i in range(300, 450)]) > 0.9
    assert graded[900]["expected_grade"] == 0 and graded[901]["tail_probability"] == 0
    empty = df.limit(0)
    assert languages.identify(empty, languages.train(empty)).count() == 0 and quality.grade(empty, quality.train(empty, empty)).count() == 0
