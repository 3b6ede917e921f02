"""Phrases whose words occur together more often than apart, by language.

Every shard of the corpus turns its sorted word sequences into transducers:
acyclic automata that read a phrase word by word and give its count.  Phrases
with a common beginning share its states.  A transducer is cut into prefix
ranges, and the union of all shards' transducers of one range adds up their
weights.  A phrase is scored by the counts of its two parts, which are found by
composing the parts with the transducer of the range they begin in.

Automata read 64-bit hashes of words; the words themselves travel beside them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.common import BROADCAST_BYTES, stored
from cardledger.llm.word_hashes import CUT, blocks, byte_kinds, byte_values, hashed_words, mixed
from cardledger.operators.joins import join_measured

KINDS, VALUES = byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r"), byte_values(fold_case=True)
LONGEST = 3
# Text of one language that becomes one transducer, and words counted at a time.
CHUNK_BYTES, CHUNK_WORDS = 12 << 20, (1 << 21) - LONGEST
# Arcs held before the transducers of a range are united.
HELD_ARCS = 4 << 20
# Phrases that begin with one word are spread over this many ranges.
SPREAD = 8
# Tasks that share the questions about one range.
COPIES = 4
NO_LANGUAGE = "und"
SYMBOLS = ["s1", "s2", "s3"]


class Transducer(NamedTuple):
    """States in sorted order, level by level.

    Level k has a state for each phrase of k words: the ``symbol`` of its last
    word, its ``weight`` and, but for the last level, the number of ``arcs``
    leaving it, which lead to as many states of the next level in turn.
    """

    symbol: list[np.ndarray]
    weight: list[np.ndarray]
    arcs: list[np.ndarray]


def prefix_range(first: np.ndarray, second: np.ndarray | int, ranges: int) -> np.ndarray:
    """The range of phrases that begin with these words (``second`` is 0 if there is none)."""
    spread = np.asarray(second, dtype=np.uint64) % np.uint64(SPREAD)
    return ((mixed(first, np.broadcast_to(spread, first.shape)) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _small(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _grouped(keys: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows in order of their group, and where each group starts."""
    return np.argsort(keys, kind="stable"), np.r_[0, np.cumsum(np.bincount(keys, minlength=groups))]


def shard_transducers(hashes: np.ndarray, follows: np.ndarray, starts: int, ranges: int) -> Iterator[tuple[int, Transducer, np.ndarray]]:
    """Count the phrases that begin at the first ``starts`` words: for each range its transducer and the place of each word in it.

    ``follows`` says whether the next word continues the phrase.
    """
    symbols, places, ids = np.unique(hashes, return_index=True, return_inverse=True)
    bits = len(symbols).bit_length()
    two = np.flatnonzero(follows[:starts])
    three = two[follows[two + 1]]
    pairs, pair_weight = np.unique(ids[two] << bits | ids[two + 1], return_counts=True)
    triples, triple_weight = np.unique((ids[three] << bits | ids[three + 1]) << bits | ids[three + 2], return_counts=True)
    single_weight = np.bincount(ids[:starts], minlength=len(symbols))
    first, second, last = pairs >> bits, pairs & ((1 << bits) - 1), triples & ((1 << bits) - 1)
    above = np.searchsorted(pairs, triples >> bits)
    single_range, pair_range = prefix_range(symbols, 0, ranges), prefix_range(symbols[first], symbols[second], ranges)
    (own, own_at), (two, two_at), (three, three_at) = (_grouped(k, ranges) for k in (single_range, pair_range, pair_range[above]))
    for r in range(ranges):
        a, b, c = own[own_at[r]:own_at[r + 1]], two[two_at[r]:two_at[r + 1]], three[three_at[r]:three_at[r + 1]]
        a = a[single_weight[a] > 0]
        top = np.union1d(a, first[b])
        if len(top):
            weight = np.where(single_range[top] == r, single_weight[top], 0)
            yield r, Transducer(
                [symbols[top], symbols[second[b]], symbols[last[c]]], [_small(weight), _small(pair_weight[b]), _small(triple_weight[c])],
                [_small(np.bincount(np.searchsorted(top, first[b]), minlength=len(top))),
                 _small(np.bincount(np.searchsorted(b, above[c]), minlength=len(b)))]), places[a]


def union(parts: list[Transducer]) -> Transducer:
    """One transducer for all phrases of ``parts``, with their weights added up."""
    out = Transducer([], [], [])
    above = np.zeros(sum(len(p.symbol[0]) for p in parts), dtype=np.int64)
    for level in range(LONGEST):
        symbol = np.concatenate([p.symbol[level] for p in parts])
        weight = np.concatenate([p.weight[level] for p in parts]).astype(np.int64)
        order = np.lexsort((symbol, above))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(above[order]) != 0) | (symbol[order][1:] != symbol[order][:-1])
        at = np.flatnonzero(new)
        if level:
            out.arcs.append(np.bincount(above[order][at], minlength=len(out.symbol[-1])))
        out.symbol.append(symbol[order][at])
        out.weight.append(np.add.reduceat(weight[order], at) if len(at) else weight)
        state = np.empty(len(order), dtype=np.int64)
        state[order] = np.cumsum(new) - 1
        if level + 1 < LONGEST:
            above = np.repeat(state, np.concatenate([p.arcs[level] for p in parts]))
    return out


def pruned(t: Transducer, least: int) -> Transducer:
    """``t`` without phrases of fewer than ``least`` occurrences; a phrase never occurs more often than its beginning."""
    keep = [w >= least for w in t.weight]
    out = Transducer([s[k] for s, k in zip(t.symbol, keep, strict=True)], [w[k] for w, k in zip(t.weight, keep, strict=True)], [])
    for level in range(LONGEST - 1):
        owner = np.repeat(np.arange(len(t.arcs[level])), t.arcs[level])[keep[level + 1]]
        counts = np.bincount(owner, minlength=len(t.arcs[level]))
        if level == 0:  # a first word's own count may lie in another range
            keep[0] = keep[0] | (counts > 0)
            out.symbol[0], out.weight[0] = t.symbol[0][keep[0]], t.weight[0][keep[0]]
        out.arcs.append(counts[keep[level]])
    return out


def weights_of(t: Transducer, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compose one- and two-word phrases (``second`` 0 for none) with ``t``: their weights, 0 for those it doesn't read."""
    def step(symbols: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        end = high
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (symbols[np.minimum(middle, len(symbols) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        found = low < end
        found[found] = symbols[low[found]] == wanted[found]
        return low, found

    out, nothing = np.zeros(len(first), dtype=np.int64), np.zeros(len(first), dtype=np.int64)
    state, found = step(t.symbol[0], nothing, nothing + len(t.symbol[0]), first)
    one = found & (second == 0)
    out[one] = t.weight[0][state[one]]
    two = np.flatnonzero(found & (second != 0))
    arcs = np.r_[0, np.cumsum(t.arcs[0])]
    state, found = step(t.symbol[1], arcs[state[two]], arcs[state[two] + 1], second[two])
    out[two[found]] = t.weight[1][state[found]]
    return out


def _chunk_rows(lang: str, column: pa.Array, ranges: int) -> Iterator[dict]:
    for _, data, bounds in blocks(column, 1 << 62):
        words = hashed_words(data, bounds, KINDS, VALUES)
        cuts = np.searchsorted(np.flatnonzero(KINDS[data] == CUT), words.start)
        follows = np.r_[(cuts[1:] == cuts[:-1]) & (words.text[1:] == words.text[:-1]), False] if len(cuts) else np.zeros(0, bool)
        for a in range(0, len(cuts), CHUNK_WORDS):
            part, on = slice(a, a + CHUNK_WORDS + LONGEST - 1), follows[a:a + CHUNK_WORDS + LONGEST - 1].copy()
            on[-1] = False
            for r, transducer, places in shard_transducers(words.hash[part], on, min(CHUNK_WORDS, len(cuts) - a), ranges):
                names = b"\n".join(data[words.start[a + i]:words.end[a + i]].tobytes().lower() for i in places)
                yield {"lang": lang, "part": r, "automaton": pickle.dumps(transducer, 5), "words": names}


def _shards(ranges: int):
    """Turn the texts of a partition into transducers, language by language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                own = held.setdefault(lang, [0])
                own[0] += texts.nbytes
                own.append(texts)
                if own[0] >= CHUNK_BYTES:
                    yield from rows(lang, held.pop(lang))
        for lang, own in held.items():
            yield from rows(lang, own)

    def rows(lang: str, own: list) -> Iterator[pa.RecordBatch]:
        for row in _chunk_rows(lang, pa.concat_arrays([t.cast(pa.large_string()) for t in own[1:]]), ranges):
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("lang", pa.string()), ("part", pa.int32()), ("automaton", pa.binary()), ("words", pa.binary())]))

    return run


def _united(least: int):
    """Unite the transducers of each range, and keep the words of frequent phrases and the number of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = held.setdefault((row["lang"], row["part"]), [[], {}, 0])
                part = pickle.loads(row["automaton"])
                own[0].append(part)
                own[1].update(zip(part.symbol[0][part.weight[0] > 0].tolist(), row["words"].split(b"\n"), strict=False))
                own[2] += sum(map(len, part.symbol))
                if own[2] > HELD_ARCS:
                    own[0] = [union(own[0])]
                    own[2] = 0
        for (lang, part), (parts, names, _) in held.items():
            whole = union(parts)
            kept = pruned(whole, least)
            own = kept.symbol[0][kept.weight[0] >= least]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang]), pa.array([part], pa.int32()), pa.array([int(whole.weight[0].sum())], pa.int64()),
                pa.array([pickle.dumps(kept, 5)], pa.binary()), pa.array([own.view(np.int64).tolist()], pa.list_(pa.int64())),
                pa.array([[names[s].decode("utf-8", "replace") for s in own.tolist()]], pa.list_(pa.string()))],
                names=["lang", "part", "n", "automaton", "symbols", "words"])

    return run


def _questions(ranges: int):
    """The phrases of two words or more, each with the parts whose counts its score needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                t = pickle.loads(row["automaton"])
                one = np.repeat(t.symbol[0], t.arcs[0])
                up = np.repeat(np.arange(len(one)), t.arcs[1])
                none = np.zeros(len(one), dtype=np.uint64)
                pairs, triples = (one, t.symbol[1], none), (one[up], t.symbol[1][up], t.symbol[2])
                for phrase, count, cuts in ((pairs, t.weight[1], [((0, None), (1, None))]), (triples, t.weight[2], [((0, None), (1, 2)), ((0, 1), (2, None))])):
                    for cut, sides in enumerate(cuts):
                        for side, (i, j) in enumerate(sides):
                            if len(count):
                                a, b = phrase[i], phrase[j] if j else np.zeros(len(count), dtype=np.uint64)
                                yield pa.RecordBatch.from_pydict({
                                    "lang": pa.array([row["lang"]] * len(count)), "part": pa.array(prefix_range(a, b, ranges), pa.int32()),
                                    "a": a.view(np.int64), "b": b.view(np.int64), **{s: p.view(np.int64) for s, p in zip(SYMBOLS, phrase, strict=True)},
                                    "count": count.astype(np.int64), "asked": pa.array([2 * cut + side] * len(count), pa.int32())})

    return run


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by range: its transducer, then the parts to be read by it."""
    transducer = None
    for batch in batches:
        cut = [i for i, a in enumerate(batch["automaton"].is_valid().to_pylist()) if a]
        for start, stop in zip([0, *cut], [*cut, len(batch)], strict=True):
            rows = batch.slice(start, stop - start)
            if len(rows) and rows["automaton"][0].is_valid:
                transducer, rows = pickle.loads(rows["automaton"][0].as_py()), rows.slice(1)
            if len(rows):
                a, b = (rows[c].to_numpy(zero_copy_only=False).view(np.uint64) for c in ("a", "b"))
                yield rows.select(["lang", *SYMBOLS, "count", "asked"]).append_column("found", pa.array(weights_of(transducer, a, b)))


def _scored(united: DataFrame, ranges: int) -> DataFrame:
    """Every frequent phrase with the counts ``l`` and ``r`` of its parts at the cut that scores lowest."""
    fields = ", ".join(f"{c} long" for c in SYMBOLS)
    asked = united.select("lang", "automaton").mapInArrow(
        _questions(ranges), f"lang string, part int, a long, b long, {fields}, count long, asked int")
    asked = asked.withColumn("copy", F.pmod(F.xxhash64(*SYMBOLS), F.lit(COPIES)).cast("int"))
    automata = united.select("lang", "part", "automaton", F.explode(F.array(*map(F.lit, range(COPIES)))).alias("copy"))
    keys = ["lang", "part", "copy"]
    answers = asked.unionByName(automata, allowMissingColumns=True).repartition(*keys).sortWithinPartitions(
        *keys, F.col("automaton").isNull()).select("automaton", "lang", "a", "b", *SYMBOLS, "count", "asked").mapInArrow(
        _answers, f"lang string, {fields}, count long, asked int, found long")
    sides = [F.max(F.when(F.col("asked") == i, F.col("found"))).alias(f"p{i}") for i in range(2 * (LONGEST - 1))]
    phrases = answers.groupBy("lang", *SYMBOLS).agg(F.max("count").alias("a"), *sides)

    def cut(i: int) -> Column:
        exact = [f"cast({c} as decimal(15, 0))" for c in ("a", f"p{2 * i}", f"p{2 * i + 1}")]
        score = F.expr(f"(1000000 * ({exact[0]} * {exact[0]})) div ({exact[1]} * {exact[2]})")
        return F.when(F.col(f"p{2 * i}").isNotNull(), F.struct(
            score.alias("score"), F.lit(i + 1).alias("k"), F.col(f"p{2 * i}").alias("l"), F.col(f"p{2 * i + 1}").alias("r")))

    return phrases.withColumn("cut", F.least(*[cut(i) for i in range(LONGEST - 1)])).select("lang", *SYMBOLS, "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, most: int = 2000,
                 inside: float = 0.5, ranges: int | None = None) -> DataFrame:
    """The ``most`` best phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are cut at ``.,;:!?`` and line ends; words are what blanks separate,
    with A-Z lower-cased.  Phrases have two or three words and at least
    ``least`` occurrences ``a`` (overlaps included).  Cut in two, a phrase's
    score is a million times a*a / (l*r), rounded down, with the counts of its
    parts; the cut with the lowest score counts, the first on a tie.  A phrase
    is left out if a longer one of at least ``inside`` times its count holds
    it.  Order is by score, then count, then phrase; ``n`` is the number of
    words of the language.

    A null language is ``und``.  Null and empty texts have no words; repeated
    rows count as often as they come; other columns are not read.  Words are
    told apart by 64-bit hashes.  ``ranges`` (the shuffle width unless given)
    is the number of tasks that hold the counts.
    """
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text")).filter("text is not null")
    united = stored(texts.mapInArrow(_shards(ranges), "lang string, part int, automaton binary, words binary").repartition("lang", "part").mapInArrow(
        _united(least), "lang string, part int, n long, automaton binary, symbols array<long>, words array<string>"), "collocations")
    scored = stored(_scored(united, ranges), "collocations")

    longer = scored.filter("s3 != 0").select("lang", F.explode(F.array(F.struct("s1", "s2"), F.struct(
        F.col("s2").alias("s1"), F.col("s3").alias("s2")))).alias("pair"), "a").groupBy("lang", "pair.s1", "pair.s2").agg(F.max("a").alias("longer"))
    kept = scored.join(longer.withColumn("s3", F.lit(0).cast("long")), ["lang", *SYMBOLS], "left").filter(
        "longer is null or longer < a * " + repr(float(inside)))
    order = [F.col("score").desc(), F.col("a").desc()]
    best = kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= most)

    names = stored(united.select("lang", F.explode(F.arrays_zip("symbols", "words")).alias("w")).select("lang", "w.symbols", "w.words"), "collocations")
    for i, s in enumerate(SYMBOLS):
        best = join_measured(best, names.select("lang", F.col("symbols").alias(s), F.col("words").alias(f"w{i}")), ["lang", s], "left", BROADCAST_BYTES)
    totals = united.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = best.withColumn("phrase", F.concat_ws(" ", *[f"w{i}" for i in range(LONGEST)])).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")).filter(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
