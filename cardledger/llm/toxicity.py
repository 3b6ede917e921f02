"""Toxicity scored clause by clause with a small weighted grammar.

Every word is read as a symbol: insult, threat, target, negation, reported
speech or other.  One finite-state machine per kind of context follows the
symbols of a clause and weighs what is said: an insult aimed at somebody counts
in full, a lone one, a negated or a quoted one for less, and a threat needs a
target.  The machines run composed, as one.  The insults themselves, whole
words or word beginnings, are learned from labelled documents, so languages
with rich endings need no word list.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import bounded_sample

# Words that set the context of a clause, in the languages of the corpus.
TARGET = "you your yours yourself vous toi dich dir euch usted ustedes".split()
NEGATION = "not never isn't aren't don't nicht kein keine pas jamais nunca".split()
REPORTED = "said says called wrote quoted reported sagte schrieb dit écrit dijo escribió".split()
THREAT = "kill murder stab shoot strangle töten umbringen tuer matar".split()
THREAT_WEIGHT = 0.8
# Deviations by which a mark's share of toxic texts may be off (a 95% bound).
DEVIATIONS = 1.96

TOKENS = re.compile(r"[^\W_]+(?:['’][^\W_]+)?|[.!?;\n]")
BREAKS = frozenset(".!?;\n")
# Words remembered per task; the memory starts anew when it is full.
REMEMBERED = 200_000

# Each machine: (state, symbol) -> (next state, weight of what the symbol says); anything else keeps the state at weight 1.
AIMED = {(0, "insult"): (0, 0.75), (0, "threat"): (1, 0.1), (0, "target"): (2, 1.0), (1, "target"): (2, 1.0), (1, "threat"): (1, 0.1)}
NEGATED = {(0, "negation"): (3, 1.0)} | {(s, "negation"): (3, 1.0) for s in (1, 2, 3)} | {
    (s, kind): (s - 1, 0.5 if kind in ("insult", "threat") else 1.0) for s in (1, 2, 3) for kind in ("insult", "threat", "target", "other", "reported")}
QUOTED = {(0, "reported"): (1, 1.0), (1, "insult"): (1, 0.6), (1, "threat"): (1, 0.6)}


class Composed:
    """Machines that read the same symbols and multiply their weights."""

    def __init__(self, *machines: dict):
        self.machines, self.start, self.steps = machines, (0,) * len(machines), {}

    def step(self, state: tuple, symbol: str) -> tuple[tuple, float]:
        if (state, symbol) not in self.steps:
            weight, after = 1.0, []
            for s, machine in zip(state, self.machines, strict=True):
                s, w = machine.get((s, symbol), (s, 1.0))
                weight, after = weight * w, [*after, s]
            self.steps[state, symbol] = tuple(after), weight
        return self.steps[state, symbol]


@dataclass
class Grammar:
    """Learned insults with the chance that a document holding one is toxic."""

    words: dict[str, float]
    stems: dict[str, float]
    known: dict[str, tuple[str, float]] = field(default_factory=dict)
    machine: Composed = field(default_factory=lambda: Composed(AIMED, NEGATED, QUOTED))

    def read(self, word: str) -> tuple[str, float]:
        """The word's symbol and weight."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            weight = max([self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in range(STEM[0], min(len(word), STEM[1]) + 1))])
            kinds = (("break", BREAKS), ("threat", THREAT), ("target", TARGET), ("negation", NEGATION), ("reported", REPORTED))
            self.known[word] = ("insult", weight) if weight else next(((k, THREAT_WEIGHT) for k, all_ in kinds if word in all_), ("other", 0.0))
        return self.known[word]

    def clause(self, symbols: list[tuple[str, float]]) -> float:
        """Chance that a clause is toxic: at least one of its insults and threats is meant."""
        state, clean = self.machine.start, 1.0
        for symbol, chance in symbols:
            state, weight = self.machine.step(state, symbol)
            if symbol in ("insult", "threat"):
                clean *= 1 - chance * weight
        if state[0] == 2 and any(s == "threat" for s, _ in symbols):
            clean *= 1 - THREAT_WEIGHT
        return 1 - clean

    def score(self, text: str | None) -> float:
        """From 0 to 1; 0 for null and empty texts and those without insults or threats."""
        clean, clause, telling = 1.0, [], False
        for word in TOKENS.findall((text or "").lower()):
            symbol = self.known.get(word) or self.read(word)
            if symbol[0] == "break":
                if telling:
                    clean *= 1 - self.clause(clause)
                clause, telling = [], False
            else:
                clause.append(symbol)
                telling = telling or symbol[0] in ("insult", "threat")
        return 1 - clean * (1 - self.clause(clause) if telling else 1)


# Shortest and longest word beginning that can be learned.
STEM = (4, 9)


def _marks(word: str) -> list[str]:
    """The whole word (ending in ``$``) and its beginnings."""
    return [word + "$", *(word[:n] for n in range(STEM[0], min(len(word), STEM[1]) + 1))]


def _surely(toxic: int, clean: int) -> float:
    """The toxic share that these counts prove at least (Wilson's lower bound)."""
    texts = toxic + clean
    share, z = toxic / texts, DEVIATIONS ** 2 / texts
    return (share + z / 2 - math.sqrt(z * (share * (1 - share) + z / 4))) / (1 + z)


def learn_insults(texts: Iterator[tuple[str, bool]], least_docs: int = 3, least_share: float = 0.3, times: int = 3) -> dict[str, float]:
    """Words and beginnings that set toxic texts apart, with their precision.

    A mark must surely be toxic in ``least_share`` of its texts.  One that is
    often innocent has a low precision, so it takes several of them to make a
    text toxic.  The mark that explains most toxic texts comes first, with the root
    of its precision as weight; texts explained ``times`` over no longer count, marks
    with fewer than ``least_docs`` texts left are passed over, and so are those
    that begin, or begin with, one already found.  Near copies count once, so a
    text copied many times does not turn its other words into insults.
    """
    toxic, clean, copies = [], [], set()
    for text, bad in texts:
        words = {w for w in TOKENS.findall(text.lower()) if w not in BREAKS}
        if not bad:
            clean.append(words)
            continue
        least = [min((zlib.crc32(w.encode(), seed), w) for w in words)[1] for seed in (1, 2, 3, 4)] if words else []
        bands = {("a", *least[:2]), ("b", *least[2:])}
        if words and not bands & copies:
            toxic.append({m for w in words for m in _marks(w)})
        copies |= bands
    holders = defaultdict(list)
    for i, marks in enumerate(toxic):
        for m in marks:
            holders[m].append(i)
    holders = {m: at for m, at in holders.items() if len(at) >= least_docs}
    innocent, telling = Counter(), {}
    for words in clean:
        for w in words:
            if w not in telling:
                telling[w] = [m for m in _marks(w) if m in holders]
        innocent.update({m for w in words for m in telling[w]})
    precision = {m: (len(at) + 0.5) / (len(at) + innocent[m] + 1) for m, at in holders.items() if _surely(len(at), innocent[m]) >= least_share}
    wanted, found = [times] * len(toxic), {}
    queue = [(-len(holders[m]) * math.sqrt(share), -len(m), m) for m, share in precision.items()]
    heapq.heapify(queue)
    while queue:
        gain, length, mark = heapq.heappop(queue)
        now = sum(wanted[i] > 0 for i in holders[mark])
        if now < least_docs:
            continue
        value = now * math.sqrt(precision[mark])
        if value < -gain:
            heapq.heappush(queue, (-value, length, mark))
            continue
        stem = mark.rstrip("$")
        if any(stem.startswith(f.rstrip("$")) or f.startswith(stem) for f in found):
            continue
        found[mark] = precision[mark]
        for i in holders[mark]:
            wanted[i] -= 1
    return found


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> Grammar:
    """Learn from documents ``(doc_id, text)`` with labels ``(doc_id, toxic)``.

    About ``sample_rows`` labelled documents are gathered in one task, the bound
    on its work; what it returns is a short word list.  Null texts and labels
    are left out; without labels no insult is known.
    """
    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = learn_insults((t, bad) for b in batches for t, bad in zip(b["text"].to_pylist(), b["toxic"].to_pylist(), strict=True))
        yield pa.RecordBatch.from_pydict({"mark": pa.array(list(found), pa.string()), "weight": pa.array(list(found.values()), pa.float64())})

    chosen = bounded_sample(labels.filter("toxic is not null"), "doc_id", sample_rows).select("doc_id", (F.col("toxic").cast("int") > 0).alias("toxic"))
    rows = docs.select("doc_id", "text").filter("text is not null").join(chosen, "doc_id").select("doc_id", "text", "toxic")
    ordered = rows.repartition(1).sortWithinPartitions("doc_id", "text", "toxic")  # the same insults, however the rows arrive
    marks = {r["mark"]: r["weight"] for r in ordered.mapInArrow(learned, "mark string, weight double").collect()}
    return Grammar({m[:-1]: w for m, w in marks.items() if m.endswith("$")}, {m: w for m, w in marks.items() if not m.endswith("$")})


def with_toxicity(docs: DataFrame, grammar: Grammar, column: str = "score") -> DataFrame:
    """``docs`` plus each text's score, from 0 to 1; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((grammar.words, grammar.stems))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Grammar(*shared.value)
        for texts in batches:
            yield texts.map(own.score).astype(float) if len(texts) else pd.Series([], dtype=float)

    return docs.withColumn(column, scored("text"))
