"""Spelling variants: words that differ from a much more frequent one by a letter.

The distinct words are put into two tries, one read from the front and one from
the back, and the nodes of both are numbered.  A pair (prefix node, suffix node)
then stands for a word with a gap.  Words that meet in a pair after skipping one
letter differ in that letter; a word that meets them without skipping any lacks
it.  So joining on pairs of integers finds exactly the words one letter apart.

Only nodes that lead to two words or more can join anything, so each word's
path through a trie ends at its last such node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import stored

# Letters of the words: A-Z, a-z and the accented Latin letters up to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Nodes up to this depth are numbered by their letters, deeper ones by counting;
# words that share a deeper node are numbered in one task.
SHALLOW = 3
ROWS_AT_ONCE = 10_000
# How a word takes part in a pair: without a gap, with a gap, or with a gap that
# starts a run of equal letters (only one gap of a run stands for a lost letter).
WHOLE, GAP, RUN_GAP = 2, 0, 1


def text_words(docs: DataFrame, text_col: str = "text", least: int = 7) -> DataFrame:
    """A row for each word of ``least`` letters or more, as column ``word`` beside the other columns.

    Words are maximal runs of letters with A-Z lower-cased; a null text has none.
    """
    words = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(f"([{LETTERS}]{{{least},}})"))
    return docs.select(*[c for c in docs.columns if c not in (text_col, "word")], F.explode(words).alias("word"))


def _shared(a: str, b: str | None) -> int:
    """How many letters two words share from the start."""
    depth = 0
    for x, y in zip(a, b or "", strict=False):
        if x != y:
            break
        depth += 1
    return depth


def _paths(words: Iterator[str], task: int) -> Iterator[list[int]]:
    """Sorted words: for each the numbers of its trie nodes from the root down, as far as other words share them."""
    last, path, before = task << 40, [], 0
    for word, following in pairwise(chain(words, [None])):
        after = _shared(word, following)
        path = path[:max(before, SHALLOW) + 1] if before >= SHALLOW else []
        for depth in range(len(path), min(len(word), max(SHALLOW, before, after)) + 1):
            if depth <= SHALLOW:
                path.append(~sum((ord(c) + 1) << (21 * i) for i, c in enumerate(word[:depth])))
            else:
                last += 1
                path.append(last)
        yield path
        before = after


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _twice(batches: Iterator[pa.RecordBatch]) -> tuple[Iterator[tuple], Iterator[str]]:
    """The rows, and their first column read one row ahead."""
    ahead: list[tuple] = []

    def keys() -> Iterator[str]:
        for row in _rows(batches):
            ahead.append(row)
            yield row[0]

    def rows() -> Iterator[tuple]:
        while ahead:
            yield ahead.pop(0)

    return rows(), keys()


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[int]]]:
    rows, keys = _twice(batches)
    for path in _paths(keys, TaskContext.get().partitionId()):
        yield next(rows), path


def _prefix_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each word's prefix nodes; words come sorted."""
    numbered = _numbered(batches)
    while part := list(islice(numbered, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([
            pa.array([row[0] for row, _ in part]), pa.array([row[1] for row, _ in part], pa.int64()),
            pa.array([path for _, path in part], pa.list_(pa.int64()))], names=["word", "n", "prefixes"])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pairs of a prefix and a suffix node of each word, with one letter between them or none; words come sorted by their end."""
    numbered = _numbered(batches)
    while part := list(islice(numbered, ROWS_AT_ONCE)):
        out: tuple[list, ...] = ([], [], [], [], [])
        for (_, word, n, prefixes), suffixes in part:
            for gap in (0, 1):
                rest = len(word) - gap
                places = range(max(0, rest - len(suffixes) + 1), min(rest, len(prefixes) - 1) + 1)
                out[0].extend(prefixes[i] for i in places)
                out[1].extend(suffixes[rest - i] for i in places)
                out[2].extend(WHOLE if not gap else GAP if i and word[i] == word[i - 1] else RUN_GAP for i in places)
                out[3].extend([n] * len(places))
                out[4].extend([word] * len(places))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (
            pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()), strict=True)], names=["prefix", "suffix", "kind", "n", "word"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for each word that has others one letter away.

    ``words`` has distinct ``word`` and their count ``n``.  ``best`` is the near
    word of largest count, the first in code-point order on a tie, as a struct
    of its negated count and the word.
    """
    front = words.select("word", "n").repartition(F.substring("word", 1, SHALLOW + 1)).sortWithinPartitions("word").mapInArrow(
        _prefix_nodes, "word string, n long, prefixes array<long>")
    back = front.select(F.reverse("word").alias("back"), "word", "n", "prefixes").repartition(
        F.substring("back", 1, SHALLOW + 1)).sortWithinPartitions("back")
    pairs = back.mapInArrow(_pairs, "prefix long, suffix long, kind int, n long, word string")
    # Members of a pair differ in one letter, so there are no more of them than letters in the alphabet.
    member = F.struct((-F.col("n")).alias("minus_n"), "word", "kind")
    groups = pairs.groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(member)).alias("all")).filter(F.size("all") > 1).select(
        F.filter("all", lambda m: m["kind"] != WHOLE).alias("gaps"), F.filter("all", lambda m: m["kind"] == RUN_GAP).alias("run_gaps"),
        F.get(F.filter("all", lambda m: m["kind"] == WHOLE), F.lit(0)).alias("whole"))

    def named(m: F.Column) -> F.Column:
        return F.when(m.isNotNull(), F.struct(m["minus_n"].alias("minus_n"), m["word"].alias("word")))

    def beside(m: F.Column) -> F.Column:
        other = F.get("gaps", F.when(F.get("gaps", F.lit(0))["word"] == m["word"], 1).otherwise(0))
        whole = F.when(m["kind"] == RUN_GAP, F.col("whole"))
        return F.struct(m["word"].alias("word"), (F.size("gaps") - 1 + whole.isNotNull().cast("int")).alias("near"),
                        F.least(named(other), named(whole)).alias("best"))

    lacking = F.when(F.col("whole").isNotNull(), F.array(F.struct(
        F.col("whole.word").alias("word"), F.size("run_gaps").alias("near"), named(F.get("run_gaps", F.lit(0))).alias("best"))))
    found = groups.select(F.explode(F.concat(F.transform("gaps", beside), F.coalesce(lacking, F.array()))).alias("m")).select("m.*")
    return found.filter("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following the forms ends.

    Each round doubles the steps taken.  Counts grow along a chain of forms, so
    there are few rounds.
    """
    state = stored(forms.select("word", F.col("form").alias("root")), "spellings")
    while True:
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = stored(state.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spellings")
        state = moved.drop("moved")
        if moved.filter("moved").isEmpty():
            return state


def spelling_variants(words: DataFrame, least: int = 7, seen: int = 2, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each distinct word of ``words``.

    ``words`` has a row per occurrence, in column ``word``.  Words of fewer than
    ``least`` letters or ``seen`` occurrences are left out, as are nulls.  Near
    words differ by exactly one inserted, deleted or replaced letter.  ``form``
    is the near word of largest count, the first in code-point order on a tie,
    if it occurs at least ``ratio`` times as often; ``root`` is where following
    forms from the word ends, the word itself without a form.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") >= seen) & (F.length("word") >= least))
    counted = stored(counted, "spellings")
    judged = counted.join(near_words(counted), "word", "left").withColumn("form_n", -F.col("best.minus_n"))
    fits = F.col("form_n") >= ratio * F.col("n")
    judged = stored(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.word")).alias("form"),
                                  F.when(fits, F.col("form_n")).alias("form_n")), "spellings")
    return judged.join(_roots(judged.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
