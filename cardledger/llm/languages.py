"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed character n-grams.  The weights of the
model are learned by follow-the-regularised-leader with an elastic-net penalty,
which leaves most of them at zero, and the scores are then calibrated by a
temperature fitted on examples the model has not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.common import bounded_sample
from cardledger.llm.features import gram_counts, scaled

BITS = 13
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Everything a task needs to name a text's language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, counts = gram_counts(text, BITS)
        odds = softmax(scaled(counts, self.idf[at]) @ self.weights[at] / self.temperature)
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The IDF of every bucket over all ``texts``; only one count per bucket reaches the driver."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, seen = 0, np.zeros(1 << BITS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[gram_counts(text, BITS)[0]] += 1
                docs += 1
        if docs:
            yield pa.RecordBatch.from_pydict({"bucket": np.arange(-1, 1 << BITS), "n": np.r_[docs, seen]})

    rows = texts.select("text").mapInArrow(partial, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 + (1 << BITS))
    counts[rows["bucket"].to_numpy() + 1] = rows["n"].to_numpy()
    return np.log((1 + counts[0]) / (1 + counts[1:])) + 1


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, epochs: int, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights ``(buckets, classes)`` after ``epochs`` passes, one update per example."""
    z, n = np.zeros((1 << BITS, classes)), np.zeros((1 << BITS, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x, label = examples[i]
            w = solved(z[at], n[at])
            error = softmax(x @ w)
            error[label] -= 1
            step = x[:, None] * error
            more = n[at] + step * step
            z[at] += step - (np.sqrt(more) - np.sqrt(n[at])) / alpha * w
            n[at] = more
    return solved(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the right labels are likeliest."""
    options = np.geomspace(0.05, 10, 80)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in options]
    return float(options[int(np.argmin(loss))])


def train(docs: DataFrame, sample_rows: int = 4_000, epochs: int = 3) -> LanguageModel:
    """Learn from rows ``(doc_id, text, lang)``; those without text or language are left out.

    IDF counts cover all rows.  The weights are fitted on the driver to about
    ``sample_rows`` rows, the same number for each language, of which only the
    hashed counts (at most ``2**BITS`` each) are fetched.  Every fifth of them
    is kept for the temperature.
    """
    rows = docs.filter("text is not null and lang is not null")
    idf = inverse_frequencies(rows)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_counts(t, BITS) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang": batch.column("lang"),
                "at": pa.array([g[0].astype(np.int32) for g in grams], pa.list_(pa.int32())),
                "n": pa.array([g[1].astype(np.int32) for g in grams], pa.list_(pa.int32()))})

    sample = bounded_sample(rows, "doc_id", sample_rows, per="lang").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").mapInArrow(
        counted, "doc_id long, lang string, at array<int>, n array<int>").toPandas().sort_values("doc_id")
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], idf, np.zeros((1 << BITS, 0)), 1.0)
    examples = [(np.asarray(at), scaled(np.asarray(n), idf[np.asarray(at)]), languages.index(lang))
                for lang, at, n in zip(sample["lang"], sample["at"], sample["n"], strict=True)]
    kept = examples[::5] if len(examples) >= 50 else examples
    weights = follow_the_leader([e for i, e in enumerate(examples) if i % 5 or len(examples) < 50], len(languages), epochs)
    scores = np.array([x @ weights[at] for at, x, _ in kept])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, np.array([y for *_, y in kept])))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from the text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def named(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", named("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")
