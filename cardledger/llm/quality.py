"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: one set of weights over hashed text gives a single
score, and ordered thresholds cut that score into grades.  The result is an
expected grade and the probability of reaching a wanted one.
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


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class GradeModel:
    """``thresholds[k]`` lies between ``grades[k]`` and ``grades[k + 1]``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, text: str | None) -> np.ndarray:
        """The chance of each grade above the lowest or a better one; empty and null texts get the lowest grade."""
        if not text or text.isspace():
            return np.zeros(len(self.thresholds))
        at, counts = gram_counts(text, BITS, fold_case=False)
        return sigmoid(scaled(counts) @ self.weights[at] - self.thresholds)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int, epochs: int = 12, rate: float = 0.5,
        l2: float = 1e-6) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds by adaptive gradient steps on the likelihood of ``grades`` (0 to ``levels - 1``)."""
    weights, seen = np.zeros(1 << BITS), np.full(1 << BITS, 1e-6)
    shares = np.clip(np.cumsum(np.bincount(grades, minlength=levels))[:-1] / len(grades), 0.01, 0.99)
    cuts, cut_seen = np.maximum.accumulate(np.log(shares / (1 - shares))), np.full(levels - 1, 1.0)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, x = examples[i]
            grade, under = grades[i], sigmoid(cuts - x @ weights[at])
            # P(grade) = P(at most grade) - P(at most grade - 1)
            upper, lower = (under[grade] if grade < levels - 1 else 1.0), (under[grade - 1] if grade else 0.0)
            chance = max(upper - lower, 1e-9)
            up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
            step = x * (up - down) + l2 * weights[at]
            seen[at] += step * step
            weights[at] -= rate * step / np.sqrt(seen[at])
            for k, g in ((grade, -up), (grade - 1, down)):
                if 0 <= k < levels - 1:
                    cut_seen[k] += g * g
                    cuts[k] -= rate * g / np.sqrt(cut_seen[k])
            cuts = np.maximum.accumulate(cuts)
    return weights, cuts


def train(docs: DataFrame, ratings: DataFrame, sample_rows: int = 6_000) -> GradeModel:
    """Learn from documents ``(doc_id, text)`` with ratings ``(doc_id, grade)``.

    The model is fitted on the driver to about ``sample_rows`` rated documents,
    of which only the hashed counts (at most ``2**BITS`` each) are fetched.
    Null texts and grades are left out.
    """
    rated = bounded_sample(ratings.filter("grade is not null"), "doc_id", sample_rows)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_counts(t, BITS, fold_case=False) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "grade": batch.column("grade"),
                "at": pa.array([g[0].astype(np.int32) for g in grams], pa.list_(pa.int32())),
                "n": pa.array([g[1].astype(np.int32) for g in grams], pa.list_(pa.int32()))})

    rows = docs.select("doc_id", "text").filter("text is not null").join(rated.select("doc_id", "grade"), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("grade").cast("double").alias("grade"))
    sample = rows.mapInArrow(counted, "doc_id long, grade double, at array<int>, n array<int>").toPandas().sort_values(["doc_id", "grade"])
    grades, own = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades if len(grades) else np.zeros(1), np.zeros(1 << BITS), np.zeros(0))
    examples = [(np.asarray(at), scaled(np.asarray(n))) for at, n in zip(sample["at"], sample["n"], strict=True)]
    return GradeModel(grades, *fit(examples, own, len(grades)))


def grade(docs: DataFrame, model: GradeModel, wanted: float | None = None) -> DataFrame:
    """``(doc_id, expected_grade, tail_probability)`` for every row.

    ``tail_probability`` is the chance of the grade ``wanted`` (the best one by
    default) or a better one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    level = len(model.grades) - 1 if wanted is None else int(np.searchsorted(model.grades, wanted))

    @F.pandas_udf("expected_grade double, tail_probability double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        odds = np.array([np.r_[1.0, m.reaches(t), 0.0] for t in texts]).reshape(len(texts), len(m.grades) + 1)
        return pd.DataFrame({"expected_grade": m.grades[0] + odds[:, 1:-1] @ np.diff(m.grades), "tail_probability": odds[:, level]})

    return docs.select("doc_id", graded("text").alias("g")).select("doc_id", "g.expected_grade", "g.tail_probability")
