"""Quality classifier: a regularised quadratic discriminant.

Each text becomes a vector of transformed statistics.  Every class gets a mean
and a covariance, shrunk towards the diagonal of the pooled one; a text's score
is the difference of its two log densities, computed from Mahalanobis distances
with Cholesky factors made once per model.

Null and empty texts have a vector like any other (no words, no characters), so
they get a score.  Labels other than 0 and 1, and null labels, teach nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewstar.llm.columns import with_computed

CHARACTER_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:",
                     b"\n", b" \t")
_CLASS_OF_BYTE = np.array([[b in members for members in CHARACTER_CLASSES] for b in range(256)],
                          dtype=np.float64)
N_STATISTICS = len(CHARACTER_CLASSES) + 7
#: Shares enter as log(share + SHARE_FLOOR): a few odd characters move a text little.
SHARE_FLOOR = 0.02


def text_statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text, whole."""
    words = text.split()
    n = max(len(words), 1)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = (counts @ _CLASS_OF_BYTE / max(len(text), 1)).tolist()
    lines = [line for line in text.split(b"\n") if line.strip()]
    tally = Counter(words)
    shares += [len(tally) / n, max(tally.values(), default=0) / n,
               len(set(zip(words, words[1:], words[2:]))) / max(n - 2, 1),
               len(set(lines)) / max(len(lines), 1)]
    return [math.log(s + SHARE_FLOOR) for s in shares] + [
        math.log1p(len(words)), math.log1p(len(text) / n), math.log1p(n / max(len(lines), 1))]


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor and the constant of the log density."""

    means: np.ndarray
    whitening: np.ndarray
    constants: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Between 0 and 1, rising with the likelihood of class 1."""
        density = [c - 0.5 * (((statistics - m) @ w.T) ** 2).sum(axis=1)
                   for m, w, c in zip(self.means, self.whitening, self.constants)]
        # Divided by their number, as the statistics of one text are far from independent.
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / statistics.shape[1], -500, 500)))


def fit_discriminant(labelled: DataFrame, text: str, label: str,
                     shrinkage: float = 0.05) -> Discriminant:
    """Learn from every labelled row.

    Tasks send sums of vectors and of their products, so what reaches the driver
    is two small matrices whatever the number of rows.  A class without rows takes
    the pooled mean and covariance.
    """
    vectors = with_vectors(labelled.where(F.col(label).isin(0, 1)), text, keep=[label])
    return discriminant_of_vectors(vectors, label, shrinkage)


def with_vectors(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` (or ``keep``) and ``vector``, each text's transformed statistics."""
    return with_computed(df, text, "vector array<double>",
                         lambda texts: [[text_statistics(t) for t in texts]], keep)


def discriminant_of_vectors(vectors: DataFrame, label: str, shrinkage: float = 0.05) -> Discriminant:
    """The same from rows of (label, vector)."""

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 + N_STATISTICS, 1 + N_STATISTICS))
        for batch in batches:
            for k in (0, 1):
                rows = batch["vector"][batch["label"] == k]
                if len(rows):
                    x = np.column_stack([np.ones(len(rows)), np.stack(rows.to_list())])
                    sums[k] += x.T @ x
        yield pd.DataFrame({"at": np.arange(sums.size), "total": sums.ravel()})

    found = (vectors.select(F.col(label).alias("label"), "vector")
             .where(F.col("label").isin(0, 1))
             .mapInPandas(moments, "at long, total double")
             .groupBy("at").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros(2 * (1 + N_STATISTICS) ** 2)
    for row in found:
        sums[row["at"]] = row["total"]
    sums = sums.reshape(2, 1 + N_STATISTICS, 1 + N_STATISTICS)

    def mean_and_covariance(s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(s[0, 0], 1)
        mean = s[0, 1:] / n
        return mean, s[1:, 1:] / n - np.outer(mean, mean)

    pooled_mean, pooled = mean_and_covariance(sums.sum(axis=0))
    target = np.diag(np.diag(pooled) + 1e-3)
    means, whitening, constants = [], [], []
    for s in sums:
        mean, covariance = mean_and_covariance(s) if s[0, 0] > 1 else (pooled_mean, pooled)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
        means.append(mean)
        whitening.append(np.linalg.inv(factor))
        prior = (s[0, 0] + 1) / (sums[:, 0, 0].sum() + 2)
        constants.append(math.log(prior) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whitening), np.array(constants))


def score_texts(df: DataFrame, text: str, model: Discriminant, keep: list[str] | None = None,
                name: str = "score") -> DataFrame:
    """``df`` (or the columns ``keep``) and each text's score."""
    return with_computed(df, text, f"{name} double", lambda texts: [text_scores(texts, model)], keep)


def text_scores(texts: list[bytes], model: Discriminant) -> list[float]:
    if not texts:
        return []
    return model.scores(np.array([text_statistics(t) for t in texts])).tolist()
