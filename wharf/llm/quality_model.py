"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics.  Both classes get a mean and a
covariance from sums over all labelled rows; the covariances shrink towards the pooled one and
its diagonal.  A score is the probability from the difference of the two Gaussian log densities,
whose Mahalanobis distances come from Cholesky factors computed once.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the pooled covariance in each class's, and of the diagonal in the result.
TO_POOLED, TO_DIAGONAL = 0.1, 0.05
SIGNS = {"letters": b"abcdefghijklmnopqrstuvwxyz", "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
         "symbols": b"#*$%&<>@=~^_\\{}[]", "bars": b"|", "shouts": b"!?", "stops": b".,;:"}
N_STATISTICS = len(SIGNS) + 6


def statistics(text: str | None) -> list[float]:
    """Logarithms of rates of character kinds, of repetition and of word length; a null text is empty."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n, size = len(words), len(text)
    repeated = sum(map(operator.eq, words, words[1:]))
    rate = lambda part, whole: float(np.log((part + 0.5) / (whole + 10.0)))
    return [*(rate(counts[list(kind)].sum(), size) for kind in SIGNS.values()), float(np.log1p(n)), rate(size, n),
            rate(repeated, n), rate(len(set(words)), n), rate(len(lines) - len(set(lines)), len(lines)), rate(len(lines), n)]


def statistics_of(text: str) -> Column:
    """The statistics of a text column."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(statistics, na_action=None)

    return measure(F.col(text))


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log weights of both classes."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        away = np.einsum("cij,ncj->nci", self.factors, vectors[:, None, :] - self.means)
        density = self.offsets - 0.5 * (away**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[:, 0] - density[:, 1], -500, 500)))


def fit(labelled: DataFrame, vector: str, label: str) -> Discriminant | float:
    """The discriminant of ``labelled``, from two rows of sums that Spark adds up over all of it.

    With under two rows in a class there is no covariance: the result is then the share of class
    1, or 0.5 without any rows, as everyone's score.
    """
    x = [F.col(vector)[i] for i in range(N_STATISTICS)]
    pairs = [(i, j) for i in range(N_STATISTICS) for j in range(i + 1)]
    sums = (labelled.groupBy(F.col(label).cast("int").alias("_c"))
                    .agg(F.count("*").alias("_n"), F.array(*[F.sum(c) for c in x]).alias("_s"),
                         F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("_q")).collect())
    by_class = {r["_c"]: r for r in sums}
    n = np.array([by_class[c]["_n"] if c in by_class else 0 for c in (0, 1)], float)
    if n.min() < 2:
        return float(n[1] / n.sum()) if n.sum() else 0.5
    means = np.array([by_class[c]["_s"] for c in (0, 1)]) / n[:, None]
    scatter = np.zeros((2, N_STATISTICS, N_STATISTICS))
    for c in (0, 1):
        for (i, j), q in zip(pairs, by_class[c]["_q"]):
            scatter[c, i, j] = scatter[c, j, i] = q
        scatter[c] -= n[c] * np.outer(means[c], means[c])
    pooled = scatter.sum(axis=0) / n.sum()
    covariance = (1 - TO_POOLED) * scatter / n[:, None, None] + TO_POOLED * pooled
    level = np.diag(np.diag(pooled)) + 1e-3 * np.eye(N_STATISTICS)
    cholesky = np.linalg.cholesky((1 - TO_DIAGONAL) * covariance + TO_DIAGONAL * level)
    spread = np.log(np.diagonal(cholesky, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(cholesky), np.log(n / n.sum()) - spread)


def score_with(model: Discriminant | float, vector: str) -> Column:
    """Score column of a fitted model."""
    if isinstance(model, float):
        return F.lit(model)

    @F.pandas_udf("double")
    def score(vectors: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(vectors)) if len(vectors) else [], dtype=float)

    return score(F.col(vector))
