"""Text quality by a generalised additive model with pairwise interactions.

A document is described by a dozen plain figures of its whole text. The model
is a sum of lookup tables, one per figure and one per interacting pair of
figures, learnt by boosting: shallow trees on one figure after another, round
after round, each adding a small step to that figure's table. Scoring bins the
figures and adds up table entries for whole batches at once, and the tables
can be read to see what the model holds against a text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.labelled import labelled_sample

FEATURES = (
    "log_words", "word_length", "distinct_words", "repeated_neighbours", "upper_case", "digits",
    "symbols", "exclamations", "sentence_marks", "words_per_line", "distinct_lines", "non_ascii",
)
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def describe(text: str | None) -> list[float]:
    """The figures named in ``FEATURES``; all 0 for NULL or a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    lines = [line for line in data.split(b"\n") if line]
    n, size = len(words), sum(map(len, words))
    return [
        np.log1p(n),
        size / n,
        len(set(words)) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        upper / max(1, upper + lower),
        counts[48:58].sum() / size,
        counts[_SYMBOLS].sum() / size,
        counts[33] / n,
        (counts[46] + counts[44]) / n,
        np.log1p(n / max(1, len(lines))),
        len(set(lines)) / max(1, len(lines)),
        counts[128:].sum() / size,
    ]


def _gain(grad: np.ndarray, hess: np.ndarray, ridge: float) -> np.ndarray:
    return grad**2 / (hess + ridge)


def _tree(grad: np.ndarray, hess: np.ndarray, depth: int, ridge: float) -> np.ndarray:
    """Step per bin of a tree that cuts the bins where the loss falls most."""
    step = np.full(len(grad), -grad.sum() / (hess.sum() + ridge))
    if depth and len(grad) > 1:
        left, mass = np.cumsum(grad)[:-1], np.cumsum(hess)[:-1]
        gains = _gain(left, mass, ridge) + _gain(grad.sum() - left, hess.sum() - mass, ridge)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(grad.sum(), hess.sum(), ridge) + 1e-9:
            step[:cut] = _tree(grad[:cut], hess[:cut], depth - 1, ridge)
            step[cut:] = _tree(grad[cut:], hess[cut:], depth - 1, ridge)
    return step


def _quadrants(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Loss reduction and step per cell of the best pair of cuts, one on each axis."""
    g, h = (m.cumsum(0).cumsum(1) for m in (grad, hess))

    def corners(c: np.ndarray) -> np.ndarray:
        inner, row, column = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([inner, row - inner, column - inner, c[-1, -1] - row - column + inner])

    sums, masses = corners(g), corners(h)
    gains = _gain(sums, masses, ridge).sum(axis=0)
    i, j = np.unravel_index(int(np.argmax(gains)), gains.shape)
    steps = -sums[:, i, j] / (masses[:, i, j] + ridge)
    table = np.empty_like(grad)
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :] = steps[0], steps[1]
    table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = steps[2], steps[3]
    return float(gains[i, j] - _gain(g[-1, -1], h[-1, -1], ridge)), table


@dataclass
class AdditiveModel:
    """Lookup tables over binned figures; ``score`` adds them up to a probability."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    rows: int = 0  # that it was fitted on

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[
                np.searchsorted(self.coarse[a], x[:, a], side="right"),
                np.searchsorted(self.coarse[b], x[:, b], side="right"),
            ]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, interactions: int = 6, bins: int = 32
) -> AdditiveModel:
    """Boost the tables on rows ``x`` with labels ``y`` (0 or 1).

    Without rows every score is 0.5; with labels of one kind it is close to it.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else c for c in x.T]
    coarse = [np.unique(np.quantile(c, np.linspace(0, 1, 9)[1:-1])) if len(c) else c for c in x.T]
    model = AdditiveModel(start, cuts, [np.zeros(len(c) + 1) for c in cuts], coarse, rows=len(y))
    if not 0 < y.sum() < len(y):
        return model
    margin, ridge = np.full(len(y), start), 5.0
    fine = [np.searchsorted(c, column, side="right") for c, column in zip(cuts, x.T)]

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return p - y, p * (1 - p)

    for _ in range(rounds):
        for table, at in zip(model.tables, fine):
            grad, hess = (np.bincount(at, v, len(table)) for v in slopes())
            step = rate * _tree(grad, hess, 2, ridge)
            table += step
            margin += step[at]

    wide = [np.searchsorted(c, column, side="right") for c, column in zip(coarse, x.T)]

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
        return wide[a] * shape[1] + wide[b], shape

    def best(a: int, b: int) -> tuple[float, np.ndarray]:
        at, shape = cells(a, b)
        grad, hess = (np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in slopes())
        return _quadrants(grad, hess, ridge)

    able = [f for f in range(x.shape[1]) if len(coarse[f])]
    ranked = sorted(combinations(able, 2), key=lambda pair: -best(*pair)[0])
    model.pairs = {pair: np.zeros(cells(*pair)[1]) for pair in ranked[:interactions]}
    for _ in range(rounds // 3):
        for pair, table in model.pairs.items():
            step = rate * best(*pair)[1]
            table += step
            margin += step.ravel()[cells(*pair)[0]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> AdditiveModel:
    """Fit on the figures of at most ``rows`` labelled documents; texts stay on the executors."""

    @F.pandas_udf("array<double>")
    def figures(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t) for t in texts], dtype=object)

    sample = labelled_sample(docs, labels, label, rows).select(figures("text").alias("x"), "label").toPandas()
    sample = sample.iloc[sorted(range(len(sample)), key=lambda i: (*sample["x"][i], sample["label"][i]))]
    x = np.array(sample["x"].tolist(), float).reshape(-1, len(FEATURES))
    return fit(x, sample["label"].to_numpy(float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Score of a text column, 0 to 1; NULL and empty texts score like a text of no words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = [describe(t) for t in texts]
        return pd.Series(model.score(np.array(rows, float).reshape(-1, len(FEATURES))))

    return score(text)
