"""Toxicity by a support vector machine with a subsequence string kernel.

Two words are alike as far as they share subsequences of four letters, which
need not be adjacent: every letter skipped costs a factor. Letters put into an
insult, or left out of it, therefore weaken its match but do not hide it. The
beginning and end of a word count as letters; marks between letters are dropped, common digit substitutes are read as
letters, and single letters set apart are read as one word.

The machine is trained on labelled sentences. Labels are given for documents, so
a first machine, trained on words that mark toxic documents, picks the sentence
that makes each document most suspect: a word with its neighbours. These
sentences, labelled as their documents are, and the words train the final
machine. Nyström landmarks (a few hundred examples) stand in for the full kernel
matrix. As the kernel is a sum over subsequences, the trained machine folds into
one table of subsequence weights, which gives exactly the same decision values in
time linear in the text. A document's score is that of its most toxic word,
calibrated to a probability; words are scored once per batch however often they
occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.labelled import labelled_sample
from ledgerlake.llm.storage import stored

SPAN = 6
DECAY = 0.7
_OFFSETS = [(0, *rest) for rest in combinations(range(1, SPAN), 3)]
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
TABLE_BITS = 22
# Neighbours on either side of a word that make up a sentence to train on.
REACH = 2
# Letters of a word that examples to train on may have; scoring reads words whole.
LONGEST = 60
PIECE = 1 << 21
KEPT_WORDS = 400_000
# How many times as frequent in toxic documents as in clean ones an insult is.
INSULT_RATIO = 20

_MARK, _START, _END = 0, 1, 2
# Digits and signs that are read as the letters they resemble.
_RESEMBLES = dict(zip("013457@$", "oieastas"))


def _letter_classes(limit: int = 0x3000) -> np.ndarray:
    kinds = np.full(limit, _MARK, np.uint32)
    for code in range(limit):
        char = _RESEMBLES.get(chr(code), chr(code))
        if char.isalnum():
            kinds[code] = ord(char)
    return kinds


_CLASSES = _letter_classes()


def letters(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of lower-case words as numbers, between a start and an end each, and their lengths."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    kinds = np.where(codes < len(_CLASSES), _CLASSES[np.minimum(codes, len(_CLASSES) - 1)], codes)
    kinds, word = kinds[kinds != _MARK], word[kinds != _MARK]
    lengths = np.bincount(word, minlength=len(words)) + 2
    out = np.full(len(kinds) + 2 * len(words), _END, np.uint32)
    out[np.cumsum(lengths) - lengths] = _START
    out[np.arange(len(kinds)) + 2 * word + 1] = kinds
    return out, lengths


def spelled_out(words: list[str]) -> list[str]:
    """Words read from three or more single letters in a row."""
    lengths = bytes(min(len(w), 2) for w in words)
    found, at = [], lengths.find(b"\1\1\1")
    while at >= 0:
        end = at
        while end < len(words) and lengths[end] == 1:
            end += 1
        found.append("".join(words[at:end]))
        at = lengths.find(b"\1\1\1", end)
    return found


def read_pieces(text: str) -> Iterator[str]:
    """A text in pieces of PIECE characters at most, cut after white space where there is some."""
    at = 0
    while at < len(text):
        end = at + PIECE
        if end < len(text):
            end = max(text.rfind(" ", at, end), text.rfind("\n", at, end)) + 1 or end
        yield text[at:end]
        at = end


def subsequences(kinds: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each spacing of four letters inside a word: the words, table places and the weight."""
    word = np.repeat(np.arange(len(lengths)), lengths)
    parts = [kinds * factor for factor in _FACTORS]
    for last in range(3, SPAN):
        n = len(kinds) - last
        if n <= 0:
            return
        first = np.flatnonzero(word[:n] == word[last:])
        ends = parts[0][first] + parts[3][first + last]
        for _, a, b, end in _OFFSETS:
            if end == last:
                code = ends + parts[1][first + a] + parts[2][first + b]
                yield word[first], (code ^ (code >> np.uint32(15))) & np.uint32((1 << TABLE_BITS) - 1), DECAY ** (last + 1)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector of subsequences, all counted as different; at least 1 entry."""
    square = sum(np.maximum(lengths - o[-1], 0) * DECAY ** (2 * (o[-1] + 1)) for o in _OFFSETS)
    return np.sqrt(np.maximum(square, DECAY**8))


@dataclass
class ToxicWords:
    """Folded machine: weights of subsequences, and the calibration of document scores."""

    places: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    @cached_property
    def table(self) -> np.ndarray:
        table = np.zeros(1 << TABLE_BITS, np.float32)
        table[self.places] = self.weights
        return table

    def words(self, words: Sequence[str]) -> np.ndarray:
        """Decision value of each word."""
        kinds, lengths = letters(words)
        total = np.zeros(len(words))
        for word, places, weight in subsequences(kinds, lengths):
            total += weight * np.bincount(word, self.table[places], len(words))
        return total / _norms(lengths) + self.bias

    @cached_property
    def known(self) -> dict[str, float]:
        """Values of words met before; started anew when it grows large."""
        return {}

    def _most(self, pieces: list[list[str]]) -> list[float]:
        """The highest value among each list of words; new words are judged together."""
        pieces = [[*words, *spelled_out(words)] for words in pieces]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = [w for w in set().union(*pieces) if w not in self.known]
        if new:
            self.known.update(zip(new, self.words(new).tolist()))
        return [max(map(self.known.__getitem__, words), default=self.bias) for words in pieces]

    def documents(self, texts: Iterable[str | None]) -> np.ndarray:
        """Decision value of each text's most toxic word; long texts are read piece by piece."""
        values, waiting, size = [], [], 0

        def judge() -> None:
            for row, value in zip([row for row, _ in waiting], self._most([words for _, words in waiting])):
                values[row] = max(values[row], value)
            waiting.clear()

        for row, text in enumerate(texts):
            values.append(self.bias)
            for piece in read_pieces(text or ""):
                waiting.append((row, piece.lower().split()))
                size += len(piece)
                if size >= PIECE:
                    judge()
                    size = 0
        judge()
        return np.array(values, float)

    def sentence(self, text: str) -> str:
        """The most toxic word with REACH words on either side, each cut to LONGEST letters."""
        best, found = -np.inf, ""
        for piece in read_pieces(text):
            words = piece.lower().split()
            self._most([words])
            if words:
                at = max(range(len(words)), key=lambda i: self.known[words[i]])
                if self.known[words[at]] > best:
                    best, found = self.known[words[at]], " ".join(w[:LONGEST] for w in words[max(at - REACH, 0) : at + REACH + 1])
        return found

    def probability(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * values + self.offset, -30, 30)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("table", "known")}


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 20) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(steps):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside]
        new = np.linalg.solve(ridge + (a.T * c) @ a, (a.T * c) @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train(toxic: Sequence[str], clean: Sequence[str], landmarks: int = 256) -> ToxicWords:
    """Fit on lower-case words of either kind; without both, the machine finds nothing."""
    if not toxic or not clean:
        return ToxicWords(np.empty(0, np.uint32), np.empty(0, np.float32), -1.0)
    chosen = [*toxic[: landmarks * 3 // 4], *clean[: landmarks // 4]]
    found = []
    for words in (chosen, [*toxic, *clean]):
        kinds, lengths = letters(words)
        scale = 1 / _norms(lengths)
        rows, places, values = (
            np.concatenate(part)
            for part in zip(*[(word, p, w * scale[word]) for word, p, w in subsequences(kinds, lengths)])
        )
        found.append((rows, places, values))
    (rows, places, values), (all_rows, all_places, all_values) = found
    known, column = np.unique(places, return_inverse=True)
    basis = np.zeros((len(chosen), len(known)))
    np.add.at(basis, (rows, column), values)
    at = np.minimum(np.searchsorted(known, all_places), len(known) - 1)
    shared = known[at] == all_places
    kernel = np.zeros((len(toxic) + len(clean), len(chosen)))
    order = np.flatnonzero(shared)
    for part in np.array_split(order, len(order) // 200_000 + 1):
        first, last = (all_rows[part].min(), all_rows[part].max() + 1) if len(part) else (0, 0)
        for low in range(first, last, 2048):
            own = part[(all_rows[part] >= low) & (all_rows[part] < low + 2048)]
            block = np.zeros((min(2048, len(kernel) - low), len(known)))
            np.add.at(block, (all_rows[own] - low, at[own]), all_values[own])
            kernel[low : low + len(block)] += block @ basis.T
    size, turn = np.linalg.eigh(basis @ basis.T)
    root = turn[:, size > 1e-8] / np.sqrt(size[size > 1e-8])
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    cost = np.where(y > 0, len(y) / len(toxic), len(y) / len(clean)) * 0.5
    w = _svm(kernel @ root, y, cost)
    return ToxicWords(known, ((root @ w[:-1]) @ basis).astype(np.float32), float(w[-1]))


def calibrate(model: ToxicWords, values: np.ndarray, y: np.ndarray) -> None:
    """Logistic curve from decision value to probability, fitted by Newton steps."""
    x, w = np.stack([values, np.ones(len(values))], axis=1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 0.01 * w
        w = w - np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 0.01 * np.eye(2), slope)
    model.slope, model.offset = max(float(w[0]), 1e-3), float(w[1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 8_000, words: int = 20_000
) -> ToxicWords:
    """Fit on at most ``rows`` labelled documents and ``words`` of their clean words.

    Words mark toxic documents when they are INSULT_RATIO times as frequent there
    as in clean ones, and followed by too many different words for that to be
    chance; counting what follows, not documents, keeps copies of one text from
    counting again. A few clean documents may have them too: labels err, and
    insults are quoted. Words of that ratio are no examples of clean words. The
    2,000 surest insults are used at most. Every document of the sample adds the
    sentence that a machine trained on these words finds most toxic.
    """
    sample = stored(labelled_sample(docs, labels, label, rows), "toxicity-sample")
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}\s@$]+", "")
    split = sample.select("label", F.split(plain, r"\s+").alias("words"))
    pairs = split.select(
        "label",
        F.explode(F.array_distinct(F.arrays_zip(F.col("words").alias("word"), F.slice("words", 2, 2**31 - 1).alias("next")))).alias("pair"),
    )
    following = F.when(F.col("label") == 1, F.coalesce("pair.next", F.lit("")))
    counted = stored(
        pairs.filter(F.length("pair.word").between(1, LONGEST))
        .groupBy("pair.word")
        .agg(
            F.count_distinct(following).alias("toxic"),
            F.sum(1 - F.col("label")).alias("clean"),
            F.count(F.lit(1)).alias("all"),
        ),
        "toxicity-words",
    )
    bad, total = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if not 0 < bad < total:
        return ToxicWords(np.empty(0, np.uint32), np.empty(0, np.float32), -1.0, 1.0, -3.0 if bad == 0 else 4.0)
    different, harmless_share = counted.agg(F.count(F.lit(1)), F.sum("clean") / F.sum("all")).first()
    # The larger of the toxic shares of documents and of words, so that long toxic texts prove no more.
    share = min(max(bad / total, 1 - (harmless_share or 0.0)), 1 - 1e-9)
    both = F.col("toxic") + F.col("clean")
    ratio = F.col("toxic") / share / ((F.col("clean") + 0.5) / (1 - share))
    # Chernoff's bound: the chance of so many in toxic documents is at most exp(-surprise).
    surprise = F.col("toxic") * F.ln(F.col("toxic") / (both * share)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.ln(F.col("clean") / (both * (1 - share)))
    ).otherwise(0.0)
    markers = (
        counted.filter(F.col("toxic") > both * share)
        .select("word", "toxic", ratio.alias("ratio"), surprise.alias("surprise"))
        .orderBy(F.desc("surprise"), "word")
    )
    certain = (F.col("toxic") >= 2) & (F.col("ratio") >= INSULT_RATIO) & (F.col("surprise") >= float(np.log(10 * max(different, 1))))
    toxic = [r["word"] for r in markers.filter(certain).limit(2_000).collect()]
    toxic = toxic or [r["word"] for r in markers.limit(20).collect()]
    harmless = counted.filter((F.col("clean") > 0) & (ratio < INSULT_RATIO) & ~F.col("word").isin(toxic))
    clean = [r["word"] for r in harmless.orderBy(F.xxhash64("word")).limit(words).collect()]
    model = train(toxic, clean)
    # The clean words that the first machine takes for insults join the second's examples.
    hard = harmless.withColumn("value", decision(F.col("word"), model)).filter(F.col("value") > -0.8)
    more = [r["word"] for r in hard.orderBy(F.desc("value"), "word").limit(words // 4).collect()]
    model = train(toxic, list(dict.fromkeys([*more, *clean])))
    sentences = sample.select("label", sentence(F.col("text"), model).alias("words")).distinct().toPandas()
    sentences = sentences.sort_values(["words", "label"])
    said = {k: sentences["words"][sentences["label"] == k].tolist() for k in (0, 1)}
    model = train([*toxic, *said[1]], [*more, *clean, *said[0]])
    judged = sample.select(decision(F.col("text"), model).alias("value"), "label").toPandas()
    judged = judged.sort_values(["value", "label"])
    calibrate(model, judged["value"].to_numpy(float), judged["label"].to_numpy(float))
    return model


def sentence(text: Column, model: ToxicWords) -> Column:
    """The most toxic word of a text with its neighbours, in lower case."""

    @F.pandas_udf("string")
    def around(texts: pd.Series) -> pd.Series:
        return pd.Series([model.sentence(text) for text in texts])

    return around(text)


def decision(text: Column, model: ToxicWords) -> Column:
    """Decision value of a text column's most toxic word."""

    @F.pandas_udf("double")
    def value(texts: pd.Series) -> pd.Series:
        return pd.Series(model.documents(texts))

    return value(text)


def toxicity_score(text: Column, model: ToxicWords) -> Column:
    """Probability that a whole text is toxic; NULL and empty texts get that of a text without insults."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(model.documents(texts)))

    return score(text)
