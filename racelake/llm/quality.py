"""A quality classifier: a generalised additive model with pairwise interactions.

Every feature is cut into bins and has a table with one value per bin; a few
pairs of features have a table per pair of bins.  The score of a text is the
logistic of the sum of the values it falls on.  The tables are learned by
cyclic boosting: in turn, each gets a small step from a shallow tree fitted
to what the sum still gets wrong.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_words", "word_length", "distinct_words", "commonest_word", "repeated_neighbours", "distinct_lines",
            "upper_case", "digits", "sentence_marks", "other_marks", "marks_at_word_ends", "other_bytes")
_CLASS = np.zeros((256, 6))
_CLASS[[*range(65, 91)], 0] = 1
_CLASS[[*range(97, 123)], 1] = 1
_CLASS[[*range(48, 58)], 2] = 1
_CLASS[[*b".,;:?'\"()-"], 3] = 1
_CLASS[[*b"!#$%&*+/<=>@[\\]^_`{|}~"], 4] = 1
_CLASS[128:, 5] = 1
MARKS = b"!#$%&*+/<=>@[\\]^_`{|}~"


def features(text: str | None) -> list[float]:
    """The features of a whole text; all are 0 for null, empty and blank ones."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    upper, lower, digits, sentence, marks, other = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASS
    n, shown = len(words), sum(map(len, words))
    seen, lines = Counter(words), raw.split(b"\n")
    return [math.log(n), shown / n, len(seen) / n, max(seen.values()) / n, sum(map(eq, words, words[1:])) / n,
            len(set(lines)) / len(lines), upper / max(1.0, upper + lower), digits / shown, sentence / shown, marks / shown,
            sum(c for w, c in seen.items() if w[-1] in MARKS) / n, other / shown]


@dataclass
class AdditiveModel:
    """Bin edges, a table per feature, and a table per chosen pair."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        bins = self.bins(x) if self.edges else []
        for b, table in zip(bins, self.tables):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


SMOOTHING = 1.0


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SMOOTHING)


def _line_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The best tree with three leaves over one feature's bins: a value per bin."""
    G, H = (np.concatenate(([0.0], np.cumsum(v))) for v in (g, h))
    i, j = np.triu_indices(len(G), 0)
    best = np.argmax(_gain(G[i], H[i]) + _gain(G[j] - G[i], H[j] - H[i]) + _gain(G[-1] - G[j], H[-1] - H[j]))
    cuts = [0, i[best], j[best], len(g)]
    return np.concatenate([np.full(b - a, (G[b] - G[a]) / (H[b] - H[a] + SMOOTHING)) for a, b in zip(cuts, cuts[1:])])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two features once: its gain, and a value per pair of bins."""
    G, H = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    quarters = [(v[:-1, :-1], v[:-1, -1:] - v[:-1, :-1], v[-1:, :-1] - v[:-1, :-1],
                 v[-1, -1] - v[:-1, -1:] - v[-1:, :-1] + v[:-1, :-1]) for v in (G, H)]
    gains = sum(_gain(a, b) for a, b in zip(*quarters))
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    values = [(a[i, j] / (b[i, j] + SMOOTHING)) for a, b in zip(*quarters)]
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gains[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, n_bins: int = 32, rounds: int = 150, n_pairs: int = 6, step: float = 0.1) -> AdditiveModel:
    """Learns tables from features ``x`` and labels ``y`` (0 or 1).

    With no rows or one class only, every text gets the same score.
    """
    rate = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(math.log(rate / (1 - rate)))
    if len(set(y.tolist())) < 2:
        return model
    model.edges = [np.unique(np.quantile(v, np.linspace(0, 1, n_bins + 1)[1:-1])) for v in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins, total = model.bins(x), np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for b, table in zip(bins, model.tables):
            g, h = (np.bincount(b, v, len(table)) for v in slopes())
            change = step * _line_tree(g, h)
            table += change
            total += change[b]

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        i, j = pair
        shape = len(model.tables[i]), len(model.tables[j])
        return _pair_tree(*(np.bincount(bins[i] * shape[1] + bins[j], v, shape[0] * shape[1]).reshape(shape) for v in slopes()))

    able = [i for i, t in enumerate(model.tables) if len(t) > 1]
    chosen = sorted(combinations(able, 2), key=lambda p: -tree(p)[0])[:n_pairs]
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in chosen}
    for _ in range(rounds):
        for (i, j), table in model.pairs.items():
            change = step * tree((i, j))[1]
            table += change
            total += change[bins[i], bins[j]]
    return model


def held_out(folds: int = 5) -> Column:
    """One of ``folds`` parts of all documents, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 5) -> AdditiveModel:
    """Fits the model to at most about ``max_rows`` labelled documents that aren't held out.

    ``labels`` has doc_id and quality.  The rows are a seeded sample; only their
    features, a dozen numbers each, come to the driver.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).filter(
        F.col("quality").isin(0.0, 1.0) & ~held_out())
    n = known.count()
    share = min(1.0, max_rows / max(1, n))
    known = known.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    schema = "quality double, " + ", ".join(f"{f} double" for f in FEATURES)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            x = np.array([features(t) for t in f["text"]]).reshape(-1, len(FEATURES))
            yield pd.DataFrame(np.column_stack([f["quality"], x]), columns=["quality", *FEATURES])

    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", "text")
    data = rows.mapInPandas(measure, schema).toPandas()
    data = data.sort_values(list(data.columns)).to_numpy()
    return fit(data[:, 1:], data[:, 0])


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The chance, from 0 to 1, that a text is of good quality."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(model.score(np.array([features(t) for t in part]).reshape(-1, len(FEATURES))))

    return score(F.col(text))


def score_documents(docs: DataFrame, labels: DataFrame, accept: float = 0.3, **options) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``accept`` on) per row of ``docs``.

    Null and empty texts get a score like any other.  Rows that repeat a
    doc_id are scored one by one.  A null doc_id is never held out.
    """
    model = learn_quality(docs, labels, **options)
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= accept).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame, accept: float = 0.3, **options) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts."""
    return docs.filter(quality_score(learn_quality(docs, labels, **options)) >= accept)
