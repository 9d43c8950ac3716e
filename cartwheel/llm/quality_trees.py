"""Document quality from histogram gradient-boosted trees over text statistics.

Each text is reduced to a few statistics of its bytes, words and lines. The
trees are grown on a bounded sample of labelled documents from histograms of
binned statistics. They are complete binary trees, stored as flat arrays, so a
batch of documents walks through all trees at once with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Most labelled documents used for fitting: those with the smallest hashed ids.
TRAINING_ROWS = 20_000

STATISTICS = (
    "words", "word_bytes", "lines", "words_per_line", "upper", "digits", "symbols", "sentence_marks", "pipes",
    "distinct_words", "distinct_pairs", "repeated_neighbours", "distinct_lines", "longest_word",
)


def text_statistics(text: bytes) -> tuple[float, ...]:
    """The values of ``STATISTICS`` for one text in UTF-8; all zero when it has no words."""
    words = text.split()
    n = len(words)
    if not n:
        return (0.0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    size = len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    pairs = max(n - 1, 1)
    return (
        np.log1p(n),
        sum(map(len, words)) / n,
        np.log1p(len(lines)),
        n / len(lines),
        counts[65:91].sum() / size,
        counts[48:58].sum() / size,
        sum(int(counts[c]) for c in b"#*$%&<>@^~=+_{}[]\\/") / n,
        sum(int(counts[c]) for c in b".,;:!?") / n,
        counts[ord("|")] / n,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / pairs if n > 1 else 1.0,
        sum(map(eq, words, words[1:])) / pairs,
        len(set(lines)) / len(lines),
        np.log1p(max(map(len, words))),
    )


@dataclass
class Trees:
    """Complete trees of one depth: node i has the children 2i+1 and 2i+2."""

    base: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        leaves = self.value[trees, node - ((1 << self.depth) - 1)]
        return 1.0 / (1.0 + np.exp(-(self.base + leaves.sum(axis=1))))


def fit_trees(
    x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
    penalty: float = 1.0, least_weight: float = 1.0,
) -> Trees:
    """Boost ``rounds`` trees on the log loss, choosing every split from per-bin sums of gradients.

    With labels of one kind only, or none, the score is constant.
    """
    inner, leaves = (1 << depth) - 1, 1 << depth
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    base = float(np.log(share / (1.0 - share)))
    model = Trees(
        base, depth, np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, leaves))
    )
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    margin = np.full(len(y), base)
    for r in range(rounds):
        p = 1.0 / (1.0 + np.exp(-margin))
        gradient, weight = y - p, p * (1.0 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            at = node - first
            best = np.full(width, 1e-9)
            for f, e in enumerate(edges):
                if not len(e):
                    continue
                cell = at * (len(e) + 1) + binned[:, f]
                shape = (width, len(e) + 1)
                g = np.bincount(cell, gradient, width * shape[1]).reshape(shape).cumsum(axis=1)
                h = np.bincount(cell, weight, width * shape[1]).reshape(shape).cumsum(axis=1)
                total_g, total_h = g[:, -1:], h[:, -1:]
                left_g, left_h = g[:, :-1], h[:, :-1]
                gain = (
                    left_g**2 / (left_h + penalty)
                    + (total_g - left_g) ** 2 / (total_h - left_h + penalty)
                    - total_g**2 / (total_h + penalty)
                )
                gain[(left_h < least_weight) | (total_h - left_h < least_weight)] = 0.0
                cut = gain.argmax(axis=1)
                top = gain[np.arange(width), cut]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                model.feature[r, first + better] = f
                model.threshold[r, first + better] = e[cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[r, node]] > model.threshold[r, node])
        leaf = node - inner
        g = np.bincount(leaf, gradient, leaves)
        h = np.bincount(leaf, weight, leaves)
        model.value[r] = rate * g / (h + penalty)
        margin += model.value[r, leaf]
    return model


def _statistics(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([list(map(float, text_statistics(t or b""))) for t in texts])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = TRAINING_ROWS,
) -> Trees:
    """Fit the trees on at most ``max_rows`` labelled documents.

    Only their statistics, a few numbers each, reach Spark's driver. Rows with a
    null id or label are ignored. Without labelled documents the score is constant.
    """
    sample = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("_id"), (F.col(label_col) > 0).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(max_rows)
    )
    statistics = pandas_udf(_statistics, "array<double>")
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
        .join(F.broadcast(sample), "_id")
        .select("_id", "_label", statistics("_text").alias("x"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
        .toPandas()
    )
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(STATISTICS))
    return fit_trees(x, rows["_label"].to_numpy(dtype=float))


def quality_score(model: Trees, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; higher means label 1 is likelier. Null counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([text_statistics(t or b"") for t in texts], dtype=float).reshape(-1, len(STATISTICS))
            parts = [model.score(x[at:at + 4096]) for at in range(0, len(x), 4096)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0))

    return pandas_udf(score, "double")(text.cast("binary"))
