"""Quality scores for documents from histogram gradient-boosted trees.

Each text becomes a row of statistics (shares of character classes, word and
line repetition, lengths).  Boosted trees are fitted on those statistics and
kept as flat arrays, so a batch of documents walks all trees with a few numpy
look-ups per level.

Null and empty texts get the statistics of an empty text and a score like any
other.  Repeated rows are scored alike.  Without labelled rows of both classes
every score is the share of label 1 (0.5 when there are no labels at all).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled documents the trees are fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS, LEARNING_RATE, LEAF_PENALTY = 60, 4, 64, 0.2, 1.0

#: Byte classes whose shares are statistics.
BYTE_CLASSES = {
    "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "white": (9, 10, 11, 12, 13, 32),
    "sentence": tuple(b".,;:?'\"()-"), "shout": tuple(b"!"), "symbol": tuple(b"#$%&*+/<=>@[]\\^_`{|}~"),
    "beyond_ascii": range(128, 256), "control": (*range(0, 9), *range(14, 32), 127),
}
STATISTICS = [*BYTE_CLASSES, "log_bytes", "word_length", "longest_word", "distinct_words", "log_lines",
              "distinct_lines", "capital_words", "plain_word_ends"]

_CLASS_OF = np.zeros((256, len(BYTE_CLASSES)))
for _i, _members in enumerate(BYTE_CLASSES.values()):
    _CLASS_OF[list(_members), _i] = 1


def statistics(texts: pd.Series) -> np.ndarray:
    """One row of STATISTICS per text."""
    counts = np.zeros((len(texts), 256))
    rest = np.zeros((len(texts), len(STATISTICS) - len(BYTE_CLASSES)))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        words, lines = data.split(), data.split(b"\n")
        counts[i] = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        n = max(len(words), 1)
        rest[i] = (np.log1p(len(data)), len(data) / n, max(map(len, words), default=0), len(set(words)) / n,
                   np.log(len(lines)), len(set(lines)) / len(lines), sum(map(bytes.isupper, words)) / n,
                   sum(w[-1] > 96 or w[-1] in b".," for w in words) / n)
    shares = counts @ _CLASS_OF / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.hstack([shares, rest])


@dataclass(frozen=True)
class Trees:
    """Complete binary trees as arrays: node k of a tree has children 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while inner and len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost TREES trees of depth DEPTH on log loss, splitting on histograms of binned statistics."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    if len(np.unique(y)) < 2:
        return Trees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    features, thresholds, leaves = [], [], []
    total = np.full(len(y), base)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(DEPTH):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, BINS)
            for f in range(x.shape[1]):
                cell = (node - first) * BINS + binned[:, f]
                g = np.bincount(cell, gradient, width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, hessian, width * BINS).reshape(width, BINS).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = (g**2 / (h + LEAF_PENALTY) + (all_g - g) ** 2 / (all_h - h + LEAF_PENALTY)
                        - all_g**2 / (all_h + LEAF_PENALTY))[:, :-1]
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best = np.where(better, gain[np.arange(width), at], best)
                cut = np.where(better, at, cut)
                feature[first:first + width] = np.where(better, f, feature[first:first + width])
            split = cut < BINS
            threshold[first:first + width][split] = edges[cut[split], feature[first:first + width][split]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut[node - first])
        leaf = node - inner
        value = LEARNING_RATE * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, hessian, inner + 1) + LEAF_PENALTY)
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(value)
    return Trees(base, np.array(features), np.array(thresholds), np.array(leaves))


def train(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Fit on texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``training_rows`` labelled documents are used, in order of a hash of their id.
    """
    chosen = (labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))
    schema = T.StructType([T.StructField("y", T.DoubleType()), T.StructField("x", T.ArrayType(T.DoubleType()))])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"y": batch["quality"].astype(float), "x": list(statistics(batch["text"]))})

    # The chosen rows are bounded by training_rows, so they may be broadcast and their statistics collected.
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")
            .mapInPandas(measure, schema).toPandas())
    if rows.empty:
        return fit_trees(np.zeros((0, len(STATISTICS))), np.zeros(0))
    x, y = np.stack(rows["x"].to_numpy()), rows["y"].to_numpy()
    order = np.lexsort((*x.T, y))  # the fit doesn't depend on the order in which tasks end
    return fit_trees(x[order], y[order])


def quality_score(trees: Trees, text: Column) -> Column:
    """Probability that a text is of good quality."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(statistics(texts)))

    return score(text)
