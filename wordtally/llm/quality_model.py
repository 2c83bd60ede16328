"""Text quality from histogram gradient-boosted trees over statistics of a document."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS, DEPTH, TREES, RATE, SMOOTHING = 64, 4, 80, 0.15, 1.0

_BYTES = np.arange(256)
#: Kinds of bytes whose share of a text is a statistic.
_KINDS = np.stack(
    [
        np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyz")),
        np.isin(_BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        np.isin(_BYTES, list(b"0123456789")),
        np.isin(_BYTES, list(b" \t\n\v\f\r")),
        np.isin(_BYTES, list(b".,;:'\"()-")),
        np.isin(_BYTES, list(b"!?")),
        np.isin(_BYTES, list(b"#*$%&|<>{}[]=+~^_\\/@")),
        _BYTES >= 128,
    ]
).astype(np.float64)


def statistics(text: str | None) -> list[float]:
    """Length, shares of kinds of characters, and how much words and lines repeat."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    if not words:
        return [0.0] * (len(_KINDS) + 9)
    shares = _KINDS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    counts = Counter(words)
    n = len(words)
    return [
        *shares,
        np.log(n),
        sum(map(len, words)) / n,
        max(map(len, words)),
        len(counts) / n,
        max(counts.values()) / n,
        len(set(zip(words, words[1:], strict=False))) / n,
        sum(len(w) == 1 for w in words) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
    ]


@dataclass
class Trees:
    """Complete trees as arrays: a row for each tree, inner nodes in breadth-first order."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        raw, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            raw += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(x: np.ndarray, good: np.ndarray) -> Trees:
    """Boost trees on the logistic loss, each split chosen from histograms of gradients.

    Without rows of both labels every text scores the share of good rows (0.5 without any rows).
    """
    inner, leaves = (1 << DEPTH) - 1, 1 << DEPTH
    share = np.clip(good.mean() if len(good) else 0.5, 1e-6, 1 - 1e-6)
    start = float(np.log(share / (1 - share)))
    feature = np.zeros((TREES, inner), np.int64)
    threshold, leaf = np.full((TREES, inner), np.inf), np.zeros((TREES, leaves))
    if not len(good) or good.min() == good.max():
        return Trees(start, feature, threshold, leaf)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T, strict=True)])
    raw = np.full(len(x), start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-raw))
        slope, curve, node = p - good, p * (1 - p), np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            width, first = 1 << level, (1 << level) - 1
            at = node - first
            best = np.zeros(width)
            for f, column in enumerate(binned):
                key = at * BINS + column
                g, h = (np.bincount(key, v, width * BINS).reshape(width, BINS) for v in (slope, curve))
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain = left_g**2 / (left_h + SMOOTHING) + (all_g - left_g) ** 2 / (all_h - left_h + SMOOTHING)
                gain = (gain - all_g**2 / (all_h + SMOOTHING))[:, : len(edges[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(1)
                for n in np.flatnonzero(gain.max(1) > best + 1e-9):
                    best[n] = gain[n, cut[n]]
                    feature[tree, first + n], threshold[tree, first + n] = f, edges[f][cut[n]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[tree, node]] > threshold[tree, node])
        node -= inner
        g, h = (np.bincount(node, v, leaves) for v in (slope, curve))
        leaf[tree] = -RATE * g / (h + SMOOTHING)
        raw += leaf[tree, node]
    return Trees(start, feature, threshold, leaf)


def learn_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", row_id: str = "doc_id", most: int = 20_000
) -> Trees:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``row_id`` and ``quality`` (0 or 1); rows with nulls are passed over.
    """
    chosen = labels.select(row_id, "quality").dropna().orderBy(F.xxhash64(row_id), row_id).limit(most)
    measure = F.pandas_udf(lambda texts: pd.Series(map(statistics, texts)), "array<double>")
    rows = docs.select(row_id, F.col(text).alias("_text")).join(F.broadcast(chosen), row_id)
    rows = rows.select(measure("_text"), "quality").collect()
    return fit(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64))


def quality(model: Trees, text: str = "text") -> Column:
    """Score of each text from 0 to 1, higher for better ones; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([statistics(t) for t in texts]).reshape(len(texts), -1)))

    return score(F.col(text))
