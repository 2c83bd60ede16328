"""Toxicity scores from a factorisation machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.words import Cache, blocks, split_words

BUCKETS = 1 << 20
_EDGES = b".,;:!?\"'()[]{}#*$%&|<>"


def term_buckets(word: bytes) -> tuple[int, ...]:
    """Buckets of a word and of its first four and five characters, so that inflected forms meet."""
    word = word.strip(_EDGES)
    start = word.decode("utf-8", "replace")
    terms = {word, start[:4].encode() + b"~", start[:5].encode() + b"~"} if word else ()
    return tuple(xxhash.xxh3_64_intdigest(t) % BUCKETS for t in terms)


@dataclass
class FactorisationMachine:
    """``bias + sum w[i] + sum over pairs <v[i], v[j]>`` over the distinct terms of a text.

    Only the buckets in ``terms`` have weights; all others count as zero.
    """

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    _cache: Cache | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_cache": None}

    def score(self, text: str | None) -> float:
        if self._cache is None:
            place = {int(t): i for i, t in enumerate(self.terms)}
            self._cache = Cache(lambda w: tuple(place[b] for b in term_buckets(w) if b in place))
        found = set(chain.from_iterable(map(self._cache.__getitem__, set(split_words(text)))))
        ids = np.fromiter(found, np.int64, len(found))
        v = self.factors[ids]
        pairs = (v.sum(0) ** 2 - (v**2).sum(0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[ids].sum() + pairs, -30, 30))))


def telling_pairs(rows: list[np.ndarray], toxic: np.ndarray, seen: np.ndarray, common: int = 2048, most: int = 256) -> np.ndarray:
    """Buckets that tell the labels apart only together with another one.

    Looks at all pairs of the ``common`` most frequent buckets and returns those of the clearest
    pairs, ``most`` at most.
    """
    frequent = np.sort(np.argsort(-seen.sum(0), kind="stable")[:common])
    shares, spread = [], 1e-9
    for label in (0, 1):
        chosen = np.flatnonzero(toxic == label)
        holds = np.zeros((len(chosen), len(frequent)), np.float32)
        for at, i in enumerate(chosen):
            holds[at, np.isin(frequent, rows[i], assume_unique=True)] = 1
        shares.append(holds.T @ holds / len(chosen))
        spread = spread + (shares[-1] * (1 - shares[-1]) + 1e-3) / len(chosen)
    gap = np.triu(np.abs(shares[1] - shares[0]) / np.sqrt(spread), 1)
    first, second = np.nonzero(gap > 6)
    order = np.argsort(-gap[first, second], kind="stable")[: most // 2]
    return np.unique(frequent[np.concatenate([first[order], second[order]])])


def fit(rows: list[np.ndarray], toxic: np.ndarray, terms: int = 4096, factors: int = 4, steps: int = 150) -> FactorisationMachine:
    """Learn from rows of distinct term buckets.

    The buckets whose frequency differs most between the two labels get weights, and those that
    differ only in pairs.  Training is
    full-batch Adam on the logistic loss with both labels weighted alike.  Without rows of both
    labels every text scores the share of toxic rows (0 without any rows).
    """
    none = np.empty(0, np.int64)
    if not len(toxic) or toxic.min() == toxic.max():
        share = float(toxic.mean()) if len(toxic) else 0.0
        return FactorisationMachine(none, 60 * share - 30, np.empty(0), np.empty((0, factors)))
    seen = np.zeros((2, BUCKETS), np.int64)
    for row, label in zip(rows, toxic, strict=True):
        seen[label, row] += 1  # a row's buckets are distinct
    no, yes = seen
    p, q = yes / (toxic == 1).sum(), no / (toxic == 0).sum()
    gap = np.abs(p - q) / np.sqrt((p * (1 - p) + 1e-3) / (toxic == 1).sum() + (q * (1 - q) + 1e-3) / (toxic == 0).sum())
    best = np.argsort(-gap, kind="stable")[:terms]
    best = np.union1d(best[gap[best] > 3], telling_pairs(rows, toxic, seen))
    found = [np.flatnonzero(np.isin(best, row, assume_unique=True)) for row in rows]
    ids, owner = np.concatenate(found), np.repeat(np.arange(len(rows)), [len(f) for f in found])

    rng = np.random.default_rng(7)
    x = {"b": np.zeros(1), "w": np.zeros(len(best)), "v": rng.normal(0, 0.02, (len(best), factors))}
    m, s = ({k: np.zeros_like(a) for k, a in x.items()} for _ in range(2))
    weight = np.where(toxic == 1, 0.5 / (toxic == 1).sum(), 0.5 / (toxic == 0).sum())

    def pull(part: np.ndarray, total: np.ndarray, factor: np.ndarray) -> np.ndarray:
        return np.bincount(ids, part * (total[owner] - factor[ids]), len(best))

    for step in range(1, steps + 1):
        raw = x["b"] + np.bincount(owner, x["w"][ids], len(rows))
        totals = []
        for factor in x["v"].T:  # one at a time, to hold little in memory
            v = factor[ids]
            totals.append(np.bincount(owner, v, len(rows)))
            raw += (totals[-1] ** 2 - np.bincount(owner, v * v, len(rows))) / 2
        slope = weight * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic)
        part = slope[owner]
        grad = {
            "b": slope.sum(keepdims=True),
            "w": np.bincount(ids, part, len(best)) + 1e-5 * x["w"],
            "v": np.stack([pull(part, *f) for f in zip(totals, x["v"].T, strict=True)], 1) + 1e-4 * x["v"],
        }
        for k, g in grad.items():
            m[k] = 0.9 * m[k] + 0.1 * g
            s[k] = 0.99 * s[k] + 0.01 * g * g
            x[k] -= 0.05 * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(best, float(x["b"][0]), x["w"], x["v"])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", row_id: str = "doc_id", most: int = 6000
) -> FactorisationMachine:
    """Fit on at most ``most`` labelled documents of each label, chosen by a hash of their id.

    ``labels`` has ``row_id`` and ``toxic`` (0 or 1); rows with nulls are passed over.
    """
    labels = labels.select(row_id, "toxic").dropna()
    chosen = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64(row_id), row_id).limit(most) for t in (0, 1)]
    chosen = F.broadcast(chosen[0].union(chosen[1]))

    @F.arrow_udf("binary")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = Cache(term_buckets)
        for texts in blocks(batches):
            found = ({b for w in set(split_words(t)) for b in seen[w]} for t in texts.to_pylist())
            yield pa.array([np.array(sorted(f), "<i4").tobytes() for f in found], pa.binary())

    rows = docs.select(row_id, F.col(text).alias("_text")).join(chosen, row_id).select(buckets("_text"), "toxic")
    rows = rows.collect()
    return fit([np.frombuffer(r[0], "<i4") for r in rows], np.array([r[1] for r in rows], np.int64))


def toxicity(model: FactorisationMachine, text: str = "text") -> Column:
    """Score of each text from 0 to 1; null and empty texts get the score of a text without terms."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks(batches):
            yield pa.array([model.score(t) for t in texts.to_pylist()], pa.float64())

    return score(F.col(text))
