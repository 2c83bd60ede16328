"""The bigram model against plain counting; texts are made up."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordtally.llm import language_model


def test_successor_search():
    rng = np.random.default_rng(1)
    for size, limit in ((0, 10), (1, 1), (5, 6), (3000, 4000), (3000, 10**12)):
        values = np.unique(rng.integers(0, limit, size))
        asked = np.concatenate([values, rng.integers(0, limit, 500)])
        found = language_model.EliasFano(values, limit).find(asked)
        places = {int(v): i for i, v in enumerate(values)}
        assert found.tolist() == [places.get(int(a), -1) for a in asked]


@pytest.mark.parametrize("shard_tokens", [300, 10**6])
def test_scores_match_plain_counts(documents, shard_tokens):
    rng = random.Random(9)
    texts = [None, "", "The the THE"] + [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 6) for _ in range(rng.randrange(60))) for _ in range(200)]
    split = [(t or "").lower().split() + [None] for t in texts]
    training = [s for i, s in enumerate(split) if i % 3]
    words = Counter(w for s in training for w in s)
    pairs = Counter(p for s in training for p in zip(s, s[1:]))
    total, once = sum(words.values()), sum(n == 1 for n in words.values())
    unknown = max(once, 0.5) / (total + 1)

    def probability(v, w):
        alone = words[w] * (1 - unknown) / total if words[w] else unknown
        b = language_model.BACK_OFF
        return (1 - b) * pairs[v, w] / words[v] + b * alone if words[v] and v != "start" else alone

    rows = language_model.text_probabilities(documents(texts), F.col("doc_id") % 3 != 0, shard_tokens=shard_tokens).collect()
    assert len(rows) == len(texts)
    for r in rows:
        s = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(s), sum(words[w] > 0 for w in s), total)
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 0.1) / (total + 0.1 * (len(words) + 1))) for w in s))
        assert r.score == pytest.approx(sum(math.log10(probability(v, w)) for v, w in zip(["start", *s], s)), abs=1e-3 * len(s))


def test_nothing_to_learn_from(documents):
    rows = language_model.text_probabilities(documents(["a b", None]), F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(0, 3, 0, 0), (1, 1, 0, 0)}
    assert language_model.text_probabilities(documents(["a"]).where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("shard_tokens", [300, 10**6])
def test_rare_words_are_contexts_too(documents, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "CONTEXTS", 3)
    monkeypatch.setattr(language_model, "BLOCK", 16)
    test_scores_match_plain_counts(documents, shard_tokens)
