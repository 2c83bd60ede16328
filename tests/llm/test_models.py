"""Learned scores on held-out rows, and rules against plain Python; all texts are made up."""

import random

import numpy as np

from wordtally.llm import perplexity_rules, quality_model, toxicity

PLAIN = "the and of to in is that it was for on are with as at be this from".split()


def sentence(rng, n=40):
    return [rng.choice(PLAIN) + rng.choice(["", "er", "ing", "ly"]) for _ in range(n)]


def test_toxicity_needs_the_pair(spark, documents):
    """An insult beside a mention of a group is toxic; either alone is not."""
    rng = random.Random(1)
    texts, toxic = [None, ""], [0, 0]
    for i in range(1200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        found = sentence(rng) + ["zorgish"] * insult + ["plumians"] * group
        rng.shuffle(found)
        texts.append(" ".join(found))
        toxic.append(int(insult and group))
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    docs = documents(texts)
    scores = docs.select("doc_id", toxicity.toxicity(toxicity.learn_toxicity(docs, labels)).alias("s")).collect()
    held_out = [(r.s >= 0.7, toxic[r.doc_id]) for r in scores if not r.doc_id % 3]
    assert np.mean([a == b for a, b in held_out]) > 0.97


def test_toxicity_of_words_that_mean_nothing_alone():
    """Texts are toxic with exactly one of two words, so neither word says anything by itself."""
    rng, rows, toxic = random.Random(3), [], []
    for _ in range(2400):
        one, other = rng.random() < 0.5, rng.random() < 0.5
        found = sentence(rng) + ["zorgish"] * one + ["plumians"] * other
        rows.append(" ".join(found))
        toxic.append(int(one != other))
    buckets = [np.array(sorted({b for w in toxicity.split_words(t) for b in toxicity.term_buckets(w)})) for t in rows]
    model = toxicity.fit(buckets[:1800], np.array(toxic[:1800]))
    assert np.mean([(model.score(t) > 0.5) == y for t, y in zip(rows[1800:], toxic[1800:], strict=True)]) > 0.95


def test_scores_without_labels(spark, documents):
    docs = documents([None, "", "some text"])
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert all(r[0] < 1e-9 for r in docs.select(toxicity.toxicity(toxicity.learn_toxicity(docs, none))).collect())
    assert all(abs(r[0] - 0.5) < 1e-9 for r in docs.select(quality_model.quality(quality_model.learn_quality(docs, none))).collect())


def test_quality_trees_find_symbols_or_repeats():
    rng = random.Random(2)
    rows, good = [], []
    for i in range(900):
        text = " ".join(sentence(rng))
        bad = i % 3 == 0
        rows.append(quality_model.statistics((text.replace(" ", "%% ") if i % 2 else "word " * 40) if bad else text))
        good.append(float(not bad))
    x, y = np.array(rows), np.array(good)
    model = quality_model.fit(x[:600], y[:600])
    assert ((model.score(x[600:]) > 0.5) == y[600:]).all()


def test_letter_model_sums_to_one():
    grams = np.concatenate([perplexity_rules.letter_grams(t) for t in (b"some text of letters", b"other text")])
    model = perplexity_rules.kneser_ney(*np.unique(grams, return_counts=True))
    for context in (b"tex", b"som", b"qqq"):
        start = int(perplexity_rules.letter_grams(context)[-1]) << 6 & 0xFFFFFF
        assert abs(model.probability(start + np.arange(64, dtype=np.int32)).sum() - 1) < 1e-9


def test_perplexity_rules(documents):
    rng = random.Random(4)
    texts = [" ".join(sentence(rng, 80)) for _ in range(300)]
    texts += [" ".join("".join(rng.choices("qxzjkv", k=6)) for _ in range(80)), "too short", None, "a b c d e f g\nsame\nsame #$"]
    texts.append("these five words come twice " * 2 + texts[0][:60])
    rows = {r.doc_id: r for r in perplexity_rules.perplexity_rules(documents(texts)).collect()}
    assert sum(rows[i].kept for i in range(300)) > 280
    assert not rows[300].base_failed and not rows[300].kept
    assert rows[301].base_failed and rows[302].base_failed and rows[302].n_words == 0
    counts = rows[303]
    assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words) == (10, 17, 2, 0, 0)
    assert rows[304].n_repeat_words == 10 and rows[304].base_failed


def test_copies_do_not_narrow_the_band(documents):
    rng = random.Random(6)
    texts = [" ".join(sentence(rng, 80)) for _ in range(40)]
    rows = perplexity_rules.perplexity_rules(documents(texts + texts[:1] * 60)).collect()
    assert sum(r.kept for r in rows if r.doc_id < 40) > 35
    assert all(r.kept for r in perplexity_rules.perplexity_rules(documents(texts[:2])).collect())


def test_long_texts_on_different_topics_stay(documents):
    rng = random.Random(7)
    texts = []
    for n in [80] * 200 + [4000] * 30:
        topic = sentence(rng, 15)
        texts.append(" ".join(rng.choices(topic, k=n)))
    rows = perplexity_rules.perplexity_rules(documents(texts)).collect()
    assert not any(r.base_failed for r in rows)
    assert sum(r.kept for r in rows if r.doc_id >= 200) > 26
