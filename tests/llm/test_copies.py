"""Exact copies, near copies and repeated passages against brute-force versions; texts are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wordtally.llm.components import connected_components
from wordtally.llm.exact_copies import exact_copies
from wordtally.llm.near_copies import near_copies
from wordtally.llm.repeated_passages import repeated_passages

ODD = [None, "", " \n\t", "one", "One", "a b c d e", "A b  c\td e", "a b c d e f", "ü ß 😀", "x " * 3000]


def words(rng, n):
    return [rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n)]


def variants(rng, n, length, edits):
    """Texts that differ from one template in up to ``edits`` words each."""
    template = words(rng, length)
    for _ in range(n):
        text = list(template)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(length)] = f"new{rng.randrange(10**6)}"
        yield " ".join(text)


def shingles(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def components_of(texts, percent):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_all_pairs(documents, percent):
    rng = random.Random(percent)
    texts = ODD + list(variants(rng, 150, 90, 5)) + list(variants(rng, 40, 30, 2))
    passage = " ".join(words(rng, 40))
    texts += [f"{passage} {' '.join(words(rng, 60))}" for _ in range(60)] + texts[20:40]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(documents(texts), percent).collect()}
    assert [got[i] for i in range(len(texts))] == components_of(texts, percent)


def test_near_copies_of_no_documents(documents):
    assert near_copies(documents(["x"]).where("false")).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(50, 70)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 50 for i in [*range(50, 70), 100]} | {200: 200, 201: 200}


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 2)])
def test_exact_copies(documents, content_hash):
    """Also with a hash of 256 values, so that different texts collide."""
    texts = ODD + [f"text {i % 150}" for i in range(400)]
    plain = [" ".join((t or "").replace("\n", " ").replace("\t", " ").split(" ")) for t in texts]
    plain = ["".join(c for i, c in enumerate(t) if c != " " or t[i - 1 : i] != " ") for t in plain]
    sizes, first = Counter(plain), {}
    for i, t in enumerate(plain):
        first.setdefault(t, i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(documents(texts), content_hash=content_hash).collect()}
    assert [got[i] for i in range(len(texts))] == [(first[t], sizes[t], first[t] == i) for i, t in enumerate(plain)]


def assert_all_passages_found(documents, texts):
    split = [(t or "").encode().lower().split() for t in texts]
    where = {}
    for i, found in enumerate(split):
        for j in range(len(found) - 49):
            where.setdefault(tuple(found[j : j + 50]), set()).add(i)
    want = {
        (i, k) for i, found in enumerate(split) for j in range(len(found) - 49)
        if len(where[tuple(found[j : j + 50])]) > 1 for k in range(j, j + 50)
    }
    rows = repeated_passages(documents(texts)).collect()
    assert {(r.doc_id, k) for r in rows for k in range(r.start_word, r.end_word)} == want


def test_repeated_passages_match_all_windows(documents):
    rng = random.Random(3)
    passages = [words(rng, n) for n in (49, 50, 51, 80, 300)]
    texts = list(ODD)
    for i in range(80):
        texts.append(" ".join(words(rng, 70) + passages[i % 5] + words(rng, rng.choice([0, 70]))))
    assert_all_passages_found(documents, texts)


def test_passages_repeated_within_one_text_or_next_to_a_common_phrase(documents):
    rng = random.Random(4)
    passage, phrase = words(rng, 50), words(rng, 45)
    often = [w for _ in range(1000) for w in passage + words(rng, 30)]
    pairs = [words(rng, 10) for _ in range(200)] * 2
    texts = [often, passage + words(rng, 30), *(words(rng, 30) + start + phrase + words(rng, 30) for start in pairs)]
    assert_all_passages_found(documents, [" ".join(t) for t in texts])


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_stays_of_copies_with_repeated_or_null_ids(spark, stage):
    rng = random.Random(5)
    a, b, c, d = (" ".join(words(rng, 60)) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, a)]
    left = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted([(a, 1), (b, None), (c, 2), (d, 3)])
