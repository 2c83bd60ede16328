"""Differences between sources against plain counting of every term in every source."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wordtally.llm import queries, source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_docs, top_terms):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = Counter()
    for lang, in_docs in [(lang, docs[lang]) for lang in {lang for lang, _ in groups}]:
        kept = [t for t, n in in_docs.items() if n >= min_docs]
        inside = {source: count for (of, source), count in groups.items() if of == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual = shares(sum(inside.values(), Counter()))
        own = {source: shares(count) for source, count in inside.items()}
        for source, share in own.items():
            pair = [(sum(abs(share[t] - other[t]) for t in kept), item) for item, other in own.items() if item != source]
            term = [(share[t] - usual[t], t) for t in kept if inside[source][t] and share[t] > usual[t]]
            for part, found, limit in (("pair", pair, None), ("term", term, top_terms)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                result.update((lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1))
    return result


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS term", "2 AS count")


@pytest.mark.parametrize("min_docs", [1, 3])
def test_matches_plain_counting(table, min_docs):
    """Made-up texts with skewed terms; some rows are null, empty, repeated or very long."""
    chance = random.Random(7)
    words = ["The", "the", "É", "é", "x1y", "naïve", "don't", "z_z", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))]
    rows = [
        (" ".join(words[int(len(words) * chance.random() ** 3)] for _ in range(chance.randrange(30))), chance.choice("de"), f"s{int(5 * chance.random() ** 2)}")
        for _ in range(200)
    ]
    rows += [(None, "d", "s0"), ("", "only", "one"), ("", "d", "silent"), ("a b", None, None), ("a b", None, None), ("b " * 200_000, "e", "s1"), ("1 2", "none", "x"), ("", "none", "y")]
    got = source_audit.source_audit(table(rows), min_docs, 7).collect()
    assert Counter(tuple(r) for r in got) == plain_audit(rows, min_docs, 7)


def test_small_blocks_and_slices(monkeypatch):
    """However runs and slices are cut, their sums stay the same."""
    import pyarrow as pa

    texts = pa.record_batch({"lang": ["l"] * 4, "source": ["a", "b", "a", "b"], "text": ["x y x", "y", "x", ""]})
    monkeypatch.setattr(source_audit, "BLOCK_COUNTS", 1)
    counts = Counter()
    for run in source_audit._runs(iter([texts])):
        for r in run.to_pylist():
            counts[r["source"], r["term"]] += r["count"]
    assert counts == Counter({("a", "x"): 3, ("a", "y"): 1, ("b", "y"): 1, ("a", ""): 0, ("b", ""): 0})
    sources = [[(0, 9, 1), (2, 5, 2)], [(2, 4, 2), (0, 8, 1), (1, 3, 3)], [(1, 7, 3)]]
    shares = pa.array([[dict(zip(("id", "share", "missing"), s)) for s in t] for t in sources])
    sums = []
    for size in (1, 3, 100):
        monkeypatch.setattr(source_audit, "SLICE", size)
        total = Counter()
        for part in source_audit._shared_corrections(iter([pa.record_batch({"shares": shares})])):
            for r in part.to_pylist():
                total[r["a"], r["b"]] += r["value"]
        sums.append(total)
    assert sums[0] == sums[1] == sums[2]
    assert sums[0][0, 2] == (4 - 7 - 4 + 1) + (4 - 6 - 3 + 1)


def test_empty_table(table):
    assert source_audit.source_audit(table([]).limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_stored_documents(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()
    got = Counter(tuple(r) for r in queries.source_differences(spark, folder).collect())
    assert got == plain_audit([tuple(r) for r in rows], 30, 50)
