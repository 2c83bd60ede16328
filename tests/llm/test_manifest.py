"""Merkle proofs against plain hashing of all rows in one list per language."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest

from wordtally.llm import manifest, queries


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def digest(values) -> str:
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf its siblings (left, right) on the way up."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            other = nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
            steps[leaf].append((other, "") if i % 2 else ("", other))
            at[leaf] = i // 2
        nodes = [hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def plain_proofs(rows):
    """doc_id -> the row that the query returns for it."""
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0]))
    langs = list(dict.fromkeys(r[2] for r in rows))
    trees = {lang: climb([digest(r) for r in rows if r[2] == lang]) for lang in langs}
    root, above = climb([trees[lang][0] for lang in langs])
    found = {}
    for lang, upper in zip(langs, above, strict=True):
        subroot, steps = trees[lang]
        for row, own in zip((r for r in rows if r[2] == lang), steps, strict=True):
            number, source, _, n_chars, text = row
            if n_chars is not None and zlib.crc32(str(number).encode()) % 7 == 0:
                n_chars += 1
            node = digest((number, source, lang, n_chars, text))
            for left, right in own + upper:
                node = hashed(left, node, right)
            siblings = "".join(left + right for left, right in own + upper)
            found[number] = (number, digest(row), subroot, root, hashed(siblings), node, node == root)
    return found


@pytest.mark.parametrize("height", [0, 1, 2, 5, 10])
def test_layout_puts_whole_subtrees_together(height):
    place = manifest.addresses(height)
    assert sorted(place) == list(range(2 ** (height + 1) - 1))
    upper = (height + 1) // 2
    if upper:
        assert sorted(place[: 2**upper - 1]) == list(range(2**upper - 1))
        below = place[2**upper - 1 : 2 ** (upper + 1) - 1]
        assert (np.diff(below) == 2 ** (height + 1 - upper) - 1).all()


@pytest.mark.parametrize("height", [1, 2, 10])
def test_matches_plain_hashing(spark, monkeypatch, tmp_path, height):
    """Languages of 1, 2, 5 and 29 rows, nulls in every column and a very long text."""
    whole = manifest.merkle_proofs
    monkeypatch.setattr(manifest, "merkle_proofs", lambda *given: whole(*given, height=height))
    langs = ["de"] * 2 + [None] * 5 + ["é"] + ["en"] * 29
    rows = [(7 * i - 20, None if i % 5 == 0 else "s", lang, None if i % 6 == 1 else i, [None, "", "ä b"][i % 3]) for i, lang in enumerate(langs)]
    rows[3] = (*rows[3][:4], "long " * 100_000)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r) for r in queries.proved_documents(spark, str(tmp_path)).collect()}
    want = plain_proofs(rows)
    assert got == want
    assert {r[-1] for r in want.values()} == {True, False}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    """Ids repeat or are null, and an input column is called like a result."""
    rows = [(1, "en", "x"), (1, "en", "x"), (None, "en", "x"), (None, None, "x")]
    table = spark.createDataFrame(rows, "id long, lang string, root string")
    table = table.withColumn("leaf", manifest.row_digest(table.id, table.lang))
    proofs = manifest.merkle_proofs(table, "leaf", "lang", "id", ["id", "leaf"])
    checked = proofs.select("id", (manifest.folded(proofs.leaf, proofs.proof) == proofs.root).alias("ok")).collect()
    assert sorted((r.id or 0, r.ok) for r in checked) == [(0, True), (0, True), (1, True), (1, True)]
    assert manifest.merkle_proofs(table.limit(0), "leaf", "lang", "id", ["id"]).count() == 0


def test_stored_documents(spark, data_root):
    """Every document of the odd tables."""
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    assert {r.doc_id: tuple(r) for r in queries.proved_documents(spark, f"{data_root}/odd").collect()} == plain_proofs(rows)
