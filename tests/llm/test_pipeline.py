"""The pipeline's stages and the stored-table queries on small made-up corpora."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from wordtally.llm import queries

PLAIN = "the and of to in is that it was for on are with as at be this from".split()


def prose(rng, n=60):
    return " ".join(rng.choice(PLAIN) + rng.choice(["", "er", "ing", "ly"]) + rng.choice("abcdef") for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Toxic texts hold a made-up insult; the rest are clean, copied, nearly copied, empty or very long."""
    rng, folder = random.Random(11), str(tmp_path_factory.mktemp("corpus"))
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        text = prose(rng).split()
        if toxic:
            text[rng.randrange(50)] = "zorgish"
        rows.append((i, " ".join(text), "en", "s", len(" ".join(text)), i))
        labels.append((i, int(i % 2), int(toxic)))
    base = rows[1][1]
    near = base.rsplit(" ", 1)[0] + " changed"
    extra = [base, base.replace(" ", "\n", 3), near, None, "", "", "born on 2001-05-06 " + prose(rng), prose(rng, 30_000)]
    rows += [(1000 + i, t, None, None, None if t is None else len(t), 0) for i, t in enumerate(extra)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_number int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r[1] for r in rows}


def test_pipeline_keeps_each_clean_text_once(spark, corpus, tokenizers):
    folder, texts = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    clean = {i for i in range(600) if i % 3}
    # 1000 to 1002 copy document 1; null and empty texts are copies of each other.
    assert {r.doc_id for r in pieces} == clean | {1003, 1006, 1007}
    space = {}
    for r in pieces:
        space.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in space.values():
        ends = [0] + [start + length for start, length in sorted(placed)]
        assert [start for start, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024


def test_stages_keep_the_columns_of_documents(spark, corpus):
    """An input column called like the pipeline's own is left alone."""
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_exact_copies(spark, docs.where("doc_id >= 1000 OR doc_id = 1"), folder)
    assert set(docs.columns) <= set(kept.columns)
    assert {(r.doc_id, r.row_number) for r in kept.collect()} == {(1, 1), *((i, 0) for i in (1002, 1003, 1006, 1007))}
    changed = corpus_pipeline.replace_personal_data(spark, docs.where("doc_id >= 1003"), folder)
    for r in changed.collect():
        assert r.n_chars == (None if r.text is None else len(r.text))
        assert (r.text == texts[r.doc_id]) == (r.doc_id != 1006)
    assert corpus_pipeline.drop_toxic(spark, docs.limit(0), folder).count() == 0


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def test_scores_hold_out_their_share(spark, corpus):
    folder, texts = corpus
    toxic = queries.toxicity_scores(spark, folder).collect()
    assert len(toxic) == len(texts) and all(r.held_out == (remainder(r.doc_id, 3) == 1) for r in toxic)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in toxic)
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in toxic if r.held_out and r.doc_id < 600)
    quality = queries.quality_scores(spark, folder).collect()
    assert len(quality) == len(texts) and all(r.held_out == (remainder(r.doc_id, 5) == 0) for r in quality)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in quality)


def test_language_model_base_scores(spark, corpus):
    """Counts and base scores against plain counting."""
    folder, texts = corpus
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, found in tokens.items() if remainder(i, 10) for w in found)
    total, known = sum(counts.values()), len(counts)
    for r in queries.language_model_scores(spark, folder).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.held_out == (remainder(r.doc_id, 10) == 0) and r.score < 0
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own))


def test_quality_rule_counts(spark, corpus):
    folder, texts = corpus
    for r in queries.quality_rules(spark, folder).collect():
        words = (texts[r.doc_id] or "").split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)
