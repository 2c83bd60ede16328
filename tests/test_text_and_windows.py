"""Tokenizer, window arithmetic and counts on small hand-made inputs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordtally.functions.text import tokens
from wordtally.functions.windows import sliding_window_ends, window_end_ms
from wordtally.operators import counts, profiles

TOKEN_CASES = [
    ("Hello, World!", ["hello", "world"]),
    ("A a A", ["a", "a", "a"]),
    ("", [""]),
    ("!!!", []),
    (" ", []),
    (" a", ["", "a"]),
    ("...a...", ["", "a"]),
    ("don't", ["don", "t"]),
    ("a_b 3.14", ["a_b", "3", "14"]),
    ("a\tb\nc\n", ["a", "b", "c"]),
    ("Café été", ["caf", "t"]),
    ("Élan", ["", "lan"]),
    ("日本語", []),
    ("İx", ["i", "x"]),
    ("Kelvin", ["kelvin"]),
    ("Straße ﬁne", ["stra", "e", "ne"]),
    ("�ab", ["", "ab"]),
    (None, None),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKEN_CASES)], "i INT, v STRING")
    got = {r.i: r.t for r in df.select("i", tokens("v").alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


def test_tokenizer_ignores_ascii_case(spark):
    values = ["The CAT sat", "mIxEd_Case 42x", "  LEAD"]
    df = spark.createDataFrame([(v, v.swapcase()) for v in values], "a STRING, b STRING")
    for r in df.select(tokens("a").alias("x"), tokens("b").alias("y")).collect():
        assert r.x == r.y


def test_window_ends(spark):
    df = spark.createDataFrame([(0,), (9_999,), (10_000,), (-1,), (35_000,)], "ms BIGINT").select(
        F.timestamp_millis("ms").alias("ts"), "ms"
    )
    got = {r.ms: (r.e, r.s) for r in df.select("ms", window_end_ms("ts").alias("e"), sliding_window_ends("ts").alias("s")).collect()}
    assert got[0][0] == 10_000 and got[9_999][0] == 10_000 and got[10_000][0] == 20_000
    assert got[-1][0] == 0
    assert got[35_000][1] == [40_000, 50_000, 60_000]


@pytest.fixture()
def keyed_messages(spark):
    rows = [
        ("k1", "the cat", 0, 0, 1000),
        ("k2", "The dog.", 1, 0, 4000),
        (None, " the end", 0, 1, 9999),
        ("k1", "cat cat", 0, 2, 10000),
        (None, "", 1, 1, 12000),
        ("k2", "!!!", 1, 2, 19000),
        ("k1", "Dog", 0, 3, 35000),
    ]
    df = spark.createDataFrame(rows, "key STRING, value STRING, partition INT, offset BIGINT, ms BIGINT")
    return df.select(F.lit("t").alias("topic"), "key", "value", "partition", "offset", F.timestamp_millis("ms").alias("ts"))


def _c(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_windowed_counts(keyed_messages):
    wc = counts.window_word_counts(keyed_messages)
    assert _c(wc, "window_end_ms", "word", "count") == Counter(
        {(10000, "", 1): 1, (10000, "cat", 1): 1, (10000, "dog", 1): 1, (10000, "end", 1): 1, (10000, "the", 3): 1,
         (20000, "", 1): 1, (20000, "cat", 2): 1, (40000, "dog", 1): 1}
    )
    keyed = counts.window_word_counts(keyed_messages, by=("topic", "key"))
    assert _c(keyed.where("window_end_ms = 10000"), "key", "word", "count") == Counter(
        {("k1", "cat", 1): 1, ("k1", "the", 1): 1, ("k2", "dog", 1): 1, ("k2", "the", 1): 1,
         (None, "", 1): 1, (None, "end", 1): 1, (None, "the", 1): 1}
    )
    msgs = counts.fill_window_gaps(counts.window_message_counts(keyed_messages))
    assert _c(msgs, "window_end_ms", "count") == Counter({(10000, 3): 1, (20000, 3): 1, (30000, 0): 1, (40000, 1): 1})
    sliding = counts.sliding_word_counts(keyed_messages, size_ms=20000, slide_ms=10000)
    assert _c(sliding.where("window_end_ms = 20000"), "word", "count") == Counter(
        {("", 2): 1, ("cat", 3): 1, ("dog", 1): 1, ("end", 1): 1, ("the", 3): 1}
    )
    assert _c(sliding.where("window_end_ms = 50000"), "word", "count") == Counter({("dog", 1): 1})


def test_count_laws(keyed_messages):
    """Keyed counts summed over keys, and window counts summed over windows, give the totals."""
    wc = counts.window_word_counts(keyed_messages)
    keyed = counts.window_word_counts(keyed_messages, by=("topic", "key"))
    over_keys = keyed.groupBy("topic", "window_end_ms", "word").agg(F.sum("count").alias("count"))
    assert _c(over_keys, "window_end_ms", "word", "count") == _c(wc, "window_end_ms", "word", "count")
    total = counts.count_words(keyed_messages, ["topic"])
    over_windows = wc.groupBy("topic", "word").agg(F.sum("count").alias("count"))
    assert _c(over_windows, "word", "count") == _c(total, "word", "count")
    by_token = counts.sliding_word_counts_by_token(keyed_messages)
    assert _c(by_token, "window_end_ms", "word", "count") == _c(counts.sliding_word_counts(keyed_messages), "window_end_ms", "word", "count")
    again = counts.window_word_counts(keyed_messages.repartition(5))
    assert _c(again, "window_end_ms", "word", "count") == _c(wc, "window_end_ms", "word", "count")


def test_lists_and_records(spark, keyed_messages):
    wc = counts.window_word_counts(keyed_messages)
    lists = counts.collect_counts(wc)
    assert all(len(r.counts) == 1 for r in lists.collect())
    summed = counts.sum_counts(lists)
    assert _c(summed, "window_end_ms", "word", "count") == _c(wc, "window_end_ms", "word", "count")
    merged = {r.word: r.counts for r in counts.merge_counts(wc).collect()}
    assert merged["cat"] == [1, 2] and merged["dog"] == [1, 1]
    df = spark.createDataFrame([([1, 2], [2]), ([], [])], "a ARRAY<BIGINT>, b ARRAY<BIGINT>")
    assert [r.m for r in df.select(counts.concat_counts(F.col("a"), F.col("b")).alias("m")).collect()] == [[1, 2, 2], []]
    empty = spark.createDataFrame([("t", 1, "a", [])], "topic STRING, window_end_ms BIGINT, word STRING, counts ARRAY<BIGINT>")
    assert counts.sum_counts(empty).first()["count"] == 0
    recs = spark.createDataFrame([("t", 1, "the", 3), ("t", 1, "", 2)], "topic STRING, window_end_ms BIGINT, word STRING, count BIGINT")
    assert sorted(r.value for r in counts.format_counts(recs).collect()) == ["\t2", "the\t3"]
    assert all(r.key is None for r in counts.format_counts(recs).collect())


def test_top_words_and_deltas(spark):
    rows = [("t", 10000, w, c) for w, c in [("b", 5), ("a", 5), ("", 5), ("c", 1)]] + [("t", 20000, "a", 2)]
    wc = spark.createDataFrame(rows, "topic STRING, window_end_ms BIGINT, word STRING, count BIGINT")
    top = counts.top_words(wc, k=2).where("window_end_ms = 10000").orderBy("rank").collect()
    assert [(r.rank, r.word) for r in top] == [(1, ""), (2, "a")]
    deltas = {(r.window_end_ms, r.word): (r.previous_count, r.delta) for r in counts.word_count_deltas(wc).collect()}
    assert deltas[(20000, "a")] == (5, -3) and deltas[(10000, "c")] == (0, 1)


def test_key_skew_tie_prefers_null(spark):
    rows = [("t", 10000, None, 2), ("t", 10000, "a", 2), ("t", 10000, "b", 1)]
    kc = spark.createDataFrame(rows, "topic STRING, window_end_ms BIGINT, key STRING, count BIGINT")
    r = profiles.key_skew_per_window(kc).first()
    assert (r.messages, r.distinct_keys, r.top_key, r.top_key_messages) == (5, 3, None, 2)
