"""Laws that tie queries together, and bounds of the estimating queries, at sf0.01."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordtally.plans import topics


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_estimates_within_five_percent(spark, tables_dir):
    exact = topics.distinct_words_per_window(spark, tables_dir).where("tokens > 0")
    est = topics.approx_distinct_words_per_window(spark, tables_dir)
    joined = exact.join(est, ["topic", "window_end_ms"], "full").collect()
    assert all(r.distinct_words is not None and r.distinct_words_estimate is not None for r in joined)
    assert all(abs(r.distinct_words_estimate - r.distinct_words) <= 0.05 * r.distinct_words for r in joined)
    keys = topics.key_skew_per_window(spark, tables_dir).join(
        topics.approx_distinct_keys_per_window(spark, tables_dir), ["topic", "window_end_ms"], "full"
    ).collect()
    assert all(abs(r.distinct_keys_estimate - r.distinct_keys) <= 0.05 * r.distinct_keys for r in keys)


def test_heavy_hitter_bounds(spark, tables_dir):
    wc = topics.window_word_counts(spark, tables_dir)
    n = wc.groupBy("topic", "window_end_ms").agg(F.sum("count").alias("n"))
    exact = wc.join(n, ["topic", "window_end_ms"])
    hits = topics.approx_heavy_hitters_per_window(spark, tables_dir)
    rows = exact.join(hits, ["topic", "window_end_ms", "word"], "full").collect()
    for r in rows:
        assert r["count"] is not None
        if r["count"] >= 0.01 * r.n:
            assert r.estimated_count is not None
        if r["count"] < 0.005 * r.n:
            assert r.estimated_count is None
        if r.estimated_count is not None:
            assert abs(r.estimated_count - r["count"]) <= 0.005 * r.n


def _words(df, value_col="value"):
    parts = F.split(F.col(value_col), "\t")
    return df.select("topic", parts.getItem(0).alias("word"), parts.getItem(1).cast("bigint").alias("count"))


def test_sliding_law(spark, tables_dir):
    """Each 30-second count equals the sum of the three 10-second windows it covers."""
    wc = topics.window_word_counts(spark, tables_dir)
    ends = F.array(*[F.col("window_end_ms") + F.lit(i * 10_000) for i in range(3)])
    from_tumbling = wc.select("topic", F.explode(ends).alias("window_end_ms"), "word", "count").groupBy(
        "topic", "window_end_ms", "word"
    ).agg(F.sum("count").alias("count"))
    assert Counter(map(tuple, from_tumbling.collect())) == Counter(map(tuple, topics.sliding_word_counts(spark, tables_dir).collect()))
