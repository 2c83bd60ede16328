"""Bounded-memory estimates per window: distinct counts and frequent words.

The sketches are Spark's built-in mergeable aggregates (Apache DataSketches HLL and
frequent-items), so each map task keeps one small sketch per window and the shuffle carries
sketches, not tokens or vocabularies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.text import tokens
from wordtally.functions.windows import window_end_ms

# log2 of the HLL sketch's bucket count: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# Frequent-items sketch capacity; its error bound is about 3.5 / capacity of a window's tokens.
TOP_K_ITEMS_TRACKED = 10_000


def _distinct_estimate(col: str):
    """HLL estimate of distinct values of ``col``, counting NULL and the empty string as values.

    The HLL sketch skips NULL and empty inputs, so each is added back as one value when present.
    """
    c = F.col(col)
    return (
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(c != "", c), F.lit(HLL_LG_K))), F.lit(0))
        + F.max(F.when(c.isNull(), 1).otherwise(0))
        + F.max(F.when(c == "", 1).otherwise(0))
    ).cast("double")


def approx_distinct_words_per_window(messages: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """``by..., window_end_ms, distinct_words_estimate`` for windows with at least one token."""
    words = messages.select(
        *by,
        window_end_ms("ts").alias("window_end_ms"),
        F.explode(tokens(F.col("value"))).alias("word"),
    )
    return words.groupBy(*by, "window_end_ms").agg(
        _distinct_estimate("word").alias("distinct_words_estimate")
    )


def approx_distinct_keys_per_window(messages: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """``by..., window_end_ms, distinct_keys_estimate``; NULL counts as one key."""
    return messages.groupBy(*by, window_end_ms("ts").alias("window_end_ms")).agg(
        _distinct_estimate("key").alias("distinct_keys_estimate")
    )


def approx_heavy_hitters_per_window(
    messages: DataFrame,
    by: Sequence[str] = ("topic",),
    share: float = 0.01,
) -> DataFrame:
    """Words making up at least ``share`` of a window's tokens, with estimated counts.

    One frequent-items sketch per window (at most ``TOP_K_ITEMS_TRACKED`` counters, error at most
    about ``3.5 / TOP_K_ITEMS_TRACKED`` of the window's tokens).  At most ``2 / share`` words can
    hold half the share, so the sketch's top ``2 / share`` holds every word at the share.  A word
    is reported when its estimate reaches three quarters of the share: every word at the share
    passes, and no word below half the share can.
    """
    k = int(round(2 / share))
    words = messages.select(
        *by,
        window_end_ms("ts").alias("window_end_ms"),
        F.explode(tokens(F.col("value"))).alias("word"),
    )
    sketched = words.groupBy(*by, "window_end_ms").agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(word, {k}, {TOP_K_ITEMS_TRACKED})").alias("top"),
    )
    hits = sketched.select(*by, "window_end_ms", "n", F.explode("top").alias("hit"))
    return hits.where(F.col("hit.count") >= F.lit(0.75 * share) * F.col("n")).select(
        *by,
        "window_end_ms",
        F.col("hit.item").alias("word"),
        F.col("hit.count").cast("double").alias("estimated_count"),
    )
