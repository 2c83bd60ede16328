"""Profiles of windows, keys and partitions: how traffic and vocabulary spread.

Each profile is one or two aggregates over messages or word counts.  Distinct-word counts are
taken by first counting per (group, word), which spreads even the hottest key over many tasks
by word, and then counting those rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtally.functions.records import decode_utf8
from wordtally.functions.text import tokens
from wordtally.functions.windows import window_end_ms
from wordtally.operators.counts import count_rows, count_words
from wordtally.operators.messages import DEALT_BY


def token_count(value_col: str = "value"):
    """Number of tokens of a value; 0 for NULL."""
    return F.when(F.col(value_col).isNull(), F.lit(0)).otherwise(F.size(tokens(F.col(value_col))))


def distinct_words_per_window(messages: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """``by..., window_end_ms, tokens, distinct_words`` for every window holding a message."""
    windowed = messages.select(*by, window_end_ms("ts").alias("window_end_ms"), "value")
    per_word = count_words(windowed, [*by, "window_end_ms"])
    vocab = per_word.groupBy(*by, "window_end_ms").agg(
        F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )
    occupied = windowed.select(*by, "window_end_ms").distinct()
    return occupied.join(vocab, [*by, "window_end_ms"], "left").select(
        *by,
        "window_end_ms",
        F.coalesce(F.col("tokens"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.col("distinct_words"), F.lit(0)).cast("bigint").alias("distinct_words"),
    )


def value_quality_per_window(records: DataFrame) -> DataFrame:
    """Per (topic, window) of distinct raw records: NULL keys/values, empty, undecodable, wordless.

    ``records`` are raw records, one per (topic, partition, offset), with ``key`` and ``value``
    still as bytes, so undecodable values can be told apart.
    """
    text = F.col("value").cast("string")
    value_tokens = F.size(tokens(decode_utf8("value")))
    return records.groupBy("topic", window_end_ms("timestamp").alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.length("value") == 0).alias("empty_values"),
        F.count_if(F.col("value").isNotNull() & ~F.is_valid_utf8(text)).alias("invalid_utf8"),
        F.count_if(F.col("value").isNotNull() & (value_tokens == 0)).alias("no_token_values"),
    )


def window_key_message_counts(messages: DataFrame) -> DataFrame:
    """``topic, window_end_ms, key, count``; NULL keys form one group."""
    return messages.groupBy("topic", window_end_ms("ts").alias("window_end_ms"), "key").agg(
        F.count(F.lit(1)).alias("count")
    )


def key_skew_per_window(key_counts: DataFrame) -> DataFrame:
    """From ``window_key_message_counts``: messages, distinct keys and the busiest key per window.

    Ties go to the smaller key in code-point order, with NULL smallest.  The busiest key is the
    minimum of ``(-count, key is not NULL, key)``, an ordinary aggregate over rows already reduced
    to one per key.
    """
    best = F.min(
        F.struct(
            (-F.col("count")).alias("neg"),
            F.col("key").isNotNull().alias("has_key"),
            F.col("key").alias("key"),
        )
    )
    return key_counts.groupBy("topic", "window_end_ms").agg(
        F.sum("count").alias("messages"),
        F.count(F.lit(1)).alias("distinct_keys"),
        best.alias("best"),
    ).select(
        "topic",
        "window_end_ms",
        "messages",
        "distinct_keys",
        F.col("best.key").alias("top_key"),
        (-F.col("best.neg")).alias("top_key_messages"),
    )


def key_vocabulary_sizes(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per (topic, key) over the whole topic: messages, tokens and distinct words.

    Each message sends one row without a word along with its words, so that one count gives all three.
    ``tasks`` is that of :func:`wordtally.operators.counts.count_rows`.
    """
    none = F.array(F.lit(None).cast("string"))
    marked = F.concat(none, F.coalesce(tokens(F.col("value")), F.array().cast("array<string>")))
    columns = dict.fromkeys((*DEALT_BY, "key")) if tasks else ("topic", "key")
    words = messages.select(*columns, F.explode(marked).alias("word"))
    counted = count_rows(words, ["topic", "key", "word"], tasks)
    of_words = F.when(F.col("word").isNotNull(), F.col("count"))
    return counted.groupBy("topic", "key").agg(
        F.sum(F.when(F.col("word").isNull(), F.col("count"))).alias("messages"),
        F.coalesce(F.sum(of_words), F.lit(0)).cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_words"),
    )


def partition_skew(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, tokens and the partition's share of the topic's messages."""
    per_partition = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(token_count()).cast("bigint").alias("tokens"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return per_partition.select(
        "topic",
        "partition",
        "messages",
        "tokens",
        (F.col("messages") / topic_total).cast("double").alias("message_share"),
    )
