"""Queries over stored topic records: windowed, keyed and whole-topic word and message counts.

Every query reads ``topic_records`` and treats one distinct ``(topic, partition, offset)`` as one
message.  Windows are 10-second, epoch-aligned windows of the record timestamp (timestamp mode):
the per-micro-batch counts of the streaming jobs, made repeatable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.records import address, decode_utf8
from wordtally.functions.windows import window_end_ms
from wordtally.operators import counts, keys, messages, profiles, sketches
from wordtally.session import new_run_folder
from wordtally.sinks import write_text_dirs
from wordtally.sources.tables import read_table, word_tasks

# Result topic the service publishes word counts to.
RESULT_TOPIC = "wordcount.results"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _messages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return messages.decode_records(_records(spark, tables_dir), columns or None)


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records decoded to text messages, one per (topic, partition, offset)."""
    return _messages(spark, tables_dir).select(
        "topic", "partition", "offset", "key", "value", "ts", "timestamp_type"
    )


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retained message of every topic, each topic read on its own and the reads combined."""
    records = _records(spark, tables_dir)
    names = [r.topic for r in records.select("topic").distinct().collect()]  # a handful of topics
    read = [messages.read_topic(records, name) for name in sorted(names)]
    return reduce(DataFrame.union, read, messages.read_topic(records.where("false"), ""))


def message_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every message, keys dropped."""
    return messages.message_values(_messages(spark, tables_dir, "value"))


def tokenize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its message position and 0-based token position."""
    return counts.tokenize_values(_messages(spark, tables_dir, "value"))


def unit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word occurrence with weight one."""
    return counts.unit_counts(_messages(spark, tables_dir, "value"))


def window_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per topic and 10-second window of record time: the service's central result."""
    return counts.window_word_counts(_messages(spark, tables_dir, "value", "ts"))


def window_keyed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per topic, 10-second window and message key (NULL keys form one group)."""
    msgs = _messages(spark, tables_dir, "key", "value", "ts", messages.NEAR)
    return counts.window_word_counts(msgs, ("topic", "key"), word_tasks(_records(spark, tables_dir))).select("topic", "window_end_ms", "key", "word", "count")


def window_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and window, with zero rows for empty windows inside each topic's span."""
    occupied = counts.window_message_counts(_messages(spark, tables_dir, "ts"))
    return counts.fill_window_gaps(occupied)


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per topic over all retained messages, no window."""
    return counts.count_words(_messages(spark, tables_dir, "value"), ["topic"])


def key_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per topic and message key over all retained messages, no window."""
    msgs = _messages(spark, tables_dir, "key", "value", messages.NEAR)
    return counts.count_words(msgs, ["topic", "key"], word_tasks(_records(spark, tables_dir)))


def sliding_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per topic over 30-second windows that advance every 10 seconds."""
    return counts.sliding_word_counts(_messages(spark, tables_dir, "value", "ts"))


def window_key_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic, window and key."""
    return profiles.window_key_message_counts(_messages(spark, tables_dir, "key", "ts"))


def key_skew_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: messages, distinct keys, the busiest key and its messages."""
    return profiles.key_skew_per_window(window_key_message_counts(spark, tables_dir))


def distinct_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: token occurrences and different words."""
    return profiles.distinct_words_per_window(_messages(spark, tables_dir, "value", "ts"))


def value_quality_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window: NULL keys and values, empty values, undecodable values, wordless values."""
    records = messages.distinct_records(_records(spark, tables_dir), "key", "value", "timestamp")
    return profiles.value_quality_per_window(records)


def key_vocabulary_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and key over the whole topic: messages, tokens, distinct words."""
    msgs = _messages(spark, tables_dir, "key", "value", messages.NEAR)
    return profiles.key_vocabulary_sizes(msgs, word_tasks(_records(spark, tables_dir)))


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: messages, tokens and its share of the topic's messages."""
    return profiles.partition_skew(_messages(spark, tables_dir, "value"))


def top_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent words of each topic and window."""
    return counts.top_words(window_word_counts(spark, tables_dir))


def word_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's window count next to its count in the window before."""
    return counts.word_count_deltas(window_word_counts(spark, tables_dir))


def keyed_word_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's word counts next to those of the window before, words it stopped using included.

    A key's messages of two minutes meet in one task.  Their copies are dropped and their words
    counted and compared there, so only messages are shuffled, and only once.
    """
    records = _records(spark, tables_dir)
    read = records.select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), F.col("timestamp").alias("ts")
    )
    dealt = counts.deal_by_stretch(read, ("topic", "key"), 1, word_tasks(records)).distinct()
    by = ("topic", "key", "stretch")
    deltas = counts.own_windows(counts.word_count_deltas(counts.window_word_counts(dealt, by), by, with_lost=True))
    return deltas.select("topic", "window_end_ms", "key", "word", "count", "previous_count", "delta")


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words follow each other in messages, and how much more often than chance."""
    return counts.word_pairs(_messages(spark, tables_dir, "value"))


def key_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's sessions of activity, separated by five minutes of silence."""
    return keys.sessions(_messages(spark, tables_dir, "key", "value", "ts"))


def key_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of each key's words within its topic."""
    return keys.word_weights(key_word_counts(spark, tables_dir), word_tasks(_records(spark, tables_dir)))


def format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed word counts as result records: no key, value ``word<TAB>count``."""
    return counts.format_counts(window_word_counts(spark, tables_dir))


def format_keyed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key windowed word counts as result records under the message key."""
    return counts.format_keyed_counts(window_keyed_word_counts(spark, tables_dir))


def address_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formatted counts addressed to the result topic as outbound records with UTF-8 payloads."""
    return format_counts(spark, tables_dir).select(*address(RESULT_TOPIC, F.col("value")))


def collect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed word counts regrouped by word into lists of counts."""
    return counts.collect_counts(window_word_counts(spark, tables_dir))


def sum_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each list of counts added up again: equals the windowed word counts."""
    return counts.sum_counts(collect_counts(spark, tables_dir))


def address_summed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's list of counts summed, formatted and addressed to the result topic."""
    summed = counts.sum_counts(collect_counts(spark, tables_dir))
    lines = counts.count_lines(summed, ["topic"])
    return lines.select(*address(RESULT_TOPIC, F.col("line")))


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's history of window counts, concatenated in window order."""
    return counts.merge_counts(window_word_counts(spark, tables_dir))


def group_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's message texts gathered by key, sorted, duplicates kept.

    A group's list is as large as its key's traffic in one window; use the per-key word counts
    for large volumes rather than this list.
    """
    msgs = _messages(spark, tables_dir, "key", "value", "ts")
    return msgs.groupBy("topic", window_end_ms("ts").alias("window_end_ms"), "key").agg(
        F.sort_array(F.collect_list("value")).alias("lines")
    )


def approx_distinct_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of different words per topic and window."""
    return sketches.approx_distinct_words_per_window(_messages(spark, tables_dir, "value", "ts"))


def approx_distinct_keys_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of different keys per topic and window."""
    return sketches.approx_distinct_keys_per_window(_messages(spark, tables_dir, "key", "ts"))


def approx_heavy_hitters_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 1% of a window's tokens, from a frequent-items sketch."""
    return sketches.approx_heavy_hitters_per_window(_messages(spark, tables_dir, "value", "ts"))


def window_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed word counts written as ``word<TAB>count`` text, one directory per topic and window.

    Directories are ``topic=<t>/window_end_ms=<end>`` below a fresh folder; rewriting a window
    replaces its directory.  Returns the lines as read back from the directories.
    """
    lines = counts.count_lines(window_word_counts(spark, tables_dir), ["topic", "window_end_ms"])
    folder = new_run_folder(spark, "window-file-lines")
    return write_text_dirs(lines, folder, ["topic", "window_end_ms"])
