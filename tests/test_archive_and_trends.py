"""The message archive and the lists of trending words, over several batches, restarts and late messages."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from wordtally.operators import counts, messages
from wordtally.streaming import jobs
from wordtally.streaming.archive import MessageArchive

DRAIN = jobs.Trigger(available_now=True)


def test_archive_files_hold_stretches_of_offsets(spark):
    archive = MessageArchive(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert archive.messages(spark).collect() == []
    columns = ["CAST(id AS STRING) AS value", "'t' AS topic", "CAST(id % 3 AS INT) AS partition", "id AS offset"]
    rows = spark.range(30_000).selectExpr("CAST(NULL AS BINARY) AS key", *columns, "now() AS timestamp", "0 AS timestamp_type")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # or so few rows would make a single file
    try:
        archive.add(rows.withColumn("value", F.col("value").cast("binary")), 0)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    place = F.struct("partition", "offset")
    files = archive.messages(spark).groupBy(F.input_file_name()).agg(F.min(place).alias("low"), F.max(place).alias("high"))
    spans = sorted((tuple(r.low), tuple(r.high)) for r in files.collect())
    assert len(spans) > 3 and all(a[1] < b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_trending_words_are_cut_at_ten_and_tie_by_word(spark):
    rows = [("t", 10_000, f"w{i:02}", 5) for i in range(12)] + [("t", 40_000, "w00", 5), ("t", 40_000, "w01", 6)]
    got = counts.trending_words(spark.createDataFrame(rows, "topic string, window_end_ms long, word string, count long"))
    lists = {}
    for r in got.orderBy("window_end_ms", "rank").collect():
        lists.setdefault(r.window_end_ms, []).append((r.rank, r.word, r["count"], r.previous_count))
    assert lists[10_000] == [(i + 1, f"w{i:02}", 5, 0) for i in range(10)]
    assert lists[40_000] == [(1, "w01", 6, 5)]
