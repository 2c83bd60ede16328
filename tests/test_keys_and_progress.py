"""Sessions, telling words and word pairs of made-up messages, and the progress log of a live query."""

from __future__ import annotations

import datetime as dt
import math
import time

import pytest

from wordtally.operators import counts
from wordtally.streaming.progress import ProgressLog, batch_latency


def _at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_deltas_with_and_without_lost_words(spark):
    rows = [("t", "k", 10_000, "a", 2), ("t", "k", 10_000, "b", 1), ("t", "k", 20_000, "a", 5), ("t", None, 20_000, "b", 1)]
    counted = spark.createDataFrame(rows, "topic string, key string, window_end_ms long, word string, count long")
    deltas = {tuple(r) for r in counts.word_count_deltas(counted, ("topic", "key")).collect()}
    same = {("t", "k", 10_000, "a", 2, 0, 2), ("t", "k", 10_000, "b", 1, 0, 1), ("t", "k", 20_000, "a", 5, 2, 3), ("t", None, 20_000, "b", 1, 0, 1)}
    assert deltas == same
    lost = {tuple(r) for r in counts.word_count_deltas(counted, ("topic", "key"), with_lost=True).collect()}
    assert lost == same | {("t", "k", 20_000, "b", 0, 1, -1)}


def test_word_pairs_stay_within_messages(spark):
    rows = [("t", v) for v in ("a b a", "A, b", "b", "", "!!!", None, "?a a")]
    pairs = counts.word_pairs(spark.createDataFrame(rows, "topic string, value string")).collect()
    assert {(r.first_word, r.second_word): (r["count"], r.lift) for r in pairs} == {
        ("a", "b"): (2, pytest.approx(2 * 5 / (3 * 2))),
        ("b", "a"): (1, pytest.approx(1 * 5 / (1 * 3))),
        ("", "a"): (1, pytest.approx(1 * 5 / (1 * 3))),
        ("a", "a"): (1, pytest.approx(1 * 5 / (3 * 3))),
    }


def test_live_queries_are_reported_like_stored_ones(spark, tmp_path):
    """Three batches of a live query, the second slower than the interval that it is judged by."""
    log = ProgressLog(spark, str(tmp_path / "log"), flush_every=2)
    source = str(tmp_path / "source")
    for n in (1, 2, 3):
        spark.range(n).coalesce(1).write.mode("append").parquet(source)
    spark.streams.addListener(log)
    try:
        stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
        slow = lambda batch, n: time.sleep(3 if n == 1 else 0)
        query = stream.writeStream.queryName("live").foreachBatch(slow).trigger(availableNow=True).start()
        query.awaitTermination()
        wanted = time.time() + 30
        while time.time() < wanted and ((tmp_path / "log").exists() is False or log.reports().count() < 3):
            time.sleep(0.2)
    finally:
        spark.streams.removeListener(log)
    reports = log.reports().where("query_name = 'live'").orderBy("batch_id").collect()
    assert [(r.batch_id, r.query_id, r.run_id) for r in reports] == [(n, str(query.id), str(query.runId)) for n in range(3)]
    assert all(r.add_batch_ms <= r.trigger_ms for r in reports)
    judged = batch_latency(log.reports().union(log.reports()), interval_ms=3000).orderBy("batch_id").collect()
    assert len(judged) == 3 and judged[1].behind and judged[1].headroom_ms == 3000 - judged[1].processing_ms < 0
