"""Offset logs, replays and re-sent messages on hand-made rows."""

from __future__ import annotations

import datetime as dt

from wordtally.operators import messages, offset_log, profiles

NOON = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    """Rows ``(partition, batch, start, end, planned minute)``."""
    data = [("t", p, b, s, e, NOON + dt.timedelta(minutes=m), True) for p, b, s, e, m in rows]
    schema = "topic string, partition int, batch_id long, start_offset long, end_offset long, planned_at timestamp, committed boolean"
    return spark.createDataFrame(data, schema)


def test_a_faulty_log_shows_every_problem(spark):
    rows = [
        *[(0, 0, 0, 10, 0), (0, 1, 10, 20, 1), (0, 1, 10, 20, 5), (0, 2, 20, 20, 6)],  # clean, with a re-plan
        *[(1, 0, 0, 10, 0), (1, 1, 12, 20, 1), (1, 3, 18, 25, 3)],  # a gap, then an overlap after a missing batch
        *[(2, 0, 5, 3, 0), (2, 1, 3, 9, 1), (2, 1, 3, 8, 2), (2, 2, 8, 9, 3)],  # backward, then planned differently
    ]
    got = {(r.partition, r.batch_id, r.problem) for r in offset_log.check_log(_log(spark, rows)).collect()}
    assert got == {(1, 1, "gap"), (1, 3, "overlap"), (2, 0, "negative_range"), (2, 1, "conflicting_replan")}


def _messages(spark, rows):
    return spark.createDataFrame([("t", p, o, v) for p, o, v in rows], "topic string, partition int, offset long, value string")


def _requests(spark, rows):
    return spark.createDataFrame([(r, "t", p, s) for r, p, s in rows], "request_id long, topic string, partition int, start_offset long")


def test_vocabulary_of_keys_without_words(spark):
    rows = [("a", "x y x"), ("a", None), ("a", "..."), (None, None), (None, ""), ("b", "!")]
    msgs = spark.createDataFrame([("t", *r) for r in rows], "topic string, key string, value string")
    got = {(r.key, r.messages, r.tokens, r.distinct_words) for r in profiles.key_vocabulary_sizes(msgs).collect()}
    assert got == {("a", 3, 3, 2), (None, 2, 1, 1), ("b", 1, 0, 0)}
