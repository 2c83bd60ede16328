"""Replays of many requests over one small topic; records and requests are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from wordtally.streaming import jobs


def test_a_failed_stream_stops_the_others(spark):
    stopped = []

    class Query:
        def __init__(self, fails):
            self.fails = fails

        def awaitTermination(self):
            if self.fails:
                raise RuntimeError("made to fail")

        def stop(self):
            stopped.append(self)

    with pytest.raises(RuntimeError):
        jobs.await_all((Query(i == 1) for i in range(9)), at_once=3)
    assert len(stopped) == 2
