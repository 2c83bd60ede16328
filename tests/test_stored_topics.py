"""Queries over topics stored as folders of part files; the records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from wordtally.operators.ranking import consecutive_rank
from wordtally.plans import landing, topics
from wordtally.session import checkpoint_root


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ranks_match_a_plain_sort(spark):
    """With ties in time, and every column of the result read at once."""
    rows = spark.range(100_000).select(
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(40_000))).alias("at"), F.col("id").cast("string").alias("name")
    )
    got = consecutive_rank(rows, ["at", "name"], F.date_trunc("hour", "at")).toPandas().sort_values("rank")
    assert got["rank"].tolist() == list(range(100_000))
    assert got[["at", "name"]].apply(tuple, axis=1).is_monotonic_increasing


def test_invalid_lines_are_written_to_a_folder(spark, data_root):
    def runs():
        return set(Path(checkpoint_root(spark)).glob("landed-lines-*"))

    before = runs()
    assert landing.parse_landed_lines(spark, f"{data_root}/sf0.001").count()
    (run,) = runs() - before
    written = spark.read.parquet(f"{run}/status=invalid").select("file_path", "line_no", "line")
    assert written.count()
    assert _rows(written) == _rows(landing.quarantine_landed_lines(spark, f"{data_root}/sf0.001"))
