"""Queries over landed JSON-lines files, given as the ``landed_lines`` table.

The table holds one row per line: ``file_path, file_mtime, line_no, line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.functions.windows import window_end_ms
from wordtally.operators import counts, landing
from wordtally.session import new_run_folder
from wordtally.sources.tables import read_table


LINES_SCHEMA = "file_path string, file_mtime timestamp, line_no int, line string"


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.classify_lines(read_table(spark, tables_dir, "landed_lines", LINES_SCHEMA))


def _set_aside(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate each line once; write valid and invalid ones to folders of their own and read them back.

    The folders are ``status=valid`` and ``status=invalid`` below a fresh run folder.
    """
    classified = _classified(spark, tables_dir).where("status <> 'blank'")
    folder = new_run_folder(spark, "landed-lines")
    classified.write.partitionBy("status").parquet(folder)
    written = spark.read.schema(classified.schema).parquet(folder)
    return written.where("status = 'valid'"), written.where("status = 'invalid'")


def parse_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed lines as messages with their file and line number; invalid lines are set aside."""
    return landing.parsed_lines(_set_aside(spark, tables_dir)[0])


def quarantine_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that fail validation, unchanged, with their file and line number."""
    return landing.quarantined_lines(_set_aside(spark, tables_dir)[1])


def dedupe_landed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One landed message per (partition, offset), re-landed copies collapsed."""
    return landing.dedupe_messages(_classified(spark, tables_dir))


def landed_file_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: its batch as a one-file-per-trigger stream, and valid/invalid/blank lines."""
    return landing.file_batches(_classified(spark, tables_dir))


def _timed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_landed_messages(spark, tables_dir).where(F.col("ts").isNotNull())


def landed_window_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 10-second window of message time over de-duplicated landed messages."""
    valid, _ = _set_aside(spark, tables_dir)
    return counts.window_word_counts(landing.dedupe_messages(valid).where("ts IS NOT NULL"), by=())


def landed_window_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed messages per 10-second window, empty windows inside the span given as 0."""
    msgs = _timed_messages(spark, tables_dir)
    occupied = msgs.groupBy(window_end_ms("ts").alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.fill_window_gaps(occupied, by=())
