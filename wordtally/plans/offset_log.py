"""Queries over a stream run's offset log (``batch_offsets``) and the records it read.

These recompute, from the logged offset ranges, what each micro-batch of a checkpointed run read
and emitted, and where a restarted run would begin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.operators import messages, offset_log
from wordtally.sinks import write_text_dirs
from wordtally.session import new_run_folder
from wordtally.sources.tables import read_table, word_tasks


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_offsets")


def _tagged(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    records = read_table(spark, tables_dir, "topic_records")
    msgs = messages.decode_records(records, columns or ("ts",))
    tasks = word_tasks(records) if "value" in columns else None
    return offset_log.batch_messages(msgs, _log(spark, tables_dir), tasks)


def logged_batch_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages each logged batch read, 0 for batches that read none."""
    return offset_log.message_counts(_tagged(spark, tables_dir, "ts"), _log(spark, tables_dir))


def logged_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of each logged batch, from its own messages only."""
    return offset_log.word_counts(_tagged(spark, tables_dir, "value"))


def logged_batch_keyed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per message key of each logged batch."""
    return offset_log.word_counts(_tagged(spark, tables_dir, "key", "value"), by=("key",)).select(
        "topic", "batch_id", "key", "word", "count"
    )


def logged_batch_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``word<TAB>count`` lines of each logged batch, written one directory per batch and read back.

    Every logged batch gets its directory, also one without lines.
    """
    lines = offset_log.file_lines(logged_batch_word_counts(spark, tables_dir))
    folder = new_run_folder(spark, "logged-batch-lines")
    batches = offset_log.batch_ids(_log(spark, tables_dir))
    return write_text_dirs(lines, folder, ["topic", "batch_id"], batches)


def logged_batch_sliding_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over windows of three consecutive logged batches, sliding by one batch."""
    return offset_log.sliding_word_counts(logged_batch_word_counts(spark, tables_dir), _log(spark, tables_dir))


def logged_batch_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and partition: offsets spanned and messages present."""
    return offset_log.batch_sizes(_tagged(spark, tables_dir, "ts"), _log(spark, tables_dir))


def logged_batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: how long its messages waited before the batch was planned."""
    return offset_log.batch_latency(_tagged(spark, tables_dir, "ts"), _log(spark, tables_dir))


def pending_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: where a stopped run resumes and how many retained messages lie ahead."""
    msgs = messages.distinct_records(read_table(spark, tables_dir, "topic_records"))
    return offset_log.pending_after_stop(msgs, _log(spark, tables_dir))


def offset_log_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, overlaps, backward ranges and conflicting re-plans in the offset log."""
    return offset_log.check_log(_log(spark, tables_dir))


def restart_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: the batch and offsets a restarted run begins with."""
    return offset_log.restart_positions(_log(spark, tables_dir))


def rerun_batch_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per re-planned batch: how many result records its re-runs published again."""
    return offset_log.rerun_outputs(_tagged(spark, tables_dir, "value"), _log(spark, tables_dir))
