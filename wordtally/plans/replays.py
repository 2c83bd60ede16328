"""Queries about offsets: retained ranges, capped replays, replays from chosen offsets, late and re-sent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtally.operators import messages, positions
from wordtally.sources.tables import read_table

# Cap of the capped replay: records per second per partition, and the batch interval.
REPLAY_RATE_PER_PARTITION = 50
REPLAY_BATCH_SECONDS = 10
# A record is late when it lags its partition by more than one 10-second window.
LATENESS_US = 10_000_000


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "replay_requests")


def partition_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: retained offset range, messages and missing offsets."""
    return positions.offset_ranges(messages.distinct_records(_records(spark, tables_dir)))


def throttled_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog spread over capped micro-batches: each batch's offsets per partition."""
    cap = REPLAY_RATE_PER_PARTITION * REPLAY_BATCH_SECONDS
    return positions.throttled_batches(messages.distinct_records(_records(spark, tables_dir)), cap)


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages more than one window behind the newest timestamp their partition already showed."""
    msgs = messages.decode_records(_records(spark, tables_dir), ("ts",))
    return positions.late_records(msgs, LATENESS_US)


def producer_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create-time messages a retrying producer wrote again, with the original's offset."""
    digests = positions.content_digests(_records(spark, tables_dir))
    return positions.producer_retry_duplicates(messages.distinct_records(digests, *digests.columns))


def read_from_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages each replay request reads from its partitions and offsets."""
    msgs = messages.decode_records(_records(spark, tables_dir), ("key", "value"))
    return positions.read_from_offsets(_requests(spark, tables_dir), msgs).select(
        "request_id", "topic", "partition", "offset", "key", "value"
    )


def replay_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over everything each replay request reads."""
    msgs = messages.decode_records(_records(spark, tables_dir), ("value",))
    return positions.replay_word_counts(_requests(spark, tables_dir), msgs)
