"""Raw topic records -> text messages.

Stored topic records may hold the same record more than once (rows equal in
``(topic, partition, offset)`` are copies of one record).  A message is one distinct
``(topic, partition, offset)``.  Because copies are identical in every column, removing them is a
``distinct`` over the columns a query needs.  Rows are first hash-partitioned on the position
alone, so the shuffle key is three small columns (not the message bodies), every copy of a record
meets in one task, and a hot message key or Kafka partition is spread by offset; the distinct
then runs as a hash aggregate inside that partitioning, with no second shuffle and no sort.
Message texts go to many small tasks, as the words counted there take much more memory; neighbouring
offsets stay together, so that a window's words are mostly added up before they are shuffled.
Decoding runs after the duplicates are gone, so each record is decoded once.

A producer's retried send is a different record (a new offset) and stays a separate message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.functions.records import decode_utf8
from wordtally.sources.tables import word_tasks

_POSITION = ["topic", "partition", "offset"]
#: Neighbouring offsets of a partition whose texts one task gets.
NEIGHBOURS = 256
#: Which neighbours a message belongs to; read this column along to count words where the texts lie.
NEAR = "_near"
#: Messages equal in these are in one task.
DEALT_BY = ("topic", "partition", NEAR)


def distinct_records(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(topic, partition, offset)`` with the raw ``columns`` kept as stored."""
    keep = _POSITION + [c for c in columns if c not in (*_POSITION, NEAR)]
    if "value" not in keep:
        return raw.select(*keep).repartition(*_POSITION).distinct()
    near = F.floor(F.col("offset") / NEIGHBOURS).alias(NEAR)
    dealt = raw.select(*keep, near).repartition(word_tasks(raw), *DEALT_BY)
    return dealt.distinct().select(*keep, *[NEAR] * (NEAR in columns))


def decode_records(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Messages: ``topic, partition, offset, key, value, ts, timestamp_type`` with text decoded.

    ``columns`` narrows the output to what a query needs (position columns are always kept), so
    the de-duplicating shuffle carries nothing more than that.
    """
    wanted = columns or ("key", "value", "ts", "timestamp_type")
    raw_cols = []
    for c in wanted:
        raw_cols.append("timestamp" if c == "ts" else c)
    rows = distinct_records(raw, *raw_cols)
    out = [F.col(c) for c in _POSITION]
    for c in wanted:
        if c in ("key", "value"):
            out.append(decode_utf8(c).alias(c))
        elif c == "ts":
            out.append(F.col("timestamp").alias("ts"))
        elif c not in _POSITION:
            out.append(F.col(c))
    return rows.select(*out)


def from_kafka(kafka_records: DataFrame) -> DataFrame:
    """Spark's Kafka-source rows -> the stored raw-record layout."""
    return kafka_records.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def message_values(messages: DataFrame) -> DataFrame:
    """Only the text of each message, key dropped; equal values from different messages repeat."""
    return messages.select("value")


def read_topic(raw: DataFrame, topic: str) -> DataFrame:
    """Every retained message of one topic, from the earliest offset of each partition."""
    return decode_records(raw.where(F.col("topic") == F.lit(topic)), ("key", "value", "ts"))
