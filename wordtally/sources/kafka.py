"""Kafka topics through Spark's Kafka connector.

The connector jar must be on the classpath (``spark-sql-kafka-0-10``).  These helpers only build
reader options; the same transforms then run on the DataFrame the connector returns, whose
schema is ``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP, timestampType INT``.  Use :func:`wordtally.operators.messages.from_kafka`
to bring it to the stored-record layout.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Batch interval of the service, used to turn a per-second cap into a per-trigger cap.
BATCH_INTERVAL_SECONDS = 10


def kafka_source_options(
    brokers: str,
    topic: str | None = None,
    *,
    starting_offsets: str = "earliest",
    assign: str | None = None,
    max_rate_per_partition: int | None = None,
    partitions: int | None = None,
    group_id_prefix: str | None = None,
    fetch_retries: int | None = None,
) -> dict[str, str]:
    """Reader options for one topic.

    ``starting_offsets`` is ``earliest``, ``latest`` or a JSON map of per-partition offsets.
    ``assign`` (see :func:`assign_offsets_json`) reads only the named partitions instead of
    subscribing to the whole topic.  ``max_rate_per_partition`` caps records per second per
    partition on average; Spark's cap is a total per trigger, so it becomes rate x interval x
    partitions.  For a cap that holds for each partition see :func:`read_capped_topic_stream`.
    """
    opts = {"kafka.bootstrap.servers": brokers, "startingOffsets": starting_offsets}
    if assign is not None:
        opts["assign"] = assign
    elif topic is not None:
        opts["subscribe"] = topic
    else:
        raise ValueError("give a topic or an assignment")
    if max_rate_per_partition:
        if not partitions:
            raise ValueError("a per-partition cap needs the topic's partition count")
        opts["maxOffsetsPerTrigger"] = str(
            max_rate_per_partition * BATCH_INTERVAL_SECONDS * partitions
        )
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if fetch_retries is not None:
        opts["fetchOffset.numRetries"] = str(fetch_retries)
    return opts


def assign_offsets_json(topic: str, offsets: Mapping[int, int]) -> tuple[str, str]:
    """``assign`` and ``startingOffsets`` values that read ``{partition: first offset}`` only.

    Kafka's own markers work as offsets: -2 is the earliest retained offset, -1 the latest.
    """
    parts = sorted(int(p) for p in offsets)
    assign = json.dumps({topic: parts})
    starting = json.dumps({topic: {str(p): int(offsets[p]) for p in parts}})
    return assign, starting


def read_topic_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A streaming DataFrame of raw Kafka records."""
    return spark.readStream.format("kafka").options(**options).load()


def read_capped_topic_stream(
    spark: SparkSession, brokers: str, topic: str, partitions: Sequence[int], max_rate_per_partition: int, **options
) -> DataFrame:
    """A topic's records, with no partition read faster than ``max_rate_per_partition`` a second.

    Spark shares one cap among the partitions of a source by their backlog, so each partition is
    a source of its own here.
    """
    streams = [
        read_topic_stream(spark, capped)
        for capped in capped_partition_options(brokers, topic, partitions, max_rate_per_partition, **options)
    ]
    return reduce(DataFrame.union, streams)


def capped_partition_options(
    brokers: str, topic: str, partitions: Sequence[int], max_rate_per_partition: int, **options
) -> list[dict[str, str]]:
    """Reader options of one source for each partition, each with the cap of that partition."""
    return [
        kafka_source_options(
            brokers, assign=json.dumps({topic: [p]}), max_rate_per_partition=max_rate_per_partition, partitions=1, **options
        )
        for p in partitions
    ]


def read_topic_batch(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A batch DataFrame of the raw Kafka records that are retained now."""
    batch = dict(options)
    batch.pop("maxOffsetsPerTrigger", None)
    batch.setdefault("endingOffsets", "latest")
    return spark.read.format("kafka").options(**batch).load()
