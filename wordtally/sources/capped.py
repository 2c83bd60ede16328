"""A stored topic as a stream with a rate cap on every partition.

Spark's file stream can only cap the number of files in a batch, and one hot partition may fill
them.  Here the stream's offset is a position in each partition, as with Kafka: every batch is a
handful of offset ranges, kept in the query's checkpoint, and executors read the records of those
ranges.  A batch that runs again after a failure gets the same ranges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from wordtally.operators.messages import distinct_records
from wordtally.operators.positions import offset_ranges

RANGE_SCHEMA = "topic STRING, partition INT, start_offset BIGINT, end_offset BIGINT, first_batch BIGINT, per_batch BIGINT"

#: Key of the next batch's number among a stream's positions.
_BATCH = "batch"


class _RangeReader(SimpleDataSourceStreamReader):
    """Hands out the next range of every partition; positions are ``[topic, partition]`` as JSON."""

    def __init__(self, options: dict):
        self.bounds = json.loads(options["bounds"])
        self.per_batch = int(options.get("per_batch", 0))
        self.batches = int(options.get("batches", 1))

    def initialOffset(self) -> dict:
        return {_BATCH: 0} | {position: first for position, (first, _) in self.bounds.items()}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end, used = dict(start), 0
        for position, (first, stop) in self.bounds.items():
            at = start.get(position, first)
            end[position] = max(at, min(at + self.per_batch * self.batches, stop) if self.per_batch else stop)
            taken = end[position] - at
            used = max(used, -(-taken // self.per_batch) if self.per_batch else min(taken, 1))
        end[_BATCH] = start[_BATCH] + used
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        ranges = [
            (*json.loads(position), start.get(position, self.bounds.get(position, (stop,))[0]), stop)
            for position, stop in end.items()
            if position != _BATCH
        ]
        # A list's iterator, as Spark copies it.
        return iter([(*r, start[_BATCH], self.per_batch or r[3] - r[2]) for r in ranges if r[2] < r[3]])


class OffsetRanges(DataSource):
    """Streaming source ``offset_ranges``: rows ``topic, partition, start_offset, end_offset, first_batch, per_batch``."""

    @classmethod
    def name(cls) -> str:
        return "offset_ranges"

    def schema(self) -> str:
        return RANGE_SCHEMA

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _RangeReader(self.options)


def read_capped_ranges(records: DataFrame, per_batch: int | None = None, batches_per_trigger: int = 1) -> DataFrame:
    """Stream the offset ranges of stored ``records``, at most ``per_batch`` offsets per partition and batch.

    The cap counts offsets, so gaps use it up, and what one partition leaves unused goes to no
    other.  Without a cap one batch takes everything.  A trigger can take the next few batches together,
    which saves time on a long backlog; each keeps its own number and offsets.  The stream covers what is stored when it starts;
    a later start on the same checkpoint goes on with what was added since.
    """
    spark = records.sparkSession
    spark.dataSource.register(OffsetRanges)
    # One row per partition of the topics.
    bounds = {
        json.dumps([r.topic, r.partition]): (r.earliest_offset, r.latest_offset + 1) for r in offset_ranges(records).collect()
    }
    stream = spark.readStream.format("offset_ranges").option("bounds", json.dumps(bounds))
    return stream.option("per_batch", str(per_batch or 0)).option("batches", str(batches_per_trigger)).load()


def batch_numbers(ranges: Sequence[Row]) -> range:
    """Numbers of the batches that one trigger's ranges hold."""
    first = min(r.first_batch for r in ranges)
    return range(first, max(r.first_batch - (r.start_offset - r.end_offset) // r.per_batch for r in ranges))


def records_in(records: DataFrame, ranges: Sequence[Row], *columns: str) -> DataFrame:
    """The distinct stored records of one trigger's ``ranges``, each with its ``batch_id``.

    The ranges, one per partition, become a filter that reaches the files, so a table sorted by
    partition and offset is read only where the ranges lie.
    """
    of = [(F.col("topic") == r.topic) & (F.col("partition") == r.partition) for r in ranges]
    inside = [own & F.col("offset").between(r.start_offset, r.end_offset - 1) for own, r in zip(of, ranges, strict=True)]
    batch = [
        F.when(own, F.expr(f"{r.first_batch} + (offset - {r.start_offset}) DIV {r.per_batch}")) for own, r in zip(of, ranges, strict=True)
    ]
    found = distinct_records(records.where(reduce(or_, inside, F.lit(False))), *columns)
    return found.withColumn("batch_id", F.coalesce(*batch, F.lit(None).cast("bigint")))
