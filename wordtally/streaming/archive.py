"""A lasting archive of a topic's messages, for replays that outlive the topic's retention."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.streaming.tables import complete_folders

_SCHEMA = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, ts TIMESTAMP, timestamp_type INT"


@dataclass
class MessageArchive:
    """Messages as Parquet files that each hold a stretch of offsets.

    Each batch is a segment, ``<folder>/level=0/first=<batch id>``.  Every ``merge_every`` segments of
    one level are merged into one of the next, so a message is rewritten once per level, and most lie
    in a few large segments.  Files are sorted by topic, partition and offset: a reader that asks for
    some offsets skips all other files by their statistics.  A batch that runs again replaces its
    segments.  Merged segments stay on disk but are not read; ``merged_away`` names them.
    """

    folder: str
    merge_every: int = 20

    def __post_init__(self):
        if self.merge_every < 2:
            raise ValueError("merge_every must be at least 2")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Store one batch's raw records, which no earlier batch may have had."""
        spark = records.sparkSession
        columns = ["topic", "partition", "offset", "key", "value", F.col("timestamp").alias("ts"), "timestamp_type"]
        self._write(records.select(*columns), 0, batch_id)
        level, size = 1, self.merge_every
        while (batch_id + 1) % size == 0:
            first, step = batch_id + 1 - size, size // self.merge_every
            parts = [self._segment(level - 1, b) for b in range(first, batch_id + 1, step)]
            self._write(spark.read.schema(_SCHEMA).parquet(*parts), level, first)
            level, size = level + 1, size * self.merge_every

    def messages(self, spark: SparkSession) -> DataFrame:
        """Everything archived: ``topic, partition, offset, key, value, ts, timestamp_type``, undecoded."""
        current = self._segments(spark)[0]
        return spark.read.schema(_SCHEMA).parquet(*current) if current else spark.createDataFrame([], _SCHEMA)

    def merged_away(self, spark: SparkSession) -> list[str]:
        """Segments whose messages a larger one holds too; they can be deleted when no reader uses them."""
        return self._segments(spark)[1]

    def _segment(self, level: int, first: int) -> str:
        return f"{self.folder}/level={level}/first={first}"

    def _segments(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """Segments to read, and those that they replace."""
        found = []
        for path in complete_folders(spark, f"{self.folder}/level=*/first=*"):
            level, first = (int(part.split("=")[1]) for part in path.split("/")[-2:])
            found.append((first, -level, path))
        current, replaced, end = [], [], 0
        for first, level, path in sorted(found):
            if first < end:
                replaced.append(path)
            else:
                current.append(path)
                end = first + self.merge_every**-level
        return current, replaced

    def _write(self, rows: DataFrame, level: int, first: int) -> None:
        order = ["topic", "partition", "offset"]
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(self._segment(level, first))
