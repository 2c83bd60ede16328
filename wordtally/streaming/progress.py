"""A stored log of how long each micro-batch of the running streaming queries took."""

from __future__ import annotations

import datetime as dt
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

# Time of the trigger's phases, by the column that holds it.
_PHASES = {
    "latest_offset_ms": "latestOffset",
    "query_planning_ms": "queryPlanning",
    "wal_commit_ms": "walCommit",
    "add_batch_ms": "addBatch",
    "commit_offsets_ms": "commitOffsets",
}
REPORT_SCHEMA = (
    "query_id STRING, run_id STRING, query_name STRING, batch_id BIGINT, triggered_at TIMESTAMP, input_rows BIGINT, "
    "trigger_ms BIGINT, " + ", ".join(f"{column} BIGINT" for column in _PHASES)
)


class ProgressLog(StreamingQueryListener):
    """Appends a report of every finished batch to Parquet files in ``folder``.

    Register it with ``spark.streams.addListener``.  Reports are written ``flush_every`` at a time,
    and all of them when a query ends, so that a lost driver loses only the last few.
    """

    def __init__(self, spark: SparkSession, folder: str, flush_every: int = 30):
        self.spark, self.folder, self.flush_every = spark, folder, flush_every
        self._reports: list[tuple] = []
        self._lock = Lock()

    def onQueryStarted(self, event) -> None:
        """Nothing to report yet."""

    def onQueryIdle(self, event) -> None:
        """A trigger without new data makes no batch."""

    def onQueryProgress(self, event) -> None:
        batch = event.progress
        took = batch.durationMs
        report = (
            str(batch.id),
            str(batch.runId),
            batch.name,
            batch.batchId,
            dt.datetime.fromisoformat(batch.timestamp),
            batch.numInputRows,
            took["triggerExecution"],
            *(took.get(phase) for phase in _PHASES.values()),
        )
        with self._lock:
            self._reports.append(report)
            full = len(self._reports) >= self.flush_every
        if full:
            self.flush()

    def onQueryTerminated(self, event) -> None:
        self.flush()

    def flush(self) -> None:
        """Write the reports that are still held in memory."""
        with self._lock:
            if self._reports:
                reports = self.spark.createDataFrame(self._reports, REPORT_SCHEMA)
                reports.coalesce(1).write.mode("append").parquet(self.folder)
                self._reports = []

    def reports(self) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.folder)


def batch_latency(reports: DataFrame, interval_ms: int = 10_000) -> DataFrame:
    """Each batch's time next to the trigger interval: what was left of it, or how far it fell behind."""
    columns = ["query_id", "run_id", "batch_id", "triggered_at", "input_rows"]
    judged = reports.select(*columns, F.col("trigger_ms").alias("processing_ms")).distinct()
    headroom = F.lit(interval_ms).cast("bigint") - F.col("processing_ms")
    return judged.select("*", headroom.alias("headroom_ms"), (F.col("processing_ms") > interval_ms).alias("behind"))
