"""Queries over the stored progress log of running streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.sources.tables import read_table
from wordtally.streaming.progress import batch_latency

TRIGGER_MS = 10_000


def rate_cap_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per streaming query: the highest rate per partition at which batches keep up with the trigger.

    Fits ``trigger_ms = fixed_ms + ms_per_row * input_rows`` over all batches of all runs.  There is
    no fit if every batch read the same number of rows, and no rate unless more rows take longer
    and an empty batch fits into the trigger interval.
    """
    log = read_table(spark, tables_dir, "query_progress")
    log = log.select("query_id", "run_id", "batch_id", "partitions", "input_rows", "trigger_ms").distinct()
    varied = F.min("input_rows") < F.max("input_rows")
    fitted = log.groupBy("query_id").agg(
        F.count("*").alias("batches"),
        F.when(varied, F.regr_intercept("trigger_ms", "input_rows")).alias("fixed_ms"),
        F.when(varied, F.regr_slope("trigger_ms", "input_rows")).alias("ms_per_row"),
        F.max("partitions").alias("partitions"),
    )
    rows = (TRIGGER_MS - F.col("fixed_ms")) / F.col("ms_per_row")
    rate = F.when((F.col("ms_per_row") > 0) & (F.col("fixed_ms") < TRIGGER_MS), rows / (TRIGGER_MS / 1000 * F.col("partitions")))
    return fitted.select("query_id", "batches", "fixed_ms", "ms_per_row", rate.alias("max_rate"))


def stream_batch_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each micro-batch's time compares with the trigger interval."""
    return batch_latency(read_table(spark, tables_dir, "query_progress"), TRIGGER_MS)
