"""A stream run's offset log: which offsets each micro-batch read, and what that implies.

The log has one row per (topic, batch_id, partition, planned_at) with the batch's
``[start_offset, end_offset)`` in that partition and whether the run committed it.  A batch
re-planned after a failure appears again with a later ``planned_at``; its latest row is the one
that counts.  The log grows with the number of micro-batches (time), not with the data, so the
per-partition windows here sort at most one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtally.functions.records import count_line
from wordtally.functions.text import tokens
from wordtally.operators.ranges import join_offsets_to_ranges

BATCH_KEYS = ["topic", "batch_id"]


def latest_ranges(log: DataFrame) -> DataFrame:
    """One row per (topic, batch_id, partition): the range of its latest plan."""
    latest = Window.partitionBy("topic", "batch_id", "partition").orderBy(F.col("planned_at").desc())
    return (
        log.withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .select("topic", "batch_id", "partition", "start_offset", "end_offset")
    )


def batch_messages(messages: DataFrame, log: DataFrame, tasks: int | None = None) -> DataFrame:
    """Messages tagged with the logged batch that read them: ``topic, batch_id, partition, offset, ...``."""
    return join_offsets_to_ranges(messages, latest_ranges(log), tasks=tasks).drop("start_offset", "end_offset")


def batch_ids(log: DataFrame) -> DataFrame:
    return log.select(*BATCH_KEYS).distinct()


def message_counts(tagged: DataFrame, log: DataFrame) -> DataFrame:
    """``topic, batch_id, count`` for every logged batch, 0 when it read nothing."""
    per_batch = tagged.groupBy(*BATCH_KEYS).agg(F.count(F.lit(1)).alias("count"))
    return batch_ids(log).join(per_batch, BATCH_KEYS, "left").select(
        *BATCH_KEYS, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def word_counts(tagged: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``topic, batch_id, by..., word, count`` over each batch's own messages."""
    words = tagged.select(*BATCH_KEYS, *by, F.explode(tokens(F.col("value"))).alias("word"))
    return words.groupBy(*BATCH_KEYS, *by, "word").agg(F.count(F.lit(1)).alias("count"))


def file_lines(batch_counts: DataFrame) -> DataFrame:
    """``topic, batch_id, line`` with ``line = word<TAB>count``."""
    return batch_counts.select(*BATCH_KEYS, count_line("word", "count").alias("line"))


def sliding_word_counts(batch_counts: DataFrame, log: DataFrame, batches: int = 3) -> DataFrame:
    """Words over windows of ``batches`` consecutive batches, one window ending at each logged batch.

    Each batch's counts are added into the windows ending at it and at the next ``batches - 1``
    batch ids; windows are kept only for end batches present in the log.
    """
    ends = F.array(*[F.col("batch_id") + F.lit(i) for i in range(batches)])
    spread = batch_counts.select("topic", F.explode(ends).alias("end_batch_id"), "word", "count")
    present = batch_ids(log).withColumnRenamed("batch_id", "end_batch_id")
    return (
        spread.join(present, ["topic", "end_batch_id"], "left_semi")
        .groupBy("topic", "end_batch_id", "word")
        .agg(F.sum("count").alias("count"))
    )


def batch_sizes(tagged: DataFrame, log: DataFrame) -> DataFrame:
    """Per (topic, batch_id, partition): offsets the range spans and messages present in it."""
    ranges = latest_ranges(log)
    present = tagged.groupBy("topic", "batch_id", "partition").agg(F.count(F.lit(1)).alias("messages"))
    return ranges.join(present, ["topic", "batch_id", "partition"], "left").select(
        "topic",
        "batch_id",
        "partition",
        (F.col("end_offset") - F.col("start_offset")).alias("offsets_spanned"),
        F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages"),
    )


def plan_times(log: DataFrame) -> DataFrame:
    """Per (topic, batch_id): the committed plan's time, else the latest plan's time."""
    return log.groupBy(*BATCH_KEYS).agg(
        F.coalesce(
            F.max(F.when(F.col("committed"), F.col("planned_at"))), F.max("planned_at")
        ).alias("plan_time")
    )


def batch_latency(tagged: DataFrame, log: DataFrame) -> DataFrame:
    """Per batch that read a message: messages and the least and greatest wait in microseconds."""
    wait = F.unix_micros(F.col("plan_time")) - F.unix_micros(F.col("ts"))
    return (
        tagged.join(plan_times(log), BATCH_KEYS)
        .groupBy(*BATCH_KEYS)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min(wait).alias("min_wait_us"),
            F.max(wait).alias("max_wait_us"),
        )
    )


def resume_offsets(log: DataFrame) -> DataFrame:
    """Per (topic, partition): end of the last committed batch, else the first start offset."""
    last_committed = Window.partitionBy("topic", "partition").orderBy(F.col("batch_id").desc(), F.col("planned_at").desc())
    committed = (
        log.where(F.col("committed"))
        .withColumn("_r", F.row_number().over(last_committed))
        .where(F.col("_r") == 1)
        .select("topic", "partition", F.col("end_offset").alias("_committed_end"))
    )
    first = log.groupBy("topic", "partition").agg(F.min("start_offset").alias("_first_start"))
    return first.join(committed, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("_committed_end", "_first_start").alias("resume_offset")
    )


def pending_after_stop(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Per (topic, partition) of the log: the resume offset and retained messages at or after it."""
    resume = resume_offsets(log)
    # One row per Kafka partition of the logged topics: a size fixed by topic configuration.
    pending = (
        messages.join(F.broadcast(resume), ["topic", "partition"])
        .where(F.col("offset") >= F.col("resume_offset"))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("pending_messages"))
    )
    return resume.join(pending, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "resume_offset",
        F.coalesce(F.col("pending_messages"), F.lit(0)).cast("bigint").alias("pending_messages"),
    )


def check_log(log: DataFrame) -> DataFrame:
    """``topic, partition, batch_id, problem`` for every inconsistency of the log.

    Problems: ``negative_range`` (a row ends before it starts), ``conflicting_replan`` (plans of
    one batch disagree), ``gap`` and ``overlap`` (against the nearest lower batch of the partition).
    """
    per_batch = log.groupBy("topic", "partition", "batch_id").agg(
        F.max(F.when(F.col("end_offset") < F.col("start_offset"), 1).otherwise(0)).alias("_neg"),
        (F.countDistinct("start_offset", "end_offset") > 1).alias("_conflict"),
    )
    ranges = latest_ranges(log)
    previous = Window.partitionBy("topic", "partition").orderBy("batch_id")
    ordered = ranges.withColumn("_prev_end", F.lag("end_offset").over(previous))
    checked = ordered.join(per_batch, ["topic", "partition", "batch_id"])
    problems = F.array(
        F.when(F.col("_neg") == 1, F.lit("negative_range")),
        F.when(F.col("_conflict"), F.lit("conflicting_replan")),
        F.when(F.col("start_offset") > F.col("_prev_end"), F.lit("gap")),
        F.when(F.col("start_offset") < F.col("_prev_end"), F.lit("overlap")),
    )
    return (
        checked.select("topic", "partition", "batch_id", F.explode(problems).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def restart_positions(log: DataFrame) -> DataFrame:
    """Per (topic, partition): the batch a restarted run begins with and the offsets it reads."""
    last = log.groupBy("topic", "partition").agg(F.max("batch_id").alias("batch_id"))
    last_rows = log.join(last, ["topic", "partition", "batch_id"]).groupBy("topic", "partition", "batch_id").agg(
        F.max(F.col("committed").cast("int")).alias("_done"),
        F.max_by("start_offset", "planned_at").alias("_start"),
        F.max_by("end_offset", "planned_at").alias("_end"),
    )
    rerun = F.col("_done") == 0
    return last_rows.select(
        "topic",
        "partition",
        F.when(rerun, F.col("batch_id")).otherwise(F.col("batch_id") + 1).alias("next_batch_id"),
        rerun.alias("rerun"),
        F.when(rerun, F.col("_start")).otherwise(F.col("_end")).alias("start_offset"),
        F.when(rerun, F.col("_end")).otherwise(F.lit(None).cast("bigint")).alias("end_offset"),
    )


def rerun_outputs(tagged: DataFrame, log: DataFrame) -> DataFrame:
    """Per batch planned more than once: plans, distinct words of one run, records published again."""
    replanned = log.groupBy(*BATCH_KEYS).agg(F.countDistinct("planned_at").alias("times_planned")).where(
        F.col("times_planned") > 1
    )
    words = (
        tagged.join(replanned.select(*BATCH_KEYS), BATCH_KEYS, "left_semi")
        .select(*BATCH_KEYS, F.explode(tokens(F.col("value"))).alias("word"))
        .distinct()
        .groupBy(*BATCH_KEYS)
        .agg(F.count(F.lit(1)).alias("word_records"))
    )
    return replanned.join(words, BATCH_KEYS, "left").select(
        *BATCH_KEYS,
        "times_planned",
        F.coalesce(F.col("word_records"), F.lit(0)).cast("bigint").alias("word_records"),
        ((F.col("times_planned") - 1) * F.coalesce(F.col("word_records"), F.lit(0))).cast("bigint").alias(
            "duplicate_records"
        ),
    )
