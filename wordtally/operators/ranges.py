"""Offset-range joins without comparing every message with every range of its partition.

Joining messages to offset ranges on ``(topic, partition)`` alone puts a whole Kafka partition
on one task and compares each message with every range, which is quadratic and skewed when one
partition is hot.  Instead both sides get a bin number, ``offset div width``: a range is
exploded into the bins it touches, a message falls in exactly one bin, and the equi-join runs on
``(topic, partition, bin)`` followed by the exact range test.  ``width`` is chosen per partition
from the ranges themselves (their average length), so a range touches about two bins and a bin
holds about two ranges, whatever the offsets look like.  Ranges that reach to the end of a large
partition would leave it in a few bins, so no bin is wider than ``WIDEST_BIN`` offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION_KEYS = ["topic", "partition"]
#: Offsets of one partition that a single task gets at most for each range over them.
WIDEST_BIN = 1_000_000


def _bin_widths(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """One row per (topic, partition): ``_width``, the average range length, from 1 to ``WIDEST_BIN``."""
    average = F.ceil(F.avg(F.greatest(F.col(end) - F.col(start), F.lit(0)))).cast("bigint")
    width = F.least(F.greatest(average, F.lit(1)), F.lit(WIDEST_BIN)).cast("bigint")
    return ranges.groupBy(*PARTITION_KEYS).agg(width.alias("_width"))


def join_offsets_to_ranges(
    messages: DataFrame,
    ranges: DataFrame,
    start: str = "start_offset",
    end: str | None = "end_offset",
    last_offsets: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Each message joined with every range of its partition that holds its offset.

    Ranges are ``[start, end)``; with ``end=None`` a range is open-ended and reaches the last
    offset of its partition given by ``last_offsets`` (``topic, partition, last_offset``).
    Messages need ``topic, partition, offset``; all columns of both sides are returned.
    ``tasks`` is how many tasks join them, where the default would leave too much to each.
    """
    if end is None:
        if last_offsets is None:
            raise ValueError("open-ended ranges need the partitions' last offsets")
        ranges = ranges.join(last_offsets, PARTITION_KEYS).withColumn(
            "_end", F.col("last_offset") + F.lit(1)
        ).drop("last_offset")
        end_col = "_end"
    else:
        end_col = end
    widths = _bin_widths(ranges, start, end_col)
    binned_ranges = ranges.where(F.col(end_col) > F.col(start)).join(widths, PARTITION_KEYS).select(
        "*",
        F.explode(
            F.sequence(
                F.expr(f"`{start}` div _width"),
                F.expr(f"(`{end_col}` - 1) div _width"),
            )
        ).alias("_bin"),
    )
    # One row per Kafka partition: bounded by the topics' partition counts, not by the data.
    binned_messages = messages.join(F.broadcast(widths), PARTITION_KEYS).withColumn(
        "_bin", F.expr("offset div _width")
    )
    if tasks:
        binned_messages = binned_messages.repartition(tasks, *PARTITION_KEYS, "_bin")
    joined = binned_messages.join(
        binned_ranges.drop("_width"), [*PARTITION_KEYS, "_bin"]
    ).where((F.col("offset") >= F.col(start)) & (F.col("offset") < F.col(end_col)))
    return joined.drop("_bin", "_width", *(["_end"] if end is None else []))


def integer_grid(
    spans: DataFrame,
    by: Sequence[str],
    lo: str,
    hi: str,
    step: int,
    name: str,
    chunk: int = 4096,
) -> DataFrame:
    """``by..., name`` for every value ``lo, lo + step, ... <= hi`` of each span row.

    Spans are cut into chunks of ``chunk`` values first, and chunks are spread over tasks before
    they are expanded, so one long span never becomes one huge row or one huge task.
    """
    chunk_len = chunk * step
    chunks = spans.select(
        *by, F.col(hi).alias("_hi"), F.explode(F.sequence(F.col(lo), F.col(hi), F.lit(chunk_len))).alias("_c")
    )
    return chunks.repartition(*by, "_c").select(
        *by,
        F.explode(
            F.sequence(F.col("_c"), F.least(F.col("_hi"), F.col("_c") + F.lit(chunk_len - step)), F.lit(step))
        ).alias(name),
    )
