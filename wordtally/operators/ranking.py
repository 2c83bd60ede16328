"""Consecutive 0-based ranks over a total order, computed without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def consecutive_rank(df: DataFrame, order: Sequence[str], bucket: Column, name: str = "rank") -> DataFrame:
    """``df`` plus ``name``: the row's 0-based position in ``order`` (which must be unique).

    ``bucket`` is a coarser value of the first column that rises with it, such as a timestamp's
    hour.  Rows are numbered inside their bucket, after the rows of all earlier buckets.
    """
    bucketed = df.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    ranked = bucketed.withColumn("_local", local).join(starts, "_bucket")
    return ranked.withColumn(name, (F.col("_start") + F.col("_local")).cast("bigint")).drop("_bucket", "_local", "_start")
