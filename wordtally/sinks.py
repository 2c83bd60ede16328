"""Batch writers for result directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_dirs(spark, paths: list[str]) -> None:
    """Create directories through the cluster file system (HDFS, object stores, local)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(conf).mkdirs(path)


def write_text_dirs(lines: DataFrame, folder: str, by: Sequence[str], groups: DataFrame | None = None) -> DataFrame:
    """Write ``line`` as text, one directory per group ``by`` (``k1=v1/k2=v2``), and read it back.

    ``groups`` lists every group that must have a directory; those without lines get an empty
    one.  Dynamic partition overwrite replaces exactly the directories being rewritten.
    """
    spark = lines.sparkSession
    (
        lines.select(*by, "line")
        .repartition(*by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .text(folder)
    )
    kinds = ", ".join(f"`{k}` {lines.schema[k].dataType.simpleString()}" for k in by)
    written = spark.read.schema(f"value string, {kinds}").text(folder)
    if groups is not None:
        missing = groups.select(*by).join(written.select(*by).distinct(), list(by), "left_anti").collect()
        ensure_dirs(spark, [folder + "/" + "/".join(f"{k}={row[k]}" for k in by) for row in missing])
    return written.select(*by, F.col("value").alias("line"))
