"""Stored tables: one Parquet file or folder per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Tasks that share the text of one input split.  Its words take far more memory than the text does.
TASKS_PER_SPLIT = 16


def word_tasks(table: DataFrame) -> int:
    """How many tasks to deal a table's texts to, so that each can hold the words it counts.

    Splits have a largest size, so a task's share stays the same however large the table is.
    """
    return TASKS_PER_SPLIT * max(1, table.rdd.getNumPartitions())


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``, with a declared schema if given."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(tables_dir, name))
