"""Exact de-duplication by content hash, with a byte comparison inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.storage import stored


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(
    docs: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Find documents with equal normalised texts and the row of each group that stays.

    Returns one row per input row: ``row_id``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``.  Null and empty texts form one group.  Rows that
    repeat an id and its text all count towards ``group_size`` and share one verdict.

    Texts are grouped by a 128-bit hash, and only groups of two or more are compared by their texts.
    A group whose smallest and largest text differ holds a hash collision; its rows are grouped by
    the texts themselves.  Copies combine in their own map task first, so a group of any size
    reaches the shuffle as one row per task.
    """
    rows = docs.select(F.col(row_id).alias("id"), normalised(F.col(text)).alias("content"))
    rows = rows.withColumn("hash", F.unhex(content_hash(F.col("content"))))
    narrow = stored(rows.select("id", "hash", F.sha2("content", 256).alias("text_sha256")), "text-hashes")
    groups = narrow.groupBy("hash").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "text-groups")
    compared = rows.join(groups.select("hash"), "hash", "left_semi").groupBy("hash")
    differ = compared.agg((F.min("content") != F.max("content")).alias("differ")).where("differ")
    collisions = stored(differ.select("hash"), "hash-collisions")
    if collisions.isEmpty():
        return _with_groups(narrow, groups, ["hash"]).withColumnRenamed("id", row_id)
    clashing = rows.join(collisions, "hash", "left_semi")
    by_text = clashing.groupBy("content").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    clashing = clashing.withColumn("text_sha256", F.sha2("content", 256))
    result = _with_groups(narrow.join(collisions, "hash", "left_anti"), groups, ["hash"])
    return result.unionByName(_with_groups(clashing, by_text, ["content"])).withColumnRenamed("id", row_id)


def _with_groups(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    joined = rows.join(groups, on, "left")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        "id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
