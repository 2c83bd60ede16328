"""Validation, quarantine and de-duplication of JSON-lines files from a landing folder.

A line is taken after removing one leading U+FEFF and white space at both ends (a trailing CR
included).  It is then

* blank when nothing is left;
* valid when it is exactly one JSON object whose ``partition`` and ``offset`` are integers, whose
  ``key`` and ``value`` are each a string, null or absent, and whose ``ts`` is absent, null, an
  integer (epoch milliseconds), a string of decimal digits (epoch milliseconds) or an ISO-8601
  UTC text ending in ``Z``; other members are ignored;
* invalid otherwise, and quarantined unchanged with its file and line number.

JSON is parsed by Spark's variant parser, which is strict about syntax but stops after the first
value.  To require exactly one value, the line is parsed inside ``[line, 0]`` and ``[line, 1]``:
only when the line is a single value is the second element the appended marker in both.  Member
types are read with ``schema_of_variant``, so ``"5"`` and ``5`` are told apart.  All of it is
built-in expressions; no Python runs per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordtally.operators.ranking import consecutive_rank

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?Z\z"


def _member(doc: Column, name: str, as_type: str = "variant") -> Column:
    return F.try_variant_get(doc, f"$[0].{name}", as_type)


def _kind(doc: Column, name: str) -> Column:
    """Variant type name of member ``name``; NULL when absent, ``VOID`` when JSON null."""
    return F.schema_of_variant(_member(doc, name))


def _ms_to_ts(ms: Column) -> Column:
    return F.timestamp_micros(F.try_multiply(ms, F.lit(1000)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` (blank / valid / invalid) and the parsed fields of valid lines.

    ``lines`` has ``line`` plus any context columns (``file_path``, ``line_no``, ...), which are kept.
    Parsed fields: ``key``, ``value``, ``ts``, ``partition``, ``offset`` (NULL unless valid).

    The parsed fields are produced by one generator over a single struct.  Filters on ``status``
    then stay above it instead of being pushed down and inlined, which would parse every line's
    JSON once per reference.
    """
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^﻿", ""), r"^\s+|\s+$", "")
    staged = lines.withColumn("_text", text)
    doc = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(",0]")))
    doc_check = F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(",1]")))
    staged = staged.select(
        "*",
        doc.alias("_doc"),
        F.coalesce(F.try_variant_get(doc_check, "$[1]", "int") == 1, F.lit(False)).alias("_marker_last"),
    )
    d = F.col("_doc")
    single = F.coalesce(F.try_variant_get(d, "$[1]", "int") == 0, F.lit(False)) & F.col("_marker_last")
    is_object = F.coalesce(F.schema_of_variant(F.try_variant_get(d, "$[0]", "variant")).startswith("OBJECT"), F.lit(False))

    def text_or_null(name: str) -> Column:
        k = _kind(d, name)
        return k.isNull() | k.isin("STRING", "VOID")

    partition_ok = _kind(d, "partition").isin(*_INTEGER_TYPES) & _member(d, "partition", "int").isNotNull()
    offset_ok = _kind(d, "offset").isin(*_INTEGER_TYPES) & _member(d, "offset", "bigint").isNotNull()

    ts_kind = _kind(d, "ts")
    ts_text = _member(d, "ts", "string")
    ts_value = (
        F.when(ts_kind.isin(*_INTEGER_TYPES), _ms_to_ts(_member(d, "ts", "bigint")))
        .when((ts_kind == "STRING") & ts_text.rlike(r"^[0-9]+\z"), _ms_to_ts(ts_text.try_cast("bigint")))
        .when((ts_kind == "STRING") & ts_text.rlike(_ISO_UTC), ts_text.try_cast("timestamp"))
    )
    ts_ok = ts_kind.isNull() | (ts_kind == "VOID") | ts_value.isNotNull()

    valid = (
        single
        & is_object
        & text_or_null("key")
        & text_or_null("value")
        & F.coalesce(partition_ok, F.lit(False))
        & F.coalesce(offset_ok, F.lit(False))
        & F.coalesce(ts_ok, F.lit(False))
    )
    status = F.when(F.col("_text") == "", "blank").when(valid, "valid").otherwise("invalid")
    parsed = F.struct(
        status.alias("status"),
        _member(d, "key", "string").alias("key"),
        _member(d, "value", "string").alias("value"),
        ts_value.alias("ts"),
        _member(d, "partition", "int").alias("partition"),
        _member(d, "offset", "bigint").alias("offset"),
    )
    out = staged.select(*lines.columns, F.inline(F.array(parsed)))
    ok = F.col("status") == "valid"
    return out.select(
        *lines.columns,
        "status",
        *[F.when(ok, F.col(c)).alias(c) for c in ("key", "value", "ts", "partition", "offset")],
    )


def parsed_lines(classified: DataFrame) -> DataFrame:
    """Valid lines as messages: ``file_path, line_no, key, value, ts, partition, offset``."""
    return classified.where(F.col("status") == "valid").select(
        "file_path", "line_no", "key", "value", "ts", "partition", "offset"
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank nor valid, exactly as stored, with their file and line number."""
    return classified.where(F.col("status") == "invalid").select("file_path", "line_no", "line")


def dedupe_messages(classified: DataFrame) -> DataFrame:
    """One message per (partition, offset): the copy from the earliest file, then path, then line.

    ``row_number() == 1`` per (partition, offset) lets Spark keep only the first copy on each map
    task before the shuffle.
    """
    valid = classified.where(F.col("status") == "valid")
    first = Window.partitionBy("partition", "offset").orderBy("file_mtime", "file_path", "line_no")
    return (
        valid.withColumn("_copy", F.row_number().over(first))
        .where(F.col("_copy") == 1)
        .select("partition", "offset", "key", "value", "ts", "file_path")
    )


def file_batches(classified: DataFrame) -> DataFrame:
    """One row per file as a file stream takes them, one file per batch in (mtime, path) order."""
    per_file = classified.groupBy("file_path", "file_mtime").agg(
        F.count_if(F.col("status") == "valid").alias("valid_lines"),
        F.count_if(F.col("status") == "invalid").alias("invalid_lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
    )
    ranked = consecutive_rank(per_file, ["file_mtime", "file_path"], F.date_trunc("hour", "file_mtime"), "batch_id")
    return ranked.select(
        "batch_id", "file_path", "file_mtime", "valid_lines", "invalid_lines", "blank_lines"
    )
