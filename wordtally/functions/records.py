"""Conversions between raw record bytes, text and result records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(raw: Column | str) -> Column:
    """Bytes to text as UTF-8.

    Valid text is kept exactly; each maximal ill-formed byte sequence becomes one U+FFFD, as the
    Unicode standard recommends (bytes ``61 FF 62`` give ``a``, U+FFFD, ``b``).  NULL stays NULL.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(raw.cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """Text to UTF-8 bytes."""
    text = F.col(text) if isinstance(text, str) else text
    return F.encode(text, "UTF-8")


def count_line(word: Column | str, count: Column | str) -> Column:
    """``word<TAB>count`` with the count in plain decimal; the empty word gives ``<TAB>count``."""
    word = F.col(word) if isinstance(word, str) else word
    count = F.col(count) if isinstance(count, str) else count
    return F.concat(word, F.lit("\t"), count.cast("string"))


def address(topic: str, value: Column | str, key: Column | None = None) -> list[Column]:
    """Columns of an outbound record for ``topic``: ``topic``, ``key`` (NULL unless given), UTF-8 ``value``."""
    return [
        F.lit(topic).alias("topic"),
        (key if key is not None else F.lit(None)).cast("string").alias("key"),
        encode_utf8(value).alias("value"),
    ]
