"""Passages that repeat across documents, found by hashing every window of words.

A window's key is the smallest hash of ten words within it; equal windows have equal keys, and
neighbouring windows mostly share one.  Keys found in a single document rule out most windows
cheaply.  The others are grouped by a hash of all their words, so that every place with a partner
in another document is found, however often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.storage import stored
from wordtally.llm.words import mix, shingle_hashes, split_words, word_hashes

#: Words hashed together to choose a window's key.
GRAM = 10
#: Documents whose words are hashed together; bounds a worker's memory.
BLOCK = 1_000


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


class Windows:
    """All windows of ``size`` words in some texts: their text's place, first word and key."""

    def __init__(self, texts: list[str | None], size: int):
        found = [word_hashes(split_words(t)) for t in texts]
        lengths = np.array([len(f) if len(f) >= size else 0 for f in found], np.int64)
        words = np.concatenate([np.empty(0, np.uint64), *(f for f in found if len(f) >= size)])
        owner = np.repeat(np.arange(len(found)), lengths)
        first = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.size, self.gram = size, min(GRAM, size)
        self.grams = shingle_hashes(words, self.gram)
        self.at = np.flatnonzero(owner[: max(0, len(words) - size + 1)] == owner[size - 1 :])
        self.owner, self.first = owner[self.at], first[self.at]
        self.key = smallest(self.grams, size - self.gram + 1)[self.at] if len(words) else words

    def hashes(self, chosen: np.ndarray) -> np.ndarray:
        """A hash of all words of each chosen window."""
        at, last = self.at[chosen], self.size - self.gram
        total = np.zeros(len(at), np.uint64)
        for step in [*range(0, last, self.gram), last]:
            total = mix(total + self.grams[at + step])
        return total


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, BLOCK) for batch in batches for i in range(0, len(batch), BLOCK))


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Keys found in several documents, with the smallest and largest id."""
    return rows.groupBy(key).agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low != high")


def _candidates(docs: DataFrame, min_words: int) -> DataFrame:
    """``id``, first word and hash of each window whose key other documents have too."""
    kind = docs.schema["id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            windows = Windows(block.column("text").to_pylist(), min_words)
            new = np.ones(len(windows.key), bool)
            new[1:] = (windows.key[1:] != windows.key[:-1]) | (windows.owner[1:] != windows.owner[:-1])
            ids = block.column("id").take(pa.array(windows.owner[new]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(windows.key[new].view(np.int64))], ["id", "key"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            windows = Windows(block.column("text").to_pylist(), min_words)
            # A key that several documents have is listed for each of them, so one list serves the block.
            listed = block.column("keys").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            chosen = np.flatnonzero(np.isin(windows.key, listed))
            ids = block.column("id").take(pa.array(windows.owner[chosen]))
            columns = [pa.array(windows.first[chosen], pa.int32()), pa.array(windows.hashes(chosen).view(np.int64))]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "start", "window"])

    found = stored(docs.mapInArrow(keys, f"id {kind}, key long"), "passage-keys")
    lists = found.join(_shared(found, "key"), "key", "left_semi").groupBy("id").agg(F.collect_set("key").alias("keys"))
    return docs.join(lists, "id").select("id", "text", "keys").mapInArrow(places, f"id {kind}, start int, window long")


def repeated_passages(docs: DataFrame, min_words: int = 50, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Stretches of each document, in words from 0, made of passages found in other documents too.

    Returns ``row_id``, ``start_word``, ``end_word`` (exclusive), ``n_words`` and ``other_id``, a
    document that shares part of it: the one with the smallest id, unless that is this document
    itself.  Every passage of ``min_words`` or more counts; A-Z and white space do not matter.
    Passages that overlap or touch in a document make one row.  Texts that are null or shorter than
    ``min_words`` have none.
    """
    docs = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    places = stored(_candidates(docs, min_words), "passage-windows")
    other = F.when(F.col("id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    spans = places.join(_shared(places, "window"), "window").select("id", "start", other.alias("other"))
    by_start = Window.partitionBy("id").orderBy("start")
    apart = F.col("start") - F.lag("start").over(by_start) > min_words
    spans = spans.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
    spans = spans.withColumn("stretch", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy("id", "stretch").agg(
        F.min("start").alias("start_word"), (F.max("start") + min_words).alias("end_word"), F.min("other").alias("other_id")
    )
    return merged.select(
        F.col("id").alias(row_id), "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_id"
    )
