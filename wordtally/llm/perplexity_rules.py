"""Quality rules: counts of words, symbols and repeats, and perplexity bands for each language.

The perplexity comes from a letter 4-gram model with modified Kneser-Ney smoothing.  Letters fall
into 64 classes, so the model has at most 64**4 entries whatever the size of the corpus, and can go
to every worker.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wordtally.llm.storage import stored
from wordtally.llm.words import Cache, shingle_hashes

ORDER, BITS = 4, 6
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 10, 20, 5
#: Width of the accepted band in robust standard deviations.
BAND = 3.0
#: Least standard deviation of a letter's surprise, in nats, for languages whose few texts show none.
LEAST_SPREAD = 1.0
#: Share of a language's texts that are shorter than those that count as long.
LONG = 0.9

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: UTF-8 continuation bytes start no code point.
_STARTS = (np.arange(256) & 0xC0) != 0x80


def _letter_classes() -> np.ndarray:
    """Class of each byte: letters without case, digits, white space, punctuation, other bytes."""
    classes = 28 + np.arange(256) % 16
    for i, letter in enumerate(string.ascii_lowercase):
        classes[[ord(letter), ord(letter.upper())]] = i
    classes[list(string.digits.encode())] = 26
    classes[_SPACE] = 27
    classes[128:] = 44 + np.arange(128) % 20
    return classes.astype(np.int32)


_CLASSES = _letter_classes()


def letter_grams(data: bytes) -> np.ndarray:
    """The packed 4-gram that ends at each byte; white space stands before the text."""
    letters = np.concatenate([np.full(ORDER - 1, 27, np.int32), _CLASSES[np.frombuffer(data, np.uint8)]])
    grams = np.zeros(len(data), np.int32)
    for i in range(ORDER):
        grams = grams << BITS | letters[i : i + len(data)]
    return grams


@dataclass
class LetterModel:
    """For each order from 1: sorted n-gram keys with their probability, and contexts with their back-off."""

    keys: list[np.ndarray]
    probabilities: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]

    def probability(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        if not order:
            return np.full(len(grams), 1 / (1 << BITS))
        at, found = _find(self.keys[order - 1], grams)
        out = np.where(found, self.probabilities[order - 1][at], 0.0)
        if not found.all():
            rest = grams[~found]
            at, known = _find(self.contexts[order - 1], rest >> BITS)
            backoff = np.where(known, self.backoffs[order - 1][at], 1.0)
            out[~found] = backoff * self.probability(rest & ((1 << BITS * (order - 1)) - 1), order - 1)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def kneser_ney(grams: np.ndarray, counts: np.ndarray) -> LetterModel:
    """Modified Kneser-Ney estimates from sorted 4-grams and their counts.

    Lower orders count the different letters that precede an n-gram.  Without any 4-gram, every
    letter class is equally likely.
    """
    if not len(grams):
        grams, counts = np.arange(1 << BITS, dtype=np.int32), np.ones(1 << BITS, np.int64)
    levels = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):
        shorter = levels[0][0] & ((1 << BITS * order) - 1)
        levels.insert(0, np.unique(shorter, return_counts=True))
    model = LetterModel([], [], [], [])
    for order, (keys, count) in enumerate(levels, 1):
        n = [max(1, int((count == i).sum())) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        steps = [0.0] + [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3)]
        discount = np.array(steps)[np.minimum(count, 3)]
        contexts, context = np.unique(keys >> BITS, return_inverse=True)
        total = np.bincount(context, count)
        backoff = np.bincount(context, discount) / total
        lower = model.probability(keys & ((1 << BITS * (order - 1)) - 1), order - 1)
        model.keys.append(keys)
        model.probabilities.append((count - discount) / total[context] + backoff[context] * lower)
        model.contexts.append(contexts)
        model.backoffs.append(backoff)
    return model


def learn_letters(docs: DataFrame, text: str = "text") -> LetterModel:
    """Count the letter 4-grams of all texts with Spark and smooth them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS * ORDER, np.int32)
        for batch in batches:
            for content in batch.column(0).to_pylist():
                if content:
                    np.add.at(total, letter_grams(content), 1)
        keys = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(total[keys], pa.int64())], ["gram", "n"])

    grams = docs.select(F.col(text).cast("binary")).mapInArrow(count, "gram int, n long")
    found = grams.groupBy("gram").agg(F.sum("n").alias("n")).toPandas().sort_values("gram")
    return kneser_ney(found["gram"].to_numpy(np.int32), found["n"].to_numpy(np.int64))


def text_counts(data: bytes, hashes: Cache) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated 5-word windows."""
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > WINDOW:
        numbers = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        _, group, size = np.unique(shingle_hashes(numbers, WINDOW), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(size[group] > 1)
        edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
        repeated = int((np.cumsum(edges) > 0).sum())
    characters = int(by_byte[_STARTS & ~_SPACE].sum())
    return len(words), characters, int(by_byte[_SYMBOL].sum()), len(lines) - len(set(lines)), repeated


def perplexity_rules(docs: DataFrame, text: str = "text", row_id: str = "doc_id", lang: str = "lang") -> DataFrame:
    """Judge each document; returns ``row_id``, its counts, ``perplexity``, ``base_failed`` and ``kept``.

    The base rules reject texts of fewer than 10 words or with over 20 % of their words in repeated
    5-word windows; null and blank texts fail them.  Of the others, those outside their language's
    perplexity band are rejected.  The band lies around the median of the different texts that pass
    the base rules.  Its width adds up how far long texts lie apart, which no length evens out, and
    what chance adds in shorter ones.  Documents without a language share one band.
    """
    model = learn_letters(docs, text)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", letters long, surprise double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = Cache(xxh3_64_intdigest)
        for texts in batches:
            rows = []
            for content in texts:
                data = bytes(content or b"")
                surprise = -np.log(model.probability(letter_grams(data))).mean() if data else 0.0
                rows.append((*text_counts(data, hashes), len(data), surprise))
            yield pd.DataFrame(rows, columns=[*names, "letters", "surprise"])

    language = F.coalesce(F.col(lang), F.lit("")).alias("lang")
    content = F.xxhash64(text).alias("content")
    measured = docs.select(F.col(row_id).alias("id"), language, content, measure(F.col(text).cast("binary")).alias("m"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(measured.select("id", "lang", "content", "m.*").withColumn("base_failed", failed), "text-measures")

    passing = measured.where("NOT base_failed").groupBy("lang", "content")
    passing = passing.agg(F.first("surprise").alias("surprise"), F.first("letters").alias("letters"))
    centre = passing.groupBy("lang").agg(
        F.percentile_approx("surprise", 0.5, 10_000).alias("centre"), F.percentile_approx("letters", LONG, 10_000).alias("long")
    )
    off = F.abs(F.col("surprise") - F.col("centre"))
    spread = passing.join(centre, "lang").groupBy("lang", "centre")
    bands = spread.agg(
        (F.percentile_approx(off * F.sqrt("letters"), 0.5, 10_000) * 1.4826).alias("by_letter"),
        (F.percentile_approx(F.when(F.col("letters") >= F.col("long"), off), 0.5, 10_000) * 1.4826).alias("by_text"),
    )
    by_letter = F.greatest("by_letter", F.lit(LEAST_SPREAD))
    width = BAND * F.sqrt(by_letter * by_letter / F.col("letters") + F.col("by_text") * F.col("by_text"))
    inside = F.coalesce(off <= width, F.lit(False))
    return measured.join(bands, "lang", "left").select(
        F.col("id").alias(row_id),
        *names,
        F.exp("surprise").alias("perplexity"),
        "base_failed",
        (~F.col("base_failed") & inside).alias("kept"),
    )
