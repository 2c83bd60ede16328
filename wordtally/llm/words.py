"""Words of whole texts as 64-bit numbers, for work inside Arrow and pandas tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Entries a per-worker cache holds before it starts afresh; bounds a Python worker's memory.
CACHE_ENTRIES = 400_000
#: Longer words are computed each time instead of being kept.
LONGEST_CACHED = 64
#: Texts that a worker handles at once; Arrow batches hold many more.
BLOCK_TEXTS = 512


def blocks[Rows: (pa.RecordBatch, pa.Array)](batches: Iterator[Rows]) -> Iterator[Rows]:
    """The same rows in smaller batches or arrays, which bounds a worker's memory."""
    return (batch.slice(i, BLOCK_TEXTS) for batch in batches for i in range(0, len(batch), BLOCK_TEXTS))


class Cache(dict):
    """Computes a value for each new key and keeps it, up to ``CACHE_ENTRIES`` keys."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def split_words(text: str | None) -> list[bytes]:
    """Words between runs of ASCII white space, with A-Z in lower case, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


_HASHES = Cache(xxhash.xxh3_64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that their order says nothing about the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words; one for the whole sequence if it is shorter."""
    if not len(hashes):
        return hashes
    n = max(1, len(hashes) - width + 1)
    size = min(width, len(hashes))
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = mix(total + hashes[i : i + n])
    return total
