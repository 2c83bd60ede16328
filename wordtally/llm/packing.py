"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtally.llm.storage import stored
from wordtally.llm.words import Cache, blocks

#: Split pattern of the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Marks in a text that are one token each, whatever stands around them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Pieces that are packed together in one task.
GROUP_PIECES = 8192

_SPACE_BESIDE_SPACE = re.compile(r"\s | \s")


@cache
def _encoder(ranks_path: str):
    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)

    def packed(text: str) -> bytes:
        return np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    after_space = Cache(lambda word: packed(" " + word))

    def encode(text: str) -> bytes:
        # No token spans a single space between two words, so words can be encoded one by one.
        if _SPACE_BESIDE_SPACE.search(text) or any(mark in text for mark in SPECIAL_TOKENS):
            return packed(text)
        first, *rest = text.split(" ")
        return packed(first) + b"".join(map(after_space.__getitem__, rest))

    return encode


def token_pieces(
    docs: DataFrame,
    ranks_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    text: str = "text",
    row_id: str = "doc_id",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise each whole text, end it with ``end_id`` and cut it where it exceeds ``capacity``.

    Returns one row per piece: ``row_id``, ``piece`` (from 0), ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids and, if asked for, the
    ``ids``.  All pieces but the first are full.  A null or empty text is the end token alone.
    ``ranks_path`` names a tiktoken rank file that every worker can open.
    """
    rows = docs.select(F.col(row_id).alias("row_id"), F.col(text).alias("text"))
    id_type = rows.schema["row_id"].dataType.simpleString()
    columns = ["row_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    schema = f"row_id {id_type}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(ranks_path), np.array([end_id], "<u4").tobytes()
        for batch in blocks(batches):
            source, cells = [], []
            for i, content in enumerate(batch.column("text").to_pylist()):
                ids = encode(content or "") + end
                n = len(ids) // 4
                first = (n - 1) % capacity + 1
                for piece, stop in enumerate(range(first, n + 1, capacity)):
                    start = stop - capacity if piece else 0
                    part = ids[4 * start : 4 * stop]
                    source.append(i)
                    cells.append((piece, start, stop - start, zlib.crc32(part), part))
            piece, start, length, crc, parts = zip(*cells, strict=True) if cells else ([],) * 5
            arrays = [
                batch.column("row_id").take(pa.array(source, pa.int32())),
                pa.array(piece, pa.int32()),
                *(pa.array(x, pa.int64()) for x in (start, length, crc)),
            ]
            if with_ids:
                arrays.append(pa.array([np.frombuffer(x, "<i4") for x in parts], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, columns)

    pieces = rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids)
    return pieces.withColumnRenamed("row_id", row_id)


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for each length, longest first.

    Each item goes where the sum of squared counts of open bins per remaining gap becomes
    smallest, which keeps all gaps available.  A new bin is opened only if nothing fits or if the
    items still to come can fill every gap that is open.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    never = np.iinfo(np.int64).max
    rest, room, used = int(lengths.sum()), 0, 0
    for item in order:
        size = int(lengths[item])
        here = count[size:]
        # Change in the sum of squares, less two, for each gap from `size` up to a new bin.
        change = 2 * (count[: capacity + 1 - size] - here)
        change[0] -= 1
        change[here == 0] = never
        if size == capacity or not here.any() or rest > room + size:
            change[-1] = 2 * count[capacity - size] - 1
        gap = int(change.argmin()) + size
        if gap == capacity:
            target, used, room = used, used + 1, room + capacity
        else:
            target = open_bins[gap].pop()
            count[gap] -= 1
        bins[item], offsets[item] = target, capacity - gap
        if gap > size:
            open_bins[gap - size].append(target)
            count[gap - size] += 1
        room, rest = room - size, rest - size
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 1024, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces (rows with a ``length`` of 1 to ``capacity``) into gapless sequences.

    Adds ``sequence_id`` and ``offset``; other columns stay.  Pieces are dealt at random into
    groups of about ``group_pieces``, and each group is packed in one task, so the work per task
    does not grow with the table.  A group's sequences waste well under one percent.
    """
    pieces = stored(pieces, "token-pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    keys = [c for c, kind in pieces.dtypes if not kind.startswith(("map", "array"))]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = sum_of_squares_fit(group["length"].to_numpy(), capacity)
        base = int(group["_group"].iloc[0]) << 32
        return group.drop(columns="_group").assign(sequence_id=base + bins, offset=offsets)

    schema = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return dealt.groupBy("_group").applyInPandas(place, f"{schema}, sequence_id long, offset long")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from placed pieces with ``ids``: ``sequence_id``, ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
