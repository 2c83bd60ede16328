"""SentencePiece ids of whole texts, computed for many words at once with numpy.

Words of equal length form a matrix.  Hashes of all their substrings probe the sorted hashes of the
vocabulary.  For a unigram model the words then advance through the Viterbi search together; for a
BPE model, whose ids no search for the best sum of scores gives, they merge pieces together.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from wordtally.llm.words import CACHE_ENTRIES

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_LETTER = r"[^\W\d_]"
# The same, but letters and other characters apart; and the edges between them.
_PART = re.compile(f"{SPACE}*(?:{_LETTER}+|(?:(?!{_LETTER})[^{SPACE}])+)|{SPACE}+")
_EDGE = re.compile(f"(?=({_LETTER}(?!{_LETTER})[^{SPACE}]|(?!{_LETTER})[^{SPACE}]{_LETTER}))")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_UNIGRAM, _BPE = 1, 2
#: Words merged as one row of a matrix; longer ones are merged one at a time.
LONGEST_ROW = 48
#: Texts segmented together; bounds a worker's memory.
BLOCK = 512


class PieceModel:
    """The vocabulary of a model file with identity normalisation and byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        form, self.kind = proto.normalizer_spec, proto.trainer_spec.model_type
        pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
        inner_space = any(SPACE in p.lstrip(SPACE) for p, _, _ in pieces)
        if form.name != "identity" or form.remove_extra_whitespaces or inner_space or self.kind not in (_UNIGRAM, _BPE):
            raise ValueError("only BPE and unigram models of single words with identity normalisation are supported")
        if not proto.trainer_spec.byte_fallback or any(kind == _USER_DEFINED for _, _, kind in pieces):
            raise ValueError("only models with byte fallback and without user-defined pieces are supported")
        self.prefix = SPACE if form.add_dummy_prefix else ""
        normal = [i for i, p in enumerate(pieces) if p[2] == _NORMAL]
        hashes = np.array([_hash(pieces[i][0]) for i in normal], np.uint64)
        order = hashes.argsort()
        self.keys, self.ids = hashes[order], np.array(normal, np.int32)[order]
        # Most substrings are no piece; the upper bits of their hash tell that without a search.
        self.likely = np.zeros(2**20, bool)
        self.likely[hashes >> np.uint64(44)] = True
        # Few pieces span an edge between letters and other characters; texts without such an edge
        # can be cut at all of them, which leaves far fewer different words.
        self.spanned = sorted({edge for i in normal for edge in _EDGE.findall(pieces[i][0])})
        self.scores = np.array([p[1] for p in pieces])
        self.unknown_score = self.scores[normal].min() - 10
        self.longest = max(len(pieces[i][0]) for i in normal)
        self.byte_ids = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == _BYTE}
        self.bytes = [p.replace(SPACE, " ").encode() if kind == _NORMAL else b"" for p, _, kind in pieces]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; null and empty texts have none."""
        found = [self._units((self.prefix + t).replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        by_length = defaultdict(list)
        for unit in set().union(*found) - self.known.keys():
            by_length[len(unit)].append(unit)
        for length, group in by_length.items():
            rows = max(1, 1_000_000 // (length * min(length, self.longest)))
            for i in range(0, len(group), rows):
                self.known |= zip(group[i : i + rows], self._segment(group[i : i + rows], length), strict=True)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32) for units in found]

    def _units(self, text: str) -> list[str]:
        """Parts of the text that no piece crosses."""
        return (_WORD if any(edge in text for edge in self.spanned) else _PART).findall(text)

    def decode(self, ids: np.ndarray) -> str:
        """The text again; bytes that are not UTF-8 come out as replacement characters."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text

    def _segment(self, words: list[str], length: int) -> list[bytes]:
        """32-bit ids of each word; all words have the same length."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), length)
        table = np.full((len(words), length, min(length, self.longest) + 1), -1, np.int32)
        hashes = np.zeros(letters.shape, np.uint64)
        for size in range(1, table.shape[2]):
            count = length - size + 1
            hashes = _extend(hashes[:, :count], letters[:, size - 1 :])
            row, start = np.nonzero(self.likely[hashes >> np.uint64(44)])
            wanted = hashes[row, start]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            table[row, start, size] = np.where(self.keys[at] == wanted, self.ids[at], -1)
        if self.kind == _UNIGRAM:
            starts = self._best_path(table)
        elif length <= LONGEST_ROW:
            starts = self._merged(table)
        else:
            starts = np.array([self._merged_long(rows) for rows in table])

        row, start = np.nonzero(starts)
        size = np.where(np.diff(row, append=-1) == 0, np.append(start[1:], 0), length) - start
        ids = table[row, start, size]
        first = np.searchsorted(row, np.arange(len(words) + 1))
        packed, edges = ids.tobytes(), (4 * first).tolist()
        found = [packed[a:b] for a, b in zip(edges, edges[1:], strict=False)]
        for i in np.unique(row[ids < 0]).tolist():
            own = slice(first[i], first[i + 1])
            found[i] = self._with_bytes(words[i], ids[own], start[own])
        return found

    def _with_bytes(self, word: str, ids: np.ndarray, start: np.ndarray) -> bytes:
        """Ids of a word with letters that no piece has; those are spelled in bytes."""
        spelled = []
        for piece, at in zip(ids.tolist(), start.tolist(), strict=True):
            spelled += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[at].encode("utf-8", "replace")]
        return np.array(spelled, np.int32).tobytes()

    def _best_path(self, table: np.ndarray) -> np.ndarray:
        """Viterbi search: at each letter, the best way to end a piece there.  Marks where pieces start."""
        words, length, sizes = table.shape
        best, back = np.zeros((words, length + 1)), np.zeros((words, length + 1), np.int64)
        for end in range(1, length + 1):
            size = np.arange(min(end, sizes - 1), 0, -1)  # of equal sums, the longest last piece
            ids = table[:, end - size, size]
            gain = np.where(ids >= 0, self.scores[ids], np.where(size == 1, self.unknown_score, -np.inf))
            total = best[:, end - size] + gain
            back[:, end] = size[total.argmax(1)]
            best[:, end] = total.max(1)
        starts, row, end = np.zeros((words, length), bool), np.arange(words), np.full(words, length)
        while len(row):
            end = end - back[row, end]
            starts[row, end] = True
            row, end = row[end > 0], end[end > 0]
        return starts

    def _merged(self, table: np.ndarray) -> np.ndarray:
        """BPE: in each word, merge the two neighbours that make the best piece, again and again.

        Marks where pieces start.  Words that are done leave the matrix.
        """
        words, length, sizes = table.shape
        result = np.ones((words, length), bool)
        row, starts = np.arange(words), np.ones((words, length), bool)
        stop = np.tile(np.append(np.arange(1, length + 1), length), (words, 1))  # end of the piece from here
        flat, place = table.ravel(), np.arange(length) * sizes
        while len(row):
            after = np.take_along_axis(stop, stop[:, :-1], 1)
            size = after - np.arange(length)
            fits = starts & (stop[:, :-1] < length) & (size < sizes)
            ids = flat[(row * (length * sizes))[:, None] + place + np.where(fits, size, 0)]
            scores = np.where(ids >= 0, self.scores[ids], -np.inf)
            at = scores.argmax(1)
            n = np.arange(len(row))
            more = scores[n, at] > -np.inf
            result[row[~more]] = starts[~more]
            row, starts, stop, after, at = row[more], starts[more], stop[more], after[more], at[more]
            n = np.arange(len(row))
            starts[n, stop[n, at]] = False
            stop[n, at] = after[n, at]
        return result

    def _merged_long(self, table: np.ndarray) -> np.ndarray:
        """The same for one long word; all places where the best piece arises are merged at once."""
        edges = np.arange(len(table) + 1)
        while len(edges) > 2:
            size = edges[2:] - edges[:-2]
            ids = np.where(size < table.shape[1], table[edges[:-2], np.minimum(size, table.shape[1] - 1)], -1)
            scores = np.where(ids >= 0, self.scores[ids], -np.inf)
            if scores.max() == -np.inf:
                break
            at = np.flatnonzero(scores == scores.max())
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            edges = np.delete(edges, at[(np.arange(len(at)) - run) % 2 == 0] + 1)
        starts = np.zeros(len(table), bool)
        starts[edges[:-1]] = True
        return starts


def _extend(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (letters.astype(np.uint64) + np.uint64(1))) * _BASE
    return mixed ^ (mixed >> np.uint64(29))


def _hash(piece: str) -> int:
    value = np.zeros(1, np.uint64)
    for letter in piece:
        value = _extend(value, np.array([ord(letter)]))
    return int(value[0])


@cache
def load(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encoded(model_path: str, text: str = "text") -> Column:
    """Ids of each whole text under the model, a file that every worker can open."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = [i for at in range(0, len(texts), BLOCK) for i in load(model_path).encode(texts.slice(at, BLOCK).to_pylist())]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode(F.col(text))


def decoded(model_path: str, ids: str = "ids") -> Column:
    """Text of each list of ids; null stays null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            found = (i.values.to_numpy() if i.is_valid else None for i in lists)
            yield pa.array([None if i is None else load(model_path).decode(i) for i in found], pa.string())

    return decode(F.col(ids))
