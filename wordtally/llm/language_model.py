"""Log probabilities of texts under a word bigram model kept in Elias-Fano tries.

A word follows the one before it with probability ``(1 - BACK_OFF) * c(v, w) / c(v) + BACK_OFF *
p(w)``; at the start, and after words that training lacks, it is ``p(w)``.
There ``p`` is the word's share of the corpus, less what Good-Turing leaves for unknown words.

The model grows with the corpus, so no task holds all of it.  Each block of tokens goes to shards by
word; a shard builds the trie of its own words and scores all tokens that came to it.  Counts of the
most frequent words go to every shard.  A frequent word after a rare one is scored where the rare one
is counted.  For two rare words in a row, the second one's shard gives what it knows of the pair, and
the first one's count joins it where the scores of a block are added up.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.storage import stored
from wordtally.llm.words import mix, split_words, word_hashes

BACK_OFF = 0.6
#: Most frequent words, sent by number; their counts go to every task.
CONTEXTS = 65_535
#: Tokens a shard receives on average.
SHARD_TOKENS = 2_000_000
#: Documents whose tokens are dealt to the shards together.
BLOCK = 2_048
#: Levels that logarithms of probabilities are rounded to, from 1e-12 to 1.
LEVELS, LOWEST = 65_535, -12.0
END, START = np.uint64(0), np.uint64(1)  # the end of a text, and what comes before its first word


def mapped(values: np.ndarray) -> np.ndarray:
    """The values in a memory-mapped file that vanishes with the task."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.tobytes())
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class EliasFano:
    """Sorted distinct numbers below ``limit``: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, limit: int):
        self.shift = max(0, (int(limit) // max(1, len(values))).bit_length() - 1)
        self.low = mapped((values & ((1 << self.shift) - 1)).astype(np.min_scalar_type((1 << self.shift) - 1)))
        buckets = (int(limit) >> self.shift) + 1
        bits = np.zeros(-(-(len(values) + buckets) // 64) * 64, bool)
        bits[(values >> self.shift) + np.arange(len(values))] = True  # a zero ends each bucket
        self.high = mapped(np.packbits(bits).reshape(-1, 8))
        self.zeros = mapped(np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(1))]))

    def _bucket_end(self, bucket: np.ndarray) -> np.ndarray:
        """How many numbers lie in buckets up to this one."""
        word = np.searchsorted(self.zeros, bucket, "right") - 1
        clear = np.cumsum(np.unpackbits(self.high[word], axis=1) == 0, axis=1, dtype=np.int8)
        return word * 64 + (clear > (bucket - self.zeros[word])[:, None]).argmax(1) - bucket

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each wanted number, by successor search in its bucket; -1 if it is missing."""
        found = np.full(len(wanted), -1)
        for i in range(0, len(wanted) if len(self.low) else 0, 100_000):
            part = wanted[i : i + 100_000]
            bucket, low = part >> self.shift, part & ((1 << self.shift) - 1)
            end = self._bucket_end(bucket)
            left = np.where(bucket > 0, self._bucket_end(np.maximum(bucket - 1, 0)), 0)
            right = end.copy()
            while (open_ := left < right).any():
                middle = (left + right) // 2
                less = open_ & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
                left, right = np.where(less, middle + 1, left), np.where(open_ & ~less, middle, right)
            hit = (left < end) & (self.low[np.minimum(left, len(self.low) - 1)] == low)
            found[i : i + 100_000] = np.where(hit, left, -1)
        return found


def rounded(logs: np.ndarray) -> np.ndarray:
    return np.round((np.clip(logs, LOWEST, 0) / LOWEST) * LEVELS).astype(np.uint16)


def _tokens(docs: DataFrame, contexts: np.ndarray, shards: int) -> DataFrame:
    """For each block of documents and shard: its documents, and each token's document, context and word.

    A block is a slice of an Arrow batch, numbered by its task and its place there.  Documents go by their
    place in the block, doubled, plus one if they are learned from; the first row alone has the ids.
    """
    kind = docs.schema["id"].dataType.simpleString()
    order = contexts.argsort()
    known = contexts[order]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        blocks = (batch.slice(i, BLOCK) for batch in batches for i in range(0, len(batch), BLOCK))
        for block, batch in enumerate(blocks, task):
            texts = [np.append(word_hashes(split_words(t)), END) for t in batch.column("text").to_pylist()]
            words = np.concatenate(texts)
            owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            at = np.minimum(np.searchsorted(known, words), len(known) - 1) if len(known) else np.zeros(len(words), int)
            frequent = known[at] == words if len(known) else np.zeros(len(words), bool)
            number = np.where(frequent, order[at] if len(known) else 0, CONTEXTS).astype(np.uint16)
            before = np.append(np.uint16(CONTEXTS), number[:-1])
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            before[first] = CONTEXTS
            previous = np.append(START, words[:-1])
            previous[first] = START
            # A frequent word is spread over shards by its context, or goes where a rare one is; a rare word stays whole.
            after_rare = frequent & (before == CONTEXTS) & (previous != START)
            shard = mix(np.where(after_rare, previous, words + np.where(frequent & ~after_rare, before, 0).astype(np.uint64))) % np.uint64(shards)
            sort = np.lexsort((before, words, shard))
            edges = np.flatnonzero(np.diff(shard[sort].astype(np.int64), prepend=-1, append=-1))
            rows = []
            for part in (sort[a:b] for a, b in zip(edges, edges[1:], strict=False)):
                present, place = np.unique(owner[part], return_inverse=True)
                common = frequent[part]
                payload = (place.astype(np.uint32), before[part], number[part], words[part][~common], previous[part][before[part] == CONTEXTS])
                rows.append((int(shard[part[0]]), present, [x.tobytes() for x in payload]))
            training = batch.column("training").to_numpy(zero_copy_only=False)
            docs_of = [(2 * r[1] + training[r[1]]).astype(np.uint32).tobytes() for r in rows]
            ids = pa.ListArray.from_arrays(pa.array([0] + [len(texts)] * len(rows), pa.int32()), batch.column("id"))
            binaries = [pa.array(docs_of, pa.binary()), *(pa.array([r[2][i] for r in rows], pa.binary()) for i in range(5))]
            keys = [pa.array([r[0] for r in rows], pa.int32()), pa.array([block] * len(rows), pa.int64())]
            yield pa.RecordBatch.from_arrays([*keys, ids, *binaries], names)

    names = ["shard", "block", "ids", "docs", "place", "before", "number", "rare", "previous"]
    schema = f"shard int, block long, ids array<{kind}>"
    schema += ", docs binary, place binary, before binary, number binary, rare binary, previous binary"
    return docs.mapInArrow(deal, schema)


def text_probabilities(
    docs: DataFrame, training: Column, text: str = "text", row_id: str = "doc_id", shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Score every text, learning from the rows where ``training`` is true.

    Returns ``row_id``, ``n_tokens`` (words and the end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability with single words and 0.1 added to each
    count) and ``score`` (log10 probability under the model).  A-Z count as lower case; a null or
    empty text is its end alone.  Unknown words are one event.  Rows that repeat an id stay apart.
    """
    docs = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.append(word_hashes(split_words(t)), END) for t in batch.column("text").to_pylist()]
            words, n = np.unique(np.concatenate([*texts, np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    counted = docs.where("training").select("text").mapInArrow(count, "word long, n long")
    counted = stored(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct, once = (x or 0 for x in counted.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first())
    top = counted.orderBy(F.desc("n"), "word").limit(CONTEXTS).toPandas()
    contexts, frequency = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    unknown = max(once, 0.5) / (total + 1)

    def share(c: np.ndarray) -> np.ndarray:
        return np.where(c > 0, c * (1 - unknown) / max(total, 1), unknown)

    def score(table: pa.Table) -> pa.Table:
        blocks = table.drop_columns("ids").to_pylist()
        docs_of = [np.frombuffer(b["docs"], "u4") for b in blocks]
        columns = [[np.frombuffer(b[c], t) for b in blocks] for c, t in (("place", "u4"), ("before", "u2"), ("number", "u2"), ("rare", "u8"), ("previous", "u8"))]
        shift = np.cumsum([0, *map(len, docs_of)])
        place = np.concatenate([p + s for p, s in zip(columns[0], shift, strict=False)]).astype(np.int64)
        before, number, rare, previous = (np.concatenate(c).astype(c[0].dtype) for c in columns[1:])
        learned = (np.concatenate(docs_of) % 2 == 1)[place]
        # First level: the shard's words, frequent ones by number, then the start and rare ones.
        spelled, rank = np.unique(np.concatenate([rare, previous]), return_inverse=True)
        width = CONTEXTS + 1 + len(spelled)
        word, context = number.astype(np.int64), before.astype(np.int64)
        word[number == CONTEXTS] = CONTEXTS + 1 + rank[: len(rare)]
        context[before == CONTEXTS] = np.where(previous == START, CONTEXTS, CONTEXTS + 1 + rank[len(rare) :])
        own = learned[number == CONTEXTS]
        counts = np.concatenate([np.zeros(CONTEXTS + 1, np.int64), np.bincount(rank[: len(rare)][own], minlength=len(spelled))])
        counts[: len(frequency)] = frequency
        # Second level: the contexts of each word, as one rising sequence.
        pair = word * width + context
        seen, times = np.unique(pair[learned & (context != CONTEXTS)], return_counts=True)
        trie = EliasFano(seen, width * width)
        codes = mapped(rounded(np.log10(times / np.maximum(counts[seen % width], times)))) if len(seen) else np.zeros(1, np.uint16)
        times = mapped(times.astype(np.uint32)) if len(seen) else np.zeros(1, np.uint32)

        asked, which = np.unique(pair, return_inverse=True)
        at = trie.find(asked)
        follows = np.where(at >= 0, 10 ** (codes[at] / LEVELS * LOWEST), 0.0)
        c, v = counts[asked // width], asked % width
        alone = share(c)
        logs = np.log10(np.where(counts[v] > 0, (1 - BACK_OFF) * follows + BACK_OFF * alone, alone))
        both_rare = (asked // width > CONTEXTS) & (v > CONTEXTS)
        logs = np.where(both_rare, 0, logs)[which]
        base = np.log10((c + 0.1) / (total + 0.1 * (distinct + 1)))[which]
        sums = [np.bincount(place, x, shift[-1]) for x in (None, c[which] > 0, base, logs)]
        parts = [np.split(s.astype(t), shift[1:-1]) for s, t in zip(sums, kinds.values(), strict=True)]
        # Two rare words in a row: what is known of the pair, by block.
        ends = np.cumsum([len(p) for p in columns[0]])[:-1]
        left = np.flatnonzero(both_rare[which])
        pairs = which[left]
        known = [np.concatenate(docs_of)[place[left]] // 2, spelled[v[pairs] - CONTEXTS - 1], np.where(at[pairs] >= 0, times[at[pairs]], 0), c[pairs]]
        parts += [np.split(x.astype(t), np.searchsorted(left, ends)) for x, t in zip(known, pair_kinds.values(), strict=True)]
        # Counts of rare words, for pairs they begin.  One that was learned once, here, is known by its pair.
        block = np.searchsorted(ends, np.flatnonzero(number == CONTEXTS), "right")
        n = counts[CONTEXTS + 1 + rank[: len(rare)]]
        told = np.unique((block * width + rank[: len(rare)])[(n > 1) | ((n == 1) & ~own)])
        known = [spelled[told % width], counts[CONTEXTS + 1 + told % width]]
        cuts = np.searchsorted(told, np.arange(1, len(blocks)) * width)
        parts += [np.split(x.astype(t), cuts) for x, t in zip(known, count_kinds.values(), strict=True)]
        binaries = [pa.array([x.tobytes() for x in p], pa.binary()) for p in parts]
        return pa.table([table["block"], table["ids"], table["docs"], *binaries], ["block", "ids", "docs", *kinds, *pair_kinds, *count_kinds])

    def add_up(table: pa.Table) -> pa.Table:
        ids = pa.concat_arrays([x.flatten() for x in table["ids"].chunks])
        at = np.frombuffer(b"".join(table["docs"].to_pylist()), "u4") // 2
        joined = {c: np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (kinds | pair_kinds | count_kinds).items()}
        sums = {c: np.bincount(at, joined[c], len(ids)) for c in kinds}
        order = joined["rare"].argsort()
        rare, counts = np.append(joined["rare"][order], END), np.append(joined["rare_count"][order], np.uint32(0))
        place = np.searchsorted(rare[:-1], joined["pair_before"])
        times = joined["pair_times"]
        c = np.where(rare[place] == joined["pair_before"], counts[place], times > 0)
        alone = share(joined["pair_count"].astype(np.int64))
        logs = np.log10(np.where(c > 0, (1 - BACK_OFF) * times / np.maximum(c, 1) + BACK_OFF * alone, alone))
        sums["score"] += np.bincount(joined["pair_doc"], logs, len(ids))
        return pa.table([ids, *map(pa.array, sums.values())], ["id", *kinds])

    # A long text meets most shards, so what comes back for each of them is kept narrow.
    kinds = {"n_tokens": "u4", "n_known": "u4", "base_score": "f8", "score": "f4"}
    pair_kinds = {"pair_doc": "u4", "pair_before": "u8", "pair_times": "u4", "pair_count": "u4"}
    count_kinds = {"rare": "u8", "rare_count": "u4"}
    shards = max(1, -(-total // shard_tokens))
    kind = docs.schema["id"].dataType.simpleString()
    sums = ", ".join(f"{c} binary" for c in (*kinds, *pair_kinds, *count_kinds))
    parts = _tokens(docs, contexts, shards).groupBy("shard").applyInArrow(score, f"block long, ids array<{kind}>, docs binary, {sums}")
    # Sums stay together by block until here: a row for each document and shard would be too many.
    doubles = ", ".join(f"{c} double" for c in kinds)
    return parts.groupBy("block").applyInArrow(add_up, f"id {kind}, {doubles}").select(
        F.col("id").alias(row_id),
        *(F.col(c).cast("long").alias(c) for c in ("n_tokens", "n_known")),
        F.lit(total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
