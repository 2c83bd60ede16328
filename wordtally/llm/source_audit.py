"""How far the sources of each language differ in their use of words.

One pass over the texts builds an index: a task counts the words of each source in memory until
its block is full, then hands on a run of counts in word order.  The shuffle deals words to shards
by hash, where the runs are merged into one frequency per source.  Sources are then compared by
their smoothed shares.  Most words are missing from most sources, so a pair of sources starts from
the difference of two missing words; corrections follow for words that one of them has, and for
words that both have.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.storage import stored

#: Counts a task holds before it hands on a run; bounds its memory.
BLOCK_COUNTS = 400_000
#: Frequencies that are compared at once.
SLICE = 100_000
#: Shares are whole numbers of billionths; each word counts as seen this many times more.
SCALE, EXTRA = 1_000_000_000, 5

# Letters and everything outside ASCII make up terms; A-Z become lower case, all else a space.
_TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c > 0x7F else 0x20 for c in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts -> runs of ``lang, source, term, count, docs``; an empty term stands for the source itself."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def run() -> Iterator[pa.RecordBatch]:
        for (lang, source), (count, docs) in sorted(counts.items()):
            found = sorted(count)
            columns = [
                pa.array([lang] * len(found)),
                pa.array([source] * len(found)),
                pa.array(found, pa.binary()).cast(pa.string()),
                pa.array([count[t] for t in found], pa.int64()),
                pa.array([docs[t] for t in found], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])
        counts.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            count, docs = counts[lang, source]
            before, found = len(count), terms(text)
            count.update(found)
            docs.update(set(found))
            count[b""] = docs[b""] = 0
            held += len(count) - before
            if held >= BLOCK_COUNTS:
                yield from run()
                held = 0
    yield from run()


def _shared_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For terms with the shares of the sources that have them: what two sources sharing a term add."""
    for batch in batches:
        lists = batch.column("shares")
        ends = lists.offsets.to_numpy()
        start = 0
        while start < len(lists):
            # As many terms as fit a slice, but one at least.
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE, "right")) - 1)
            part = lists.slice(start, stop - start)
            entries = part.flatten()
            source, share, missing = (entries.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            term = np.repeat(np.arange(len(part)), np.diff(ends[start : stop + 1]))
            for step in range(1, int(np.diff(ends[start : stop + 1]).max(initial=1))):
                at = np.flatnonzero(term[step:] == term[:-step])
                a, b = at, at + step
                value = (
                    np.abs(share[a] - share[b])
                    - np.abs(share[a] - missing[b])
                    - np.abs(missing[a] - share[b])
                    + np.abs(missing[a] - missing[b])
                )
                low, high = np.minimum(source[a], source[b]), np.maximum(source[a], source[b])
                order = np.lexsort([high, low])
                low, high = low[order], high[order]
                new = np.flatnonzero(np.r_[True, (np.diff(low) != 0) | (np.diff(high) != 0)][: len(low)])
                sums = np.add.reduceat(value[order], new) if len(new) else value
                yield pa.RecordBatch.from_arrays([pa.array(low[new]), pa.array(high[new]), pa.array(sums)], ["a", "b", "value"])
            start = stop


def _share(count: str, total: str) -> Column:
    # Decimals, as the product outgrows 64 bits for words seen over nine billion times.
    return F.expr(f"1 + ({SCALE}BD * ({count} + {EXTRA})) div ({total} + {EXTRA} * n_terms)")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_audit(
    docs: DataFrame, min_docs: int = 30, top_terms: int = 50, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """Rank, for each source of a language, the other sources by difference and its telling terms.

    Returns ``lang, source, part, item, value, rank``.  Terms are runs of letters, with A-Z in lower
    case; those in fewer than ``min_docs`` documents of a language are left out.  A term's share in a
    source is smoothed and a whole number of billionths.  In part ``pair``, ``item`` is each other
    source of the language and ``value`` the sum of all differences between shares.  In part
    ``term`` it is a term more common here than in the whole language, and ``value`` by how much; the
    first ``top_terms`` are listed.  Ties are ranked by ``item``.

    Null texts, languages and sources count as empty ones.  Repeated rows count each time.  A
    source without terms is compared like any other; an empty table gives no rows.
    """
    filled = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    runs = filled.mapInArrow(_runs, "lang string, source string, term string, count long, docs long")
    merged = (
        runs.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("count").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("sources"))
    )
    index = stored(merged.where((F.col("docs") >= min_docs) | (F.col("term") == "")), "term-index")

    # One row per source, with the totals that its shares need.
    postings = index.select("lang", "term", "total", F.explode("sources").alias("in")).select("lang", "term", "total", "in.*")
    real = F.when(F.col("term") != "", 1).otherwise(0)
    langs = index.groupBy("lang").agg(F.sum(real).alias("n_terms"), F.sum("total").alias("lang_total"))
    sources = postings.groupBy("lang", "source").agg(F.sum("count").alias("source_total")).join(langs, "lang")
    missing = F.when(F.col("n_terms") > 0, _share("0", "source_total")).otherwise(F.lit(0))
    sources = stored(sources.withColumn("id", F.monotonically_increasing_id()).withColumn("missing", missing), "sources")

    shares = postings.where("term != ''").join(sources, ["lang", "source"])
    shares = stored(
        shares.select(
            "lang", "source", "term", "id", "missing", _share("count", "source_total").alias("share"), _share("total", "lang_total").alias("usual")
        ),
        "shares",
    )

    left = sources.select("lang", "source", F.col("id").alias("a"), F.col("missing").alias("a_missing"), "n_terms")
    right = sources.select("lang", F.col("source").alias("item"), F.col("id").alias("b"), F.col("missing").alias("b_missing"))
    pairs = left.join(right, "lang").where("a != b")
    # Terms with equal shares in a source differ alike from every source that lacks them.
    alike = shares.groupBy("lang", F.col("id").alias("a"), F.col("missing").alias("a_missing"), "share").agg(F.count("*").alias("terms"))
    one_has = (
        alike.join(right, "lang")
        .where("a != b")
        .groupBy("a", "b")
        .agg(F.sum(F.expr("terms * (abs(share - b_missing) - abs(a_missing - b_missing))")).alias("value"))
    )
    both_have = (
        shares.groupBy("lang", "term")
        .agg(F.collect_list(F.struct("id", "share", "missing")).alias("shares"))
        .where(F.size("shares") > 1)
        .select("shares")
        .mapInArrow(_shared_corrections, "a long, b long, value long")
    )
    corrections = one_has.union(both_have)
    corrections = corrections.union(corrections.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    corrections = corrections.groupBy("a", "b").agg(F.sum("value").alias("correction"))
    value = F.expr("n_terms * abs(a_missing - b_missing) + coalesce(correction, 0)")
    between = pairs.join(corrections, ["a", "b"], "left").select("lang", "source", "item", value.alias("value"))

    telling = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    return _ranked(between, "pair").union(_ranked(telling, "term").where(F.col("rank") <= top_terms))
