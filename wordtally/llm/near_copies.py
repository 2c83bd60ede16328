"""Near-duplicate documents by bottom-k sketches, confirmed by exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtally.llm.components import connected_components
from wordtally.llm.storage import stored
from wordtally.llm.words import blocks, mix, shingle_hashes, split_words, word_hashes

#: Smallest hashes kept of each document.
SKETCH = 64
#: Documents at 80 % similarity share at least this much of their union's sketch, but for one pair
#: in three million; at 85 %, but for one in three thousand million.
SHARED = 34 / 64
#: Members compared with one leader in a row; bounds how long one leader's rows stay in a task.
MEMBERS = 512
#: Values before its own that an inverted-list entry carries, to tell that two texts have met already.
MET = 16


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles."""
    return np.unique(shingle_hashes(word_hashes(split_words(text)), width))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit digest of the whole set, and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sizes, digests, kept = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, width)
                sizes.append(len(found))
                digests.append(found.sum().tobytes() + mix(found ^ np.uint64(width)).sum().tobytes())
                kept.append((found[:SKETCH] >> np.uint64(1)).astype(np.int64))
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(kept, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_shingles", "digest", "sketch"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, n_shingles long, digest binary, sketch array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b``, those whose whole shingle sets are similar enough.

    The texts of each ``a`` and of its partners meet in one task, in blocks of bounded size.
    """
    block = F.pmod(F.xxhash64("b"), F.greatest(F.lit(1), F.ceil(F.col("partners") / MEMBERS)))
    partners = pairs.groupBy("a").agg(F.count("*").alias("partners"))
    pairs = pairs.join(partners, "a").select("a", "b", block.alias("block"))
    wanted = pairs.select("a", "block", F.col("b").alias("id")).union(
        pairs.select("a", "block", F.col("a").alias("id")).distinct()
    )
    rows = docs.join(stored(wanted, "texts-to-compare"), "id").withColumn("member", F.col("id") != F.col("a"))
    rows = rows.repartition("a", "block").sortWithinPartitions("a", "block", "member")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, None
        for batch in blocks(batches):
            linked = []
            ids, a, text = (batch.column(c).to_pylist() for c in ("id", "a", "text"))
            for i, content in enumerate(text):
                found = shingle_set(content, width)
                if ids[i] == a[i]:
                    leader, own = a[i], found
                elif leader == a[i]:
                    common = len(own) + len(found) - len(np.union1d(own, found))
                    if 100 * common >= percent * (len(own) + len(found) - common):
                        linked.append(i)
            taken = pa.array(linked, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("a").take(taken), batch.column("id").take(taken)], ["a", "b"])

    kind = docs.schema["id"].dataType.simpleString()
    return rows.select("id", "a", "text").mapInArrow(compare, f"a {kind}, b {kind}")


def near_copies(
    docs: DataFrame, percent: int = 80, width: int = 5, text: str = "text", row_id: str = "doc_id"
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns per document: ``row_id``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links) and ``kept`` (it is that id).  Words are lower-cased; a text of fewer than ``width``
    words is one shingle; a null or blank text has none and is linked with nothing.

    Documents with equal sets are one from the start.  The rest meet in the inverted lists of
    their retained hashes.  A list's smallest id is compared with all others in it; then only
    documents of different components are, so large groups of similar texts take few comparisons.
    """
    docs = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"))
    sketched = stored(sketches(docs, width), "sketches")
    same = ["n_shingles", "digest"]
    classes = stored(
        sketched.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min(F.struct("id", "sketch")).alias("first")).select(
            *same, "first.*"
        ),
        "distinct-sets",
    )
    lists = stored(_rare_entries(classes), "inverted-lists")
    docs = stored(docs.join(lists.select("id").distinct(), "id", "left_semi"), "texts-in-lists")

    leaders = lists.groupBy("value").agg(F.min("id").alias("a"))
    pairs = lists.join(leaders, "value").where("a <> id").select("a", F.col("id").alias("b")).distinct()
    pairs = stored(_estimated(pairs, classes), "pairs")
    links = stored(confirmed(pairs, docs, width, percent), "links")
    components = connected_components(links)

    split = lists.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    mixed = split.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    mixed = stored(split.join(mixed, "value", "left_semi").select("id", "component").distinct(), "mixed-documents")
    # Stored first, so that a pair that shares many values is one row before it meets another table.
    crossing = stored(_across(mixed, docs, width, percent), "crossing-pairs")
    rest = stored(crossing.join(pairs, ["a", "b"], "left_anti"), "pairs-left")
    if not rest.isEmpty():
        components = connected_components(links.union(confirmed(rest, docs, width, percent)))

    found = classes.join(components.withColumnRenamed("node", "id"), "id", "left")
    found = found.select(*same, F.coalesce("component", "id").alias("component_id"))
    result = sketched.select("id", *same).join(found, same, "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(row_id),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _rare_entries(classes: DataFrame) -> DataFrame:
    """Inverted-list entries ``value``, ``id``, ``n_shingles`` by which similar sets must meet.

    Two similar sets share a known part of their sketches.  So they share one of the rarest values
    left when all but that part is looked at; common passages do not bring documents together.
    """
    entries = classes.select("id", "n_shingles", F.explode("sketch").alias("value"))
    shared = entries.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    needed = F.ceil(F.least("n_shingles", F.lit(SKETCH)) * SHARED)
    rare = (
        entries.join(shared, "value")
        .groupBy("id", "n_shingles")
        .agg(F.array_sort(F.collect_list(F.struct("documents", "value"))).alias("found"))
        .where(F.size("found") >= needed)
    )
    entry = F.explode(F.slice("found", F.lit(1), (F.size("found") - needed + 1).cast("int")))
    return rare.select("id", "n_shingles", entry.alias("entry")).select("id", "n_shingles", "entry.value")


def _across(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of ``members`` in different components whose whole sets may be similar enough.

    A set's values are ranked from the rarest.  The first value that two similar sets share must
    leave enough values after it in both, so texts that differ in many rare values never meet,
    however many share the rest.  Later values that both share list the pair again only where the
    last ``MET`` values before them have nothing in common.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [shingle_set(text, width).view(np.int64) for text in batch.column("text").to_pylist()]
            columns = [batch.column("id"), batch.column("component"), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "found"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = docs.join(members, "id").select("id", "component", "text")
    sets = stored(sets.mapInArrow(whole, f"id {kind}, component {kind}, found array<long>"), "whole-sets")
    values = sets.select("id", "component", F.size("found").alias("n"), F.explode("found").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("documents")).where("documents > 1")
    ranked = values.join(shared, "value").groupBy("id", "component", "n")
    ranked = ranked.agg(F.array_sort(F.collect_list(F.struct("documents", "value"))).alias("found"))
    first = (F.size("found") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")

    def entry(found: Column, place: Column) -> Column:
        before = F.slice("found.value", F.greatest(place - (MET - 1), F.lit(1)), F.least(place, F.lit(MET)))
        return F.struct(found["value"], (F.size("found") - place).alias("left"), before.alias("before"))

    entries = F.transform(F.slice("found", F.lit(1), first), entry)
    ranked = ranked.where(first > 0).select("id", "component", "n", F.inline(entries))
    x, y = ranked.alias("x"), ranked.alias("y")
    enough = F.expr(f"least(x.left, y.left) * {100 + percent} >= {percent} * (x.n + y.n)")
    new = F.expr("x.id < y.id AND x.component <> y.component AND NOT arrays_overlap(x.before, y.before)")
    crossing = (F.col("x.value") == F.col("y.value")) & new & enough
    return x.join(y, crossing).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _estimated(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Drop pairs that share too little of the sketch of their union."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    return pairs.where(common >= F.ceil(F.size(union) * math.nextafter(SHARED, 0))).select("a", "b")
