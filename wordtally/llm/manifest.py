"""A Merkle manifest of a table: one digest for everything, and a short proof for each row.

Each tree of rows is cut into blocks of neighbouring leaves.  A block keeps the digests of its
subtree in van Emde Boas order: the tree is split at half its height, the upper part comes first,
then each lower part, and every part is laid out likewise.  A walk from a leaf to the block's root
thus touches few stretches of memory, whatever their size.  The roots of the blocks are the
leaves of the next level's blocks, until one root is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.storage import stored

#: Levels of hashing within a block: 1,024 leaves.
BLOCK_HEIGHT = 10

_PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the values in turn: ``-`` for null, else the UTF-8 length in bytes, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


@cache
def addresses(height: int) -> np.ndarray:
    """Where each node of a full tree lies in memory; nodes are numbered by level, from the root."""
    if height == 0:
        return np.zeros(1, np.int64)
    upper_levels = (height + 1) // 2
    upper, lower = addresses(upper_levels - 1), addresses(height - upper_levels)
    starts = len(upper) + len(lower) * np.arange(2**upper_levels)
    levels = [lower[2**d - 1 : 2 ** (d + 1) - 1] for d in range(height - upper_levels + 1)]
    return np.concatenate([upper, *(np.add.outer(starts, level).ravel() for level in levels)])


def _block(table: pa.Table, full_height: int) -> pa.Table:
    """One group of neighbouring leaves -> one row with all digests of its subtree."""
    table = table.sort_by("position")
    alone = table.column("size")[0].as_py() <= 2**full_height
    height = (len(table) - 1).bit_length() if alone else full_height
    place = addresses(height)
    memory = np.zeros((len(place), 32), np.uint8)
    level = [digest.hex() for digest in table.column("node").to_pylist()]
    for depth in range(height, -1, -1):
        digests = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        memory[place[2**depth - 1 :][: len(level)]] = digests
        if depth:
            level = [sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    rows = table.column("row").combine_chunks()
    return pa.table(
        {
            "tree": table.column("tree")[:1],
            "block": pa.array([table.column("position")[0].as_py() >> full_height]),
            "size": table.column("size")[:1],
            "alone": pa.array([alone]),
            "root": pa.array([bytes.fromhex(level[0])]),
            "nodes": pa.array([memory.tobytes()]),
            "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
        }
    )


def _siblings(nodes: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Left and right siblings in hex, from each leaf up to the block's root; empty where there is none."""
    height = (len(nodes) // 32).bit_length() - 1
    place, digests = addresses(height), np.frombuffer(nodes.hex().encode(), "S64")
    left, right = np.zeros((2, count, height), "S64")
    for up in range(height):
        node = np.arange(count) >> up
        other = node ^ 1
        known = other <= node[-1]
        found = digests[place[2 ** (height - up) - 1 + np.where(known, other, 0)]]
        left[:, up] = np.where(known & (node % 2 == 1), found, b"")
        right[:, up] = np.where(known & (node % 2 == 0), found, b"")
    return left, right


def _read_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the proof of their root -> one row per leaf with its own proof."""
    for batch in batches:
        for i in range(len(batch)):
            rows, above = batch.column("rows")[i].values, batch.column("proof")[i].values
            sides = []
            for name, own in zip(("left", "right"), _siblings(batch.column("nodes")[i].as_py(), len(rows)), strict=True):
                upper = np.array(above.field(name).to_pylist(), "S64")
                both = np.hstack([own, np.broadcast_to(upper, (len(rows), len(upper)))])
                sides.append(pa.array(both.ravel().tolist(), pa.binary()).cast(pa.string()))
            steps = pa.StructArray.from_arrays(sides, ["left", "right"])
            ends = np.arange(len(rows) + 1, dtype=np.int32) * (len(steps) // len(rows))
            repeat = pa.array(np.full(len(rows), i))
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree").take(repeat), rows, batch.column("subroot").take(repeat), pa.ListArray.from_arrays(ends, steps)],
                ["tree", "row", "subroot", "proof"],
            )


def _numbered(leaves: DataFrame) -> DataFrame:
    """``tree, at, node, row`` -> each leaf's ``position`` in its tree, by ``at``, and the tree's ``size``.

    Leaves are sorted by ranges, so that a large tree is spread; only the numbers of leaves per
    tree and range are added up.
    """
    order = ["tree", "at", "node", "tie"]
    ranged = leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.select("tree", "node", "row", F.monotonically_increasing_id().alias("place")), "sorted-leaves")
    # The upper bits of a place tell its range.
    placed = placed.withColumn("range", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("leaves"))
    whole = Window.partitionBy("tree")
    before = F.sum("leaves").over(whole.orderBy("range")) - F.col("leaves")
    runs = runs.select(
        F.col("tree").alias("of"), F.col("range").alias("run"), (before - F.col("first")).alias("shift"), F.sum("leaves").over(whole).alias("size")
    )
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("range") == F.col("run"))
    return placed.join(runs, same).select("tree", (F.col("place") + F.col("shift")).alias("position"), "size", "node", "row")


def _levels(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The stored blocks of all trees, level by level, until each tree has a single one."""
    levels = []
    while True:
        kind = nodes.schema["row"].dataType.simpleString()
        schema = f"tree string, block long, size long, alone boolean, root binary, nodes binary, rows array<{kind}>"
        blocks = nodes.groupBy("tree", F.shiftright("position", height).alias("part")).applyInArrow(
            lambda table: _block(table, height), schema
        )
        levels.append(stored(blocks, "tree-blocks"))
        more = levels[-1].where("NOT alone")
        if more.isEmpty():
            return levels
        size = F.shiftright(F.col("size") + (2**height - 1), height)
        nodes = more.select(
            "tree", F.col("block").alias("position"), size.alias("size"), F.col("root").alias("node"), F.struct("block").alias("row")
        )


def _proofs(levels: list[DataFrame], tops: DataFrame | None) -> DataFrame:
    """``tree, row, subroot, proof`` of every leaf.

    ``tops`` has ``of, subroot, proof`` of each tree's root; without it, nothing lies above them.
    """
    found = None
    for blocks in reversed(levels):
        columns = ["tree", "nodes", "rows", "subroot", "proof"]
        ready = blocks.where("alone")
        if tops is None:
            ready = ready.select("tree", "nodes", "rows", F.lit("").alias("subroot"), F.array().cast(_PROOF).alias("proof"))
        else:
            ready = ready.join(tops, F.col("tree").eqNullSafe(F.col("of"))).select(columns)
        if found is not None:
            above = found.select(F.col("tree").alias("of"), F.col("row.block").alias("part"), "subroot", "proof")
            same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part"))
            ready = ready.union(blocks.where("NOT alone").join(above, same).select(columns))
        kind = blocks.schema["rows"].dataType.elementType.simpleString()
        found = ready.mapInArrow(_read_proofs, f"tree string, row {kind}, subroot string, proof {_PROOF}")
    return found


def merkle_proofs(rows: DataFrame, leaf: str, tree: str, order: str, keep: list[str], height: int = BLOCK_HEIGHT) -> DataFrame:
    """Prove that each row belongs to the table: the columns ``keep`` with ``subroot, root, proof``.

    The digests ``leaf`` (hex) of the rows with the same ``tree`` value are sorted by ``order``,
    nulls first; rows that tie are sorted by their digest.  Every two neighbours are hashed into
    one, a last one without a partner by itself, until one is left: the ``subroot`` of that tree.
    The subroots, sorted by ``tree``, likewise give the ``root``.  ``proof`` lists the sibling at
    each step, on its side; :func:`folded` applies it.  Blocks have ``height`` levels of hashing.  Repeated rows each have a leaf.  A null tree
    is a tree; an empty table has no rows and no root.
    """
    leaves = rows.select(
        F.col(tree).cast("string").alias("tree"),
        F.col(order).alias("at"),
        F.unhex(F.col(leaf)).alias("node"),
        F.struct(*keep).alias("row"),
    )
    levels = _levels(_numbered(stored(leaves, "leaves")), height)
    subroots = levels[0].where("alone").select("tree", "root")
    for blocks in levels[1:]:
        subroots = subroots.union(blocks.where("alone").select("tree", "root"))
    tops = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("root").alias("node"), F.struct("tree", "root").alias("row")
    )
    top_levels = _levels(_numbered(tops), height)
    tops = _proofs(top_levels, None).select(F.col("row.tree").alias("of"), F.lower(F.hex("row.root")).alias("subroot"), "proof")
    root = top_levels[-1].select(F.lower(F.hex("root"))).first()
    found = _proofs(levels, stored(tops, "tree-proofs"))
    return found.select("row.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "proof")
