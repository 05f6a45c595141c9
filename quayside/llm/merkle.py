"""Dataset manifests: Merkle trees over the rows of a table, with a proof for every row.

The rows of each group (a source, say) are the leaves of one tree, in order of
their id; the roots of the groups, in order of the group's name, are the leaves
of the tree above them, whose root stands for the whole table.  A node is the
SHA-256 of up to sixteen children, whose digests are joined as hexadecimal text.

A tree is stored as aligned blocks of a few levels each, and the roots of the
blocks are again the leaves of blocks, until one is left.  Inside a block the
nodes lie in van Emde Boas order: the upper half of the levels first, then each
subtree of the lower half, every part laid out in the same way.  So a path from
a leaf to the root touches few stretches of memory whatever size those have, and
every node's place follows from its depth and number alone (``places``), both
when the tree is built and when siblings are read from it.

A group's size doesn't matter: rows are numbered by ranges of (group, id), a
block is one task's unit of work, and no level of any tree is collected.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import stored

FAN = 16
#: Levels of hashing in a block: 3 give blocks of 4,096 leaves.
BLOCK_LEVELS = 3
#: Bytes of a digest as hexadecimal text.
SIZE = 64


class Manifest(NamedTuple):
    """``leaves`` with their positions; per tier the blocks of the groups' trees, and of the tree above them."""

    leaves: DataFrame
    groups: list[DataFrame]
    top: list[DataFrame]
    block_levels: int


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else the value's length in bytes, ``:`` and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def n_nodes(height: int) -> int:
    """Nodes of a full tree with ``height`` levels of them."""
    return (FAN**height - 1) // (FAN - 1)


def places(depth: int, numbers: np.ndarray, height: int) -> np.ndarray:
    """Van Emde Boas places of the nodes ``numbers`` at ``depth`` (the root's is 0) in a tree of ``height`` levels."""
    if height == 1:
        return np.zeros(len(numbers), np.int64)
    upper = height // 2
    if depth < upper:
        return places(depth, numbers, upper)
    below = FAN ** (depth - upper)
    return n_nodes(upper) + numbers // below * n_nodes(height - upper) + places(depth - upper, numbers % below, height - upper)


def _digest(children: str) -> str:
    return hashlib.sha256(children.encode()).hexdigest()


def _levels(total: int, most: int) -> int:
    """Levels of hashing that a block needs in a tree whose leaves number ``total``."""
    levels = 0
    while levels < most and FAN**levels < total:
        levels += 1
    return levels


def lay_out(leaves: list[str], levels: int) -> np.ndarray:
    """All nodes over ``leaves`` in van Emde Boas order, as rows of hexadecimal text; missing ones are zero bytes."""
    nodes = np.zeros(n_nodes(levels + 1), f"S{SIZE}")
    row = leaves
    for depth in range(levels, -1, -1):
        nodes[places(depth, np.arange(len(row)), levels + 1)] = row
        row = [_digest("".join(row[i : i + FAN])) for i in range(0, len(row), FAN)]
    return nodes


class Step(NamedTuple):
    """One level of a proof: how many siblings come before the node, and all of them."""

    before: int
    siblings: str


def block_steps(nodes: np.ndarray, levels: int, n_leaves: int, leaf: int) -> list[Step]:
    """The proof of one leaf inside its block, from the bottom up."""
    steps = []
    for depth in range(levels, 0, -1):
        first = leaf // FAN * FAN
        run = nodes[places(depth, np.arange(first, min(first + FAN, n_leaves)), levels + 1)]
        text = run.tobytes().decode()
        at = leaf - first
        steps.append(Step(at, text[: at * SIZE] + text[(at + 1) * SIZE :]))
        leaf, n_leaves = leaf // FAN, -(-n_leaves // FAN)
    return steps


def fold(digest: str, steps: list[Step]) -> str:
    """The root that a digest and its proof lead to."""
    for before, siblings in steps:
        digest = _digest(siblings[: before * SIZE] + digest + siblings[before * SIZE :])
    return digest


def pack(steps: list[Step]) -> str:
    """Steps as text: one ``before:siblings`` a level, joined by commas."""
    return ",".join(f"{s.before}:{s.siblings}" for s in steps)


def unpack(text: str) -> list[Step]:
    return [Step(int(before), siblings) for before, _, siblings in (s.partition(":") for s in text.split(",") if s)]


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``position`` within ``tree`` in order of ``id`` and ``digest``, and the tree's ``total``.

    Rows are written in ranges of (tree, id), so that a large tree spreads over
    many tasks.  What comes before a range's rows of a tree is a sum over ranges.
    """
    order = ["tree", "id", "digest"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    placed = stored(ranged, "manifest-leaves")
    runs = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return placed.join(runs, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _blocks(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """Tier by tier, the blocks over ``leaves(tree, position, total, digest)``; the last tier's roots end the largest trees."""
    size = FAN**block_levels

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        total, digests = rows["total"][0].as_py(), rows["digest"].to_pylist()
        levels = _levels(total, block_levels)
        nodes = lay_out(digests, levels)
        return pa.table(
            {
                "tree": rows["tree"][:1],
                "block": pa.array([rows["position"][0].as_py() // size], pa.int64()),
                "total": pa.array([-(-total // size)], pa.int64()),
                "levels": pa.array([levels], pa.int32()),
                "n_leaves": pa.array([len(digests)], pa.int64()),
                "nodes": pa.array([nodes.tobytes()], pa.binary()),
                "digest": pa.array([nodes[0].decode()]),
            }
        )

    schema = "tree string, block long, total long, levels int, n_leaves long, nodes binary, digest string"
    tiers = []
    while True:
        rows = leaves.select("tree", "position", "total", "digest", F.floor(F.col("position") / size).alias("block"))
        tiers.append(stored(rows.groupBy("tree", "block").applyInArrow(build, schema), "manifest-blocks"))
        most = tiers[-1].agg(F.max("total")).first()[0]
        if most is None or most == 1:
            return tiers
        leaves = tiers[-1].where("total > 1").withColumnRenamed("block", "position")


def build_manifest(
    rows: DataFrame, id_col: str, group_col: str, digest_col: str, claimed_col: str | None = None, block_levels: int = BLOCK_LEVELS
) -> Manifest:
    """Build the trees over ``rows``, one leaf a row.

    Leaves ascend by id (null first; equal ids by digest), groups by name (null
    first, then by bytes).  ``claimed_col`` may hold another digest of each row,
    such as that of a copy, to be checked by ``prove``.  A table without rows
    gives trees without blocks.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(id_col).alias("id"), F.col(digest_col).alias("digest"), F.col(claimed_col or digest_col).alias("claimed")
    )
    # Digests are written first, since ranges are drawn from a sample: the rows themselves are read once.
    leaves = _numbered(stored(leaves, "manifest-digests"))
    groups = _blocks(leaves, block_levels)
    roots = _group_roots(groups).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    top_leaves = stored(_numbered(roots), "manifest-groups")
    return Manifest(leaves, groups, [top_leaves, *_blocks(top_leaves, block_levels)], block_levels)


def _group_roots(groups: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of the root of every group."""
    roots = [tier.where("total = 1").select("tree", "digest") for tier in groups]
    for more in roots[1:]:
        roots[0] = roots[0].union(more)
    return roots[0]


def _leaf_proofs(blocks: DataFrame, block_levels: int) -> DataFrame:
    """``tree``, ``position``, ``steps`` up to the table's root, ``subroot`` and ``root`` of every leaf of some blocks."""
    size = FAN**block_levels

    def walk(batches):
        for batch in batches:
            for row in batch.to_pylist():
                nodes = np.frombuffer(row["nodes"], f"S{SIZE}")
                n = row["n_leaves"]
                steps = [",".join(filter(None, [pack(block_steps(nodes, row["levels"], n, i)), row["steps"]])) for i in range(n)]
                first = row["block"] * size
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * n), pa.array(range(first, first + n), pa.int64()), pa.array(steps),
                     pa.array([row["subroot"]] * n, pa.string()), pa.array([row["root"]] * n, pa.string())],
                    ["tree", "position", "steps", "subroot", "root"],
                )

    rows = blocks.select("tree", "block", "levels", "n_leaves", "nodes", "steps", "subroot", "root")
    return rows.mapInArrow(walk, "tree string, position long, steps string, subroot string, root string")


def _with_paths(tiers: list[DataFrame], ends: DataFrame, block_levels: int) -> DataFrame:
    """The lowest blocks of some trees with the ``steps`` above them, given those above each tree's root (``ends``)."""
    above = None
    for tier in reversed(tiers):
        last = tier.where("total = 1").join(ends, "tree")
        if above is None:
            found = last
        else:
            inner = tier.where("total > 1").join(above.withColumnRenamed("position", "block"), ["tree", "block"])
            found = last.unionByName(inner)
        above = _leaf_proofs(found, block_levels) if tier is not tiers[0] else found
    return above


def prove(manifest: Manifest) -> DataFrame:
    """Per row its id, ``leaf``, ``subroot`` (of its group), ``root``, ``siblings`` and ``folded_root``.

    ``siblings`` joins the digests of all siblings on the way to the root, level
    by level, left to right.  ``folded_root`` is what the row's claimed digest and
    these siblings lead to; it equals ``root`` only if the claimed digest is the leaf.
    """
    top_leaves, *top = manifest.top
    ends = top[-1].where("total = 1").select(
        "tree", F.lit("").alias("steps"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")
    )
    top_proofs = _leaf_proofs(_with_paths(top, ends, manifest.block_levels), manifest.block_levels)
    group_ends = top_leaves.select(F.col("id").alias("tree"), "position", F.col("digest").alias("subroot")).join(
        top_proofs.select("position", "steps", "root"), "position"
    )
    blocks = _with_paths(manifest.groups, stored(group_ends.drop("position"), "manifest-paths"), manifest.block_levels)
    size = FAN**manifest.block_levels
    kind = manifest.leaves.schema["id"].dataType.simpleString()

    def check(leaves: pa.Table, block: pa.Table) -> pa.Table:
        own = block.to_pylist()[0]
        nodes, above = np.frombuffer(own["nodes"], f"S{SIZE}"), unpack(own["steps"])
        above_siblings = "".join(s.siblings for s in above)
        roots: dict[str, str] = {}
        siblings, folded = [], []
        for position, claimed in zip(leaves["position"].to_pylist(), leaves["claimed"].to_pylist()):
            steps = block_steps(nodes, own["levels"], own["n_leaves"], position % size)
            end = fold(claimed, steps)
            if end not in roots:
                roots[end] = fold(end, above)
            folded.append(roots[end])
            siblings.append("".join([s.siblings for s in steps]) + above_siblings)
        n = leaves.num_rows
        return pa.table(
            {"id": leaves["id"], "leaf": leaves["digest"], "subroot": [own["subroot"]] * n, "root": [own["root"]] * n,
             "siblings": pa.array(siblings, pa.string()), "folded_root": pa.array(folded, pa.string())}
        )

    leaves = manifest.leaves.withColumn("block", F.floor(F.col("position") / size))
    both = leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
    return both.applyInArrow(check, f"id {kind}, leaf string, subroot string, root string, siblings string, folded_root string")
