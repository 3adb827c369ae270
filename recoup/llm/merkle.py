"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

The rows of a group (say, a language) are the leaves of a binary tree in the order of their
keys; the groups' roots are the leaves of one more tree. A node is the SHA-256 of its
children's digests as hexadecimal text.

A tree is cut into aligned subtrees of ``HEIGHT`` levels, each a row of the manifest. Their
roots are the leaves of the next, much smaller table of subtrees, up to a single root. Inside
a subtree the nodes lie in van Emde Boas order: split at half height, the upper part first,
then the lower ones, each split likewise. Whatever the size of a cache line or page, a path
from leaf to root then touches few of them. Addresses are computed, so no pointers are stored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.window import Window

from recoup.session import ensure_checkpoint_dir

#: Levels of a subtree above its leaves; a row of the manifest holds up to 2 ** HEIGHT leaves.
HEIGHT = 10

_BLOCKS = "tree string, block bigint, total bigint, leaves int, nodes binary, root binary"
_PATHS = "tree string, position bigint, siblings binary, subroot binary, root binary, place bigint, places bigint"


def addresses(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places in van Emde Boas order of the nodes ``index`` of one depth, in a full tree of ``levels`` levels."""
    at = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        levels, depth = levels - top, depth - top
        subtree = index >> depth
        at += (1 << top) - 1 + subtree * ((1 << levels) - 1)
        index = index - (subtree << depth)
    return at


def node(children: bytes) -> bytes:
    """The digest of a node, from its children's digests end to end."""
    return hashlib.sha256(children.hex().encode()).digest()


def subtree(leaves: list[bytes], height: int) -> np.ndarray:
    """All digests of a tree over up to ``2 ** height`` leaves, a row each; places without a node are 0."""
    nodes = np.zeros(((2 << height) - 1, 32), np.uint8)
    row = leaves
    for depth in range(height, -1, -1):
        nodes[addresses(depth, np.arange(len(row)), height + 1)] = np.frombuffer(b"".join(row), np.uint8).reshape(-1, 32)
        if depth:
            row = [node(b"".join(row[i : i + 2])) for i in range(0, len(row), 2)]
    return nodes


def siblings(nodes: np.ndarray, leaves: int, index: np.ndarray) -> list[bytes]:
    """For each leaf ``index`` of a subtree, the siblings on its way up, from the lowest, end to end."""
    height = (len(nodes) + 1).bit_length() - 2
    found = np.zeros((len(index), height, 32), np.uint8)
    there = np.zeros((len(index), height), bool)
    for up in range(height):
        other = (index >> up) ^ 1
        there[:, up] = other < -(-leaves >> up)
        found[:, up] = nodes[addresses(height - up, other, height + 1)]
    return [f[t].tobytes() for f, t in zip(found, there, strict=True)]


def fold(digest: bytes, places: Sequence[tuple[int, int]], path: bytes) -> bytes:
    """The root that a leaf and its siblings give; ``places`` has its position and the number of leaves, tree by tree."""
    at = 0
    for position, total in places:
        while total > 1:
            other = b""
            if position ^ 1 < total:
                other, at = path[at : at + 32], at + 32
            digest = node(other + digest if position & 1 else digest + other)
            position, total = position >> 1, (total + 1) >> 1
    return digest


def leaf(*fields: str) -> Column:
    """The digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""

    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, fields)), 256))


@dataclass(frozen=True)
class Manifest:
    """``leaves``: a row for each row of the data, with ``tree``, ``position``, ``total`` and ``digest``.

    ``levels``: tables of subtrees of all groups, from the leaves up. ``top``: those of the
    tree over the groups' roots.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    top: list[DataFrame]


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position`` and ``total`` within ``tree``; a large tree is spread over many tasks."""
    row, part = F.col("__row"), F.shiftright("__row", 33)
    placed = rows.orderBy("tree", *order).withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    runs = placed.groupBy("tree", part.alias("__part")).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    every = Window.partitionBy("tree").orderBy("__part")  # a row for each task that holds a part of the tree
    before = F.sum("__n").over(every.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__n")
    total = F.sum("__n").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    runs = runs.select("tree", "__part", (before - F.col("__first")).alias("__shift"), total.alias("total"))
    found = placed.withColumn("__part", part).join(runs, ["tree", "__part"])
    return found.withColumn("position", row + F.col("__shift")).drop("__row", "__part", "__shift")


def _subtrees(nodes: DataFrame) -> list[DataFrame]:
    """Tables of subtrees over ``tree``, ``position``, ``total`` and ``digest``, level by level up to the roots."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("position").combine_chunks()
        total = table["total"][0].as_py()
        found = subtree(table["digest"].to_pylist(), min(HEIGHT, (total - 1).bit_length()))
        return pa.table({
            "tree": table["tree"].slice(0, 1), "block": table["block"].slice(0, 1), "total": [total],
            "leaves": pa.array([len(table)], pa.int32()), "nodes": [found.tobytes()], "root": [found[0].tobytes()],
        })

    levels = []
    while True:
        grouped = nodes.select("tree", F.shiftright("position", HEIGHT).alias("block"), "position", "total", "digest")
        levels.append(grouped.groupBy("tree", "block").applyInArrow(build, _BLOCKS).checkpoint())
        if levels[-1].where(F.col("total") > 1 << HEIGHT).isEmpty():
            return levels
        total = F.shiftright(F.col("total") + (1 << HEIGHT) - 1, HEIGHT)
        nodes = levels[-1].select("tree", F.col("block").alias("position"), total.alias("total"), F.col("root").alias("digest"))


def build_manifest(rows: DataFrame, digest: Column, group: str, order: Sequence[str], carried: dict[str, Column] | None = None) -> Manifest:
    """The manifest of a table whose rows have the leaf ``digest``.

    Groups are sorted by name, null first, and a group's rows by ``order``, null first, then
    by digest, so repeated keys and rows have places of their own. ``carried`` columns
    stay with the leaves. An empty table has no root.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keys = {f"__key{k}": F.col(c) for k, c in enumerate(order)}
    columns = {"tree": name, "digest": digest} | keys | (carried or {})
    # Stored first: sorting looks at its input twice, and the digests need the whole texts.
    found = rows.select(*[v.alias(k) for k, v in columns.items()]).checkpoint()
    leaves = _numbered(found, [*keys, "digest"]).drop(*keys)
    levels = _subtrees(leaves)
    roots = levels[-1].where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest"))
    groups = _numbered(roots, ["group"]).checkpoint()
    return Manifest(leaves, levels, [groups, *_subtrees(groups)])


def _descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Paths of all leaves of ``blocks``, given those of their roots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
            n = row["leaves"]
            same = {k: [row[k]] * n for k in ("tree", "subroot", "root", "place", "places")}
            paths = [p + row["siblings"] for p in siblings(nodes, n, np.arange(n))]
            yield pa.RecordBatch.from_pydict(
                same | {"position": [(row["block"] << HEIGHT) + i for i in range(n)], "siblings": paths},
                schema=pa.schema([("tree", pa.string()), ("position", pa.int64()), ("siblings", pa.binary()), ("subroot", pa.binary()),
                                  ("root", pa.binary()), ("place", pa.int64()), ("places", pa.int64())]),
            )

    own = above.withColumnRenamed("position", "block")
    return blocks.drop("root").join(own, ["tree", "block"]).mapInArrow(run, _PATHS)


def proofs(manifest: Manifest, claimed: str = "digest") -> DataFrame:
    """The manifest's leaves with a proof for each, and the root that the digest ``claimed`` leads to.

    Adds ``siblings`` (all digests beside the way from leaf to root, end to end),
    ``subroot``, ``root`` and ``folded_root``. Where that differs from ``root``, the
    claimed row is not the one in the manifest. A null claim folds to null.
    """
    groups, *top = manifest.top
    whole = top[-1].select("tree", F.col("block").alias("position"), F.lit(b"").alias("siblings"), F.lit(b"").alias("subroot"),
                           "root", F.lit(0).cast("bigint").alias("place"), F.lit(0).cast("bigint").alias("places"))
    for blocks in reversed(top):
        whole = _descend(blocks, whole)
    named = groups.select(F.col("group").alias("__tree"), "tree", "position", "total", F.col("digest").alias("__subroot"))
    above = named.join(whole, ["tree", "position"]).select(
        F.col("__tree").alias("tree"), F.lit(0).cast("bigint").alias("position"), "siblings",
        F.col("__subroot").alias("subroot"), "root", F.col("position").alias("place"), F.col("total").alias("places"),
    )
    for blocks in reversed(manifest.levels[1:]):
        above = _descend(blocks, above)
    lowest = manifest.levels[0].drop("root", "total").join(above.withColumnRenamed("position", "block"), ["tree", "block"])
    leaves = manifest.leaves.withColumn("block", F.shiftright("position", HEIGHT))

    def run(rows: pa.Table, block: pa.Table) -> pa.Table:
        b = block.to_pylist()[0]
        nodes = np.frombuffer(b["nodes"], np.uint8).reshape(-1, 32)
        position = rows["position"].to_numpy()
        paths = [p + b["siblings"] for p in siblings(nodes, b["leaves"], position - (b["block"] << HEIGHT))]
        total, end = rows["total"][0].as_py(), (b["place"], b["places"])
        folded = [
            None if x is None else fold(x, [(p, total), end], path)
            for x, p, path in zip(rows[claimed].to_pylist(), position.tolist(), paths, strict=True)
        ]
        new = {"siblings": paths, "subroot": [b["subroot"]] * len(rows), "root": [b["root"]] * len(rows), "folded_root": folded}
        for name, values in new.items():
            rows = rows.append_column(name, pa.array(values, pa.binary()))
        return rows.drop_columns(["block"])

    new = [StructField(name, BinaryType()) for name in ("siblings", "subroot", "root", "folded_root")]
    kept = StructType([*manifest.leaves.schema.fields, *new])
    rows = leaves.select(*manifest.leaves.columns, "block").groupBy("tree", "block")
    return rows.cogroup(lowest.groupBy("tree", "block")).applyInArrow(run, kept)
