"""Shards of guaranteed balance from a consistent-hash ring with bounded loads.

Every key has a fixed place on a ring of cells, and every shard owns the arcs that end
at its virtual nodes. A shard takes the rows of its own arcs up to its capacity; rows that
find it full continue clockwise to the next virtual node of a shard with room. Capacities
add up to the number of rows, so counts differ by one at most, while most rows stay where
the ring alone would put them, also when a shard is added.

The ring has a fixed number of cells. Only their row counts come to the driver, which
decides for each cell how many rows go where; the rows find their places in a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELL_BITS = 16
PIECE_COLUMNS = ["cell", "from_rank", "to_rank", "home_shard", "shard", "first_slot"]


def virtual_nodes(shards: int, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all virtual nodes in ring order, and their shards; in one cell the lower shard counts."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for k in range(nodes):
            digest = hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()
            at.setdefault(int.from_bytes(digest, "big") >> (64 - CELL_BITS), shard)
    cells = np.array(sorted(at))
    return cells, np.array([at[c] for c in cells])


def place_cells(counts: np.ndarray, shards: int, nodes: int) -> np.ndarray:
    """Where each cell's rows go: rows of ``PIECE_COLUMNS`` for ranks from ``from_rank`` to before ``to_rank``."""
    cells, owners = virtual_nodes(shards, nodes)
    node = np.searchsorted(cells, np.arange(len(counts))) % len(cells)
    home = np.bincount(owners[node], counts, shards)
    room = np.full(shards, int(counts.sum()) // shards)
    room[np.argsort(-home, kind="stable")[: int(counts.sum()) % shards]] += 1
    slots = np.zeros(shards, np.int64)
    pieces: list[tuple[int, ...]] = []

    def put(cell: int, rank: int, rows: int, shard: int) -> int:
        taken = min(rows, int(room[shard]))
        if taken:
            pieces.append((cell, rank, rank + taken, int(owners[node[cell]]), shard, int(slots[shard])))
            room[shard] -= taken
            slots[shard] += taken
        return taken

    over = []
    for cell in np.flatnonzero(counts):
        taken = put(int(cell), 0, int(counts[cell]), int(owners[node[cell]]))
        if taken < counts[cell]:
            over.append((int(cell), taken))
    for cell, rank in over:
        at = int(node[cell])
        while rank < counts[cell]:
            at = (at + 1) % len(cells)
            rank += put(cell, rank, int(counts[cell]) - rank, int(owners[at]))
    return np.array(pieces, np.int64).reshape(-1, len(PIECE_COLUMNS))


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", ties: Sequence[str] = (), nodes: int = 128
) -> DataFrame:
    """Add ``shard`` (from 0), ``slot`` (the row's place in its shard, from 0, no gaps) and ``home_shard``.

    ``home_shard`` is the shard that the ring alone gives. Rows of equal keys, a null
    key included, lie side by side on the ring in the order of ``ties``, and each gets
    a slot of its own. An empty table stays empty.
    """
    place = F.xxhash64(key)
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS)
    found = docs.groupBy(cell.alias("cell")).count().toPandas()
    counts = np.zeros(1 << CELL_BITS, np.int64)
    counts[found["cell"].to_numpy(np.int64)] = found["count"]
    pieces = place_cells(counts, shards, nodes)
    names = [f"__{c}" for c in PIECE_COLUMNS]
    table = docs.sparkSession.createDataFrame(pa.table({n: pa.array(pieces[:, k]) for k, n in enumerate(names)}))
    order = Window.partitionBy("__ring_cell").orderBy("__ring_place", key, *ties)
    ranked = docs.withColumns({"__ring_place": place, "__ring_cell": cell}).withColumn("__rank", F.row_number().over(order) - 1)
    inside = (F.col("__ring_cell") == F.col("__cell")) & F.col("__rank").between(F.col("__from_rank"), F.col("__to_rank") - 1)
    placed = ranked.join(F.broadcast(table), inside)  # at most a row for each cell and virtual node
    new = {
        "shard": F.col("__shard").cast("int"),
        "slot": F.col("__first_slot") + F.col("__rank") - F.col("__from_rank"),
        "home_shard": F.col("__home_shard").cast("int"),
    }
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    return placed.select(*kept, *[v.alias(k) for k, v in new.items()])
