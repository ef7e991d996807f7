"""Even shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells; every shard owns several virtual nodes,
each at one cell. A document hashes to a cell and belongs to the next virtual
node clockwise. Every shard has a capacity (the row count shared out evenly);
documents that find their shard full continue clockwise to the next virtual
node whose shard has room. Counts therefore differ by one row at most, while
most documents stay where plain consistent hashing puts them.

Where a document goes depends only on how many documents each cell holds and
on its rank within its cell. The counts are one number per cell, so the walk
around the ring is a short loop over a list of fixed length; ranks come from
one window over cells, which hold about equal shares of the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import constant_table

CELLS = 4096
VIRTUAL_NODES = 128


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> dict[int, int]:
    """Cell of each virtual node and the shard that owns it; a taken cell passes to the next."""
    if shards < 1 or shards * virtual_nodes > cells:
        raise ValueError(f"{shards} shards of {virtual_nodes} nodes do not fit {cells} cells")
    owners: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            at = int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8]) % cells
            while at in owners:
                at = (at + 1) % cells
            owners[at] = shard
    return owners


def walk(counts: Mapping[int, int], owners: Mapping[int, int], shards: int, cells: int = CELLS):
    """Pieces of cells: ranks [first, last) of a cell go to one shard, from a slot on."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    nodes = sorted(owners)
    pieces, at = [], 0
    for cell in range(cells):
        while at < len(nodes) and nodes[at] < cell:
            at += 1
        first, step = 0, at
        while first < counts.get(cell, 0):
            shard = owners[nodes[step % len(nodes)]]
            taken = min(counts[cell] - first, room[shard] - filled[shard])
            if taken:
                pieces.append(
                    {"cell": cell, "first": first, "last": first + taken, "shard": shard, "slot": filled[shard]}
                )
            filled[shard] += taken
            first += taken
            step += 1
    return pieces


def _cell(doc_id: Column, cells: int) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(cells)).cast("int")


def assign_shards(
    docs: DataFrame, shards: int = 8, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` numbers a shard's rows
    from 0 without gaps. NULL text counts as empty. Rows with equal or NULL
    doc_id share a cell and take successive places. An empty table gives none.
    """
    counted = docs.groupBy(_cell(F.col("doc_id"), cells).alias("cell")).count().collect()
    counts = {row["cell"]: row["count"] for row in counted}
    pieces = walk(counts, ring(shards, virtual_nodes, cells), shards, cells)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        _cell(F.col("doc_id"), cells).alias("cell"),
    )
    order = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    where = F.broadcast(
        constant_table(
            docs.sparkSession, pieces, "cell: int, first: bigint, last: bigint, shard: int, slot: bigint"
        )
    )
    return ranked.join(where, "cell").filter("rank >= first AND rank < last").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")
    )
