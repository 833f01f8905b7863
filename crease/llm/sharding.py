"""Deal rows to shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

from bisect import bisect_left

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.tables import packed, unpacked

#: The ring has 2**RING_BITS cells; the rows of a cell share one place on it.
RING_BITS = 16


def virtual_nodes(shards: int, per_shard: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; of two nodes in one cell the lower shard's stays."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(per_shard):
            nodes.setdefault(xxhash.xxh64_intdigest(f"{shard}/{node}") >> (64 - RING_BITS), shard)
    return sorted(nodes.items())


def deal(counts: dict[int, int], shards: int, per_shard: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Ranges of each cell's rows: (cell, first row, row after the last, shard, slot of the first row).

    Rows go to the shard of the next virtual node clockwise. When it is full,
    the rest continue clockwise to the next shard with room.
    """
    share, extra = divmod(sum(counts.values()), shards)
    room = [int((share + (shard < extra)) * (1 + slack)) for shard in range(shards)]
    filled = [0] * shards
    nodes = virtual_nodes(shards, per_shard)
    onward = [(i + 1) % len(nodes) for i in range(len(nodes))]  # past nodes known to be full
    ranges = []
    for cell in sorted(counts):
        done = 0
        while done < counts[cell]:
            start = node = bisect_left(nodes, (cell, -1)) % len(nodes)
            while filled[nodes[node][1]] == room[nodes[node][1]]:
                node = onward[node]
            while start != node:
                onward[start], start = node, onward[start]
            shard = nodes[node][1]
            taken = min(counts[cell] - done, room[shard] - filled[shard])
            ranges.append((cell, done, done + taken, shard, filled[shard]))
            filled[shard] += taken
            done += taken
    return ranges


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", nodes_per_shard: int = 128, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard) to every row.

    A hash of ``key`` gives a row its place on the ring, and the next virtual
    node clockwise whose shard has room takes it. No shard gets more than its
    even share of the rows times ``1 + slack``; without slack, shards differ
    by one row at most. Most rows stay with the first shard they meet, so a
    change in the number of shards moves few others than it must.

    The driver sees only the row counts of the ring's cells and returns one
    range for each, and one more for each shard that fills up: at most
    ``2**RING_BITS + shards`` small rows, whatever the size of ``docs``. The
    rows are shuffled once, by cell.

    Rows with a null key share one place, as do rows with equal keys; they
    still spread over shards once one is full. One task numbers the rows of a
    cell, so ``key`` should tell most rows apart. Existing columns named
    ``shard`` and ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    place = F.xxhash64(F.col(f"`{key}`"))
    rows = packed(docs, place=place, cell=F.shiftrightunsigned(place, 64 - RING_BITS).cast("int"))
    counts = {row["cell"]: row["count"] for row in rows.groupBy("cell").count().collect()}
    ranges = docs.sparkSession.createDataFrame(
        deal(counts, shards, nodes_per_shard, slack), "of_cell int, first long, after long, shard int, first_slot long"
    )
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy("cell").orderBy("place")) - 1)
    in_range = (F.col("cell") == F.col("of_cell")) & (F.col("nth") >= F.col("first")) & (F.col("nth") < F.col("after"))
    placed = numbered.join(F.broadcast(ranges), in_range).withColumn("slot", F.col("first_slot") + F.col("nth") - F.col("first"))
    return unpacked(placed, ("shard", "slot"))
