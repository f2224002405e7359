"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many arcs of a ring and a document belongs to the arc that its
id falls on.  A shard takes documents up to its share, and what overflows moves
on clockwise to the next shard with room.  Only counts for each arc reach the
driver, which walks the ring; the documents themselves are ranked in parallel.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.llm.tables import documents, stored

RING_CELLS = 1 << 16
VIRTUAL_NODES = 64
#: A ring cell with more than this share of all rows is ranked in HOT_PARTS parts.
HOT_SHARE = 0.01
HOT_PARTS = 64


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(last cell, shard) of each arc, clockwise; no two arcs end in the same cell."""
    ends: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            cell = zlib.crc32(f"shard {shard} node {node}".encode()) % RING_CELLS
            while cell in ends:
                cell = (cell + 1) % RING_CELLS
            ends[cell] = shard
    return sorted(ends.items())


def fill(arcs: list[tuple[int, int]], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each arc to shards whose sizes differ by one at most.

    Returns (arc, first rank, end rank, shard, first slot).  Every arc first fills
    its own shard; then each overflow goes clockwise to the next with room.
    """
    rows = sum(counts.values())
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    share, placed, over = list(room), [], []
    following = list(range(1, len(arcs))) + [0]

    def put(arc: int, rank: int, end: int, shard: int) -> int:
        take = min(end - rank, room[shard])
        if take:
            placed.append((arc, rank, rank + take, shard, share[shard] - room[shard]))
            room[shard] -= take
        return rank + take

    for arc, (_, shard) in enumerate(arcs):
        rank = put(arc, 0, counts.get(arc, 0), shard)
        if rank < counts.get(arc, 0):
            over.append((arc, rank))
    for arc, rank in over:
        at = following[arc]
        while rank < counts[arc]:
            walked = []
            while not room[arcs[at][1]]:
                walked.append(at)
                at = following[at]
            for full in walked:  # full shards stay full: later walks skip them
                following[full] = at
            rank = put(arc, rank, counts[arc], arcs[at][1])
    return placed


def _rows(spark: SparkSession, rows: list[tuple], names: str) -> DataFrame:
    """A small driver-side table as a literal, which needs no Python on the executors."""
    schema = "array<struct<" + ",".join(f"{n}:bigint" for n in names.split()) + ">>"
    text = json.dumps([dict(zip(names.split(), row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), schema)))


def assign_shards(docs: DataFrame, shards: int, size: Column | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row; shard sizes differ by one row at most.

    Slots number each shard's rows from 0 without gaps.  Rows that share an id
    start at the same place of the ring.  A null id is an id like others; a null
    text has size 0 and the checksum of an empty one.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    slim = stored(docs.select("doc_id", (F.octet_length(text) if size is None else size).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
                  .withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(RING_CELLS))), "shards")
    cells = stored(slim.groupBy("cell").count(), "ring-cells")
    rows = cells.agg(F.sum("count")).first()[0] or 0
    hot = [r["cell"] for r in cells.where(F.col("count") > max(HOT_SHARE * rows, 1)).collect()] if rows > HOT_PARTS / HOT_SHARE else []
    slim = slim.withColumn("part", F.when(F.col("cell").isin(hot), F.pmod(F.xxhash64("row"), F.lit(HOT_PARTS))).otherwise(0))

    arcs = ring(shards)
    last = [end for end, _ in arcs]
    spread = _rows(spark, [(k, last[k - 1] + 1 if k else 0, end) for k, end in enumerate(last)] + [(0, last[-1] + 1, RING_CELLS - 1)][:last[-1] < RING_CELLS - 1], "arc first last")
    spread = spread.select("arc", F.explode(F.sequence("first", "last")).alias("cell"))
    order = Window.partitionBy("arc").orderBy("cell", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(slim.groupBy("cell", "part").count().join(spread, "cell")
                   .withColumn("before", F.coalesce(F.sum("count").over(order), F.lit(0))), "ring-parts")
    counts = {r["arc"]: r["n"] for r in parts.groupBy("arc").agg(F.sum("count").alias("n")).collect()}
    pieces = _rows(spark, fill(arcs, counts, shards), "arc first_rank end_rank shard first_slot")

    # Both sides are bounded by the ring: its cells and hot parts, and its arcs and what overflows them.
    ranked = (slim.withColumn("rank", F.row_number().over(Window.partitionBy("cell", "part").orderBy("doc_id", "row")) - 1)
              .join(F.broadcast(parts.drop("count")), ["cell", "part"]).withColumn("rank", F.col("rank") + F.col("before")))
    return (ranked.join(F.broadcast(pieces), "arc").where("rank >= first_rank and rank < end_rank")
            .select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                    (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts.

    An empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    return assign_shards(documents(spark, data_dir), 40, size).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
