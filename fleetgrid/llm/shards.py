"""Spread documents over shards by way of fixed virtual slots.

A document's id hashes into one of thousands of slots, for good.  Bytes are
added up per slot, and a versioned map says which shard holds which slot.
Growing or levelling the shards edits the map: whole slots move, no document is
hashed anew, and earlier versions stay readable.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.llm.common import read_documents

SLOTS = 16384
ROW_BYTES = 16
MAP_SCHEMA = "version int, virtual_slot int, shard int"
# Names that documents to be kept with their shard may not use, as the result or a step to it does.
TAKEN = ("size", "text_crc32", "law", "shard", "slot", "grown_shard", "virtual_slot", "map_version", "map_path", "number", "start")


def with_slots(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add virtual_slot and size: the bytes of the text (null: none) and of a row's frame."""
    return (documents.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
            .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES))


def slot_sizes(documents: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Bytes and rows of each virtual slot in use: no more numbers than there are slots."""
    rows = documents.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()
    return {r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}


def assign(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the largest slot left goes to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[slot], shard))
        placed[slot] = shard
    return placed


def rebalance(placed: dict[int, int], sizes: dict[int, int], shards: int, slack: float = 0.02) -> dict[int, int]:
    """Edit a map for new sizes or more shards, moving only slots that must move.

    Slots new to the map fill the emptiest shards.  Then the fullest shard gives
    slots to the emptiest for as long as that brings the two closer and they are
    more than ``slack`` of a mean shard apart: a smaller gain is not worth a move.
    """
    placed = {slot: shard for slot, shard in placed.items() if slot in sizes and shard < shards}
    loads = [0] * shards
    for slot, shard in placed.items():
        loads[shard] += sizes[slot]
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        placed[slot] = min(range(shards), key=loads.__getitem__)
        loads[placed[slot]] += sizes[slot]
    held = [[] for _ in range(shards)]
    for slot, shard in placed.items():
        held[shard].append(slot)
    while True:
        full, empty = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[empty]
        movable = [s for s in held[full] if 0 < sizes[s] < gap] if gap > slack * sum(loads) / shards else []
        if not movable:
            return placed
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[full].remove(slot)
        held[empty].append(slot)
        placed[slot] = empty
        loads[full] -= sizes[slot]
        loads[empty] += sizes[slot]


def map_frame(spark: SparkSession, placed: dict[int, int], version: int) -> DataFrame:
    return spark.createDataFrame([(version, slot, shard) for slot, shard in sorted(placed.items())], MAP_SCHEMA)


def save_map(spark: SparkSession, placed: dict[int, int], path: str, version: int) -> None:
    """Add a version of the map to the table at ``path``; a version is written once."""
    map_frame(spark, placed, version).coalesce(1).write.mode("error").parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    rows = spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")
    return dict(rows.select("virtual_slot", "shard").toLocalIterator())


def place(documents: DataFrame, placed: dict[int, int], counts: dict[int, int], version: int = 1) -> DataFrame:
    """Add shard, slot and map_version to documents that have virtual slots.

    ``slot`` numbers the documents of a shard from 0 without gaps.  A virtual
    slot starts where those before it in its shard end, so rows are numbered
    within virtual slots only and no task sees a whole shard.
    """
    starts, filled = [], {}
    for slot in sorted(counts):
        shard = placed[slot]
        starts.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + counts[slot]
    table = documents.sparkSession.createDataFrame(starts, "virtual_slot int, shard int, start long")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32")
    return (documents.withColumn("number", F.row_number().over(within) - 1)
            .join(F.broadcast(table), "virtual_slot")  # a row for each virtual slot at most
            .withColumns({"slot": F.col("start") + F.col("number"), "map_version": F.lit(version)})
            .drop("start", "number"))


def level_shards(documents: DataFrame, shards: int, slots: int = SLOTS, keep: tuple[str, ...] = (),
                 map_path: str | None = None) -> DataFrame:
    """Put every row of ``documents`` into a shard so that the shards' bytes are near equal.

    Returns doc_id, size, text_crc32, law, shard, slot, grown_shard (null: a
    document's shard depends on sizes, not on its id alone), virtual_slot,
    map_version and the columns in ``keep``.  Null texts have no bytes, rows
    without doc_id share a virtual slot, and other columns are ignored.  The map
    becomes version 1 of the table at ``map_path``, if given.
    """
    rows = with_slots(documents.select("doc_id", "text", *(c for c in keep if c not in ("doc_id", "text"))), slots)
    rows = rows.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    n_bytes, counts = slot_sizes(rows)
    placed = assign(n_bytes, shards)
    if map_path:
        save_map(documents.sparkSession, placed, map_path, 1)
    rows = rows.select("doc_id", *(c for c in keep if c != "doc_id"), "size", "text_crc32", "virtual_slot")
    return place(rows, placed, counts).select(
        "doc_id", *(c for c in keep if c != "doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def forty_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in shards 0 to 39 of near equal bytes."""
    return level_shards(read_documents(spark, data_dir), 40)
