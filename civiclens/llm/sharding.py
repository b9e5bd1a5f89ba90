"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots, thousands of them, and a map assigns slots to
shards. The map is made from the bytes in each slot so that shards are of nearly equal size;
it is stored in versions. Rebalancing edits the map, moving few slots, and never rehashes
records. One map entry per slot is all that reaches the driver.

Defined results: a null text has no bytes; a null doc_id hashes like any value; rows that share
a doc_id share a slot; an empty table gives an empty result and a map that spreads empty
slots evenly; other columns are ignored.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civiclens.sources.sinks import committed_path, commit_table, new_attempt_id, output_dir

SLOTS = 4096
SHARDS = 24
ROW_BYTES = 8


def balanced_map(slot_bytes: Sequence[int], shards: int) -> list[int]:
    """Shard of each slot: the largest slots first, each into the shard with the fewest bytes."""
    loads = [(0, 0, shard) for shard in range(shards)]
    assigned = [0] * len(slot_bytes)
    for slot in sorted(range(len(slot_bytes)), key=lambda s: (-slot_bytes[s], s)):
        size, n, shard = heapq.heappop(loads)
        assigned[slot] = shard
        heapq.heappush(loads, (size + slot_bytes[slot], n + 1, shard))
    return assigned


def rebalanced_map(current: Sequence[int], slot_bytes: Sequence[int], shards: int, tolerance: float = 0.02) -> list[int]:
    """``current`` edited for new sizes or more shards, moving slots from the fullest shard to the emptiest.

    A slot moves only if that brings both closer together, and none once the two differ by at most
    ``tolerance`` of a shard's mean size; all others stay where they are.
    """
    assigned = list(current)
    loads, members = [0] * shards, [[] for _ in range(shards)]
    for slot, shard in enumerate(assigned):
        loads[shard] += slot_bytes[slot]
        members[shard].append(slot)
    for _ in range(len(assigned)):
        full, free = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[free]
        if gap * shards <= tolerance * sum(loads):
            break
        fitting = [s for s in members[full] if 0 < slot_bytes[s] < gap]
        if not fitting:
            break
        slot = min(fitting, key=lambda s: abs(slot_bytes[s] - gap / 2))
        members[full].remove(slot)
        members[free].append(slot)
        assigned[slot] = free
        loads[full] -= slot_bytes[slot]
        loads[free] += slot_bytes[slot]
    return assigned


def map_table(spark: SparkSession, assigned: Sequence[int]) -> DataFrame:
    """(virtual_slot, shard) rows of a map."""
    entries = json.dumps([{"virtual_slot": s, "shard": shard} for s, shard in enumerate(assigned)])
    parsed = F.from_json(F.lit(entries), "array<struct<virtual_slot:int,shard:int>>")
    return spark.range(1).select(F.inline(parsed))


def save_map(spark: SparkSession, assigned: Sequence[int], map_dir: str) -> None:
    """Add a version to the map's folder; earlier versions stay."""
    commit_table(map_table(spark, assigned).coalesce(1), map_dir, info={"slots": str(len(assigned))})


def load_map(spark: SparkSession, map_dir: str) -> DataFrame:
    """The newest version of a stored map."""
    return spark.read.schema("virtual_slot int, shard int").parquet(committed_path(spark, map_dir))


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_sizes(sized: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot."""
    sizes = [0] * slots
    for row in sized.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect():  # one row per slot
        sizes[row["virtual_slot"]] = row["size"]
    return sizes


def shard_records(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``sized`` with its shard and ``slot``, the place within the shard, without gaps from 0.

    Places are numbered within each virtual slot and start where the shard's slots before it
    end, so no task numbers a whole shard.
    """
    counts = sized.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot", "left").select(  # one row per slot
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return (
        sized.withColumn("place", place).join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("first") + F.col("place") - 1).cast("long"))
    )


def document_shards(spark: SparkSession, root: str, shards: int = SHARDS, map_dir: str | None = None) -> DataFrame:
    """The ``documents`` table in shards of nearly equal bytes; stores the slot map it uses.

    A map that ``map_dir`` already holds is edited for the present sizes and number of shards.
    """
    sized = with_slots(spark.read.parquet(f"{root}/documents.parquet"))
    map_dir = map_dir or f"{output_dir(spark, None, 'corpus', 'slot-map')}-{new_attempt_id()}"
    sizes = slot_sizes(sized)
    if committed_path(spark, map_dir) is None:
        assigned = balanced_map(sizes, shards)
    else:
        current = {r["virtual_slot"]: r["shard"] for r in load_map(spark, map_dir).collect()}  # one row per slot
        assigned = rebalanced_map([current[s] for s in range(len(sizes))], sizes, shards)
    save_map(spark, assigned, map_dir)
    placed = shard_records(sized, load_map(spark, map_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot")
