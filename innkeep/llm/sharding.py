"""Sharding with fixed virtual slots and a stored, versioned slot map.

Every record hashes into one of a few thousand slots, for good. A small table
says which shard holds which slot. It is planned from the bytes in each slot, so
that shards are about equally large, and it is stored with a version number.
Rebalancing edits the map: a few slots change their shard, the others stay.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_right, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.sources.publish import path_exists

SLOTS = 4096

# Slots move when the fullest and the emptiest shard differ by more than this share of the average.
TOLERANCE = 0.005


def with_slots(docs: DataFrame, slots: int = SLOTS, id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """Add ``size`` (bytes of the text plus 1) and ``virtual_slot`` to every row.

    The slot depends on id and text, so that many rows with one id, or with
    none, spread over the slots. NULL texts have no bytes. Existing columns of
    those two names are replaced.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    slot = F.pmod(F.xxhash64(F.col(id), F.col(text)), F.lit(slots)).cast("int")
    return docs.withColumns({"size": size, "virtual_slot": slot})


def slot_sizes(slotted: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot. One number per slot comes to the driver, however many rows there are."""
    sizes = [0] * slots
    for slot, size in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    return sizes


def _next_move(held: list[list[tuple[int, int]]], loads: list[int],
               least_gap: float) -> tuple[int, int, int] | None:
    """From which shard and place a slot should move to which shard, or ``None``.

    The fullest shard gives if it has a slot smaller than its lead over the
    emptiest one, otherwise the next fullest.
    """
    empty = loads.index(min(loads))
    for full in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        gap = loads[full] - loads[empty]
        if gap <= least_gap:
            return None
        slots = held[full]
        # The largest slot of up to half the lead, or else the next larger one.
        at = bisect_right(slots, (gap // 2, slots[-1][1] + 1)) - 1
        at = at if at >= 0 and slots[at][0] else at + 1
        if at < len(slots) and 0 < slots[at][0] < gap:
            return full, at, empty
    return None


def plan_map(sizes: Sequence[int], shards: int, current: Sequence[int] | None = None,
             tolerance: float = TOLERANCE) -> list[int]:
    """The shard of every slot, from the slots' ``sizes``.

    Slots without a shard go to the emptiest one, largest first: all of them
    without a ``current`` map, those of removed shards with one. Then slots move
    from the fullest to the emptiest shard until these two differ by no more
    than ``tolerance`` times the average, or no move brings them closer. A map
    that is balanced already comes back as it was, and a new shard is filled with
    slots of all the others.
    """
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(current or [shards] * len(sizes)):
        (held[shard] if shard < shards else homeless).append((sizes[slot], slot))
    loads = [sum(size for size, _ in slots) for slots in held]
    # Of equally full shards the one with fewer slots comes first, so that slots
    # that are still empty spread out too.
    emptiest = [(load, len(held[shard]), shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for size, slot in sorted(homeless, key=lambda x: (-x[0], x[1])):
        load, count, shard = heapq.heappop(emptiest)
        held[shard].append((size, slot))
        loads[shard] += size
        heapq.heappush(emptiest, (load + size, count + 1, shard))

    for slots in held:
        slots.sort()
    while move := _next_move(held, loads, tolerance * sum(loads) / shards):
        full, at, empty = move
        size, slot = held[full].pop(at)
        insort(held[empty], (size, slot))
        loads[full] -= size
        loads[empty] += size
    plan = [0] * len(sizes)
    for shard, slots in enumerate(held):
        for _, slot in slots:
            plan[slot] = shard
    return plan


def store_map(spark: SparkSession, folder: str, plan: Sequence[int]) -> int:
    """Store ``plan`` below ``folder`` as the next version of the map; returns the version."""
    version = (newest_version(spark, folder) or 0) + 1
    shards = F.from_json(F.lit(json.dumps(list(plan))), "array<int>")
    (spark.range(1).select(F.lit(version).alias("version"),
                           F.posexplode(shards).alias("virtual_slot", "shard"))
     .coalesce(1).write.partitionBy("version").mode("append").parquet(f"{folder}/slot-map"))
    return version


def newest_version(spark: SparkSession, folder: str) -> int | None:
    """The newest stored version of the map below ``folder``, or ``None``."""
    if not path_exists(spark, f"{folder}/slot-map"):
        return None
    return spark.read.parquet(f"{folder}/slot-map").agg(F.max("version")).first()[0]


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """``virtual_slot, shard`` of one version of the map, the newest by default."""
    version = version or newest_version(spark, folder)
    return (spark.read.parquet(f"{folder}/slot-map").filter(F.col("version") == version)
            .select("virtual_slot", "shard"))


def rebalance(spark: SparkSession, folder: str, sizes: Sequence[int], shards: int) -> int:
    """Edit the newest map below ``folder`` for the slots' present ``sizes`` and store it.

    Returns the version. The first call makes the map.
    """
    current = None
    if newest_version(spark, folder):
        rows = read_map(spark, folder).orderBy("virtual_slot").collect()
        current = [r["shard"] for r in rows]
    return store_map(spark, folder, plan_map(sizes, shards, current))


def place_in_shards(slotted: DataFrame, slot_map: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's number in its shard, counted from 0 without gaps.

    Rows are numbered within their virtual slot, in the given ``order``, after
    the rows of the shard's earlier slots. No task sorts more than one slot at
    a time. Rows that are equal in ``order`` are numbered in any order.
    """
    counts = slotted.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per virtual slot: small enough to send to every executor.
    offsets = F.broadcast(slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    return (slotted.drop("shard", "slot").join(offsets, "virtual_slot")
            .withColumn("slot", (F.row_number().over(within) - 1 + F.col("_before")).cast("long"))
            .drop("_before"))


def write_shards(docs: DataFrame, slot_map: DataFrame, folder: str, slots: int = SLOTS,
                 id: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` below ``folder``, one subfolder per shard.

    Rows travel by slot, so that every shard is written by many tasks.
    """
    placed = with_slots(docs, slots, id, text).join(F.broadcast(slot_map), "virtual_slot")
    (placed.repartitionByRange("shard", "virtual_slot").drop("virtual_slot", "size")
     .write.partitionBy("shard").parquet(folder))
