"""Byte-balanced shards through fixed virtual slots.

A record's slot is a hash of its id and text and never changes. The bytes of
each slot are added up, and a small versioned map says which shard holds which
slot. Rebalancing edits that map and moves as few slots as it can.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import ranked

SLOTS = 8192


def with_slots(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus 1), ``text_crc32`` and ``virtual_slot``.

    A null text counts as empty.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return records.select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(slots)).cast("int"))


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes in each slot that has any; at most as many entries as there are slots."""
    return {r["virtual_slot"]: r["n"] for r in records.groupBy("virtual_slot").agg(F.sum("size").alias("n")).collect()}


def rebalanced(weights: dict[int, int], shards: int, current: dict[int, int] | None = None,
               slots: int = SLOTS) -> dict[int, int]:
    """A slot-to-shard map with nearly equal bytes, close to ``current``.

    Slots stay where they are while their shard is within its share; what a
    full or removed shard can't hold goes, largest first, to the shard with
    the fewest bytes. Without a current map every slot is placed that way.
    """
    share = sum(weights.values()) / shards
    held = [0] * shards
    placed, loose = {}, []
    for slot in sorted(range(slots), key=lambda s: (-weights.get(s, 0), s)):
        shard = (current or {}).get(slot, shards)
        if shard < shards and held[shard] + weights.get(slot, 0) <= share:
            placed[slot] = shard
            held[shard] += weights.get(slot, 0)
        else:
            loose.append(slot)
    heap = [(n, shard) for shard, n in enumerate(held)]
    heapq.heapify(heap)
    for slot in loose:
        n, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (n + weights.get(slot, 0), shard))
    return placed


def save_map(spark: SparkSession, placed: dict[int, int], version: int, folder: str) -> None:
    """Write one version of the map; earlier versions stay."""
    spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int").coalesce(1).write.parquet(
        f"{folder.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """``virtual_slot, shard`` of one version."""
    return spark.read.parquet(f"{folder.rstrip('/')}/version={version}")


def sharded(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` by the map and ``slot``, the record's place in its shard, gapless from 0.

    ``records`` comes from ``with_slots``. The map has one row per virtual
    slot, a fixed number, so it is broadcast.
    """
    placed = records.join(F.broadcast(slot_map), "virtual_slot")
    return ranked(placed, "shard", ["doc_id", "text_crc32", "size"], into="slot")
