"""Balanced output shards over fixed virtual slots.

Records hash into a fixed number of virtual slots that never changes. A small
versioned table maps slots to shards; growing or rebalancing edits that table and
moves whole slots, so most records stay where they are.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import read_documents
from quarry.workspace import job_folder

SLOTS = 8192


@dataclass
class SlotMap:
    """One version of the slot-to-shard map, with each slot's bytes and rows when it was made."""

    version: int
    shards: list[int]
    size: list[int]
    rows: list[int]

    @property
    def loads(self) -> dict[int, int]:
        """Bytes per shard."""
        out: dict[int, int] = {}
        for shard, size in zip(self.shards, self.size, strict=True):
            out[shard] = out.get(shard, 0) + size
        return out


def virtual_slot(*keys: str, slots: int = SLOTS) -> Column:
    """The slot of a record; depends on nothing but its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def assign(size: list[int], rows: list[int], n_shards: int) -> SlotMap:
    """First version of a map: the largest slot left goes to the lightest shard."""
    heap, shards = [(0, s) for s in range(n_shards)], [0] * len(size)
    for slot in sorted(range(len(size)), key=lambda i: (-size[i], i)):
        load, shard = heapq.heappop(heap)
        shards[slot] = shard
        heapq.heappush(heap, (load + size[slot], shard))
    return SlotMap(1, shards, size, rows)


def rebalance(old: SlotMap, size: list[int], rows: list[int], n_shards: int) -> SlotMap:
    """Next version of a map for new slot sizes or more shards, moving few slots.

    Shards above the mean give slots away, largest first, to the lightest shard; a
    slot moves only where that brings both shards closer to the mean.
    """
    shards = list(old.shards)
    load = [0] * n_shards
    own: list[list[int]] = [[] for _ in range(n_shards)]
    for slot, shard in enumerate(shards):
        load[shard] += size[slot]
        own[shard].append(slot)
    mean = sum(size) / n_shards
    light = [(load[s], s) for s in range(n_shards)]
    heapq.heapify(light)
    for shard in sorted(range(n_shards), key=lambda s: -load[s]):
        for slot in sorted(own[shard], key=lambda i: (-size[i], i)):
            while light[0][0] != load[light[0][1]]:
                heapq.heapreplace(light, (load[light[0][1]], light[0][1]))
            to = light[0][1]
            if 0 < size[slot] <= load[shard] - mean and size[slot] / 2 <= mean - load[to]:
                shards[slot] = to
                load[shard] -= size[slot]
                load[to] += size[slot]
    return SlotMap(old.version + 1, shards, size, rows)


def slot_loads(records: DataFrame, size: str, slots: int = SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and rows of every virtual slot; only these ``slots`` sums reach the driver."""
    sums = records.groupBy("virtual_slot").agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("rows")).collect()
    by_slot = {r["virtual_slot"]: r for r in sums}
    return [by_slot[i]["size"] if i in by_slot else 0 for i in range(slots)], [by_slot[i]["rows"] if i in by_slot else 0 for i in range(slots)]


def store_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> DataFrame:
    """Write one version of the map below ``folder`` and return it: (virtual_slot, shard, first).

    ``first`` is the number of rows in the same shard's earlier slots.
    """
    seen: dict[int, int] = {}
    entries = []
    for shard, rows in zip(slot_map.shards, slot_map.rows, strict=True):
        entries.append({"shard": shard, "first": seen.get(shard, 0)})
        seen[shard] = seen.get(shard, 0) + rows
    listed = F.from_json(F.lit(json.dumps(entries)), "array<struct<shard:int,first:bigint>>")
    path = f"{folder}/version={slot_map.version}"
    spark.range(1).select(F.posexplode(listed).alias("virtual_slot", "at")).select("virtual_slot", "at.shard", "at.first").coalesce(1).write.parquet(path)
    return spark.read.schema("virtual_slot int, shard int, first bigint").parquet(path)


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place in its shard, to rows that have a ``virtual_slot``.

    Rows are numbered within their virtual slot, so no task ever sorts a whole
    shard. The map holds one row per virtual slot and is small enough to broadcast.
    """
    within = Window.partitionBy("virtual_slot").orderBy(*order)
    numbered = records.withColumn("_place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(slot_map), "virtual_slot").withColumn("slot", (F.col("first") + F.col("_place")).cast("bigint")).drop("first", "_place")


def run_sharding(spark: SparkSession, folder: str, n_shards: int = 40) -> DataFrame:
    """Every document's shard among ``n_shards`` of near equal bytes, and its place there.

    ``next_shard`` is its shard in the map's second version, which has one shard more.
    A null text has no bytes but still counts 16 for its record. Documents that
    repeat id and text share a virtual slot.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read_documents(spark, folder).select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    work = job_folder(spark, "shards")
    sized.withColumn("virtual_slot", virtual_slot("doc_id", "text_crc32")).write.parquet(f"{work}/records")
    records = spark.read.schema("doc_id bigint, size bigint, text_crc32 bigint, virtual_slot int").parquet(f"{work}/records")
    first = assign(*slot_loads(records, "size"), n_shards)
    slot_map = store_map(spark, first, f"{work}/map")
    grown = store_map(spark, rebalance(first, first.size, first.rows, n_shards + 1), f"{work}/map")
    placed = place(records, slot_map, ["doc_id", "text_crc32", "size"])
    placed = placed.join(F.broadcast(grown.select("virtual_slot", F.col("shard").alias("next_shard"))), "virtual_slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "next_shard")
