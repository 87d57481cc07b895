"""Balanced shards from fixed virtual slots.

Every record hashes into one of a few thousand slots, once and for all. Bytes
are added up per slot, and a small versioned map says which shard holds which
slot. Rebalancing edits the map: slots move, records are never hashed anew.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import materialize, whole_text

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Which shard each slot belongs to; ``version`` grows with every edit."""

    version: int
    shards: tuple[int, ...]

    def table(self, spark) -> DataFrame:
        rows = [(self.version, slot, shard) for slot, shard in enumerate(self.shards)]
        return spark.createDataFrame(rows, "version int, virtual_slot int, shard int")


def stored_map(spark, path: str) -> SlotMap | None:
    """The latest version of the map kept at ``path``; None if there is none yet."""
    try:
        table = spark.read.schema("version int, virtual_slot int, shard int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    version = table.agg(F.max("version")).first()[0]
    if version is None:
        return None
    rows = sorted((r["virtual_slot"], r["shard"]) for r in table.filter(F.col("version") == version).collect())
    if [slot for slot, _ in rows] != list(range(len(rows))):
        raise ValueError(f"version {version} of the slot map at {path} does not hold every slot once")
    return SlotMap(version, tuple(shard for _, shard in rows))


def balanced_map(slot_bytes: dict[int, int], shard_count: int, slots: int = SLOTS) -> SlotMap:
    """Place slots from the heaviest down, each on the lightest shard so far."""
    loads = [(0, shard) for shard in range(shard_count)]
    shards = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        shards[slot] = shard
        heapq.heappush(loads, (load + slot_bytes.get(slot, 0), shard))
    return SlotMap(1, tuple(shards))


def rebalance(current: SlotMap, slot_bytes: dict[int, int], shard_count: int) -> SlotMap:
    """The next version of ``current`` for changed slot sizes or another shard count.

    Slots of removed shards move first. Then the heaviest shard gives the
    lightest one its largest slot that still narrows the gap, until none does,
    so that most slots stay where they are.
    """
    held: list[set[int]] = [set() for _ in range(shard_count)]
    size = lambda slot: slot_bytes.get(slot, 0)
    loads, homeless = [0] * shard_count, []
    for slot, shard in enumerate(current.shards):
        if shard < shard_count:
            held[shard].add(slot)
            loads[shard] += size(slot)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-size(s), s)):
        low = loads.index(min(loads))
        held[low].add(slot)
        loads[low] += size(slot)
    while True:
        high, low = loads.index(max(loads)), loads.index(min(loads))
        fits = [s for s in held[high] if 0 < size(s) < loads[high] - loads[low]]
        if not fits:
            break
        half = (loads[high] - loads[low]) / 2
        slot = min(fits, key=lambda s: (abs(size(s) - half), s))
        held[high].remove(slot)
        held[low].add(slot)
        loads[high] -= size(slot)
        loads[low] += size(slot)
    shards = [0] * len(current.shards)
    for shard, own in enumerate(held):
        for slot in own:
            shards[slot] = shard
    return SlotMap(current.version + 1, tuple(shards))


def slot_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) per row; ``size`` is the text's UTF-8 bytes plus one.

    The hash covers id and text, so rows with a null or repeated id spread too.
    """
    text = whole_text()
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def shard_by_bytes(docs: DataFrame, shard_count: int, slots: int = SLOTS, map_path: str | None = None) -> DataFrame:
    """Assign every row to a shard so that shards hold nearly equal bytes.

    Returns doc_id, size, text_crc32, virtual_slot, shard, map_version and
    slot, the row's place in its shard, gapless from 0. The driver sees one
    row per virtual slot. An empty table gives an empty result.

    With ``map_path``, the map kept there is rebalanced instead of made anew, so
    that most slots stay in their shards when the table has grown; a changed map
    is added there as the next version. A kept map also sets the number of slots.
    """
    spark = docs.sparkSession
    current = stored_map(spark, map_path) if map_path else None
    slots = len(current.shards) if current else slots
    records = materialize(slot_records(docs, slots), "shard-records")
    per_slot = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    totals = {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in per_slot.collect()}
    slot_bytes = {slot: size for slot, (size, _) in totals.items()}
    placed = rebalance(current, slot_bytes, shard_count) if current else balanced_map(slot_bytes, shard_count, slots)
    if current and placed.shards == current.shards:
        placed = current
    elif map_path:
        placed.table(spark).coalesce(1).write.mode("append").parquet(map_path)
    begun, starts = [0] * shard_count, []
    for slot, shard in enumerate(placed.shards):
        starts.append((slot, shard, placed.version, begun[shard]))
        begun[shard] += totals.get(slot, (0, 0))[1]
    layout = spark.createDataFrame(starts, "virtual_slot int, shard int, map_version int, first long")
    place = F.expr("row_number() OVER (PARTITION BY virtual_slot ORDER BY doc_id, text_crc32, size)")
    return (
        records.withColumn("place", place)
        .join(F.broadcast(layout), "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("place") - 1)
        .drop("first", "place")
    )
