"""Shard records through fixed virtual slots, using only built-in Spark functions.

A record's hash permanently determines its slot. Only the small slot-to-shard map changes, and each
change is versioned, so rebalancing moves few records and readers can identify which ones moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.corpus import settle, encode_utf8
from starsift.llm.lots import salt_duplicates
from starsift.llm.prefix_sums import hash_band, with_prefix_sum
from starsift.sources.folders import VersionedOutput

NUM_SLOTS = 4096

_UNASSIGNED = -1

# A slot holding more than this fraction of a shard's target bytes is too large to assign whole.
_HOT_SLOT_THRESHOLD = 0.5


@dataclass(frozen=True)
class SlotMap:
    """Mapping from each virtual slot to the shard that owns it.

    Identical texts hash to the same slot and are co-located. The exception is hot slots, listed in
    ``scattered``, whose records are rehashed by id across all slots.
    """

    owners: tuple[int, ...]
    scattered: frozenset[int] = frozenset()

    def slot(self, text_hash: Column, *id_cols: Column) -> Column:
        slots = F.lit(len(self.owners))
        base_slot = F.pmod(text_hash, slots)
        rehashed_slot = F.pmod(F.xxhash64(*id_cols, text_hash), slots)
        return (
            F.when(base_slot.isin(sorted(self.scattered)), rehashed_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def owner(self, slot: Column) -> Column:
        return F.get(_int_array(self.owners), slot)

    def shard(self) -> Column:
        """Compute each row's shard from ``doc_id`` and ``text``, without a shuffle.

        For duplicate rows salted across slots, this returns the shard of the first salt group.
        """
        return self.owner(self.slot(F.xxhash64("text"), F.col("doc_id")))


class SlotMapStore:
    """Stores every version of a slot map as a Parquet table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = VersionedOutput(spark, root)

    def latest(self) -> int:
        """Return the current version number, or 0 if none has been published."""
        return self._versions.latest()

    def load(self, version: int | None = None) -> SlotMap:
        path = self._versions.path(version or self.latest())
        rows = sorted(self._spark.read.parquet(path).collect())
        scattered = frozenset(row.slot for row in rows if row.scattered)
        return SlotMap(tuple(row.shard for row in rows), scattered)

    def publish(self, slot_map: SlotMap) -> None:
        slot = F.col("id").cast("int")
        table = self._spark.range(len(slot_map.owners), numPartitions=1).select(
            slot.alias("slot"),
            slot_map.owner(slot).alias("shard"),
            slot.isin(sorted(slot_map.scattered)).alias("scattered"),
        )
        self._versions.publish(table.write.parquet)


def shard_documents(
    docs: DataFrame, store: SlotMapStore, shards: int, slots: int = NUM_SLOTS
) -> DataFrame:
    """Assign each row to one of ``shards`` shards of roughly equal size in bytes.

    The current slot map is rebalanced for these rows and published as a new version if it changed.
    ``slots`` applies only to the first version. Only one row per slot is collected to the driver.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus one for a separator),
    ``text_crc32``, ``virtual_slot``, ``shard``, ``position`` (in the shard's shuffled order,
    contiguous from 0) and ``map_version``.

    Null text has zero bytes, like empty text, and long texts are never split. Null ids are treated
    like any other id. Duplicate rows get adjacent positions, and large sets of duplicates are
    salted into small groups. Empty input returns no rows and a map that distributes the slots
    evenly. Other columns are ignored.
    """
    records = salt_duplicates(settle(docs.select(*_sharding_columns())))
    slot_map = _update_slot_map(store, records, shards, slots)
    sort_key = F.xxhash64("text_hash", "doc_id", "lot")
    assigned = (
        _assign_shards(records, slot_map).withColumn("draw", sort_key).drop("lot")
    )
    band = hash_band("draw", records.count())
    numbered = with_prefix_sum(
        assigned, "position", F.lit(1), ["shard"], band, ["draw", "doc_id"]
    )
    return numbered.drop("text_hash", "draw").withColumn(
        "map_version", F.lit(store.latest())
    )


def write_shards(
    docs: DataFrame, store: SlotMapStore, shards: int, root: str, slots: int = NUM_SLOTS
) -> str:
    """Publish the sharded rows as the next version under ``root`` and return its directory.

    The output has one Parquet partition ``shard=<n>`` per shard. Each input row is nested in a
    ``row`` struct, to avoid column name collisions, alongside its ``virtual_slot``. Files are sorted
    by slot so that a reassigned slot can be read on its own. The slot map and edge cases are
    handled as in ``shard_documents``, except that rows are duplicates only if all columns match.
    Texts are shuffled once, and large shards are split across tasks.
    """
    slot_map = _update_slot_map(
        store, salt_duplicates(settle(docs.select(*_sharding_columns()))), shards, slots
    )
    rows = salt_duplicates(
        docs.select(*_sharding_columns(), F.struct("*").alias("row"))
    )
    assigned = _assign_shards(rows, slot_map).select("shard", "virtual_slot", "row")
    output = assigned.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "virtual_slot"
    )
    return VersionedOutput(docs.sparkSession, root).publish(
        output.write.partitionBy("shard").parquet
    )


def rebalance(
    owners: Sequence[int], loads: Sequence[int], shards: int
) -> tuple[int, ...]:
    """Balance bytes across shards while reassigning few slots.

    A shard releases only its excess over the target size. Released and unassigned slots go to the
    least-loaded shard, largest slot first.
    """
    owners = list(owners)
    shard_bytes = [0] * shards
    slot_counts = [0] * shards
    for owner, load in zip(owners, loads):
        if 0 <= owner < shards:
            shard_bytes[owner] += load
            slot_counts[owner] += 1

    target_bytes = sum(loads) / shards
    unassigned = []
    for slot in sorted(range(len(owners)), key=lambda slot: -loads[slot]):
        owner = owners[slot]
        if not 0 <= owner < shards:
            unassigned.append(slot)
        elif 0 < loads[slot] <= shard_bytes[owner] - target_bytes:
            shard_bytes[owner] -= loads[slot]
            slot_counts[owner] -= 1
            unassigned.append(slot)

    for slot in unassigned:
        shard_loads = shard_bytes if loads[slot] else slot_counts
        owners[slot] = owner = shard_loads.index(min(shard_loads))
        shard_bytes[owner] += loads[slot]
        slot_counts[owner] += 1
    return tuple(owners)


def _sharding_columns() -> list[Column]:
    """Return the columns needed to assign a row to a shard."""
    return [
        F.col("doc_id"),
        (F.octet_length(encode_utf8()).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8()).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _update_slot_map(
    store: SlotMapStore, records: DataFrame, shards: int, slots: int
) -> SlotMap:
    previous_map = store.load() if store.latest() else SlotMap((_UNASSIGNED,) * slots)
    if not 0 < shards <= len(previous_map.owners):
        raise ValueError("shards must lie between 1 and the number of slots")
    slot_map = _rebalance_slot_map(previous_map, records, shards)
    if slot_map != previous_map:
        store.publish(slot_map)
    return slot_map


def _assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    with_slots = records.withColumn("virtual_slot", _slot(slot_map))
    return with_slots.withColumn("shard", slot_map.owner(F.col("virtual_slot")))


def _rebalance_slot_map(slot_map: SlotMap, records: DataFrame, shards: int) -> SlotMap:
    loads = _sum_bytes_by_slot(slot_map, records)
    threshold = _HOT_SLOT_THRESHOLD * sum(loads) / shards
    hot_slots = {slot for slot, load in enumerate(loads) if load > threshold}
    if hot_slots:
        # Rehashing does not help a slot that is hot only because of records rehashed into it.
        base_loads = (
            _sum_bytes_by_slot(SlotMap(slot_map.owners), records)
            if slot_map.scattered
            else loads
        )
        scattered = slot_map.scattered | {
            slot for slot in hot_slots if base_loads[slot] > threshold
        }
        slot_map = replace(slot_map, scattered=scattered)
        loads = _sum_bytes_by_slot(slot_map, records)
    return replace(slot_map, owners=rebalance(slot_map.owners, loads, shards))


def _sum_bytes_by_slot(slot_map: SlotMap, records: DataFrame) -> list[int]:
    bytes_by_slot = dict(
        records.groupBy(_slot(slot_map).alias("slot")).sum("size").collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(len(slot_map.owners))]


def _slot(slot_map: SlotMap) -> Column:
    return slot_map.slot(F.col("text_hash"), F.col("doc_id"), F.col("lot"))


def _int_array(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")
