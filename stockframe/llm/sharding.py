"""Hash sharding over a fixed set of virtual slots, using only built-in Spark functions.

Each record hashes to one of a few thousand slots. A small, versioned map assigns slots to shards by
byte size. Rebalancing updates the map without changing any record's slot, so only records in
reassigned slots have to move.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockframe.functions.columns import ColumnOrName, column
from stockframe.llm.expressions import collection_literal
from stockframe.storage import Files

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping. ``split_groups`` holds the hashes of groups that exceed the target shard size."""

    version: int
    shards: int
    owners: list[int]
    split_groups: list[int]

    def moves_from(self, old_map: SlotMap) -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each reassigned slot."""
        if (old_map.split_groups, len(old_map.owners)) != (
            self.split_groups,
            len(self.owners),
        ):
            raise ValueError(
                "These maps put records into different slots; list the moves with Sharding.moved."
            )
        return {
            slot: pair
            for slot, pair in enumerate(zip(old_map.owners, self.owners))
            if pair[0] != pair[1]
        }


class SlotMapStore:
    """Stores each slot map version as a JSON file. Versions are written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = Files(spark, folder)

    def save(self, slot_map: SlotMap) -> None:
        self._files.write_text(
            f"slots-{slot_map.version:08d}.json", json.dumps(asdict(slot_map))
        )

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        filenames = self._files.names(
            "slots-*.json" if version is None else f"slots-{version:08d}.json"
        )
        return (
            SlotMap(**json.loads(self._files.read_text(filenames[-1])))
            if filenames
            else None
        )


@dataclass(frozen=True)
class Sharding:
    """Shards records that are identified by ``key`` and are ``size`` bytes each.

    Records with the same ``group`` share a slot, and therefore a shard, unless the group exceeds the target
    shard size at planning time, in which case it is distributed by ``key``. Null groups and keys are treated as
    regular values, and null or negative sizes as 0. Duplicate rows are all counted and co-located. Empty input
    produces a round-robin map, and ties are broken by the lowest slot and shard index.
    """

    size: ColumnOrName
    key: ColumnOrName
    group: ColumnOrName

    def plan(self, df: DataFrame, shards: int, slots: int = SLOTS) -> SlotMap:
        """Build the initial slot map (version 1), balancing bytes across ``shards`` shards."""
        return self.rebalance(
            df, SlotMap(0, shards, [shards] * slots, []), split_heavy=True
        )

    def rebalance(
        self,
        df: DataFrame,
        current_map: SlotMap,
        shards: int | None = None,
        tolerance: float = 0.002,
        split_heavy: bool = False,
    ) -> SlotMap:
        """Return the next version of ``current_map``, balanced for ``df``, optionally with a new shard count.

        Slots move only from overloaded or removed shards, until the largest and smallest shards differ by at
        most ``tolerance`` times the target shard size or no move helps. A group that has outgrown the target
        stays in its slot unless ``split_heavy`` is set. Splitting is the only way a record can change slots.
        """
        shards = current_map.shards if shards is None else shards
        slots = len(current_map.owners)
        if not 0 < shards <= slots:
            raise ValueError(f"{slots} slots cannot be dealt to {shards} shards.")
        split_groups = current_map.split_groups
        slot_sizes = self._slot_bytes(df, slots, split_groups)
        target_size = sum(slot_sizes) / shards
        if split_heavy and (
            oversized_slots := [
                slot for slot, size in enumerate(slot_sizes) if size > target_size
            ]
        ):
            # Safe to collect: fewer than ``shards`` groups can exceed the target shard size.
            oversized_groups_df = (
                df.where(self._slot(slots, split_groups).isin(oversized_slots))
                .select(
                    F.xxhash64(self.group).alias("hash"), self._bytes().alias("bytes")
                )
                .groupBy("hash")
                .agg(F.sum("bytes").alias("bytes"))
                .where(F.col("bytes") > target_size)
            )
            split_groups = sorted(
                {*split_groups, *(row.hash for row in oversized_groups_df.collect())}
            )
            slot_sizes = self._slot_bytes(df, slots, split_groups)
        owners = _assign_slots(
            slot_sizes, current_map.owners, shards, tolerance * target_size
        )
        return SlotMap(current_map.version + 1, shards, owners, split_groups)

    def assign(self, df: DataFrame, slot_map: SlotMap) -> DataFrame:
        """Add ``virtual_slot`` and ``shard`` columns, overwriting any existing columns with those names."""
        slot = self._slot(len(slot_map.owners), slot_map.split_groups)
        return df.withColumns(
            {
                "virtual_slot": slot,
                "shard": collection_literal(slot_map.owners, "array<int>")[slot],
            }
        )

    def moved(self, df: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
        """Return the rows whose shard differs between any two maps, with their new assignment and ``old_shard``."""
        assigned_df = self.assign(
            self.assign(df, old_map).withColumn("old_shard", F.col("shard")), new_map
        )
        return assigned_df.where("shard != old_shard")

    def write(self, df: DataFrame, slot_map: SlotMap, path: str) -> None:
        """Write ``df`` to the new directory ``path``, partitioned by shard. Multiple tasks write each shard."""
        self.assign(df, slot_map).hint(
            "rebalance", "shard", "virtual_slot"
        ).write.parquet(path, partitionBy="shard")

    def _bytes(self) -> Column:
        return F.greatest(column(self.size).cast("long"), F.lit(0))

    def _slot(self, slots: int, split_groups: Sequence[int]) -> Column:
        group_hash = F.xxhash64(self.group)
        slot_hash = (
            F.when(group_hash.isin(*split_groups), F.xxhash64(self.key)).otherwise(
                group_hash
            )
            if split_groups
            else group_hash
        )
        return F.pmod(slot_hash, slots).cast("int")

    def _slot_bytes(
        self, df: DataFrame, slots: int, split_groups: Sequence[int]
    ) -> list[int]:
        sizes_df = df.select(
            self._slot(slots, split_groups).alias("slot"), self._bytes().alias("bytes")
        )
        bytes_by_slot = dict(sizes_df.groupBy("slot").sum("bytes").collect())
        return [bytes_by_slot.get(slot, 0) for slot in range(slots)]


def _assign_slots(
    slot_sizes: Sequence[int], owners: Sequence[int], shards: int, max_imbalance: float
) -> list[int]:
    """Greedily place unassigned slots on the least-loaded shard, largest first, then rebalance with few moves.

    Empty slots are assigned round-robin so that future records are also distributed evenly.
    """
    owners, loads = list(owners), [0] * shards
    slots_by_shard: list[list[int]] = [[] for _ in range(shards)]

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        loads[shard] += slot_sizes[slot]
        slots_by_shard[shard].append(slot)

    for slot, owner in enumerate(owners):
        if owner < shards:
            assign_slot(slot, owner)
        elif not slot_sizes[slot]:
            assign_slot(slot, slot % shards)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(
        (slot for slot, owner in enumerate(owners) if owner >= shards),
        key=lambda s: -slot_sizes[s],
    ):
        shard = load_heap[0][1]
        assign_slot(slot, shard)
        heapq.heapreplace(load_heap, (loads[shard], shard))

    target_size = sum(loads) / shards
    while max(loads) - min(loads) > max_imbalance:
        source, destination = loads.index(max(loads)), loads.index(min(loads))
        candidate_slots = [
            slot
            for slot in slots_by_shard[source]
            if 0 < slot_sizes[slot] < loads[source] - loads[destination]
        ]
        if not candidate_slots:
            break
        ideal_move_size = min(
            loads[source] - target_size, target_size - loads[destination]
        )
        slot = min(
            candidate_slots, key=lambda s: (abs(slot_sizes[s] - ideal_move_size), s)
        )
        slots_by_shard[source].remove(slot)
        loads[source] -= slot_sizes[slot]
        assign_slot(slot, destination)
    return owners
