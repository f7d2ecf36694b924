"""Shards made of fixed virtual slots.

Every record hashes into one of a fixed number of virtual slots, and a small map says which
shard holds each slot. Sizes are balanced by editing that map: only the slots that change
hands move, and every version of the map is kept, so a reader can tell where a record was.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.fs import HadoopFS
from tidelog.llm.storage import stored
from tidelog.session import new_work_dir

VIRTUAL_SLOTS = 4096
# Moving data costs more than shards that differ by this share of their size.
TOLERANCE = 0.001


@dataclass(frozen=True)
class SlotMap:
    """Version ``version`` of the map: ``owners[slot]`` is the shard that holds the slot."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @staticmethod
    def even(shards: int, slots: int = VIRTUAL_SLOTS) -> SlotMap:
        return SlotMap(1, shards, tuple(slot % shards for slot in range(slots)))

    def rebalanced(self, sizes: list[int], shards: int | None = None) -> SlotMap:
        """The next version, with shard sizes made nearly equal by moving few slots.

        Shards above the mean give up slots that fit their excess; those go, largest first,
        to the lightest shards. Moves and swaps between the heaviest and the lightest shard
        follow while they narrow the gap. Only if a gap of over 1 % of a shard remains, as a few
        very large slots can cause, are all slots dealt out afresh. Where every shard is within
        ``TOLERANCE`` of the mean already, no slot moves and the version stays.
        """
        shards = shards or self.shards
        mean = sum(sizes) / shards
        if shards == self.shards:
            now = [0] * shards
            for slot, owner in enumerate(self.owners):
                now[owner] += sizes[slot]
            if all(abs(total - mean) <= TOLERANCE * mean for total in now):
                return self
        held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
        loose = []
        for slot, owner in enumerate(self.owners):
            (held[owner] if owner < shards else loose).append((sizes[slot], slot))
        for own in held:
            total = sum(size for size, _ in own)
            for item in sorted(own, reverse=True):
                if 0 < item[0] <= total - mean:
                    own.remove(item)
                    loose.append(item)
                    total -= item[0]
        totals = _deal(held, loose)
        if max(totals) - min(totals) > 0.01 * mean:
            afresh: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
            others = _deal(afresh, [(size, slot) for slot, size in enumerate(sizes)])
            if max(others) - min(others) < max(totals) - min(totals):
                held = afresh
        owners = [0] * len(self.owners)
        for shard, own in enumerate(held):
            for _, slot in own:
                owners[slot] = shard
        return SlotMap(self.version + 1, shards, tuple(owners))


def _deal(held: list[list[tuple[int, int]]], loose: list[tuple[int, int]]) -> list[int]:
    """Give loose slots, largest first, to the lightest shard; then even out. Returns the totals."""
    totals = [sum(size for size, _ in own) for own in held]
    lightest = [(total, len(own), shard) for shard, (total, own) in enumerate(zip(totals, held, strict=True))]
    heapq.heapify(lightest)
    for item in sorted(loose, reverse=True):
        total, count, shard = heapq.heappop(lightest)
        held[shard].append(item)
        totals[shard] = total + item[0]
        heapq.heappush(lightest, (totals[shard], count + 1, shard))
    for own in held:
        own.sort()
    for _ in range(sum(map(len, held))):
        if not _narrow(held, totals):
            break
    return totals


def _narrow(held: list[list[tuple[int, int]]], totals: list[int]) -> bool:
    """One move or swap between the heaviest and lightest shard; False if none helps."""
    high, low = totals.index(max(totals)), totals.index(min(totals))
    gap = totals[high] - totals[low]
    best = None
    for item in held[high]:
        at = bisect_left(held[low], (item[0] - gap // 2, -1))
        for other in [None, *held[low][max(0, at - 1) : at + 1]]:
            moved = item[0] - (other[0] if other else 0)
            left = abs(gap - 2 * moved)
            if left < gap and (best is None or left < best[0]):
                best = (left, item, other)
    if best is None:
        return False
    for source, target, item in ((high, low, best[1]), (low, high, best[2])):
        if item:
            held[source].remove(item)
            held[target].insert(bisect_left(held[target], item), item)
            totals[source] -= item[0]
            totals[target] += item[0]
    return True


def _constants(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def save_map(spark: SparkSession, slots: SlotMap, folder: str) -> None:
    """Add one version to the map table in ``folder``; an existing version is never replaced."""
    spark.range(len(slots.owners)).select(
        F.col("id").alias("slot"),
        _constants(list(slots.owners))[F.col("id")].cast("int").alias("shard"),
        F.lit(slots.shards).alias("shards"),
    ).coalesce(1).write.parquet(f"{folder}/version={slots.version}")


def load_map(spark: SparkSession, folder: str, version: int | None = None) -> SlotMap:
    """The given version of the map, or the latest."""
    saved = spark.read.parquet(folder)
    version = version or saved.agg(F.max("version")).first()[0]
    rows = saved.where(F.col("version") == version).orderBy("slot").collect()
    return SlotMap(version, rows[0]["shards"], tuple(row["shard"] for row in rows))


def edited_map(spark: SparkSession, folder: str, sizes: list[int], shards: int) -> SlotMap:
    """The latest map in ``folder``, or an even one if it has none, rebalanced for ``sizes``.

    A map that changes is saved as a new version. A version whose writing was cut short is passed over.
    """
    fs = HadoopFS(spark)
    names = [name for name in fs.list_names(folder) if name.startswith("version=")]
    whole = [int(name.split("=")[1]) for name in names if any(
        part.endswith(".parquet") for part in fs.list_names(f"{folder}/{name}"))]
    latest = load_map(spark, folder, max(whole)) if whole else SlotMap.even(shards)
    current = latest.rebalanced(sizes, shards)
    if current is not latest or not whole:
        used = [int(name.split("=")[1]) for name in names]
        current = replace(current, version=max([current.version, *[v + 1 for v in used]]))
        save_map(spark, current, folder)
    return current


def virtual_slot(keys: list[str], slots: int = VIRTUAL_SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame, size: str, slots: int = VIRTUAL_SLOTS) -> tuple[list[int], list[int]]:
    """Bytes and records of every slot; as many numbers as there are slots."""
    totals = {
        row["virtual_slot"]: (row["bytes"], row["records"])
        for row in records.groupBy("virtual_slot")
        .agg(F.sum(size).alias("bytes"), F.count("*").alias("records"))
        .collect()
    }
    pairs = [totals.get(slot, (0, 0)) for slot in range(slots)]
    return [p[0] for p in pairs], [p[1] for p in pairs]


def text_size(text: str = "text") -> Column:
    """Bytes of the text in UTF-8 (none for null) and one for the record's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def place_records(
    docs: DataFrame, shards: int = 16, map_folder: str | None = None, keys: tuple[str, ...] = ("doc_id", "text")
) -> DataFrame:
    """Where every record goes: its virtual slot, its shard, and its place in the shard.

    Sizes of shards come near equal. Places count from 0 in each shard without gaps: those of
    a shard's slots follow each other, and a slot numbers its own records, so no task holds a
    whole shard. Null texts take one byte; repeated rows take one place each; an empty table
    gives no rows. The map is kept in ``map_folder`` (by default, a new folder); one that is there
    already is edited, and becomes its next version if slots move.
    """
    spark = docs.sparkSession
    folder = map_folder or new_work_dir(spark, "slot-map")
    records = stored(
        docs.select(
            "doc_id",
            text_size().alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            virtual_slot(list(keys)).alias("virtual_slot"),
        ),
        "shard-records",
    )
    sizes, counts = slot_totals(records, "size")
    current = edited_map(spark, folder, sizes, shards)
    starts, filled = [], [0] * shards
    for slot, owner in enumerate(current.owners):
        starts.append(filled[owner])
        filled[owner] += counts[slot]
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return records.select(
        "doc_id", "size", "text_crc32",
        _constants(list(current.owners))[F.col("virtual_slot")].cast("int").alias("shard"),
        (_constants(starts)[F.col("virtual_slot")] + F.row_number().over(within) - 1).alias("place"),
        "virtual_slot",
        F.lit(current.version).alias("map_version"),
    )


def shard_documents(docs: DataFrame, shards: int = 16, map_folder: str | None = None) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``virtual_slot``; texts are not shuffled.

    Columns of these names are replaced. Null and empty texts are placed like others; an empty
    table gives no rows. The map is kept in ``map_folder`` as by ``place_records``.
    """
    spark = docs.sparkSession
    sized = docs.select(text_size().alias("size"), virtual_slot(["doc_id", "text"]).alias("virtual_slot"))
    sizes, _ = slot_totals(sized, "size")
    owners = edited_map(spark, map_folder or new_work_dir(spark, "slot-map"), sizes, shards).owners
    placed = docs.withColumn("virtual_slot", virtual_slot(["doc_id", "text"]))
    return placed.withColumn("shard", _constants(list(owners))[F.col("virtual_slot")].cast("int"))
