"""Shards of near-equal size by fixed virtual slots.

Records hash into a fixed number of slots. A small versioned map says which shard holds
each slot. Rebalancing edits the map and moves whole slots, so most records stay where
they are, and readers of an older version still find theirs.
"""

from __future__ import annotations

import hashlib
import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelens.llm.staging import staged
from tablelens.scratch import new_scratch_dir
from tablelens.sources.catalog import create_database, create_table, replace_partitions
from tablelens.sources.feeds import read_table, table_path

SLOTS = 4096
MAP_COLUMNS = "virtual_slot INT, shard INT, version INT"


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The fixed slot of a key."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slot_col: str, size_col: str) -> dict[int, int]:
    """Total size per slot: at most as many numbers as there are slots."""
    sums = records.groupBy(slot_col).agg(F.sum(size_col).alias("total")).collect()
    return {r[slot_col]: r["total"] for r in sums}


def assign_slots(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """Shard of each slot: the largest slot left goes to the lightest shard."""
    loads = [(0, 0, s) for s in range(shards)]
    placed = [0] * slots
    for slot in sorted(range(slots), key=lambda v: (-sizes.get(v, 0), v)):
        load, held, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), held + 1, shard))
    return placed


def rebalance(placed: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """An edited copy of the map for ``shards`` shards that moves few slots.

    Slots of shards that no longer exist go to the lightest ones. Then slots leave the
    heaviest shard for the lightest until the gap between them is at most one percent of a
    shard, or no slot is small enough to lessen it. With one more shard, the moves lead into
    it alone.
    """
    placed, held = list(placed), [[] for _ in range(shards)]
    loads = [0] * shards
    # slots without a shard come last, the largest of them first
    for slot in sorted(range(len(placed)), key=lambda v: (placed[v] >= shards, -sizes.get(v, 0), v)):
        if placed[slot] >= shards:
            placed[slot] = min(range(shards), key=lambda s: (loads[s], len(held[s])))
        held[placed[slot]].append(slot)
        loads[placed[slot]] += sizes.get(slot, 0)
    while True:
        heavy, light = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[heavy] - loads[light]
        movable = [v for v in held[heavy] if 0 < sizes.get(v, 0) < gap]
        if gap * 100 * shards <= sum(loads) or not movable:
            return placed
        slot = min(movable, key=lambda v: (abs(gap / 2 - sizes[v]), v))
        held[heavy].remove(slot)
        held[light].append(slot)
        loads[heavy] -= sizes[slot]
        loads[light] += sizes[slot]
        placed[slot] = light


def slot_map(spark: SparkSession, table: str, version: int) -> list[int]:
    """The shard of each slot in one version of the map.

    Should two runs have written the version at once, the lower shard of a slot counts.
    """
    rows = spark.table(table).where(F.col("version") == version).groupBy("virtual_slot").agg(F.min("shard").alias("shard"))
    return [r["shard"] for r in sorted(rows.collect())]


def update_slot_map(spark: SparkSession, table: str, sizes: dict[int, int], shards: int) -> int:
    """Fit the map in ``table`` to the slots' present sizes and return the version to use.

    The table is created with a first version if absent. Later, the newest version is edited,
    and saved as a new one if any slot moves. Older versions stay, so records that were placed
    by them are still found.
    """
    database = table.rpartition(".")[0]
    if database and not spark.catalog.databaseExists(database):
        create_database(spark, database, location=new_scratch_dir(spark, "slot-maps"))
    create_table(spark, table, MAP_COLUMNS, partition_by=["version"])
    newest = spark.table(table).agg(F.max("version")).first()[0]
    held = slot_map(spark, table, newest) if newest else None
    placed = rebalance(held, sizes, shards) if held else assign_slots(sizes, shards)
    if placed == held:
        return newest
    version = (newest or 0) + 1
    rows = spark.createDataFrame([(slot, shard, version) for slot, shard in enumerate(placed)], MAP_COLUMNS)
    replace_partitions(spark, rows, table)
    return version


def place_records(records: DataFrame, placements: DataFrame, version: int, slot_col: str, order: list[str]) -> DataFrame:
    """``records`` with their ``shard`` and a gapless ``place`` in it, from 0.

    Places are numbered slot by slot. Only a count per slot is added up across slots, so no
    task sees more than one slot's records at once.
    """
    current = placements.where(F.col("version") == version).groupBy(F.col("virtual_slot").alias(slot_col)).agg(F.min("shard").alias("shard"))
    counts = records.groupBy(slot_col).agg(F.count("*").alias("held"))
    before = Window.partitionBy("shard").orderBy(slot_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(  # one row per slot at most
        current.join(F.broadcast(counts), slot_col).withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))).drop("held")
    )
    numbered = records.withColumn("place", F.row_number().over(Window.partitionBy(slot_col).orderBy(*order)) - 1)
    return numbered.join(starts, slot_col).withColumn("place", F.col("place") + F.col("before")).drop("before")


def balanced_shards(docs: DataFrame, id_col: str, text_col: str, map_table: str, shards: int = 16) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``size``, ``text_crc32``, ``shard``, ``place``,
    ``virtual_slot`` and the ``map_version`` that placed it.

    The map of slots is kept in ``map_table``. If documents were added since the last call,
    few slots move, and all other documents stay in their shards.

    ``size`` is the text's UTF-8 bytes plus one, so empty and null texts count too. Repeated
    rows and null ids share a slot and get places of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    records = staged(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(data) + F.lit(1).cast("long")).alias("size"),
            F.crc32(data).alias("text_crc32"),
            virtual_slot(F.col(id_col)).alias("virtual_slot"),
        ),
        "sharded-records",
    )
    version = update_slot_map(spark, map_table, slot_sizes(records, "virtual_slot", "size"), shards)
    placed = place_records(records, spark.table(map_table), version, "virtual_slot", ["id", "text_crc32"])
    return placed.withColumn("map_version", F.lit(version))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes.

    The map is named after the documents' path, so a later run on the same folder finds it.
    """
    name = hashlib.sha1(table_path(data_dir, "documents").encode()).hexdigest()[:16]
    placed = balanced_shards(read_table(spark, data_dir, "documents"), "doc_id", "text", f"slot_maps.documents_{name}")
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )
