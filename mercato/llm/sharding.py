"""Sharding through fixed virtual slots.

Records hash into a fixed number of virtual slots; bytes are added up per
slot; a versioned table maps slots to shards.  Rebalancing edits that table,
so only the records of moved slots change place.  Everything that touches
records is a DataFrame expression; only the slot totals, whose number is
fixed, reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import new_run_dir
from mercato.sources.tables import table_path

#: Virtual slots; a power of two well above any shard count.
SLOTS = 8192
SHARDS = 24


def virtual_slot(text_hash: Column, key: Column, splits: Column, slots: int = SLOTS) -> Column:
    """Slot of a record: equal texts share one, unless ``splits`` > 1 spreads a heavy text by its keys."""
    return F.pmod(F.xxhash64(text_hash, F.pmod(F.xxhash64(key), splits)), F.lit(slots)).cast("int")


def assign(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None) -> dict[int, int]:
    """Slot-to-shard map with near equal bytes per shard.

    Without a ``current`` map, slots go in order of falling size to the
    lightest shard.  With one, only slots of shards above the mean (or of
    shards that no longer exist) move, largest that fits first.
    """
    load = dict.fromkeys(range(shards), 0)
    held = {s: t for s, t in (current or {}).items() if s in sizes and t < shards}
    for slot, shard in held.items():
        load[shard] += sizes[slot]
    mean = sum(sizes.values()) / shards
    for slot in sorted(held, key=lambda s: (-sizes[s], s)):
        if load[held[slot]] - sizes[slot] >= mean:
            load[held.pop(slot)] -= sizes[slot]
    heap = [(n, shard) for shard, n in load.items()]
    heapq.heapify(heap)
    for slot in sorted(sizes.keys() - held.keys(), key=lambda s: (-sizes[s], s)):
        n, shard = heapq.heappop(heap)
        held[slot] = shard
        heapq.heappush(heap, (n + sizes[slot], shard))
    return held


def save_map(spark: SparkSession, slot_map: dict[int, int], path: str, version: int) -> DataFrame:
    """Store one version of the map below ``path`` and return it as a table (virtual_slot, shard)."""
    schema, where = "virtual_slot int, shard int", f"{path}/version={version}"
    spark.createDataFrame(sorted(slot_map.items()), schema).write.parquet(where)
    return spark.read.schema(schema).parquet(where)


def shard_records(
    records: DataFrame, path: str, key: str = "doc_id", text: str = "text", shards: int = SHARDS, slots: int = SLOTS
) -> DataFrame:
    """Place every record: (key, size, text_crc32, virtual_slot, shard, slot).

    ``size`` is the UTF-8 bytes of the text plus 8 for the key; ``slot`` is the
    record's place in its shard, from 0 without gaps.  Copies of one text stay
    together unless they weigh more than a quarter of a shard; then their keys
    spread them.  A null text is an empty one with no bytes, a null key is a
    key like any other, repeated rows are placed one by one.
    """
    spark = records.sparkSession
    rows = records.select(
        F.col(key).alias("key"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"),
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = max(1.0, total / shards / 4)
    # At most 4 * shards texts can weigh more than a quarter of a shard, so this side is always small.
    heavy = (
        rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"))
        .where((F.col("bytes") > share) & (F.col("copies") > 1))
        .select("text_hash", F.ceil(F.col("bytes") / share * 16).alias("splits"))
    )
    rows = rows.join(F.broadcast(heavy), "text_hash", "left").withColumn(
        "virtual_slot", virtual_slot(F.col("text_hash"), F.col("key"), F.coalesce("splits", F.lit(1)), slots)
    )
    counts = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()
    slot_map = assign({r.virtual_slot: r.bytes for r in counts}, shards)
    placed = save_map(spark, slot_map, path, 1)
    # Records of earlier slots of the shard come first; the map has at most ``slots`` rows.
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(placed), "virtual_slot")
    starts = sizes.select("virtual_slot", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("key", "text_hash")
    return (
        rows.withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "virtual_slot")
        .select(
            F.col("key").alias(key), "size", "text_crc32", "virtual_slot", "shard",
            (F.col("start") + F.col("place")).cast("bigint").alias("slot"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 24 shards of near equal bytes."""
    placed = shard_records(spark.read.parquet(table_path(data_dir, "documents")), new_run_dir(spark, "document_shards"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
