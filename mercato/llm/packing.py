"""Packing documents into training sequences by conflict-constrained best fit.

Bins are ordered by the room they have left and carry bitmaps of the sources
and duplicate clusters they hold.  A piece goes to the tightest bin with room
for it; if that bin already holds its source or cluster, the search moves on to
the next larger room until a bin is free of conflicts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.graph import saved
from mercato.sources.tables import table_path

#: Words that a sequence holds.
CAPACITY = 2048
#: Pieces packed together in one task, on average.
GROUP_PIECES = 8192


class Bins:
    """Open bins by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms = 0  # bit r is set while some bin has room r
        self.by_room: dict[int, dict[int, list[int]]] = defaultdict(dict)  # room -> bitmap -> bins
        self.used: list[int] = []

    def place(self, size: int, conflicts: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible bin: (bin, offset in it)."""
        rooms = self.rooms >> size
        room = size
        while rooms:
            step = (rooms & -rooms).bit_length() - 1
            room, rooms = room + step, rooms >> step
            for held, bins in self.by_room[room].items():
                if not held & conflicts:
                    number = bins.pop()
                    if not bins:
                        del self.by_room[room][held]
                        if not self.by_room[room]:
                            self.rooms &= ~(1 << room)
                    return self._put(number, room, size, held | conflicts)
            room, rooms = room + 1, rooms >> 1
        self.used.append(0)
        return self._put(len(self.used) - 1, self.capacity, size, conflicts)

    def _put(self, number: int, room: int, size: int, held: int) -> tuple[int, int]:
        offset = self.capacity - room
        if room > size:
            self.by_room[room - size].setdefault(held, []).append(number)
            self.rooms |= 1 << room - size
        self.used[number] = offset + size
        return number, offset


def _pack(key: tuple, table: pa.Table) -> pa.Table:
    size = np.asarray(table["n_words"].combine_chunks())
    source, cluster = (np.asarray(table[n].combine_chunks()) for n in ("source_part", "cluster"))
    # Only clusters with several pieces here can conflict, so only they need a bit.
    bits: dict[tuple[str, int], int] = {}
    for name, values, least in (("source", source, 1), ("cluster", cluster, 2)):
        found, counts = np.unique(values, return_counts=True)
        for value in found[counts >= least].tolist():
            bits[name, value] = 1 << len(bits)
    bins = Bins(CAPACITY)
    number, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    for i in np.lexsort((cluster, source, -size)).tolist():
        conflicts = bits["source", int(source[i])] | bits.get(("cluster", int(cluster[i])), 0)
        number[i], offset[i] = bins.place(int(size[i]), conflicts)
    group = key[0].as_py()
    kept = table.select(["row", "piece", "n_words"])
    return kept.append_column("bin_id", pa.array(number + (group << 32))).append_column("start", pa.array(offset))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place all words of ``docs(doc_id, text, source)`` in sequences of ``CAPACITY`` words.

    One row per piece: (doc_id, piece, first_word, n_words, bin_id, start).  A
    document longer than a sequence is cut into full pieces and a rest.  A bin
    holds no two copies of a text, and no two pieces of one source part: a
    source that fills much of the table counts as several parts, in proportion,
    so that its documents can share a bin.  A null or blank text has one piece
    of 0 words in bin -1; rows with equal ids are packed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = saved(
        docs.select(
            "doc_id", F.coalesce("source", F.lit("")).alias("source"), F.xxhash64(F.lower(text)).alias("cluster"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("bigint").alias("words"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rest = F.col("words") % CAPACITY
    totals = sized.agg(F.count(F.when(rest > 0, 1)), F.sum(rest)).first()
    n, per_bin = totals[0], CAPACITY * totals[0] / max(1, totals[1] or 0)
    groups = max(1, round(n / GROUP_PIECES))
    # Twice a source's expected pieces in a bin, at least one.
    parts = sized.where(rest > 0).groupBy("source").agg(
        F.ceil(F.count("*") / max(1, n) * 2 * per_bin).alias("parts")
    )
    pieces = (
        sized.where(rest > 0).join(parts, "source").select(
            "row", F.floor(F.col("words") / CAPACITY).alias("piece"), rest.alias("n_words"), "cluster",
            F.xxhash64("source", F.pmod(F.xxhash64("row"), "parts")).alias("source_part"),
            F.pmod(F.xxhash64("row", F.lit(1)), F.lit(groups)).alias("group"),
        )
        .groupBy("group").applyInArrow(_pack, "row bigint, piece bigint, n_words bigint, bin_id bigint, start bigint")
    )
    ends = sized.join(pieces, "row", "left").select(
        "doc_id", F.coalesce("piece", F.floor(F.col("words") / CAPACITY)).alias("piece"),
        F.coalesce("n_words", F.lit(0)).alias("n_words"), F.coalesce("bin_id", F.lit(-1)).alias("bin_id"),
        F.coalesce("start", F.lit(0)).alias("start"), F.col("words").alias("of"),
    ).where((F.col("n_words") > 0) | (F.col("of") == 0)).drop("of")
    # Full pieces fill a bin each; their numbers are negative, so that they never meet those of packed bins.
    full = sized.where(F.col("words") >= CAPACITY).select(
        "doc_id", F.posexplode(F.sequence(F.lit(1), F.floor(F.col("words") / CAPACITY))).alias("piece", "nth"), "row"
    ).select(
        "doc_id", F.col("piece").cast("bigint").alias("piece"), F.lit(CAPACITY).cast("bigint").alias("n_words"),
        (-2 - (F.xxhash64("row", "piece").bitwiseAND(F.lit(2**62 - 1)))).alias("bin_id"), F.lit(0).cast("bigint").alias("start"),
    )
    return ends.union(full).select(
        "doc_id", "piece", (F.col("piece") * CAPACITY).alias("first_word"), "n_words", "bin_id", "start"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences from all documents."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
