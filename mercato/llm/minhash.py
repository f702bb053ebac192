"""Near-duplicate documents by b-bit MinHash.

Every distinct set of word shingles gets ``PERMUTATIONS`` minima.  Bands of
whole minima propose pairs; the low ``BITS`` bits of all minima, packed into a
few words, estimate their similarity by counting equal groups of bits, less
those that agree by chance; what may reach the threshold is confirmed on the
full shingle sets.  Sets that share a band meet through a centre; what is not
linked to its centre is then compared with all that surrounds the centre.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.graph import components, saved
from mercato.llm.words import blocks, mix, shingle_sets, words
from mercato.operators.joins import broadcast_checked
from mercato.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: 32 bands of 4 minima: a pair at the threshold shares no band once in 200,000 times.
BANDS, BAND_ROWS = 32, 4
PERMUTATIONS = BANDS * BAND_ROWS
#: Bits kept of each minimum; equal by chance once in 2**BITS times.
BITS = 2
#: Estimates below this are dropped without a look at the sets: over five standard errors under the threshold.
LEAST_ESTIMATE = 0.5
#: Surroundings of a centre up to this size are compared pair by pair, larger ones in blocks.
SMALL_GROUP = 8
#: Different centres that the bands of one group of near copies draw.
CENTRES = 4
#: Signatures on each side of a block in which all are compared with all.
BLOCK_ROWS = 8192
#: Shingles on each side of a block in which sets are compared all with all; a set counts as SET_COST more.
BLOCK_SHINGLES, SET_COST = 2_000_000, 1000
#: Shingles whose occurrences in a block are counted at once.
COLUMNS = 4096
#: The lowest bit of every group of bits in a packed word.
LOW_BITS = int("01" * 32, 2)

_MULTIPLIERS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    for batch in batches:
        for block in blocks(batch.column("text")):
            sets, offsets = shingle_sets(words(block), SHINGLE_WORDS)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(full), PERMUTATIONS), np.uint64)
            whole = np.zeros(len(sizes), np.uint64)
            if len(full):
                for i, multiplier in enumerate(_MULTIPLIERS):
                    minima[:, i] = np.minimum.reduceat(mix_light(sets, multiplier), offsets[full])
                whole[full] = np.add.reduceat(mix(sets), offsets[full])
            low = (minima & np.uint64(2**BITS - 1)).reshape(len(full), -1, len(shifts))
            packed = np.bitwise_or.reduce(low << shifts, axis=2)
            keys = np.zeros((len(full), BANDS), np.uint64)
            for row in range(BAND_ROWS):
                keys = mix(keys + minima[:, row::BAND_ROWS] + np.uint64(row))
            keys += np.arange(BANDS, dtype=np.uint64)
            place = np.full(len(sizes), -1)
            place[full] = np.arange(len(full))
            ends = np.cumsum(np.concatenate(([0], sizes > 0))).astype(np.int32)
            lists = lambda a: pa.ListArray.from_arrays(pa.array(ends * a.shape[1]), pa.array(a.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(block.rows.start, len(block.rows)),
                    pa.array(sizes), pa.array(whole.view(np.int64)), lists(packed), lists(keys),
                ],
                ["doc_id", "n_shingles", "set_hash", "packed", "bands"],
            )


def mix_light(h: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """One of a family of cheap hash functions of already well spread values."""
    h = h * multiplier
    h ^= h >> np.uint64(32)
    return h


def signatures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: set size, set hash, packed low bits and band keys."""
    return docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, set_hash bigint, packed array<bigint>, bands array<bigint>"
    )


def estimate(a: str, b: str) -> F.Column:
    """Similarity of two packed signatures: the share of equal bit groups, corrected for chance."""
    # A bit group differs if any of its bits does: fold each group onto its lowest bit and count.
    differing = F.aggregate(
        F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)),
        F.lit(0),
        lambda n, d: n + F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(F.lit(LOW_BITS))),
    )
    chance = 1 / 2**BITS
    return (1 - differing / PERMUTATIONS - chance) / (1 - chance)


def _surroundings(sets: DataFrame) -> DataFrame:
    """``(centre, doc_id, packed, estimate)`` for every set that shares a band with a centre, the centre included.

    Each band that several sets share has one of them as its centre, and the
    bands of one group of near copies draw few different centres.  So n near
    copies give a few times n rows, however large their group is.
    """
    # Ids turned by a constant are least for another id: the constant of a band picks its centre.
    turn = F.element_at(F.array(*[F.lit(int(c)) for c in mix(np.arange(CENTRES, dtype=np.uint64)) >> np.uint64(1)]),
                        (F.pmod("band", F.lit(CENTRES)) + 1).cast("int"))
    members = sets.select("doc_id", F.explode("bands").alias("band"))
    turned = members.select("band", F.col("doc_id").bitwiseXOR(turn).alias("turned"))
    centres = turned.groupBy("band").agg(F.min("turned").alias("least"), F.max("turned").alias("most")).where("least < most")
    met = members.join(centres.select("band", F.col("least").bitwiseXOR(turn).alias("centre")), "band")
    packed = sets.select("doc_id", "packed")
    return saved(
        met.select("centre", "doc_id").distinct().join(packed, "doc_id")
        .join(packed.toDF("centre", "at_centre"), "centre")
        .select("centre", "doc_id", "packed", estimate("packed", "at_centre").alias("estimate"))
    )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            part = batch.slice(low, 256)
            sides = []
            for name in ("text_a", "text_b"):
                rows: list[np.ndarray] = []
                for block in blocks(part.column(name)):
                    sets, offsets = shingle_sets(words(block), SHINGLE_WORDS)
                    rows += np.split(sets, offsets[1:-1])
                sides.append(rows)
            common = np.array([len(np.intersect1d(x, y, True)) for x, y in zip(*sides, strict=True)])
            union = np.array([len(x) + len(y) for x, y in zip(*sides, strict=True)]) - common
            keep = pa.array(100 * common >= SIMILARITY_PERCENT * union)
            yield pa.RecordBatch.from_arrays(
                [part.column("a").filter(keep), part.column("b").filter(keep)], ["a", "b"]
            )


def _join_components(key: tuple, table: pa.Table) -> pa.Table:
    """Pairs of components that links between the left and the right sets of a block join."""
    ids, component = np.asarray(table["doc_id"]), np.asarray(table["component"])
    hashes, sizes = [], []
    for block in blocks(table["text"]):
        sets, offsets = shingle_sets(words(block), SHINGLE_WORDS)
        hashes.append(sets)
        sizes.append(np.diff(offsets))
    found, size = np.concatenate(hashes), np.concatenate(sizes)
    order = np.argsort(found, kind="stable")
    owner = np.repeat(np.arange(len(ids)), size)[order]
    new = np.diff(found[order], prepend=~found[order[:1]]) != 0
    starts = np.flatnonzero(new)
    # Shingles of one document only are in no intersection.
    shared = np.minimum.reduceat(ids[owner], starts) < np.maximum.reduceat(ids[owner], starts)
    use = shared[np.cumsum(new) - 1]
    owner, column = owner[use], (np.cumsum(shared) - 1)[np.cumsum(new) - 1][use]
    left = np.asarray(table["is_left"])
    common = np.zeros((left.sum(), (~left).sum()), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        holds = np.zeros((len(ids), COLUMNS), np.float32)
        holds[owner[part], column[part] - low] = 1
        common += holds[left] @ holds[~left].T
    union = size[left][:, None] + size[~left][None, :] - common
    near = 100 * common >= SIMILARITY_PERCENT * union
    # Linked sets take the smallest component among them until nothing changes.
    label, none = component.copy(), np.iinfo(np.int64).max
    while True:
        before = label.copy()
        label[left] = np.minimum(label[left], np.where(near, label[~left], none).min(axis=1, initial=none))
        label[~left] = np.minimum(label[~left], np.where(near.T, label[left], none).min(axis=1, initial=none))
        if (label == before).all():
            break
    moved = label != component
    return pa.table({"a": component[moved], "b": label[moved]})


def _near_other_components(key: tuple, table: pa.Table) -> pa.Table:
    """Rows of a block whose signature is near one of another component on the other side."""
    component, left = np.asarray(table["component"]), np.asarray(table["is_left"])
    packed = np.asarray(table["packed"].combine_chunks().flatten()).view(np.uint64).reshape(len(left), -1)
    rows, others = np.flatnonzero(left), np.flatnonzero(~left)
    near = np.zeros(len(left), bool)
    most = PERMUTATIONS * (1 - LEAST_ESTIMATE) * (1 - 1 / 2**BITS)
    for low in range(0, len(rows), 256):
        part = rows[low : low + 256]
        differing = np.zeros((len(part), len(others)), np.uint8)
        for word in packed.T:
            bits = word[part][:, None] ^ word[others][None, :]
            differing += np.bitwise_count((bits | bits >> np.uint64(1)) & np.uint64(LOW_BITS))
        close = (differing <= most) & (component[part][:, None] != component[others][None, :])
        near[part] = close.any(axis=1)
        near[others] |= close.any(axis=0)
    return table.select(["centre", "doc_id", "component", "n_shingles", "is_left"]).filter(pa.array(near))


def _blocks(members: DataFrame, cost: F.Column, size: int) -> DataFrame:
    """``members`` of each centre dealt into blocks (i, j) in which every left row meets every right row once."""
    parts = lambda rows: F.greatest(F.ceil(F.sum(F.when(rows, cost)) / size), F.lit(1)).cast("int")
    counted = members.groupBy("centre").agg(
        parts(F.col("is_left")).alias("lefts"), parts(~F.col("is_left")).alias("rights")
    )
    own = lambda n: F.array(F.pmod(F.xxhash64("doc_id"), n).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    return (
        members.join(counted, "centre")
        .withColumn("i", F.explode(F.when(F.col("is_left"), own("lefts")).otherwise(every("lefts"))))
        .withColumn("j", F.explode(F.when(F.col("is_left"), every("rights")).otherwise(own("rights"))))
        .drop("lefts", "rights")
    )


def _left_apart(around: DataFrame, joined: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What may still link two components around one centre: pairs (a, b), and members of large surroundings.

    Only centres with members outside their own component matter.  Few members
    are paired at once; of many, signatures tell who is near another component.
    """
    component = joined.select(F.col("id").alias("doc_id"), F.col("component_id").alias("component"))
    labelled = saved(
        around.join(component, "doc_id", "left").join(component.toDF("centre", "at_centre"), "centre", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .withColumn("is_left", F.col("component") != F.coalesce("at_centre", "centre")).drop("at_centre")
    )
    unsettled = labelled.groupBy("centre").agg(
        F.count("*").alias("n"), F.count_if("is_left").alias("apart"),
        F.count_if(F.col("is_left") & (F.col("estimate") >= LEAST_ESTIMATE)).alias("near"),
    ).where("apart > 0 AND (n > 2 OR near > 0)").select("centre", "n")
    members = saved(labelled.join(unsettled, "centre"))
    few = members.where(F.col("n") <= SMALL_GROUP).select("centre", "doc_id", "component", "packed")
    pairs = (
        few.toDF("centre", "a", "ca", "pa").join(few.toDF("centre", "b", "cb", "pb"), "centre")
        .where("a < b AND ca <> cb").where(estimate("pa", "pb") >= LEAST_ESTIMATE).select("a", "b").distinct()
    )
    many = members.where(F.col("n") > SMALL_GROUP).join(sets.select("doc_id", "n_shingles"), "doc_id").select(
        "centre", "doc_id", "component", "packed", "n_shingles", "is_left"
    )
    # Members apart from the centre meet everyone, one another included.
    sides = many.where("is_left").union(many.withColumn("is_left", F.lit(False)))
    near = _blocks(sides, F.lit(1), BLOCK_ROWS).groupBy("centre", "i", "j").applyInArrow(
        _near_other_components, "centre bigint, doc_id bigint, component bigint, n_shingles bigint, is_left boolean"
    )
    return saved(pairs), saved(near.distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every id in ``docs(doc_id, text)``.

    Two documents are linked if their sets of 5-word shingles share at least
    75 % of their union; ``component_id`` is the smallest id reachable by links
    and ``kept`` marks it.  A null or blank text has an empty set and no links.
    An id that repeats counts once, with its smallest set hash; rows without
    an id come back one by one with no component, and are kept.
    """
    signed = saved(signatures(docs))
    known = signed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min(F.struct("set_hash", "n_shingles")).alias("s")
    ).select("doc_id", "s.*")
    # Equal sets need no comparison: the smallest id stands for all of them.
    classes = known.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    sets = signed.join(
        classes.select(F.col("first_id").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"]
    ).dropDuplicates(["doc_id"])
    sets = saved(sets)
    around = _surroundings(sets)

    def texts_of(wanted: DataFrame) -> DataFrame:
        # The ids are counted first: up to a bound they travel to the texts, not the texts to them.
        wanted = broadcast_checked(saved(wanted.distinct()))
        return saved(docs.select("doc_id", "text").join(wanted, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text")))

    def confirmed(pairs: DataFrame) -> DataFrame:
        texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
        return saved(
            pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(_confirm, "a bigint, b bigint")
        )

    # Each set with its likeliest centre first; then only what those links have not joined yet.
    best = around.where((F.col("doc_id") != F.col("centre")) & (F.col("estimate") >= LEAST_ESTIMATE)).groupBy("doc_id").agg(
        F.max_by("centre", F.struct("estimate", "centre")).alias("centre")
    )
    links = confirmed(saved(best.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()))
    joined = components(links)
    pairs, members = _left_apart(around, joined, sets)
    more = []
    if not pairs.isEmpty():
        more.append(confirmed(pairs))
    if not members.isEmpty():
        more.append(saved(
            _blocks(members, F.col("n_shingles") + SET_COST, BLOCK_SHINGLES).join(texts_of(members.select("doc_id")), "doc_id")
            .groupBy("centre", "i", "j").applyInArrow(_join_components, "a bigint, b bigint").distinct()
        ))
    if more:
        joined = components(reduce(DataFrame.union, more, links))
    groups = classes.join(joined, F.col("first_id") == F.col("id"), "left").select(
        "set_hash", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")
    )
    result = known.join(groups, ["set_hash", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    unnamed = signed.where("doc_id IS NULL").select("doc_id", "n_shingles", F.lit(None).cast("bigint"))
    return result.union(unnamed).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
