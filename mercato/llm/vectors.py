"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector with random hyperplanes of its own, orders the
vectors by the joined hash bits and compares each with a bounded window of
neighbours in that order.  Verified links of all passes together give the
groups; the links inside a group are then counted block by block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.graph import components, saved
from mercato.sources.tables import table_path

COSINE = 0.93
#: Neighbours each way that a vector is compared with in a pass, and least number of passes.
WINDOW = 48
LEAST_PASSES = 24
#: Share of pairs at the threshold that all passes together may miss.
MISSED = 5e-6
HASH_BITS = 62
#: Vectors of one group that meet in one task, squared, while links are counted.
BLOCK = 2048


def _unit_rows(column: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Usable rows of a vector column and, per dimension, their unit vectors in double precision.

    Rows that are null, zero or hold null or non-finite components are left out.
    """
    column = column.cast(pa.list_(pa.float64()))
    lengths = np.asarray(column.value_lengths().fill_null(0))
    by_size = {}
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        matrix = np.asarray(column.take(pa.array(rows)).flatten().fill_null(np.nan)).reshape(-1, size)
        largest = np.abs(matrix).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        matrix = matrix[good] / largest[good, None]
        by_size[size] = (rows[good], matrix / np.linalg.norm(matrix, axis=1)[:, None])
    return by_size


def passes(largest: int) -> int:
    """Passes that leave ``MISSED`` of the pairs at the threshold unfound in a label of ``largest`` vectors.

    A pass finds a pair if its leading hash bits agree until no more than a
    window of the label's vectors shares them.
    """
    agree = 1 - math.acos(COSINE) / math.pi
    found = agree ** math.log2(max(largest / WINDOW, 2))
    return max(LEAST_PASSES, math.ceil(math.log(MISSED) / math.log(1 - found)))


def _orders(turns: int) -> Callable:
    """Every usable vector once per pass, with the pass's hash bits as one sortable number."""
    weights = 1 << np.arange(HASH_BITS - 1, -1, -1, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (rows, unit) in _unit_rows(batch.column("embedding")).items():
                chosen = batch.take(pa.array(rows))
                for turn in range(turns):
                    planes = np.random.default_rng((turn, size)).standard_normal((size, HASH_BITS))
                    bits = (unit @ planes > 0).astype(np.int64) @ weights
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), turn, np.int32)), pa.array(np.full(len(rows), size, np.int32)),
                         pa.array(bits), *chosen.columns],
                        ["turn", "size", "bits", *chosen.schema.names],
                    )

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows at most ``WINDOW`` apart in the order of the partition."""
    tail = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if tail is None else [tail, batch]).combine_chunks()
        batch = table.to_batches()[0]
        tail = batch.slice(max(0, batch.num_rows - WINDOW))
        run = np.asarray(batch.column("turn")).astype(np.int64) << 40 | np.asarray(batch.column("size"))
        label, ids = np.asarray(batch.column("label")), np.asarray(batch.column("vec_id"))
        for size, (rows, unit) in _unit_rows(batch.column("embedding")).items():
            for step in range(1, min(WINDOW, len(rows) - 1) + 1):
                a, b = rows[:-step], rows[step:]
                near = np.einsum("ij,ij->i", unit[:-step], unit[step:]) >= COSINE
                near &= (run[a] == run[b]) & (label[a] == label[b]) & (ids[a] != ids[b])
                if near.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a[near]]), pa.array(ids[b[near]])], ["a", "b"])


def _count_links(key: tuple, table: pa.Table) -> pa.Table:
    """Links from each left vector of a block pair to the right ones."""
    left = np.asarray(table["is_left"])
    ids = np.asarray(table["vec_id"])
    counts = np.zeros(len(ids), np.int64)
    for rows, unit in _unit_rows(table["embedding"].combine_chunks()).values():
        on_left = left[rows]
        a, b = rows[on_left], rows[~on_left]
        near = unit[on_left] @ unit[~on_left].T >= COSINE
        counts[a] += (near & (ids[a][:, None] != ids[b][None, :])).sum(axis=1)
    return pa.table({"vec_id": ids[left], "n_links": counts[left]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every id in ``vectors(vec_id, embedding, label)``.

    Vectors of one label are linked at a cosine of 0.93 or more.  A vector
    without a label, of another dimension, null, zero or with null or
    non-finite components links with nothing.  An id that repeats counts once,
    with the smallest of its rows; rows without an id come back one by one and
    are kept.
    """
    rows = vectors.select("vec_id", "embedding", F.col("label").cast("bigint").alias("label"))
    named = saved(
        rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
        .select("vec_id", "v.*")
    )
    usable = named.where("label IS NOT NULL")
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    ordered = usable.mapInArrow(
        _orders(passes(largest)), "turn int, size int, bits bigint, vec_id bigint, label bigint, embedding array<double>"
        if dict(usable.dtypes)["embedding"] == "array<double>" else
        "turn int, size int, bits bigint, vec_id bigint, label bigint, embedding array<float>",
    )
    order = ["turn", "size", "label", "bits", "vec_id"]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = saved(
        ordered.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .mapInArrow(_neighbours, "a bigint, b bigint").distinct()
    )
    groups = saved(components(links).withColumnRenamed("id", "vec_id"))
    blocks = groups.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = usable.join(groups, "vec_id").join(blocks, "component_id").withColumn(
        "own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    side = lambda is_left, i, j: members.select("vec_id", "embedding", "component_id", "own", other).select(
        "vec_id", "embedding", "component_id", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(is_left).alias("is_left")
    )
    counted = (
        side(True, "own", "other").union(side(False, "other", "own"))
        .groupBy("component_id", "i", "j").applyInArrow(_count_links, "vec_id bigint, n_links bigint")
        .groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    )
    result = (
        named.select("vec_id").join(groups, "vec_id", "left").join(counted, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id"))
    )
    unnamed = rows.where("vec_id IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return result.union(unnamed).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
