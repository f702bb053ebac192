"""Seeded, reproducible splits and samples by hash, exact where sizes are promised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions import seeded_hash
from mercato.operators.ordering import global_position

#: Leading bits of the hash that name a bucket: the driver sees one count per bucket.
BUCKET_BITS = 12


def hash_split(df: DataFrame, key: Column, seed: str = "42", train_percent: int = 75) -> DataFrame:
    """``split`` = ``train`` when ``hash(key + seed) mod 100 < train_percent``, else ``test``."""
    h = seeded_hash(key, F.lit(seed))
    return df.withColumn("split", F.when(F.pmod(h, F.lit(100)) < train_percent, "train").otherwise("test"))


def hash_folds(df: DataFrame, key: Column, n_folds: int = 4, seed: str = "42") -> DataFrame:
    """``fold`` = ``hash(key + seed) mod n_folds``."""
    return df.withColumn("fold", F.pmod(seeded_hash(key, F.lit(seed)), F.lit(n_folds)).cast("int"))


def exact_undersample(
    df: DataFrame, label: str, by: str, keys: Sequence[str], rate: int = 10
) -> DataFrame:
    """All rows with ``label == 1`` plus exactly ``rate x positives`` others, lowest in ``by`` and ``keys`` first.

    ``by`` is a 32-bit hash, as of ``seeded_hash``, and ``keys`` make the order
    total.  Rows are counted per range of ``by``: ranges below the cut are kept
    whole, and only the range that holds the cut is sorted.  ``df`` is read
    several times, so pass a stored table.  Raises when there are too few
    negatives.
    """
    positive = F.col(label) == 1
    bucket = F.shiftright(F.col(by), 32 - BUCKET_BITS)
    sizes = df.groupBy(F.when(~positive, bucket).alias("bucket")).count().orderBy("bucket").collect()
    want = rate * sum(r["count"] for r in sizes if r["bucket"] is None)
    below, cut = 0, None
    for r in (r for r in sizes if r["bucket"] is not None):
        cut = r["bucket"]
        if below + r["count"] >= want:
            break
        below += r["count"]
    else:
        if below < want:
            raise ValueError(f"undersample needs {want} negatives, found {below}")
    if cut is None:
        return df.where(positive)
    whole = df.where(positive | (bucket < cut))
    ranked = global_position(df.where(~positive & (bucket == cut)), [F.col(by), *[F.col(k) for k in keys]], "_pos")
    return whole.unionByName(ranked.where(F.col("_pos") < want - below).drop("_pos"))
