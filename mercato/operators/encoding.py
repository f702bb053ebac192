"""Target encodings: out-of-fold and train-to-test category means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def target_encode_oof(df: DataFrame, key: str, target: str, fold: str = "fold", name: str | None = None) -> DataFrame:
    """Out-of-fold mean of ``target`` per ``key``: ``(S_k - S_kf) / (N_k - N_kf)``.

    Null when the key is null or no other fold holds the key.  Two small
    aggregations (by key and by key and fold) are joined back.
    """
    name = name or f"{key}_te"
    keyed = df.where(F.col(key).isNotNull())
    tot = keyed.groupBy(key).agg(F.sum(target).alias("_s"), F.count(F.lit(1)).alias("_n"))
    per_fold = keyed.groupBy(key, fold).agg(F.sum(target).alias("_sf"), F.count(F.lit(1)).alias("_nf"))
    out = df.join(tot, key, "left").join(per_fold, [key, fold], "left")
    te = F.try_divide((F.col("_s") - F.col("_sf")).cast("double"), (F.col("_n") - F.col("_nf")).cast("double"))
    return out.withColumn(name, F.when(F.col(key).isNotNull(), te)).drop("_s", "_n", "_sf", "_nf")


def target_encode_apply(train: DataFrame, test: DataFrame, key: str, target: str, name: str | None = None) -> DataFrame:
    """Mean ``target`` per ``key`` over ``train``, attached to ``test`` (null for unseen or null keys)."""
    name = name or f"{key}_te"
    means = train.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(F.col(target).cast("double")).alias(name))
    return test.join(means, key, "left")
