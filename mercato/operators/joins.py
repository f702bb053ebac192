"""Join building blocks.

Only tables with a checked size are broadcast: ``broadcast_checked`` counts
the rows first and, above the bound, leaves the choice to the planner
(sort-merge or shuffled hash join, re-planned by adaptive execution).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension table may hold and still be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def anti_join_distinct(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str] | None = None
) -> DataFrame:
    """Distinct left rows with no right match; null keys match each other."""
    right_keys = list(right_keys or left_keys)
    renamed = right.select(*[F.col(r).alias(f"_r_{i}") for i, r in enumerate(right_keys)])
    cond = reduce(
        lambda a, b: a & b,
        [left[lk].eqNullSafe(renamed[f"_r_{i}"]) for i, lk in enumerate(left_keys)],
    )
    return left.join(renamed, cond, "left_anti").distinct()


def prefixed_join(df: DataFrame, features: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Left-join ``features`` with every non-key column renamed ``{prefix}_{col}``.

    Raises on a name collision instead of suffixing silently.
    """
    renamed = features.select(
        *keys, *[F.col(c).alias(f"{prefix}_{c}") for c in features.columns if c not in keys]
    )
    clash = (set(renamed.columns) - set(keys)) & set(df.columns)
    if clash:
        raise ValueError(f"prefixed_join would duplicate columns {sorted(clash)}")
    return df.join(renamed, list(keys), "left")


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail if a key repeats in ``df``; one distributed aggregation, only a flag reaches the driver."""
    if repeated_keys(df, keys).limit(1).count() > 0:
        raise ValueError(f"{what}: key {list(keys)} repeats")


def validated_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """One-to-one join: fails unless ``keys`` are unique on both sides."""
    assert_unique(left, keys, "left side")
    assert_unique(right, keys, "right side")
    return left.join(right, list(keys), how)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    A broadcast hash join on a constant key: the right side is a single row.
    """
    key = "_scalar_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(right, key).drop(key)
