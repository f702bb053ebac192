"""Writers: every job ends in a Parquet (or CSV) table it can be restarted from.

Writers never overwrite or delete: each run writes into a folder of its own,
restartable stages write each attempt into an ``attempt-<id>`` folder, and a
finished attempt (one holding ``_SUCCESS``) is reused instead of recomputed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    hpath, fs = _fs_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(hpath))


def completed_attempts(spark: SparkSession, path: str) -> list[str]:
    """The finished ``attempt-*`` folders below ``path``, which may hold wildcards."""
    hpath, fs = _fs_path(spark, f"{path.rstrip('/')}/attempt-*/_SUCCESS")
    return sorted(str(st.getPath().getParent().toString()) for st in fs.globStatus(hpath) or [])


def completed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first finished ``attempt-*`` folder below ``path``, if any."""
    return next(iter(completed_attempts(spark, path)), None)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str = "snappy",
) -> DataFrame:
    """Write ``df`` as Parquet (failing if the folder exists) and read it back.

    The returned frame reads the written files with the same schema and column
    order, so later stages start from the table instead of the lineage.
    """
    spark = df.sparkSession
    schema = df.schema
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_once(df_builder, spark: SparkSession, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the frame built by ``df_builder()`` unless a finished write of it exists.

    Each attempt writes into its own ``attempt-<id>`` folder below ``path``;
    a stage with a finished attempt is read back instead of recomputed, and
    an attempt cut short by a failure is simply ignored (nothing is deleted
    or overwritten).
    """
    done = completed_attempt(spark, path)
    if done is not None:
        if not partition_by:
            return spark.read.parquet(done)
        # A partitioned table without rows has no files to tell its columns from.
        schema = df_builder().schema
        return spark.read.schema(schema).parquet(done).select(*schema.names)
    return write_parquet(df_builder(), f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex}", partition_by)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV (one part file per partition)."""
    df.write.mode("errorifexists").option("header", True).csv(path)


def write_snapshot(df: DataFrame, path: str, stamp: _dt.datetime) -> DataFrame:
    """Write under ``snapshot=YYYYmmddHHMM``, beside the snapshots of other times."""
    return write_parquet(df, f"{path.rstrip('/')}/snapshot={stamp:%Y%m%d%H%M}")


def write_user_shards(df: DataFrame, path: str, shard_size: int = 5000, user_col: str = "user_id") -> DataFrame:
    """Write rows partitioned by ``user_shard = user_id div shard_size``.

    Rows are range-partitioned by user first, so a task writes few shards and
    a shard gets few files.
    """
    sharded = df.withColumn("user_shard", F.floor(F.col(user_col) / F.lit(shard_size)).cast("bigint"))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_parquet(sharded.repartitionByRange(n, "user_shard", user_col), path, ["user_shard"])
