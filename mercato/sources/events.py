"""Ingest of the watch, bid and sale logs into one event table partitioned by kind and day.

Rows without a time cannot be placed on a day; they are set aside in a
quarantine table with a reason instead of being dropped silently.  Each log
is written as its own complete unit, so an ingest that stopped part-way is
resumed by writing only the logs that are not complete yet: no row is
written twice or missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.sinks import write_once
from mercato.sources.tables import read_table

EVENT_COLUMNS = ["kind", "user_id", "auction_id", "ts", "event_date"]
LOG_KINDS = {"watches": "watch", "bids": "bid", "sold": "sale"}


def tagged_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_table(spark, data_dir, name)
    user = F.col("user_id") if "user_id" in df.columns else F.lit(None).cast("bigint")
    return df.select(
        F.lit(LOG_KINDS[name]).alias("kind"), user.alias("user_id"), "auction_id", "ts", F.to_date("ts").alias("event_date")
    )


def _by_day(events: DataFrame) -> DataFrame:
    """Range-partition on (event_date, auction_id) before a write partitioned by day.

    Each task then holds a contiguous span of days, so the write produces
    about one file per task and day boundary instead of one per task and day,
    and the sampled range bounds keep the tasks even when some days are busy.
    """
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartitionByRange(n, "event_date", "auction_id")


def ingest_events(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write every timed event under ``out_dir/events/kind=<kind>/attempt-*/event_date=*`` and return the table."""
    parts = []
    for name, kind in LOG_KINDS.items():
        log = tagged_log(spark, data_dir, name)
        bad = log.where(F.col("ts").isNull()).drop("kind").withColumn("reason", F.lit("missing event time"))
        write_once(lambda bad=bad: bad, spark, f"{out_dir}/quarantine/kind={kind}")
        good = write_once(
            lambda log=log: _by_day(log.where(F.col("ts").isNotNull()).drop("kind")), spark,
            f"{out_dir}/events/kind={kind}", ["event_date"],
        )
        parts.append(good.select(
            F.lit(kind).alias("kind"), F.col("user_id").cast("bigint"), F.col("auction_id").cast("bigint"),
            F.col("ts"), F.col("event_date").cast("date"),
        ))
    return reduce(DataFrame.unionByName, parts)
