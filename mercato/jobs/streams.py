"""Streaming jobs as ``(spark, data_dir)`` entry points.

Each runs its stream to the end of the available log in a fresh output
folder and returns the final table; the ``run_*`` functions in
``mercato.streaming.logs`` take the output folder explicitly, which is how a
stopped stream is resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs.common import run_dir
from mercato.streaming import logs


def watch_stream_item_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.run_item_daily_counts(spark, data_dir, run_dir(spark, "watch_stream_item_daily_counts"))


def bid_stream_member_last_bid(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.run_member_last_bid(spark, data_dir, run_dir(spark, "bid_stream_member_last_bid"))


def sold_stream_listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.run_sold_status(spark, data_dir, run_dir(spark, "sold_stream_listing_status"))


def watch_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.run_watch_dedup(spark, data_dir, run_dir(spark, "watch_stream_dedup"))
