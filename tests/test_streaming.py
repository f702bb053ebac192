"""Streams over the logs equal their batch counterparts, and a rerun in the same folder adds nothing."""

import os

from pyspark.sql import functions as F

from mercato.sources.tables import read_table
from mercato.streaming import logs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_counts_equal_batch_and_survive_a_rerun(spark, sf0001, scratch):
    first = logs.run_item_daily_counts(spark, sf0001, scratch)
    again = logs.run_item_daily_counts(spark, sf0001, scratch)
    w = read_table(spark, sf0001, "watches").where(F.col("ts").isNotNull())
    batch = w.groupBy("auction_id", F.to_date("ts").alias("event_date")).agg(F.count(F.lit(1)).alias("n_watches"))
    assert rows(first) == rows(batch) == rows(again)


def test_last_bid_equals_batch(spark, sf0001, scratch):
    got = logs.run_member_last_bid(spark, sf0001, scratch)
    b = read_table(spark, sf0001, "bids").where(F.col("ts").isNotNull())
    want = b.groupBy("user_id").agg(F.max("ts").alias("last_bid_ts"), F.count(F.lit(1)).alias("n_bids"))
    assert rows(got) == rows(want)


def test_sold_status_keeps_earliest_sale_of_known_listings(spark, sf0001, scratch):
    got = logs.run_sold_status(spark, sf0001, scratch)
    listings = read_table(spark, sf0001, "listings")
    sold = read_table(spark, sf0001, "sold").groupBy("auction_id").agg(F.min("ts").alias("sold_at"))
    want = listings.join(sold, "auction_id", "left").select("auction_id", "created_at", "sold_at")
    assert rows(got) == rows(want)
    assert got.count() == listings.count()


def test_dedup_keeps_each_event_once(spark, sf0001, scratch):
    got = logs.run_watch_dedup(spark, sf0001, scratch)
    again = logs.run_watch_dedup(spark, sf0001, scratch)
    w = read_table(spark, sf0001, "watches").where(F.col("ts").isNotNull()).distinct()
    assert rows(got) == rows(w) == rows(again)


def test_counts_resume_after_a_stop_with_new_files(spark, sf0001, scratch):
    # the watch log arrives in two files; the stream is stopped after the first
    log_dir = f"{scratch}/logs"
    w = read_table(spark, sf0001, "watches")
    first, second = w.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{log_dir}/watches.parquet/part=1")
    out = f"{scratch}/out"
    logs.run_item_daily_counts(spark, log_dir, out)
    second.write.parquet(f"{log_dir}/watches.parquet/part=2")
    got = logs.run_item_daily_counts(spark, log_dir, out)
    batch = w.where(F.col("ts").isNotNull()).groupBy("auction_id", F.to_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_watches")
    )
    assert rows(got) == rows(batch)


def test_replayed_sales_of_unknown_listings_are_stored_once(spark, sf0001, scratch):
    log_dir, out = f"{scratch}/logs", f"{scratch}/out"
    read_table(spark, sf0001, "listings").where("auction_id % 2 = 0").write.parquet(f"{log_dir}/listings.parquet")
    sold = read_table(spark, sf0001, "sold")
    sold.write.parquet(f"{log_dir}/sold.parquet")
    logs.run_sold_status(spark, log_dir, out)
    # a stop between the writes and the commit of the batch: the stream starts over and replays it
    os.rename(f"{out}/_checkpoint", f"{out}/_lost")
    logs.run_sold_status(spark, log_dir, out)
    known = spark.read.parquet(f"{log_dir}/listings.parquet").select("auction_id")
    unknown = spark.read.parquet(f"{out}/unknown_listings/batch=*/attempt-*")
    assert unknown.count() == sold.join(known, "auction_id", "left_anti").count() > 0


def test_new_files_after_a_lost_checkpoint_are_read(spark, sf0001, scratch):
    log_dir, out = f"{scratch}/logs", f"{scratch}/out"
    read_table(spark, sf0001, "listings").where("auction_id % 2 = 0").write.parquet(f"{log_dir}/listings.parquet")
    tables = {name: read_table(spark, sf0001, name) for name in ("watches", "sold")}
    for part in range(2):
        for name, table in tables.items():
            table.where(F.pmod("auction_id", F.lit(2)) == part if name == "watches" else F.pmod(F.xxhash64("auction_id"), F.lit(2)) == part).write.parquet(
                f"{log_dir}/{name}.parquet/part={part}"
            )
        events = logs.run_watch_dedup(spark, log_dir, f"{out}/watches")
        status = logs.run_sold_status(spark, log_dir, f"{out}/sold")
        if part == 0:
            for name in tables:
                os.rename(f"{out}/{name}/_checkpoint", f"{out}/{name}/_lost")
    assert rows(events) == rows(tables["watches"].where("ts IS NOT NULL").distinct())
    known = spark.read.parquet(f"{log_dir}/listings.parquet").select("auction_id")
    assert status.where("sold_at IS NOT NULL").count() == tables["sold"].join(known, "auction_id", "left_semi").select("auction_id").distinct().count()
    unknown = spark.read.parquet(f"{out}/sold/unknown_listings/batch=*/attempt-*")
    assert unknown.count() == tables["sold"].join(known, "auction_id", "left_anti").count() > 0
