"""Structured Streaming over the watch, bid and sale logs.

Each job reads a log as a file stream with its declared schema and keeps its
progress in a checkpoint, so a restarted query resumes where it stopped.

Aggregating jobs emit the *updated running values* of each micro-batch
(output mode ``update``) through ``foreachBatch`` into an append-only Parquet
table.  A replayed batch appends the same running values again, so the table
is read back compacted: the latest value per key is its greatest, because
counts and maxima only grow (and earliest sale times only shrink).  Each run ends
by storing that compacted table, one row per key, under ``current``.  Nothing
is ever overwritten or deleted, and replay after a stop cannot double count.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.sources import schemas
from mercato.sources.sinks import completed_attempts, write_once, write_parquet
from mercato.sources.tables import read_table


def _is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_log_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream a log table (``watches``, ``bids`` or ``sold``) in file order.

    ``{data_dir}/{name}.parquet`` may be one file or a folder that new files
    keep arriving in; each run picks up the files its checkpoint has not seen.
    """
    reader = (
        spark.readStream.schema(schemas.FIXED_SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    )
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _append_batches(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return sink


def _batch_folder(spark: SparkSession, out_dir: str, batch_id: int) -> str:
    """Name of a batch's folder: a replayed batch finds its own again.

    It holds the stream's id, which lies in the checkpoint.  If that is lost, the
    stream starts over with a new id, and its batches, which may hold other
    files than those of the same number before, are not taken for done.
    """
    stream = json.loads(spark.read.text(f"{out_dir}/_checkpoint/metadata").first()[0])["id"]
    return f"batch={stream}-{batch_id}"


def _store_current(table: DataFrame, out_dir: str) -> DataFrame:
    """Store the table as it stands after this run, in a folder of its own."""
    return write_parquet(table, f"{out_dir}/current/{uuid.uuid4().hex}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --------------------------------------------------------------------------- daily watch counts


def item_daily_counts_stream(events: DataFrame) -> DataFrame:
    """Running watch count per listing and event day; late rows count on their own day."""
    timed = events.where(F.col("ts").isNotNull())
    return timed.groupBy("auction_id", F.to_date("ts").alias("event_date")).agg(F.count(F.lit(1)).alias("n_watches"))


def run_item_daily_counts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run (or resume) the daily-count stream to the end of the available log, return the table."""
    agg = item_daily_counts_stream(read_log_stream(spark, data_dir, "watches"))
    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(_append_batches(f"{out_dir}/updates"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return _store_current(read_item_daily_counts(spark, out_dir), out_dir)


def read_item_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    updates = spark.read.parquet(f"{out_dir}/updates")
    return updates.groupBy("auction_id", "event_date").agg(F.max("n_watches").cast("bigint").alias("n_watches"))


# --------------------------------------------------------------------------- latest bid per member


def member_last_bid_stream(events: DataFrame) -> DataFrame:
    timed = events.where(F.col("ts").isNotNull())
    return timed.groupBy("user_id").agg(F.max("ts").alias("last_bid_ts"), F.count(F.lit(1)).alias("n_bids"))


def run_member_last_bid(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Upsert each member's latest bid time and bid count from the bid stream."""
    agg = member_last_bid_stream(read_log_stream(spark, data_dir, "bids"))
    q = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(_append_batches(f"{out_dir}/upserts"))
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return _store_current(read_member_last_bid(spark, out_dir), out_dir)


def read_member_last_bid(spark: SparkSession, out_dir: str) -> DataFrame:
    ups = spark.read.parquet(f"{out_dir}/upserts")
    return ups.groupBy("user_id").agg(
        F.max("last_bid_ts").alias("last_bid_ts"), F.max("n_bids").cast("bigint").alias("n_bids")
    )


# --------------------------------------------------------------------------- sale status merge


def run_sold_status(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge the sale stream into the listing table keyed by ``auction_id``.

    Each micro-batch splits its sales into known listings (earliest sale time
    per listing, in ``merges``) and unknown ones (set aside in
    ``unknown_listings`` with a reason and their file).  A batch has a folder of
    its own in both, written once, so a replayed batch adds nothing; should the
    checkpoint be lost, files whose unknown sales are stored are not stored
    again.  The listing table is then read with the earliest merged sale time
    per listing.
    """
    listings = read_table(spark, data_dir, "listings").select("auction_id", "created_at")
    keys = listings.select("auction_id")

    def without_stored_files(unknown: DataFrame) -> DataFrame:
        done = completed_attempts(spark, f"{out_dir}/unknown_listings/batch=*")
        if not done:
            return unknown
        files = spark.read.schema(unknown.schema).parquet(*done).select("source_file").distinct()
        return unknown.join(files, "source_file", "left_anti").select(unknown.columns)

    def merge(batch: DataFrame, batch_id: int) -> None:
        folder = _batch_folder(spark, out_dir, batch_id)
        known = batch.join(keys, "auction_id", "left_semi").groupBy("auction_id").agg(F.min("ts").alias("sold_at"))
        unknown = batch.join(keys, "auction_id", "left_anti").withColumn("reason", F.lit("unknown listing"))
        write_once(lambda: known, spark, f"{out_dir}/merges/{folder}")
        write_once(lambda: without_stored_files(unknown), spark, f"{out_dir}/unknown_listings/{folder}")

    q = (
        read_log_stream(spark, data_dir, "sold").withColumn("source_file", F.col("_metadata.file_path")).writeStream
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return _store_current(read_sold_status(spark, listings, out_dir), out_dir)


def read_sold_status(spark: SparkSession, listings: DataFrame, out_dir: str) -> DataFrame:
    merges = spark.read.schema("auction_id bigint, sold_at timestamp_ntz").parquet(f"{out_dir}/merges/batch=*/attempt-*")
    sold = merges.groupBy("auction_id").agg(F.min("sold_at").alias("sold_at"))
    return listings.join(sold, "auction_id", "left").select("auction_id", "created_at", "sold_at")


# --------------------------------------------------------------------------- de-duplication


WATCH_KEY = ["user_id", "auction_id", "ts"]


def run_watch_dedup(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Keep each distinct timed watch event once, however far apart its copies arrive.

    The stream holds no state: each micro-batch drops its own copies and the
    events that earlier batches stored.  Batches are sorted by time, so only
    the stored row groups of the batch's time span are read.  A batch has a
    folder of its own, written once, so a replayed batch adds nothing.
    """
    events = f"{out_dir}/events"
    schema = schemas.WATCHES

    def stored() -> DataFrame:
        done = completed_attempts(spark, f"{events}/batch=*")
        return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        def new() -> DataFrame:
            span = batch.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
            seen = stored().where(F.col("ts").between(F.lit(span["first"]), F.lit(span["last"])))
            fresh = batch.dropDuplicates(WATCH_KEY).join(seen, WATCH_KEY, "left_anti")
            n = int(spark.conf.get("spark.sql.shuffle.partitions"))
            return fresh.repartitionByRange(n, *reversed(WATCH_KEY)).sortWithinPartitions("ts").select(*WATCH_KEY)

        write_once(new, spark, f"{events}/{_batch_folder(spark, out_dir, batch_id)}")

    q = (
        read_log_stream(spark, data_dir, "watches").where(F.col("ts").isNotNull()).writeStream
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .foreachBatch(keep_new)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return stored()
