"""How far listings get: watched, bid on, sold, and how fast, by creation week and major item class."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.ordering import global_position

GROUP = ["week_start", "major_class_id"]


def _medians(sales: DataFrame) -> DataFrame:
    """Median of ``days`` per group, from places in one distributed order: no group is gathered in a task."""
    placed = global_position(sales.select(*GROUP, "days", "auction_id"), [*map(F.col, GROUP), F.col("days"), F.col("auction_id")])
    spans = placed.groupBy(*GROUP).agg(F.min("position").alias("first"), F.count("*").alias("n"))
    place = F.col("position") - F.col("first")
    middle = placed.join(spans, GROUP).where((place == F.expr("(n - 1) DIV 2")) | (place == F.expr("n DIV 2")))
    return middle.groupBy(*GROUP).agg(F.avg("days").alias("median_days_to_sale"))


def listing_funnel(master: DataFrame, watches: DataFrame, bids: DataFrame, sold: DataFrame) -> DataFrame:
    """Listings per creation week and major class, how many were watched, bid on and sold, and the median days to sale.

    Events without a time or from before the listing existed do not count.
    The logs are reduced to one row per listing before they meet the listings.
    """
    listings = master.select("auction_id", "created_at", "major_class_id")
    latest = lambda events, name: events.groupBy("auction_id").agg(F.max("ts").alias(name))
    sales = (
        sold.join(listings.select("auction_id", "created_at"), "auction_id").where("ts >= created_at")
        .groupBy("auction_id").agg(F.min("ts").alias("sold_at"))
    )
    rows = (
        listings.join(latest(watches, "last_watch"), "auction_id", "left")
        .join(latest(bids, "last_bid"), "auction_id", "left").join(sales, "auction_id", "left")
        .select(
            "auction_id", F.trunc("created_at", "week").alias("week_start"), "major_class_id",
            F.expr("last_watch >= created_at").alias("watched"), F.expr("last_bid >= created_at").alias("bid"),
            F.expr("CAST(CAST(sold_at - created_at AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double").alias("seconds"),
        )
        .withColumn("days", F.col("seconds") / 86400)
    )
    counts = rows.groupBy(*GROUP).agg(
        F.count("*").alias("n_listings"), F.count_if("watched").alias("n_watched"), F.count_if("bid").alias("n_bid"),
        F.count("days").alias("n_sold"),
    )
    return counts.join(_medians(rows.where("days IS NOT NULL")), GROUP, "left")
