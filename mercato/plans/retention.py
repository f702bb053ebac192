"""Weekly retention of members: who comes back, by the week they started in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.joins import attach_scalars


def weekly_retention(events: DataFrame, listings: DataFrame) -> DataFrame:
    """``(cohort_week, week_no, n_members, n_active, share)`` of members by the Monday of their first event's week.

    ``week_no`` runs from 0 to the week of the latest event.  Events without a
    time, and those dated before their listing was created, do not count; those
    of unknown listings do.
    """
    week = F.date_trunc("week", "ts").cast("date")
    # The latest event of a week tells whether any of them is not misdated.
    latest = events.where("ts IS NOT NULL").groupBy("user_id", "auction_id", week.alias("week")).agg(F.max("ts").alias("ts"))
    created = listings.select("auction_id", "created_at")
    dated = latest.join(created, "auction_id", "left").where("created_at IS NULL OR ts >= created_at")
    weeks = dated.select("user_id", "week").distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id")).alias("cohort_week")
    active = weeks.select(cohort, "week").groupBy("cohort_week", "week").agg(F.count("*").alias("n_active"))
    members = active.where("week = cohort_week").select("cohort_week", F.col("n_active").alias("n_members"))
    # One row per pair of weeks from here on.
    grid = attach_scalars(members, active.agg(F.max("week").alias("last"))).select(
        "cohort_week", "n_members", F.explode(F.sequence("cohort_week", "last", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    n_active = F.coalesce("n_active", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"), "n_members",
        n_active.alias("n_active"), (n_active / F.col("n_members")).alias("share"),
    )
