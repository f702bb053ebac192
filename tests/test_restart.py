"""Restartable jobs reuse completed stages and add nothing on a rerun."""

import os

from pyspark.sql import functions as F

from mercato.jobs import auction, models
from mercato.plans import auction as A
from mercato.sources.events import ingest_events
from mercato.sources.sinks import completed_attempt, write_once, write_user_shards


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_weekly_features_compute_only_missing_periods(spark, sf0001, scratch):
    periods = A.weekly_periods("2023-11-27 00:00:00", 4)
    out = os.path.join(scratch, "weeks")
    partial = auction.weekly_item_features_at(spark, sf0001, out, periods[:2])
    first = os.path.join(completed_attempt(spark, os.path.join(out, f"period_start={periods[0].stamp}")), "_SUCCESS")
    first = first.replace("file:", "")
    stamp = os.path.getmtime(first)
    full = auction.weekly_item_features_at(spark, sf0001, out, periods)
    assert os.path.getmtime(first) == stamp
    assert partial.count() < full.count()
    fresh = auction.weekly_item_features_at(spark, sf0001, os.path.join(scratch, "fresh"), periods)
    assert rows(full) == rows(fresh)


def test_event_ingest_rerun_adds_no_rows(spark, sf0001, scratch):
    once = ingest_events(spark, sf0001, scratch)
    n = once.count()
    again = ingest_events(spark, sf0001, scratch)
    assert again.count() == n
    assert rows(once) == rows(again)


def test_recommend_restarts_from_completed_stages(spark, sf0001, scratch):
    out = os.path.join(scratch, "stages")
    first = models.recommend_at(spark, sf0001, out)
    marker = os.path.join(completed_attempt(spark, os.path.join(out, "pair_scores")), "_SUCCESS").replace("file:", "")
    stamp = os.path.getmtime(marker)
    again = models.recommend_at(spark, sf0001, out)
    assert os.path.getmtime(marker) == stamp
    assert rows(first) == rows(again)
    per_user = {r[0] for r in first.select("user_id").distinct().collect()}
    counts = first.groupBy("user_id").count().collect()
    assert all(c["count"] <= 20 for c in counts)
    assert len(per_user) == len(counts)

    # With item scores turned upside down, the later stages come to other lists.
    other = os.path.join(scratch, "other")
    scores = spark.read.parquet(completed_attempt(spark, os.path.join(out, "item_scores")))
    write_once(lambda: scores.withColumn("score", 1 - F.col("score")), spark, os.path.join(other, "item_scores"))
    assert rows(models.recommend_at(spark, sf0001, other)) != rows(first)


def test_rerun_over_a_partitioned_stage_without_rows(spark, scratch):
    build = lambda: spark.range(0).selectExpr("id", "id AS day")
    for _ in range(2):
        found = write_once(build, spark, os.path.join(scratch, "stage"), ["day"])
        assert found.columns == ["id", "day"] and found.count() == 0


def test_member_shards_have_few_files(spark, scratch):
    members = spark.range(0, 40 * 5000, 50, 8).select((F.col("id") * 7919 % 200_000).alias("user_id"))
    stored = write_user_shards(members, os.path.join(scratch, "shards"))
    assert stored.count() == 4000
    assert stored.select("user_shard").distinct().count() == 40
    assert len(stored.inputFiles()) <= 40 + 8


def test_write_once_ignores_an_unfinished_attempt(spark, scratch):
    # an attempt folder without its success marker, as a crashed write leaves it
    os.makedirs(os.path.join(scratch, "stage", "attempt-crashed"))
    df = write_once(lambda: spark.range(3), spark, os.path.join(scratch, "stage"))
    assert df.count() == 3
    again = write_once(lambda: spark.range(5), spark, os.path.join(scratch, "stage"))
    assert again.count() == 3
