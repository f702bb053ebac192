"""Auction recommendation jobs: each takes ``(spark, data_dir)`` and returns its result.

Unless named otherwise a job works on the validation week
(``VALIDATION``: cutoff 2023-12-18, labels to 2023-12-25); model jobs train
on the week before (``TRAINING``) and the recommender serves the week after
(``SUBMISSION``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions import seeded_hash
from mercato.jobs.common import inputs, run_dir
from mercato.operators import drift, encoding, frames, metrics, ranking, sampling
from mercato.plans import auction as A
from mercato.plans import funnel, retention
from mercato.plans.auction import SUBMISSION, TRAINING, VALIDATION, Period
from mercato.sources.sinks import completed_attempts, write_once, write_parquet, write_user_shards

DIMENSIONS = ("listings", "genres", "item_classes", "brands")
LOGS = ("watches", "bids", "sold")


def _master(t: dict[str, DataFrame]) -> DataFrame:
    return A.auction_master(t["listings"], t["genres"], t["item_classes"], t["brands"])


def _item_stage(t: dict[str, DataFrame], period: Period) -> DataFrame:
    return A.item_stage_features(t["listings"], _master(t), t["watches"], t["bids"], t["sold"], period)


def _candidates(t: dict[str, DataFrame], period: Period) -> DataFrame:
    return A.same_product_candidates(t["listings"], t["watches"], t["bids"], period)


def _rank_stage(t: dict[str, DataFrame], period: Period) -> DataFrame:
    cands = _candidates(t, period)
    return A.rank_stage_features(cands, t["listings"], _master(t), t["watches"], t["bids"], period)


# --------------------------------------------------------------------------- master and snapshot


def auction_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalised listing master, stored."""
    t = inputs(spark, data_dir, *DIMENSIONS)
    return write_parquet(_master(t), f"{run_dir(spark, 'auction_master')}/master")


def listing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings of each creation week and major class get watched, bid on and sold, and how fast."""
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    return funnel.listing_funnel(_master(t), t["watches"], t["bids"], t["sold"])


def action_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "watches", "bids")
    return A.action_labels(t["watches"], t["bids"], VALIDATION)


def period_snapshot(spark: SparkSession, data_dir: str, period: Period = VALIDATION) -> DataFrame:
    """History events with listing attributes, plus the period's cut sales, listings and labels.

    Every output is written under ``period=<cutoff date>`` so snapshots of
    several periods sit side by side.
    """
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    base = f"{run_dir(spark, 'period_snapshot')}/period={period.stamp}"
    master = _master(t)
    write_parquet(A.cut_sold(t["sold"], period), f"{base}/sales")
    write_parquet(A.cut_listings(master, period), f"{base}/listings")
    write_parquet(A.action_labels(t["watches"], t["bids"], period), f"{base}/labels")
    events = A.period_snapshot(t["watches"], t["bids"], master, period)
    # Each kind goes straight to its folder; a write partitioned by kind would sort all events first.
    for kind in ("watch", "bid"):
        write_parquet(events.where(F.col("kind") == kind).drop("kind"), f"{base}/events/kind={kind}")
    return spark.read.schema(events.schema).parquet(f"{base}/events").select(*events.columns)


def active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "listings", "watches", "sold")
    return A.active_items(t["listings"], t["watches"], t["sold"], VALIDATION)


def item_stage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-one item features of the validation week, stored."""
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    return write_parquet(_item_stage(t, VALIDATION), f"{run_dir(spark, 'item_stage_features')}/items")


def weekly_item_features_at(spark: SparkSession, data_dir: str, out_dir: str, periods: list[Period]) -> DataFrame:
    """Stage-one features per weekly period, stacked; a period already written is not recomputed."""
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    parts = []
    for p in periods:
        part = write_once(lambda p=p: _item_stage(t, p), spark, f"{out_dir}/period_start={p.stamp}")
        parts.append(part.select(A.ts_literal(p.oldest).alias("period_start"), *A.ITEM_STAGE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekly_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-one features for the four weeks ending with the validation week."""
    periods = A.weekly_periods("2023-11-27 00:00:00", 4)
    return weekly_item_features_at(spark, data_dir, f"{run_dir(spark, 'weekly_item_features')}/weeks", periods)


def feature_drift_of(spark: SparkSession, weeks_dir: str) -> DataFrame:
    """Shift of every item feature and label between the weeks stored below ``weeks_dir``."""
    stored = frames.load_labelled_tables(spark, completed_attempts(spark, f"{weeks_dir}/period_start=*"), fill=None)
    week = F.to_timestamp_ntz(F.regexp_extract("source_file", r"period_start=(\d+)", 1), F.lit("yyyyMMdd"))
    features = [c for c in A.ITEM_STAGE_COLUMNS if c != "auction_id"]
    return drift.feature_drift(stored.withColumn("period_start", week), features)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs of the item model, or its labels, have shifted over the last four weeks?"""
    weeks = f"{run_dir(spark, 'feature_drift')}/weeks"
    weekly_item_features_at(spark, data_dir, weeks, A.weekly_periods("2023-11-27 00:00:00", 4))
    return feature_drift_of(spark, weeks)


def new_brand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and line pairs first listed in the validation week, and how many of their listings were watched."""
    t = inputs(spark, data_dir, "listings", "watches")
    return A.new_brand_lines(t["listings"], t["watches"], VALIDATION)


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members of each starting week still watch or bid in every later week?"""
    t = inputs(spark, data_dir, "listings", "watches", "bids")
    return retention.weekly_retention(t["watches"].unionByName(t["bids"]), t["listings"])


def same_product_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "listings", "watches", "bids")
    return _candidates(t, VALIDATION)


def pair_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "watches")
    return A.pair_time_features(t["watches"], VALIDATION.o)


def rank_stage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-three pair features of the validation week, stored."""
    t = inputs(spark, data_dir, *DIMENSIONS, "watches", "bids")
    return write_parquet(_rank_stage(t, VALIDATION), f"{run_dir(spark, 'rank_stage_features')}/pairs")


def ranking_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, *DIMENSIONS, "watches", "bids")
    return A.ranking_training_table(_rank_stage(t, VALIDATION))


def training_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "listings", "watches", "bids")
    labels = A.action_labels(t["watches"], t["bids"], VALIDATION)
    return A.training_candidates(_candidates(t, VALIDATION), labels)


def submission_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of every target member for the submission week, written in user shards."""
    t = inputs(spark, data_dir, "listings", "watches", "bids", "target_members")
    cands = A.submission_candidates(t["listings"], t["watches"], t["bids"], t["target_members"], SUBMISSION)
    stored = write_user_shards(cands, f"{run_dir(spark, 'submission_candidates')}/shards")
    return stored.select(*cands.columns)


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "target_members", "watches", "listings")
    return A.member_profile(t["target_members"], t["watches"], t["listings"], SUBMISSION.o)


# --------------------------------------------------------------------------- popularity baseline and metrics


def popularity_lists(t: dict[str, DataFrame], period: Period, users: DataFrame | None = None) -> DataFrame:
    """Same-product candidates ranked by last week's listing watches, backfilled, top 20."""
    cands = A.same_product_candidates(t["listings"], t["watches"], t["bids"], period, users)
    scores = A.recent_watch_counts(t["watches"], period)
    scored = cands.select("user_id", "auction_id").join(scores, "auction_id", "left").withColumn(
        "score", F.coalesce("score", F.lit(0)).cast("bigint")
    )
    pool = ranking.top_pool(scored.select("auction_id", "score").distinct(), "auction_id", "score", 40)
    list_users = users if users is not None else cands.select("user_id")
    out = ranking.recommend_top_k(scored, list_users, pool, 20)
    return out.select("user_id", "auction_id", F.col("score").cast("bigint").alias("score"), "rank")


def popularity_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "listings", "watches", "bids")
    return popularity_lists(t, VALIDATION)


def _popularity_ndcg(t: dict[str, DataFrame], period: Period) -> DataFrame:
    lists = popularity_lists(t, period)
    labels = A.action_labels(t["watches"], t["bids"], period)
    return metrics.ndcg_per_user(lists, labels, 20)


def popularity_ndcg_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "listings", "watches", "bids")
    return _popularity_ndcg(t, VALIDATION)


def popularity_mean_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "listings", "watches", "bids")
    return metrics.mean_ndcg(_popularity_ndcg(t, VALIDATION))


def ideal_ranking_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG@20 when the candidates are ranked by their true relevance: the candidate set's ceiling."""
    t = inputs(spark, data_dir, "listings", "watches", "bids")
    labels = A.action_labels(t["watches"], t["bids"], VALIDATION)
    cands = _candidates(t, VALIDATION).join(labels, ["user_id", "auction_id"], "left")
    score = F.when(F.col("bid_actioned") == 1, 2).when(F.col("watch_actioned") == 1, 1).otherwise(0)
    lists = ranking.rank_within(cands.withColumn("score", score), "user_id", [F.col("score").desc(), F.col("auction_id").asc()], 20)
    return metrics.mean_ndcg(metrics.ndcg_per_user(lists, labels, 20))


def item_popularity_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    return metrics.roc_table(_item_stage(t, VALIDATION), "watch_30d_auction_cnt", "watch_actioned")


def item_popularity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    return metrics.roc_auc(_item_stage(t, VALIDATION), "watch_30d_auction_cnt", "watch_actioned")


# --------------------------------------------------------------------------- encodings and samples


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    items = _item_stage(t, VALIDATION).join(t["listings"].select("auction_id", "brand_id"), "auction_id")
    folded = sampling.hash_folds(items, F.col("auction_id"), 4, "42")
    enc = encoding.target_encode_oof(folded, "brand_id", "watch_actioned", "fold", "brand_te")
    return enc.select("auction_id", "fold", "brand_id", "brand_te")


def target_encode_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    brands = t["listings"].select("auction_id", "brand_id")
    train = _item_stage(t, TRAINING).join(brands, "auction_id")
    test = _item_stage(t, VALIDATION).join(brands, "auction_id")
    return encoding.target_encode_apply(train, test, "brand_id", "watch_actioned", "brand_te").select(
        "auction_id", "brand_id", "brand_te"
    )


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every positive pair plus exactly ten negatives per positive, lowest seeded hash first."""
    t = inputs(spark, data_dir, *DIMENSIONS, "watches", "bids")
    stage = _rank_stage(t, VALIDATION).select(
        "user_id", "auction_id",
        F.when((F.col("watch_actioned") == 1) | (F.col("bid_actioned") == 1), 1).otherwise(0).alias("label"),
    )
    g = seeded_hash(F.col("user_id"), F.lit("_"), F.col("auction_id"), F.lit("_42"))
    stage = write_parquet(stage.withColumn("_g", g), f"{run_dir(spark, 'undersample')}/pairs")
    out = sampling.exact_undersample(stage, "label", "_g", ["user_id", "auction_id"], 10)
    return out.select("user_id", "auction_id", "label")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    items = _item_stage(t, VALIDATION).select("auction_id")
    return sampling.hash_split(items, F.col("auction_id"), "42", 75).select("auction_id", "split")


# --------------------------------------------------------------------------- approximate aggregates


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct watchers per listing.

    One HyperLogLog sketch per listing, merged after a map-side part, so no
    pairs are shuffled; at this precision small counts come out exact and
    large ones within a few percent.
    """
    w = inputs(spark, data_dir, "watches")["watches"]
    sketch = F.hll_sketch_agg("user_id", F.lit(12))
    return w.groupBy("auction_id").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("reach"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate reference-price quartiles per brand (mergeable quantile sketches)."""
    listings = inputs(spark, data_dir, "listings")["listings"]
    vals = listings.where(F.col("brand_id").isNotNull() & F.col("ref_price").isNotNull())
    q = vals.groupBy("brand_id").agg(F.percentile_approx("ref_price", [0.25, 0.5, 0.75], 10_000).alias("q"))
    return q.select("brand_id", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
