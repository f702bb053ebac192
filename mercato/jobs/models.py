"""Model jobs: item-stage classifiers, the pair ranker, the recommender cascade and the forecaster."""

from __future__ import annotations

import uuid
from datetime import date
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions import safe_ratio
from mercato.jobs.auction import DIMENSIONS, LOGS, _item_stage, _master, popularity_lists
from mercato.jobs.common import inputs, report, run_dir
from mercato.operators import metrics, ranking
from mercato.operators.boosting import boosted_predictions
from mercato.operators.frames import add_key_set_counts
from mercato.plans import auction as A
from mercato.plans import hierarchy
from mercato.plans import models as M
from mercato.plans import retail as R
from mercato.plans.auction import BEFORE_TRAINING, SUBMISSION, TRAINING, VALIDATION, Period
from mercato.operators.joins import attach_scalars
from mercato.operators.reshape import pivot_steps
from mercato.sources.sinks import completed_attempt, write_csv, write_once, write_parquet, write_user_shards

ITEM_FEATURES = [c for c in A.ITEM_STAGE_COLUMNS if c not in ("auction_id", "watch_actioned", "bid_actioned")]
# Boosting rounds of the pair ranker, the same as the item model's; each is several Spark jobs.
RANKER_ROUNDS = 60
# Numbers of trees that are tried are multiples of this.
RANKER_STEP = 5
# Listings with the highest item scores that every member gets as candidates in the cascade.
SHORTLIST = 20
CASCADE_FEATURES = [*A.RANK_FEATURES, "item_score"]


def _auc(scored: DataFrame, score: str, label: str) -> float | None:
    return metrics.roc_auc(scored, score, label).first()["auc"]


# --------------------------------------------------------------------------- item stage models


def _item_frames(spark: SparkSession, data_dir: str, base: str) -> tuple[DataFrame, DataFrame]:
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    train = write_once(lambda: _item_stage(t, TRAINING), spark, f"{base}/items_train")
    valid = write_once(lambda: _item_stage(t, VALIDATION), spark, f"{base}/items_valid")
    return train, valid


def item_stage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (rate 0.01, depth 6, seed 1) predicting next-week watches of active listings."""
    base = run_dir(spark, "item_stage_classifier")
    train, valid = _item_frames(spark, data_dir, base)
    model = M.fit_boosted_classifier(train, valid, ITEM_FEATURES, "watch_actioned")
    scored = M.predict_probability(model, valid, ITEM_FEATURES, M.MISSING, ["auction_id", "watch_actioned"])
    stored = write_parquet(scored, f"{base}/scores")
    report("item_stage_classifier", validation_auc=_auc(stored, "score", "watch_actioned"),
           popularity_auc=_auc(valid, "watch_30d_auction_cnt", "watch_actioned"))
    return stored.select("auction_id", "score")


def item_stage_precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many next-week watched listings a shortlist of k would hold, to choose the size of the shortlist."""
    base = run_dir(spark, "item_stage_precision_at_k")
    train, valid = _item_frames(spark, data_dir, base)
    model = M.fit_boosted_classifier(train, valid, ITEM_FEATURES, "watch_actioned")
    keep = ["auction_id", "watch_actioned"]
    scored = write_parquet(M.predict_probability(model, valid, ITEM_FEATURES, M.MISSING, keep), f"{base}/scores")
    both = scored.join(valid.select("auction_id", "watch_30d_auction_cnt"), "auction_id")
    return metrics.precision_at_powers(both, "auction_id", "watch_actioned", "score", "watch_30d_auction_cnt")


def item_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (seed 1) predicting next-week watches of active listings."""
    base = run_dir(spark, "item_forest_classifier")
    train, valid = _item_frames(spark, data_dir, base)
    model = M.fit_forest_classifier(train, ITEM_FEATURES, "watch_actioned")
    scored = M.predict_probability(model, valid, ITEM_FEATURES, 0.0, ["auction_id", "watch_actioned"])
    stored = write_parquet(scored, f"{base}/scores")
    report("item_forest_classifier", validation_auc=_auc(stored, "score", "watch_actioned"))
    return stored.select("auction_id", "score")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each input of the item-stage boosted classifier (normalised impurity gain)."""
    base = run_dir(spark, "feature_importance")
    train, valid = _item_frames(spark, data_dir, base)
    model = M.fit_boosted_classifier(train, valid, ITEM_FEATURES, "watch_actioned")
    rows = [("item_stage_classifier", f, v) for f, v in M.feature_importances(model, ITEM_FEATURES)]
    return spark.createDataFrame(rows, "model string, feature string, importance double")


# --------------------------------------------------------------------------- ranker


def _rank_frames(t: dict[str, DataFrame], period: Period) -> DataFrame:
    cands = A.same_product_candidates(t["listings"], t["watches"], t["bids"], period)
    return A.rank_stage_features(cands, t["listings"], _master(t), t["watches"], t["bids"], period)


def _member_grid(users: DataFrame, items: DataFrame) -> DataFrame:
    """Every member with every row of ``items``, a bounded top-k that is attached as one array."""
    packed = items.agg(F.collect_list(F.struct(*items.columns)).alias("_items"))
    return attach_scalars(users.select("user_id"), packed).select("user_id", F.inline("_items"))


def _cascade_pairs(
    t: dict[str, DataFrame], master: DataFrame, period: Period, item_scores: DataFrame, users: DataFrame, labelled: bool
) -> DataFrame:
    """Ranking pairs of ``users``: listings of products they know and the item model's shortlist.

    Each pair carries its listing's item score (null if the listing is closed).
    """
    known = A.same_product_candidates(t["listings"], t["watches"], t["bids"], period, users)
    shortlist = ranking.top_pool(item_scores, "auction_id", "score", SHORTLIST).select("auction_id")
    cands = known.select("user_id", "auction_id").unionByName(_member_grid(users, shortlist)).distinct()
    labels = A.action_labels(t["watches"], t["bids"], period)
    rows = A.rank_stage_features(
        cands, t["listings"], master, t["watches"], t["bids"], period, labels if labelled else labels.where("false")
    )
    return rows.join(item_scores.select("auction_id", F.col("score").alias("item_score")), "auction_id", "left")


def _fit_ranker(train_stage: DataFrame, features: list[str] = A.RANK_FEATURES) -> PipelineModel:
    """Boosted ranker of all members, with the number of trees that ranks best for a fifth of them when the others train."""
    fit = lambda pairs, trees: M.fit_boosted_regressor(
        A.with_relevance(pairs), None, features, "label", weight="weight", step_size=0.01, max_depth=6, max_iter=trees, seed=1
    )
    judging = F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0
    counts = range(RANKER_STEP, RANKER_ROUNDS + 1, RANKER_STEP)
    keep = ["user_id", "auction_id", "watch_actioned", "bid_actioned"]
    scored = M.scores_by_trees(fit(train_stage.where(~judging), RANKER_ROUNDS), train_stage.where(judging), features, counts, keep)
    by_count = ndcg_by_column(scored, [f"after_{n}" for n in counts])
    best = max(counts, key=lambda n: by_count.get(f"after_{n}", 0.0))
    report("ranker", trees=best, mean_ndcg=by_count.get(f"after_{best}"))
    return fit(train_stage, best)


def ndcg_by_column(pairs: DataFrame, scores: list[str], k: int = 20) -> dict[str, float]:
    """Mean NDCG@k over members of the lists that each of several score columns makes of the same labelled pairs."""
    packed = F.array(*[F.struct(F.lit(c).alias("by"), F.col(c).alias("score")) for c in scores])
    long = pairs.select("user_id", "auction_id", "watch_actioned", "bid_actioned", F.inline(packed))
    # Each member is judged once per score column.
    long = long.withColumn("user_id", F.struct("by", "user_id"))
    ndcg = metrics.ndcg_per_user(_rank(long, k), long.where("watch_actioned + bid_actioned > 0"))
    return {r[0]: r[1] for r in ndcg.groupBy("user_id.by").agg(F.avg("ndcg")).collect()}


def _rank(scored: DataFrame, k: int | None = None) -> DataFrame:
    return ranking.rank_within(scored, "user_id", [F.col("score").desc(), F.col("auction_id").asc()], k)


def ranker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pointwise boosted ranker trained on the training week, scoring every validation-week candidate."""
    t = inputs(spark, data_dir, *DIMENSIONS, "watches", "bids")
    base = run_dir(spark, "ranker_scores")
    train = write_once(lambda: _rank_frames(t, TRAINING), spark, f"{base}/pairs_train")
    valid = write_once(lambda: _rank_frames(t, VALIDATION), spark, f"{base}/pairs_valid")
    model = _fit_ranker(train)
    scored = M.predict_value(model, valid, A.RANK_FEATURES, ["user_id", "auction_id"])
    ranked = write_parquet(_rank(scored), f"{base}/scores")
    labels = A.action_labels(t["watches"], t["bids"], VALIDATION)
    model_ndcg = metrics.mean_ndcg(metrics.ndcg_per_user(ranked.where("rank < 20"), labels)).first()
    base_lists = _rank(valid.select("user_id", "auction_id", F.col("watch_user_auction_cnt").alias("score")), 20)
    base_ndcg = metrics.mean_ndcg(metrics.ndcg_per_user(base_lists, labels)).first()
    report("ranker_scores", mean_ndcg=model_ndcg["mean_ndcg"], watch_count_ndcg=base_ndcg["mean_ndcg"])
    return ranked.select("user_id", "auction_id", "score", "rank")


def ranker_ndcg_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ranker helps: its mean NDCG@20 and the popularity rule's, by the size of members' history."""
    t = inputs(spark, data_dir, *DIMENSIONS, "watches", "bids")
    scored = ranker_scores(spark, data_dir).select("user_id", "auction_id", "score")
    members = A.target_users(t["watches"], t["bids"], VALIDATION)
    pool = ranking.top_pool(scored.groupBy("auction_id").agg(F.avg("score").alias("score")), "auction_id", "score", 40)
    labels = A.action_labels(t["watches"], t["bids"], VALIDATION)
    ndcg = lambda lists, name: metrics.ndcg_per_user(lists, labels).withColumnRenamed("ndcg", name)
    learned = ndcg(ranking.recommend_top_k(scored, members, pool, 20), "ranker")
    popular = ndcg(popularity_lists(t, VALIDATION, members), "popularity")
    events = A.cut_watches(t["watches"], VALIDATION).select("user_id").union(A.cut_bids(t["bids"], VALIDATION).select("user_id"))
    return A.by_activity(members.join(learned, "user_id").join(popular, "user_id"), events)


# --------------------------------------------------------------------------- cascade


def recommend_at(spark: SparkSession, data_dir: str, out_dir: str, period: Period = SUBMISSION) -> DataFrame:
    """The whole cascade, restartable: every stage is written under ``out_dir`` and reused if complete.

    Stages: listing master; snapshot of the events up to the cutoff; item-stage features; item scores of the validation
    week and of ``period``; ranking pairs of the validation week (which ends at
    the cutoff of the submission period) and of the target members; ranker
    scores; the final 20-listing lists, backfilled from the 40 listings with
    the highest mean score.  Item scores choose the shortlist that every member
    gets as candidates, and are a feature of the ranker.
    """
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS, "target_members")
    master = write_once(lambda: _master(t), spark, f"{out_dir}/master")

    # What is known at the cutoff; the stages that serve the target members read no event but these.
    snapshot = write_once(lambda: A.period_snapshot(t["watches"], t["bids"], master, period), spark, f"{out_dir}/snapshot")
    events = lambda kind: snapshot.where(F.col("kind") == kind).select("user_id", "auction_id", "ts")
    past = t | {"watches": events("watch"), "bids": events("bid")}

    def items(name: str, week: Period) -> DataFrame:
        logs = past if name == "serve" else t
        stage = lambda: A.item_stage_features(t["listings"], master, logs["watches"], logs["bids"], t["sold"], week)
        return write_once(stage, spark, f"{out_dir}/items_{name}")

    items_train, items_valid, items_now = items("train", TRAINING), items("valid", VALIDATION), items("serve", period)

    def item_scores() -> DataFrame:
        model = M.fit_boosted_classifier(items_train, items_valid, ITEM_FEATURES, "watch_actioned")
        both = items_valid.withColumn("week", F.lit("valid")).unionByName(items_now.withColumn("week", F.lit("serve")))
        return M.predict_probability(model, both, ITEM_FEATURES, M.MISSING, ["week", "auction_id"])

    scored_items = write_once(item_scores, spark, f"{out_dir}/item_scores")
    users = t["target_members"].select("user_id")

    def pairs(name: str, week: Period, members: DataFrame, labelled: bool) -> DataFrame:
        scores = scored_items.where(F.col("week") == name).drop("week")
        logs = past if name == "serve" else t
        return write_once(lambda: _cascade_pairs(logs, master, week, scores, members, labelled), spark, f"{out_dir}/pairs_{name}")

    pairs_valid = pairs("valid", VALIDATION, A.target_users(t["watches"], t["bids"], VALIDATION), True)
    pairs_now = pairs("serve", period, users, False)

    def pair_scores() -> DataFrame:
        model = _fit_ranker(pairs_valid, CASCADE_FEATURES)
        return M.predict_value(model, pairs_now, CASCADE_FEATURES, ["user_id", "auction_id"])

    scored = write_once(pair_scores, spark, f"{out_dir}/pair_scores")
    pool = ranking.top_pool(scored.groupBy("auction_id").agg(F.avg("score").alias("score")), "auction_id", "score", 40)
    lists = write_once(lambda: ranking.recommend_top_k(scored, users, pool, 20), spark, f"{out_dir}/lists")
    if completed_attempt(spark, f"{out_dir}/lists_csv") is None:
        write_csv(lists.orderBy("user_id", "rank"), f"{out_dir}/lists_csv/attempt-{uuid.uuid4().hex}")

    labels = A.action_labels(t["watches"], t["bids"], period)
    truth = labels.join(users, "user_id", "left_semi")
    model_ndcg = metrics.ndcg_per_user(lists, truth).join(users, "user_id", "left_semi")
    pop = popularity_lists(t, period, users)
    pop_ndcg = metrics.ndcg_per_user(pop, truth).join(users, "user_id", "left_semi")
    report("recommend", mean_ndcg=metrics.mean_ndcg(model_ndcg).first()["mean_ndcg"],
           popularity_ndcg=metrics.mean_ndcg(pop_ndcg).first()["mean_ndcg"])
    return lists.select("user_id", "auction_id", "rank", "score")


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-listing lists for every target member for the submission week."""
    return recommend_at(spark, data_dir, f"{run_dir(spark, 'recommend')}/stages")


# Watches up to the cutoff that share these keys with a pair of member and listing.
GRID_COUNTS = {
    "user_watch_cnt": ["user_id"],
    "user_auction_watch_cnt": ["user_id", "auction_id"],
    "user_product_watch_cnt": ["user_id", "product_id"],
    "user_brand_watch_cnt": ["user_id", "brand_id"],
    "user_class_watch_cnt": ["user_id", "class_id"],
    "auction_watch_cnt": ["auction_id"],
    "product_watch_cnt": ["product_id"],
}
GRID_FEATURES = ["item_score", "watch_30d_auction_cnt", *GRID_COUNTS, "brand_share", "class_share"]


def _labelled_grid(t: dict[str, DataFrame], period: Period, items: DataFrame) -> DataFrame:
    """Every member active in the label week with every listing of ``items``, a bounded shortlist.

    A pair has its labels (0 without an action), the columns of ``items``, and
    watch counts and shares up to the cutoff.
    """
    users = A.target_users(t["watches"], t["bids"], period)
    grid = _member_grid(users, items)
    grid = grid.join(A.action_labels(t["watches"], t["bids"], period), ["user_id", "auction_id"], "left")
    attrs = _master(t).select("auction_id", "product_id", "brand_id", "class_id")
    grid = grid.join(attrs, "auction_id", "left")
    w_pairs, _ = A.history_pairs(t["watches"], t["bids"], t["listings"], period)
    per_pair = w_pairs.select("user_id", "auction_id", F.col("w").alias("n")).join(attrs, "auction_id", "left")

    grid = add_key_set_counts(grid, per_pair, GRID_COUNTS, F.col("n"))
    shares = [
        F.coalesce(safe_ratio(f"user_{k}_watch_cnt", "user_watch_cnt"), F.lit(0.0)).alias(f"{k}_share") for k in ("brand", "class")
    ]
    labels = [F.coalesce(c, F.lit(0)).alias(c) for c in ("watch_actioned", "bid_actioned")]
    return grid.select("user_id", "auction_id", *labels, *[c for c in items.columns if c != "auction_id"], *GRID_COUNTS, *shares)


def grid_stage_features(spark: SparkSession, data_dir: str, shortlist: int = 50) -> DataFrame:
    """Stage two: labelled members x the item model's shortlist, with watch counts and shares.

    The shortlist is the ``shortlist`` best-scored active listings; the output
    has that many rows per member and is written in member shards.
    """
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    base = run_dir(spark, "grid_stage_features")
    train, valid = _item_frames(spark, data_dir, base)
    model = M.fit_boosted_classifier(train, valid, ITEM_FEATURES, "watch_actioned")
    scores = M.predict_probability(model, valid, ITEM_FEATURES, M.MISSING, ["auction_id"])
    top = ranking.top_pool(scores, "auction_id", "score", shortlist).withColumnRenamed("score", "item_score")
    out = _labelled_grid(t, VALIDATION, top)
    return write_user_shards(out, f"{base}/grid").select(*out.columns)


def cascade_candidates(spark: SparkSession, data_dir: str, shortlist: int = 50, best: int = 20) -> DataFrame:
    """Candidates for the final ranking: each member's best shortlisted listings and unsold ones of known products.

    A model trained on the labelled grid of the week before ranks the grid.
    That week's item scores come from a model of one more week before, so in
    both grids no score has seen the labels of its own week.
    """
    t = inputs(spark, data_dir, *DIMENSIONS, *LOGS)
    base = run_dir(spark, "cascade_candidates")
    train, valid = _item_frames(spark, data_dir, base)
    before = write_once(lambda: _item_stage(t, BEFORE_TRAINING), spark, f"{base}/items_before")

    def grid(name: str, period: Period, model, items: DataFrame) -> DataFrame:
        keep = ["auction_id", "watch_30d_auction_cnt"]
        scores = M.predict_probability(model, items, ITEM_FEATURES, M.MISSING, keep).withColumnRenamed("score", "item_score")
        top = ranking.top_pool(scores, "auction_id", "item_score", shortlist)
        return write_parquet(_labelled_grid(t, period, top), f"{base}/grid_{name}")

    past = grid("train", TRAINING, M.fit_boosted_classifier(before, None, ITEM_FEATURES, "watch_actioned"), train)
    now = grid("valid", VALIDATION, M.fit_boosted_classifier(train, valid, ITEM_FEATURES, "watch_actioned"), valid)
    ranker = M.fit_boosted_classifier(past, None, GRID_FEATURES, "watch_actioned", step_size=0.1, max_depth=5, max_iter=30)
    scored = M.predict_probability(ranker, now, GRID_FEATURES, M.MISSING, ["user_id", "auction_id", "watch_30d_auction_cnt"])
    order = [F.col("score").desc(), F.col("watch_30d_auction_cnt").desc(), F.col("auction_id").asc()]
    ranked = write_parquet(ranking.rank_within(scored, "user_id", order, best), f"{base}/grid_ranked")

    labels = A.action_labels(t["watches"], t["bids"], VALIDATION)
    known = A.same_product_candidates(t["listings"], t["watches"], t["bids"], VALIDATION)
    out = write_parquet(A.cascade_candidates(ranked, known, t["sold"], labels, VALIDATION), f"{base}/candidates")
    watched = labels.where("watch_actioned = 1")
    popular = ranking.top_pool(valid, "auction_id", "watch_30d_auction_cnt", best)
    report("cascade_candidates", watched_in_grid=out.where("from_grid = 1 AND watch_actioned = 1").count(),
           watched_in_popular=watched.join(F.broadcast(popular.select("auction_id")), "auction_id", "left_semi").count())
    return out


# --------------------------------------------------------------------------- retail forecaster

HOLDOUT_START = date(2021, 10, 1)
HORIZON_START = date(2021, 10, 29)


def _demand_predictions(
    features: DataFrame, valid_first: date, test_first: date, test_last: date, out_dir: str, patience: int = 50
) -> DataFrame:
    """Daily demand predicted for the days from ``valid_first`` on, learnt from the days before.

    The days up to ``test_first`` settle the number of trees.  Demand features
    lie at least a horizon back, so no prediction of the last days reads them.
    """
    rows = M.clean_features(R.time_split(features, valid_first, test_first, test_last), R.MODEL_FEATURES, M.MISSING)
    found = boosted_predictions(rows, R.MODEL_FEATURES, "demand", ["id", "date"], out_dir, patience=patience, seed=236)
    return found.withColumn("prediction", F.greatest(F.coalesce("prediction", F.lit(0.0)), F.lit(0.0)))


def _stored_features(t: dict[str, DataFrame], base: str) -> DataFrame:
    build = lambda: R.build_features(t["store_sales"], t["calendar"], t["item_prices"], t["forecast_template"])
    return write_once(build, t["store_sales"].sparkSession, f"{base}/features")


def _window_predictions(t: dict[str, DataFrame], features: DataFrame, ends: list[int], base: str, patience: int) -> DataFrame:
    """Predictions of the ``HORIZON`` days up to each day of ``ends``, by a model that knows the days before them only."""
    wanted = {e - back for e in ends for back in (2 * R.HORIZON - 1, R.HORIZON - 1, 0)}
    days = R.calendar_days(t["calendar"]).where(F.col("day_num").isin(*wanted)).select("day_num", "date").collect()
    dates = {r["day_num"]: r["date"] for r in days}

    def window(end: int) -> DataFrame:
        valid_first, test_first = dates[end - 2 * R.HORIZON + 1], dates[end - R.HORIZON + 1]
        found = _demand_predictions(features, valid_first, test_first, dates[end], f"{base}/window-{end}", patience)
        return found.where("fold = 'test'").select(F.lit(end).alias("window_end"), "id", "date", "demand", "prediction")

    # Each tree is a row of short jobs, so the windows' models are grown at the same time.
    with ThreadPool(len(ends)) as pool:
        parts = pool.map(inheritable_thread_target(features.sparkSession)(window), ends)
    return write_once(lambda: reduce(DataFrame.unionByName, parts), features.sparkSession, f"{base}/predictions")


def retail_forecast_backtest_at(spark: SparkSession, data_dir: str, out_dir: str, patience: int = 50) -> DataFrame:
    """Error of the boosted-tree forecast and of the 30-day mean over the last four 28-day windows.

    Features, each step of each window's trees and the predictions are stored
    under ``out_dir``, where a restart goes on.
    """
    t = inputs(spark, data_dir, "store_sales", "calendar", "item_prices", "forecast_template")
    last = len(R.day_columns(t["store_sales"]))
    ends = [last - R.HORIZON * k for k in (3, 2, 1, 0)]
    predicted = _window_predictions(t, _stored_features(t, out_dir), ends, out_dir, patience)
    errors = metrics.rmse(predicted, "demand", "prediction", ["window_end"])
    naive = R.backtest_errors(t["store_sales"], ends).select("window_end", F.col("rmse").alias("naive_rmse"))
    return errors.join(naive, "window_end").select("window_end", "rmse", "naive_rmse", "n_points")


def retail_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would the forecaster have beaten the 30-day mean in the last four months?"""
    return retail_forecast_backtest_at(spark, data_dir, run_dir(spark, "retail_forecast_backtest"))


def forecast_hierarchy_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled error of the boosted-tree forecast and of the 30-day mean at every level of the sales hierarchy."""
    t = inputs(spark, data_dir, "store_sales", "calendar", "item_prices", "forecast_template")
    base = run_dir(spark, "forecast_hierarchy_error")
    features = _stored_features(t, base)
    last = len(R.day_columns(t["store_sales"]))
    predicted = _window_predictions(t, features, [last], base, 50)
    first = predicted.agg(F.min("date")).first()[0]
    return hierarchy.hierarchy_errors(features.where("part = 'train'"), predicted.select("id", "date", "prediction"), first)


def retail_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree demand forecast for the first horizon, in the template's wide form.

    Trains on history before ``HOLDOUT_START``, grows trees as long as they help on
    the 28-day hold-out that follows, reports its RMSE next to the 30-day-mean
    rule, and writes the forecast file (validation rows, then the untouched
    evaluation rows).
    """
    t = inputs(spark, data_dir, "store_sales", "calendar", "item_prices", "forecast_template")
    base = run_dir(spark, "retail_forecast")
    feats = _stored_features(t, base)
    last_day = feats.agg(F.max("date")).first()[0]
    predicted = _demand_predictions(feats, HOLDOUT_START, HORIZON_START, last_day, f"{base}/trees")
    hold_rmse = metrics.rmse(predicted.where("fold = 'valid'"), "demand", "prediction").first()
    naive = R.backtest_errors(t["store_sales"], [len(R.day_columns(t["store_sales"]))]).first()
    report("retail_forecast", holdout_rmse=hold_rmse["rmse"], naive_rmse=naive["rmse"])

    pred = predicted.where("fold = 'test'").select("id", "date", F.col("prediction").alias("score"))
    steps = pred.withColumn("step", F.row_number().over(Window.partitionBy("id").orderBy("date")))
    wide = pivot_steps(steps, "id", "step", "score", R.HORIZON)
    template = t["forecast_template"]
    fcols = [f"F{k}" for k in range(1, R.HORIZON + 1)]
    val = template.where(F.col("id").endswith("_validation")).select("id").join(wide, "id", "left")
    val = val.select("id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in fcols]).withColumn("_order", F.lit(0))
    ev = template.where(~F.col("id").endswith("_validation")).select(
        "id", *[F.col(c).cast("double").alias(c) for c in fcols]
    ).withColumn("_order", F.lit(1))
    out = val.unionByName(ev)
    stored = write_parquet(out, f"{base}/forecast")
    write_csv(stored.orderBy("_order", "id").drop("_order"), f"{base}/forecast_csv")
    return stored.drop("_order")
