"""Boosted models keep many rounds and beat the plain rules they replace."""

from pyspark.sql import functions as F

from mercato.jobs import models as jobs
from mercato.plans import auction


def _largest_method(df):
    """Bytes of the largest method that Spark generates for ``df``."""
    debug = getattr(df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package$")
    parts = getattr(debug, "MODULE$").codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size()))


def _numbers(spark, names):
    return spark.range(9).select(*[F.when(F.col("id") > k, F.col("id")).alias(c) for k, c in enumerate(names)]).localCheckpoint()


def test_mean_ndcg_by_activity(spark):
    users = spark.createDataFrame([(1, 1.0, 0.0), (2, 0.5, 1.0), (3, 0.0, 0.5), (4, 0.25, 0.25)], "user_id bigint, ranker double, popularity double")
    events = spark.createDataFrame([(1,)] * 50 + [(2,)] * 49 + [(3,)], "user_id bigint")
    found = auction.by_activity(users, events).orderBy("activity").collect()
    assert [tuple(r) for r in found] == [("heavy", 1, 1.0, 0.0), ("light", 2, 0.25, 0.75), ("none", 1, 0.25, 0.25)]


def test_ranked_grid_finds_watched_pairs_about_as_often_as_popular_listings_or_better(spark, sf001, scratch):
    out = jobs.cascade_candidates(spark, sf001)
    assert out.count() == out.select("user_id", "auction_id").distinct().count()
    assert out.where("from_grid = 1").groupBy("user_id").count().where("count <> 20").isEmpty()
    _, valid = jobs._item_frames(spark, sf001, scratch)
    popular = valid.orderBy(F.col("watch_30d_auction_cnt").desc(), "auction_id").limit(20).select("auction_id")
    watched = jobs.inputs(spark, sf001, "watches", "bids")
    watched = auction.action_labels(watched["watches"], watched["bids"], auction.VALIDATION).where("watch_actioned = 1")
    found = out.where("from_grid = 1 AND watch_actioned = 1").count()
    assert found >= 0.9 * watched.join(popular, "auction_id", "left_semi").count() > 0


def test_score_column_with_the_better_lists_is_told(spark):
    # Member 1 watched listing 3, member 2 listing 1; only the first column puts them first.
    rows = [(1, 3, 1, 0, 0.9, 0.1), (1, 4, 0, 0, 0.2, 0.8), (2, 1, 1, 0, 0.5, 0.2), (2, 2, 0, 0, 0.1, 0.3)]
    pairs = spark.createDataFrame(rows, "user_id bigint, auction_id bigint, watch_actioned int, bid_actioned int, a double, b double")
    found = jobs.ndcg_by_column(pairs, ["a", "b"])
    assert found["a"] == 1.0 and 0.6 < found["b"] < 0.7


def test_one_importance_per_feature(spark, sf0001):
    found = jobs.feature_importance(spark, sf0001).collect()
    assert sorted(r.feature for r in found) == sorted(jobs.ITEM_FEATURES)
    assert abs(sum(r.importance for r in found) - 1) < 1e-6 and all(r.importance >= 0 for r in found)
