"""Jobs on the small tables with nulls, repeated rows and repeated keys keep their keys unique."""

import pytest

from mercato.jobs import auction, profile, retail

KEYED = [
    (retail.retail_panel, ["id", "date"]),
    (retail.retail_features, ["id", "date"]),
    (retail.category_codes, ["column_name", "value"]),
    (retail.naive_forecast, ["id"]),
    (retail.seasonal_profile, ["id", "grain", "value"]),
    (retail.daily_group_totals, ["grain", "group_id", "date"]),
    (retail.log_price_histogram, ["cat_id", "bin"]),
    (auction.auction_master, ["auction_id"]),
    (auction.action_labels, ["user_id", "auction_id"]),
    (auction.item_stage_features, ["auction_id"]),
    (auction.rank_stage_features, ["user_id", "auction_id"]),
    (auction.training_candidates, ["user_id", "auction_id"]),
    (auction.member_profile, ["user_id"]),
    (auction.popularity_recommend, ["user_id", "auction_id"]),
    (auction.popularity_ndcg_per_user, ["user_id"]),
    (auction.item_popularity_roc, ["threshold"]),
    (auction.target_encode_oof, ["auction_id"]),
    (profile.input_quality_report, ["table_name", "column_name"]),
]


@pytest.mark.parametrize("job,key", KEYED, ids=[j.__name__ for j, _ in KEYED])
def test_keys_are_unique_on_odd_inputs(spark, odd_dir, job, key):
    df = job(spark, odd_dir)
    n = df.count()
    assert df.select(*key).distinct().count() == n


def test_panel_is_gap_free_on_odd_inputs(spark, odd_dir):
    panel = retail.retail_panel(spark, odd_dir)
    per_series = panel.groupBy("id").count().select("count").distinct().collect()
    assert [r[0] for r in per_series] == [1028]


def test_ndcg_lies_in_unit_interval(spark, odd_dir):
    vals = [r.ndcg for r in auction.popularity_ndcg_per_user(spark, odd_dir).collect()]
    assert all(0.0 <= v <= 1.0 for v in vals)


def test_grid_is_bounded_per_member_with_shares_in_unit_interval(spark, sf0001):
    from mercato.jobs import models

    grid = models.grid_stage_features(spark, sf0001, shortlist=10)
    per_member = [r["count"] for r in grid.groupBy("user_id").count().collect()]
    assert per_member and max(per_member) <= 10
    assert grid.select("user_id", "auction_id").distinct().count() == grid.count()
    shares = grid.select("brand_share", "class_share").collect()
    assert all(0.0 <= r.brand_share <= 1.0 and 0.0 <= r.class_share <= 1.0 for r in shares)
