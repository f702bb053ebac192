"""Item and pair features of a handful of made-up listings, worked out by hand."""

import datetime as dt
import re

import pytest

from mercato.jobs import auction
from mercato.plans import auction as A
from mercato.sources import schemas


def day(month, d):
    return dt.datetime(2023, month, d)


@pytest.fixture(scope="module")
def t(spark):
    def listing(i, product, genre, brand, price, created):
        return (i, product, genre, brand, None, None, price, 1, created, None, None)

    tables = {
        "listings": ([
            listing(1, 10, 1, 7, 100.0, day(12, 1)),
            listing(2, 10, 99, None, 50.0, day(12, 20)),  # genre without a class, no brand, created after the cutoff
            listing(3, 10, 1, 7, 900.0, day(12, 26)),  # created after the label week
            listing(4, 11, 1, 7, 300.0, day(1, 1)),  # last watched in October
        ], schemas.LISTINGS),
        "genres": ([(1, 5, 50)], schemas.GENRES),
        "item_classes": ([(5, 500)], schemas.ITEM_CLASSES),
        "brands": ([(7, "b", day(1, 1), None)], schemas.BRANDS),
        "watches": ([
            (1, 1, day(12, 18)),  # at the cutoff: history and label
            (2, 1, day(12, 10)), (1, 4, day(10, 1)), (1, 3, day(12, 17)), (1, 2, day(12, 21)), (1, 1, None),
        ], schemas.WATCHES),
        "bids": ([(1, 1, day(12, 15))], schemas.BIDS),
        "sold": ([(4, day(12, 19))], schemas.SOLD),
    }
    out = {name: spark.createDataFrame(*rows) for name, rows in tables.items()}
    return out | {"master": A.auction_master(out["listings"], out["genres"], out["item_classes"], out["brands"])}


def has(row, **want):
    assert {k: row[k] for k in want} == want


def test_item_features(t):
    rows = A.item_stage_features(t["listings"], t["master"], t["watches"], t["bids"], t["sold"], A.VALIDATION).collect()
    items = {r.auction_id: r for r in rows}
    assert set(items) == {1, 2}
    has(items[1], watch_actioned=1, bid_actioned=0, brand_mean_price=100.0, inv_rate_to_brand_price=1.0,
        watch_auction_cnt=2, watch_product_cnt=2, watch_brand_cnt=3, watch_class_cnt=3, watch_line_cnt=0,
        watch_30d_brand_cnt=2, bid_auction_cnt=1, elapsed_days=24, watch_first_age_days=8, bid_first_age_days=3)
    has(items[2], watch_actioned=1, bid_actioned=0, brand_mean_price=0.0, inv_rate_to_brand_price=0.0,
        watch_auction_cnt=0, watch_product_cnt=2, watch_brand_cnt=0, watch_class_cnt=0,
        elapsed_days=5, watch_first_age_days=0, bid_first_age_days=0)


def test_pair_features(spark, t):
    pairs = spark.createDataFrame([(1, 1), (3, 2)], "user_id long, auction_id long")
    stage = A.rank_stage_features(pairs, t["listings"], t["master"], t["watches"], t["bids"], A.VALIDATION)
    rows = {r.user_id: r for r in stage.collect()}
    has(rows[1], watch_actioned=1, bid_actioned=0, watch_auction_cnt=2, watch_user_auction_cnt=1, bid_user_auction_cnt=1,
        watch_brand_cnt=3, watch_user_brand_cnt=2, watch_class_cnt=3, watch_user_class_cnt=2, watch_product_cnt=2,
        watch_user_product_cnt=1, user_watch_cnt=2, user_price_mean=200.0, user_price_ratio=2.0, listing_age_days=17,
        user_last_watch_days=0, item_last_watch_days=0, brand_share=1.0, price_rate_to_brand=0.5, price_rate_to_class=0.5)
    has(rows[3], watch_actioned=0, bid_actioned=0, watch_auction_cnt=0, watch_product_cnt=2, user_watch_cnt=0,
        user_last_watch_days=999, listing_age_days=-2, brand_share=0.0, price_rate_to_brand=None, price_rate_to_class=1.0)


def test_cascade_pairs_come_once_and_leave_out_sold_listings(spark, t):
    # listing 4 sold after the cutoff, so it stays; 1 is made to have sold before it
    sold = t["sold"].union(spark.createDataFrame([(1, day(12, 11)), (1, day(12, 11))], schemas.SOLD))
    ranked = spark.createDataFrame([(1, 1), (1, 2)], "user_id long, auction_id long")
    known = spark.createDataFrame([(1, 1), (1, 2), (1, 4), (2, 1)], "user_id long, auction_id long")
    labels = A.action_labels(t["watches"], t["bids"], A.VALIDATION)
    got = A.cascade_candidates(ranked, known, sold, labels, A.VALIDATION)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, 0, 1, 0), (1, 2, 1, 1, 1, 0), (1, 4, 0, 1, 0, 0)]


def test_snapshot_events_are_written_by_kind_without_a_sort(spark, t, monkeypatch):
    written = []
    write = auction.write_parquet
    monkeypatch.setattr(auction, "inputs", lambda *_: t)
    monkeypatch.setattr(auction, "write_parquet", lambda df, path, by=(): (written.append(by), write(df, path, by))[1])
    found = auction.period_snapshot(spark, "")
    expected = A.period_snapshot(t["watches"], t["bids"], auction._master(t), A.VALIDATION)
    assert found.columns == expected.columns and found.exceptAll(expected).isEmpty() and found.count() == expected.count() > 0
    assert not any(written)


def test_pairs_are_not_dealt_out_again_for_each_key_of_a_member(spark, t):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = auction._rank_stage(t, A.VALIDATION)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"hashpartitioning\(user_id#\d+L?, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, (brand|class)_id", plan)
