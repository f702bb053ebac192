"""Hand-worked cases for the metric, ranking, join, window and type operators."""

import datetime as dt
import math

import pytest

from mercato.functions import date_parts, elapsed_days
from mercato.operators.joins import anti_join_distinct, validated_join
from mercato.operators.profile import integer_profile
from mercato.plans import auction as A


def dcg(rels):
    return sum((2**r - 1) / math.log2(i + 2) for i, r in enumerate(rels))


def test_anti_join_matches_null_keys_and_deduplicates(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    right = spark.createDataFrame([(2,), (None,)], "k long")
    assert [r.k for r in anti_join_distinct(left, right, ["k"]).collect()] == [1]


def test_validated_join_fails_on_repeated_keys(spark):
    left = spark.createDataFrame([("d_1", 1), ("d_1", 2)], "d string, v int")
    right = spark.createDataFrame([("d_1", "x")], "d string, w string")
    with pytest.raises(ValueError):
        validated_join(left, right, ["d"])


def test_narrowest_type_strictly_contains_the_range(spark):
    df = spark.createDataFrame([(0, 0, -128), (126, 127, 0)], "a int, b int, c int")
    got = {r.column_name: r.narrow_type for r in integer_profile(df, "t").collect()}
    assert got == {"a": "tinyint", "b": "smallint", "c": "smallint"}


def test_days_are_floored(spark):
    cutoff = dt.datetime(2023, 12, 18)
    df = spark.createDataFrame(
        [(cutoff - dt.timedelta(hours=1),), (cutoff + dt.timedelta(hours=1),)], "ts timestamp_ntz"
    )
    got = [r.d for r in df.select(elapsed_days("ts", A.ts_literal("2023-12-18 00:00:00")).alias("d")).collect()]
    assert got == [0, -1]


def test_event_at_cutoff_is_history_and_label(spark):
    ts = dt.datetime(2023, 12, 18)
    watches = spark.createDataFrame([(1, 7, ts)], "user_id long, auction_id long, ts timestamp_ntz")
    bids = spark.createDataFrame([], "user_id long, auction_id long, ts timestamp_ntz")
    assert A.cut_watches(watches, A.VALIDATION).count() == 1
    assert A.action_labels(watches, bids, A.VALIDATION).count() == 1


def _series(spark, values, col="demand", dtype="int"):
    start = dt.date(2020, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"id string, date date, {col} {dtype}")


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 3),)], "date date")
    r = df.select(*[c.alias(n) for n, c in date_parts("date").items()]).first()
    assert (r.year, r.week, r.dayofweek) == (2016, 53, 6)


def test_ranking_table_labels_and_weights(spark):
    stage = spark.createDataFrame(
        [(1, 1, 0, 0), (1, 2, 1, 0), (1, 3, 0, 1), (1, 4, 1, 1)],
        "user_id long, auction_id long, watch_actioned int, bid_actioned int",
    )
    rows = A.ranking_training_table(stage).collect()
    assert [r.label for r in rows] == [0, 1, 1, 1]
    assert [r.weight for r in rows] == [1, 1, 2, 2]
    assert {r.group_size for r in rows} == {4}


def test_month_before_label_end_keeps_time_and_clamps(spark):
    # made-up listings around a label end of 2024-03-31 12:00; one month earlier is 2024-02-29 12:00
    period = A.Period("2024-03-30 12:00:00", "2024-03-31 12:00:00")
    listings = spark.createDataFrame(
        [(1, dt.datetime(2024, 2, 29, 13)), (2, dt.datetime(2024, 2, 29, 11))], "auction_id long, created_at timestamp_ntz"
    )
    empty = spark.createDataFrame([], "user_id long, auction_id long, ts timestamp_ntz")
    sold = spark.createDataFrame([], "auction_id long, ts timestamp_ntz")
    assert [r.auction_id for r in A.active_items(listings, empty, sold, period).collect()] == [1]
