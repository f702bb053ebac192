"""Table-level helpers on small made-up frames."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from mercato.operators.joins import prefixed_join


def test_joined_features_get_a_prefix_or_fail(spark):
    rows = spark.createDataFrame([(1, 5), (2, 6)], "k int, n int")
    features = spark.createDataFrame([(1, 7)], "k int, n int")
    found = prefixed_join(rows, features, ["k"], "item").orderBy("k").collect()
    assert [(r.k, r.n, r.item_n) for r in found] == [(1, 5, 7), (2, 6, None)]
    with pytest.raises(ValueError, match="item_n"):
        prefixed_join(rows.withColumn("item_n", F.lit(0)), features, ["k"], "item")
