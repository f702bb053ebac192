"""Demand quantiles: against numpy, blind to later sales, and no worse than those of the last 30 days."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.jobs import retail as jobs
from mercato.plans import demand_ranges as D
from mercato.plans import retail
from mercato.sources.tables import read_table

P = np.array(list(D.QUANTILES.values()))


def loss(q, y):
    return np.maximum(P * (y[:, None] - q), (P - 1) * (y[:, None] - q)).sum()


def test_quantiles_and_loss_equal_numpy(spark):
    rows = [(1, [3, None, 0, 7, 1], [2, None, 9]), (2, [None], [1]), (3, [], []), (4, [5], [5])]
    df = spark.createDataFrame(rows, "id int, cells array<int>, actual array<int>")
    got = D.with_quantiles(df, "cells").withColumn("loss", D.quantile_loss("quantiles", "actual")).collect()
    for r in got:
        known = [x for x in r.cells if x is not None]
        want = np.quantile(known, P) if known else np.zeros(len(P))
        assert r.quantiles == pytest.approx(list(want))
        assert r.loss == pytest.approx(loss(want, np.array([y for y in r.actual if y is not None], float)))


def test_later_sales_change_nothing(spark):
    rng = np.random.default_rng(1)
    rows = [(str(i), rng.poisson(i + 1, D.DAYS_READ + 28).tolist()) for i in range(5)]
    series = spark.createDataFrame(rows, "id string, cells array<int>")
    later = series.withColumn("cells", F.transform("cells", lambda x, i: F.when(i < D.DAYS_READ, x).otherwise(99)))
    first, second = (sorted(D.demand_ranges(df, D.DAYS_READ).collect()) for df in (series, later))
    assert first == second


def test_forecast_is_ordered_and_no_worse_than_the_last_30_days(spark, sf001):
    got = jobs.demand_quantile_forecast(spark, sf001)
    sales = retail.distinct_series(read_table(spark, sf001, "store_sales")).select("id", "cells").collect()
    assert got.count() == got.select("id", "date").distinct().count() == 56 * len(sales)
    held = {}
    for r in got.where("part = 'holdout'").orderBy("id", "date").collect():
        held.setdefault(r.id, r[3:])
    ours = plain = 0.0
    for r in sales:
        y = np.array([c for c in r.cells[-28:] if c is not None], float)
        past = [c for c in r.cells[-58:-28] if c is not None]
        q = np.array(held[r.id])
        assert (np.diff(q) >= 0).all() and q[0] >= 0
        ours += loss(q, y)
        plain += loss(np.quantile(past, P) if past else np.zeros(len(P)), y)
    assert ours <= plain
