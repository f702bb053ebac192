"""The demand forecaster: errors by hand, no look at later days, and better than the 30-day mean."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from mercato.jobs import models
from mercato.jobs.common import inputs

FIRST = date(2024, 3, 1)
TABLES = ("store_sales", "calendar", "item_prices", "forecast_template")


def test_later_demand_changes_no_prediction(spark, sf0001, scratch):
    t = inputs(spark, sf0001, *TABLES)
    later = {f"d_{k}": F.lit(99 + k) for k in range(917, 1001)}
    found = []
    for name, sales in (("as-is", t["store_sales"]), ("changed", t["store_sales"].withColumns(later))):
        tables = t | {"store_sales": sales}
        features = models._stored_features(tables, f"{scratch}/{name}")
        found.append(models._window_predictions(tables, features, [944], f"{scratch}/{name}", 10).drop("demand"))
    assert found[0].count() > 0 and found[0].exceptAll(found[1]).isEmpty()


def test_better_than_the_mean_over_four_windows(spark, sf001, scratch):
    rows = models.retail_forecast_backtest_at(spark, sf001, scratch, patience=20).collect()
    assert [r.window_end for r in sorted(rows, key=lambda r: r.window_end)] == [916, 944, 972, 1000]
    total = lambda name: sum(getattr(r, name) ** 2 * r.n_points for r in rows)
    assert total("rmse") <= total("naive_rmse")


def test_forecast_file_and_hold_out(spark, sf001, monkeypatch):
    reported = {}
    monkeypatch.setattr(models, "report", lambda job, **figures: reported.update(figures))
    rows = {r.id: r for r in models.retail_forecast(spark, sf001).collect()}
    assert reported["holdout_rmse"] <= 1.02 * reported["naive_rmse"]
    template = inputs(spark, sf001, "forecast_template")["forecast_template"]
    assert set(rows) == {r.id for r in template.select("id").collect()}
    steps = [f"F{k}" for k in range(1, 29)]
    sold = 0
    for key, row in rows.items():
        values = [row[s] for s in steps]
        assert all(v >= 0 for v in values) and (key.endswith("_validation") or not any(values))
        sold += any(values)
    assert sold > 0.9 * sum(key.endswith("_validation") for key in rows)
