"""Retail jobs: each takes ``(spark, data_dir)`` and returns its result frame.

``data_dir`` holds the inputs as ``{name}.parquet``.  Jobs that store a table
write it under a fresh folder below ``spark.checkpoint.dir`` and return the
frame read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.jobs.common import inputs, report, run_dir
from mercato.operators.joins import broadcast_checked, validated_join
from mercato.plans import demand_ranges, explore, retail
from mercato.sources.sinks import write_csv, write_parquet

RETAIL = ("store_sales", "calendar", "item_prices", "forecast_template")


def sales_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily sales stored once in long form, partitioned by store."""
    t = inputs(spark, data_dir, "store_sales", "calendar")
    long = retail.sales_long(t["store_sales"], t["calendar"])
    return write_parquet(long, f"{run_dir(spark, 'sales_long_form')}/sales_long", ["store_id"])


def retail_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free long panel of history and first horizon, with calendar and prices."""
    t = inputs(spark, data_dir, *RETAIL)
    panel = retail.build_panel(t["store_sales"], t["calendar"], t["item_prices"], t["forecast_template"])
    return write_parquet(panel, f"{run_dir(spark, 'retail_panel')}/panel", ["part"])


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code dictionaries of the nine categorical panel columns."""
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return retail.category_dictionaries(t["store_sales"], t["calendar"])


def retail_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecaster's feature table, stored."""
    t = inputs(spark, data_dir, *RETAIL)
    feats = retail.build_features(t["store_sales"], t["calendar"], t["item_prices"], t["forecast_template"])
    return write_parquet(feats, f"{run_dir(spark, 'retail_features')}/features")


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day-mean forecast in the template's wide form, also written as CSV."""
    t = inputs(spark, data_dir, "store_sales", "forecast_template")
    fc = retail.naive_forecast(t["store_sales"], t["forecast_template"])
    stored = write_parquet(fc, f"{run_dir(spark, 'naive_forecast')}/forecast")
    write_csv(stored, f"{run_dir(spark, 'naive_forecast')}/forecast_csv")
    return stored


def naive_forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the 30-day-mean forecast on the last 28 history days."""
    sales = inputs(spark, data_dir, "store_sales")["store_sales"]
    n_hist = len(retail.day_columns(sales))
    return retail.backtest_errors(sales, [n_hist]).select("rmse", "n_points")


def retail_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin RMSE of the 30-day-mean forecast over the last four 28-day windows."""
    sales = inputs(spark, data_dir, "store_sales")["store_sales"]
    n_hist = len(retail.day_columns(sales))
    ends = [n_hist - retail.HORIZON * k for k in (3, 2, 1, 0)]
    return retail.backtest_errors(sales, ends)


def demand_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of daily demand per series for stock planning: the last 28 days as a hold-out, and the 28 days to come."""
    t = inputs(spark, data_dir, "store_sales", "calendar")
    days = retail.day_columns(t["store_sales"])
    recent = days[-demand_ranges.DAYS_READ :]
    packed = retail.distinct_series(t["store_sales"], recent).select("id", "cells")
    series = write_parquet(packed, f"{run_dir(spark, 'demand_quantile_forecast')}/series")
    dates = broadcast_checked(retail.calendar_days(t["calendar"]).select("day_num", "date"))

    def by_day(forecast: DataFrame, part: str, last_known: int) -> DataFrame:
        ahead = F.sequence(F.lit(last_known + 1), F.lit(last_known + retail.HORIZON))
        values = [F.col("quantiles")[i].alias(q) for i, q in enumerate(demand_ranges.QUANTILES)]
        rows = forecast.select("id", F.explode(ahead).alias("day_num"), F.lit(part).alias("part"), *values)
        return rows.join(dates, "day_num").select("id", "date", "part", *demand_ranges.QUANTILES)

    held = demand_ranges.demand_ranges(series, len(recent) - retail.HORIZON)
    actual = series.select("id", F.slice("cells", -retail.HORIZON, retail.HORIZON).alias("actual"))
    loss = held.join(actual, "id").agg(
        F.sum(demand_ranges.quantile_loss("quantiles", "actual")).alias("loss"), F.sum(F.size(F.array_compact("actual"))).alias("n")
    ).first()
    if loss["n"]:
        report("demand_quantile_forecast", holdout_loss=loss["loss"] / loss["n"] / len(demand_ranges.QUANTILES))
    ahead = demand_ranges.demand_ranges(series, len(recent))
    return by_day(held, "holdout", len(days) - retail.HORIZON).unionByName(by_day(ahead, "horizon", len(days)))


def series_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.series_history(t["store_sales"], t["calendar"])


def item_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "item_prices", "store_sales")
    return explore.item_prices_of(t["item_prices"], t["store_sales"])


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.seasonal_profile(t["store_sales"], t["calendar"])


def series_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.series_per_category(inputs(spark, data_dir, "store_sales")["store_sales"])


def daily_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.daily_group_totals(t["store_sales"], t["calendar"])


def store_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.store_moving_average(t["store_sales"], t["calendar"])


def calendar_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.calendar_heatmap(t["store_sales"], t["calendar"])


def log_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "item_prices", "store_sales")
    return explore.log_price_histogram(t["item_prices"], t["store_sales"])


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.extreme_days(t["store_sales"], t["calendar"])


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.sample_series(t["store_sales"], t["calendar"])


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.demand_quantiles(t["store_sales"], t["calendar"])


def sales_calendar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals joined one-to-one to the calendar; fails if a day key repeats on either side."""
    t = inputs(spark, data_dir, "store_sales", "calendar")
    sales, calendar = t["store_sales"], t["calendar"]
    long = retail.melt_cells(retail.distinct_series(sales), ["id"])
    totals = long.groupBy(F.concat(F.lit("d_"), F.col("day_num").cast("string")).alias("d")).agg(
        F.coalesce(F.sum("demand"), F.lit(0)).cast("bigint").alias("total_demand")
    )
    joined = validated_join(totals, calendar.select("d", "date", "weekday"), ["d"])
    return joined.select("d", "date", "weekday", "total_demand")


def out_of_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells without sales too long to be chance: missing stock rather than missing demand."""
    t = inputs(spark, data_dir, "store_sales", "calendar")
    return explore.out_of_stock_spells(t["store_sales"], t["calendar"])
