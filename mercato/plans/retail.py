"""Retail demand pipeline: wide daily sales -> long panel -> model features.

Partitioning plan.  The wide sales table is shuffled once, by series ``id``,
when repeated rows are removed.  Everything joined to it afterwards is keyed
by ``id`` too (forecast-form rows, per-series weekly price maps, per-series
category codes), the calendar is broadcast (its size is checked), and the
unpivot is a Generate node that keeps the partitioning.  The per-series
windows therefore run on the long panel without any shuffle of it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import date_parts
from mercato.operators.joins import assert_unique, broadcast_checked
from mercato.operators.ordering import global_position
from mercato.operators.windows import add_lags, add_price_features, add_shifted_rolling_moments
from mercato.sources.schemas import SERIES_ID_COLUMNS

HORIZON = 28
ID_CODE_COLUMNS = ["item_id", "dept_id", "cat_id", "store_id", "state_id"]
EVENT_COLUMNS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]
SNAP_COLUMNS = ["snap_ax", "snap_bq", "snap_cz"]
UNKNOWN = "unknown"

PANEL_COLUMNS = [
    *SERIES_ID_COLUMNS, "demand", "part", "date", "wm_yr_wk", *EVENT_COLUMNS, *SNAP_COLUMNS, "sell_price",
]

_DAY = re.compile(r"^d_(\d+)$")


def day_columns(sales: DataFrame) -> list[str]:
    """The wide table's day columns in day order."""
    days = sorted((int(m.group(1)), c) for c in sales.columns if (m := _DAY.match(c)))
    return [c for _, c in days]


def distinct_series(sales: DataFrame, days: Sequence[str] | None = None) -> DataFrame:
    """One row per series: the six id columns and ``cells``, its values on ``days`` (default: all) in day order.

    Repeated rows of a series are identical copies.  The day columns are
    packed into one array in the scan's projection, so every later operator
    carries seven columns instead of the wide row; that keeps plans small and
    the shuffle rows compact.  Copies are dropped by numbering the rows of
    each id (``dropDuplicates`` would aggregate ``first()`` per column).
    """
    days = day_columns(sales) if days is None else days
    packed = sales.select(*SERIES_ID_COLUMNS, F.array(*[F.col(c) for c in days]).alias("cells"))
    # An explicit partition count: each packed row unpivots into one row per day,
    # so partitions sized by the packed bytes (what adaptive execution would
    # coalesce to) would leave the long panel to a handful of tasks.
    n = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = packed.repartition(n, "id")
    first = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return packed.withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Calendar with its numeric day ``day_num`` (``d_123`` -> 123)."""
    return calendar.withColumn("day_num", F.regexp_extract("d", r"^d_(\d+)$", 1).cast("int"))


def checked_calendar(calendar: DataFrame) -> DataFrame:
    """Fail if a calendar day key repeats; return the calendar ready to broadcast."""
    assert_unique(calendar, ["d"], "calendar")
    return broadcast_checked(calendar_days(calendar))


# --------------------------------------------------------------------------- long form


def melt_cells(series: DataFrame, keep: Sequence[str], cells: Column | str = "cells") -> DataFrame:
    """Unpivot a day-ordered array to ``(day_num, demand)`` rows; null cells stay null.

    ``posexplode`` is a Generate node: the output keeps the input's hash
    partitioning (by ``id``), unlike ``unpivot`` (an Expand), so per-series
    windows and aggregates on the result need no further shuffle.
    """
    arr = F.col(cells) if isinstance(cells, str) else cells
    exploded = series.select(*keep, F.posexplode(arr).alias("_pos", "demand"))
    return exploded.withColumn("day_num", (F.col("_pos") + 1).cast("int")).drop("_pos")


def sales_long(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per distinct series and history day with its date and demand."""
    long = melt_cells(distinct_series(sales), SERIES_ID_COLUMNS)
    cal = broadcast_checked(calendar_days(calendar).select("day_num", "d", "date"))
    return long.join(cal, "day_num", "left").select(*SERIES_ID_COLUMNS, "d", "date", "demand")


# --------------------------------------------------------------------------- panel


def weekly_price_maps(prices: DataFrame, series: DataFrame) -> DataFrame:
    """Per series ``id``: map of week -> shelf price (highest when a week repeats).

    A map holds at most one entry per calendar week, so its size is bounded by
    the calendar, not by the data.
    """
    weekly = prices.groupBy("store_id", "item_id", "wm_yr_wk").agg(F.max("sell_price").alias("sell_price"))
    keyed = series.select("id", "store_id", "item_id").join(weekly, ["store_id", "item_id"])
    return keyed.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("wm_yr_wk", "sell_price"))).alias("price_by_week")
    )


def horizon_rows(template: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """``_validation`` rows of the forecast form (the first horizon after the history) as arrays."""
    return template.where(F.col("id").endswith("_validation")).select(
        "id", F.array(*[F.col(f"F{k}") for k in range(1, horizon + 1)]).alias("_horizon")
    )


def build_panel(
    sales: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    template: DataFrame,
    horizon: int = HORIZON,
    extra_series_columns: DataFrame | None = None,
) -> DataFrame:
    """Gap-free long panel: history days (part ``train``) then the first horizon (``test1``).

    Horizon demand comes from the forecast form (its placeholder values); a
    series without a form row still gets its horizon days, with null demand.
    ``extra_series_columns`` (keyed by ``id``) is joined per series before the
    unpivot, which is how category codes ride along without another join.
    """
    n_hist = len(day_columns(sales))
    wide = distinct_series(sales)
    series = wide.join(horizon_rows(template, horizon), "id", "left")
    series = series.join(weekly_price_maps(prices, wide), "id", "left")
    extra: list[str] = []
    if extra_series_columns is not None:
        series = series.join(extra_series_columns, "id", "left")
        extra = [c for c in extra_series_columns.columns if c != "id"]
    no_form = F.array_repeat(F.lit(None).cast("int"), horizon)
    cells = F.concat(F.col("cells"), F.coalesce(F.col("_horizon"), no_form))
    long = melt_cells(series, [*SERIES_ID_COLUMNS, *extra, "price_by_week"], cells)
    cal = checked_calendar(calendar).drop("d", "weekday", "wday", "month", "year")
    panel = long.join(cal, "day_num", "left")
    return panel.select(
        *SERIES_ID_COLUMNS,
        *extra,
        "demand",
        F.when(F.col("day_num") > n_hist, F.lit("test1")).otherwise(F.lit("train")).alias("part"),
        "date",
        "wm_yr_wk",
        *EVENT_COLUMNS,
        *SNAP_COLUMNS,
        F.try_element_at("price_by_week", F.col("wm_yr_wk")).alias("sell_price"),
    )


# --------------------------------------------------------------------------- category codes


def _column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` rows, one per input row and column."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def panel_event_days(calendar: DataFrame, n_days: int) -> DataFrame:
    """Calendar days the panel covers, with event nulls read as ``unknown``."""
    cal = calendar_days(calendar).where(F.col("day_num").between(1, n_days))
    return cal.select("day_num", *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in EVENT_COLUMNS])


def category_dictionaries(sales: DataFrame, calendar: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Code dictionaries for the five id columns and the four event columns.

    ``code`` is a value's 0-based position in the byte order of its column's
    distinct values.  All nine columns are numbered in one distributed
    ordering by ``(column_name, value)``; each column's first position (nine
    rows) is then subtracted.
    """
    # repeated sales rows are identical copies, so the raw rows carry the same distinct values
    series = sales.select(*ID_CODE_COLUMNS)
    days = panel_event_days(calendar, len(day_columns(sales)) + horizon)
    values = _column_values(series, ID_CODE_COLUMNS).unionByName(_column_values(days, EVENT_COLUMNS)).distinct()
    # binary order is the byte order of the UTF-8 text
    ranked = global_position(values, [F.col("column_name"), F.col("value").cast("binary")], "_pos")
    first = ranked.groupBy("column_name").agg(F.min("_pos").alias("_first"))
    return ranked.join(F.broadcast(first), "column_name").select(
        "column_name", "value", (F.col("_pos") - F.col("_first")).cast("int").alias("code")
    )


def _encode(df: DataFrame, dictionary: DataFrame, column: str) -> DataFrame:
    codes = dictionary.where(F.col("column_name") == column).select(
        F.col("value").alias(column), F.col("code").alias(f"_code_{column}")
    )
    return df.join(codes, column, "left").withColumn(column, F.col(f"_code_{column}")).drop(f"_code_{column}")


def series_codes(sales: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per series ``id``: the codes of its five id columns (``_code_*``).

    One join of ``(id, column_name, value)`` rows with the dictionary, then a
    pivot back to one row per series.
    """
    series = sales.select("id", *ID_CODE_COLUMNS).distinct()
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ID_CODE_COLUMNS]
    long = series.select("id", F.inline(F.array(*pairs)))
    coded = long.join(dictionary, ["column_name", "value"], "left")
    wide = coded.groupBy("id").pivot("column_name", ID_CODE_COLUMNS).agg(F.first("code"))
    return wide.select("id", *[F.col(c).alias(f"_code_{c}") for c in ID_CODE_COLUMNS])


def coded_calendar(calendar: DataFrame, dictionary: DataFrame, n_days: int) -> DataFrame:
    """Calendar with the four event columns replaced by their codes."""
    cal = calendar_days(calendar).where(F.col("day_num").between(1, n_days))
    cal = cal.select(*[c for c in cal.columns if c not in EVENT_COLUMNS],
                     *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in EVENT_COLUMNS])
    for c in EVENT_COLUMNS:
        # event values come from calendar days, so this dictionary is calendar-sized
        cal = _encode(cal, F.broadcast(dictionary.where(F.col("column_name") == c)), c)
    return cal


# --------------------------------------------------------------------------- features

LAGS = (28, 29, 30)
SHIFT = 28
ROLLING_SPECS: dict[int, tuple[str, ...]] = {
    7: ("mean", "std"),
    30: ("mean", "std", "skew", "kurt"),
    90: ("mean",),
    180: ("mean",),
}
FEATURE_COLUMNS = [
    "id", "date", "part", "demand", *ID_CODE_COLUMNS, *EVENT_COLUMNS, *SNAP_COLUMNS, "sell_price",
    "lag_t28", "lag_t29", "lag_t30", "rolling_mean_t7", "rolling_std_t7", "rolling_mean_t30", "rolling_mean_t90",
    "rolling_mean_t180", "rolling_std_t30", "rolling_skew_t30", "rolling_kurt_t30", "price_change_t1",
    "price_change_t365", "rolling_price_std_t7", "rolling_price_std_t30", "year", "month", "week", "day", "dayofweek",
]
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("id", "date", "part", "demand")]


def build_features(
    sales: DataFrame, calendar: DataFrame, prices: DataFrame, template: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """The forecaster's feature table, one row per panel row.

    Category codes are attached per series and per calendar day before the
    unpivot; the windows then run on the panel as it comes out of the
    Generate node, partitioned by ``id``.
    """
    n_days = len(day_columns(sales)) + horizon
    # small and read twice (per series and per day): kept once in memory
    dictionary = category_dictionaries(sales, calendar, horizon).cache()
    codes = series_codes(sales, dictionary)
    cal = coded_calendar(calendar, dictionary, n_days).drop("day_num")
    panel = build_panel(sales, cal, prices, template, horizon, extra_series_columns=codes)
    panel = panel.drop(*ID_CODE_COLUMNS)
    panel = panel.withColumnsRenamed({f"_code_{c}": c for c in ID_CODE_COLUMNS})
    keys = ["id"]
    feats = add_lags(panel, keys, "date", "demand", LAGS)
    feats = add_shifted_rolling_moments(feats, keys, "date", "demand", SHIFT, ROLLING_SPECS)
    feats = add_price_features(feats, keys, "date", "sell_price")
    feats = feats.withColumns(date_parts("date"))
    return feats.select(*FEATURE_COLUMNS)


# --------------------------------------------------------------------------- naive forecasts


def _non_null_mean(arr: Column) -> Column:
    """Mean of the non-null elements of an int array; null when all are null."""
    cells = F.filter(F.transform(arr, lambda x: x.cast("bigint")), lambda x: x.isNotNull())
    total = F.aggregate(cells, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    return F.try_divide(total.cast("double"), F.size(cells).cast("double"))


def naive_forecast(sales: DataFrame, template: DataFrame, lookback: int = 30) -> DataFrame:
    """Every template row: ``F1..Fh`` = mean of the last ``lookback`` history days of its series.

    ``_evaluation`` rows, ids without a series and all-null windows get 0.
    """
    steps = [c for c in template.columns if re.match(r"^F\d+$", c)]
    last = distinct_series(sales, day_columns(sales)[-lookback:])
    means = last.select("id", _non_null_mean(F.col("cells")).alias("_mean"))
    joined = template.select("id").join(means, "id", "left")
    value = F.when(F.col("id").endswith("_validation"), F.coalesce("_mean", F.lit(0.0))).otherwise(F.lit(0.0))
    return joined.select("id", *[value.alias(s) for s in steps])


def backtest_errors(sales: DataFrame, window_ends: Sequence[int], horizon: int = HORIZON, lookback: int = 30) -> DataFrame:
    """Rolling-origin score of the ``lookback``-day-mean forecast, one row per window end.

    Works on the wide rows: each series contributes its squared-error sum and
    point count per window, so nothing is unpivoted or shuffled but the totals.
    Only the days that some window needs are read.
    """
    skipped = min(window_ends) - horizon - lookback
    wide = distinct_series(sales, day_columns(sales)[skipped : max(window_ends)])
    rows = []
    for end in window_ends:
        first = end - horizon + 1 - skipped
        fc = F.coalesce(_non_null_mean(F.slice("cells", first - lookback, lookback)), F.lit(0.0))
        actual = F.transform(F.slice("cells", first, horizon), lambda x: x.cast("double"))
        rows.append(F.struct(F.lit(end).alias("window_end"), fc.alias("fc"), actual.alias("actual")))
    per = wide.select(F.inline(F.array(*rows)))
    per = per.select(
        "window_end",
        F.aggregate(
            F.filter("actual", lambda x: x.isNotNull()), F.lit(0.0), lambda acc, x: acc + (x - F.col("fc")) * (x - F.col("fc"))
        ).alias("sse"),
        F.size(F.filter("actual", lambda x: x.isNotNull())).cast("bigint").alias("n"),
    )
    return per.groupBy("window_end").agg(
        F.sqrt(F.try_divide(F.sum("sse"), F.sum("n").cast("double"))).alias("rmse"),
        F.sum("n").cast("bigint").alias("n_points"),
    )


# --------------------------------------------------------------------------- model split


def time_split(features: DataFrame, valid_first: date, test_first: date, test_last: date) -> DataFrame:
    """Rows up to ``test_last`` with their ``fold``: ``train``, ``valid`` from ``valid_first`` on, ``test`` from ``test_first`` on."""
    day = F.col("date")
    fold = F.when(day < valid_first, "train").when(day < test_first, "valid").otherwise("test")
    return features.where(day <= test_last).withColumn("fold", fold)
