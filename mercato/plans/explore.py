"""Exploratory retail aggregates: profiles, totals, moving averages, histograms.

Aggregations over the long form run right after the unpivot, which keeps the
``id`` partitioning of the de-duplicated wide rows; groupings that contain
``id`` therefore need no shuffle, and groupings by category or store shuffle
only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import seeded_hash
from mercato.operators.joins import broadcast_checked
from mercato.plans.retail import calendar_days, day_columns, distinct_series, melt_cells
from mercato.session import checkpoint_root


def _history_long(sales: DataFrame, calendar: DataFrame, keep=("id", "cat_id", "store_id")) -> DataFrame:
    long = melt_cells(distinct_series(sales), list(keep))
    cal = broadcast_checked(calendar_days(calendar).select("day_num", "d", "date", "weekday"))
    return long.join(cal, "day_num", "left")


def _smallest(df: DataFrame, column: str) -> str | None:
    """The first value in byte order; as a literal it then reaches the scan as a pushed filter."""
    found = df.agg(F.min(F.col(column).cast("binary"))).first()[0]
    return None if found is None else found.decode()


def series_history(sales: DataFrame, calendar: DataFrame, series_id: str | None = None) -> DataFrame:
    """Daily history of one series (default: the smallest id in byte order)."""
    series_id = series_id or _smallest(sales, "id")
    chosen = sales.where(F.col("id") == F.lit(series_id))
    return _history_long(chosen, calendar, keep=("id",)).select("date", "demand")


def item_prices_of(prices: DataFrame, sales: DataFrame, item_id: str | None = None) -> DataFrame:
    """Distinct weekly prices of one item in every store (default: smallest item_id of the sales)."""
    item_id = item_id or _smallest(sales, "item_id")
    chosen = prices.where(F.col("item_id") == F.lit(item_id))
    return chosen.select("store_id", "wm_yr_wk", "sell_price").distinct()


def seasonal_profile(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean daily sales per series by weekday (Monday 0), month and year."""
    long = _history_long(sales, calendar, keep=("id",))
    grains = F.array(
        F.struct(F.lit("weekday").alias("grain"), F.weekday("date").alias("value")),
        F.struct(F.lit("month").alias("grain"), F.month("date").alias("value")),
        F.struct(F.lit("year").alias("grain"), F.year("date").alias("value")),
    )
    tagged = long.select("id", "demand", F.inline(grains))
    return tagged.groupBy("id", "grain", "value").agg(F.avg("demand").alias("mean_demand"))


def series_per_category(sales: DataFrame) -> DataFrame:
    return sales.groupBy("cat_id").agg(F.countDistinct("id").cast("bigint").alias("n_series"))


def daily_group_totals(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Daily total sales per category (grain ``cat``) and per store (grain ``store``)."""
    long = _history_long(sales, calendar)
    tagged = long.select(
        "date", "demand",
        F.inline(F.array(
            F.struct(F.lit("cat").alias("grain"), F.col("cat_id").alias("group_id")),
            F.struct(F.lit("store").alias("grain"), F.col("store_id").alias("group_id")),
        )),
    )
    return tagged.groupBy("grain", "group_id", "date").agg(
        F.coalesce(F.sum("demand"), F.lit(0)).cast("bigint").alias("total")
    )


def store_daily_totals(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    long = _history_long(sales, calendar)
    return long.groupBy("store_id", "date").agg(F.coalesce(F.sum("demand"), F.lit(0)).cast("bigint").alias("total"))


def store_moving_average(sales: DataFrame, calendar: DataFrame, widths=(7, 90)) -> DataFrame:
    """Trailing means of each store's daily totals; null until the frame is full."""
    totals = store_daily_totals(sales, calendar)
    w = Window.partitionBy("store_id").orderBy("date")
    cols = {}
    for n in widths:
        frame = w.rowsBetween(-(n - 1), 0)
        cols[f"ma_{n}"] = F.when(F.count("total").over(frame) == n, F.avg("total").over(frame))
    return totals.withColumns(cols)


def daily_totals(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Total sales per history day over all distinct series (0 if all cells are null)."""
    long = _history_long(sales, calendar, keep=("id",))
    return long.groupBy("d", "date", "weekday").agg(
        F.coalesce(F.sum("demand"), F.lit(0)).cast("bigint").alias("total_demand")
    )


def extreme_days(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """The lowest- and highest-selling days; ties go to the earliest date."""
    totals = daily_totals(sales, calendar)
    ext = totals.agg(
        F.min(F.struct("total_demand", "date")).alias("lo"),
        F.min(F.struct((-F.col("total_demand")).alias("neg"), F.col("date"))).alias("hi"),
    )
    return ext.select(
        F.inline(F.array(
            F.struct(F.lit("min").alias("kind"), F.col("lo.date").alias("date"), F.col("lo.total_demand").alias("total")),
            F.struct(F.lit("max").alias("kind"), F.col("hi.date").alias("date"), (-F.col("hi.neg")).alias("total")),
        ))
    )


def calendar_heatmap(sales: DataFrame, calendar: DataFrame, window_days: int = 371) -> DataFrame:
    """Week x weekday grid of z-scored daily category means, one block per year.

    A year's window starts on the Monday on or before 1 January and spans
    ``window_days`` history days; adjacent windows overlap, so each day is
    matched to the windows of its own and the neighbouring years by an
    equi-join on the year and a date filter.
    """
    long = _history_long(sales, calendar)
    daily = long.groupBy("cat_id", "date").agg(F.avg("demand").alias("value"))
    history = calendar_days(calendar).where(F.col("day_num") <= len(day_columns(sales)))
    years = history.select(F.year("date").alias("year")).distinct()
    jan1 = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    windows = years.select(
        "year", F.date_sub(jan1, F.weekday(jan1)).alias("start")
    ).withColumn("end", F.date_add("start", window_days - 1))
    windows = F.broadcast(windows)  # one row per calendar year of the history
    candidates = daily.select(
        "cat_id", "date", "value",
        F.explode(F.array(F.year("date") - 1, F.year("date"), F.year("date") + 1)).alias("year"),
    )
    in_window = candidates.join(windows, "year").where(F.col("date").between(F.col("start"), F.col("end")))
    stats = in_window.groupBy("cat_id", "year").agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    cells = in_window.where(F.year("date") == F.col("year")).join(stats, ["cat_id", "year"])
    return cells.select(
        "cat_id", "year", "date",
        F.floor(F.datediff("date", "start") / 7).cast("int").alias("week"),
        F.weekday("date").alias("weekday"),
        F.when(F.col("sd") != 0, (F.col("value") - F.col("mu")) / F.col("sd")).alias("z"),
    )


def log_price_histogram(prices: DataFrame, sales: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``ln(1 + price)`` per category, empty bins included."""
    item_cat = sales.select("item_id", "cat_id").distinct()
    # One row per category and price, stored, serves the range and the bins.
    checkpoint_root(prices.sparkSession)
    values = (
        prices.where(F.col("sell_price").isNotNull()).distinct()
        .join(item_cat, "item_id")
        .groupBy("cat_id", F.log1p("sell_price").alias("v")).agg(F.count("*").alias("n"))
    ).checkpoint()
    rng = values.groupBy("cat_id").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = values.join(broadcast_checked(rng), "cat_id").select(
        "cat_id",
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor(F.lit(float(bins)) * (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1, F.lit(bins)))
        .cast("int").alias("bin"),
        "n",
    )
    counts = binned.groupBy("cat_id", "bin").agg(F.sum("n").alias("n"))
    grid = rng.select("cat_id", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["cat_id", "bin"], "left").select(
        "cat_id", "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def sample_series(sales: DataFrame, calendar: DataFrame, n: int = 20, seed: int = 529) -> DataFrame:
    """``n`` whole series picked by the lowest seeded hash of their id, with full history."""
    ids = sales.select("id").distinct().withColumn("_h", seeded_hash("id", F.lit(str(seed))))
    chosen = ids.orderBy("_h", F.col("id").cast("binary")).limit(n).select("id")
    picked = sales.join(F.broadcast(chosen), "id", "left_semi")
    return _history_long(picked, calendar, keep=("id",)).select("id", "date", "demand")


def demand_quantiles(sales: DataFrame, calendar: DataFrame, probs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate per-category quantiles of daily series sales (relative rank error 1/accuracy)."""
    long = melt_cells(distinct_series(sales), ["cat_id"]).where(F.col("demand").isNotNull())
    q = long.groupBy("cat_id").agg(F.percentile_approx("demand", list(probs), accuracy).alias("q"))
    names = [f"q{int(round(p * 100))}" for p in probs]
    return q.select("cat_id", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def out_of_stock_spells(sales: DataFrame, calendar: DataFrame, chance: float = 0.001) -> DataFrame:
    """Runs of days without a sale that a series' usual share of such days makes less likely than ``chance``.

    Only days from a series' first sale on count, and missing days neither end
    a run nor lengthen it.  Windows and aggregates run on the series as the
    unpivot leaves them, so the long form is never shuffled.
    """
    days = Window.partitionBy("id").orderBy("day_num")
    long = melt_cells(distinct_series(sales), ["id"]).where("demand IS NOT NULL")
    # Days up to the next sale share the number of sale days so far.
    runs = long.withColumn("run", F.count_if(F.col("demand") > 0).over(days)).where("run > 0").groupBy("id", "run").agg(
        F.count("*").alias("n"), F.count_if(F.col("demand") == 0).cast("int").alias("n_days"),
        F.min(F.when(F.col("demand") == 0, F.col("day_num"))).alias("first"), F.max(F.when(F.col("demand") == 0, F.col("day_num"))).alias("last"),
    )
    series = Window.partitionBy("id")
    usual = F.sum("n_days").over(series) / F.sum("n").over(series)
    found = runs.withColumn("chance", F.pow(usual, F.col("n_days"))).where((F.col("n_days") > 0) & (F.col("chance") < chance))
    dates = broadcast_checked(calendar_days(calendar).select("day_num", "date"))
    return found.join(dates.toDF("first", "start_date"), "first").join(dates.toDF("last", "end_date"), "last").select(
        "id", "start_date", "end_date", "n_days", "chance"
    )
