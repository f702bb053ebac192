"""Range of daily demand per series, as quantiles of its own recent days.

How many recent days serve best changes with the season and the assortment, so
it is settled on the last four weeks known at the forecast's origin: of
``WINDOWS``, the length with the least quantile loss over all series wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import attach_scalars

#: Name and probability of each forecast quantile.
QUANTILES = {
    "q005": 0.005, "q025": 0.025, "q165": 0.165, "q250": 0.25, "q500": 0.5,
    "q750": 0.75, "q835": 0.835, "q975": 0.975, "q995": 0.995,
}
WINDOWS = (28, 56, 84, 168, 364)
STEPS = 28
#: Last days of the history that a forecast of its last ``STEPS`` days needs.
DAYS_READ = max(WINDOWS) + 2 * STEPS


def _probabilities() -> Column:
    return F.array(*[F.lit(p) for p in QUANTILES.values()])


def with_quantiles(df: DataFrame, cells: str, name: str = "quantiles") -> DataFrame:
    """Add the linearly interpolated quantiles of the known values of ``cells``; zeros if there are none."""
    df = df.withColumn("_sorted", F.array_sort(F.array_compact(F.col(cells).cast("array<double>"))))

    def at(p: Column) -> Column:
        place = p * (F.size("_sorted") - 1)
        low = F.get("_sorted", F.floor(place).cast("int"))
        high = F.get("_sorted", F.ceil(place).cast("int"))
        return F.coalesce(low + (high - low) * (place - F.floor(place)), F.lit(0.0))

    return df.withColumn(name, F.transform(_probabilities(), at)).drop("_sorted")


def quantile_loss(quantiles: str, actual: str) -> Column:
    """Sum over quantiles and known days of ``p (y - q)`` above the quantile and ``(1 - p) (q - y)`` below it."""
    errors = lambda y: F.zip_with(quantiles, _probabilities(), lambda q, p: F.greatest(p * (y - q), (p - 1) * (y - q)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    known = F.array_compact(F.col(actual).cast("array<double>"))
    return total(F.transform(known, lambda y: total(errors(y))))


def _last(end: int, n: int) -> Column:
    """The ``n`` cells up to cell ``end`` (from 1), fewer at the start of the history."""
    return F.slice("cells", max(1, end - n + 1), max(0, min(n, end)))


def demand_ranges(series: DataFrame, origin: int) -> DataFrame:
    """``(id, quantiles)`` for the days after cell ``origin`` of ``series(id, cells)``, from cells up to it only."""
    trials = F.array(*[F.struct(F.lit(w).alias("window"), _last(origin - STEPS, w).alias("past")) for w in WINDOWS])
    tried = series.select(_last(origin, STEPS).alias("actual"), F.inline(trials))
    losses = with_quantiles(tried, "past").groupBy("window").agg(F.sum(quantile_loss("quantiles", "actual")).alias("loss"))
    best = losses.agg(F.min_by("window", F.struct("loss", "window")).alias("window"))
    choices = F.array(*[_last(origin, w) for w in WINDOWS])
    place = F.array_position(F.array(*[F.lit(w) for w in WINDOWS]), F.col("window")).cast("int")
    chosen = attach_scalars(series, best).select("id", F.element_at(choices, place).alias("past"))
    return with_quantiles(chosen, "past").drop("past")
