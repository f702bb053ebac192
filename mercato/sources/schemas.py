"""Declared schemas for every input table.

Inputs are always read with these schemas, so a file with a drifted column type
fails at read time instead of changing a result silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SERIES_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]


def store_sales_schema(n_days: int) -> T.StructType:
    """Wide daily sales: six id columns, then ``d_1 .. d_{n_days}`` unit counts."""
    return _struct(*[(c, S) for c in SERIES_ID_COLUMNS], *[(f"d_{k}", I) for k in range(1, n_days + 1)])


CALENDAR = _struct(
    ("date", DT), ("wm_yr_wk", I), ("weekday", S), ("wday", I), ("month", I), ("year", I), ("d", S),
    ("event_name_1", S), ("event_type_1", S), ("event_name_2", S), ("event_type_2", S),
    ("snap_ax", I), ("snap_bq", I), ("snap_cz", I),
)

ITEM_PRICES = _struct(("store_id", S), ("item_id", S), ("wm_yr_wk", I), ("sell_price", D))


def forecast_template_schema(horizon: int = 28) -> T.StructType:
    """Forecast form: ``id`` then ``F1 .. F{horizon}``."""
    return _struct(("id", S), *[(f"F{k}", I) for k in range(1, horizon + 1)])


LISTINGS = _struct(
    ("auction_id", L), ("product_id", L), ("genre_id", L), ("brand_id", L), ("color_id", L), ("line_id", L),
    ("ref_price", D), ("relist_count", I), ("created_at", TS), ("modified_at", TS), ("title", S),
)
WATCHES = _struct(("user_id", L), ("auction_id", L), ("ts", TS))
BIDS = _struct(("user_id", L), ("auction_id", L), ("ts", TS))
SOLD = _struct(("auction_id", L), ("ts", TS))
GENRES = _struct(("genre_id", L), ("class_id", L), ("category_id", L))
ITEM_CLASSES = _struct(("class_id", L), ("major_class_id", L))
BRANDS = _struct(("brand_id", L), ("brand_name", S), ("created_at", TS), ("modified_at", TS))
TARGET_MEMBERS = _struct(("user_id", L))

FIXED_SCHEMAS: dict[str, T.StructType] = {
    "calendar": CALENDAR,
    "item_prices": ITEM_PRICES,
    "listings": LISTINGS,
    "watches": WATCHES,
    "bids": BIDS,
    "sold": SOLD,
    "genres": GENRES,
    "item_classes": ITEM_CLASSES,
    "brands": BRANDS,
    "target_members": TARGET_MEMBERS,
}

RETAIL_TABLES = ["store_sales", "calendar", "item_prices", "forecast_template"]
AUCTION_TABLES = [
    "listings", "watches", "bids", "sold", "genres", "item_classes", "brands", "target_members",
]
