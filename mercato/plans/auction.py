"""Auction recommendation: point-in-time snapshots, candidates and features.

A ``Period`` is a label window ``[oldest, newest)``; ``oldest`` is also the
feature cutoff.  History is what happened up to the cutoff:

* watches with ``ts <= oldest`` on listings created before ``newest``;
* bids with ``ts <= oldest`` on any listing.

An event exactly at ``oldest`` is both history and label.

Scale notes.  The event logs are the large tables and are skewed (one
listing can hold a tenth of all watches, user activity is heavy-tailed).
Counts are therefore aggregated per listing (or per user and listing)
*before* any join with listing attributes, so the hot listing collapses to
one row in the map-side partial aggregate.  The remaining joins against the
listing table are sort-merge joins whose skew adaptive execution splits.
Only the fixed-size dimensions (genres, item classes, brands) are broadcast,
behind a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions import elapsed_days, safe_ratio
from mercato.operators.joins import anti_join_distinct, broadcast_checked


def ts_literal(text: str) -> Column:
    """A timestamp-without-time-zone literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(text).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """Label window ``[oldest, newest)``; ``oldest`` is the feature cutoff."""

    oldest: str
    newest: str

    @property
    def o(self) -> Column:
        return ts_literal(self.oldest)

    @property
    def n(self) -> Column:
        return ts_literal(self.newest)

    def minus_days(self, days: int) -> Column:
        return self.o - F.expr(f"INTERVAL {days} DAYS")

    @property
    def stamp(self) -> str:
        return self.oldest[:10].replace("-", "")


BEFORE_TRAINING = Period("2023-12-04 00:00:00", "2023-12-11 00:00:00")
TRAINING = Period("2023-12-11 00:00:00", "2023-12-18 00:00:00")
VALIDATION = Period("2023-12-18 00:00:00", "2023-12-25 00:00:00")
SUBMISSION = Period("2023-12-25 00:00:00", "2024-01-01 00:00:00")


def weekly_periods(first_oldest: str, n_weeks: int) -> list[Period]:
    """``n_weeks`` consecutive weekly periods starting at ``first_oldest``."""
    import datetime as dt

    start = dt.datetime.fromisoformat(first_oldest)
    fmt = "%Y-%m-%d %H:%M:%S"
    return [
        Period((start + dt.timedelta(days=7 * k)).strftime(fmt), (start + dt.timedelta(days=7 * (k + 1))).strftime(fmt))
        for k in range(n_weeks)
    ]


# --------------------------------------------------------------------------- master data

MASTER_COLUMNS = [
    "auction_id", "product_id", "genre_id", "class_id", "major_class_id", "category_id", "brand_id",
    "brand_created_at", "brand_modified_at", "color_id", "line_id", "ref_price", "relist_count",
    "created_at", "modified_at", "title",
]


def auction_master(listings: DataFrame, genres: DataFrame, item_classes: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per listing with its genre's item class and category and its brand's dates.

    Genres are inner-joined to item classes first; a listing whose genre has
    no such match gets 0 for class, major class and category.
    """
    genre_class = genres.join(item_classes, "class_id").select("genre_id", "class_id", "major_class_id", "category_id")
    brand_dates = brands.select(
        "brand_id", F.col("created_at").alias("brand_created_at"), F.col("modified_at").alias("brand_modified_at")
    )
    out = listings.join(broadcast_checked(genre_class), "genre_id", "left").join(
        broadcast_checked(brand_dates), "brand_id", "left"
    )
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("class_id", "major_class_id", "category_id")})
    return out.select(*MASTER_COLUMNS)


# --------------------------------------------------------------------------- snapshot


def timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts").isNotNull())


def cut_watches(watches: DataFrame, period: Period) -> DataFrame:
    return timed(watches).where(F.col("ts") <= period.o)


def cut_bids(bids: DataFrame, period: Period) -> DataFrame:
    return timed(bids).where(F.col("ts") <= period.o)


def cut_sold(sold: DataFrame, period: Period) -> DataFrame:
    return sold.where(F.col("ts") < period.o)


def cut_listings(listings: DataFrame, period: Period) -> DataFrame:
    return listings.where(F.col("created_at") < period.n)


def action_labels(watches: DataFrame, bids: DataFrame, period: Period) -> DataFrame:
    """Distinct user-listing pairs active in ``[oldest, newest)`` with 0/1 watch and bid flags.

    Same result as a full outer join of the two logs, computed as one union
    and one aggregation.
    """
    def window(df: DataFrame, w: int, b: int) -> DataFrame:
        live = timed(df).where((F.col("ts") >= period.o) & (F.col("ts") < period.n))
        return live.select("user_id", "auction_id", F.lit(w).alias("w"), F.lit(b).alias("b"))

    both = window(watches, 1, 0).unionByName(window(bids, 0, 1))
    return both.groupBy("user_id", "auction_id").agg(
        F.max("w").alias("watch_actioned"), F.max("b").alias("bid_actioned")
    )


SNAPSHOT_ATTRS = ["product_id", "brand_id", "class_id", "ref_price", "relist_count", "created_at"]


def period_snapshot(
    watches: DataFrame, bids: DataFrame, master: DataFrame, period: Period
) -> DataFrame:
    """Watch and bid events up to the cutoff with listing attributes.

    Watches carry attributes only of listings created before ``newest``; bids
    of any listing; other rows keep null attributes.
    """
    attrs = master.select("auction_id", *SNAPSHOT_ATTRS)
    w = cut_watches(watches, period).join(cut_listings(attrs, period), "auction_id", "left").withColumn("kind", F.lit("watch"))
    b = cut_bids(bids, period).join(attrs, "auction_id", "left").withColumn("kind", F.lit("bid"))
    out = w.unionByName(b)
    return out.select(
        "kind", "user_id", "auction_id", "ts", "product_id", "brand_id", "class_id", "ref_price", "relist_count",
        F.col("created_at").alias("listing_created_at"),
    )


def history_pairs(
    watches: DataFrame, bids: DataFrame, listings: DataFrame, period: Period
) -> tuple[DataFrame, DataFrame]:
    """History reduced to one row per (user, listing): watch count and latest time; bid count.

    The listing filter depends only on the listing, so it is applied after the
    per-pair aggregation: repeated and hot-listing events collapse in the
    map-side partial aggregate before any join.
    """
    keys = listings.select("auction_id", "created_at")
    w = cut_watches(watches, period).groupBy("user_id", "auction_id").agg(
        F.count(F.lit(1)).alias("w"), F.max("ts").alias("last_ts")
    ).join(cut_listings(keys, period).select("auction_id"), "auction_id", "left_semi")
    b = cut_bids(bids, period).groupBy("user_id", "auction_id").agg(F.count(F.lit(1)).alias("b")).join(
        keys.select("auction_id"), "auction_id", "left_semi"
    )
    return w, b


# --------------------------------------------------------------------------- active listings


def active_items(listings: DataFrame, watches: DataFrame, sold: DataFrame, period: Period) -> DataFrame:
    """Listings open at the cutoff that were created or watched in the last month.

    Created before ``newest``; created after ``newest - 1 month`` or watched in
    ``(newest - 1 month, oldest]``; no sale before ``oldest``.
    """
    month_ago = period.n - F.expr("INTERVAL 1 MONTH")  # keeps the time of day; clamps to month end
    created = cut_listings(listings, period)
    recent = created.where(F.col("created_at") > month_ago).select("auction_id")
    watched = timed(watches).where((F.col("ts") > month_ago) & (F.col("ts") <= period.o)).select("auction_id").distinct()
    fresh = created.join(recent.unionByName(watched), "auction_id", "left_semi")
    return fresh.join(cut_sold(sold, period), "auction_id", "left_anti").select("auction_id")


# --------------------------------------------------------------------------- item stage

ITEM_KEYS = {"auction": "auction_id", "product": "product_id", "brand": "brand_id", "line": "line_id", "class": "class_id"}
ITEM_WINDOWS = ["watch", "bid", "watch_30d", "bid_30d"]
ITEM_STAGE_COLUMNS = [
    "auction_id", "watch_actioned", "bid_actioned", "brand_mean_price", "inv_rate_to_brand_price",
    *[f"{w}_{k}_cnt" for w in ITEM_WINDOWS for k in ITEM_KEYS],
    "elapsed_days", "watch_first_age_days", "bid_first_age_days",
]


def _per_listing_history(watches: DataFrame, bids: DataFrame, listings: DataFrame, period: Period) -> DataFrame:
    """Per listing: history watch and bid counts (all and last 30 days) and first times.

    Aggregated straight from the logs, so a hot listing is one row after the
    map-side partial aggregate.
    """
    recent = F.col("ts") > period.minus_days(30)
    keys = listings.select("auction_id", "created_at")
    w = cut_watches(watches, period).groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("watch"), F.count_if(recent).alias("watch_30d"), F.min("ts").alias("first_watch")
    ).join(cut_listings(keys, period).select("auction_id"), "auction_id", "left_semi")
    b = cut_bids(bids, period).groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("bid"), F.count_if(recent).alias("bid_30d"), F.min("ts").alias("first_bid")
    ).join(keys.select("auction_id"), "auction_id", "left_semi")
    return w.join(b, "auction_id", "full")


def item_stage_features(
    listings: DataFrame, master: DataFrame, watches: DataFrame, bids: DataFrame, sold: DataFrame, period: Period
) -> DataFrame:
    """One feature row per active listing: labels, history counts, price ratios and ages."""
    active = active_items(listings, watches, sold, period)
    attrs = master.select("auction_id", "product_id", "brand_id", "line_id", "class_id", "ref_price", "created_at")
    items = attrs.join(active, "auction_id", "left_semi")

    labels = action_labels(watches, bids, period).groupBy("auction_id").agg(
        F.max("watch_actioned").alias("watch_actioned"), F.max("bid_actioned").alias("bid_actioned")
    )
    brand_mean = items.where(F.col("brand_id").isNotNull()).groupBy("brand_id").agg(F.avg("ref_price").alias("brand_mean_price"))

    per_listing = _per_listing_history(watches, bids, listings, period)
    # attributes of each listing with history; watches only count on listings created before newest
    keyed = per_listing.join(attrs, "auction_id", "left")
    feats = items.join(labels, "auction_id", "left").join(brand_mean, "brand_id", "left")
    feats = feats.join(per_listing.select("auction_id", *[F.col(w).alias(f"{w}_auction_cnt") for w in ITEM_WINDOWS],
                                          "first_watch", "first_bid"), "auction_id", "left")
    for k, col in ITEM_KEYS.items():
        if k == "auction":
            continue
        per_key = keyed.where(F.col(col).isNotNull()).groupBy(col).agg(
            *[F.sum(w).alias(f"{w}_{k}_cnt") for w in ITEM_WINDOWS]
        )
        feats = feats.join(per_key, col, "left")
    counts = {f"{w}_{k}_cnt": F.coalesce(F.col(f"{w}_{k}_cnt"), F.lit(0)).cast("bigint") for w in ITEM_WINDOWS for k in ITEM_KEYS}
    feats = feats.withColumns(counts).withColumns({
        "watch_actioned": F.coalesce("watch_actioned", F.lit(0)),
        "bid_actioned": F.coalesce("bid_actioned", F.lit(0)),
        "brand_mean_price": F.coalesce("brand_mean_price", F.lit(0.0)),
        "elapsed_days": elapsed_days("created_at", period.n),
        "watch_first_age_days": F.coalesce(elapsed_days("first_watch", period.o), F.lit(0).cast("bigint")),
        "bid_first_age_days": F.coalesce(elapsed_days("first_bid", period.o), F.lit(0).cast("bigint")),
    })
    feats = feats.withColumn("inv_rate_to_brand_price", safe_ratio("brand_mean_price", "ref_price"))
    return feats.select(*ITEM_STAGE_COLUMNS)


# --------------------------------------------------------------------------- candidates


def target_users(watches: DataFrame, bids: DataFrame, period: Period) -> DataFrame:
    """Users with a watch or bid in the label window."""
    return action_labels(watches, bids, period).select("user_id").distinct()


def user_products(watches: DataFrame, bids: DataFrame, listings: DataFrame, period: Period, users: DataFrame) -> DataFrame:
    """Distinct ``(user_id, product_id)`` a user watched or bid on before the cutoff.

    Events are reduced to distinct user-listing pairs before the listing join.
    """
    w_pairs, b_pairs = history_pairs(watches, bids, listings, period)
    pairs = w_pairs.select("user_id", "auction_id").unionByName(b_pairs.select("user_id", "auction_id"))
    pairs = pairs.join(users, "user_id", "left_semi").distinct()
    return pairs.join(listings.select("auction_id", "product_id"), "auction_id").select("user_id", "product_id").distinct()


def same_product_candidates(
    listings: DataFrame, watches: DataFrame, bids: DataFrame, period: Period, users: DataFrame | None = None
) -> DataFrame:
    """Every listing created before ``newest`` of a product the user watched or bid on.

    ``users`` defaults to the period's labelled users; sold listings are kept.
    """
    if users is None:
        users = target_users(watches, bids, period)
    products = user_products(watches, bids, listings, period, users)
    pool = cut_listings(listings, period).select("auction_id", "product_id")
    # Distinct already: each user meets a product once, and a listing has one product.
    return products.join(pool, "product_id").select("user_id", "auction_id", "product_id")


def pair_time_features(watches: DataFrame, cutoff: Column) -> DataFrame:
    """Per user-listing pair: watch count and floored days from the watches to the cutoff."""
    w = timed(watches).where(F.col("ts") <= cutoff)
    age = elapsed_days("ts", cutoff)
    agg = w.groupBy("user_id", "auction_id").agg(
        F.count(F.lit(1)).alias("watch_cnt"), F.max(age).alias("max_age_days"), F.min(age).alias("min_age_days")
    )
    return agg.withColumn("age_span_days", F.col("max_age_days") - F.col("min_age_days"))


def user_watch_profile(w_pairs: DataFrame, listings: DataFrame, cutoff: Column) -> DataFrame:
    """Per user: history watch count, mean and sum of relist count and price, days since the last watch.

    Watches are first reduced to ``(user, listing)`` counts and latest times,
    so the listing join sees each pair once.
    """
    pairs = w_pairs.select("user_id", "auction_id", F.col("w").alias("n"), "last_ts")
    priced = pairs.join(listings.select("auction_id", "relist_count", "ref_price"), "auction_id", "left")
    n_relist = F.when(F.col("relist_count").isNotNull(), F.col("n"))
    n_price = F.when(F.col("ref_price").isNotNull(), F.col("n"))
    agg = priced.groupBy("user_id").agg(
        F.sum("n").alias("watch_cnt"),
        F.sum(F.col("relist_count") * F.col("n")).alias("relist_sum"),
        F.sum(n_relist).alias("_n_relist"),
        F.sum(F.col("ref_price") * F.col("n")).alias("price_sum"),
        F.sum(n_price).alias("_n_price"),
        F.max("last_ts").alias("_last"),
    )
    return agg.select(
        "user_id",
        F.col("watch_cnt").cast("bigint").alias("watch_cnt"),
        F.coalesce(F.try_divide(F.col("relist_sum").cast("double"), F.col("_n_relist").cast("double")), F.lit(0.0)).alias("relist_mean"),
        F.coalesce(F.col("relist_sum"), F.lit(0)).cast("bigint").alias("relist_sum"),
        F.coalesce(F.try_divide(F.col("price_sum"), F.col("_n_price").cast("double")), F.lit(0.0)).alias("price_mean"),
        F.coalesce(F.col("price_sum"), F.lit(0.0)).alias("price_sum"),
        elapsed_days("_last", cutoff).alias("last_watch_days"),
    )


def member_profile(target: DataFrame, watches: DataFrame, listings: DataFrame, cutoff: Column) -> DataFrame:
    """Per target member: watch history size, price and relist statistics, days since the last watch."""
    hist = timed(watches).where(F.col("ts") <= cutoff).join(target, "user_id", "left_semi")
    pairs = hist.groupBy("user_id", "auction_id").agg(F.count(F.lit(1)).alias("w"), F.max("ts").alias("last_ts"))
    prof = user_watch_profile(pairs, listings, cutoff)
    out = target.select("user_id").join(prof, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("watch_cnt", F.lit(0)).cast("bigint").alias("watch_cnt"),
        F.coalesce("relist_mean", F.lit(0.0)).alias("relist_mean"),
        F.coalesce("relist_sum", F.lit(0)).cast("bigint").alias("relist_sum"),
        F.coalesce("price_mean", F.lit(0.0)).alias("price_mean"),
        F.coalesce("price_sum", F.lit(0.0)).alias("price_sum"),
        F.coalesce("last_watch_days", F.lit(999)).cast("bigint").alias("last_watch_days"),
    )


# --------------------------------------------------------------------------- rank stage

RANK_KEYS = {"auction": "auction_id", "brand": "brand_id", "class": "class_id", "product": "product_id"}
RANK_STAGE_COLUMNS = [
    "user_id", "auction_id", "watch_actioned", "bid_actioned", "product_id", "brand_id", "class_id", "ref_price",
    "relist_count",
    *[c for w in ("watch", "bid") for k in RANK_KEYS for c in (f"{w}_{k}_cnt", f"{w}_user_{k}_cnt")],
    "user_watch_cnt", "user_relist_mean", "user_relist_sum", "user_price_mean", "user_price_sum",
    "user_price_ratio", "user_relist_ratio", "listing_age_days", "user_last_watch_days", "item_last_watch_days",
    "brand_share", "class_share", "price_rate_to_brand", "price_rate_to_class",
]
RANK_FEATURES = [c for c in RANK_STAGE_COLUMNS if c not in ("user_id", "auction_id", "watch_actioned", "bid_actioned")]


def rank_stage_features(
    candidates: DataFrame,
    listings: DataFrame,
    master: DataFrame,
    watches: DataFrame,
    bids: DataFrame,
    period: Period,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Features per user-candidate pair for the ranking model.

    ``candidates`` holds ``(user_id, auction_id)`` rows; labels default to the
    period's ``action_labels``.

    History is first reduced to one row per (user, listing) with both watch
    and bid counts.  What depends on the listing alone, totals of its brand,
    class and product included, is gathered per listing first.  The candidate
    table, the largest input here, then moves twice only: to its listings, and
    with their columns to its users, where it meets their history.
    """
    if labels is None:
        labels = action_labels(watches, bids, period)
    attrs = master.select("auction_id", "product_id", "brand_id", "class_id", "ref_price", "relist_count", "created_at")
    w_pairs, b_pairs = history_pairs(watches, bids, listings, period)
    pairs = w_pairs.join(b_pairs, ["user_id", "auction_id"], "full")
    keys = [c for c in RANK_KEYS.values() if c != "auction_id"]
    keyed = pairs.join(labels, ["user_id", "auction_id"], "full").join(attrs.select("auction_id", *keys), "auction_id", "left")
    per_item = attrs.join(
        pairs.groupBy("auction_id").agg(
            F.sum("w").alias("watch_auction_cnt"), F.sum("b").alias("bid_auction_cnt"), F.max("last_ts").alias("_item_last")
        ),
        "auction_id", "left",
    )
    created = attrs.where(F.col("created_at") < period.n)

    for k in ("brand", "class", "product"):
        col = RANK_KEYS[k]
        src = keyed.where(F.col(col).isNotNull())
        glob = src.groupBy(col).agg(F.sum("w").alias(f"watch_{k}_cnt"), F.sum("b").alias(f"bid_{k}_cnt"))
        if k in ("brand", "class"):
            means = created.where(F.col(col).isNotNull()).groupBy(col).agg(F.avg("ref_price").alias(f"_{k}_mean"))
            glob = glob.join(means, col, "full")
        per_item = per_item.join(glob, col, "left")

    # The listing's other columns travel as one, which is null in the rows of the history.
    item = F.struct(*[c for c in per_item.columns if c not in RANK_KEYS.values()])
    rows = candidates.select("user_id", "auction_id").join(per_item.select(*RANK_KEYS.values(), item.alias("_item")), "auction_id", "left")
    history = keyed.select("user_id", *RANK_KEYS.values(), "w", "b", "watch_actioned", "bid_actioned")
    # Dealt out by user, the rows stay where they are for every key within a user.
    rows = rows.withColumn("_wanted", F.lit(True)).unionByName(history, allowMissingColumns=True).repartition("user_id")
    for k, col in RANK_KEYS.items():
        same = Window.partitionBy("user_id", col)
        if k == "auction":
            # A pair has one row of history.
            found = {c: F.max(c).over(same) for c in ("watch_actioned", "bid_actioned")}
            found |= {f"{name}_user_{k}_cnt": F.max(c).over(same) for name, c in (("watch", "w"), ("bid", "b"))}
        else:
            found = {f"{name}_user_{k}_cnt": F.when(F.col(col).isNotNull(), F.sum(c).over(same)) for name, c in (("watch", "w"), ("bid", "b"))}
        rows = rows.withColumns(found)
    rows = rows.where("_wanted").drop("_wanted", "w", "b").select("*", "_item.*").drop("_item")

    prof = user_watch_profile(w_pairs, listings, period.o)
    rows = rows.join(prof.select(
        "user_id",
        F.col("watch_cnt").alias("user_watch_cnt"), F.col("relist_mean").alias("user_relist_mean"),
        F.col("relist_sum").alias("user_relist_sum"), F.col("price_mean").alias("user_price_mean"),
        F.col("price_sum").alias("user_price_sum"), F.col("last_watch_days").alias("user_last_watch_days"),
    ), "user_id", "left")

    zero = F.lit(0).cast("bigint")
    counts = {c: F.coalesce(F.col(c), zero) for c in RANK_STAGE_COLUMNS if c.endswith("_cnt")}
    rows = rows.withColumns(counts).withColumns({
        "watch_actioned": F.coalesce("watch_actioned", F.lit(0)),
        "bid_actioned": F.coalesce("bid_actioned", F.lit(0)),
        "user_relist_mean": F.coalesce("user_relist_mean", F.lit(0.0)),
        "user_relist_sum": F.coalesce("user_relist_sum", zero),
        "user_price_mean": F.coalesce("user_price_mean", F.lit(0.0)),
        "user_price_sum": F.coalesce("user_price_sum", F.lit(0.0)),
        "user_last_watch_days": F.coalesce("user_last_watch_days", F.lit(999).cast("bigint")),
        "item_last_watch_days": F.coalesce(elapsed_days("_item_last", period.o), zero),
        "listing_age_days": elapsed_days("created_at", period.o),
    })
    rows = rows.withColumns({
        "user_price_ratio": safe_ratio("user_price_mean", "ref_price"),
        "user_relist_ratio": safe_ratio("user_relist_mean", "relist_count"),
        "brand_share": F.coalesce(safe_ratio("watch_user_brand_cnt", "user_watch_cnt"), F.lit(0.0)),
        "class_share": F.coalesce(safe_ratio("watch_user_class_cnt", "user_watch_cnt"), F.lit(0.0)),
        "price_rate_to_brand": safe_ratio("ref_price", "_brand_mean"),
        "price_rate_to_class": safe_ratio("ref_price", "_class_mean"),
    })
    return rows.select(*RANK_STAGE_COLUMNS)


def with_relevance(stage: DataFrame) -> DataFrame:
    """Stage rows plus their binary ``label`` and ``weight`` = ``max(watch, 2 x bid, 1)``."""
    return stage.withColumns({
        "label": F.when((F.col("watch_actioned") == 1) | (F.col("bid_actioned") == 1), 1).otherwise(0),
        "weight": F.greatest(F.col("watch_actioned"), F.col("bid_actioned") * 2, F.lit(1)).cast("int"),
    })


def ranking_training_table(stage: DataFrame) -> DataFrame:
    """Label, weight and per-user group size, ordered by user and listing."""
    size = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    out = with_relevance(stage.select("user_id", "auction_id", "watch_actioned", "bid_actioned"))
    return out.select("user_id", "auction_id", "label", "weight", size.alias("group_size")).orderBy("user_id", "auction_id")


def training_candidates(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    """Candidates plus every truly watched or bid-on pair, once each, with labels."""
    cand = candidates.select("user_id", "auction_id").distinct().withColumn("_cand", F.lit(1))
    out = cand.join(labels, ["user_id", "auction_id"], "full")
    return out.select(
        "user_id", "auction_id",
        F.coalesce("watch_actioned", F.lit(0)).alias("watch_actioned"),
        F.coalesce("bid_actioned", F.lit(0)).alias("bid_actioned"),
        F.coalesce("_cand", F.lit(0)).alias("from_candidates"),
    )


def cascade_candidates(
    ranked: DataFrame, known: DataFrame, sold: DataFrame, labels: DataFrame, period: Period
) -> DataFrame:
    """Pairs for the final ranking, from two sources, once each and with labels.

    ``ranked`` holds each member's best pairs of the shortlist grid, ``known``
    the listings of products a member knows; of the latter, listings sold
    before the cutoff are left out.
    """
    unsold = known.join(cut_sold(sold, period), "auction_id", "left_anti")
    source = lambda df, grid, products: df.select(
        "user_id", "auction_id", F.lit(grid).alias("from_grid"), F.lit(products).alias("from_products")
    )
    pairs = source(ranked, 1, 0).unionByName(source(unsold, 0, 1)).groupBy("user_id", "auction_id").agg(
        F.max("from_grid").alias("from_grid"), F.max("from_products").alias("from_products")
    )
    actions = [F.coalesce(c, F.lit(0)).alias(c) for c in ("watch_actioned", "bid_actioned")]
    return pairs.join(labels, ["user_id", "auction_id"], "left").select(*pairs.columns, *actions)


def submission_candidates(
    listings: DataFrame, watches: DataFrame, bids: DataFrame, target: DataFrame, period: Period
) -> DataFrame:
    """Same-product candidates of every target member, with the member's history watch count."""
    users = target.select("user_id")
    cands = same_product_candidates(listings, watches, bids, period, users)
    w_pairs, _ = history_pairs(watches, bids, listings, period)
    wc = w_pairs.join(users, "user_id", "left_semi").groupBy("user_id").agg(
        F.sum("w").cast("bigint").alias("user_watch_cnt")
    )
    return cands.join(wc, "user_id", "left").select(
        "user_id", "auction_id", "product_id", F.coalesce("user_watch_cnt", F.lit(0).cast("bigint")).alias("user_watch_cnt")
    )


def recent_watch_counts(watches: DataFrame, period: Period, days: int = 7) -> DataFrame:
    """Per listing: watches with ``oldest - days < ts <= oldest``."""
    w = timed(watches).where((F.col("ts") > period.minus_days(days)) & (F.col("ts") <= period.o))
    return w.groupBy("auction_id").agg(F.count(F.lit(1)).alias("score"))



def by_activity(users: DataFrame, events: DataFrame, heavy: int = 50) -> DataFrame:
    """Users and their mean ``ranker`` and ``popularity`` NDCG by number of ``events``: none, light, heavy."""
    sizes = events.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    activity = F.when(F.col("_n") >= heavy, "heavy").when(F.col("_n") > 0, "light").otherwise("none")
    return users.join(sizes, "user_id", "left").groupBy(activity.alias("activity")).agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("ranker").alias("ranker_ndcg"), F.avg("popularity").alias("popularity_ndcg")
    )


def new_brand_lines(listings: DataFrame, watches: DataFrame, period: Period) -> DataFrame:
    """Brand and line pairs listed in ``period`` and never before, with their listings and how many were watched in it.

    A missing brand or line is a value like any other.  Both sides of the
    anti-join have one row per pair, so the many listings without a line meet
    as one row.
    """
    pair = ["brand_id", "line_id"]
    within = lambda c: (F.col(c) >= period.o) & (F.col(c) < period.n)
    watched = watches.where(within("ts")).select("auction_id").distinct().withColumn("_watched", F.lit(1))
    week = listings.where(within("created_at")).join(watched, "auction_id", "left")
    counted = week.groupBy(*pair).agg(F.count("*").alias("n_listings"), F.count("_watched").alias("n_watched"))
    earlier = listings.where(F.col("created_at") < period.o).select(*pair).distinct()
    return anti_join_distinct(counted, earlier, pair)
