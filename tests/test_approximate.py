"""Approximate quantiles stay within their rank-error bound of the exact ranks."""

import math

import numpy as np
import pandas as pd

from mercato.jobs import auction, retail
from mercato.sources.tables import read_table


def within_rank_bound(values, returned, p):
    v = np.sort(np.asarray(values))
    n = len(v)
    exact_rank = math.ceil(p * n)
    lo = np.searchsorted(v, returned, side="left") + 1
    hi = np.searchsorted(v, returned, side="right")
    slack = max(1, 0.01 * n)
    return lo - slack <= exact_rank <= hi + slack


def test_price_quartiles_within_bound(spark, sf001):
    got = {r.brand_id: r for r in auction.approx_price_quantiles(spark, sf001).collect()}
    listings = read_table(spark, sf001, "listings").toPandas()
    vals = listings.dropna(subset=["brand_id", "ref_price"]).groupby("brand_id")["ref_price"]
    assert set(got) == set(vals.groups)
    for brand, series in vals:
        r = got[brand]
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert within_rank_bound(series.to_numpy(), q, p), (brand, p)


def test_demand_quantiles_within_bound(spark, sf001):
    got = {r.cat_id: r for r in retail.approx_demand_quantiles(spark, sf001).collect()}
    sales = read_table(spark, sf001, "store_sales").toPandas().drop_duplicates("id")
    days = [c for c in sales.columns if c.startswith("d_")]
    for cat, g in sales.groupby("cat_id"):
        vals = pd.Series(g[days].to_numpy().ravel()).dropna().to_numpy()
        r = got[cat]
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert within_rank_bound(vals, q, p), (cat, p)


def test_item_reach_is_exact_when_small_and_close_when_large(spark, sf001):
    got = {r.auction_id: r.reach for r in auction.approx_item_reach(spark, sf001).collect()}
    exact = read_table(spark, sf001, "watches").toPandas().groupby("auction_id", dropna=False)["user_id"].nunique().to_dict()
    assert set(got) == set(exact)
    assert all(got[k] == n for k, n in exact.items() if n <= 10)
    assert all(abs(got[k] - n) <= 0.1 * n for k, n in exact.items())
