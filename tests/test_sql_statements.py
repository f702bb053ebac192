"""Each job with a DuckDB statement returns the same rows as the statement at sf0.01."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from mercato.jobs import auction, models, profile, retail, streams
from mercato.jobs.sql import sql_statements
from mercato.sources.schemas import AUCTION_TABLES, RETAIL_TABLES

JOB_MODULES = (retail, auction, models, profile, streams)
STATEMENTS = sql_statements()


def job(name):
    for mod in JOB_MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def sort_key(row):
    # exact fields first; floats only coarsely, so float noise cannot reorder rows
    return tuple((0, repr(round(v, 3))) if isinstance(v, float) else (1, repr(v)) for v in row)


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=sort_key)


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (a != a and b != b) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in [*RETAIL_TABLES, *AUCTION_TABLES]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, sf001, duck, name):
    df = job(name)(spark, sf001)
    got = canon(tuple(r) for r in df.collect())
    res = duck.execute(STATEMENTS[name])
    want = canon(res.fetchall())
    assert [c for c in df.columns] == [d[0] for d in res.description]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same(x, y) for x, y in zip(g, w)), (g, w)
