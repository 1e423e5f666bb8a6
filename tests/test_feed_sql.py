"""Feed jobs against the same rules stated in SQL and run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from tillflow import jobs
from tillflow.plans.feed_sql import QUERIES, demo_queries

TABLES = ["feed_events", "resume_state"]
CHECKED = [
    "running_revenue", "running_buyer_counts", "explode_products", "top_products_by_revenue",
    "feed_validation_summary", "quarantine_bad_records", "resume_running_revenue", "price_documents",
    "console_updates",
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", CHECKED)
def test_job_equals_sql(spark, odd, name):
    cols, exp = _duck(odd, QUERIES[name])
    got = getattr(jobs, name)(spark, odd).select(*cols).collect()
    key = repr
    assert sorted((tuple(_norm(v) for v in r) for r in got), key=key) == sorted(
        (tuple(_norm(v) for v in r) for r in exp), key=key)


def test_demo_equals_sql(spark, odd):
    for name, sql in demo_queries(5).items():
        cols, exp = _duck(odd, sql)
        got = getattr(jobs, name)(spark, odd, seed=5).select(*cols).collect()
        assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in exp)
