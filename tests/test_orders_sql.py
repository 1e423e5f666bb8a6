"""Order-table jobs against the same rules stated in SQL and run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tillflow import jobs
from tillflow.plans.orders_sql import QUERIES


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_equals_sql(spark, odd, name):
    con = duckdb.connect()
    for t in ("orders", "lineitem", "part"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    cur = con.execute(QUERIES[name])
    cols = [d[0] for d in cur.description]
    exp = sorted(cur.fetchall(), key=repr)
    got = sorted((tuple(r) for r in getattr(jobs, name)(spark, odd).select(*cols).collect()), key=repr)
    assert got == exp
