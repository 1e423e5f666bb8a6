"""Reports over the feed and the request log, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from itertools import combinations

import brute
import pyarrow.parquet as pq
import pytest
from conftest import feed_of
from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.plans.outages import feed_outages
from tillflow.plans.reports import resent_revenue, spending_by_buyer_group

TABLES = pytest.mark.parametrize("table", ["sf0.001", "odd"])


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@TABLES
def test_daily_closing_revenue(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    records = {r["seq"]: r for r in pq.read_table(f"{folder}/feed_events.parquet").to_pylist()}
    sales = defaultdict(lambda: [0, 0])
    for r in records.values():
        for name, amount, price in brute.price_items(brute.load(r["value"])) or []:
            row = sales[name, r["ts"].date()]
            row[0] += 1
            row[1] += amount * price
    last, want = max(day for _, day in sales), set()
    for name in {n for n, _ in sales}:
        day, total = min(d for n, d in sales if n == name), 0
        while day <= last:
            items, revenue = sales.get((name, day), (0, 0))
            total += revenue
            want.add((name, day, items, revenue, total))
            day += dt.timedelta(1)
    assert rows_of(jobs.daily_closing_revenue(spark, folder)) == want


def plain_resent(recs) -> set[tuple]:
    seen, sums = set(), defaultdict(lambda: [0, 0, 0])
    for _, value in sorted(recs):
        items = brute.price_items(brute.load(value)) or []
        again = value in seen
        seen.add(value)
        for name, amount, price in items:
            sums[name][0] += amount * price
            sums[name][1] += amount * price * again
        for name in {i[0] for i in items}:
            sums[name][2] += again
    return {(name, *row) for name, row in sums.items() if row[2]}


@TABLES
def test_resent_revenue(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    assert rows_of(jobs.resent_revenue(spark, folder)) == plain_resent(brute.records(folder))


def test_resent_texts_are_exact(spark):
    """Made-up records: white space makes a text another one, and a product
    that stands twice in a record counts once among the records."""
    item = {"name": "a", "amount": 2, "pricePerUnit": 3}
    twice, other = json.dumps({"products": [item, item]}), json.dumps({"products": [item | {"name": "b"}]})
    docs = [twice, other, twice + " ", twice, twice, other[:-1], None, None, '{"products": []}', '{"products": []}']
    assert rows_of(resent_revenue(feed_of(spark, docs))) == plain_resent(list(enumerate(docs))) == {("a", 48, 24, 2)}


def plain_spending(recs) -> set[tuple]:
    fields, sums = ("sex", "education", "wealth"), defaultdict(lambda: [0, 0, 0])
    for _, value in recs:
        doc = brute.load(value)
        items = brute.price_items(doc)
        if items is None or brute.sex_of(doc) is None:
            continue
        buyer = {f: v if isinstance(v := doc["client"].get(f), str) else None for f in fields}
        for size in range(4):
            for used in combinations(fields, size):
                row = sums[(",".join(used), *(buyer[f] if f in used else None for f in fields))]
                row[0] += 1
                row[1] += len(items)
                row[2] += sum(a * p for _, a, p in items)
    return {(*key, *row) for key, row in sums.items()}


@TABLES
def test_spending_by_buyer_group(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    assert rows_of(jobs.spending_by_buyer_group(spark, folder)) == plain_spending(brute.records(folder))


def test_unknown_buyers_are_a_group(spark):
    """Made-up buyers with missing and odd fields."""
    docs = [json.dumps({"products": [], "client": {"sex": "F", **more}})
            for more in ({}, {"education": None}, {"education": "null", "wealth": 3}, {"wealth": ""}, {"education": {}})]
    assert rows_of(spending_by_buyer_group(feed_of(spark, docs))) == plain_spending(list(enumerate(docs)))
    assert rows_of(spending_by_buyer_group(feed_of(spark, ["{}"]))) == set()


def plain_outages(responses, endpoints) -> set[tuple]:
    retries = {e["endpoint_id"]: e["max_retries"] for e in endpoints
               if e["url"] is not None and e["max_retries"] >= -1 and e["retry_delay_ms"] >= 0}
    feeds, out = defaultdict(list), set()
    for r in sorted(responses, key=lambda r: (r["requested_at"], r["response_id"])):
        feeds[r["endpoint_id"]].append(r)
    for feed, requests in feeds.items():
        run = []
        for r in [*requests, None]:
            if r and r["body_id"] is None and r["error"] is not None:
                run.append(r)
            elif run:
                most = retries.get(feed)
                out.add((run[0]["response_id"], feed, run[0]["requested_at"], r and r["requested_at"], len(run), run[-1]["error"],
                         None if most is None else 0 <= most < len(run)))
                run = []
    return out


def outage_rows(df) -> set[tuple]:
    times = [f"unix_micros({c}) AS {c}" for c in ("started_at", "ended_at")]
    return rows_of(df.selectExpr("first_response_id", "endpoint_id", *times, "failures", "last_error", "retries_ran_out"))


def in_micros(rows: set[tuple]) -> set[tuple]:
    def micros(t):
        return t and (t.replace(tzinfo=None) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)

    return {(a, b, micros(began), micros(ended), *rest) for a, b, began, ended, *rest in rows}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_feed_outages(spark, data_dir, table):
    tables = [pq.read_table(f"{data_dir}/{table}/{n}.parquet").to_pylist() for n in ("feed_responses", "feed_endpoints")]
    want = plain_outages(*tables)
    assert want and outage_rows(jobs.feed_outages(spark, f"{data_dir}/{table}")) == in_micros(want)


def test_outages_over_several_days(spark):
    """Made-up requests: long runs, days with one request, and equal times."""
    rng = random.Random(5)
    endpoints = [{"endpoint_id": n, "url": None if n == 3 else "u", "max_retries": n - 1, "retry_delay_ms": 0, "read_timeout_ms": None} for n in range(6)]
    rows = []
    for n in range(3000):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(hours=6 * rng.randrange(400))
        body, error = rng.choice([(None, "reset"), (None, "timeout"), (None, "refused"), (1, None), (1, "reset"), (None, None)][: rng.choice([3, 6])])
        rows.append({"response_id": n, "endpoint_id": rng.randrange(8), "requested_at": at, "body_id": body, "error": error})
    responses = spark.createDataFrame(
        [(r["response_id"], r["endpoint_id"], str(r["requested_at"]), r["body_id"], r["error"]) for r in rows],
        "response_id BIGINT, endpoint_id BIGINT, requested_at STRING, body_id BIGINT, error STRING",
    ).withColumn("requested_at", F.to_timestamp("requested_at"))
    feeds = spark.createDataFrame(
        [tuple(e.values()) for e in endpoints], "endpoint_id BIGINT, url STRING, max_retries BIGINT, retry_delay_ms BIGINT, read_timeout_ms BIGINT")
    assert outage_rows(feed_outages(responses, feeds)) == in_micros(plain_outages(rows, endpoints))
