"""Products bought together, sales per shop, recovered transactions and heavy
hitters, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations

import brute
import pyarrow.parquet as pq
import pytest
from conftest import feed_of

from tillflow import jobs
from tillflow.operators.baskets import also_bought
from tillflow.operators.sketches import heavy_hitters
from tillflow.sources.recovery import complete_objects
from tillflow.streaming.shops import ShopSales


def plain_partners(recs) -> set[tuple]:
    alone, together = Counter(), Counter()
    for _, value in recs:
        names = sorted({i[0] for i in brute.price_items(brute.load(value)) or []})
        alone.update(names)
        together.update(combinations(names, 2))
    partners: dict = {}
    for (a, b), n in together.items():
        score = Fraction(n, alone[a] + alone[b] - n)
        partners.setdefault(a, []).append((-score, b, n))
        partners.setdefault(b, []).append((-score, a, n))
    return {
        (name, rank, other, n, float(-score))
        for name, found in partners.items()
        for rank, (score, other, n) in enumerate(sorted(found)[:10], 1)
    }


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_also_bought_equals_plain_python(spark, data_dir, table):
    got = jobs.also_bought(spark, f"{data_dir}/{table}").collect()
    assert len(got) == len({(r.name, r.rank) for r in got})
    assert {tuple(r) for r in got} == plain_partners(brute.records(f"{data_dir}/{table}"))


def test_close_scores_keep_their_order(spark):
    """Made-up baskets with ties; a repeated name in a basket counts once."""
    baskets = ["ab", "ab", "aabb", "ac", "acd", "d", "", "bd", "cd"]
    docs = [json.dumps({"products": [{"name": n, "amount": 1, "pricePerUnit": 1} for n in b]}) for b in baskets]
    got = {tuple(r) for r in also_bought(feed_of(spark, docs)).collect()}
    assert got == plain_partners(list(enumerate(docs)))


def shop_of(value: str):
    doc = brute.load(value)
    shop = doc.get("shop")
    number = shop.get("ID") if isinstance(shop, dict) else None
    if isinstance(number, str) and brute.NUM.match(number):
        number = float(number) if any(c in number for c in ".eE") else int(number)
    if isinstance(number, bool) or not isinstance(number, (int, float)):
        return None
    return int(number) if -(2**63) <= int(number) < 2**63 else None


def plain_sales(rows) -> dict:
    first, out = {}, {}
    for r in rows:
        first.setdefault(r["seq"], r)
    for r in first.values():
        items = brute.price_items(brute.load(r["value"]))
        if items is not None:
            hour = r["ts"].replace(tzinfo=None, minute=0, second=0, microsecond=0)
            row = out.setdefault((hour, shop_of(r["value"])), [0, 0, 0])
            row[0] += 1
            row[1] += len(items)
            row[2] += sum(a * p for _, a, p in items)
    return {k: tuple(v) for k, v in out.items()}


def sales_rows(df) -> dict:
    rows = df.selectExpr("date_format(hour, 'yyyy-MM-dd HH:mm:ss') AS hour", "shop_id", "transactions", "items", "revenue").collect()
    out = {(dt.datetime.fromisoformat(r.hour), r.shop_id): (r.transactions, r.items, r.revenue) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_hourly_shop_sales_equal_plain_python(spark, data_dir, table):
    rows = pq.read_table(f"{data_dir}/{table}/feed_events.parquet").to_pylist()
    assert sales_rows(jobs.stream_hourly_shop_sales(spark, f"{data_dir}/{table}")) == plain_sales(rows)


def test_late_sales_count_in_their_own_hour(spark, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.001/feed_events.parquet")
    feed = spark.read.parquet(f"{data_dir}/sf0.001/feed_events.parquet")
    sales = ShopSales(spark, tempfile.mkdtemp(prefix="tillflow-sales-"))
    for n, part in enumerate(["seq % 3 = 2", "seq % 3 = 2", "seq % 3 = 0", "seq % 3 = 1 OR seq % 7 = 0"]):
        sales.add(feed.where(part), n)
        sales.add(feed.where(part), n)  # run again, as after a failure
    assert sales_rows(sales.latest()) == plain_sales(table.to_pylist())


@pytest.mark.parametrize("piece", ['{"a":', '{"a":[{"b":1},', '{"{"', "{ "])
def test_time_grows_with_the_text_only(piece):
    def seconds(n: int) -> float:
        began = time.process_time()
        list(complete_objects(piece * n))
        return time.process_time() - began

    seconds(1000)
    assert seconds(200_000) < 40 * seconds(20_000) + 0.5


@pytest.mark.parametrize("seed", range(3))
def test_steady_sellers_are_heavy_hitters(spark, seed):
    """Made-up sales in which the best products earn a little all the time, and
    others more than they within any stretch."""
    rng = random.Random(seed)
    items = [(f"steady{k}", 20 + k) for k in range(25) for _ in range(200)]
    for stretch in range(200):
        items[stretch * 25 : stretch * 25] = [(f"once{stretch}-{k}", 300) for k in range(40)]
    items += [(f"steady{rng.randrange(25)}", -rng.randrange(50)) for _ in range(500)]
    true = Counter()
    for name, amount in items:
        true[name] += amount
    counters, everything = 100, sum(abs(a) for _, a in items)
    got = heavy_hitters(spark.createDataFrame(items, "name STRING, line_total BIGINT").coalesce(3), 20, counters=counters).collect()
    bound, least = everything / counters, sorted(true.values())[-20]
    assert [r.rank for r in got] == list(range(1, 21))
    assert all(abs(r.est_total - true[r.name]) <= bound for r in got)
    assert {n for n, t in true.items() if t > least + 2 * bound} <= {r.name for r in got}
    assert all(true[r.name] >= least - 2 * bound for r in got)
