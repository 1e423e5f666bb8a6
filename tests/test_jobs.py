"""Whole-table jobs compared with plain-Python statements of their results."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict

import brute
import pyarrow.parquet as pq
import pytest

from tillflow import jobs


@pytest.fixture(scope="module")
def recs(sf001):
    return brute.records(sf001)


def test_parse_branches(spark, sf001, recs):
    price = {r.seq: (r.valid, r.n_products, r.error is None) for r in jobs.parse_price_branch(spark, sf001).collect()}
    buyer = {r.seq: (r.valid, r.sex, r.error is None) for r in jobs.parse_buyer_branch(spark, sf001).collect()}
    assert len(price) == len(recs) == len(buyer)
    for seq, v in recs:
        obj = brute.load(v)
        items = brute.price_items(obj)
        assert price[seq] == (items is not None, None if items is None else len(items), items is not None)
        sex = brute.sex_of(obj)
        assert buyer[seq] == (sex is not None, sex, sex is not None)


def test_explode_products(spark, sf001, recs):
    got = {(r.seq, r.pos): (r.name, r.amount, r.price_per_unit) for r in jobs.explode_products(spark, sf001).collect()}
    exp = {}
    for seq, v in recs:
        obj = brute.load(v)
        if obj is None or not isinstance(obj.get("products"), list):
            continue
        for pos, e in enumerate(obj["products"]):
            if not isinstance(e, dict):
                exp[(seq, pos)] = (None, None, None)
                continue
            n = e.get("name")
            exp[(seq, pos)] = (n if isinstance(n, str) else None, brute.to_int32(e.get("amount")),
                               brute.to_int32(e.get("pricePerUnit")))
    assert got == exp


def test_latest_top_and_estimates(spark, sf001, recs):
    rev = brute.running_revenue(recs)
    totals, counts, last = defaultdict(int), Counter(), {}
    for (seq, _pos), (name, lt, _l, _t) in sorted(rev.items()):
        totals[name] += lt
        counts[name] += 1
        last[name] = seq
    got = {r.name: (r.total, r.updates, r.last_seq) for r in jobs.latest_revenue_per_product(spark, sf001).collect()}
    assert got == {n: (totals[n], counts[n], last[n]) for n in totals}
    ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    top = [(r.rank, r.name, r.total) for r in jobs.top_products_by_revenue(spark, sf001).orderBy("rank").collect()]
    assert [(n, t) for _, n, t in top] == ranked
    assert [r for r, _, _ in top] == list(range(1, 21))
    est = jobs.approx_distinct_product_names(spark, sf001).first().n_names
    assert abs(est - len(totals)) <= max(1, 0.05 * len(totals))
    qs = {r.name: r for r in jobs.approx_line_total_quantiles(spark, sf001).collect()}
    by_name = defaultdict(list)
    for (name, lt, _l, _t) in rev.values():
        by_name[name].append(lt)
    for name, vals in by_name.items():
        row = qs[name]
        assert row.n == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)


def test_buyer_latest(spark, sf001, recs):
    b = brute.running_buyers(recs)
    exp = {}
    for seq, (s, n) in sorted(b.items()):
        exp[s] = (n, seq)
    got = {r.sex: (r.n, r.last_seq) for r in jobs.latest_buyer_counts(spark, sf001).collect()}
    assert got == exp


def test_feed_reports(spark, sf001, recs):
    ends = dict(
        (r["seq"], r["endpoint_id"])
        for r in pq.read_table(f"{sf001}/feed_events.parquet", columns=["seq", "endpoint_id"]).to_pylist()
    )
    exp = defaultdict(lambda: [0, 0, 0, 0])
    sizes = Counter()
    for seq, v in recs:
        obj = brute.load(v)
        e = exp[ends[seq]]
        e[0] += 1
        e[1] += brute.price_items(obj) is not None
        e[2] += brute.sex_of(obj) is not None
        e[3] += obj is None
        if obj is not None and isinstance(obj.get("products"), list):
            sizes[len(obj["products"])] += 1
    got = {r.endpoint_id: [r.records, r.price_valid, r.buyers_valid, r.not_object]
           for r in jobs.feed_validation_summary(spark, sf001).collect()}
    assert got == dict(exp)
    got_sizes = {r.n_products: r.transactions for r in jobs.basket_size_distribution(spark, sf001).collect()}
    assert got_sizes == dict(sizes)


def test_compact_and_quarantine(spark, sf001, recs):
    compact = jobs.compact_landing_table(spark, sf001)
    assert compact.count() == len(recs) == compact.select("seq").distinct().count()
    q = {r.seq: (r.price_ok, r.buyers_ok) for r in jobs.quarantine_bad_records(spark, sf001).collect()}
    exp = {}
    for seq, v in recs:
        obj = brute.load(v)
        p, b = brute.price_items(obj) is not None, brute.sex_of(obj) is not None
        if not (p and b):
            exp[seq] = (p, b)
    assert q == exp


def test_resume_matches_running_tail(spark, sf001, recs):
    state = pq.read_table(f"{sf001}/resume_state.parquet").to_pylist()
    through = state[0]["through_seq"]
    rev_base = {r["key"]: (r["total"], r["rows_seen"]) for r in state if r["branch"] == "revenue"}
    buy_base = {r["key"]: r["total"] for r in state if r["branch"] == "buyers"}
    tail = [(s, v) for s, v in recs if s > through]
    got = {(r.seq, r.pos): (r.name, r.line_total, r.label, r.total)
           for r in jobs.resume_running_revenue(spark, sf001).collect()}
    assert got == brute.running_revenue(tail, base=rev_base)
    got = {r.seq: (r.sex, r.n) for r in jobs.resume_buyer_counts(spark, sf001).collect()}
    assert got == brute.running_buyers(tail, base=buy_base)


def _h(seed, seq, field):
    return int(hashlib.md5(f"{seed}:{seq}:{field}".encode()).hexdigest()[:8], 16)


def test_generator_and_demo(spark, sf001, recs):
    got = {r.seq: r for r in jobs.generate_transactions(spark, sf001, seed=7).collect()}
    assert set(got) == {s for s, _ in recs}
    total = 0
    demo = {r.seq: r for r in jobs.demo_feed_running_revenue(spark, sf001, seed=7).collect()}
    for i, seq in enumerate(sorted(got)):
        r = got[seq]
        assert r.sex == ("F" if _h(7, seq, "sex") % 2 == 0 else "M")
        assert r.price_per_unit == 1 + _h(7, seq, "pricePerUnit") % 700
        assert r.amount == 1 + _h(7, seq, "amount") % 10
        doc = json.loads(r.value)
        assert doc["products"][0]["name"] == "string" and doc["client"]["sex"] == r.sex
        assert doc["products"][0]["amount"] == r.amount and doc["cashier"]["surname"] == "string"
        total += r.amount * r.price_per_unit
        assert (demo[seq].total, demo[seq].label) == (total, "string" if i == 0 else "Sum")


def test_endpoints(spark, sf001):
    rows = pq.read_table(f"{sf001}/feed_endpoints.parquet").to_pylist()
    got = {r.endpoint_id: (r.valid, r.read_timeout_ms, r.error is None)
           for r in jobs.validate_feed_endpoints(spark, sf001).collect()}
    for r in rows:
        ok = r["url"] is not None and r["max_retries"] >= -1 and r["retry_delay_ms"] >= 0
        assert got[r["endpoint_id"]] == (ok, r["read_timeout_ms"] or 5000, ok)


def test_rate_stream_generates_demo_documents(spark):
    from tillflow.sources.generator import generated_rate_stream

    run = __import__("tempfile").mkdtemp(prefix="tillflow-rate-")
    stream = generated_rate_stream(spark, seed=7, rows_per_batch=50)
    q = (stream.writeStream.format("parquet").option("path", f"{run}/out")
         .option("checkpointLocation", f"{run}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.read.parquet(f"{run}/out").collect()
    assert rows and len({r.seq for r in rows}) == len(rows)
    for r in rows:
        assert r.sex == ("F" if _h(7, r.seq, "sex") % 2 == 0 else "M")
        assert json.loads(r.value)["products"][0]["amount"] == r.amount


def test_heavy_hitters_within_bounds(spark, sf001, recs):
    rev = brute.running_revenue(recs)
    totals, absolute = defaultdict(int), 0
    for (name, lt, _l, _t) in rev.values():
        totals[name] += lt
        absolute += abs(lt)
    t20 = sorted(totals.values(), reverse=True)[19]
    got = jobs.approx_top_products_by_revenue(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r.est_total - totals[r.name]) <= 0.001 * absolute
        assert totals[r.name] >= t20 - 0.002 * absolute
    names = {r.name for r in got}
    assert all(n in names for n, t in totals.items() if t > t20 + 0.002 * absolute)
