"""Running revenue and buyer counts: golden rows, edge cases, whole tables."""

from __future__ import annotations

import json

import brute
from conftest import feed_of

from tillflow.operators import running


def _doc(items, sex="F", quote=True):
    q = (lambda v: str(v)) if quote else (lambda v: v)
    return json.dumps(
        {
            "products": [{"name": n, "amount": q(a), "pricePerUnit": q(p)} for n, a, p in items],
            "client": {"age": "number", "sex": sex},
        }
    )


# Three made-up transactions: every item is named "product", every number is
# quoted, and the client's age holds the placeholder word.
GOLDEN = [
    _doc([("product", 1, 10), ("product", 2, 20)], "F"),
    _doc([("product", 1, 70), ("product", 1, 30)], "M"),
    _doc([("product", 2, 1), ("product", 2, 9)], "F"),
]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_golden_revenue_all_six_updates(spark):
    got = _rows(running.running_revenue(feed_of(spark, GOLDEN)), ["seq", "pos", "line_total", "label", "total"])
    assert got == [
        (0, 0, 10, "product", 10),
        (0, 1, 40, "Sum", 50),
        (1, 0, 70, "Sum", 120),
        (1, 1, 30, "Sum", 150),
        (2, 0, 2, "Sum", 152),
        (2, 1, 18, "Sum", 170),
    ]


def test_golden_buyer_counts(spark):
    got = _rows(running.running_buyer_counts(feed_of(spark, GOLDEN)), ["seq", "sex", "n"])
    assert got == [(0, "F", 1), (1, "M", 1), (2, "F", 2)]


def test_totals_are_per_name_and_zero_keeps_label(spark):
    docs = [_doc([("a", 1, 5), ("b", 1, 7), ("a", 1, 1)]), _doc([("c", 1, 5), ("c", 1, -5), ("c", 1, 2)])]
    got = _rows(running.running_revenue(feed_of(spark, docs)), ["seq", "pos", "label", "total"])
    assert got == [(0, 0, "a", 5), (0, 1, "b", 7), (0, 2, "Sum", 6), (1, 0, "c", 5), (1, 1, "Sum", 0),
                   (1, 2, "Sum", 2)]


def test_product_named_sum_is_its_own_key(spark):
    docs = [_doc([("a", 1, 1), ("a", 1, 2), ("Sum", 1, 9)])]
    got = _rows(running.running_revenue(feed_of(spark, docs)), ["pos", "label", "total"])
    assert got == [(0, "a", 1), (1, "Sum", 3), (2, "Sum", 9)]


def test_odd_records(spark):
    # Made-up records covering the reading rules.
    docs = [
        '{"products": [{"name": "x", "amount": 2.7, "pricePerUnit": "-2.7"}], "client": {"sex": "f"}}',
        '{"products": [{"name": "x", "amount": "number", "pricePerUnit": 1}], "client": {"sex": "X"}}',
        '{"products": [{"name": "x", "amount": 3000000000, "pricePerUnit": 1}], "client": {"sex": ""}}',
        '{"products": [{"name": "x", "amount": 1, "pricePerUnit": 1}]}{"products": []}',
        '  {"products": [], "client": {"sex": " F"}}\n',
        '{"products": {"name": "x"}, "client": {"sex": "F"}}',
        '{"products": [{"name": "y", "amount": 50000, "pricePerUnit": 50000}], "client": "F"}',
        '{"products": [{"name": "x", "amount": "NaN", "pricePerUnit": 1}], "client": {"sex": null}}',
        None,
        "",
        '{"products": [{"name": "x", "amount": 1, "pricePerUnit": 1}',
        '{"products": [{"name": null, "amount": 1, "pricePerUnit": 1}]}',
        '[{"products": []}]',
    ]
    recs = list(enumerate(docs))
    feed = feed_of(spark, docs)
    rev = {(r.seq, r.pos): (r.name, r.line_total, r.label, r.total) for r in running.running_revenue(feed).collect()}
    assert rev == brute.running_revenue(recs)
    assert rev[(0, 0)] == ("x", -4, "x", -4)
    assert rev[(6, 0)][1] == 2500000000
    buy = {r.seq: (r.sex, r.n) for r in running.running_buyer_counts(feed).collect()}
    assert buy == brute.running_buyers(recs)
    assert set(buy) == {0, 1, 2, 4, 5}


def test_copies_count_once_and_repeats_twice(spark):
    doc = _doc([("a", 1, 5)])
    feed = feed_of(spark, [doc, doc])
    feed = feed.unionByName(feed.where("seq = 0"))
    got = _rows(running.running_revenue(feed), ["seq", "label", "total"])
    assert got == [(0, "a", 5), (1, "Sum", 10)]


def test_int32_wrap(spark):
    docs = [_doc([("y", 50000, 50000), ("y", 50000, 50000)])]
    got = _rows(running.running_revenue_int32(feed_of(spark, docs)), ["pos", "line_total", "total"])
    assert got == [(0, brute.wrap32(2500000000), brute.wrap32(2500000000)),
                   (1, brute.wrap32(2500000000), brute.wrap32(5000000000))]


def test_bucketed_sum_equals_brute_force(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_events.parquet")
    recs = brute.records(sf001)
    for buckets in (None, 7, 113, [], [5], [3, 4, 90, 2000]):
        got = {(r.seq, r.pos): (r.name, r.line_total, r.label, r.total)
               for r in running.running_revenue(feed, buckets=buckets).collect()}
        assert got == brute.running_revenue(recs)
        buyers = {r.seq: (r.sex, r.n) for r in running.running_buyer_counts(feed, buckets=buckets).collect()}
        assert buyers == brute.running_buyers(recs)


def test_odd_tables(spark, odd):
    feed = spark.read.parquet(f"{odd}/feed_events.parquet")
    recs = brute.records(odd)
    got = {(r.seq, r.pos): (r.name, r.line_total, r.label, r.total)
           for r in running.running_revenue(feed, buckets=50).collect()}
    assert got == brute.running_revenue(recs)


def test_latest_equals_last_each(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_events.parquet")
    each = running.running_revenue(feed).collect()
    last = {}
    for r in sorted(each, key=lambda r: (r.seq, r.pos)):
        last[r.name] = r.total
    latest = {r.name: r.total for r in running.running_revenue(feed, emit="latest").collect()}
    assert latest == last


def test_parse_transactions_policies(spark):
    import pytest
    from pyspark.errors import PySparkException

    from tillflow.operators.parse import parse_transactions

    feed = feed_of(spark, [GOLDEN[0], "not json"])
    tagged = {r.seq: r.error for r in parse_transactions(feed, "buyers", "tag").collect()}
    assert tagged[0] is None and tagged[1]
    full = {r.seq: r for r in parse_transactions(feed, "all", "tag").collect()}
    assert full[0].transaction.client.sex == "F" and full[0].transaction.client.age is None
    with pytest.raises(PySparkException):
        parse_transactions(feed, "price", "fail").collect()


def test_buckets_hold_equally_many_rows(spark):
    from pyspark.sql import functions as F

    # A few huge and a few very old arrival numbers beside 40,000 usual ones.
    seqs = spark.range(40_000).union(spark.range(5).selectExpr("id + 1000000000000000")).union(spark.range(5).selectExpr("id - 1000000000000000"))
    buckets = running.seq_buckets(seqs.toDF("seq"))
    sizes = [r["count"] for r in seqs.groupBy(running.bucket_of(F.col("id"), buckets)).count().collect()]
    assert len(sizes) >= 8 and max(sizes) < 2 * 40_000 / len(sizes)


def test_unread_fields_never_matter(spark):
    """Made-up records that repeat keys, read and unread ones."""
    from tillflow.operators.parse import parse_buyer_branch, parse_price_branch
    from tillflow.session import use_utc

    use_utc(spark)
    item = '"products":[{"name":"a","amount":1,"pricePerUnit":2,"note":1,"note":2}]'
    texts = [f'{{{item},"till":1,"till":2}}', '{"client":{"sex":"F","age":1,"age":2},"x":1,"x":[]}', f'{{{item}}} {{{item}}}', f'{{{item}}}]']
    feed = feed_of(spark, texts)
    assert [r.valid for r in parse_price_branch(feed).orderBy("seq").collect()] == [True, False, False, False]
    assert [r.valid for r in parse_buyer_branch(feed).orderBy("seq").collect()] == [False, True, False, False]
