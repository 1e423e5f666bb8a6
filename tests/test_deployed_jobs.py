"""The index, the live job and other whole jobs, against batch results."""

from __future__ import annotations

import json
import tempfile
import time

import brute
from conftest import feed_of
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.operators.udf import flat_map, price_pairs, running_reduce
from tillflow.plans.pipeline import LiveJob, captured_responses
from tillflow.streaming.replay import publish_ranges, stage_ranges


def rows(df) -> list[tuple]:
    return sorted(map(str, map(tuple, df.collect())))


def test_index_holds_one_document_per_update(spark, sf001):
    want = rows(jobs.price_documents(spark, sf001).select("seq", "pos", "price", "date"))
    assert rows(jobs.index_price_updates(spark, sf001)) == want
    assert rows(jobs.stream_index_price_updates(spark, sf001)) == want
    sizes = [r.actions for r in jobs.index_bulk_batching(spark, sf001).collect()]
    assert sum(sizes) == len(want) and max(sizes) == 10


def test_end_to_end_updates_equal_the_batch_jobs(spark, sf001):
    want = jobs.running_revenue(spark, sf001).selectExpr("'price' AS branch", "seq", "pos", "label", "total AS value").union(
        jobs.running_buyer_counts(spark, sf001).selectExpr("'buyers'", "seq", "CAST(NULL AS INT)", "sex", "n"))
    assert rows(jobs.feed_job_end_to_end(spark, sf001)) == rows(want)


def captured_totals(spark, folder: str) -> list[tuple]:
    landed = jobs.live_http_ingest(spark, folder).select("seq", "value")
    totals, buyers = {}, {}
    for seq, value in sorted(map(tuple, landed.collect())):
        doc = brute.load(value)
        for name, amount, price in brute.price_items(doc) or []:
            n, total = totals.get(name, (0, 0))
            totals[name] = n + 1, total + amount * price
        if brute.sex_of(doc) is not None:
            buyers[brute.sex_of(doc)] = buyers.get(brute.sex_of(doc), 0) + 1
    return sorted([("price", k, *v) for k, v in totals.items()] + [("buyers", k, n, n) for k, n in buyers.items()])


def test_live_records_are_those_of_the_valid_feeds(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    valid = jobs.validate_feed_endpoints(spark, folder).where("valid").select("endpoint_id")
    columns = ["body_id", "doc_no", "endpoint_id", "value", "complete"]
    framed = jobs.split_captured_bodies(spark, folder).join(valid, "endpoint_id", "left_semi")
    assert rows(jobs.live_http_ingest(spark, folder).select(columns)) == rows(framed.select(columns))


def test_stopping_the_live_job_at_any_moment_changes_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    run = tempfile.mkdtemp(prefix="tillflow-stops-")
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("feed_endpoints", "feed_responses", "feed_chunks")]
    ranges = stage_ranges(captured_responses(*tables), run, 6, order="received_at")
    job = LiveJob(spark, f"{run}/arrivals", f"{run}/job", print_to_console=False)
    for k, wait in enumerate((0.2, 1.5, 3, 4.5, 6, 0)):
        publish_ranges(spark, ranges[k : k + 1], f"{run}/arrivals", 1)
        job.start(files=1)
        time.sleep(wait)  # stops somewhere inside a micro-batch
        if not wait:
            job.catch_up()
        job.stop()
    assert sorted(map(tuple, job.totals().collect())) == captured_totals(spark, folder)


def test_backfill_goes_on_with_captured_responses(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    updates = jobs.backfill_then_live(spark, folder)
    got = {(r.branch, r.n) for r in updates.groupBy("branch").agg(F.count("*").alias("n")).collect()}
    live = captured_totals(spark, folder)
    want = {("price", jobs.running_revenue(spark, folder).count() + sum(r[2] for r in live if r[0] == "price")),
            ("buyers", jobs.running_buyer_counts(spark, folder).count() + sum(r[2] for r in live if r[0] == "buyers"))}
    assert got == want


def test_captured_bodies_give_the_same_aggregates(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    landed = jobs.land_captured_feed(spark, folder).orderBy("seq").collect()
    at = {i: (r.body_id, r.doc_no) for i, r in enumerate(landed)}
    records = [(i, r.value) for i, r in enumerate(landed)]
    got = {(r.body_id, r.doc_no, r.pos): (r.name, r.line_total, r.label, r.total) for r in jobs.revenue_from_captures(spark, folder).collect()}
    assert got == {(*at[i], pos): v for (i, pos), v in brute.running_revenue(records).items()}
    got = {(r.body_id, r.doc_no): (r.sex, r.n) for r in jobs.buyer_counts_from_captures(spark, folder).collect()}
    assert got == {at[i]: v for i, v in brute.running_buyers(records).items()}


def test_buyer_rows_and_user_functions_equal_plain_python(spark, sf001):
    sexes = {seq: brute.sex_of(brute.load(value)) for seq, value in brute.records(sf001)}
    want = sorted((seq, sex, 1) for seq, sex in sexes.items() if sex is not None)
    assert sorted(map(tuple, jobs.buyer_sex_rows(spark, sf001).collect())) == want
    assert sorted(map(tuple, jobs.flat_map_user_function(spark, sf001).select("seq", "sex", "one").collect())) == want
    folded = {r.seq: (r.sex, r.n) for r in jobs.running_reduce_user_function(spark, sf001).collect()}
    assert folded == brute.running_buyers(brute.records(sf001))


def test_refused_records_are_counted(spark):
    """Made-up records; NaN is no JSON, also where nobody reads it."""
    item = '{"name":"a","amount":2,"pricePerUnit":3%s}'
    texts = ['{"products":[%s]}' % (item % ""), '{"products":[%s]}' % (item % ',"note":NaN'), "junk", '{"products":[]}']
    errors = Observation("refused")
    got = flat_map(feed_of(spark, texts), price_pairs, "name STRING, line_total BIGINT", errors=errors).collect()
    assert [tuple(r) for r in got] == [(0, 0, "a", 6)]
    assert errors.get["errors"] == 2


def test_a_merged_fold_equals_the_plain_one(spark):
    """A fold whose result depends on the order of the rows, on one hot key."""
    data = [(i, "hot" if i % 10 else f"k{i}", i % 7) for i in range(2000)]
    df = spark.createDataFrame(data, "seq BIGINT, key STRING, v BIGINT")

    def first(row):
        return {"digits": str(row["v"]), "n": 1}

    def step(before, row):
        return {"digits": (before["digits"] + str(row["v"]))[-40:], "n": before["n"] + 1}

    def merge(left, right):
        return {"digits": (left["digits"] + right["digits"])[-40:], "n": left["n"] + right["n"]}

    folds = [running_reduce(df, "key", ["seq"], first, step, "digits STRING, n BIGINT", **how) for how in ({}, {"merge": merge, "buckets": 90})]
    assert rows(folds[0]) == rows(folds[1])


def test_orders_become_one_document_each(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = jobs.build_transactions_from_orders(spark, folder).collect()
    assert len(docs) == spark.read.parquet(f"{folder}/orders.parquet").count()
    items = sum(len(json.loads(r.value)["products"]) for r in docs)
    assert items == jobs.line_totals_from_orders(spark, folder).count()
