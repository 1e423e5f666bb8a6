"""Plan shapes the jobs rely on for speed at scale."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F

from tillflow.operators import latest, running
from tillflow.operators.baskets import also_bought
from tillflow.operators.parse import line_items
from tillflow.operators.typed import parse_full_transactions, serialize_typed_transactions
from tillflow.plans.feed import price_documents, revenue_with_clock
from tillflow.sinks.console import _print_batches
from tillflow.sinks.search_index import bulk_requests
from tillflow.sources.tables import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_filters(plan: str) -> list[str]:
    return re.findall(r"DataFilters: \[([^\]]*)\]", plan)


def test_flagship_parses_once_on_the_jvm(spark, sf001):
    df = running.running_revenue(read_feed(spark, sf001, ("seq", "value")), buckets=64)
    df.collect()
    plan = _plan(df)
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan
    assert all("parse_json" not in f.lower() and "parsejson" not in f.lower() for f in _scan_filters(plan))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
    # The (name, bucket) shuffle feeds both the running window and the
    # per-bucket prefix: it is computed once and reused.
    assert "ReusedExchange" in plan


def test_final_totals_combine_map_side(spark, sf001):
    plan = _plan(latest.latest_revenue_per_product(read_feed(spark, sf001, ("seq", "value"))))
    assert "partial_sum" in plan and "partial_count" in plan


def test_restart_filter_reaches_the_scan(spark, sf001):
    feed = read_feed(spark, sf001, ("seq", "value")).where(F.col("seq") > 1000)
    plan = _plan(running.running_buyer_counts(feed, buckets=64))
    assert "GreaterThan(seq,1000)" in plan


def test_carried_columns_keep_the_shuffle_shared(spark, sf001):
    lines = line_items(read_feed(spark, sf001, ("seq", "ts", "value")), extra=("ts",))
    df = running.revenue_updates(lines, buckets=64, carry=("ts",))
    df.collect()
    assert "ReusedExchange" in _plan(df)


def test_baskets_are_not_parsed_again_for_their_size(spark, sf001):
    plan = _plan(also_bought(read_feed(spark, sf001, ("seq", "value"))))
    assert not re.search(r"Filter .*size\(", plan)


def test_typed_record_is_taken_apart_once(spark, sf001):
    typed = parse_full_transactions(read_feed(spark, sf001, ("seq", "value")))
    for df in (typed, serialize_typed_transactions(typed)):
        assert "$.coordinates" not in _plan(df) and "$.producer" not in _plan(df)


def test_text_is_parsed_once_for_all_that_is_read_from_it(spark, sf001):
    plan = _plan(line_items(read_feed(spark, sf001, ("seq", "value"))))
    assert len(re.findall(r"parseJson|parse_json", plan)) == 1


def test_copies_are_dropped_before_records_are_typed(spark, sf001):
    plan = _plan(parse_full_transactions(read_feed(spark, sf001, ("seq", "value"))))
    assert re.search(r"HashAggregate\(keys=\[seq#\d+L?, value#", plan)


def test_bulk_requests_take_only_what_they_send(spark, sf001):
    docs = price_documents(revenue_with_clock(read_feed(spark, sf001, ("seq", "ts", "value"))))
    assert not re.search(r"(?i)structstojson|to_json", _plan(bulk_requests(docs, ["price", "date"])))


def test_lines_are_printed_in_order(capsys):
    batches = [pa.record_batch([pa.array(lines)], ["line"]) for lines in (["(a,1)", "(Sum,2)"], ["(b,3)"])]
    assert list(_print_batches(batches)) == []
    assert capsys.readouterr().out == "(a,1)\n(Sum,2)\n(b,3)\n"
