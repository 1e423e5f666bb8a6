"""Extension points, typed output, the strict policy, and the index sink."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.operators.typed import FULL_SCHEMA
from tillflow.sinks.search_index import write_search_index


def _keyed(df, key, cols):
    return {tuple(r[k] for k in key): tuple(r[c] for c in cols) for r in df.collect()}


def test_flat_map_equals_line_totals(spark, sf001):
    got = _keyed(jobs.flat_map_line_totals(spark, sf001), ["seq", "pos"], ["name", "line_total"])
    exp = _keyed(jobs.line_totals(spark, sf001), ["seq", "pos"], ["name", "line_total"])
    assert got == exp


def test_running_reduce_equals_running_revenue(spark, sf001):
    cols = ["name", "line_total", "label", "total"]
    got = _keyed(jobs.running_reduce_revenue(spark, sf001), ["seq", "pos"], cols)
    assert got == _keyed(jobs.running_revenue(spark, sf001), ["seq", "pos"], cols)


def test_typed_round_trip(spark, sf001):
    typed = jobs.parse_full_transactions(spark, sf001)
    text = jobs.serialize_typed_transactions(spark, sf001)
    back = text.select("seq", F.from_json("value", FULL_SCHEMA).alias("t")).select("seq", "t.*")
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_strict_policy_stops_on_bad_records(spark, sf001):
    rows = {r.branch: (r.stopped, r.message) for r in jobs.strict_parse_fail_fast(spark, sf001).collect()}
    assert rows["price"][0] and rows["buyers"][0]
    assert "unreadable" in rows["price"][1]


# A stand-in transport that records bulk requests in a folder (made up for
# this test; no search server is reachable here).
def record_transport(method, url, body, headers):
    folder = url.split("//", 1)[1].split("/-/")[0]
    os.makedirs(folder, exist_ok=True)
    if method == "POST":
        lines = body.decode().splitlines()
        with open(os.path.join(folder, f"req-{os.getpid()}-{len(os.listdir(folder))}.json"), "w") as f:
            json.dump({"actions": len(lines) // 2, "ids": [json.loads(a)["index"]["_id"] for a in lines[0::2]]}, f)
        return 200, json.dumps({"errors": False, "items": []}).encode()
    return 200, b"{}"


def test_bulk_batching_and_ids(spark):
    spark.sparkContext.addPyFile(__file__)
    folder = tempfile.mkdtemp(prefix="tillflow-index-")
    docs = spark.range(25).select(
        F.col("id").alias("seq"), F.lit(0).alias("pos"), F.col("id").cast("string").alias("price"),
        F.lit("2026-03-01 00:00:00").alias("date"),
    ).coalesce(1)
    write_search_index(docs, url=f"rec://{folder}/-", transport="test_extensions:record_transport")
    reqs = [json.load(open(os.path.join(folder, f))) for f in os.listdir(folder)]
    assert sorted(r["actions"] for r in reqs) == [5, 10, 10]
    ids = sorted(i for r in reqs for i in r["ids"])
    assert ids == sorted(f"prices-{i}-0" for i in range(25))


def test_write_console_batch_and_stream(spark):
    from tillflow.sinks.console import write_console

    lines = spark.createDataFrame([("(F,1)",), ("(Sum,170)",)], "line STRING")
    assert write_console(lines) is None
    run = tempfile.mkdtemp(prefix="tillflow-console-")
    lines.write.parquet(f"{run}/in")
    stream = spark.readStream.schema("line STRING").parquet(f"{run}/in")
    q = write_console(stream, checkpoint=f"{run}/ckpt")
    q.processAllAvailable()
    q.stop()
    assert q.exception() is None
