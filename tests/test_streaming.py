"""Streams equal the batch results, across batch cuts and a restart."""

from __future__ import annotations

import json
import random
import tempfile

import brute
from pyspark.sql import functions as F

from tillflow import jobs
from tillflow.plans.pipeline import FEED_SCHEMA
from tillflow.streaming import state, tables
from tillflow.streaming.jobs import branch_rows, quarantine_stream, whole_job_stream
from tillflow.streaming.replay import files_per_range, publish_ranges, stage_ranges


def test_stream_equals_batch(spark, sf001):
    recs = brute.records(sf001)
    rev = {(r.seq, r.pos): (r.name, r.line_total, r.label, r.total)
           for r in jobs.stream_running_revenue(spark, sf001).collect()}
    assert rev == brute.running_revenue(recs)
    buy = {r.seq: (r.sex, r.n) for r in jobs.stream_running_buyer_counts(spark, sf001).collect()}
    assert buy == brute.running_buyers(recs)
    counts = {r.sex: (r.n, r.last_seq) for r in jobs.stream_latest_buyer_counts(spark, sf001).collect()}
    assert counts == {r.sex: (r.n, r.last_seq) for r in jobs.latest_buyer_counts(spark, sf001).collect()}
    latest = {r.name: (r.total, r.updates, r.last_seq) for r in jobs.stream_latest_revenue(spark, sf001).collect()}
    assert latest == {r.name: (r.total, r.updates, r.last_seq)
                      for r in jobs.latest_revenue_per_product(spark, sf001).collect()}


def test_whole_job_matches_console_lines(spark, sf001):
    streamed = {(r.branch, r.seq, r.pos): r.line for r in jobs.stream_console_updates(spark, sf001).collect()}
    batch = {(r.branch, r.seq, r.pos): r.line for r in jobs.console_updates(spark, sf001).collect()}
    assert streamed == batch


def test_stream_quarantine_equals_batch(spark, sf001):
    streamed = sorted(map(tuple, jobs.stream_quarantine_bad_records(spark, sf001).collect()))
    assert streamed == sorted(map(tuple, jobs.quarantine_bad_records(spark, sf001).collect()))


def test_replay_batches_follow_seq(spark, sf001):
    rows = jobs.replay_feed_as_stream(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/feed_events.parquet").count()
    spans = {}
    for r in rows:
        lo, hi = spans.get(r.batch, (r.seq, r.seq))
        spans[r.batch] = (min(lo, r.seq), max(hi, r.seq))
    ordered = [spans[b] for b in sorted(spans)]
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


def arrivals(rng: random.Random) -> list[list[tuple[int, str]]]:
    """Made-up micro-batches of (seq, text): numbers far apart and in any
    order, some texts unreadable, and copies in the same and later batches."""
    seqs = [*range(60), *range(65_500, 65_560), 10**12, 10**12 + 1, -5]
    rng.shuffle(seqs)
    sent = []
    for seq in seqs:
        items = [{"name": rng.choice(["a", "b", "Sum", "rare" + str(seq)]), "amount": rng.randint(-3, 9), "pricePerUnit": 7} for _ in range(rng.randrange(4))]
        text = json.dumps({"products": items, "client": {"sex": rng.choice("FFFM")}})
        sent.append((seq, rng.choice([text] * 9 + ["junk"])))
    batches = [sent[i::6] for i in range(6)]
    for i in range(6):
        batches[i] += [rng.choice(rng.choice(batches[: i + 1])) for _ in range(15)]
    return batches


def in_order(batches: list[list[tuple[int, str]]]) -> list[tuple[int, str]]:
    """The records as they count: by batch, then by seq, each seq once."""
    first = {}
    for batch in batches:
        for seq, text in sorted(set(batch)):
            first.setdefault(seq, text)
    return list(first.items())


def land(spark, folder: str, batches: list[list[tuple[int, str]]]) -> None:
    for batch in batches:
        feed = spark.createDataFrame([(s, 1, t) for s, t in batch], "seq BIGINT, endpoint_id BIGINT, value STRING")
        feed.withColumn("ts", F.current_timestamp()).select("seq", "ts", "endpoint_id", "value").coalesce(1).write.mode("append").parquet(folder)


def test_late_records_count_once_and_copies_never(spark, monkeypatch):
    monkeypatch.setattr(tables, "CHANGES_READ", 2)
    monkeypatch.setattr(tables.StateTable.__init__, "__defaults__", (2,))
    batches = arrivals(random.Random(4))
    run = tempfile.mkdtemp(prefix="tillflow-late-")

    def run_once():
        src = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{run}/stream")
        whole_job_stream(src, f"{run}/out", f"{run}/checkpoint", print_to_console=False)
        quarantine_stream(src, f"{run}/routed", f"{run}/checkpoint2")

    land(spark, f"{run}/stream", batches[:3])
    run_once()
    land(spark, f"{run}/stream", batches[3:])
    run_once()

    updates = state.RunningTotals(spark, f"{run}/out").all_updates()
    records = in_order(batches)
    revenue = state.revenue_updates(updates).collect()
    assert len(revenue) == len({(r.seq, r.pos) for r in revenue})
    assert {(r.seq, r.pos): (r.name, r.line_total, r.label, r.total) for r in revenue} == brute.running_revenue(records)
    buyers = state.buyer_updates(updates).collect()
    assert len(buyers) == len({r.seq for r in buyers})
    assert {r.seq: (r.sex, r.n) for r in buyers} == brute.running_buyers(records)
    routed = spark.read.parquet(f"{run}/routed").select("seq", "route").collect()
    assert sorted(map(tuple, routed)) == sorted((s, "quarantine" if t == "junk" else "clean") for s, t in records)


def test_a_batch_run_again_changes_nothing(spark):
    batches = arrivals(random.Random(5))[:3]
    run = tempfile.mkdtemp(prefix="tillflow-again-")
    totals = state.RunningTotals(spark, run)
    for n, batch in enumerate(batches):
        feed = spark.createDataFrame(batch, "seq BIGINT, value STRING").withColumn("ts", F.current_timestamp())
        for _ in range(2):  # as after a failure before the batch was committed
            totals.add(feed, n, branch_rows)
    got = {(r.seq, r.pos): (r.name, r.line_total, r.label, r.total) for r in state.revenue_updates(totals.all_updates()).collect()}
    assert got == brute.running_revenue(in_order(batches))


def test_seen_numbers_are_kept_as_ranges(spark):
    seen = tables.SeenSeqs(spark, tempfile.mkdtemp(prefix="tillflow-seen-"))
    for n, (lo, hi, step) in enumerate([(0, 5000, 2), (1, 5000, 2), (4000, 6000, 1), (-3, 0, 1)]):
        seen.add(spark.range(lo, hi, step).toDF("seq"), n)
    rows = {r.block: [tuple(x) for x in r.ranges] for r in seen.table.before(4).collect()}
    assert rows == {0: [(0, 5999)], -1: [(-3, -1)]}
    assert [r.seq for r in seen.new(spark.range(-5, 6002).toDF("seq"), 4).orderBy("seq").collect()] == [-5, -4, 6000, 6001]


def test_whole_job_restart_equals_batch(spark, sf001):
    run = tempfile.mkdtemp(prefix="tillflow-whole-")
    feed = spark.read.parquet(f"{sf001}/feed_events.parquet")
    staged = stage_ranges(feed, run, 5)
    files = files_per_range(spark, staged)
    stream_dir = f"{run}/stream"

    def run_once():
        src = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", files).parquet(stream_dir)
        whole_job_stream(src, f"{run}/out", f"{run}/ckpt", print_to_console=False)

    publish_ranges(spark, staged[:3], stream_dir, files)
    run_once()
    publish_ranges(spark, staged[3:], stream_dir, files)
    run_once()
    lines = spark.read.parquet(f"{run}/out/lines").collect()
    assert len(lines) == len({(r.branch, r.seq, r.pos) for r in lines})
    streamed = {(r.branch, r.seq, r.pos): r.line for r in lines}
    batch = {(r.branch, r.seq, r.pos): r.line for r in jobs.console_updates(spark, sf001).collect()}
    assert streamed == batch


def test_generated_stream_emits_each_seq_once(spark, sf001):
    from tillflow.streaming.jobs import generated_stream

    run = tempfile.mkdtemp(prefix="tillflow-gen-")
    feed = spark.read.parquet(f"{sf001}/feed_events.parquet")
    stream_dir = f"{run}/stream"
    publish_ranges(spark, stage_ranges(feed, run, 3), stream_dir, 1)
    # Made-up late copies of early rows, landed again after everything else.
    feed.orderBy("seq").limit(200).coalesce(1).write.mode("append").parquet(stream_dir)
    src = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(stream_dir)
    generated_stream(src, 7, f"{run}/out", f"{run}/ckpt")
    rows = spark.read.parquet(f"{run}/out").collect()
    assert len(rows) == len({r.seq for r in rows}) == feed.select("seq").distinct().count()
