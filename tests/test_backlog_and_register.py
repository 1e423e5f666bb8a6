"""The backlog of responses and the register of master data, against plain
Python, in any order and across stops."""

from __future__ import annotations

import json
import tempfile
import time
from collections import defaultdict

import brute
import pyarrow.parquet as pq
import pytest
from conftest import feed_of

from tillflow import jobs
from tillflow.streaming.register import Register


def plain_bodies(spark, folder) -> dict:
    """Bodies in order of arrival, with what they add to both branches."""
    pieces = {p["chunk_id"]: p for p in pq.read_table(f"{folder}/feed_chunks.parquet").to_pylist()}
    bodies = defaultdict(list)
    for p in pieces.values():
        bodies[p["body_id"]].append((p["chunk_no"], p["received_at"], len(p["payload"])))
    order = sorted(bodies, key=lambda b: (min(bodies[b])[1], b))
    out = {b: [sum(p[2] for p in bodies[b]), 0, 0, 0] for b in order}
    for r in jobs.split_captured_bodies(spark, folder).collect():
        doc, row = brute.load(r.value), out[r.body_id]
        row[1] += 1
        row[2] += sum(a * p for _, a, p in brute.price_items(doc) or [])
        row[3] += brute.sex_of(doc) is not None
    return out


def check_steps(rows, want: dict, max_bytes: int) -> int:
    got = {r.body_id: r for r in rows}
    assert len(got) == len(rows)
    assert {b: [r.bytes, r.records, r.revenue, r.buyers] for b, r in got.items()} == want
    steps = [got[b].step for b in want]
    assert steps == sorted(steps) and set(steps) == set(range(steps[-1] + 1))
    size = [sum(r.bytes for r in rows if r.step == n) for n in range(steps[-1] + 1)]
    assert all(s <= max_bytes or steps.count(n) == 1 for n, s in enumerate(size))
    assert all(a + b > max_bytes for a, b in zip(size, size[1:]))
    return len(size)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_backlog_in_one_go(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    check_steps(jobs.catch_up_backlog(spark, folder).collect(), plain_bodies(spark, folder), 1 << 20)


def whole_number(x):
    if isinstance(x, str) and brute.NUM.match(x):
        x = float(x) if any(c in x for c in ".eE") else int(x)
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    return int(x) if -(2**63) <= int(x) < 2**63 else None


def plain_register(recs) -> set[tuple]:
    out: dict = {}
    for seq, value in sorted(recs):
        doc = brute.load(value) or {}
        products = doc.get("products") if isinstance(doc.get("products"), list) else []
        found = [("product", p) for p in products]
        found += [("producer", p.get("producer")) for p in products if isinstance(p, dict)]
        found += [(kind, doc.get(kind)) for kind in ("shop", "cashier")]
        for kind, thing in found:
            if not isinstance(thing, dict) or not isinstance(thing.get("name"), str) or whole_number(thing.get("ID")) is None:
                continue
            key = kind, whole_number(thing["ID"])
            surname = thing.get("surname") if kind == "cashier" and isinstance(thing.get("surname"), str) else None
            seqs = out.get(key, (None, None, set()))[2]
            out[key] = thing["name"], surname, seqs | {seq}
    return {(*key, name, surname, len(seqs), max(seqs)) for key, (name, surname, seqs) in out.items()}


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_register_equals_plain_python(spark, data_dir, table):
    folder = f"{data_dir}/{table}"
    assert rows_of(jobs.refresh_master_data(spark, folder)) == plain_register(brute.records(folder))


def test_register_with_late_records(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    feed, out = spark.read.parquet(f"{folder}/feed_events.parquet"), tempfile.mkdtemp(prefix="tillflow-register-")
    register = Register(spark, out)
    for n, part in enumerate(["seq % 3 = 2", "seq % 3 = 2", "seq % 3 = 0", "seq % 3 = 1 OR seq % 7 = 0"]):
        register.add(feed.where(part), n)
        register.add(feed.where(part), n)  # run again, as after a failure
    assert rows_of(register.publish(f"{out}/table")) == plain_register(brute.records(folder))


def test_odd_mentions(spark):
    """Made-up documents with names and numbers of all kinds."""
    things = [{"ID": n, "name": name, "surname": s} for n, name, s in [
        (1, "a", "x"), ("1", "b", None), (" 1.9 ", "c ", 3), (-0.5, "zero", "y"), (True, "t", "t"), ("NaN", "n", "n"), (None, "n", "n"),
        (2**63, "big", ""), (2**63 - 1, "most", ""), (1e18, "e", "é"), ("1e2", "hundred", ""), (5, 7, ""), (5, None, ""), (1e300, "huge", "")]]
    docs = [json.dumps({"cashier": t, "shop": t, "products": [t, {"producer": t}, 3, None]}) for t in things]
    docs += [json.dumps({"products": [t | {"producer": t} for t in things]}), json.dumps({"products": things[0], "shop": "1"}), docs[0] * 2, None, "[]"]
    register = Register(spark, out := tempfile.mkdtemp(prefix="tillflow-register-"))
    register.add(feed_of(spark, docs), 0)
    assert rows_of(register.publish(f"{out}/table")) == plain_register(list(enumerate(docs)))
