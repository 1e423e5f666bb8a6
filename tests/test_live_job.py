"""The job over a stored feed and then live rounds, against a plain fold."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import Counter

from tillflow.plans import pipeline
from tillflow.streaming.state import RunningTotals, labelled_updates

SHORT, LONG = 40, 1200
_BROKEN = set()


def document(source: str, n: int) -> str:
    """A made-up transaction, different for every source and number."""
    products = [{"name": ("tea", "oats", source)[(n + k) % 3], "amount": n % 5, "pricePerUnit": 3} for k in range(2)]
    return json.dumps({"products": products, "client": {"sex": "FM"[n % 2]}, "receipt": f"{source}-{n}"})


def documents(url: str) -> list[str]:
    return [document(url, n) for n in range(LONG if url.endswith("long") else SHORT)]


def serve(url: str, timeout_s: float):
    """A stand-in feed whose long body breaks off in the middle once."""
    body = "".join(documents(url)).encode()
    pieces = [body[i:i + 997] for i in range(0, len(body), 997)]
    if url.endswith("long") and url not in _BROKEN:
        _BROKEN.add(url)
        yield from pieces[:len(pieces) // 2]
        raise ConnectionError("made-up break")
    yield from pieces


def folded(records: list[tuple[int, str]]) -> set[tuple]:
    """All updates of both branches over records in seq order."""
    totals, buyers, out = Counter(), Counter(), set()
    for seq, value in sorted(records):
        doc = json.loads(value)
        for pos, item in enumerate(doc["products"]):
            name = item["name"]
            label = "Sum" if name in totals else name
            totals[name] += item["amount"] * item["pricePerUnit"]
            out.add(("price", seq, pos, label, totals[name]))
        sex = doc["client"]["sex"]
        buyers[sex] += 1
        out.add(("buyers", seq, None, sex, buyers[sex]))
    return out


def test_live_rounds_lose_no_update(spark):
    spark.sparkContext.addPyFile(__file__)
    run = tempfile.mkdtemp(prefix="tillflow-live-")
    now = dt.datetime(2024, 1, 1)
    stored = [(n, now, 1, document("stored", n)) for n in range(50)]
    # More endpoints, and so more landed files, than a backfilled range has.
    urls = ["http://feed/long", *(f"http://feed/{k}" for k in range(11))]
    endpoints = [{"endpoint_id": k, "url": url, "retry_delay_ms": 0} for k, url in enumerate(urls)]
    options = {"transport": "test_live_job:serve", "max_duration_ms": 0}
    pipeline.backfill_then_live(spark.createDataFrame(stored, pipeline.FEED_SCHEMA), endpoints, run, batches=2, **options)
    # A later round, with fewer endpoints.
    pipeline.land_live(spark, endpoints[:-3], f"{run}/landing", f"{run}/live_checkpoint", **options)
    pipeline.run_job(spark, f"{run}/landing", run)

    live = spark.read.parquet(f"{run}/landing").select("seq", "value").collect()
    assert {r.value for r in live} == {d for url in urls for d in documents(url)}
    updates = [tuple(r) for r in labelled_updates(RunningTotals(spark, f"{run}/out").all_updates()).collect()]
    expected = folded([(s[0], s[3]) for s in stored] + [tuple(r) for r in live])
    assert len(updates) == len(expected)
    assert set(updates) == expected
