"""The live HTTP source against stand-in transports (no network is used)."""

from __future__ import annotations

import json
import tempfile

import pytest
from tillflow.sources.http import (
    ROUND_SEQS,
    HttpFeedReader,
    HttpStatusError,
    check_endpoint,
    numbered,
    read_documents,
    read_http_stream,
    with_retries,
)
from tillflow.streaming.replay import run_to_end

# Made-up transaction documents for these tests.
DOCS = [
    json.dumps({"products": [{"name": "Oat Bar", "amount": 2, "pricePerUnit": 3}], "client": {"sex": "F"}}),
    json.dumps({"products": [{"name": "br{ace\"s \\ ü", "amount": "1", "pricePerUnit": 9}], "client": {"sex": "M"}},
               ensure_ascii=False),
    json.dumps({"products": [], "note": "x" * 9000, "client": {"sex": "F"}}),
]
BODY = ("".join(DOCS) + DOCS[0][:20]).encode()


def cut(data: bytes, size: int):
    return [data[i:i + size] for i in range(0, len(data), size)]


@pytest.mark.parametrize("size", [1, 3, 7, 100, 8192, 100000])
def test_framing_does_not_depend_on_piece_size(size):
    got = list(read_documents(iter(cut(BODY, size)), max_records=100, max_duration_ms=60000))
    assert got == [*DOCS, DOCS[0][:20]]


def test_read_stops_at_document_boundary_after_max_records():
    got = list(read_documents(iter(cut(BODY, 5)), max_records=2, max_duration_ms=60000))
    assert got == DOCS[:2]


def test_retries():
    calls = {"n": 0}

    def flaky(fail_times, error):
        def run():
            calls["n"] += 1
            if calls["n"] <= fail_times:
                raise error
            return "ok"
        return run

    for retries, ok in ((2, True), (1, False), (-1, True)):
        calls["n"] = 0
        e = check_endpoint({"endpoint_id": 1, "url": "u", "max_retries": retries, "retry_delay_ms": 0})
        if ok:
            assert with_retries(flaky(2, HttpStatusError(503)), e, sleep=lambda s: None) == "ok"
        else:
            with pytest.raises(RuntimeError):
                with_retries(flaky(2, TimeoutError()), e, sleep=lambda s: None)
    calls["n"] = 0
    e = check_endpoint({"endpoint_id": 1, "url": "u", "max_retries": 5, "retry_delay_ms": 0})
    with pytest.raises(HttpStatusError):
        with_retries(flaky(1, HttpStatusError(404)), e, sleep=lambda s: None)


def test_option_checks():
    for bad in ({"endpoint_id": 1, "url": None}, {"endpoint_id": 1, "url": "u", "max_retries": -2},
                {"endpoint_id": 1, "url": "u", "retry_delay_ms": -1}):
        with pytest.raises(ValueError):
            check_endpoint(bad)
    assert check_endpoint({"endpoint_id": 1, "url": "u"})["read_timeout_ms"] == 5000


def serve(url, timeout_s):
    """A stand-in feed: each URL names a made-up body cut in 7-byte pieces."""
    return iter(cut(BODY, 7))


def test_stream_reads_each_endpoint_per_round_across_restarts(spark):
    spark.sparkContext.addPyFile(__file__)
    run = tempfile.mkdtemp(prefix="tillflow-http-")
    endpoints = [{"endpoint_id": 1001, "url": "http://feed-a"}, {"endpoint_id": 1002, "url": "http://feed-b"}]
    for _ in range(2):
        # Each run reads one round; the second continues after a restart.
        stream = read_http_stream(spark, endpoints, transport="test_http_source:serve", max_records=10)
        run_to_end(stream.writeStream.format("parquet").option("path", f"{run}/out"), f"{run}/ckpt")
    rows = spark.read.parquet(f"{run}/out").collect()
    assert len(rows) == 2 * 2 * 4
    assert len({r.seq for r in rows}) == len(rows)
    assert sorted(r.value for r in rows if r.endpoint_id == 1001) == sorted([*DOCS, DOCS[0][:20]] * 2)


def test_long_bodies_are_read_whole_beside_many_others():
    readers, times = ROUND_SEQS // 4, [0.0]
    options = {"endpoints": json.dumps([{"endpoint_id": 1, "url": "http://a"}] * readers), "max_duration_ms": "0", "transport": "test_http_source:serve_long"}
    reader = HttpFeedReader(options)
    rows = list(reader.read(reader.partitions({"round": 0}, {"round": 7})[3]))
    assert [r[3] for r in rows] == [f'{{"n":{k}}}' for k in range(50)]
    assert [r[0] for r in rows] == [7 * ROUND_SEQS + k * readers + 3 for k in range(50)]
    ends = []
    for seq, _ in numbered(range(50), 3, readers, 7, clock=lambda: times[0], sleep=lambda s: times.append(times.pop() + s + 1e-9)):
        ends.append(seq < (7 + max(1, times[0] * 1000)) * ROUND_SEQS)
    assert all(ends)


def serve_long(url, timeout_s):
    return iter([b"".join(b'{"n":%d}' % k for k in range(50))])
