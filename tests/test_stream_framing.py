"""Framing pieces that arrive out of order over micro-batches equals batch framing."""

from __future__ import annotations

from tillflow import jobs


def test_stream_split_equals_batch(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        cols = ["endpoint_id", "value", "complete"]
        streamed = jobs.stream_split_captured_bodies(spark, folder).collect()
        batch = jobs.split_captured_bodies(spark, folder).collect()
        assert len(streamed) == len({(r.body_id, r.doc_no) for r in streamed})
        assert {(r.body_id, r.doc_no): tuple(r[c] for c in cols) for r in streamed} == {
            (r.body_id, r.doc_no): tuple(r[c] for c in cols) for r in batch
        }


def test_stream_land_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cols = ["ts", "endpoint_id", "value", "complete"]
    streamed = jobs.stream_land_captured_feed(spark, folder).collect()
    batch = jobs.land_captured_feed(spark, folder).collect()
    assert {(r.body_id, r.doc_no): tuple(r[c] for c in cols) for r in streamed} == {
        (r.body_id, r.doc_no): tuple(r[c] for c in cols) for r in batch
    }
    assert len({r.seq for r in streamed}) == len(streamed)
    by_body = {}
    for r in sorted(streamed, key=lambda r: (r.body_id, r.doc_no)):
        assert r.seq > by_body.get(r.body_id, -1)
        by_body[r.body_id] = r.seq
