"""Framing captured response pieces as they arrive, across micro-batches.

Pieces of one body may arrive in any order, spread over micro-batches, and
twice.  Per body the state keeps the pieces that arrived ahead of a gap, the
bytes of a character cut at a piece boundary, the decoded text not yet
framed (with which piece each character came from), and the next document
number.  A record is emitted as soon as every byte up to its end has arrived
in ``chunk_no`` order, and never again.

A body ends with an end-of-body marker row (``closed`` true).  Then the
remaining pieces are taken in ``chunk_no`` order, decoding is finished, and
any incomplete tail is released as a record with ``complete`` false.  Of a
closed body only that it is closed stays behind, so a piece that comes again
later is recognised.  The
result over a whole stream equals the batch framing of
:mod:`tillflow.sources.framing`.
"""

from __future__ import annotations

import pickle

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillflow.sources.framing import FRAMED_SCHEMA, BodyFramer

STATE_SCHEMA = "blob BINARY"
CLOSED = b""
PIECE_COLUMNS = ["chunk_id", "body_id", "endpoint_id", "chunk_no", "received_at", "payload", "closed"]


def response_markers(responses: DataFrame) -> DataFrame:
    """One end-of-body marker for every logged response that had a body, at
    the time when its connection was closed."""
    return responses.where("body_id IS NOT NULL").select(
        F.lit(None).cast("long").alias("chunk_id"), "body_id", "endpoint_id", F.lit(None).cast("int").alias("chunk_no"),
        F.col("closed_at").alias("received_at"), F.lit(None).cast("binary").alias("payload"), F.lit(True).alias("closed"),
    )


def close_markers(pieces: DataFrame) -> DataFrame:
    """One end-of-body marker per body of a stored set of pieces (a live
    reader emits the marker when the connection ends)."""
    bodies = pieces.groupBy("body_id").agg(
        F.first("endpoint_id").alias("endpoint_id"), F.max("received_at").alias("received_at")
    )
    return bodies.select(
        F.lit(None).cast("long").alias("chunk_id"), "body_id", "endpoint_id",
        F.lit(None).cast("int").alias("chunk_no"), "received_at", F.lit(None).cast("binary").alias("payload"),
        F.lit(True).alias("closed"),
    )


def frame_state_fn(key, pdfs, state: GroupState):
    body = BodyFramer()
    if state.exists:
        if state.get[0] == CLOSED:
            return
        # Only plain values are kept, under the names of the attributes.
        vars(body).update(pickle.loads(state.get[0]))
    pdf = pd.concat(list(pdfs), ignore_index=True)
    closed = False
    for r in pdf.itertuples(index=False):
        if body.endpoint is None and r.endpoint_id is not None:
            body.endpoint = int(r.endpoint_id)
        if bool(r.closed):
            closed = True
        else:
            body.add(int(r.chunk_no), bytes(r.payload), r.received_at)
    body.advance(final=closed)
    records = body.frame(final=closed)
    if closed:
        state.update((CLOSED,))
    else:
        state.update((pickle.dumps(vars(body), protocol=5),))
    if records:
        yield pd.DataFrame({
            "body_id": [int(key[0])] * len(records),
            "doc_no": [r[0] for r in records],
            "endpoint_id": [body.endpoint] * len(records),
            "value": [r[1] for r in records],
            "complete": [r[2] for r in records],
            "ts": [r[3] for r in records],
            "body_started": [body.started] * len(records),
        })


def stream_frames(pieces: DataFrame) -> DataFrame:
    """Append-mode framed records from a stream of pieces and markers."""
    return pieces.groupBy("body_id").applyInPandasWithState(
        frame_state_fn, FRAMED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


# Records landed from a stream get ``seq = body_id * 2^SEQ_DOC_BITS + doc_no``:
# unique, and increasing with doc_no within a body.  That leaves room for 2^35
# bodies of 2^28 documents each.
SEQ_DOC_BITS = 28


def landed_seq(body_id, doc_no):
    return body_id * F.lit(1 << SEQ_DOC_BITS) + F.when(
        doc_no < F.lit(1 << SEQ_DOC_BITS), doc_no
    ).otherwise(F.raise_error(F.lit("more documents in one body than the landing seq allows")))
