"""Live HTTP feeds as a Structured Streaming source (``format("http_feed")``).

Each micro-batch is one *round*: every valid endpoint is read by one task on
an executor.  The task sends a GET with ``Accept: application/json``, reads
the body piece by piece, cuts it into JSON documents on value boundaries
(whatever the piece sizes, see :mod:`tillflow.sources.framing`), and ends
the read at a document boundary after ``max_duration_ms`` (0: at the end of
the body only) or ``max_records`` documents, closing the connection.  An
endless feed thus lands round by round; for bodies that end, but take long,
set ``max_duration_ms`` to 0.  A body that ends is read again from the start on
the next round (the feed reconnects at end of body); a trailing text that is
not a complete document is passed on as one record, so validation sees it.

Failures to connect, broken connections, timeouts, HTTP 429 and 5xx are
retried up to ``max_retries`` times (-1: without limit), ``retry_delay_ms``
apart; other HTTP errors fail the task at once.  Options are checked before
any reader starts.

Offsets are round numbers taken from the clock (milliseconds since
2020-01-01 UTC, strictly increasing within a reader), so a restarted query
continues with later rounds without any side file.  Every millisecond has
``ROUND_SEQS`` seqs of its own, which the endpoints take in turns.  A round may
use those of all milliseconds that it lasts, so no body is too long, and seqs
are unique and grow from round to round even when endpoints come or go between
runs, as long as the clock is not set back.  A retried task reads new data from
a live feed, so there is no delivery guarantee before the landing table; land
the feed first and run the stateful jobs on the landed table.

Requests go through a ``transport``: an importable ``module:function`` taking
``(url, timeout_s)`` and returning an iterator of byte pieces, raising
:class:`HttpStatusError`, ``TimeoutError`` or ``ConnectionError``.
"""

from __future__ import annotations

import codecs
import datetime as dt
import http.client
import importlib
import itertools
import json
import math
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tillflow.plans.endpoints import DEFAULT_MAX_RETRIES, DEFAULT_READ_TIMEOUT_MS, DEFAULT_RETRY_DELAY_MS
from tillflow.sources.framing import split_text

SCHEMA = "seq BIGINT, ts TIMESTAMP, endpoint_id BIGINT, value STRING"
PIECE_BYTES = 8192


class HttpStatusError(Exception):
    def __init__(self, status: int):
        super().__init__(f"HTTP {status}")
        self.status = status


def urllib_transport(url: str, timeout_s: float):
    """GET ``url`` and yield the body in pieces of up to 8,192 bytes."""
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        resp = urllib.request.urlopen(req, timeout=timeout_s)
    except urllib.error.HTTPError as e:
        raise HttpStatusError(e.code) from e
    except urllib.error.URLError as e:
        raise ConnectionError(str(e.reason)) from e
    with resp:
        while True:
            try:
                piece = resp.read1(PIECE_BYTES)
            except http.client.HTTPException as e:  # the body ended too early
                raise ConnectionError(str(e)) from e
            if not piece:
                return
            yield piece


def load_transport(spec: str | None):
    if not spec:
        return urllib_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def check_endpoint(e: dict) -> dict:
    """Validated reader settings for one endpoint, defaults filled in."""
    if not e.get("url"):
        raise ValueError(f"endpoint {e.get('endpoint_id')}: url is missing")
    retries = DEFAULT_MAX_RETRIES if e.get("max_retries") is None else int(e["max_retries"])
    delay = DEFAULT_RETRY_DELAY_MS if e.get("retry_delay_ms") is None else int(e["retry_delay_ms"])
    if retries < -1:
        raise ValueError(f"endpoint {e.get('endpoint_id')}: max_retries must be -1 or more")
    if delay < 0:
        raise ValueError(f"endpoint {e.get('endpoint_id')}: retry_delay_ms must be 0 or more")
    timeout = e.get("read_timeout_ms") or DEFAULT_READ_TIMEOUT_MS
    return {"endpoint_id": int(e["endpoint_id"]), "url": e["url"], "max_retries": retries,
            "retry_delay_ms": delay, "read_timeout_ms": int(timeout)}


def with_retries(open_body, endpoint: dict, sleep=time.sleep):
    """Call ``open_body()`` until it succeeds, retrying connection errors,
    timeouts, 429 and 5xx up to ``max_retries`` times in a row."""
    failures = 0
    while True:
        try:
            return open_body()
        except HttpStatusError as e:
            if e.status != 429 and e.status < 500:
                raise
            err = e
        except (TimeoutError, ConnectionError, OSError) as e:
            err = e
        failures += 1
        if endpoint["max_retries"] != -1 and failures > endpoint["max_retries"]:
            raise RuntimeError(f"endpoint {endpoint['endpoint_id']}: giving up after {failures} failures") from err
        sleep(endpoint["retry_delay_ms"] / 1000.0)


def read_documents(pieces, max_records: float, max_duration_ms: float):
    """Frame documents from an iterator of byte pieces: yields document texts,
    ending after ``max_records`` documents or ``max_duration_ms`` at a
    document boundary, or at the end of the body (then any incomplete tail
    is yielded as one record)."""
    dec = codecs.getincrementaldecoder("utf-8")(errors="replace")
    text, count = "", 0
    deadline = time.monotonic() + max_duration_ms / 1000.0
    for piece in pieces:
        text += dec.decode(piece)
        spans, stop = split_text(text, 0, final=False)
        for b, e, _ in spans:
            yield text[b:e]
            count += 1
            if count >= max_records or time.monotonic() >= deadline:
                return
        text = text[stop:]
    text += dec.decode(b"", final=True)
    for b, e, _ in split_text(text, 0, final=True)[0]:
        if count >= max_records:
            return
        yield text[b:e]
        count += 1


def read_endpoint(endpoint: dict, send, max_records: float, max_duration_ms: int, sleep=time.sleep):
    """The documents of one round of an endpoint.

    When the connection breaks or times out inside the body, the document it
    cut is left out, and reading goes on over a new connection with whatever
    the feed sends then.  Breaks count against ``max_retries`` too."""
    deadline = time.monotonic() + (max_duration_ms or math.inf) / 1000.0
    timeout_s = endpoint["read_timeout_ms"] / 1000.0

    def open_body():
        pieces = iter(send(endpoint["url"], timeout_s))
        return itertools.chain([next(pieces, b"")], pieces)

    count = breaks = 0
    while True:
        pieces = with_retries(open_body, endpoint, sleep)
        try:
            for doc in read_documents(pieces, max_records - count, (deadline - time.monotonic()) * 1000.0):
                count += 1
                yield doc
            return
        except OSError as e:
            breaks += 1
            if time.monotonic() >= deadline:
                return
            if endpoint["max_retries"] != -1 and breaks > endpoint["max_retries"]:
                raise RuntimeError(f"endpoint {endpoint['endpoint_id']}: giving up after {breaks} breaks") from e
        sleep(endpoint["retry_delay_ms"] / 1000.0)


class _Round(InputPartition):
    def __init__(self, endpoint: dict, index: int, round_no: int):
        self.endpoint, self.index, self.round_no = endpoint, index, round_no


# Rounds count milliseconds from here.
ROUND_EPOCH = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
# Seqs of one millisecond.  Fixed, so that seqs grow from round to round
# whatever the endpoints and limits; they stay below 2^63 for 2^42
# milliseconds (139 years) after the epoch.
ROUND_SEQS = 1 << 21


def clock_round() -> int:
    return int((dt.datetime.now(dt.timezone.utc) - ROUND_EPOCH).total_seconds() * 1000)


def numbered(docs, index: int, readers: int, round_no: int, clock=time.monotonic, sleep=time.sleep):
    """(seq, document) for the documents of one of the ``readers`` of a round.

    A reader ahead of the clock waits, as the next round may begin with the
    millisecond after this one ends."""
    began = clock()
    for i, doc in enumerate(docs):
        place = i * readers + index
        later = place // ROUND_SEQS
        while later and (ahead := (later + 1) / 1000.0 - (clock() - began)) > 0:
            sleep(ahead)
        yield round_no * ROUND_SEQS + place, doc


class HttpFeedReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.endpoints = [check_endpoint(e) for e in json.loads(options["endpoints"])]
        self.max_records = int(options["max_records"]) if "max_records" in options else math.inf
        self.max_duration_ms = int(options.get("max_duration_ms", 0))
        self.transport = options.get("transport")
        if self.max_records < 1:
            raise ValueError("max_records must be 1 or more")
        self.round = 0

    def initialOffset(self):
        return {"round": 0}

    def latestOffset(self):
        self.round = max(self.round + 1, clock_round())
        return {"round": self.round}

    def partitions(self, start, end):
        # One read of every endpoint per micro-batch, numbered by its end round.
        return [_Round(e, i, int(end["round"])) for i, e in enumerate(self.endpoints)]

    def read(self, partition: _Round):
        e = partition.endpoint
        docs = read_endpoint(e, load_transport(self.transport), self.max_records, self.max_duration_ms)
        for seq, doc in numbered(docs, partition.index, len(self.endpoints), partition.round_no):
            yield (seq, dt.datetime.now(dt.timezone.utc), e["endpoint_id"], doc)


class HttpFeedDataSource(DataSource):
    """``spark.readStream.format("http_feed").option("endpoints", json)``."""

    @classmethod
    def name(cls):
        return "http_feed"

    def schema(self):
        return SCHEMA

    def streamReader(self, schema):
        return HttpFeedReader(dict(self.options))


def register(spark) -> None:
    """Register the source.  Spark starts the stream reader in a Python
    process of its own on the Spark driver, which need not see this package,
    so the source and the framing it uses are sent by value."""
    import sys

    from pyspark import cloudpickle

    for name in ("tillflow.sources.http", "tillflow.sources.framing"):
        cloudpickle.register_pickle_by_value(sys.modules[name])
    spark.dataSource.register(HttpFeedDataSource)


def read_http_stream(spark, endpoints: list[dict], **options):
    """A streaming DataFrame ``(seq, ts, endpoint_id, value)`` over the given
    endpoints (dicts with endpoint_id, url, max_retries, retry_delay_ms,
    read_timeout_ms).  Invalid endpoints raise ``ValueError`` here, before
    any reader starts."""
    for e in endpoints:
        check_endpoint(e)
    register(spark)
    reader = spark.readStream.format("http_feed").option("endpoints", json.dumps(endpoints))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
