"""Search-index sink: bulk-index one document per row through the REST API.

Registered as the Python data source ``search_index``.  Each task sends its
partition's rows as bulk requests of at most ``bulk_flush_max_actions``
actions (default 10), with a final flush at the end of the partition; any
item error fails the task.  Document ids come from ``pipeline_id`` and the
``id_columns`` only, so a retried task or a replayed micro-batch replaces
documents instead of adding copies.  The mapping (``price`` as long, ``date``
as ``yyyy-MM-dd HH:mm:ss``) is applied on the Spark driver before the first
write when ``create_mapping`` is true.

Requests go through a ``transport``: an importable ``module:function`` taking
``(method, url, body, headers)`` and returning ``(status, body)``.  The
default speaks HTTP with the standard library.
"""

from __future__ import annotations

import importlib
import json
import urllib.error
import urllib.request
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage

DEFAULT_INDEX = "total-price"
DEFAULT_BULK_ACTIONS = 10
# Requests that a task passes on together when they are written to files.
REQUESTS_AT_ONCE = 500
PRICE_MAPPING = {
    "mappings": {
        "properties": {
            "price": {"type": "long"},
            "date": {"type": "date", "format": "yyyy-MM-dd HH:mm:ss"},
        }
    }
}


def http_transport(method: str, url: str, body: bytes | None, headers: dict) -> tuple[int, bytes]:
    """Send one request with the standard library; returns status and body."""
    req = urllib.request.Request(url, data=body, method=method, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=30) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as e:
        return e.code, e.read()


def load_transport(spec: str | None):
    if not spec:
        return http_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class _Options:
    def __init__(self, options: dict):
        self.url = options.get("url", "http://localhost:9200").rstrip("/")
        self.index = options.get("index", DEFAULT_INDEX)
        self.doc_type = options.get("doc_type")
        self.bulk = int(options.get("bulk_flush_max_actions", DEFAULT_BULK_ACTIONS))
        self.id_columns = [c for c in options.get("id_columns", "seq,pos").split(",") if c]
        self.pipeline_id = options.get("pipeline_id", "prices")
        self.transport = options.get("transport")
        self.create_mapping = options.get("create_mapping", "true").lower() == "true"
        self.cluster_name = options.get("cluster_name")
        if self.bulk < 1:
            raise ValueError("bulk_flush_max_actions must be at least 1")


def _doc_id(opts: _Options, row) -> str:
    return "-".join([opts.pipeline_id, *(str(row[c]) for c in opts.id_columns)])


def prepare_index(opts: _Options) -> None:
    """Check the cluster name and create the index with its mapping."""
    send = load_transport(opts.transport)
    headers = {"Content-Type": "application/json"}
    if opts.cluster_name:
        status, body = send("GET", opts.url + "/", None, headers)
        name = json.loads(body or b"{}").get("cluster_name")
        if status >= 300 or name != opts.cluster_name:
            raise RuntimeError(f"expected cluster {opts.cluster_name!r}, found {name!r}")
    if opts.create_mapping:
        status, body = send("PUT", f"{opts.url}/{opts.index}", json.dumps(PRICE_MAPPING).encode(), headers)
        if status >= 300 and b"resource_already_exists" not in (body or b""):
            raise RuntimeError(f"creating index {opts.index} failed: {status} {body[:300]!r}")


def bulk_bodies(opts: _Options, rows, doc_columns: list[str]):
    """Bodies of bulk requests for ``rows``, with the number of documents in
    each: at most ``bulk_flush_max_actions``, and fewer only at the end."""
    lines: list[str] = []
    for row in rows:
        action = {"_index": opts.index, "_id": _doc_id(opts, row)}
        if opts.doc_type:
            action["_type"] = opts.doc_type
        lines.append(json.dumps({"index": action}))
        lines.append(json.dumps({c: row[c] for c in doc_columns}, ensure_ascii=False))
        if len(lines) // 2 >= opts.bulk:
            yield len(lines) // 2, "\n".join(lines) + "\n"
            lines = []
    if lines:
        yield len(lines) // 2, "\n".join(lines) + "\n"


def write_partition(opts: _Options, rows, doc_columns: list[str]) -> int:
    """Bulk-index ``rows``; returns the number of documents sent."""
    send = load_transport(opts.transport)
    headers = {"Content-Type": "application/x-ndjson"}
    sent = 0
    for n, text in bulk_bodies(opts, rows, doc_columns):
        status, body = send("POST", f"{opts.url}/_bulk", text.encode(), headers)
        reply = json.loads(body or b"{}")
        if status >= 300 or reply.get("errors"):
            bad = [i for i in reply.get("items", []) if next(iter(i.values())).get("status", 500) >= 300]
            raise RuntimeError(f"bulk request failed ({status}): {json.dumps(bad[:3])[:500]}")
        sent += n
    return sent


def bulk_requests(docs: DataFrame, doc_columns: list[str], **options) -> DataFrame:
    """The bulk requests for ``docs`` as rows ``(actions, body)``, for an index
    that is loaded from files instead of directly."""
    opts = _Options({"url": "", **options})

    def run(batches):
        rows = (row for batch in batches for row in batch.to_pylist())
        bodies = bulk_bodies(opts, rows, doc_columns)
        while some := list(islice(bodies, REQUESTS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in some], pa.int32()), pa.array([text for _, text in some])], ["actions", "body"])

    return docs.select(*dict.fromkeys([*opts.id_columns, *doc_columns])).mapInArrow(run, "actions INT, body STRING")


def documents_in(requests: DataFrame) -> DataFrame:
    """The price documents in bulk requests, as an index would hold them:
    ``(seq, pos, price, date)``."""
    lines = F.split("body", "\n")
    actions = F.filter(lines, lambda _, k: (k % 2 == 0) & (k < 2 * F.col("actions")))
    docs = F.filter(lines, lambda _, k: k % 2 == 1)
    one = requests.select(F.explode(F.arrays_zip(actions.alias("action"), docs.alias("doc"))).alias("p"))
    number = r"-(-?\d+)-(\d+)$"
    doc_id = F.get_json_object("p.action", "$.index._id")
    return one.select(
        F.regexp_extract(doc_id, number, 1).cast("long").alias("seq"), F.regexp_extract(doc_id, number, 2).cast("int").alias("pos"),
        F.get_json_object("p.doc", "$.price").alias("price"), F.get_json_object("p.doc", "$.date").alias("date"),
    )


class _Commit(WriterCommitMessage):
    def __init__(self, count: int):
        self.count = count


class SearchIndexWriter(DataSourceWriter):
    def __init__(self, options: dict, doc_columns: list[str]):
        self.opts = _Options(options)
        self.doc_columns = doc_columns

    def write(self, iterator):
        return _Commit(write_partition(self.opts, iterator, self.doc_columns))


class SearchIndexStreamWriter(DataSourceStreamWriter):
    def __init__(self, options: dict, doc_columns: list[str]):
        self.opts = _Options(options)
        self.doc_columns = doc_columns

    def write(self, iterator):
        return _Commit(write_partition(self.opts, iterator, self.doc_columns))

    def commit(self, messages, batchId):
        pass

    def abort(self, messages, batchId):
        pass


class SearchIndexDataSource(DataSource):
    """``df.write.format("search_index")``: one document per row, holding the
    columns named in ``doc_columns`` (default ``price,date``)."""

    @classmethod
    def name(cls):
        return "search_index"

    def _doc_columns(self):
        return [c for c in self.options.get("doc_columns", "price,date").split(",") if c]

    def writer(self, schema, overwrite):
        prepare_index(_Options(self.options))
        return SearchIndexWriter(dict(self.options), self._doc_columns())

    def streamWriter(self, schema, overwrite):
        prepare_index(_Options(self.options))
        return SearchIndexStreamWriter(dict(self.options), self._doc_columns())


def register(spark) -> None:
    spark.dataSource.register(SearchIndexDataSource)


def write_search_index(docs: DataFrame, **options) -> None:
    """Index every row of ``docs`` (batch).  Options as in the module doc."""
    register(docs.sparkSession)
    docs.write.format("search_index").mode("append").options(**{k: str(v) for k, v in options.items()}).save()
