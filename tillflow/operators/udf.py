"""Extension points for user functions, run in Arrow-batched Python workers.

``flat_map`` applies a function that turns one record into zero or more rows
of a declared schema (the per-record function of a stream job); ``seq`` is
carried and the returned rows are numbered ``pos`` from 0.

``running_reduce`` is a per-key left fold that emits every step: a key's
first row passes through, each later row is ``reduce(previous emitted,
current)``.  Without more knowledge of the function, a key is folded by one
task.  When the user also supplies ``merge``, which joins the results of two
neighbouring stretches of rows, the fold becomes a segmented scan: stretches
are folded at the same time, their results are merged from left to right, and
then each stretch is folded again from where the one before it ended.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from tillflow.operators.running import Buckets, bucket_of, seq_buckets


def _schema(schema) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema, *, carry: str = "seq",
             errors: Observation | None = None) -> DataFrame:
    """Apply ``fn(record_dict) -> iterable of tuples`` to every row.

    Output columns are ``carry``, ``pos`` (INT, 0-based in the order returned)
    and the fields of ``schema``.  When ``fn`` raises, the record gives no rows;
    ``errors.get["errors"]`` is the number of such records once an action on
    the result has ended.
    """
    fields = _schema(schema)
    out = StructType([df.schema[carry], *_schema("pos INT").fields, *fields.fields])
    names = [f.name for f in fields.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                try:
                    rows += [(rec[carry], pos, *t) for pos, t in enumerate(fn(rec))]
                except Exception:
                    rows.append((rec[carry], None, *(None for _ in names)))
            yield pd.DataFrame(rows, columns=[carry, "pos", *names], dtype=object)

    mapped = df.mapInPandas(run, out)
    if errors is not None:
        mapped = mapped.observe(errors, F.count_if(F.col("pos").isNull()).alias("errors"))
    return mapped.where(F.col("pos").isNotNull())


def _folded(first: Callable[[dict], dict], reduce: Callable[[dict, dict], dict], group: list[str], columns: list[str],
            extra: list[str], last_only: bool = False):
    """Fold rows sorted by ``group``, from the ``_from_`` columns where a row
    has them.  Yields every step, or only the last one of each group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = None, None
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                k = tuple(rec[g] for g in group)
                if k != current:
                    if last_only and current is not None:
                        rows.append((*current, *(acc[c] for c in extra)))
                    current, acc = k, None
                    if rec.get("_continues") is True:
                        acc = {c: rec[f"_from_{c}"] for c in extra}
                acc = first(rec) if acc is None else reduce(acc, rec)
                if not last_only:
                    rows.append((*(rec[c] for c in columns), *(acc[c] for c in extra)))
            yield pd.DataFrame(rows, columns=[*(group if last_only else columns), *extra], dtype=object)
        if last_only and current is not None:
            yield pd.DataFrame([(*current, *(acc[c] for c in extra))], columns=[*group, *extra], dtype=object)

    return run


def running_reduce(df: DataFrame, key: str, order: list[str], first: Callable[[dict], dict],
                   reduce: Callable[[dict, dict], dict], schema, *, merge: Callable[[dict, dict], dict] | None = None,
                   buckets: Buckets | None = None) -> DataFrame:
    """Per-key left fold emitting every step.

    ``first(row)`` gives the emitted fields for a key's first row;
    ``reduce(previous_emitted, row)`` the fields for each later row.  The key
    used for grouping stays ``row[key]`` whatever the emitted fields say.
    Output columns: the input columns, then the fields of ``schema``.

    ``merge(left, right)`` gives the fields after two neighbouring stretches
    of a key's rows from the fields that each ends with when it is folded by
    itself.  With it, a key's rows are spread over many tasks; ``buckets`` then
    says how, by the first column of ``order`` (an integer)."""
    fields = _schema(schema)
    extra = [f.name for f in fields.fields]
    columns = list(df.columns)
    out = StructType([*df.schema.fields, *fields.fields])
    if merge is None:
        ordered = df.repartition(key).sortWithinPartitions(key, *order)
        return ordered.mapInPandas(_folded(first, reduce, [key], columns, extra), out)

    b = "_bucket"
    group = StructType([df.schema[key], *_schema(f"{b} BIGINT").fields, *fields.fields])
    dealt = df.withColumn(b, bucket_of(F.col(order[0]), seq_buckets(df, order[0]) if buckets is None else buckets))
    ordered = dealt.repartition(key, b).sortWithinPartitions(key, b, *order)
    ends = ordered.mapInPandas(_folded(first, reduce, [key, b], columns, extra, last_only=True), group)

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc = object(), None
        for pdf in batches:
            rows = []
            for end in pdf.to_dict("records"):
                if end[key] != current:
                    current, acc = end[key], None
                else:
                    rows.append((current, end[b], *(acc[c] for c in extra)))
                acc = end if acc is None else merge(acc, end)
            yield pd.DataFrame(rows, columns=[key, b, *extra], dtype=object)

    # One row for each key and bucket.
    before = ends.repartition(key).sortWithinPartitions(key, b).mapInPandas(starts, group)
    before = before.select(key, b, *(F.col(c).alias(f"_from_{c}") for c in extra), F.lit(True).alias("_continues"))
    continued = dealt.join(before, [key, b], "left").repartition(key, b).sortWithinPartitions(key, b, *order)
    return continued.mapInPandas(_folded(first, reduce, [key, b], columns, extra), out)


# The price branch as plain per-record functions ---------------------------


_NUMERIC = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def _int32(x):
    if isinstance(x, bool) or x is None:
        raise ValueError("not a number")
    if isinstance(x, str):
        if not _NUMERIC.match(x):
            raise ValueError("not a number")
    elif not isinstance(x, (int, float)):
        raise ValueError("not a number")
    d = float(x)
    if not math.isfinite(d) or not (-(2**31) <= int(d) < 2**31):
        raise ValueError("outside 32 bits")
    return int(d)


def _not_json(name: str):
    raise ValueError(f"{name} is not JSON")


def _document(record: dict):
    return json.loads(record["value"].strip(" \t\n\r"), parse_constant=_not_json)


def price_pairs(record: dict) -> list[tuple[str, int]]:
    """The price branch's per-record function: ``(name, amount × price)`` per
    product of one transaction document; raises on a record it cannot read,
    so the whole record is left out."""
    obj = _document(record)
    if not isinstance(obj, dict) or not isinstance(obj.get("products"), list):
        raise ValueError("products is not an array")
    pairs = []
    for e in obj["products"]:
        if not isinstance(e, dict) or not isinstance(e.get("name"), str):
            raise ValueError("product without a string name")
        pairs.append((e["name"], _int32(e.get("amount")) * _int32(e.get("pricePerUnit"))))
    return pairs


def first_revenue(row: dict) -> dict:
    """A name's first update passes through: labelled with the name."""
    return {"label": row["name"], "total": row["line_total"]}


def add_revenue(previous: dict, row: dict) -> dict:
    """Later updates: label ``Sum``, total = previous total + line total."""
    return {"label": "Sum", "total": previous["total"] + row["line_total"]}


# The buyer branch as plain per-record functions ----------------------------


def sex_pairs(record: dict) -> list[tuple[str, int]]:
    """The buyer branch's per-record function: one ``(client.sex, 1)`` pair;
    raises on a record it cannot read."""
    obj = _document(record)
    client = obj.get("client") if isinstance(obj, dict) else None
    if not isinstance(client, dict) or not isinstance(client.get("sex"), str):
        raise ValueError("client.sex is missing or not a string")
    return [(client["sex"], 1)]


def merge_revenue(left: dict, right: dict) -> dict:
    """Two neighbouring stretches of updates: their totals add up."""
    return {"label": "Sum", "total": left["total"] + right["total"]}


def first_count(row: dict) -> dict:
    """A key's first update passes through: the key and its count 1."""
    return {"label": row["sex"], "n": row["one"]}


def add_count(previous: dict, row: dict) -> dict:
    """Later updates keep the key as label and add the row's count."""
    return {"label": previous["label"], "n": previous["n"] + row["one"]}


def merge_counts(left: dict, right: dict) -> dict:
    """Two neighbouring stretches of updates: their counts add up."""
    return {"label": left["label"], "n": left["n"] + right["n"]}
