"""Plain-Python statements of what the jobs compute, record by record.

These run on the Spark driver over small tables read with pyarrow and serve
as the brute-force side of the tests.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def to_int32(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        d = float(x)
    elif isinstance(x, str):
        if not NUM.match(x):
            return None
        d = float(x)
    else:
        return None
    if not math.isfinite(d):
        return None
    t = int(d)
    return t if -(2**31) <= t < 2**31 else None


def load(value):
    """The object a record holds, or None unless it is exactly one object."""
    if value is None:
        return None
    try:
        obj = json.loads(value.strip(" \t\n\r"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def price_items(obj):
    """[(name, amount, price)] of a price-valid record, else None."""
    if obj is None:
        return None
    products = obj.get("products")
    if not isinstance(products, list):
        return None
    out = []
    for e in products:
        if not isinstance(e, dict):
            return None
        name, a, p = e.get("name"), to_int32(e.get("amount")), to_int32(e.get("pricePerUnit"))
        if not isinstance(name, str) or a is None or p is None:
            return None
        out.append((name, a, p))
    return out


def sex_of(obj):
    if obj is None:
        return None
    c = obj.get("client")
    if not isinstance(c, dict):
        return None
    s = c.get("sex")
    return s if isinstance(s, str) else None


def records(folder):
    t = pq.read_table(f"{folder}/feed_events.parquet", columns=["seq", "value"]).to_pylist()
    seen = {}
    for r in t:
        seen.setdefault(r["seq"], r["value"])
    return sorted(seen.items())


def running_revenue(recs, base=None):
    tot, cnt, out = {}, {}, {}
    for name, (t, c) in (base or {}).items():
        tot[name], cnt[name] = t, c
    for seq, v in recs:
        items = price_items(load(v))
        if items is None:
            continue
        for pos, (name, a, p) in enumerate(items):
            lt = a * p
            tot[name] = tot.get(name, 0) + lt
            cnt[name] = cnt.get(name, 0) + 1
            out[(seq, pos)] = (name, lt, name if cnt[name] == 1 else "Sum", tot[name])
    return out


def running_buyers(recs, base=None):
    c, out = dict(base or {}), {}
    for seq, v in recs:
        s = sex_of(load(v))
        if s is None:
            continue
        c[s] = c.get(s, 0) + 1
        out[seq] = (s, c[s])
    return out


def wrap32(x):
    return ((x + 2**31) % 2**32) - 2**31
