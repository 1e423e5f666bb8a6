"""Finding transactions in text that framing gave up on.

Framing stops for good at the first text that is no JSON value, such as an
error page, and hands on the rest of the body as one record.  Complete
documents behind it are still there.  The search goes through that text once:
where a complete JSON object begins, the object is taken and the search goes on
behind it; otherwise it moves on by one character.

An object that turns out to be cut off has been read to the end of the text,
and so have all objects in it.  What was found out about them on the way is
kept, so none is read twice and the time grows with the length of the text
only, however deep its open brackets are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.plans.feed import branch_flags

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|true|false|null)
      | (?P<mark>[][{},:])
    )""",
    re.VERBOSE,
)
# What may come next inside an open object or array.
_VALUE, _VALUE_OR_END, _KEY, _KEY_OR_END, _COLON, _COMMA_OR_END = range(6)
_CUT_OFF = -1


def object_end(text: str, start: int, known: dict[int, int]) -> int:
    """Where the JSON object that begins at ``start`` ends, or -1 if there is
    no complete one.  ``known`` keeps the answers for all objects met."""
    if start in known:
        return known[start]
    # Open objects by their start, open arrays as None.
    open_at: list[int | None] = [start]
    expected, at = _KEY_OR_END, start + 1
    while token := _TOKEN.match(text, at):
        at, mark = token.end(), token["mark"]
        if expected in (_KEY, _KEY_OR_END) and token["string"]:
            expected = _COLON
        elif expected == _COLON and mark == ":":
            expected = _VALUE
        elif expected == _COMMA_OR_END and mark == ",":
            expected = _VALUE if open_at[-1] is None else _KEY
        elif expected in (_VALUE, _VALUE_OR_END) and mark is None:
            expected = _COMMA_OR_END
        elif expected in (_VALUE, _VALUE_OR_END) and mark == "[":
            open_at.append(None)
            expected = _VALUE_OR_END
        elif expected in (_VALUE, _VALUE_OR_END) and mark == "{":
            end = known.get(at - 1)
            if end == _CUT_OFF:
                break
            if end is None:
                open_at.append(at - 1)
                expected = _KEY_OR_END
            else:
                at, expected = end, _COMMA_OR_END
        elif mark == "}" and expected in (_KEY_OR_END, _COMMA_OR_END) and open_at[-1] is not None:
            known[open_at.pop()] = at
            expected = _COMMA_OR_END
        elif mark == "]" and expected in (_VALUE_OR_END, _COMMA_OR_END) and open_at[-1] is None:
            open_at.pop()
            expected = _COMMA_OR_END
        else:
            break
        if not open_at:
            return at
    known.update((begin, _CUT_OFF) for begin in open_at if begin is not None)
    return _CUT_OFF


def complete_objects(text: str) -> Iterator[tuple[int, int]]:
    """Begin and end of the objects taken from ``text``, in order."""
    known: dict[int, int] = {}
    at = text.find("{")
    while at >= 0:
        end = object_end(text, at, known)
        if end != _CUT_OFF:
            yield at, end
        at = text.find("{", at + 1 if end == _CUT_OFF else end)


def _objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["body_id", "endpoint_id", "at", "value"]
    for batch in batches:
        for row in range(batch.num_rows):
            text = batch.column("value")[row].as_py()
            body, endpoint = (batch.column(c)[row].as_py() for c in ("body_id", "endpoint_id"))
            found = [(at, text[at:end]) for at, end in complete_objects(text)]
            for first in range(0, len(found), 10_000):
                at, values = zip(*found[first : first + 10_000])
                columns = [pa.array([x] * len(at), pa.int64()) for x in (body, endpoint)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(at, pa.int64()), pa.array(values, pa.string())], names)


def recover_lost_transactions(framed: DataFrame) -> DataFrame:
    """Transactions in the incomplete records of ``split_captured_bodies``.

    Returns (body_id, n, endpoint_id, value, price_ok, buyers_ok): one row for
    every object taken that one of the branches can read.  ``n`` numbers the
    rows of a body from 0 in text order.  None of them is a complete record of
    the same body, so both can be landed together."""
    lost = framed.where(~F.col("complete")).select("body_id", "endpoint_id", "value")
    objects = lost.mapInArrow(_objects, "body_id BIGINT, endpoint_id BIGINT, at BIGINT, value STRING")
    usable = F.col("price_ok") | F.col("buyers_ok")
    # Counted before the others are dropped, or the texts would be parsed once
    # more to drop them.
    n = F.sum(usable.cast("int")).over(Window.partitionBy("body_id").orderBy("at")) - 1
    numbered = branch_flags(objects).withColumn("n", n.cast("int")).where(usable)
    return numbered.select("body_id", "n", "endpoint_id", "value", "price_ok", "buyers_ok")
