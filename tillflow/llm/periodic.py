"""Periodic runs: stretches of text in which the same words come again and again.

A run is a longest stretch of words with a smallest period q, at least
``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words long.  Comparing each word
with those before it would take quadratic time.  Instead a string
synchronising set picks a few positions on each scale: a position is picked
when the hash of the words behind it is the least of its neighbourhood, which
depends on nothing but the words around it.  So the positions picked in one
period are picked in the next one too, and two neighbouring positions with
equal surroundings tell the period.

For the scale t (4, 8, 16, ...) the set has about 2 / t of all positions, the
surroundings are 2 t words, and every run with t <= q < 2 t shows.  Stretches
whose period is at most t / 4 are left out of the set, or they would fill it;
their runs are known from the smaller scales, and periods below 4 are found by
comparing neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import mix

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Bytes of text searched at once; a longer text is searched by itself.
SLICE_BYTES = 1 << 20

_FIRST_SCALE = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LEFT_OUT = np.uint64(0xFFFFFFFFFFFFFFFF)

Run = tuple[int, int, int]


def _small_periods(codes: np.ndarray) -> list[Run]:
    """Runs with periods below the first scale, all of them 1 or prime."""
    runs = []
    for period in range(1, _FIRST_SCALE):
        same = np.concatenate([[False], codes[:-period] == codes[period:], [False]])
        begin, end = np.flatnonzero(np.diff(same)).reshape(-1, 2).T
        for start, stop in zip(begin.tolist(), end.tolist()):
            uniform = period > 1 and (codes[start : start + period] == codes[start]).all()
            if stop - start >= (LEAST_REPEATS - 1) * period and not uniform:
                runs.append((start, stop - start + period, period))
    return runs


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    blocks = np.full(-(-len(values) // width) * width, _LEFT_OUT)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _equal_steps(codes: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, forwards or backwards, equal the word
    ``period`` further on."""
    here, there = codes[: len(codes) - period], codes[period:]
    here, there = (here[at:], there[at:]) if step > 0 else (here[:at][::-1], there[:at][::-1])
    done, width = 0, 64
    while done < len(here):
        unequal = np.flatnonzero(here[done : done + width] != there[done : done + width])
        if len(unequal):
            return done + int(unequal[0])
        done, width = done + width, 2 * width
    return len(here)


def _proposals(hashes: np.ndarray, around: np.ndarray, scale: int, runs: list[Run]) -> np.ndarray:
    """Periods and positions (two rows, in this order) that neighbouring equal
    surroundings propose on one scale."""
    ids = hashes.copy()
    for start, length, period in runs:
        if 4 * period <= scale <= length:
            ids[start : start + length - scale + 1] = _LEFT_OUT
    least = _window_least(ids, scale + 1)
    n = len(around)
    picked = np.flatnonzero((least[:n] != _LEFT_OUT) & ((least[:n] == ids[:n]) | (least[:n] == ids[scale : scale + n])))
    order = np.argsort(around[picked], kind="stable")
    place, context = picked[order], around[picked][order]
    step = np.diff(place)
    near = (context[1:] == context[:-1]) & (step >= scale) & (step < 2 * scale)
    found = np.stack([step[near], place[:-1][near]])
    return found[:, np.lexsort(found[::-1])]


def find_runs(codes: np.ndarray, longest: int | None = None) -> list[Run]:
    """All runs (start, length, period) of a sequence of word numbers, ordered
    by start and period.  ``longest`` bounds the length of a run, if known."""
    if len(codes) < LEAST_REPEATS:
        return []
    longest = len(codes) if longest is None else longest
    runs = _small_periods(codes)
    hashes, scale = mix(codes.astype(np.uint64) + np.uint64(1)), 1
    while LEAST_REPEATS * scale <= longest:
        around = mix(hashes[:-scale] * _ODD + hashes[scale:])
        if scale >= _FIRST_SCALE:
            known, end = 0, 0
            for period, at in _proposals(hashes, around, scale, runs).T.tolist():
                if period == known and at < end:
                    continue
                start = at - _equal_steps(codes, at, period, -1)
                known, end = period, at + _equal_steps(codes, at, period, 1)
                if end - start >= (LEAST_REPEATS - 1) * period:
                    runs.append((start, end - start + period, period))
        hashes, scale = around, 2 * scale
    return sorted((r for r in runs if r[1] >= LEAST_WORDS), key=lambda r: (r[0], r[2]))


def _slices(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > SLICE_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, len(texts)


def _searched(texts: list[bytes]) -> tuple[list[list[dict]], list[bytes]]:
    """Each text's runs, and its words without the repeats."""
    words = [text.split() for text in texts]  # of bytes: at ASCII white space
    counts = np.array([len(w) for w in words])
    # A number of its own behind each text keeps runs from crossing it.
    begin = np.concatenate([[0], np.cumsum(counts + 1)])
    codes = np.empty(begin[-1], dtype=np.int64)
    ends = begin[1:] - 1
    inside = np.ones(len(codes), dtype=bool)
    inside[ends] = False
    every = np.empty(int(counts.sum()), dtype=object)
    every[:] = [w for of_text in words for w in of_text]
    codes[inside] = pd.factorize(every)[0]
    codes[ends] = len(codes) + np.arange(len(ends))

    runs: list[list[dict]] = [[] for _ in texts]
    repeated = np.zeros(len(codes) + 1, dtype=np.int64)
    for start, length, period in find_runs(codes, int(counts.max())):
        k = int(np.searchsorted(begin, start, side="right")) - 1
        runs[k].append({"start": start - int(begin[k]), "length": length, "period": period})
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated) == 0
    collapsed = []
    for k, of_text in enumerate(words):
        if runs[k]:
            of_text = [w for w, keep in zip(of_text, kept[begin[k] :].tolist()) if keep]
        collapsed.append(b" ".join(of_text))
    return runs, collapsed


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    separated by ASCII white space and compared as they stand.  Returns one row
    per input row: (doc_id, runs, collapsed).  ``runs`` is an array of (start,
    length, period), counted in words and ordered by start and period;
    ``collapsed`` is the text with the first period of each run only, its words
    joined by single spaces.  Null and empty texts have no runs and an empty
    ``collapsed``; rows that repeat a doc_id are searched each by itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for first, last in _slices(texts):
                runs, collapsed = _searched(texts[first:last])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"],
                )

    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of ``periodic_runs``: the number of runs, the run with the
    most repeats, and digests of all runs and of the collapsed text.

    Of runs with equally many repeats the first one counts, then the one with
    the shorter period.  Without runs its columns are null.
    """
    most_repeats = F.expr(
        """array_sort(runs, (a, b) -> CASE
               WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
               WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
               ELSE CAST(a.period - b.period AS INT) END)"""
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("top", F.get(most_repeats, F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
