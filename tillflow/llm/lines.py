"""Lines that repeat across documents, up to a few edits.

Equal lines of any length are one line; longer ones may also differ by an edit
for every ``EDIT_BYTES`` bytes of the shorter line, up to ``EDITS``.

Segment-partition edit join: a line is cut into one segment more than it may
have edits.  Of two lines within these edits, the shorter keeps one segment that the longer
contains, at a place that the difference in length bounds.  So each line is
indexed by its own segments and probes with its substrings at those places,
for each length an index line may have.  Lines that meet under a key form
clusters, and each cluster is verified with a banded bit-parallel edit
distance.  Lines are compared as UTF-8 bytes without white space at their
ends, A-Z equal to a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import checkpointed, components, meeting_edges, sorted_groups
from tillflow.llm.words import byte_sums, mix, slices, text_bytes

EDITS = 2
# Blank lines are left alone.
LEAST_BYTES = 1
# Bytes of a line for each edit.
EDIT_BYTES = 24
# Bytes that one block of a cluster holds on average.
BLOCK_BYTES = 8_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def edits_allowed(size: np.ndarray) -> np.ndarray:
    """Edits that a line may have against one of ``size`` bytes or more."""
    return np.minimum(size // EDIT_BYTES, EDITS)


def probe_places(edits: int) -> list[tuple[int, int, int]]:
    """(length difference, segment, shift) of all substrings to probe."""
    out = []
    for less in range(edits + 1):
        for i in range(edits + 1):
            low = max(-i, less - (edits - i))
            high = min(i, less + (edits - i))
            out += [(less, i, shift) for shift in range(low, high + 1)]
    return out


def line_bounds(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in its text, first byte and end of every line, trimmed,
    counted from ``at[0]``."""
    data, cut = raw[at[0] : at[-1]], at - at[0]
    breaks = np.flatnonzero(data == 10)
    # A line begins at each text and behind each line feed.
    begin = np.concatenate([cut[:-1], breaks + 1])
    text = np.concatenate([np.arange(len(cut) - 1), np.searchsorted(cut, breaks, side="right") - 1])
    end = cut[text + 1]
    order = np.lexsort((begin, text))
    begin, text, end = begin[order], text[order], end[order]
    same = text[1:] == text[:-1]
    end[:-1][same] = begin[1:][same] - 1
    number = np.arange(len(text)) - np.searchsorted(text, text)
    solid = np.flatnonzero((data > 32) | (data < 9))
    if not len(solid):
        return text, number, begin, begin
    first = np.searchsorted(solid, begin)
    last = np.searchsorted(solid, end) - 1
    blank = first > last
    start = np.where(blank, begin, solid[np.minimum(first, len(solid) - 1)])
    stop = np.where(blank, begin, solid[np.maximum(last, 0)] + 1)
    return text, number, start, stop


def segment_codes(sums, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which lines meet: (row of the line, key)."""
    size = stop - start
    rows, keys = [], []
    every = np.flatnonzero(size >= EDIT_BYTES)
    for edits in range(1, EDITS + 1):
        for less, i, shift in probe_places(edits):
            some = every[edits_allowed(size[every] - less) == edits]
            length = size[some] - less
            width = length // (edits + 1)
            longer = length % (edits + 1)  # the last segments have one byte more
            extra = np.maximum(0, i - (edits + 1 - longer))
            here = start[some] + i * width + extra + shift
            width = width + (i >= edits + 1 - longer)
            ok = (here >= start[some]) & (here + width <= stop[some])
            tag = mix((length[ok].astype(np.uint64) << np.uint64(8)) + np.uint64(i))
            rows.append(some[ok])
            keys.append(mix(sums(here[ok], here[ok] + width[ok]) + tag))
    return np.concatenate(rows), np.concatenate(keys)


def _lines(batch: pa.RecordBatch) -> Iterator[tuple]:
    raw, at = text_bytes(batch.column("text"))
    for first, last in slices(at):
        part = at[first : last + 1]
        text, number, start, stop = line_bounds(raw, part)
        long = stop - start >= LEAST_BYTES
        text, number, start, stop = text[long], number[long], start[long], stop[long]
        sums = byte_sums(raw[part[0] : part[-1]])
        ids = mix(sums(start, stop) + (stop - start).astype(np.uint64))
        yield first + text, number, start, stop, ids, sums, raw[part[0] : part[-1]]


def _occurrences(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, number, line): all lines that are not blank."""

    def run(batches):
        for batch in batches:
            for text, number, _, _, ids, _, _ in _lines(batch):
                rows = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(rows), batch.column("text_key").take(rows), pa.array(number.astype(np.int32)), pa.array(ids.view(np.int64))],
                    ["doc_id", "text_key", "number", "line"],
                )

    return docs.mapInArrow(run, "doc_id bigint, text_key bigint, number int, line bigint")


def _meetings(docs: DataFrame) -> DataFrame:
    """(code, line): the keys of all lines; copies in a slice count once."""

    def run(batches):
        for batch in batches:
            for _, _, start, stop, ids, sums, _ in _lines(batch):
                ids, once = np.unique(ids, return_index=True)
                row, key = segment_codes(sums, start[once], stop[once])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[row].view(np.int64))], ["code", "line"])

    return docs.mapInArrow(run, "code bigint, line bigint")


def _contents(docs: DataFrame) -> DataFrame:
    """(line, content): the lower-cased bytes of all lines that may be fuzzy."""

    def run(batches):
        for batch in batches:
            for _, _, start, stop, ids, _, data in _lines(batch):
                ids, once = np.unique(ids, return_index=True)
                long = stop[once] - start[once] >= EDIT_BYTES
                ids, once, data = ids[long], once[long], _LOWER[data]
                content = [data[a:b].tobytes() for a, b in zip(start[once], stop[once])]
                yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(content, pa.binary())], ["line", "content"])

    return docs.mapInArrow(run, "line bigint, content binary")


def within_edits(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether two byte strings are at most ``edits`` edits apart.

    For every number of edits one small integer holds which diagonals of the
    band are reached; a step per byte moves them all.
    """
    gap = len(b) - len(a)
    if abs(gap) > edits:
        return False
    equal = np.zeros(len(a), dtype=np.int64)
    padded = np.concatenate([np.full(edits, -1), b.astype(np.int64), np.full(len(a) + edits, -1)])
    for d in range(2 * edits + 1):
        equal |= (padded[d : d + len(a)] == a).astype(np.int64) << d
    full = (1 << (2 * edits + 1)) - 1
    reached = [((1 << (e + 1)) - 1) << edits & full for e in range(edits + 1)]
    for same in equal.tolist():
        before, reached = reached, [reached[0] & same]
        for e in range(1, edits + 1):
            reached.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reached[e - 1] << 1) & full)
        if not reached[edits]:
            return False
    return bool(reached[edits] >> (gap + edits) & 1)


def similar_lines(ids: np.ndarray, contents: list[bytes], side: np.ndarray) -> list[tuple[int, int]]:
    """Edges between lines within the edits allowed that join all such lines.

    ``side`` is 0 or 1; with both present only pairs across are compared.
    Byte counts rule out most pairs first: an edit changes two of them.
    """
    lines = [np.frombuffer(c, np.uint8) for c in contents]
    counts = np.array([np.bincount(x & 63, minlength=64) for x in lines], dtype=np.int32)
    sizes, group = np.array(list(map(len, lines))), np.arange(len(ids))
    across = side.min() != side.max()

    def allowed(i, j):
        return edits_allowed(np.minimum(sizes[i], sizes[j]))

    edges = []
    for i in range(len(ids) - 1):
        at = np.arange(i + 1, len(ids))
        at = at[(group[at] != group[i]) & (np.abs(sizes[at] - sizes[i]) <= allowed(at, i)) & ((side[at] != side[i]) | (not across))]
        at = at[np.abs(counts[at] - counts[i]).sum(axis=1) <= 2 * allowed(at, i)]
        while len(at):
            j, at = at[0], at[1:]
            if within_edits(lines[i], lines[j], int(allowed(i, j))):
                edges.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
                at = at[group[at] != group[i]]
    return edges


def _verified(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Edges (a, b) between similar lines of a cluster."""
    members = _contents(docs).join(clusters, F.expr("line = node")).groupBy("component", "line").agg(F.first("content").alias("content"))
    members = checkpointed(members)
    blocks = members.groupBy("component").agg(F.ceil(F.sum(F.length("content")) / BLOCK_BYTES).cast("int").alias("blocks"))
    dealt = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("line"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), F.expr("int(block > other)").alias("side"), "line", "content")
    )

    def run(batches):
        for rows in sorted_groups(batches, ["component", "i", "j"]):
            edges = similar_lines(rows["line"].to_numpy(), rows["content"].to_pylist(), rows["side"].to_numpy()) if len(rows) > 1 else []
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])

    return dealt.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(run, "a bigint, b bigint")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Find the lines of each document that a document before it has too.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Lines
    within the edits allowed, and all that such links join, are one line; it
    stays in the document with the smallest doc_id, at its first place there.
    Returns (doc_id, text_key, n_lines, repeated): the hash of the text, the
    number of its lines, and the numbers from 0 of those to drop.  Null texts
    have no line.  Rows with equal doc_id and text are one document.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    clusters = components(meeting_edges(_meetings(rows)))
    same = components(_verified(rows, clusters))
    found = _occurrences(rows).join(same, F.expr("line = node"), "left").select("doc_id", "text_key", "number", F.coalesce("component", "line").alias("line"))
    found = checkpointed(found.groupBy("doc_id", "text_key", "line").agg(F.min("number").alias("number"), F.sort_array(F.collect_set("number")).alias("numbers")))
    first = found.groupBy("line").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    dropped = (
        found.join(first, "line", "left")
        .withColumn("repeated", F.expr("CASE WHEN doc_id > first_id THEN numbers ELSE slice(numbers, 2, size(numbers)) END"))
        .where("size(repeated) > 0")
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.flatten(F.collect_list("repeated"))).alias("repeated"))
    )
    counted = rows.select("doc_id", "text_key", F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines")).distinct()
    joined = counted.join(dropped.toDF("d", "k", "repeated"), F.expr("doc_id <=> d AND text_key = k"), "left")
    return joined.select("doc_id", "text_key", "n_lines", F.expr("coalesce(repeated, CAST(array() AS array<int>))").alias("repeated"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that ``repeated_lines`` finds.

    All columns are kept; ``n_chars``, where there is one, follows the text.
    A document of which no line is left is a copy and goes; one that never
    had a text stays as it is.
    """
    found = repeated_lines(docs).where("size(repeated) > 0").selectExpr("doc_id AS d", "text_key AS k", "repeated")
    joined = docs.join(found, F.expr("doc_id <=> d AND xxhash64(text) = k"), "left")
    left = F.expr("filter(split(text, '\n', -1), (line, i) -> NOT array_contains(repeated, i))")
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    out = joined.withColumn("text", text).where("repeated IS NULL OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.expr("CASE WHEN repeated IS NULL THEN n_chars ELSE length(text) END"))
    return out.select(*docs.columns)
