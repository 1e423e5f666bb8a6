"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures.  Sets are dealt into size bands;
two similar sets lie in one band or in neighbouring ones, and differ in at
most ``k`` elements, where ``k`` follows from the band.  The element domain
is cut into groups so small in number that one group differs in at most
``SPARE`` elements; that group is cut again into ``parts`` parts, and every
subset of ``parts - SPARE`` of them gives one signature.  Similar sets
therefore always share a signature: no pair is missed.

Equal sets count as one.  Every signature carries a small sketch of its set.
Sets that share a signature are joined only where the sketches allow that they
are similar, so documents with no more than a passage in common stay apart.
The joined sets form clusters; each cluster is then compared exactly, in blocks
of bounded size, with a lower bound on the difference that spares most
comparisons.  Only edges that join two parts of a component leave a task,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import checkpointed, components, sorted_groups
from tillflow.llm.words import mix, shingles, slices, text_bytes, word_hashes

# Elements in which the best group of a similar pair may still differ.
SPARE = 1
# Set elements that one block of a cluster holds on average.
BLOCK_ELEMENTS = 2_000_000
# Bits of the parity sketch; each differing element flips one bit.
SKETCH_BITS = 2048
# The sketch beside a signature has 64 bits for each of these words.  It covers
# a share of the element domain in which similar sets differ in HINT_MEAN
# elements at most, on average.  Their sketches differ in more than HINT_MOST
# bits with a chance below 1e-9.  The lowest bit marks signatures of a set's own size band.
HINT_WORDS = 4
HINT_MEAN = 40
HINT_MOST = 74
# Sets of one signature that are told apart by their sketches; when more share
# it, all of them are joined and left to the exact comparison.
CROWD = 20_000


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Lower bounds of the size bands up to ``largest``, and one more."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(100 * lows[-1] // percent + 1)
    lows.append(100 * lows[-1] // percent + 1)
    return np.array(lows, dtype=np.int64)


def _hint(elements: np.ndarray, k: int) -> np.ndarray:
    """Parity sketch of the share of the domain that suits a difference ``k``."""
    spread = elements * np.uint64(0xD6E8FEB86659FD93)
    if k > HINT_MEAN:
        spread = spread[spread < np.uint64((HINT_MEAN << 64) // k)]
    cell = (mix(spread) >> np.uint64(32)) % np.uint64(64 * HINT_WORDS)
    odd = np.bincount(cell.astype(np.int64), minlength=64 * HINT_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(elements: np.ndarray, percent: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of one set of 64-bit elements, and the sketch that
    goes with each."""
    lows = size_bands(percent, len(elements))
    own = int(np.searchsorted(lows, len(elements), side="right")) - 1
    subsets = list(combinations(range(parts), parts - SPARE))
    out, hints = [], []
    for band in (own, own + 1):
        top = int(100 * lows[band] // percent)
        k = (100 - percent) * 2 * top // (100 + percent)
        if k == 0:
            continue  # only equal sets are similar, and those are folded
        # Spare groups: while no more groups than these have an empty subset,
        # similar sets also share a signature of elements, and the signatures
        # of nothing, which would join unlike sets, can be left out.
        extra = (k + 1) // 12 + 1
        groups = -(-(k + 1) // (SPARE + 1)) + extra
        cells = groups * parts
        cell = ((elements >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)
        sums = np.zeros(cells, dtype=np.uint64)
        np.add.at(sums, cell.astype(np.int64), elements)
        sums = sums.reshape(groups, parts)
        empty = [(sums[:, subset] == 0).all(axis=1) for subset in subsets]
        shown = [~e if np.any(empty, axis=0).sum() <= extra else np.ones(groups, dtype=bool) for e in empty]
        for s, subset in enumerate(subsets):
            tag = np.arange(groups, dtype=np.uint64) + np.uint64((band * len(subsets) + s) << 32)
            code = mix(tag)
            for p in subset:
                code = mix(code + sums[:, p])
            out.append(code[shown[s]])
        hint = _hint(elements, k)
        hint[0] = hint[0] & ~1 | (band == own)
        hints.append(np.tile(hint, (sum(len(c) for c in out) - sum(len(h) for h in hints), 1)))
    if not out:
        return np.zeros(0, np.uint64), np.zeros((0, HINT_WORDS), np.int64)
    return np.concatenate(out), np.concatenate(hints)


def _document_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingles of every text in a batch."""
    raw, at = text_bytes(batch.column("text"))
    for first, last in slices(at):
        words, cut, _, _ = word_hashes(raw, at[first : last + 1])
        for i in range(last - first):
            yield first + i, np.unique(shingles(words[cut[i] : cut[i + 1]], size))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the size and a 128-bit fingerprint of its shingle set."""

    def run(batches):
        for batch in batches:
            found = [(len(e), e.sum(dtype=np.uint64), mix(e).sum(dtype=np.uint64)) for _, e in _document_sets(batch, size)]
            n, a, b = (np.array([f[k] for f in found], dtype=np.uint64).view(np.int64) for k in range(3))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(a), pa.array(b)], ["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint")


def signature_rows(docs: DataFrame, size: int, percent: int, parts: int) -> DataFrame:
    """(code, set_a, hint0...): the signatures of all sets with their sketches;
    equal sets of a batch count once, so that a text with many copies has few
    rows."""
    columns = ["code", "set_a", *(f"hint{i}" for i in range(HINT_WORDS))]

    def run(batches):
        for batch in batches:
            seen, codes, hints, names = set(), [], [], []
            for _, elements in _document_sets(batch, size):
                name = int(elements.sum(dtype=np.uint64))
                if name not in seen:
                    seen.add(name)
                    code, hint = signatures(elements, percent, parts)
                    codes.append(code)
                    hints.append(hint)
                    names.append(name)
            if codes:
                names = np.repeat(np.array(names, dtype=np.uint64), [len(c) for c in codes])
                values = [np.concatenate(codes).view(np.int64), names.view(np.int64), *np.concatenate(hints).T]
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], columns)

    return docs.select("text").mapInArrow(run, ", ".join(f"{c} bigint" for c in columns))


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sketches allow that their sets are similar."""
    # The bits of a negative number would be counted in its absolute value.
    return np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=-1, dtype=np.int64) <= HINT_MOST


def _linked_by_hints(items: np.ndarray, hints: np.ndarray) -> list[np.ndarray]:
    """Edges that join all items of one signature whose sketches are alike,
    directly or through others."""
    edges, left = [], np.arange(len(items))
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            width = max(1, 1_000_000 // len(left))
            now, front = front[:width], front[width:]
            near = _alike(hints[now][:, None], hints[left])
            met = near.any(axis=0)
            edges.append(np.stack([items[left[met]], items[now[near.argmax(axis=0)[met]]]]))
            front, left = np.concatenate([front, left[met]]), left[~met]
    return edges


def likely_edges(rows: np.ndarray) -> np.ndarray:
    """Edges (2, n) between the sets of whole signatures, where ``rows`` are
    sorted (code, set, sketch) rows."""
    if not len(rows):
        return np.zeros((2, 0), np.int64)
    begins = np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]])
    # Sets that are all smaller than the band meet in their own band as well.
    useful = np.logical_or.reduceat((rows[:, 2] & 1).astype(bool), np.flatnonzero(begins))
    kept = useful[np.cumsum(begins) - 1]
    rows, begins = rows[kept], begins[kept]
    if not len(rows):
        return np.zeros((2, 0), np.int64)
    at = np.flatnonzero(begins)
    run = np.cumsum(begins) - 1
    first = rows[at[run]]
    alike = _alike(rows[:, 2:], first[:, 2:])
    mixed = np.unique(run[~alike])
    plain = alike & ~begins & ~np.isin(run, mixed)
    edges = [np.stack([rows[plain, 1], first[plain, 1]])]
    ends = np.append(at[1:], len(rows))
    for i in mixed:
        own = rows[at[i] : ends[i]]
        edges += _linked_by_hints(own[:, 1], own[:, 2:])
    return np.concatenate(edges, axis=1)


def candidate_edges(signed: DataFrame) -> DataFrame:
    """Edges (a, b) that put all similar sets of ``signature_rows`` into one
    component."""

    def run(batches):
        held, crowd = np.zeros((0, 2 + HINT_WORDS), np.int64), None
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            edges = []
            if crowd is not None and len(rows):
                inside = rows[:, 0] == crowd[0]
                edges.append(np.stack([rows[inside, 1], np.full(inside.sum(), crowd[1])]))
                rows = rows[~inside]
            if len(rows):
                rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])]
                last = np.searchsorted(rows[:, 0], rows[-1, 0])
                edges.append(likely_edges(rows[:last]))
                rows = rows[last:]
            if len(rows) > CROWD:
                crowd = rows[0]
                edges.append(np.stack([rows[:, 1], np.full(len(rows), crowd[1])]))
                rows = rows[:0]
            held = rows
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in np.concatenate(edges, axis=1)], ["a", "b"])
        yield pa.RecordBatch.from_arrays([pa.array(e) for e in likely_edges(held)], ["a", "b"])

    return signed.repartition("code").sortWithinPartitions("code", "set_a").mapInArrow(run, "a bigint, b bigint")


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Parity of the elements in each of ``SKETCH_BITS`` cells, as bits."""
    out = np.zeros((len(sets), SKETCH_BITS), dtype=np.uint8)
    for i, elements in enumerate(sets):
        out[i] = np.bincount((elements % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(out, axis=1).view(np.uint64)


def linking_edges(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges between similar sets that join all similar sets of the block.

    ``side`` is 0 or 1; with both present only pairs across are compared.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    sketch = _sketches(sets)
    group = np.arange(len(ids))
    across = side.min() != side.max()
    edges = []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        near = group[rest] != group[i]
        if across:
            near &= side[rest] != side[i]
        total = sizes[rest] + sizes[i]
        near &= 100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])
        at = np.flatnonzero(near) + i + 1
        gap = np.bitwise_count(sketch[at] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        at = at[gap * (100 + percent) <= (100 - percent) * total[at - i - 1]]
        while len(at):
            j, at = at[0], at[1:]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                edges.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
                at = at[group[at] != group[i]]
    return edges


def similar_edges(docs: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Exact comparison inside the clusters (node, component, n), where n is
    the size of the node's set."""
    # The blocks are dealt before the sets are made, so that only one shuffle
    # carries these.  A cluster of several blocks sends each block to every
    # pair with another.
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_ELEMENTS).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").select("node", "component", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), "blocks")
    members = docs.select("doc_id", "text").join(placed, F.col("doc_id") == F.col("node"))

    def sets(batches):
        for batch in batches:
            found = [elements.tobytes() for _, elements in _document_sets(batch, size)]
            kept = ["component", "block", "blocks", "doc_id"]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(found, pa.binary())], [*kept, "elements"])

    found = members.mapInArrow(sets, "component bigint, block int, blocks int, doc_id bigint, elements binary")
    dealt = found.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        (F.col("block") > F.col("other")).cast("int").alias("side"), "doc_id", "elements",
    )

    def compare(batches):
        for rows in sorted_groups(batches, ["component", "i", "j"]):
            ids = rows["doc_id"].to_numpy()
            members = [np.frombuffer(x, np.uint64) for x in rows["elements"].to_pylist()]
            edges = linking_edges(ids, members, rows["side"].to_numpy(), percent) if len(ids) > 1 else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[0] for e in edges], pa.int64()), pa.array([e[1] for e in edges], pa.int64())], ["a", "b"]
            )

    return dealt.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, parts: int = 3) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    (doc_id, n_shingles, component_id): component_id is the smallest doc_id
    reachable over pairs with ``100 * shared >= percent * union``.  A text
    shorter than ``size`` words is one shingle.  Null texts and texts without
    words have an empty set and are alone.  Rows with a null doc_id are left
    out; a repeated doc_id gives one row for each of its rows.
    """
    docs = docs.where("doc_id IS NOT NULL")
    sets = checkpointed(shingle_sets(docs, size))
    key = ["n_shingles", "set_a", "set_b"]
    classes = checkpointed(sets.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("first_id")))
    met = components(candidate_edges(signature_rows(docs, size, percent, parts)))
    clusters = classes.join(met, F.expr("set_a = node")).selectExpr("first_id AS node", "component", "n_shingles AS n")
    edges = checkpointed(similar_edges(docs, clusters, size, percent))
    linked = components(edges)
    named = classes.join(linked, F.col("first_id") == F.col("node"), "left").select(*key, F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(named, key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
