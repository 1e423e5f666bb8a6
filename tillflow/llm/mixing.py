"""Mixing sources to target weights by Pfair scheduling.

The documents of each source are put in random order and cut into blocks.
The k-th block of a source with weight w may not come before slot k / w and
must come before slot (k + 1) / w.  One slot takes one block; the released
block with the earliest deadline goes first.  At any slot the number of
blocks of a source then differs from its share by less than one.

Weights are rounded to quotas per period, so one period's schedule tells the
slot of every block.  When a source runs out, the others share its weight in
a new phase.  No document is dropped or repeated.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents of one block.
BLOCK = 16
# Slots of one period; more sources than this make it longer.
PERIOD = 1_000
# Rows of a source that one task ranks at once.
RANKED_ROWS = 2_000
# By default a source weighs as the power of its size: large ones less than
# in proportion.
FLATTEN = 0.7


def quotas(weights: dict, period: int) -> dict:
    """Blocks per period: whole numbers in proportion to the weights, at
    least one each, that sum up to the period."""
    total = sum(weights.values())
    exact = {s: w / total * (period - len(weights)) for s, w in weights.items()}
    out = {s: 1 + math.floor(x) for s, x in exact.items()}
    largest = sorted(exact, key=lambda s: (math.floor(exact[s]) - exact[s], str(s)))
    for s in largest[: period - sum(out.values())]:
        out[s] += 1
    return out


def earliest_deadline_first(blocks: dict) -> dict:
    """Slots of each source's blocks in a period of as many slots as blocks."""
    period = sum(blocks.values())
    waiting = [(0, str(s), s, 0) for s, n in blocks.items() if n]
    heapq.heapify(waiting)
    ready: list = []
    slots: dict = {s: [] for s in blocks}
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, name, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // blocks[s]), name, s, k))
        _, name, s, k = heapq.heappop(ready)
        slots[s].append(slot)
        if k + 1 < blocks[s]:
            heapq.heappush(waiting, ((k + 1) * period // blocks[s], name, s, k + 1))
    return slots


def phases(blocks: dict, weights: dict) -> dict:
    """The whole schedule: for each source its phases, as
    (first block, first slot, blocks per period, slots per period, slots)."""
    left, done, slot = dict(blocks), dict.fromkeys(blocks, 0), 0
    plan: dict = {s: [] for s in blocks}
    while left := {s: n for s, n in left.items() if n}:
        quota = quotas({s: weights[s] for s in left}, max(PERIOD, 2 * len(left)))
        periods = min(left[s] // quota[s] for s in left)
        if periods == 0:  # a source ends within this period
            periods, reach = 1, min(left[s] / quota[s] for s in left)
            quota = {s: min(left[s], max(1, round(quota[s] * reach))) for s in left}
        table, length = earliest_deadline_first(quota), sum(quota.values())
        for s in left:
            plan[s].append((done[s], slot, quota[s], length, table[s]))
            done[s] += periods * quota[s]
            left[s] -= periods * quota[s]
        slot += periods * length
    return plan


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK) -> DataFrame:
    """Order all documents so that every stretch mixes the sources by weight.

    ``docs`` has ``doc_id`` and ``source``; all its columns are kept, and
    (mix_slot, mix_position) added: the block's slot and the place in it.
    ``weights`` gives positive target weights by source; sources without one
    share the mean weight.  Without weights a source weighs as its number of
    documents to the power ``FLATTEN``.  A null source is a source of its own.
    """
    rows = docs.withColumn("mix_key", F.xxhash64("doc_id", F.lit(11)))
    counts = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}  # one row for each source
    if weights is None:
        target = {s: n**FLATTEN for s, n in counts.items()}
    else:
        known = [weights[s] for s in counts if s in weights] or [1.0]
        target = {s: weights.get(s, sum(known) / len(known)) for s in counts}
    plan = phases({s: -(-n // block) for s, n in counts.items()}, target)

    # Rank within the source in two steps, so that no task gets a whole source.
    bits = max(1, (sum(counts.values()) // RANKED_ROWS).bit_length())
    rows = rows.withColumn("mix_cell", F.shiftrightunsigned("mix_key", 64 - bits))
    before = rows.groupBy("source", "mix_cell").count().selectExpr(
        "source AS s", "mix_cell AS c", "sum(count) OVER (PARTITION BY source ORDER BY mix_cell) - count AS mix_before"
    )
    ranked = rows.selectExpr("*", "row_number() OVER (PARTITION BY source, mix_cell ORDER BY mix_key, doc_id) - 1 AS mix_rank")
    ranked = ranked.join(before, F.expr("source <=> s AND mix_cell = c")).withColumn("mix_rank", F.col("mix_rank") + F.col("mix_before"))

    @F.pandas_udf("long")
    def slot_of(source: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(rank), dtype=np.int64)
        number = (rank // block).to_numpy()
        for name, at in source.fillna("").groupby([source.isna(), source.fillna("")]).indices.items():
            steps = plan[None if name[0] else name[1]]
            phase = np.searchsorted([s[0] for s in steps], number[at], side="right") - 1
            for p in np.unique(phase):
                first, slot, quota, length, table = steps[p]
                here = at[phase == p]
                k = number[here] - first
                out[here] = slot + k // quota * length + np.array(table)[k % quota]
        return pd.Series(out)

    return ranked.select(*docs.columns, slot_of("source", "mix_rank").alias("mix_slot"), (F.col("mix_rank") % block).alias("mix_position"))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows of ``mix_sources`` dealt and sorted in the mixed order."""
    return mixed.repartitionByRange("mix_slot", "mix_position").sortWithinPartitions("mix_slot", "mix_position").drop("mix_slot", "mix_position")
