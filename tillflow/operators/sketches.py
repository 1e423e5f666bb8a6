"""Heavy hitters by revenue in one pass with bounded memory and a firm bound.

Every task keeps a weighted Misra-Gries summary of its line items: at most
``counters`` names with a lower bound of their revenue.  When more names come
in, the largest amount that did not make it is taken off all of them; since it
is taken off more than ``counters`` names each time, the amounts taken off one
name sum up to less than 1 / ``counters`` of the task's revenue.  The tasks'
bounds of a name are then added up, and with them their errors, so

    revenue - A / counters <= estimate <= revenue

holds for every name, in whatever order and over however many tasks the items
come, where A is the revenue of all names.  Refunds are summed up apart in the
same way and subtracted; A then is the sum of all absolute line totals, and an
estimate may be off by A / ``counters`` in either direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTERS = 4_000


def kept(amounts: pd.Series, counters: int) -> pd.Series:
    """The ``counters`` largest amounts, less the largest of the others."""
    if len(amounts) <= counters:
        return amounts
    order = amounts.sort_values(ascending=False, kind="stable")
    return (order.iloc[:counters] - order.iloc[counters]).clip(lower=0)


def _summary(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {"earned": pd.Series(dtype="int64"), "refunded": pd.Series(dtype="int64")}
        for items in batches:
            signed = {"earned": items["line_total"].clip(lower=0), "refunded": (-items["line_total"]).clip(lower=0)}
            for side, amounts in signed.items():
                new = amounts.groupby(items["name"]).sum()
                sums[side] = sums[side].add(new, fill_value=0).astype("int64")
                if len(sums[side]) > 4 * counters:
                    sums[side] = kept(sums[side], counters)
        for side, sign in (("earned", 1), ("refunded", -1)):
            last = kept(sums[side], counters)
            yield pd.DataFrame({"name": last.index.astype(object), "amount": sign * last.to_numpy(dtype="int64")})

    return run


def heavy_hitters(lines: DataFrame, k: int, *, counters: int = COUNTERS) -> DataFrame:
    """``(rank, name, est_total)`` for the ``k`` names with the largest
    estimated revenue, from line items ``(name, line_total)``."""
    bounds = lines.select("name", "line_total").mapInPandas(_summary(counters), "name STRING, amount BIGINT")
    estimates = bounds.groupBy("name").agg(F.sum("amount").alias("est_total"))
    top = estimates.orderBy(F.col("est_total").desc(), "name").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("est_total").desc(), "name"))
    return top.select(rank.alias("rank"), "name", "est_total")
