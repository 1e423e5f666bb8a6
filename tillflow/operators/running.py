"""Keyed running aggregates: one output row per input row, in order.

``running_sum`` is the batch form of a keyed running sum.  A plain window
``sum(v) OVER (PARTITION BY key ORDER BY seq)`` puts every row of a key into
one task, and here keys are few and skewed (two buyer sexes hold nearly all
records; one product holds a tenth of all line items).  So the sum is a
two-level prefix sum:

1. rows are bucketed by ``seq``, in order and about equally many in each, and
   shuffled once by ``(key, bucket)``; copies of a row are dropped inside that
   partitioning, with no extra shuffle;
2. a window gives the running sum and row number within ``(key, bucket)``;
3. a small per-``(key, bucket)`` summary, aggregated on the same
   partitioning, is prefix-summed over buckets per key;
4. the summary joins back on ``(key, bucket)``; only the summary side is
   shuffled for the join (adaptive execution may broadcast it at run time
   when its measured size is small).

No task ever holds more than one bucket of one key, and the buckets come from
quantiles of ``seq``, so their number grows with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.arith import int32_wrap
from tillflow.operators.parse import buyer_rows, line_items

# Buckets per shuffle partition, and the fewest rows worth a bucket.
BUCKETS_PER_PARTITION = 4
LEAST_BUCKET_ROWS = 1 << 12

# How rows are bucketed by their arrival number: a fixed width, or the sorted
# numbers at which a new bucket begins.
Buckets = int | list[int]


def seq_buckets(df: DataFrame, seq: str = "seq") -> list[int]:
    """Where buckets of about equally many rows begin, for :func:`running_sum`.

    The numbers come from one approximate quantile summary of ``seq``, so a
    few very large seqs, or gaps between them, don't fill one bucket with all
    other rows.  Only the ``seq`` column is read."""
    n = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BUCKETS_PER_PARTITION)
    row = df.agg(
        F.count(seq).alias("rows"),
        F.percentile_approx(seq, [k / n for k in range(1, n)], 10 * n).alias("cuts"),
    ).first()
    step = max(1, math.ceil(n * LEAST_BUCKET_ROWS / max(1, row["rows"])))
    return sorted({int(x) for x in (row["cuts"] or [])[step - 1 :: step]})


def bucket_of(seq: Column, buckets: Buckets) -> Column:
    """The bucket of an arrival number; later buckets hold larger numbers."""
    if isinstance(buckets, int):
        return F.floor(seq / F.lit(buckets))
    if not buckets:
        return F.lit(0).cast("long")
    # A binary search for the number of cuts at or below seq.
    cuts = F.expr(f"CAST(split('{','.join(map(str, buckets))}', ',') AS ARRAY<BIGINT>)")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(buckets).bit_length()))))
    return F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when((at + step <= len(buckets)) & (F.get(cuts, at + step - 1) <= seq), at + step).otherwise(at),
    ).cast("long")


def running_sum(
    df: DataFrame,
    key: str | list[str],
    value: str,
    order: list[str],
    *,
    buckets: Buckets,
    dedup: list[str] | None = None,
    base: DataFrame | None = None,
    total: str = "total",
    count: str = "updates_so_far",
) -> DataFrame:
    """Add ``total`` (running sum of ``value``) and ``count`` (rows so far) per
    ``key`` in ``order``; the first column of ``order`` must be an integer
    arrival number.  ``key`` must not be null.

    ``dedup`` names the columns that identify a row; rows equal in them are
    copies and count once.  ``base`` is an optional ``(key, base_total,
    base_count)`` frame of totals to continue from.
    """
    keys = [key] if isinstance(key, str) else list(key)
    b = "_bucket"
    cols = df.columns
    # Non-nullable, so the join below infers no filter on one side only and
    # both uses of the shuffled rows stay identical (the shuffle is reused).
    bucket = F.coalesce(bucket_of(F.col(order[0]), buckets), F.lit(0).cast("long"))
    d = df.withColumn(b, bucket).repartition(*keys, b)
    if dedup:
        # All columns are named, so that the summary below needs the same ones
        # and reads the same shuffle instead of computing ``df`` again.
        first = Window.partitionBy(*keys, b, *dedup).orderBy(*dedup, *(c for c in cols if c not in (*keys, *dedup)))
        d = d.withColumn("_copy", F.row_number().over(first)).where("_copy = 1").drop("_copy")

    local = Window.partitionBy(*keys, b).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = d.withColumn("_lsum", F.sum(value).over(upto)).withColumn("_lcnt", F.row_number().over(local))

    summary = d.groupBy(*keys, b).agg(F.sum(value).alias("_bsum"), F.count(F.lit(1)).alias("_bcnt"))
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys,
        b,
        F.coalesce(F.sum("_bsum").over(before), F.lit(0)).alias("_psum"),
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_pcnt"),
    )
    if base is not None:
        summary = (
            summary.join(base, keys, "left")
            .select(
                *keys,
                b,
                (F.col("_psum") + F.coalesce("base_total", F.lit(0))).alias("_psum"),
                (F.col("_pcnt") + F.coalesce("base_count", F.lit(0))).alias("_pcnt"),
            )
        )
    out = lines.join(summary, [*keys, b])
    return out.select(
        *cols,
        (F.col("_psum") + F.col("_lsum")).cast("long").alias(total),
        (F.col("_pcnt") + F.col("_lcnt")).cast("long").alias(count),
    )


def label_first(name: str, count: str) -> F.Column:
    """The key's first update is labelled with the key, later ones ``Sum``."""
    return F.when(F.col(count) == 1, F.col(name)).otherwise(F.lit("Sum"))


def revenue_updates(lines: DataFrame, *, buckets: Buckets, base: DataFrame | None = None,
                    carry=(), keep_count: bool = False) -> DataFrame:
    """Running revenue over line items ``(seq, pos, name, line_total, *carry)``:
    adds ``label`` and ``total``; copies of a line item count once.

    With ``base``, totals continue from ``base_total`` and the name label is
    given only when ``base_count`` is 0 or absent."""
    r = running_sum(
        lines, "name", "line_total", ["seq", "pos"], buckets=buckets,
        dedup=["seq", "pos"], base=base,
    )
    return r.select(
        "seq", "pos", "name", "line_total", label_first("name", "updates_so_far").alias("label"), "total",
        *carry, *(["updates_so_far"] if keep_count else []),
    )


def running_revenue(feed: DataFrame, *, buckets: Buckets | None = None, emit: str = "each") -> DataFrame:
    """Running revenue per product name, one row per line item of every
    price-valid record: ``(seq, pos, name, line_total, label, total)``.

    ``emit="latest"`` gives only the last value per name instead,
    ``(name, total, updates, last_seq)``, from a map-side-combined
    aggregation."""
    if emit == "latest":
        from tillflow.operators.latest import latest_revenue_per_product

        return latest_revenue_per_product(feed)
    if emit != "each":
        raise ValueError("emit must be 'each' or 'latest'")
    buckets = buckets or seq_buckets(feed)
    return revenue_updates(line_items(feed), buckets=buckets)


def running_revenue_int32(feed: DataFrame, *, buckets: Buckets | None = None) -> DataFrame:
    """Running revenue with 32-bit wrap-around on every line total and every
    emitted total.  Wrapping commutes with addition mod 2^32, so the wrapped
    running total is the wrap of the 64-bit running total of wrapped lines."""
    buckets = buckets or seq_buckets(feed)
    lines = line_items(feed).withColumn("line_total", int32_wrap(F.col("line_total")).cast("long"))
    r = revenue_updates(lines, buckets=buckets)
    return r.select(
        "seq", "pos", "name", F.col("line_total").cast("int").alias("line_total"), "label",
        int32_wrap(F.col("total")).alias("total"),
    )


def count_updates(rows: DataFrame, key: str, *, buckets: Buckets, base: DataFrame | None = None,
                  keep_count: bool = False) -> DataFrame:
    """Running count of rows per ``key`` in seq order: adds ``n``."""
    r = running_sum(
        rows.withColumn("_one", F.lit(1).cast("long")), key, "_one", ["seq"], buckets=buckets,
        dedup=["seq"], base=base,
    )
    return r.select("seq", key, F.col("total").alias("n"), *(["updates_so_far"] if keep_count else []))


def running_buyer_counts(feed: DataFrame, *, buckets: Buckets | None = None, emit: str = "each") -> DataFrame:
    """Running count of buyer-valid records per exact sex: ``(seq, sex, n)``;
    with ``emit="latest"`` the final ``(sex, n, last_seq)`` per sex."""
    if emit == "latest":
        from tillflow.operators.latest import latest_buyer_counts

        return latest_buyer_counts(feed)
    if emit != "each":
        raise ValueError("emit must be 'each' or 'latest'")
    buckets = buckets or seq_buckets(feed)
    return count_updates(buyer_rows(feed), "sex", buckets=buckets)
