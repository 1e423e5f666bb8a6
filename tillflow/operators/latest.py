"""Final values of the running aggregates, rankings and estimates.

These are plain keyed aggregations: Spark combines partial results on the
map side, so a hot key (one product in a tenth of all line items, two sexes
in nearly all records) never lands in one task.  Copies of a stored row are
removed once per record before exploding, on narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.parse import buyer_rows, distinct_records, explode_lines, price_records


def distinct_lines(feed: DataFrame) -> DataFrame:
    """Line items of price-valid records, each stored record once."""
    return explode_lines(distinct_records(price_records(feed)))


def latest_totals(lines: DataFrame) -> DataFrame:
    """``(name, total, updates, last_seq)`` over line items."""
    return lines.groupBy("name").agg(
        F.sum("line_total").cast("long").alias("total"),
        F.count(F.lit(1)).alias("updates"),
        F.max("seq").alias("last_seq"),
    )


def latest_revenue_per_product(feed: DataFrame) -> DataFrame:
    """Final revenue per product name with its update count and last seq."""
    return latest_totals(distinct_lines(feed))


def latest_counts(rows: DataFrame, key: str = "sex") -> DataFrame:
    """``(key, n, last_seq)``: rows per key and the largest seq among them."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max("seq").alias("last_seq"))


def latest_buyer_counts(feed: DataFrame) -> DataFrame:
    """Final number of buyer-valid records per exact sex."""
    return latest_counts(distinct_records(buyer_rows(feed)))


def top_by(df: DataFrame, value: str, k: int, *, key: str = "name", out: str | None = None) -> DataFrame:
    """The ``k`` keys with the largest ``value``, ranked 1.. by value
    descending then key in code-point order.  ``df`` holds one row per key,
    already aggregated, so the final ordering sees one small row per key;
    Spark plans ``orderBy + limit`` as a per-partition top-k and a merge."""
    ranked = df.select(key, value).orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), key, F.col(value).alias(out or value)
    )


def top_products_by_revenue(feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` product names with the highest total revenue."""
    return top_by(latest_revenue_per_product(feed), "total", k)


def approx_distinct_product_names(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct product names among
    price-valid line items (one pass, fixed-size sketches merged map-side)."""
    lines = explode_lines(price_records(feed))
    return lines.agg(F.approx_count_distinct("name", rsd).cast("long").alias("n_names"))


def approx_line_total_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product name: exact line count and estimated p50/p90/p99 of line
    totals.  ``percentile_approx`` keeps a bounded sketch per name and
    returns actual observed values, with rank error about 1/accuracy."""
    lines = distinct_lines(feed)
    q = F.percentile_approx("line_total", [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "name",
        "n",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_products_by_revenue(feed: DataFrame, k: int = 20) -> DataFrame:
    """Heavy hitters by revenue: the ``k`` names with the most revenue,
    estimated in one pass with bounded memory per task and a firm bound of
    the error (see :mod:`tillflow.operators.sketches`).  Output is ``(rank, name, est_total)``."""
    from tillflow.operators.sketches import heavy_hitters

    return heavy_hitters(distinct_lines(feed), k)
