"""The running-revenue job on transactions built from order tables.

Transactions go through JSON text and the same operators as the landed feed,
so these jobs exercise the whole reading path on the shared tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.latest import latest_counts, latest_totals
from tillflow.operators.parse import buyer_rows, distinct_records, line_items, line_totals
from tillflow.operators.running import Buckets, count_updates, revenue_updates, seq_buckets
from tillflow.plans.feed import price_documents
from tillflow.sources.orders import build_buyer_documents, build_transactions, read_order_tables


def transactions_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One transaction document per order."""
    return build_transactions(*read_order_tables(spark, folder))


def _buckets(spark: SparkSession, folder: str) -> list[int]:
    orders, _, _ = read_order_tables(spark, folder)
    return seq_buckets(orders, "o_orderkey")


def line_totals_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    return line_totals(transactions_from_orders(spark, folder))


def running_revenue_from_orders(spark: SparkSession, folder: str, *, buckets: Buckets | None = None) -> DataFrame:
    buckets = buckets or _buckets(spark, folder)
    return revenue_updates(line_items(transactions_from_orders(spark, folder)), buckets=buckets)


def latest_revenue_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    return latest_totals(line_totals(transactions_from_orders(spark, folder)))


def price_documents_from_orders(spark: SparkSession, folder: str, *, buckets: Buckets | None = None) -> DataFrame:
    """Index documents per revenue update, the order date as the clock."""
    buckets = buckets or _buckets(spark, folder)
    lines = line_items(transactions_from_orders(spark, folder), extra=("ts",))
    updates = revenue_updates(lines, buckets=buckets, carry=("ts",))
    return price_documents(updates).select("seq", "pos", "price", "date")


def running_buyer_counts_from_orders(spark: SparkSession, folder: str, *, buckets: Buckets | None = None) -> DataFrame:
    buckets = buckets or _buckets(spark, folder)
    orders, _, _ = read_order_tables(spark, folder)
    return count_updates(buyer_rows(build_buyer_documents(orders)), "sex", buckets=buckets)


def latest_buyer_counts_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    orders, _, _ = read_order_tables(spark, folder)
    return latest_counts(distinct_records(buyer_rows(build_buyer_documents(orders))))


def build_transactions_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    return transactions_from_orders(spark, folder).select("seq", "ts", F.col("n_products"), "value")
