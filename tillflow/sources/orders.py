"""Stand-in transaction documents built from order tables.

Each order becomes one transaction document, so the feed operators can run
on order, line item and part tables: ``seq`` is the order key, ``ts`` the
order date, ``products`` the order's line items that have a part row, and
``client.sex`` is derived from the customer key's parity (``F`` when even,
otherwise ``M``, a missing key included).

Line items are joined to parts (the planner broadcasts ``part`` only when its
estimated size is under the broadcast threshold), gathered per order (bounded
by the basket size), sorted, and left-joined to orders so that orders without
items get ``products: []``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.tables import read_table, spread


def _sex(custkey: Column) -> Column:
    return F.when(F.pmod(custkey, F.lit(2)) == 0, F.lit("F")).otherwise(F.lit("M"))


def _null_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]


def order_products(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``(l_orderkey, products)``: each order's items as an array of
    ``{ID, name, amount, pricePerUnit}``, sorted by line number, part key and
    quantity (missing values last)."""
    items = lineitem.select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity").join(
        part.select("p_partkey", "p_name", "p_retailprice"), F.col("l_partkey") == F.col("p_partkey")
    )
    entry = F.struct(
        F.struct(*_null_last("l_linenumber"), *_null_last("l_partkey"), *_null_last("l_quantity")).alias("k"),
        F.struct(
            F.col("l_partkey").alias("ID"),
            F.col("p_name").alias("name"),
            F.col("l_quantity").cast("long").alias("amount"),
            F.floor("p_retailprice").cast("long").alias("pricePerUnit"),
        ).alias("v"),
    )
    gathered = items.groupBy("l_orderkey").agg(F.array_sort(F.collect_list(entry)).alias("e"))
    return gathered.select("l_orderkey", F.transform("e", lambda x: x.getField("v")).alias("products"))


def build_transactions(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One transaction per order: ``(seq, ts, n_products, value)``."""
    prods = order_products(lineitem, part)
    joined = orders.select("o_orderkey", "o_custkey", "o_orderdate").join(
        prods, F.col("o_orderkey") == F.col("l_orderkey"), "left"
    )
    products = F.coalesce(F.col("products"), F.array().cast(prods.schema["products"].dataType))
    doc = F.struct(products.alias("products"), F.struct(_sex(F.col("o_custkey")).alias("sex")).alias("client"))
    return joined.select(
        F.col("o_orderkey").alias("seq"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("ts"),
        F.size(products).cast("int").alias("n_products"),
        F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"),
    )


def build_buyer_documents(orders: DataFrame) -> DataFrame:
    """The buyer part of each order's transaction, from ``orders`` alone:
    ``(seq, ts, value)`` with ``value`` = ``{"client": {"sex": ..}}``."""
    doc = F.struct(F.struct(_sex(F.col("o_custkey")).alias("sex")).alias("client"))
    return orders.select(
        F.col("o_orderkey").alias("seq"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("ts"),
        F.to_json(doc).alias("value"),
    )


def read_order_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three order tables, pruned to the columns transactions use."""
    return (
        spread(read_table(spark, folder, "orders", ["o_orderkey", "o_custkey", "o_orderdate"])),
        spread(read_table(spark, folder, "lineitem", ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity"])),
        read_table(spark, folder, "part", ["p_partkey", "p_name", "p_retailprice"]),
    )
