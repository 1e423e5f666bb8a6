"""Sales reports over the landed feed: daily closing totals, the share of
revenue that was counted twice, and spending by group of buyers.

Each record is reduced to a few numbers or names before anything is shuffled,
and sums are combined in the tasks that read, so a common product or group of
buyers is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.arith import items_total, line_total
from tillflow.functions.json_checks import variant_string
from tillflow.operators.parse import (
    buyer_columns,
    distinct_records,
    explode_lines,
    keep_when,
    price_columns,
    price_records,
    with_document,
)

BUYER_FIELDS = ("sex", "education", "wealth")


def daily_closing_revenue(feed: DataFrame) -> DataFrame:
    """Each product's sales of a day and its total at the end of it:
    ``(name, day, items, revenue, total)``.

    ``feed`` has ``seq``, ``ts`` and ``value``.  A sale belongs to the UTC day
    of its record's ``ts``, however late the record was stored.  Every product
    has a row for each day from its first sale to the last day of the feed.
    Records without ``ts`` are left out."""
    dated = feed.where("ts IS NOT NULL").withColumn("day", F.to_date("ts"))
    lines = explode_lines(distinct_records(price_records(dated, extra=("day",))), extra=("day",))
    days = lines.groupBy("name", "day").agg(F.count(F.lit(1)).alias("items"), F.sum("line_total").alias("revenue"))
    in_order = Window.partitionBy("name").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), days.agg(F.max("day")).scalar())
    closed = days.withColumn("total", F.sum("revenue").over(in_order)).withColumn("until", until)
    every = closed.select("*", F.explode(F.sequence("day", "until")).alias("date"))
    sold = F.col("date") == F.col("day")
    return every.select(
        "name", F.col("date").alias("day"), F.when(sold, F.col("items")).otherwise(0).alias("items"),
        F.when(sold, F.col("revenue")).otherwise(0).alias("revenue"), "total",
    )


def resent_revenue(feed: DataFrame) -> DataFrame:
    """How much of each product's revenue comes from transactions that were
    read again: ``(name, total, resent, resent_records)``.

    Records with exactly the same text are one transaction; all but the first
    were sent again.  They hold the same items, so it is enough to know how
    often a text came.  Texts are compared by their SHA-256.  Only products
    with a sale in such a record have a row."""
    digest = F.unhex(F.sha2("value", 256))
    records = distinct_records(price_records(feed.withColumn("text", digest), extra=("text",)))
    texts = records.groupBy("text", "items").agg((F.count(F.lit(1)) - 1).alias("again"))
    amounts = F.transform("items", lambda x: F.struct(
        x["name"].alias("name"), line_total(x["amount"], x["price_per_unit"]).alias("amount"), F.lit(0).alias("held")))
    names = F.transform(F.array_distinct(F.transform("items", lambda x: x["name"])), lambda name: F.struct(
        name.alias("name"), F.lit(0).cast("long").alias("amount"), F.lit(1).alias("held")))
    parts = texts.select("again", F.explode_outer(F.concat(amounts, names)).alias("part")).where("part IS NOT NULL")
    sums = parts.groupBy("part.name").agg(
        F.sum(F.expr("part.amount * (again + 1)")).alias("total"),
        F.sum(F.expr("part.amount * again")).alias("resent"),
        F.sum(F.expr("part.held * again")).alias("resent_records"),
    )
    return sums.where("resent_records > 0")


def spending_by_buyer_group(feed: DataFrame) -> DataFrame:
    """Spending by the buyers' sex, education and wealth, with all subtotals:
    ``(grouped_by, sex, education, wealth, transactions, items, revenue)``.

    Counts the records that both branches accept.  ``grouped_by`` names the
    fields of a row's grouping, and is empty for the grand total; a null in one
    of these fields is a group of its own."""
    p = with_document(feed.select("seq", "value"))
    price, buyer = price_columns(F.col("value"), F.col("_p")), buyer_columns(F.col("value"), F.col("_p"))
    more = [variant_string(F.try_variant_get(F.col("_p.doc"), f"$.client.{f}", "variant")).alias(f) for f in BUYER_FIELDS[1:]]
    spent = F.struct(buyer["sex"].alias("sex"), *more, F.size(price["items"]).alias("items"),
                     items_total(price["items"]).alias("revenue"))
    records = distinct_records(keep_when(p, price["valid"] & buyer["valid"], spent, "r", ["seq"])).select("r.*")
    # Full groups first: the subtotals then take a few rows instead of all records.
    groups = records.groupBy(*BUYER_FIELDS).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    grouped = [F.when(F.grouping(f) == 0, F.lit(f)) for f in BUYER_FIELDS]
    sums = groups.cube(*BUYER_FIELDS).agg(F.concat_ws(",", *grouped).alias("grouped_by"),
                                          *(F.sum(c).alias(c) for c in ("transactions", "items", "revenue")))
    return sums.select("grouped_by", *BUYER_FIELDS, "transactions", "items", "revenue")
