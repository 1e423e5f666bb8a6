"""Jobs over the landing table: compaction, validation, routing, reports.

Copies of a stored row (a landing batch written twice) share a ``seq`` and
are identical; genuine repeat arrivals of the same text have new seqs and are
all kept.  Jobs that must keep the full text deduplicate by a range shuffle
on ``seq`` so the output is also laid out in seq order (files cover disjoint
seq ranges and their row-group statistics prune ``seq`` filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.arith import clock_text, pair_text
from tillflow.operators.parse import (
    buyer_columns,
    buyer_rows,
    distinct_records,
    keep_when,
    line_items,
    price_columns,
    with_document,
)
from tillflow.operators.running import Buckets, count_updates, revenue_updates, seq_buckets
from tillflow.session import table_path
from tillflow.sinks.console import print_lines

FEED = ["seq", "ts", "endpoint_id", "value"]


def one_row_per_seq(feed: DataFrame) -> DataFrame:
    """Rows of ``feed`` with copies removed, range-partitioned and sorted by seq."""
    return feed.repartitionByRange("seq").dropDuplicates(["seq"]).sortWithinPartitions("seq")


def compact_landing_table(feed: DataFrame, out_folder: str) -> DataFrame:
    """Rewrite the landing table without stored copies; returns the table as
    written.  Nothing is validated: null and junk values are kept."""
    path = table_path(out_folder, "feed_events")
    one_row_per_seq(feed.select(*FEED)).write.mode("errorifexists").parquet(path)
    return feed.sparkSession.read.parquet(path)


def branch_flags(feed: DataFrame) -> DataFrame:
    """Feed rows with ``price_ok``, ``buyers_ok`` and ``not_object`` added."""
    p = with_document(feed)
    v, d = F.col("value"), F.col("_p")
    return p.select(
        *feed.columns,
        price_columns(v, d)["valid"].alias("price_ok"),
        buyer_columns(v, d)["valid"].alias("buyers_ok"),
        (~F.col("_p.is_object")).alias("not_object"),
    )


def route_records(feed: DataFrame, out_folder: str) -> dict[str, str]:
    """Split the feed into a clean table (both branches accept the record) and
    a quarantine (the rest, with the flags saying which branch rejects it).

    One pass: the feed is parsed once and written as a single table
    partitioned by route, so both outputs come from the same job.  Returns the
    paths of the two tables.
    """
    flagged = branch_flags(feed.select(*FEED))
    routed = one_row_per_seq(flagged).withColumn(
        "route", F.when(F.col("price_ok") & F.col("buyers_ok"), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    path = table_path(out_folder, "routed")
    routed.write.mode("errorifexists").partitionBy("route").parquet(path)
    return {"clean": f"{path}/route=clean", "quarantine": f"{path}/route=quarantine", "all": path}


def quarantine_bad_records(feed: DataFrame, out_folder: str) -> DataFrame:
    """Route the feed and return the quarantine: rows some branch rejects."""
    paths = route_records(feed, out_folder)
    spark = feed.sparkSession
    q = spark.read.parquet(paths["all"]).where(F.col("route") == "quarantine")
    return q.select(*FEED, "price_ok", "buyers_ok")


def feed_validation_summary(feed: DataFrame) -> DataFrame:
    """Per endpoint: distinct records, records each branch accepts, and
    records that are not one JSON object."""
    flags = distinct_records(
        branch_flags(feed.select("seq", "endpoint_id", "value")).drop("value")
    )
    def as_long(c: str):
        return F.sum(F.col(c).cast("long"))

    return flags.groupBy("endpoint_id").agg(
        F.count(F.lit(1)).alias("records"),
        as_long("price_ok").alias("price_valid"),
        as_long("buyers_ok").alias("buyers_valid"),
        as_long("not_object").alias("not_object"),
    )


def basket_size_distribution(feed: DataFrame) -> DataFrame:
    """Number of transactions per products length, over records that are one
    JSON object with an array ``products`` (element validity aside)."""
    p = with_document(feed.select("seq", "value"))
    doc = F.when(F.col("_p.is_object"), F.col("_p.doc"))
    products = F.try_variant_get(doc, "$.products", "array<variant>")
    sizes = distinct_records(keep_when(p, products.isNotNull(), F.size(products), "n", ["seq"]))
    return sizes.groupBy(F.col("n").cast("int").alias("n_products")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def price_documents(updates: DataFrame, clock: str = "ts") -> DataFrame:
    """Index documents for revenue updates: ``price`` is the running total as
    decimal text and ``date`` the clock as ``yyyy-MM-dd HH:mm:ss``; the
    product name and label are dropped."""
    price = F.col("total").cast("string")
    date = clock_text(F.col(clock))
    return updates.select(
        "seq",
        "pos",
        price.alias("price"),
        date.alias("date"),
        F.to_json(F.struct(price.alias("price"), date.alias("date"))).alias("doc"),
    )


def revenue_with_clock(feed: DataFrame, *, buckets: Buckets | None = None) -> DataFrame:
    """Running revenue updates carrying the record's ``ts``."""
    buckets = buckets or seq_buckets(feed)
    return revenue_updates(line_items(feed, extra=("ts",)), buckets=buckets, carry=("ts",))


def update_lines(feed: DataFrame, *, buckets: Buckets | None = None) -> DataFrame:
    """Both aggregates' updates as console lines ``(branch, seq, pos, line)``."""
    buckets = buckets or seq_buckets(feed)
    prices = revenue_updates(line_items(feed), buckets=buckets).select(
        F.lit("price").alias("branch"), "seq", "pos", pair_text(F.col("label"), F.col("total")).alias("line")
    )
    buyers = count_updates(buyer_rows(feed), "sex", buckets=buckets).select(
        F.lit("buyers").alias("branch"), "seq", F.lit(None).cast("int").alias("pos"),
        pair_text(F.col("sex"), F.col("n")).alias("line"),
    )
    return prices.unionByName(buyers)


def console_updates(feed: DataFrame, out_folder: str, *, buckets: Buckets | None = None) -> DataFrame:
    """Print every update of both aggregates as ``(label,value)`` lines on the
    executors' consoles, and return the printed lines with their keys.

    The lines are written once to ``out_folder`` and printed from there, so
    the aggregates are computed once for both."""
    path = table_path(out_folder, "console_lines")
    update_lines(feed, buckets=buckets).write.mode("errorifexists").parquet(path)
    lines = feed.sparkSession.read.parquet(path)
    print_lines(lines.sortWithinPartitions("branch", "seq", "pos"), "line")
    return lines
