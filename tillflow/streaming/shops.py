"""Sales per shop and hour, kept up to date while records arrive late.

A record counts in the hour in which its reader took it, however much later it
comes.  So no hour is ever closed: every micro-batch adds its sales to the
stored rows of the hours and shops that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.arith import items_total
from tillflow.functions.json_checks import variant_int64
from tillflow.operators.parse import price_columns, with_document
from tillflow.streaming.replay import run_to_end
from tillflow.streaming.tables import SeenSeqs, StateTable

SALES = "hour TIMESTAMP, shop_id BIGINT, transactions BIGINT, items BIGINT, revenue BIGINT"
_SUMS = ["transactions", "items", "revenue"]


def record_sales(records: DataFrame) -> DataFrame:
    """``(seq, hour, shop_id, transactions, items, revenue)`` of each record;
    all but ``seq`` and the hour are null unless it is price-valid."""
    p = with_document(records.select("seq", "ts", "value"))
    price = price_columns(F.col("value"), F.col("_p"))
    shop = variant_int64(F.try_variant_get(F.col("_p.doc"), "$.shop.ID", "variant"))
    sales = F.struct(shop.alias("shop_id"), F.lit(1).cast("long").alias("transactions"),
                     F.size(price["items"]).cast("long").alias("items"), items_total(price["items"]).alias("revenue"))
    return p.select("seq", F.date_trunc("hour", "ts").alias("hour"), F.when(price["valid"], sales).alias("s")).select("seq", "hour", "s.*")


class ShopSales:
    """The stored sales of all hours and shops, below ``folder``."""

    def __init__(self, spark, folder: str) -> None:
        self.table = StateTable(spark, f"{folder}/sales", SALES, ["hour", "shop_id"])
        self.seen = SeenSeqs(spark, f"{folder}/seen")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of records; each ``seq`` counts once for good."""
        one = self.seen.new(record_sales(batch), batch_id).dropDuplicates(["seq"])
        new = one.groupBy("hour", "shop_id").agg(*(F.sum(c).alias(c) for c in _SUMS)).where("transactions > 0")
        if batch_id:
            both = self.table.before(batch_id).withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
            new = both.groupBy("hour", "shop_id").agg(*(F.sum(c).alias(c) for c in _SUMS), F.max("_new").alias("_new")).where("_new").drop("_new")
        self.table.write(batch_id, new)
        self.seen.add(batch, batch_id)

    def latest(self) -> DataFrame:
        """The latest row of every hour and shop."""
        changes = self.table.spark.read.schema(SALES + ", version INT").parquet(f"{self.table.folder}/changes")
        last = F.max_by(F.struct(*_SUMS), "version").alias("last")
        return changes.groupBy("hour", "shop_id").agg(last).select("hour", "shop_id", "last.*")


def shop_sales_stream(stream: DataFrame, out: str, checkpoint: str) -> ShopSales:
    """Keep the sales below ``out`` up to date with a stream of records."""
    sales = ShopSales(stream.sparkSession, out)
    run_to_end(stream.writeStream.foreachBatch(sales.add), checkpoint)
    return sales
