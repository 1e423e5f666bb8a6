"""Running totals on streams: one update per input row, in order.

Each micro-batch is summed like a batch table, with the two-level running sum
of :mod:`tillflow.operators.running`, on top of the totals that the earlier
micro-batches left.  So a key that has most rows of a batch is still spread
over many tasks, and nothing but Spark's own operators touches a row.

Records count in the order of micro-batches, and by ``(seq, pos)`` inside one.
A record with a lower ``seq`` than others before it is late, not lost: it gets
its updates when it comes.  A record that comes again gets none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.running import running_sum, seq_buckets
from tillflow.streaming.tables import SeenSeqs, StateTable

# One update of either branch.  ``value`` is the running total, ``amount``
# what this update added, ``updates`` how many the key has had.
UPDATES = (
    "branch STRING, key STRING, seq BIGINT, pos INT, amount BIGINT, ts TIMESTAMP, value BIGINT, updates BIGINT"
)
TOTALS = "branch STRING, key STRING, value BIGINT, updates BIGINT, last_seq BIGINT"


class RunningTotals:
    """Running totals by (branch, key), saved below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.totals = StateTable(spark, f"{folder}/totals", TOTALS, ["branch", "key"])
        self.seen = SeenSeqs(spark, f"{folder}/seen")

    def add(self, batch: DataFrame, batch_id: int, rows_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Count a micro-batch of records with a ``seq``.

        ``rows_of`` turns records into rows (branch, key, seq, pos, amount,
        ts).  Saves and returns their updates, as ``UPDATES``."""
        rows = self.seen.new(rows_of(batch), batch_id)
        before = self.totals.before(batch_id)
        base = before.select("branch", "key", F.col("value").alias("base_total"), F.col("updates").alias("base_count"))
        updates = running_sum(
            rows, ["branch", "key"], "amount", ["seq", "pos"], buckets=seq_buckets(batch), dedup=["seq", "pos"],
            base=base if batch_id else None, total="value", count="updates",
        )
        path = f"{self.folder}/updates/batch={batch_id}"
        updates.write.mode("overwrite").parquet(path)
        updates = self.spark.read.schema(UPDATES).parquet(path)

        last = updates.groupBy("branch", "key").agg(
            F.max_by("value", "updates").alias("value"), F.max("updates").alias("updates"), F.max("seq").alias("last_seq")
        )
        if batch_id:  # a late record is not the last one
            earlier = before.select("branch", "key", F.col("last_seq").alias("_last"))
            last = last.join(earlier, ["branch", "key"], "left").withColumn("last_seq", F.greatest("last_seq", "_last")).drop("_last")
        self.totals.write(batch_id, last)
        self.seen.add(batch, batch_id)
        return updates

    def all_updates(self) -> DataFrame:
        """The updates of all micro-batches so far."""
        return self.spark.read.schema(UPDATES + ", batch INT").parquet(f"{self.folder}/updates")

    def all_changes(self) -> DataFrame:
        """The totals that each micro-batch changed, with its ``version``."""
        return self.spark.read.schema(TOTALS + ", version INT").parquet(f"{self.folder}/totals/changes")


def revenue_updates(updates: DataFrame) -> DataFrame:
    """``(seq, pos, name, line_total, label, total, ts)`` of the price branch."""
    label = F.when(F.col("updates") == 1, F.col("key")).otherwise(F.lit("Sum"))
    return updates.where("branch = 'price'").select(
        "seq", "pos", F.col("key").alias("name"), F.col("amount").alias("line_total"), label.alias("label"),
        F.col("value").alias("total"), "ts",
    )


def buyer_updates(updates: DataFrame) -> DataFrame:
    """``(seq, sex, n)`` of the buyer branch."""
    return updates.where("branch = 'buyers'").select("seq", F.col("key").alias("sex"), F.col("value").alias("n"))


def labelled_updates(updates: DataFrame) -> DataFrame:
    """``(branch, seq, pos, label, value)`` of both branches."""
    sums = (F.col("branch") == "price") & (F.col("updates") > 1)
    label = F.when(sums, F.lit("Sum")).otherwise(F.col("key"))
    return updates.select("branch", "seq", "pos", label.alias("label"), "value")
