"""State of a stream as tables in a shared folder, one version per micro-batch.

A micro-batch reads what the earlier ones left and writes only the rows it
changes, under its own number.  When a failed batch is run again, it reads the
same versions and replaces its own, so nothing counts twice.  Every so often a
version with all rows is written beside the changes, so that a batch never
reads more than a few versions.

The tables are joined like any others, so no task needs to hold a whole key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Versions with changes that are read before one with all rows is written.
CHANGES_READ = 16


class StateTable:
    """The latest row of every key, kept across micro-batches.

    ``schema`` is a DDL string of all columns; ``keys`` names those that
    identify a row."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, keys: list[str], every: int = CHANGES_READ) -> None:
        self.spark, self.folder, self.schema, self.keys, self.every = spark, folder, schema, keys, every

    def changes(self, batch_id: int) -> str:
        return f"{self.folder}/changes/version={batch_id}"

    def _whole(self, batch_id: int) -> str:
        return f"{self.folder}/whole/version={batch_id}"

    def before(self, batch_id: int) -> DataFrame:
        """The rows as they were when micro-batch ``batch_id`` began."""
        first = batch_id // self.every * self.every
        paths = [self._whole(first - 1)] * (first > 0) + [self.changes(n) for n in range(first, batch_id)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        versions = [self.spark.read.schema(self.schema).parquet(p).withColumn("_version", F.lit(i)) for i, p in enumerate(paths)]
        return self._latest(versions)

    def _latest(self, versions: list[DataFrame]) -> DataFrame:
        rows = versions[0]
        for version in versions[1:]:
            rows = rows.unionByName(version)
        if len(versions) == 1:
            return rows.drop("_version")
        values = [c for c in rows.columns if c not in (*self.keys, "_version")]
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_version").alias("last"))
        return last.select(*self.keys, "last.*")

    def write(self, batch_id: int, changed: DataFrame) -> DataFrame:
        """Save the rows that micro-batch ``batch_id`` changes; returns them."""
        changed.write.mode("overwrite").parquet(self.changes(batch_id))
        saved = self.spark.read.schema(self.schema).parquet(self.changes(batch_id))
        if (batch_id + 1) % self.every == 0:
            versions = [self.before(batch_id).withColumn("_version", F.lit(0)), saved.withColumn("_version", F.lit(1))]
            self._latest(versions).write.mode("overwrite").parquet(self._whole(batch_id))
        return saved


class SeenSeqs:
    """Which arrival numbers a stream has had, as ranges.

    A record is recognised by its ``seq`` however late it comes or comes
    again.  Numbers are kept in blocks of ``2**BLOCK_BITS``; a block without
    gaps is one range, so the table stays far smaller than the records."""

    BLOCK_BITS = 16

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StateTable(spark, folder, "block BIGINT, ranges ARRAY<STRUCT<lo: BIGINT, hi: BIGINT>>", ["block"])

    def _block(self):
        return F.shiftright("seq", self.BLOCK_BITS)

    def new(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows whose ``seq`` no earlier micro-batch had.  Copies within
        this batch are all kept."""
        if batch_id == 0:
            return rows
        seen = self.table.before(batch_id).withColumnRenamed("block", "_block")
        known = F.exists("ranges", lambda r: F.col("seq").between(r["lo"], r["hi"]))
        joined = rows.withColumn("_block", self._block()).join(seen, "_block", "left")
        return joined.where(~F.coalesce(known, F.lit(False))).select(*rows.columns)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Remember the arrival numbers of a micro-batch."""
        now = batch.select(self._block().alias("block"), F.col("seq").alias("lo"), F.col("seq").alias("hi")).distinct()
        ranges = now
        if batch_id:
            before = self.table.before(batch_id).join(now.select("block").distinct(), "block", "left_semi")
            ranges = now.unionByName(before.select("block", F.inline("ranges")))
        in_order = Window.partitionBy("block").orderBy("lo", "hi")
        reached = F.max("hi").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        gap = F.when(F.col("lo") > reached + 1, 1).otherwise(0)
        runs = ranges.withColumn("_gap", gap).withColumn("_run", F.sum("_gap").over(in_order))
        joined = runs.groupBy("block", "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        self.table.write(batch_id, joined.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("lo", "hi"))).alias("ranges")))
