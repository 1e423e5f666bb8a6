"""Replaying a stored table as an ordered, finite stream of micro-batches.

The file stream source takes files in modification-time order.  So the table
is first range-partitioned by ``seq`` into one staged file per range (one
job; equal seqs share a range), and the ranges are then published one after
another into the folder the stream reads, each as exactly ``K`` files written
by one job, so every file of a range is older than every file of the next.
Read with ``maxFilesPerTrigger=K``, every micro-batch is one range: all its
seqs are below those of any later batch, and copies of a row (equal seq)
arrive in the same batch.  ``K`` is the cluster's parallelism, capped by the
smallest range's row count so that every range fills its ``K`` files; a
micro-batch is read and written by ``K`` tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of a range, and so of a micro-batch, and the fewest ranges of a table.
RANGE_ROWS = 500_000
LEAST_RANGES = 3


def stage_ranges(table: DataFrame, folder: str, batches: int | None = None, order: str = "seq") -> list[tuple[str, int]]:
    """Write ``table`` as ``batches`` range files ordered by ``order``, by
    default one for every ``RANGE_ROWS`` rows; returns ``(path, rows)`` of the
    staged files in range order (one small row per file comes to the Spark
    driver)."""
    batches = batches or max(LEAST_RANGES, math.ceil(table.count() / RANGE_ROWS))
    staged = f"{folder}/staged"
    table.repartitionByRange(batches, order).sortWithinPartitions(order).write.mode("errorifexists").parquet(staged)
    spark = table.sparkSession
    files = spark.read.parquet(staged).select(F.input_file_name().alias("f"), F.col(order)).groupBy("f").agg(
        F.min(order).alias("lo"), F.count(F.lit(1)).alias("rows")
    )
    return [(r.f, r.rows) for r in files.orderBy("lo").collect()]


def files_per_range(spark: SparkSession, staged: list[tuple[str, int]]) -> int:
    """How many files each published range gets (see the module doc)."""
    smallest = min((rows for _, rows in staged), default=1)
    return max(1, min(spark.sparkContext.defaultParallelism, smallest))


def publish_ranges(spark: SparkSession, staged: list[tuple[str, int]], stream_folder: str,
                   files: int = 1) -> None:
    """Append the staged ranges to ``stream_folder`` one at a time, in order,
    each as ``files`` files."""
    for path, _rows in staged:
        spark.read.parquet(path).repartition(files).write.mode("append").parquet(stream_folder)


def replay_stream(table: DataFrame, folder: str, *, batches: int | None = None, order: str = "seq") -> DataFrame:
    """A streaming DataFrame that delivers ``table`` in ``batches`` ordered
    micro-batches (see ``stage_ranges``), then ends (run it with ``trigger(availableNow=True)``)."""
    spark = table.sparkSession
    stream_folder = f"{folder}/stream"
    staged = stage_ranges(table, folder, batches, order)
    files = files_per_range(spark, staged)
    publish_ranges(spark, staged, stream_folder, files)
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", files)
        .parquet(stream_folder)
    )


def run_to_end(writer, checkpoint: str):
    """Start a stream writer with ``availableNow`` and wait until it ends."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q
