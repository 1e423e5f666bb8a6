"""Readers for the stored tables the jobs work on.

Tables are parquet files named ``<folder>/<name>.parquet``.  Readers select
only the columns a job needs so the scan prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_COLUMNS = ("seq", "ts", "endpoint_id", "value")
CHUNK_COLUMNS = ("chunk_id", "body_id", "endpoint_id", "chunk_no", "received_at", "payload")


def spread(df: DataFrame) -> DataFrame:
    """Spread a freshly scanned table over all cores when the scan yields
    fewer partitions than the cluster runs in parallel (a small table stored
    as one row group), so the parsing that follows is not one task.  Large
    tables are left as they are.  Use it directly on a scan: counting the
    partitions of a plan with shuffles would run those shuffles."""
    parallel = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallel) if df.rdd.getNumPartitions() < parallel else df


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``folder``, keeping only ``columns`` if given."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_feed(spark: SparkSession, folder: str, columns=FEED_COLUMNS) -> DataFrame:
    """The landing table: one row per arrival ``(seq, ts, endpoint_id, value)``,
    spread over all cores when stored in fewer pieces."""
    return spread(read_table(spark, folder, "feed_events", columns))


def read_chunks(spark: SparkSession, folder: str, columns=CHUNK_COLUMNS) -> DataFrame:
    """Captured HTTP response pieces."""
    return read_table(spark, folder, "feed_chunks", columns)
