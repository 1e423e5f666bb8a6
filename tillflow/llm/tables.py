"""Helpers that the corpus operators share: saved intermediates, groups of
sorted rows, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.deploy import ship_package
from tillflow.session import checkpoint_root, run_folder, table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table of the corpus and make the package known to the workers."""
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Have the shuffle files of finished steps deleted.

    Spark deletes them once its driver has collected the plans they belong to,
    which an idle driver may not do for half an hour.
    """
    spark.sparkContext._jvm.System.gc()


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal ``keys`` in batches sorted by them.

    One run is held at a time.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for i, key in enumerate(rows):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, last, start = [], key, i
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def meeting_edges(rows: DataFrame) -> DataFrame:
    """Edges (a, b) that join all items of (code, item) rows with equal codes.

    Every item is linked to one other of its code, so there are never more
    edges than rows, however many items share a code.
    """

    def run(batches):
        last_code, last_item = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            code, item = (batch.column(k).to_numpy() for k in (0, 1))
            begins = np.concatenate([[True], code[1:] != code[:-1]])
            first = item[np.maximum.accumulate(np.where(begins, np.arange(len(code)), 0))]
            if last_code == code[0]:  # the run began in an earlier batch
                first[: len(code) if begins.sum() == 1 else np.flatnonzero(begins)[1]] = last_item
            last_code, last_item = code[-1], first[-1]
            linked = first != item
            yield pa.RecordBatch.from_arrays([pa.array(item[linked]), pa.array(first[linked])], ["a", "b"])

    code, _ = rows.columns
    return rows.repartition(code).sortWithinPartitions(code).mapInArrow(run, "a bigint, b bigint")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected edges (a, b).

    Returns (node, component), where component is the smallest node reached.
    Alternates large-star and small-star steps: every step replaces a node's
    edges by edges to its smallest neighbour, so the number of edges never
    grows and a logarithmic number of steps suffices.
    """
    edges = checkpointed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    free_shuffles(edges.sparkSession)
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(low, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .where("a <> b")
            .distinct()
        )
        edges = checkpointed(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    free_shuffles(edges.sparkSession)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
