"""Console sink: print update lines the way a stream's ``print()`` does.

Lines are printed by the executors that hold them (each task prints its
partition), never gathered on the Spark driver, and there is no row cap.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame


def _print_batches(batches):
    for batch in batches:
        sys.stdout.writelines(f"{line}\n" for line in batch.column(0).to_pylist())
        sys.stdout.flush()
    yield from ()


def print_lines(df: DataFrame, column: str = "line") -> None:
    """Print every value of ``column``, one line each, on the executors."""
    df.select(column).mapInArrow(_print_batches, "line STRING").count()


def print_batch(batch: DataFrame, batch_id: int, column: str = "line") -> None:
    """``foreachBatch`` form of :func:`print_lines` for streaming queries.

    A micro-batch replayed after a failure may print its lines again."""
    print_lines(batch, column)


def write_console(df: DataFrame, column: str = "line", checkpoint: str | None = None):
    """Print ``column`` of a batch DataFrame now, or of a streaming one per
    micro-batch (returns the started query; ``checkpoint`` is required)."""
    if not df.isStreaming:
        print_lines(df, column)
        return None
    if checkpoint is None:
        raise ValueError("a streaming console sink needs a checkpoint folder")
    return (
        df.writeStream.foreachBatch(lambda batch, batch_id: print_batch(batch, batch_id, column))
        .option("checkpointLocation", checkpoint)
        .start()
    )
