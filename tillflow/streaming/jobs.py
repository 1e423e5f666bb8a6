"""The streaming jobs: the feed read as a stream, state kept across batches.

Each job reads a streaming DataFrame of landed records and runs every
micro-batch through ordinary Spark jobs.  What a micro-batch writes, its
output and its state alike, goes to folders with its number, which are replaced
when the batch is run again after a failure.  So neither a failure nor a stop
and a restart from the checkpoint loses or repeats an update.

``start`` functions take a trigger and return the running query; the others
run until the available input has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.arith import line_total, pair_text
from tillflow.operators.parse import buyer_columns, buyer_rows, line_items, price_columns, with_document
from tillflow.plans.feed import FEED, branch_flags, price_documents
from tillflow.sinks.console import print_lines
from tillflow.sources.generator import generate_transactions
from tillflow.streaming.replay import run_to_end
from tillflow.streaming.state import RunningTotals, labelled_updates, revenue_updates
from tillflow.streaming.tables import SeenSeqs


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch={batch_id}"


def _write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (replaces a replay)."""
    df.write.mode("overwrite").parquet(batch_folder(out, batch_id))


def replayed_batches(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Record every delivered row with the number of its micro-batch."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out, batch_id)

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)


def price_rows(records: DataFrame) -> DataFrame:
    """Line items of price-valid records as rows of ``RunningTotals``."""
    return line_items(records, extra=("ts",)).select(
        F.lit("price").alias("branch"), F.col("name").alias("key"), "seq", "pos", F.col("line_total").alias("amount"), "ts"
    )


def sex_rows(records: DataFrame) -> DataFrame:
    """Buyer-valid records as rows of ``RunningTotals``."""
    return buyer_rows(records, extra=("ts",)).select(
        F.lit("buyers").alias("branch"), F.col("sex").alias("key"), "seq", F.lit(None).cast("int").alias("pos"),
        F.lit(1).cast("long").alias("amount"), "ts",
    )


def _totals_stream(stream: DataFrame, rows_of, out: str, checkpoint: str) -> RunningTotals:
    totals = RunningTotals(stream.sparkSession, out)
    run_to_end(stream.writeStream.foreachBatch(lambda batch, n: totals.add(batch, n, rows_of) and None), checkpoint)
    return totals


def running_revenue_stream(stream: DataFrame, out: str, checkpoint: str) -> RunningTotals:
    """One running revenue update per line item, saved below ``out``."""
    return _totals_stream(stream, price_rows, out, checkpoint)


def running_buyers_stream(stream: DataFrame, out: str, checkpoint: str) -> RunningTotals:
    """One running count per buyer-valid record, saved below ``out``."""
    return _totals_stream(stream, sex_rows, out, checkpoint)


def quarantine_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Route each micro-batch's new records by ``route``, clean or quarantine."""
    seen = SeenSeqs(stream.sparkSession, f"{out}/_seen")

    def sink(batch: DataFrame, batch_id: int) -> None:
        flagged = seen.new(branch_flags(batch.select(*FEED)), batch_id).dropDuplicates(["seq"])
        route = F.when(F.col("price_ok") & F.col("buyers_ok"), "clean").otherwise("quarantine")
        flagged.withColumn("route", route).write.mode("overwrite").partitionBy("route").parquet(batch_folder(out, batch_id))
        seen.add(batch, batch_id)

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)


def branch_rows(records: DataFrame) -> DataFrame:
    """Both branches' inputs from one read: per record, its price items (when
    price-valid) and its buyer row (when buyer-valid), as
    rows of ``RunningTotals``."""
    p = with_document(records.select("seq", "ts", "value"))
    pc = price_columns(F.col("value"), F.col("_p"))
    bc = buyer_columns(F.col("value"), F.col("_p"))
    entry = "struct<branch: string, key: string, pos: int, value: bigint>"
    prices = F.when(
        pc["valid"],
        F.transform(
            pc["items"],
            lambda x, i: F.struct(
                F.lit("price").alias("branch"), x.getField("name").alias("key"), i.cast("int").alias("pos"),
                line_total(x.getField("amount"), x.getField("price_per_unit")).alias("value"),
            ),
        ),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    buyer = F.when(
        bc["valid"],
        F.array(F.struct(F.lit("buyers").alias("branch"), bc["sex"].alias("key"),
                         F.lit(None).cast("int").alias("pos"), F.lit(1).cast("long").alias("value"))),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    rows = p.select("seq", "ts", F.explode_outer(F.concat(prices, buyer)).alias("r"))
    return rows.where(F.col("r").isNotNull()).select("r.branch", "r.key", "seq", "r.pos", F.col("r.value").alias("amount"), "ts")


def start_whole_job(stream: DataFrame, out: str, checkpoint: str, *, index_options: dict | None = None,
                    write_documents: bool = False, land: bool = False, print_to_console: bool = True,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start the whole job on one read of the feed and return its query.

    Both running aggregates are kept below ``out``; price updates are indexed
    (when ``index_options`` are given) or written as index documents to
    ``out/documents`` (with ``write_documents``), and every update is written
    to ``out/lines`` and printed as ``(label,value)``.  By default a micro-batch
    follows the other as records arrive, until the query is stopped; the same
    call then resumes it.  ``trigger`` holds other arguments of Spark's
    ``trigger``.

    With ``land``, the records of a micro-batch are first written to
    ``out/landing`` and counted from there.  Streams that are costly to read,
    or that keep state of their own, then run only once for each batch."""
    totals = RunningTotals(stream.sparkSession, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if land:
            _write_batch(batch, f"{out}/landing", batch_id)
            batch = stream.sparkSession.read.schema(batch.schema).parquet(batch_folder(f"{out}/landing", batch_id))
        updates = totals.add(batch, batch_id, branch_rows)
        if write_documents:
            _write_batch(price_documents(revenue_updates(updates)), f"{out}/documents", batch_id)
        if index_options is not None:
            from tillflow.sinks.search_index import write_search_index

            write_search_index(price_documents(revenue_updates(updates)), **index_options)
        line = pair_text(F.col("label"), F.col("value")).alias("line")
        _write_batch(labelled_updates(updates).select("branch", "seq", "pos", line), f"{out}/lines", batch_id)
        if print_to_console:
            lines = stream.sparkSession.read.parquet(batch_folder(f"{out}/lines", batch_id))
            print_lines(lines.sortWithinPartitions("branch", "seq", "pos"))

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def whole_job_stream(stream: DataFrame, out: str, checkpoint: str, **options) -> RunningTotals:
    """``start_whole_job`` until the available input has been processed."""
    query = start_whole_job(stream, out, checkpoint, trigger={"availableNow": True}, **options)
    query.awaitTermination()
    return RunningTotals(stream.sparkSession, out)


def price_index_stream(stream: DataFrame, out: str, checkpoint: str, index_options: dict | None = None) -> None:
    """Index running revenue updates from the stream; document ids depend on
    seq and pos only, so a micro-batch written twice replaces its documents.
    Without ``index_options`` the bulk requests go to ``out/requests``."""
    totals = RunningTotals(stream.sparkSession, out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        from tillflow.sinks.search_index import bulk_requests, write_search_index

        docs = price_documents(revenue_updates(totals.add(batch, batch_id, price_rows)))
        if index_options:
            write_search_index(docs, **index_options)
        else:
            _write_batch(bulk_requests(docs, ["price", "date"]), f"{out}/requests", batch_id)

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)


def generated_stream(stream: DataFrame, seed: int, out: str, checkpoint: str) -> None:
    """One generated demo transaction per seq seen for the first time."""
    seen = SeenSeqs(stream.sparkSession, f"{out}/_seen")

    def sink(batch: DataFrame, batch_id: int) -> None:
        seqs = seen.new(batch.select("seq"), batch_id).distinct()
        _write_batch(generate_transactions(seqs, seed), out, batch_id)
        seen.add(batch, batch_id)

    run_to_end(stream.writeStream.foreachBatch(sink), checkpoint)


def pieces_with_markers(chunks: DataFrame) -> DataFrame:
    """Stored pieces (copies included) plus one end-of-body marker per body,
    as ``PIECE_COLUMNS`` and an ``arrive`` order that scatters the pieces
    (so bodies arrive out of order and spread over micro-batches) and puts
    the markers last."""
    from tillflow.streaming.framing import PIECE_COLUMNS, close_markers

    pieces = chunks.select(*PIECE_COLUMNS[:-1]).withColumn("closed", F.lit(False))
    scatter = F.pmod(F.xxhash64("chunk_id"), F.lit(1 << 40))
    ends = close_markers(chunks).withColumn("arrive", F.lit(1 << 40))
    return pieces.withColumn("arrive", scatter).unionByName(ends)


def framing_stream(pieces: DataFrame, out: str, checkpoint: str) -> None:
    """Append framed records from a stream of pieces to parquet at ``out``."""
    from tillflow.streaming.framing import stream_frames

    framed = stream_frames(pieces)
    run_to_end(framed.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def landed_records(pieces: DataFrame) -> DataFrame:
    """Framed records of a stream of pieces, as landing tables have them:
    ``(seq, body_id, doc_no, ts, endpoint_id, value, complete)``."""
    from tillflow.streaming.framing import landed_seq, stream_frames

    return stream_frames(pieces).select(
        landed_seq(F.col("body_id"), F.col("doc_no")).alias("seq"), "body_id", "doc_no", "ts", "endpoint_id",
        "value", "complete",
    )


def landing_stream(pieces: DataFrame, out: str, checkpoint: str) -> None:
    """Land framed records from a stream of pieces into a landing table at
    ``out``, each record once (the file sink commits each micro-batch once)."""
    run_to_end(landed_records(pieces).writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
