"""The job as deployed: land the live feed, then run both branches on it.

The live feed cannot be replayed, and two streaming queries on it would each
open their own connections, so the feed is first landed into a folder of
parquet files (the landing table).  The stateful job reads that folder as a
stream: once, for both branches.  A backfill publishes the stored landing
table into the same folder in seq order first, so live records (whose seqs
are larger) continue the same checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.plans.endpoints import readable_endpoints
from tillflow.sources.http import read_http_stream
from tillflow.streaming.framing import PIECE_COLUMNS, response_markers
from tillflow.streaming.jobs import landed_records, start_whole_job, whole_job_stream
from tillflow.streaming.state import RunningTotals, labelled_updates
from tillflow.streaming.replay import files_per_range, publish_ranges, replay_stream, run_to_end, stage_ranges

FEED_SCHEMA = "seq BIGINT, ts TIMESTAMP, endpoint_id BIGINT, value STRING"


def endpoint_configs(endpoints: DataFrame) -> list[dict]:
    """Reader settings of the valid endpoints (a small configuration table;
    invalid rows get no reader)."""
    rows = readable_endpoints(endpoints).select(
        "endpoint_id", "url", "max_retries", "retry_delay_ms", "read_timeout_ms"
    ).orderBy("endpoint_id")
    return [r.asDict() for r in rows.collect()]


def land_live(spark: SparkSession, endpoints: list[dict], landing: str, checkpoint: str, **options) -> None:
    """Land what the live endpoints have now (one round per run) into the
    landing folder ``landing``."""
    stream = read_http_stream(spark, endpoints, **options)
    run_to_end(stream.writeStream.format("parquet").option("path", landing), checkpoint)


def backfill(feed: DataFrame, folder: str, batches: int | None = None) -> tuple[str, int]:
    """Publish a stored landing table into ``folder/landing`` in seq order;
    returns the folder and the number of files per published range."""
    spark = feed.sparkSession
    landing = f"{folder}/landing"
    staged = stage_ranges(feed, f"{folder}/backfill", batches)
    files = files_per_range(spark, staged)
    publish_ranges(spark, staged, landing, files)
    return landing, files


def run_job(spark: SparkSession, landing: str, folder: str, files: int | None = None, *,
            index_options: dict | None = None) -> None:
    """Run both branches over everything landed so far, continuing the state
    of earlier runs from ``folder/checkpoint``.

    The state follows seq across micro-batches.  A backfill is published in
    seq order, ``files`` files per range, so it can be read range by range.
    The files of a live round overlap in seq; without ``files``, all that has
    landed since the last run is one micro-batch, which keeps rounds whole."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    stream = (reader if files is None else reader.option("maxFilesPerTrigger", files)).parquet(landing)
    whole_job_stream(stream, f"{folder}/out", f"{folder}/checkpoint", index_options=index_options,
                     print_to_console=False)


def backfill_then_live(feed: DataFrame, endpoints: list[dict], folder: str, *, batches: int | None = None,
                       **live_options) -> DataFrame:
    """Replay the stored feed through the job, then land one live round and
    continue with the same checkpointed state; returns all updates."""
    spark = feed.sparkSession
    landing, files = backfill(feed.select("seq", "ts", "endpoint_id", "value"), folder, batches)
    run_job(spark, landing, folder, files)
    land_live(spark, endpoints, landing, f"{folder}/live_checkpoint", **live_options)
    run_job(spark, landing, folder)
    return labelled_updates(RunningTotals(spark, f"{folder}/out").all_updates())


def run_pipeline(source: DataFrame, out: str, checkpoint: str, *, index_options: dict | None = None,
                 print_to_console: bool = True) -> None:
    """One read of a streaming feed drives both running aggregates and all
    three sinks: the update table at ``out``, the search index (when
    ``index_options`` are given) and the console.  Runs until the available
    input is processed; state continues from ``checkpoint``."""
    whole_job_stream(source, out, checkpoint, index_options=index_options, print_to_console=print_to_console)


def captured_responses(endpoints: DataFrame, responses: DataFrame, chunks: DataFrame) -> DataFrame:
    """What the readers of the valid feeds received, in the form in which a
    live reader hands it on: response pieces, and a marker where a connection
    was closed (``PIECE_COLUMNS``; ``received_at`` gives the order)."""
    pieces = chunks.select(*PIECE_COLUMNS[:-1]).withColumn("closed", F.lit(False))
    valid = readable_endpoints(endpoints).select("endpoint_id")
    return pieces.unionByName(response_markers(responses)).join(valid, "endpoint_id", "left_semi").select(*PIECE_COLUMNS)


def backfill_then_captured(feed: DataFrame, received: DataFrame, folder: str) -> DataFrame:
    """Replay the stored feed through the job, then land captured responses
    behind it and continue with the same checkpointed state; returns all
    updates."""
    spark = feed.sparkSession
    landing, files = backfill(feed.select("seq", "ts", "endpoint_id", "value"), folder)
    run_job(spark, landing, folder, files)
    behind = (feed.agg(F.max("seq")).first()[0] or 0) + 1
    pieces = replay_stream(received, f"{folder}/received", order="received_at")
    live = landed_records(pieces).select((F.col("seq") + behind).alias("seq"), "ts", "endpoint_id", "value")
    run_to_end(live.writeStream.format("parquet").option("path", landing), f"{folder}/live_checkpoint")
    run_job(spark, landing, folder)
    return labelled_updates(RunningTotals(spark, f"{folder}/out").all_updates())


class LiveJob:
    """The whole job on a folder into which response pieces are landed.

    ``start`` lets it run, and take up new pieces, until ``stop``; starting it
    again goes on where it stopped, also in another process.  Stopping is safe
    at any moment: a micro-batch that was not finished is run again as a whole
    and replaces what it had written."""

    def __init__(self, spark: SparkSession, arrivals: str, folder: str, **options) -> None:
        self.spark, self.arrivals, self.folder = spark, arrivals, folder
        self.options = {"write_documents": True, **options}
        self.query: StreamingQuery | None = None

    def start(self, files: int = 100) -> None:
        """``files`` bounds the files of one micro-batch."""
        schema = self.spark.read.parquet(self.arrivals).schema
        pieces = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(self.arrivals)
        self.query = start_whole_job(landed_records(pieces), self.folder, f"{self.folder}/checkpoint", land=True, **self.options)

    def catch_up(self) -> None:
        """Wait until all pieces landed so far have been counted."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        self.query.stop()

    def totals(self) -> DataFrame:
        """The last running value and the number of updates of every key:
        ``(branch, key, updates, value)``."""
        changes = RunningTotals(self.spark, self.folder).all_changes()
        last = changes.groupBy("branch", "key").agg(F.max_by(F.struct("updates", "value"), "version").alias("last"))
        return last.select("branch", "key", "last.*")


def run_captured_responses(received: DataFrame, folder: str, **options) -> DataFrame:
    """Run the live job over responses as they were captured, with a stop and
    a restart on the way; returns its totals."""
    spark = received.sparkSession
    arrivals = f"{folder}/arrivals"
    staged = stage_ranges(received, f"{folder}/captured", order="received_at")
    files = files_per_range(spark, staged)
    job = LiveJob(spark, arrivals, f"{folder}/job", **options)
    half = len(staged) // 2
    for ranges in (staged[:half], staged[half:]):
        publish_ranges(spark, ranges, arrivals, files)
        job.start(files)
        job.catch_up()
        job.stop()
    return job.totals()
