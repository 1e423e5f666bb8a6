"""Ready-to-run jobs over a folder of tables.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, and returns a DataFrame.  Jobs that must write tables
(landing, compaction, quarantine, saved state, stream outputs) write below
the session's shared checkpoint folder and return what they wrote, read back.
All jobs compute in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F



from tillflow.operators import latest, parse, running
from tillflow.plans import captures, outages, reports, restart
from tillflow.plans import endpoints as endpoint_plans
from tillflow.plans import feed as feed_plans
from tillflow.plans import orders as order_plans
from tillflow.deploy import ship_package
from tillflow.session import run_folder
from tillflow.session import use_utc as _use_utc
from tillflow.sources import generator
from tillflow.sources.tables import read_chunks, read_feed, read_table

# Seed of the demo feed when none is given.
DEMO_SEED = 42


def use_utc(spark: SparkSession) -> None:
    """Prepare the session for a job: compute in UTC, and make this package
    importable by the Python workers (once per Spark context)."""
    _use_utc(spark)
    ship_package(spark)


def _feed(spark: SparkSession, folder: str, columns=("seq", "value")) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, folder, columns)


# Reading the landed feed -------------------------------------------------


def parse_price_branch(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_price_branch(_feed(spark, folder))


def parse_buyer_branch(spark: SparkSession, folder: str) -> DataFrame:
    return parse.parse_buyer_branch(_feed(spark, folder))


def explode_products(spark: SparkSession, folder: str) -> DataFrame:
    return parse.explode_products(_feed(spark, folder))


def line_totals(spark: SparkSession, folder: str) -> DataFrame:
    return parse.line_totals(_feed(spark, folder))


def buyer_sex_rows(spark: SparkSession, folder: str) -> DataFrame:
    return parse.buyer_sex_rows(_feed(spark, folder))


# Running aggregates ------------------------------------------------------


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_revenue(_feed(spark, folder))


def running_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_buyer_counts(_feed(spark, folder))


def running_revenue_int32_wrap(spark: SparkSession, folder: str) -> DataFrame:
    return running.running_revenue_int32(_feed(spark, folder))


def latest_revenue_per_product(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_revenue_per_product(_feed(spark, folder))


def latest_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return latest.latest_buyer_counts(_feed(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return latest.top_products_by_revenue(_feed(spark, folder))


def approx_distinct_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return latest.approx_distinct_product_names(_feed(spark, folder))


def approx_line_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return latest.approx_line_total_quantiles(_feed(spark, folder))


def approx_top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return latest.approx_top_products_by_revenue(_feed(spark, folder))


# Feed maintenance and reports --------------------------------------------


def compact_landing_table(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder, feed_plans.FEED)
    return feed_plans.compact_landing_table(feed, run_folder(spark, "compact_landing_table"))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder, feed_plans.FEED)
    return feed_plans.quarantine_bad_records(feed, run_folder(spark, "quarantine_bad_records"))


def feed_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.feed_validation_summary(_feed(spark, folder, ("seq", "endpoint_id", "value")))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.basket_size_distribution(_feed(spark, folder))


def daily_closing_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's sales and total at the end of every day."""
    return reports.daily_closing_revenue(_feed(spark, folder, ("seq", "ts", "value")))


def resent_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product that comes from transactions read again."""
    return reports.resent_revenue(_feed(spark, folder))


def spending_by_buyer_group(spark: SparkSession, folder: str) -> DataFrame:
    """Spending by sex, education and wealth of the buyers, with subtotals."""
    return reports.spending_by_buyer_group(_feed(spark, folder))


def price_documents(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.price_documents(feed_plans.revenue_with_clock(_feed(spark, folder, ("seq", "ts", "value"))))


def console_updates(spark: SparkSession, folder: str) -> DataFrame:
    return feed_plans.console_updates(_feed(spark, folder), run_folder(spark, "console_updates"))


# Transactions built from order tables ------------------------------------


def build_transactions_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_plans.build_transactions_from_orders(spark, folder)


def line_totals_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_plans.line_totals_from_orders(spark, folder)


def running_revenue_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_plans.running_revenue_from_orders(spark, folder)


def latest_revenue_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_plans.latest_revenue_from_orders(spark, folder)


def price_documents_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_plans.price_documents_from_orders(spark, folder)


def running_buyer_counts_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_plans.running_buyer_counts_from_orders(spark, folder)


def latest_buyer_counts_from_orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return order_plans.latest_buyer_counts_from_orders(spark, folder)


# Restarts from saved state ------------------------------------------------


def resume_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    state = read_table(spark, folder, "resume_state")
    return restart.resume_running_revenue(_feed(spark, folder), state, run_folder(spark, "resume_running_revenue"))


def resume_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    state = read_table(spark, folder, "resume_state")
    return restart.resume_buyer_counts(_feed(spark, folder), state, run_folder(spark, "resume_buyer_counts"))


# Feed configuration ---------------------------------------------------------


def validate_feed_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    checked = endpoint_plans.validate_feed_endpoints(read_table(spark, folder, "feed_endpoints"))
    return checked.select("endpoint_id", "valid", "read_timeout_ms", "error")


def feed_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each feed was down, and whether its retries ran out."""
    use_utc(spark)
    return outages.feed_outages(read_table(spark, folder, "feed_responses"), read_table(spark, folder, "feed_endpoints"))


# Demo feed ----------------------------------------------------------------


def _demo(spark: SparkSession, folder: str, seed: int) -> DataFrame:
    seqs = _feed(spark, folder, ("seq",)).distinct()
    return generator.generate_transactions(seqs, seed)


def generate_transactions(spark: SparkSession, folder: str, seed: int = DEMO_SEED) -> DataFrame:
    return _demo(spark, folder, seed)


def demo_feed_running_revenue(spark: SparkSession, folder: str, seed: int = DEMO_SEED) -> DataFrame:
    demo = _demo(spark, folder, seed).select("seq", "value")
    return running.running_revenue(demo, buckets=running.seq_buckets(_feed(spark, folder, ("seq",))))


def demo_feed_buyer_counts(spark: SparkSession, folder: str, seed: int = DEMO_SEED) -> DataFrame:
    demo = _demo(spark, folder, seed).select("seq", "value")
    return running.running_buyer_counts(demo, buckets=running.seq_buckets(_feed(spark, folder, ("seq",))))


# Captured response bodies ---------------------------------------------------


def split_captured_bodies(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    from tillflow.sources.framing import split_captured_bodies as split

    return split(read_chunks(spark, folder)).select("body_id", "doc_no", "endpoint_id", "value", "complete")


def recover_lost_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions behind error pages and broken text in captured bodies."""
    use_utc(spark)
    from tillflow.sources.framing import split_captured_bodies as split
    from tillflow.sources.recovery import recover_lost_transactions as recover

    return recover(split(read_chunks(spark, folder)))


def land_captured_feed(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return captures.land_captured_feed(read_chunks(spark, folder), run_folder(spark, "land_captured_feed"))


def revenue_from_captures(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return captures.revenue_from_captures(read_chunks(spark, folder), run_folder(spark, "revenue_from_captures"))


def buyer_counts_from_captures(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return captures.buyer_counts_from_captures(read_chunks(spark, folder),
                                               run_folder(spark, "buyer_counts_from_captures"))


# Sinks ------------------------------------------------------------------------


def index_bulk_batching(spark: SparkSession, folder: str, per_request: int = 10) -> DataFrame:
    """The bulk requests that bring one ``{price, date}`` document per running
    revenue update into the ``total-price`` index: ``(actions, body)``."""
    from tillflow.sinks.search_index import bulk_requests

    docs = feed_plans.price_documents(feed_plans.revenue_with_clock(_feed(spark, folder, ("seq", "ts", "value"))))
    return bulk_requests(docs, ["price", "date"], bulk_flush_max_actions=per_request)


def index_price_updates(spark: SparkSession, folder: str, **index_options) -> DataFrame:
    """Index one ``{price, date}`` document per running revenue update.

    With options of the index (its ``url`` above all) the documents are sent
    there; otherwise the bulk requests are written to files, ready to be sent.
    Returns the documents of the requests, as the index holds them."""
    from tillflow.sinks.search_index import documents_in, write_search_index

    if index_options:
        docs = feed_plans.price_documents(feed_plans.revenue_with_clock(_feed(spark, folder, ("seq", "ts", "value"))))
        write_search_index(docs, **index_options)
        return docs.select("seq", "pos", "price", "date")
    path = f"{run_folder(spark, 'index_price_updates')}/requests"
    index_bulk_batching(spark, folder).write.parquet(path)
    return documents_in(spark.read.parquet(path))


# Extension points -----------------------------------------------------------


def flat_map_line_totals(spark: SparkSession, folder: str, errors: Observation | None = None) -> DataFrame:
    """Line totals from the price branch's per-record function run through
    the generic flat-map; ``errors`` tells how many records it refused."""
    from tillflow.operators.udf import flat_map, price_pairs

    records = parse.distinct_records(_feed(spark, folder))
    return flat_map(records, price_pairs, "name STRING, line_total BIGINT", errors=errors)


def running_reduce_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue from the keyed reduce function run through the
    generic running reduce, in many tasks for a product that sells a lot."""
    from tillflow.operators.udf import add_revenue, first_revenue, merge_revenue, running_reduce

    feed = _feed(spark, folder)
    return running_reduce(parse.line_totals(feed), "name", ["seq", "pos"], first_revenue, add_revenue,
                          "label STRING, total BIGINT", merge=merge_revenue, buckets=running.seq_buckets(feed))


def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """For each product the ten that are most often in the same baskets."""
    from tillflow.operators.baskets import also_bought as partners

    return partners(_feed(spark, folder))


def parse_full_transactions(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.operators.typed import parse_full_transactions as parse_full

    return parse_full(_feed(spark, folder))


def serialize_typed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.operators.typed import parse_full_transactions as parse_full
    from tillflow.operators.typed import serialize_typed_transactions as serialize

    return serialize(parse_full(_feed(spark, folder)))


# Streaming -------------------------------------------------------------------

def _replayed_feed(spark: SparkSession, folder: str, run: str):
    from tillflow.streaming.replay import replay_stream

    use_utc(spark)
    return replay_stream(read_feed(spark, folder), f"{run}/replay")


def _batches(spark: SparkSession, out: str) -> DataFrame:
    """Rows written per micro-batch, with ``batch`` (the batch number)."""
    return spark.read.parquet(out)


def replay_feed_as_stream(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.jobs import replayed_batches

    run = run_folder(spark, "replay_feed_as_stream")
    replayed_batches(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return _batches(spark, f"{run}/out").select("seq", "ts", "endpoint_id", "value", F.col("batch").cast("long"))


def stream_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.jobs import running_revenue_stream
    from tillflow.streaming.state import revenue_updates

    run = run_folder(spark, "stream_running_revenue")
    totals = running_revenue_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return revenue_updates(totals.all_updates()).drop("ts")


def stream_running_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.jobs import running_buyers_stream
    from tillflow.streaming.state import buyer_updates

    run = run_folder(spark, "stream_running_buyer_counts")
    totals = running_buyers_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return buyer_updates(totals.all_updates())


def _latest_emitted(changes: DataFrame) -> DataFrame:
    """The last emitted total per key (largest micro-batch number)."""
    last = F.max_by(F.struct("value", "updates", "last_seq"), "version").alias("r")
    return changes.groupBy("key").agg(last).select("key", "r.*")


def stream_latest_revenue(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.jobs import running_revenue_stream

    run = run_folder(spark, "stream_latest_revenue")
    totals = running_revenue_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return _latest_emitted(totals.all_changes()).toDF("name", "total", "updates", "last_seq")


def stream_latest_buyer_counts(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.jobs import running_buyers_stream

    run = run_folder(spark, "stream_latest_buyer_counts")
    totals = running_buyers_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return _latest_emitted(totals.all_changes()).select(F.col("key").alias("sex"), F.col("value").alias("n"), "last_seq")


def stream_quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.jobs import quarantine_stream

    run = run_folder(spark, "stream_quarantine_bad_records")
    quarantine_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    routed = spark.read.parquet(f"{run}/out")
    return routed.where("route = 'quarantine'").select(*feed_plans.FEED, "price_ok", "buyers_ok")


def stream_console_updates(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.streaming.jobs import whole_job_stream

    run = run_folder(spark, "stream_console_updates")
    whole_job_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out/lines").select("branch", "seq", "pos", "line")


def feed_job_end_to_end(spark: SparkSession, folder: str, **index_options) -> DataFrame:
    """The whole job on the feed read as a stream: both aggregates, the index
    (when index options are given) and the console."""
    from tillflow.streaming.jobs import whole_job_stream
    from tillflow.streaming.state import labelled_updates

    run = run_folder(spark, "feed_job_end_to_end")
    totals = whole_job_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint",
                              index_options=index_options or None, write_documents=not index_options)
    return labelled_updates(totals.all_updates())


def stream_index_price_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk requests for the updates of the feed read as a stream; returns the
    documents that the index then holds."""
    from tillflow.sinks.search_index import documents_in
    from tillflow.streaming.jobs import price_index_stream

    run = run_folder(spark, "stream_index_price_updates")
    price_index_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return documents_in(spark.read.parquet(f"{run}/out/requests"))


def _captured(spark: SparkSession, folder: str) -> DataFrame:
    from tillflow.plans.pipeline import captured_responses

    use_utc(spark)
    return captured_responses(read_table(spark, folder, "feed_endpoints"), read_table(spark, folder, "feed_responses"),
                              read_chunks(spark, folder))


def live_http_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land what the readers of the valid feeds received, piece by piece, as
    records: ``(seq, body_id, doc_no, ts, endpoint_id, value, complete)``."""
    from tillflow.streaming.jobs import landing_stream
    from tillflow.streaming.replay import replay_stream

    run = run_folder(spark, "live_http_ingest")
    pieces = replay_stream(_captured(spark, folder), f"{run}/replay", order="received_at")
    landing_stream(pieces, f"{run}/landing", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/landing")


def backfill_then_live(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored feed, then the captured responses, with one state:
    every update ``(branch, seq, pos, label, value)``."""
    from tillflow.plans.pipeline import backfill_then_captured

    return backfill_then_captured(_feed(spark, folder, feed_plans.FEED), _captured(spark, folder), run_folder(spark, "backfill_then_live"))


def stream_hourly_shop_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per shop and hour from the feed read as a stream."""
    from tillflow.streaming.shops import shop_sales_stream

    run = run_folder(spark, "stream_hourly_shop_sales")
    return shop_sales_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint").latest()


def refresh_master_data(spark: SparkSession, folder: str) -> DataFrame:
    """The register of products, producers, shops and cashiers after the feed
    was read as a stream."""
    from tillflow.streaming.register import register_stream

    run = run_folder(spark, "refresh_master_data")
    return register_stream(_replayed_feed(spark, folder, run), f"{run}/out", f"{run}/checkpoint").publish(f"{run}/table")


def catch_up_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Work off the captured responses in steps of bounded size."""
    from tillflow.streaming.backlog import catch_up

    use_utc(spark)
    return catch_up(read_chunks(spark, folder), run_folder(spark, "catch_up_backlog"))


def always_on_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """The job as it runs on live feeds, over the captured responses: it takes
    pieces as they arrive, is stopped and started again on the way, and gives
    the last value and the number of updates of every key."""
    from tillflow.plans.pipeline import run_captured_responses

    return run_captured_responses(_captured(spark, folder), run_folder(spark, "always_on_feed_job"))


def generate_transaction_stream(spark: SparkSession, folder: str, seed: int = DEMO_SEED) -> DataFrame:
    from tillflow.streaming.jobs import generated_stream

    run = run_folder(spark, "generate_transaction_stream")
    generated_stream(_replayed_feed(spark, folder, run), seed, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").drop("batch")


# The strict error policy -----------------------------------------------------


def strict_parse_fail_fast(spark: SparkSession, folder: str) -> DataFrame:
    """Run each branch under the strict policy (the job stops at the first
    record the branch cannot read) and report, per branch, whether it
    stopped and why: ``(branch, stopped, message)``."""
    from tillflow.plans.strict import run_strict

    return run_strict(_feed(spark, folder))


def _replayed_pieces(spark: SparkSession, folder: str, run: str):
    from tillflow.streaming.jobs import pieces_with_markers
    from tillflow.streaming.replay import replay_stream

    use_utc(spark)
    return replay_stream(pieces_with_markers(read_chunks(spark, folder)), f"{run}/replay", order="arrive")


def stream_split_captured_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Frame captured pieces as they arrive (out of order, over micro-batches)."""
    from tillflow.streaming.jobs import framing_stream

    run = run_folder(spark, "stream_split_captured_bodies")
    framing_stream(_replayed_pieces(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").select("body_id", "doc_no", "endpoint_id", "value", "complete")


def stream_land_captured_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Land captured pieces into a landing table continuously."""
    from tillflow.streaming.jobs import landing_stream

    run = run_folder(spark, "stream_land_captured_feed")
    landing_stream(_replayed_pieces(spark, folder, run), f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def flat_map_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """The generic flat-map with the buyer branch's per-record function:
    ``(seq, pos, sex, one)`` per buyer-valid record."""
    from tillflow.operators.udf import flat_map, sex_pairs

    records = parse.distinct_records(_feed(spark, folder))
    return flat_map(records, sex_pairs, "sex STRING, one BIGINT")


def running_reduce_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """The generic running reduce with a keyed count: per sex, every step of
    the fold over the flat-mapped ``(sex, 1)`` rows in seq order:
    ``(seq, sex, label, n)``."""
    from tillflow.operators.udf import add_count, first_count, merge_counts, running_reduce

    pairs = flat_map_user_function(spark, folder).select("seq", "sex", "one")
    folded = running_reduce(pairs, "sex", ["seq"], first_count, add_count, "label STRING, n BIGINT",
                            merge=merge_counts, buckets=running.seq_buckets(_feed(spark, folder, ("seq",))))
    return folded.select("seq", "sex", "label", "n")
