"""Restarting the running aggregates from saved state.

When the job stops it saves, per branch and exact key, the running value
and the number of updates emitted so far, plus ``through_seq``: every record
at or below it is already counted.  A restart skips those records (the
filter ``seq > through_seq`` reaches the parquet scan, so old row groups are
not read), continues each key from its saved value, and saves the new state
for the next restart.

The saved state (one row per key) is joined, never collected; only
``through_seq`` comes to the Spark driver, as one scalar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.parse import buyer_rows, line_items
from tillflow.operators.running import Buckets, count_updates, revenue_updates, seq_buckets
from tillflow.session import table_path

STATE_COLUMNS = ["branch", "key", "total", "rows_seen", "through_seq"]


def branch_state(state: DataFrame, branch: str) -> tuple[DataFrame, int | None]:
    """Saved ``(key, base_total, base_count)`` of one branch, copies removed,
    and its ``through_seq`` (None when the branch has no saved rows)."""
    rows = state.where(F.col("branch") == branch).select(*STATE_COLUMNS).distinct()
    through = rows.agg(F.max("through_seq").alias("t")).first()["t"]
    base = rows.select("key", F.col("total").alias("base_total"), F.col("rows_seen").alias("base_count"))
    return base, through


def new_records(feed: DataFrame, through: int | None) -> DataFrame:
    """Records not yet counted: ``seq`` above ``through``."""
    return feed if through is None else feed.where(F.col("seq") > F.lit(through))


def save_state(last: DataFrame, base: DataFrame, branch: str, through: int | None, new: DataFrame,
               out_folder: str) -> str:
    """Write the state for the next restart.  ``last`` holds per key the new
    ``(key, v, c)`` = last value and update count; keys without new rows keep
    their old state; ``through_seq`` becomes the largest seq read."""
    seen = new.agg(F.max("seq").alias("m")).first()["m"]
    marks = [x for x in (seen, through) if x is not None]
    merged = base.join(last, "key", "full").select(
        F.lit(branch).alias("branch"),
        "key",
        F.coalesce("v", "base_total").cast("long").alias("total"),
        F.coalesce("c", "base_count").cast("long").alias("rows_seen"),
        F.lit(max(marks) if marks else None).cast("long").alias("through_seq"),
    )
    path = table_path(out_folder, f"state_{branch}")
    merged.write.mode("errorifexists").parquet(path)
    return path


def resume_running_revenue(feed: DataFrame, state: DataFrame, out_folder: str,
                           *, buckets: Buckets | None = None) -> DataFrame:
    """Running revenue over records after ``through_seq``, continuing saved
    totals: ``(seq, pos, name, line_total, label, total)``.  A name's first
    new row is labelled with the name only when it had no saved updates."""
    base, through = branch_state(state, "revenue")
    new = new_records(feed, through)
    buckets = buckets or seq_buckets(new)
    updates = revenue_updates(
        line_items(new), buckets=buckets, base=base.withColumnRenamed("key", "name"), keep_count=True
    )
    path = table_path(out_folder, "updates")
    updates.write.mode("errorifexists").parquet(path)
    written = feed.sparkSession.read.parquet(path)
    last = written.groupBy(F.col("name").alias("key")).agg(
        F.max_by("total", "updates_so_far").alias("v"), F.max("updates_so_far").alias("c")
    )
    save_state(last, base, "revenue", through, new, out_folder)
    return written.drop("updates_so_far")


def resume_buyer_counts(feed: DataFrame, state: DataFrame, out_folder: str,
                        *, buckets: Buckets | None = None) -> DataFrame:
    """Running buyer counts over records after ``through_seq``, continuing
    saved counts: ``(seq, sex, n)``."""
    base, through = branch_state(state, "buyers")
    new = new_records(feed, through)
    buckets = buckets or seq_buckets(new)
    updates = count_updates(buyer_rows(new), "sex", buckets=buckets, base=base.withColumnRenamed("key", "sex"), keep_count=True)
    path = table_path(out_folder, "updates")
    updates.write.mode("errorifexists").parquet(path)
    written = feed.sparkSession.read.parquet(path)
    last = written.groupBy(F.col("sex").alias("key")).agg(F.max("n").alias("v"), F.max("updates_so_far").alias("c"))
    save_state(last, base, "buyers", through, new, out_folder)
    return written.drop("updates_so_far")
