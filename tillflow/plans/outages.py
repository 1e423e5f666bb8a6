"""When feeds were down, from the log of requests.

The requests of a feed are followed in order of time.  Runs of failed requests
are found day by day, and only the first and the last run of a day meet those
of other days.  So the whole log of a feed is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.plans.endpoints import readable_endpoints


def _runs(responses: DataFrame) -> DataFrame:
    """The longest runs of equal outcome of every feed and day."""
    requests = responses.select(
        "endpoint_id", F.to_date("requested_at").alias("day"), F.struct("requested_at", "response_id").alias("at"), "error",
        (F.col("body_id").isNull() & F.col("error").isNotNull()).alias("failed"),
    )
    in_order = Window.partitionBy("endpoint_id", "day").orderBy("at")
    turned = F.coalesce(F.col("failed") != F.lag("failed").over(in_order), F.lit(True))
    numbered = requests.withColumn("turned", turned.cast("int")).withColumn("run", F.sum("turned").over(in_order))
    return numbered.groupBy("endpoint_id", "day", "run", "failed").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("requests"),
        F.max(F.struct("at", "error")).getField("error").alias("last_error"),
    )


def feed_outages(responses: DataFrame, endpoints: DataFrame) -> DataFrame:
    """One row per outage, a longest run of failed requests of one feed:
    ``(first_response_id, endpoint_id, started_at, ended_at, failures,
    last_error, retries_ran_out)``.

    A request failed when it has an error and no body.  ``ended_at`` is the
    time of the feed's next request, null if there is none.
    ``retries_ran_out`` tells whether the failures exceed the retries that the
    feed allows; it is null for feeds that are missing or misconfigured in
    ``endpoints``."""
    of_day = Window.partitionBy("endpoint_id", "day").orderBy("run")
    runs = _runs(responses).withColumn("next", F.lead("first").over(of_day))
    at_edge = (F.col("run") == 1) | F.col("next").isNull()
    # The runs at the edges of all days follow one another; the others stay in their day.
    runs = runs.withColumn("inner_day", F.when(~at_edge, F.col("day")))
    in_order = Window.partitionBy("endpoint_id", "inner_day").orderBy("first")
    goes_on = F.lag("failed").over(in_order) & (F.lag("day").over(in_order) != F.col("day"))
    runs = (
        runs.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("next", F.coalesce("next", F.lead("first").over(in_order)))
        .withColumn("outage", F.sum("begins").over(in_order))
        .where("failed")
    )
    last = F.max(F.struct("first", "next", "last_error"))
    outages = runs.groupBy("endpoint_id", "inner_day", "outage").agg(
        F.min("first").alias("first"), last.alias("last"), F.sum("requests").alias("failures"))
    retries = readable_endpoints(endpoints).select("endpoint_id", "max_retries")
    return outages.join(retries, "endpoint_id", "left").select(
        F.col("first.response_id").alias("first_response_id"), "endpoint_id", F.col("first.requested_at").alias("started_at"),
        F.col("last.next.requested_at").alias("ended_at"), "failures", "last.last_error",
        ((F.col("max_retries") >= 0) & (F.col("failures") > F.col("max_retries"))).alias("retries_ran_out"),
    )
