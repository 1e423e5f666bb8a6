"""Checking feed endpoint settings before any reader starts.

A feed is configured by URL, retry count (-1 means unlimited), delay between
retries and read timeout.  Rows that break a rule are reported and no
reader is started for them; the read timeout defaults to 5,000 ms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_READ_TIMEOUT_MS = 5000
DEFAULT_MAX_RETRIES = 100
DEFAULT_RETRY_DELAY_MS = 500


def validate_feed_endpoints(endpoints: DataFrame) -> DataFrame:
    """``(endpoint_id, valid, read_timeout_ms, error)`` per configured feed,
    plus the settings a reader needs (``url``, ``max_retries``,
    ``retry_delay_ms``)."""
    problems = F.concat_ws(
        "; ",
        F.when(F.col("url").isNull(), F.lit("url is missing")),
        F.when(
            F.col("max_retries").isNull() | (F.col("max_retries") < -1),
            F.lit("max_retries must be -1 (unlimited) or more"),
        ),
        F.when(
            F.col("retry_delay_ms").isNull() | (F.col("retry_delay_ms") < 0),
            F.lit("retry_delay_ms must be 0 or more"),
        ),
    )
    error = F.when(problems != "", problems)
    return endpoints.select(
        "endpoint_id",
        error.isNull().alias("valid"),
        F.coalesce(F.col("read_timeout_ms"), F.lit(DEFAULT_READ_TIMEOUT_MS)).cast("long").alias("read_timeout_ms"),
        error.alias("error"),
        "url",
        "max_retries",
        "retry_delay_ms",
    )


def readable_endpoints(endpoints: DataFrame) -> DataFrame:
    """Only the valid feeds, ready to start readers for."""
    return validate_feed_endpoints(endpoints).where("valid")
