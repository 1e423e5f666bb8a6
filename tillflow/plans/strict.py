"""The strict error policy: a branch stops at the first record it cannot read.

``strict_price_records`` and ``strict_buyer_records`` fail the Spark job on
any unreadable record (``raise_error`` inside the consumed column, so the
optimizer cannot prune the check away).  ``run_strict`` runs both and
reports the outcome of each as a row, so the policy can be observed without
ending the calling program.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.parse import buyer_columns, price_columns, raise_on_error, with_document


def strict_price_records(feed: DataFrame) -> DataFrame:
    """``(seq, items)`` of every record; fails on the first unreadable one."""
    p = with_document(feed.select("seq", "value"))
    c = price_columns(F.col("value"), F.col("_p"))
    checked = raise_on_error(p.select("seq", c["items"].alias("items"), c["error"].alias("error")),
                             what="price record")
    return checked.select("seq", F.when(F.col("error").isNull(), F.col("items")).alias("items"))


def strict_buyer_records(feed: DataFrame) -> DataFrame:
    """``(seq, sex)`` of every record; fails on the first unreadable one."""
    p = with_document(feed.select("seq", "value"))
    c = buyer_columns(F.col("value"), F.col("_p"))
    checked = raise_on_error(p.select("seq", c["sex"].alias("sex"), c["error"].alias("error")),
                             what="buyer record")
    return checked.select("seq", F.when(F.col("error").isNull(), F.col("sex")).alias("sex"))


def run_strict(feed: DataFrame) -> DataFrame:
    """``(branch, stopped, message)`` after running both strict branches."""
    spark = feed.sparkSession
    rows = []
    for branch, job in (("price", strict_price_records), ("buyers", strict_buyer_records)):
        try:
            job(feed).write.format("noop").mode("overwrite").save()
            rows.append((branch, False, None))
        except PySparkException as e:
            text = str(e)
            start = text.find("unreadable")
            rows.append((branch, True, text[max(0, start):]))
    return spark.createDataFrame(rows, "branch STRING, stopped BOOLEAN, message STRING")
