"""Products that are bought together.

A basket holds the distinct product names of one transaction.  Pairs are
counted with partial sums, so a very common product is never gathered in one
task: its pairs are as many keys as it has partners, and each task sends on
one count for each.  The ten best partners are picked in each task first, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.parse import distinct_records, price_records

PARTNERS = 10


def baskets(feed: DataFrame) -> DataFrame:
    """``(seq, names)``: the sorted distinct names of each price-valid record."""
    records = price_records(feed)
    names = F.array_sort(F.array_distinct(F.transform("items", lambda x: x["name"])))
    return distinct_records(records.select("seq", F.coalesce(names, F.array().cast("array<string>")).alias("names")))


def _digits(part: str, whole: str) -> list[Column]:
    """The first 27 decimal digits of a fraction in three whole numbers, which
    order fractions exactly where doubles would take close ones as equal."""
    out, rest = [], part
    for _ in range(3):
        scaled = f"({rest}) * 1000000000L"
        out.append(F.expr(f"({scaled}) div {whole}"))
        rest = f"({scaled}) % {whole}"
    return out


def also_bought(feed: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """The products most closely tied to each product:
    ``(name, rank, other_name, together, score)``.

    ``together`` counts the baskets with both, ``score`` is their share of the
    baskets with either.  Ties go to the smaller name."""
    held = baskets(feed)
    # Plain explodes would have the optimizer filter by the size of ``names``
    # below the shuffle, parse every text again for that, and shuffle twice.
    counts = held.select(F.explode_outer("names").alias("name")).where("name IS NOT NULL").groupBy("name").agg(F.count("*").alias("n"))
    later = F.expr("slice(names, pos + 2, size(names))")
    pairs = held.select("names", F.posexplode_outer("names").alias("pos", "a")).select("a", F.explode_outer(later).alias("b")).where("b IS NOT NULL")
    together = pairs.groupBy("a", "b").agg(F.count("*").alias("together"))
    scored = together.join(counts.toDF("a", "n_a"), "a").join(counts.toDF("b", "n_b"), "b")
    either = F.col("n_a") + F.col("n_b") - F.col("together")
    scored = scored.withColumn("either", either)
    both_ways = scored.select("together", "either", F.explode(F.array(
        F.struct(F.col("a").alias("name"), F.col("b").alias("other_name")),
        F.struct(F.col("b").alias("name"), F.col("a").alias("other_name")),
    )).alias("p")).select("p.*", "together", "either")
    order = [d.desc() for d in _digits("together", "either")]
    rank = F.row_number().over(Window.partitionBy("name").orderBy(*order, "other_name"))
    return both_ways.withColumn("rank", rank).where(F.col("rank") <= partners).select(
        "name", "rank", "other_name", "together", (F.col("together") / F.col("either")).alias("score")
    )
