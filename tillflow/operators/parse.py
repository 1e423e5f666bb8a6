"""Reading landed records for the two branches of the job.

The price branch needs ``products`` with a string ``name`` and 32-bit
``amount`` and ``pricePerUnit`` in every element; the buyer branch needs only
``client.sex`` as a string.  Each branch checks only its own fields, so a
record broken for one branch still counts in the other.  Invalid records are
tagged with an error text instead of stopping the job;
``parse_transactions(on_error="fail")`` turns the first error into a failure.

The checks are narrow transformations (no shuffle) and work on batch and
streaming DataFrames alike.  Rows stored twice under one ``seq`` are copies;
the per-record outputs keep one with :func:`distinct_records`, a single
shuffle made after the text has been reduced to a few small columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.arith import line_total
from tillflow.functions.json_checks import buyer_sex, parse_document, products_items

_NOT_VALUE = "not exactly one JSON value"
_NOT_OBJECT = "not a JSON object"


def with_document(feed: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_p`` = ``(doc, is_object)``, the strict parse of ``value``, and
    ``_items``, the checked products elements (see ``products_items``).

    Both are computed in their own projections, so later expressions that
    use them several times read the computed columns instead of parsing
    again."""
    p = feed.withColumn("_p", parse_document(F.col(value)))
    return p.withColumn("_items", products_items(F.when(F.col("_p.is_object"), F.col("_p.doc"))))


def _shape_error(value: Column, p: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("value is null"))
        .when(p.getField("doc").isNull(), F.lit(_NOT_VALUE))
        .when(~p.getField("is_object"), F.lit(_NOT_OBJECT))
    )


def price_columns(value: Column, p: Column) -> dict[str, Column]:
    """Price-branch columns for a parsed record: ``valid``, ``n_products``,
    ``items`` (element structs) and ``error``."""
    items = F.col("_items")
    all_ok = F.forall(items, lambda x: x.getField("ok"))
    first_bad = F.array_position(F.transform(items, lambda x: x.getField("ok")), F.lit(False)) - 1
    error = F.coalesce(
        _shape_error(value, p),
        F.when(items.isNull(), F.lit("products is missing, null or not an array")),
        F.when(
            ~all_ok,
            F.concat(
                F.lit("products["),
                first_bad.cast("string"),
                F.lit("] needs a string name and amount and pricePerUnit that fit 32 bits"),
            ),
        ),
    )
    valid = error.isNull()
    return {
        "valid": valid,
        "n_products": F.when(valid, F.size(items)),
        "items": items,
        "error": error,
    }


def buyer_columns(value: Column, p: Column) -> dict[str, Column]:
    """Buyer-branch columns for a parsed record: ``valid``, ``sex``, ``error``."""
    doc = F.when(p.getField("is_object"), p.getField("doc"))
    sex = buyer_sex(doc)
    error = F.coalesce(
        _shape_error(value, p),
        F.when(sex.isNull(), F.lit("client.sex is missing or not a string")),
    )
    return {"valid": error.isNull(), "sex": F.when(error.isNull(), sex), "error": error}


def distinct_records(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``; rows sharing a key are identical copies, so the
    whole narrow row is the grouping key (a hash aggregate, combined map-side)."""
    return df.distinct() if key in df.columns else df


def parse_price_branch(feed: DataFrame) -> DataFrame:
    """``(seq, valid, n_products, error)`` per distinct seq."""
    p = with_document(feed.select("seq", "value"))
    c = price_columns(F.col("value"), F.col("_p"))
    out = p.select("seq", c["valid"].alias("valid"), c["n_products"].alias("n_products").cast("int"),
                   c["error"].alias("error"))
    return distinct_records(out)


def parse_buyer_branch(feed: DataFrame) -> DataFrame:
    """``(seq, valid, sex, error)`` per distinct seq."""
    p = with_document(feed.select("seq", "value"))
    c = buyer_columns(F.col("value"), F.col("_p"))
    out = p.select("seq", c["valid"].alias("valid"), c["sex"].alias("sex"), c["error"].alias("error"))
    return distinct_records(out)


def explode_products(feed: DataFrame) -> DataFrame:
    """One row per element of ``products`` for every record that is one JSON
    object with an array ``products``, validity of elements aside:
    ``(seq, pos, name, amount, price_per_unit)``."""
    p = with_document(feed.select("seq", "value"))
    recs = distinct_records(p.select("seq", F.col("_items").alias("items")))
    return explode_items(recs).select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        F.col("it.name").alias("name"),
        F.col("it.amount").alias("amount"),
        F.col("it.price_per_unit").alias("price_per_unit"),
    )


def price_records(feed: DataFrame, extra=()) -> DataFrame:
    """Records ``(seq, *extra, items)`` with ``items`` null unless the record
    is price-valid; exploding ``items`` yields exactly the valid line items.
    Copies are not removed.

    Validity is not a filter: the optimizer would push such a filter below
    the projection that parses the text and parse it a second time there."""
    p = with_document(feed.select("seq", *extra, "value"))
    c = price_columns(F.col("value"), F.col("_p"))
    return p.select("seq", *extra, F.when(c["valid"], c["items"]).alias("items"))


def explode_items(records: DataFrame, extra=()) -> DataFrame:
    """``(seq, *extra, pos, it)``: one row per element of ``items``; null and
    empty arrays give none.

    The outer form of ``posexplode`` plus a filter on the generated position
    is used on purpose: for a plain ``posexplode`` the optimizer infers
    ``size(items) > 0``, substitutes the whole parse into it and pushes it
    into the scan, parsing every text twice."""
    out = records.select("seq", *extra, F.posexplode_outer("items").alias("pos", "it"))
    return out.where(F.col("pos").isNotNull())


def explode_lines(records: DataFrame, extra=()) -> DataFrame:
    """Line items ``(seq, *extra, pos, name, line_total)`` of price-valid records."""
    return explode_items(records, extra).select(
        "seq",
        *extra,
        F.col("pos").cast("int").alias("pos"),
        F.col("it.name").alias("name"),
        line_total(F.col("it.amount"), F.col("it.price_per_unit")).alias("line_total"),
    )


def line_items(feed: DataFrame, extra=()) -> DataFrame:
    """Line items of price-valid records, copies still included (callers that
    shuffle by product deduplicate there)."""
    return explode_lines(price_records(feed, extra), extra)


def line_totals(feed: DataFrame) -> DataFrame:
    """``(seq, pos, name, line_total)`` for every element of every price-valid
    record, each distinct seq once."""
    recs = distinct_records(price_records(feed))
    return explode_lines(recs)


def buyer_rows(feed: DataFrame, extra=()) -> DataFrame:
    """Buyer-valid records ``(seq, *extra, sex)``; copies are not removed.

    Invalid records are dropped by exploding an empty array rather than by a
    filter, which the optimizer would push below the parse (see
    ``price_records``)."""
    p = with_document(feed.select("seq", *extra, "value"))
    c = buyer_columns(F.col("value"), F.col("_p"))
    return keep_when(p, c["valid"], c["sex"], "sex", ["seq", *extra])


def keep_when(df: DataFrame, cond: Column, value: Column, name: str, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, as ``(*columns, name=value)``.

    Written as an outer explode of a one-element array and a filter on the
    generated value, which the optimizer cannot push below the parse (a
    plain filter, or a plain explode's inferred filter, would be pushed down
    with the parse substituted into it).  ``value`` must be non-null when
    ``cond`` holds."""
    out = df.select(*columns, F.explode_outer(F.when(cond, F.array(value))).alias(name))
    return out.where(F.col(name).isNotNull())


def buyer_sex_rows(feed: DataFrame) -> DataFrame:
    """``(seq, sex, one)`` for every buyer-valid record, each distinct seq once."""
    return distinct_records(buyer_rows(feed)).select("seq", "sex", F.lit(1).alias("one"))


def raise_on_error(df: DataFrame, error: str = "error", what: str = "record") -> DataFrame:
    """Fail the job at the first row whose ``error`` is set (the strict
    policy); otherwise pass rows through unchanged."""
    msg = F.concat(F.lit(f"unreadable {what} at seq "), F.col("seq").cast("string"), F.lit(": "), F.col(error))
    return df.withColumn(error, F.when(F.col(error).isNull(), F.col(error)).otherwise(F.raise_error(msg)))


def parse_transactions(raw: DataFrame, need: str = "price", on_error: str = "fail") -> DataFrame:
    """Read landed records for one branch.

    ``need`` names what must be readable: ``"price"`` (products with names
    and 32-bit numbers), ``"buyers"`` (``client.sex``) or ``"all"`` (the full
    typed record, any leaf that does not convert left null; only the record
    itself must be one JSON object).  ``on_error="fail"`` stops the job at
    the first unreadable record; ``"tag"`` keeps every record with an
    ``error`` column (null when readable).
    """
    if on_error not in ("fail", "tag"):
        raise ValueError("on_error must be 'fail' or 'tag'")
    p = with_document(raw.select("seq", "value"))
    if need == "price":
        c = price_columns(F.col("value"), F.col("_p"))
        out = p.select("seq", F.when(c["valid"], c["items"]).alias("items"), c["error"].alias("error"))
    elif need == "buyers":
        c = buyer_columns(F.col("value"), F.col("_p"))
        out = p.select("seq", c["sex"].alias("sex"), c["error"].alias("error"))
    elif need == "all":
        from tillflow.operators.typed import typed_transaction

        error = _shape_error(F.col("value"), F.col("_p"))
        doc = F.when(F.col("_p.is_object"), typed_transaction(F.col("_p.doc")))
        out = p.select("seq", doc.alias("transaction"), error.alias("error"))
    else:
        raise ValueError("need must be 'price', 'buyers' or 'all'")
    return raise_on_error(out, what=f"{need} record") if on_error == "fail" else out
