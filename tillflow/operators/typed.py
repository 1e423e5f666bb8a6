"""The full typed transaction record, and writing it back out as JSON.

``parse_full_transactions`` reads every field of the transaction format into
typed columns: one row per distinct seq whose text is exactly one JSON
object, with null for any leaf that is missing or does not convert to its
type (amount and pricePerUnit follow the 32-bit reading rule of the price
branch).  ``serialize_typed_transactions`` writes such rows back as JSON text;
reading that text with the typed schema gives back the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_checks import variant_int32, variant_string
from tillflow.operators.parse import distinct_records, keep_when, with_document

FULL_SCHEMA = (
    "products ARRAY<STRUCT<ID: BIGINT, name: STRING, unit: STRING, amount: INT, pricePerUnit: INT, "
    "producer: STRUCT<ID: BIGINT, name: STRING>, countryOfOrigin: STRING, "
    "coordinates: STRUCT<lat: DOUBLE, lon: DOUBLE>, categories: ARRAY<STRUCT<ID: BIGINT, name: STRING>>, "
    "attributes: ARRAY<STRUCT<ID: BIGINT, name: STRING>>, discounted: BOOLEAN>>, "
    "client STRUCT<age: INT, sex: STRING, education: STRING, wealth: STRING, "
    "coordinates: STRUCT<lat: DOUBLE, lon: DOUBLE>>, "
    "shop STRUCT<ID: BIGINT, name: STRING, coordinates: STRUCT<lat: DOUBLE, lon: DOUBLE>>, "
    "cashier STRUCT<ID: BIGINT, name: STRING, surname: STRING>"
)


# The same record with every leaf as it was sent.  A JSON value of another
# shape than an object or array asked for gives null.
_ID_NAME = "STRUCT<ID: VARIANT, name: VARIANT>"
_COORDINATES = "STRUCT<lat: VARIANT, lon: VARIANT>"
SENT_SCHEMA = (
    "STRUCT<products: ARRAY<STRUCT<ID: VARIANT, name: VARIANT, unit: VARIANT, amount: VARIANT, pricePerUnit: VARIANT, "
    f"producer: {_ID_NAME}, countryOfOrigin: VARIANT, coordinates: {_COORDINATES}, categories: ARRAY<{_ID_NAME}>, "
    f"attributes: ARRAY<{_ID_NAME}>, discounted: VARIANT>>, "
    f"client: STRUCT<age: VARIANT, sex: VARIANT, education: VARIANT, wealth: VARIANT, coordinates: {_COORDINATES}>, "
    f"shop: STRUCT<ID: VARIANT, name: VARIANT, coordinates: {_COORDINATES}>, "
    "cashier: STRUCT<ID: VARIANT, name: VARIANT, surname: VARIANT>>"
)


def _num(x: Column, kind: str) -> Column:
    """A number leaf: JSON numbers only (placeholder words give null)."""
    return F.when(F.substring(F.schema_of_variant(x), 1, 3).isin("BIG", "DOU", "DEC"), F.try_variant_get(x, "$", kind))


def _bool(x: Column) -> Column:
    return F.when(F.schema_of_variant(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def _coords(v: Column) -> Column:
    return F.when(v.isNotNull(), F.struct(_num(v["lat"], "double").alias("lat"), _num(v["lon"], "double").alias("lon")))


def _id_name(v: Column) -> Column:
    return F.when(v.isNotNull(), F.struct(_num(v["ID"], "bigint").alias("ID"), variant_string(v["name"]).alias("name")))


def _product(e: Column) -> Column:
    return F.when(
        e.isNotNull(),
        F.struct(
            _num(e["ID"], "bigint").alias("ID"),
            variant_string(e["name"]).alias("name"),
            variant_string(e["unit"]).alias("unit"),
            variant_int32(e["amount"]).alias("amount"),
            variant_int32(e["pricePerUnit"]).alias("pricePerUnit"),
            _id_name(e["producer"]).alias("producer"),
            variant_string(e["countryOfOrigin"]).alias("countryOfOrigin"),
            _coords(e["coordinates"]).alias("coordinates"),
            F.transform(e["categories"], _id_name).alias("categories"),
            F.transform(e["attributes"], _id_name).alias("attributes"),
            _bool(e["discounted"]).alias("discounted"),
        ),
    )


def typed_transaction(doc: Column) -> Column:
    """Struct of the full typed record read from a parsed object.

    The object is taken apart once, and the leaves are then read by type."""
    return F.get(F.transform(F.array(F.try_variant_get(doc, "$", SENT_SCHEMA)), _typed), F.lit(0))


def _typed(sent: Column) -> Column:
    client, shop, cashier = sent["client"], sent["shop"], sent["cashier"]
    return F.struct(
        F.transform(sent["products"], _product).alias("products"),
        F.when(client.isNotNull(), F.struct(
            _num(client["age"], "int").alias("age"),
            variant_string(client["sex"]).alias("sex"),
            variant_string(client["education"]).alias("education"),
            variant_string(client["wealth"]).alias("wealth"),
            _coords(client["coordinates"]).alias("coordinates"),
        )).alias("client"),
        F.when(shop.isNotNull(), F.struct(
            _num(shop["ID"], "bigint").alias("ID"),
            variant_string(shop["name"]).alias("name"),
            _coords(shop["coordinates"]).alias("coordinates"),
        )).alias("shop"),
        F.when(cashier.isNotNull(), F.struct(
            _num(cashier["ID"], "bigint").alias("ID"),
            variant_string(cashier["name"]).alias("name"),
            variant_string(cashier["surname"]).alias("surname"),
        )).alias("cashier"),
    )


def parse_full_transactions(feed: DataFrame) -> DataFrame:
    """``(seq, products, client, shop, cashier)`` typed, one row per distinct
    seq whose text is exactly one JSON object.

    Copies are dropped as texts, which are cheaper to compare than records."""
    p = with_document(distinct_records(feed.select("seq", "value")))
    t = keep_when(p, F.col("_p.is_object"), typed_transaction(F.col("_p.doc")), "t", ["seq"])
    return t.select("seq", "t.*")


def serialize_typed_transactions(typed: DataFrame) -> DataFrame:
    """``(seq, value)``: each typed row as JSON text (null leaves left out)."""
    body = F.struct(*(F.col(c) for c in ("products", "client", "shop", "cashier")))
    return typed.select("seq", F.to_json(body).alias("value"))
