"""Seeded demo transactions, generated in parallel from a column of ids.

The demo feed fills the transaction template: one product literally named
``string`` with a random amount (1..10) and unit price (1..700), a random
buyer sex (F or M), and every other leaf left as its placeholder word.  Each
draw is derived from the text ``seed:id:field`` (MD5, first 8 hex digits as
an unsigned integer), so a row depends only on its id and the seed, never on
partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder words of the transaction template, by leaf type.
NUMBER, STRING, BOOLEAN = "number", "string", "boolean"


def draw(seed: int, ident: Column, field: str) -> Column:
    """Unsigned 32-bit draw for ``field`` of transaction ``ident``."""
    key = F.concat_ws(":", F.lit(str(seed)), ident.cast("string"), F.lit(field))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")


def _coords() -> Column:
    return F.struct(F.lit(NUMBER).alias("lat"), F.lit(NUMBER).alias("lon"))


def _id_name() -> Column:
    return F.struct(F.lit(NUMBER).alias("ID"), F.lit(STRING).alias("name"))


def template_document(sex: Column, amount: Column, price: Column) -> Column:
    """The transaction template with the three drawn leaves filled in."""
    product = F.struct(
        F.lit(NUMBER).alias("ID"),
        F.lit(STRING).alias("name"),
        F.lit(STRING).alias("unit"),
        amount.alias("amount"),
        price.alias("pricePerUnit"),
        _id_name().alias("producer"),
        F.lit(STRING).alias("countryOfOrigin"),
        _coords().alias("coordinates"),
        F.array(_id_name()).alias("categories"),
        F.array(_id_name()).alias("attributes"),
        F.lit(BOOLEAN).alias("discounted"),
    )
    client = F.struct(
        F.lit(NUMBER).alias("age"),
        sex.alias("sex"),
        F.lit(STRING).alias("education"),
        F.lit(STRING).alias("wealth"),
        _coords().alias("coordinates"),
    )
    shop = F.struct(F.lit(NUMBER).alias("ID"), F.lit(STRING).alias("name"), _coords().alias("coordinates"))
    cashier = F.struct(F.lit(NUMBER).alias("ID"), F.lit(STRING).alias("name"), F.lit(STRING).alias("surname"))
    return F.to_json(
        F.struct(F.array(product).alias("products"), client.alias("client"), shop.alias("shop"),
                 cashier.alias("cashier"))
    )


def generate_transactions(ids: DataFrame, seed: int, id_col: str = "seq", carry=()) -> DataFrame:
    """One demo transaction per row of ``ids``:
    ``(seq, sex, price_per_unit, amount, value, *carry)``."""
    ident = F.col(id_col)
    sex = F.when(F.pmod(draw(seed, ident, "sex"), F.lit(2)) == 0, F.lit("F")).otherwise(F.lit("M"))
    price = (F.lit(1) + F.pmod(draw(seed, ident, "pricePerUnit"), F.lit(700))).cast("int")
    amount = (F.lit(1) + F.pmod(draw(seed, ident, "amount"), F.lit(10))).cast("int")
    return ids.select(
        ident.alias("seq"),
        sex.alias("sex"),
        price.alias("price_per_unit"),
        amount.alias("amount"),
        template_document(sex, amount, price).alias("value"),
        *carry,
    )


def generated_rate_stream(spark, seed: int, rows_per_batch: int = 1000) -> DataFrame:
    """The demo feed as an endless stream for load tests: the
    ``rate-micro-batch`` source gives ids 0, 1, 2, .. and each id becomes one
    generated transaction, with the batch's timestamp as ``ts``."""
    ids = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
        .select(F.col("value").alias("seq"), F.col("timestamp").alias("ts"))
    )
    return generate_transactions(ids, seed, carry=("ts",))
