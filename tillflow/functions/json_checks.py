"""Column expressions that read transaction documents strictly, on the JVM.

A landed record is usable only when its text, apart from surrounding JSON
white space, is exactly one JSON object.  Spark's ``try_parse_json`` rejects
malformed text but silently ignores anything after the first complete value
(``{..}{..}`` parses as the first object), so the text is parsed as the first
element of an array whose second element is a hash of the text.  Only when the
text is one value does the hash end up in the second place: a text would have
to contain its own hash to close the array early.  The parsed value is a
VARIANT, whose leaf types tell a JSON string from a number, which
``from_json`` cannot.

Numbers follow the reading rules of the transaction format: a JSON number or
a numeric string, truncated toward zero, that must fit a signed 32-bit int.
Everything here is a native JVM expression; no Python runs per row.  The
per-element checks of ``products`` run inside ``transform`` lambdas, which
Spark evaluates without code generation, so they are kept to two light
passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric string: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent, optional surrounding white space.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Shape of one products element once its three read fields are pulled out.
ITEM_FIELDS = "struct<name: variant, amount: variant, pricePerUnit: variant>"


def parse_document(value: Column) -> Column:
    """Struct ``(doc VARIANT, is_object BOOLEAN)`` for a landed text.

    ``doc`` is the parsed value when the text is exactly one JSON value;
    ``is_object`` is true when that value is an object.  Null text gives
    ``(null, false)``.
    """
    end = F.xxhash64(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), end.cast("string"), F.lit("]")))
    starts_object = F.regexp_like(value, F.lit(r"^[ \t\n\r]*\{"))

    def decide(p: Column) -> Column:
        single = F.coalesce(F.try_variant_get(p, "$[1]", "bigint") == end, F.lit(False))
        doc = F.when(single, F.try_variant_get(p, "$[0]", "variant"))
        return F.struct(doc.alias("doc"), F.coalesce(single & starts_object, F.lit(False)).alias("is_object"))

    # Inside a lambda the parsed text has a name, so no plan parses it twice.
    return F.get(F.transform(F.array(parsed), decide), F.lit(0))


def products_items(doc: Column) -> Column:
    """``products`` of a parsed object as an array of element structs
    ``(name STRING, amount INT, price_per_unit INT, ok BOOLEAN)``.

    Null when ``products`` is missing, null or not an array.  An element that
    is not an object yields a struct of nulls with ``ok`` false; ``ok`` is true
    when the element has a string name and both numbers read as INT.

    Lambdas are evaluated without code generation or shared subexpressions,
    so the work is split in two passes: the first reads each leaf once, the
    second decides from those plain fields.
    """
    return F.transform(F.transform(F.try_variant_get(doc, "$.products", f"array<{ITEM_FIELDS}>"), _leaves), _decide)


def _leaves(e: Column) -> Column:
    return F.struct(
        variant_string(e.getField("name")).alias("name"),
        variant_int32(e.getField("amount")).alias("amount"),
        variant_int32(e.getField("pricePerUnit")).alias("price_per_unit"),
    )


def _decide(x: Column) -> Column:
    fields = [x.getField(name) for name in ("name", "amount", "price_per_unit")]
    ok = fields[0].isNotNull() & fields[1].isNotNull() & fields[2].isNotNull()
    return F.struct(fields[0].alias("name"), fields[1].alias("amount"), fields[2].alias("price_per_unit"), ok.alias("ok"))


def variant_string(v: Column) -> Column:
    """A VARIANT leaf read as a JSON string; null for any other type."""
    return F.when(F.schema_of_variant(v) == "STRING", v.cast("string"))


def variant_int32(v: Column) -> Column:
    """A VARIANT leaf read as INT: a JSON number or numeric string truncated
    toward zero; null when missing, null, not numeric or outside 32 bits.

    Every part stands once, since lambdas evaluate each mention again."""
    kind = F.substring(F.schema_of_variant(v), 1, 3)
    text = F.when(kind.isin("STR", "BIG", "DOU", "DEC"), v.cast("string"))
    return F.regexp_substr(text, F.lit(NUMERIC_TEXT)).try_cast("double").try_cast("int")


def variant_int64(v: Column) -> Column:
    """A VARIANT leaf read as BIGINT by the same rules; null outside 64 bits."""
    kind, text = F.schema_of_variant(v), v.cast("string")
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    numeric = is_number | ((kind == "STRING") & F.regexp_like(text, F.lit(NUMERIC_TEXT)))
    return F.when(numeric, text.try_cast("decimal(38,18)").try_cast("bigint"))


def buyer_sex(doc: Column) -> Column:
    """``client.sex`` of a parsed object when it is a JSON string, else null."""
    return variant_string(F.try_variant_get(doc, "$.client.sex", "variant"))
