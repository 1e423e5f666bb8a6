"""Integer and text helpers shared by the aggregates and the sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648

# Wall-clock text used by the index documents (seconds, no zone).
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def int32_wrap(x: Column) -> Column:
    """Wrap a BIGINT to a signed 32-bit INT the way Java ``int`` overflows:
    ``((x + 2^31) mod 2^32) - 2^31``."""
    return (F.pmod(x.cast("long") + F.lit(TWO_31), F.lit(TWO_32)) - F.lit(TWO_31)).cast("int")


def line_total(amount: Column, price: Column) -> Column:
    """amount × pricePerUnit widened to 64 bits before multiplying."""
    return amount.cast("long") * price.cast("long")


def items_total(items: Column) -> Column:
    """Sum of the line totals of a record's checked items; 0 without any."""
    return F.aggregate(
        items, F.lit(0).cast("long"),
        lambda total, x: total + line_total(x.getField("amount"), x.getField("price_per_unit")),
    )


def pair_text(label: Column, value: Column) -> Column:
    """The console form ``(label,value)`` with the label printed as is."""
    return F.concat(F.lit("("), label, F.lit(","), value.cast("string"), F.lit(")"))


def clock_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC)."""
    return F.date_format(ts, DATE_FORMAT)
