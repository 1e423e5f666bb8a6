"""Native column expressions: strict JSON reading, integer rules, text forms."""

from tillflow.functions.arith import clock_text, int32_wrap, line_total, pair_text
from tillflow.functions.json_checks import (
    buyer_sex,
    parse_document,
    products_items,
    variant_int32,
    variant_string,
)

__all__ = [
    "buyer_sex",
    "clock_text",
    "int32_wrap",
    "line_total",
    "pair_text",
    "parse_document",
    "products_items",
    "variant_int32",
    "variant_string",
]
