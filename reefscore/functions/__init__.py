"""Scalar column helpers: null-safe comparisons, lenient parsing, names and percentages."""

from reefscore.functions.columns import (
    DECIMAL_PATTERN,
    in_set,
    is_finite,
    is_text,
    null_if,
    parse_code,
    parse_decimal,
    percent,
    scientific_name,
    strict_sum,
)

__all__ = [
    "DECIMAL_PATTERN",
    "in_set",
    "is_finite",
    "is_text",
    "null_if",
    "parse_code",
    "parse_decimal",
    "percent",
    "scientific_name",
    "strict_sum",
]
