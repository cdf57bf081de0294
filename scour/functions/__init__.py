"""Column expressions shared by the operators."""

from scour.functions.text import (
    CASE_ACCENT_INSENSITIVE,
    folded,
    text_equals,
    text_in,
    fold_text,
)
from scour.functions.numbers import (
    to_number,
    to_decimal,
    rounded_mean,
    round_half_even,
    round_half_up,
    format_one_decimal,
)
from scour.functions.dates import parse_day_month_year

__all__ = [
    "CASE_ACCENT_INSENSITIVE",
    "folded",
    "text_equals",
    "text_in",
    "fold_text",
    "to_number",
    "to_decimal",
    "rounded_mean",
    "round_half_even",
    "round_half_up",
    "format_one_decimal",
    "parse_day_month_year",
]
