"""Column expressions for cleaning labels, dates and numbers."""

from panelcraft.functions.dates import year_lenient, year_of_date, year_strict
from panelcraft.functions.labels import (
    category_by,
    clean_label,
    normalize_category,
    normalize_region,
    region_by,
    stringify,
    strip,
    title_case,
)
from panelcraft.functions.numbers import (
    fill_zero_cast,
    is_decimal_number,
    nan_to_null,
    net_change,
    rate_guarded,
    rate_unguarded,
    round_half_even,
    share_with_fallback,
    sum_or_zero,
    to_number_lenient,
    to_whole_number,
    truncate,
)

__all__ = [
    "category_by",
    "clean_label",
    "fill_zero_cast",
    "is_decimal_number",
    "nan_to_null",
    "net_change",
    "normalize_category",
    "normalize_region",
    "rate_guarded",
    "rate_unguarded",
    "region_by",
    "round_half_even",
    "share_with_fallback",
    "stringify",
    "strip",
    "sum_or_zero",
    "title_case",
    "to_number_lenient",
    "to_whole_number",
    "truncate",
    "year_lenient",
    "year_of_date",
    "year_strict",
]
