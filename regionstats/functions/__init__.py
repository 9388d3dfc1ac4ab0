"""Scalar Column functions: text clean-up, numbers, period labels and paths."""

from regionstats.functions.dates import (
    month_start,
    parse_month_label,
    parse_month_year,
    parse_quarter_end,
    quarter_end,
    quarter_start,
)
from regionstats.functions.numbers import round_half_even, safe_ratio, to_number
from regionstats.functions.paths import file_name, is_charger_workbook, is_vehicle_workbook, release_id
from regionstats.functions.text import (
    capitalize_first,
    collapse_whitespace,
    repair_month_label,
    strip_brackets,
    strip_parentheses,
    strip_trailing_note,
    strip_whitespace,
)

__all__ = [
    "capitalize_first",
    "collapse_whitespace",
    "file_name",
    "is_charger_workbook",
    "is_vehicle_workbook",
    "month_start",
    "parse_month_label",
    "parse_month_year",
    "parse_quarter_end",
    "quarter_end",
    "quarter_start",
    "release_id",
    "repair_month_label",
    "round_half_even",
    "safe_ratio",
    "strip_brackets",
    "strip_parentheses",
    "strip_trailing_note",
    "strip_whitespace",
    "to_number",
]
