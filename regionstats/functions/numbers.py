"""Numeric parsing and rounding with spreadsheet semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent, optional ASCII whitespace around it. Markers such as
# "[x]", thousands separators ("1,234"), "NaN", "inf", "1d" and hex floats do not match.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(c: Column | str) -> Column:
    """Parse a cell as a double when it is a decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def round_half_even(c: Column | str, scale: int) -> Column:
    """Round to ``scale`` places the way numpy does: scale, round ties to even, unscale."""
    factor = float(10 ** scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))
