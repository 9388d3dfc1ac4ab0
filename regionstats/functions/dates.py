"""Period labels to dates, strictly: a label that does not parse stops the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(label: Column, parsed: Column, what: str) -> Column:
    """``parsed``, but raise when a non-NULL label gave no date."""
    return F.when(
        label.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {what} label: '"), label, F.lit("'"))),
    ).otherwise(parsed)


def parse_month_label(c: Column | str) -> Column:
    """``Oct-19`` -> 2019-10-01. Two-digit years 69 to 99 are 19yy, 00 to 68 are 20yy."""
    label = _col(c)
    parsed = F.try_to_date(label, "MMM-yy")
    # Spark reads "yy" as 2000-2099; move 2069-2099 back a century.
    fixed = F.when(F.year(parsed) >= 2069, F.add_months(parsed, -1200)).otherwise(parsed)
    return _strict(label, fixed, "month")


def parse_month_year(c: Column | str) -> Column:
    """``July 2023`` (full month name, four-digit year) -> 2023-07-01."""
    label = _col(c)
    return _strict(label, F.try_to_date(label, "MMMM yyyy"), "month and year")


_QUARTER_LABEL = r"^(\d{4}) Q([1-4])$"


def parse_quarter_end(c: Column | str) -> Column:
    """``2020 Q1`` -> 2020-03-31, the last day of the quarter."""
    label = _col(c)
    year = F.regexp_extract(label, _QUARTER_LABEL, 1)
    quarter = F.regexp_extract(label, _QUARTER_LABEL, 2)
    parsed = F.when(
        label.rlike(_QUARTER_LABEL),
        F.last_day(F.make_date(year.cast("int"), quarter.cast("int") * 3, F.lit(1))),
    )
    return _strict(label, parsed, "quarter")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter holding the date."""
    return F.trunc(_col(c), "quarter")


def quarter_end(c: Column | str) -> Column:
    """Last day of the calendar quarter holding the date."""
    return F.last_day(F.add_months(F.trunc(_col(c), "quarter"), 2))


def month_start(c: Column | str) -> Column:
    """First day of the month holding the date."""
    return F.trunc(_col(c), "month")
