"""Text clean-up for footnoted spreadsheet labels, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as whitespace (str.strip() removes them):
# TAB..CR, the information separators FS..US, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE. Spark's trim() only removes ASCII spaces, so labels use this class.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# Patterns use UNIX_LINES ("(?d)") so "." and "$" treat only "\n" as a line end.
# A single footnote reference at the very end of a label, with the whitespace before it.
_TRAILING_NOTE = r"(?d)" + WHITESPACE_CLASS + r"*\[Note \p{Nd}+\]$"
# Any bracketed remark, shortest match, e.g. "[x]" or "[Note 3]".
_BRACKETED = r"(?d)\[.*?\]"
# Any parenthesised remark, shortest match, e.g. the speed label "(25kW+)".
_PARENTHESISED = r"(?d)\(.*?\)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Trim Unicode whitespace (newlines and no-break spaces included) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every whitespace run into one space and trim the ends."""
    return strip_whitespace(F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " "))


def strip_trailing_note(c: Column | str) -> Column:
    """Remove one ``[Note n]`` at the very end (case-sensitive), then trim."""
    return strip_whitespace(F.regexp_replace(_col(c), _TRAILING_NOTE, ""))


def strip_brackets(c: Column | str) -> Column:
    """Remove every ``[...]`` remark, then trim."""
    return strip_whitespace(F.regexp_replace(_col(c), _BRACKETED, ""))


def strip_parentheses(c: Column | str) -> Column:
    """Remove every ``(...)`` remark, then trim."""
    return strip_whitespace(F.regexp_replace(_col(c), _PARENTHESISED, ""))


def repair_month_label(c: Column | str) -> Column:
    """Shorten long month labels: over 6 characters keep the first 3 and last 3 (``July-23`` -> ``Jul-23``)."""
    c = _col(c)
    return F.when(F.length(c) > 6, F.concat(F.substring(c, 1, 3), F.substring(c, -3, 3))).otherwise(c)


def capitalize_first(c: Column | str) -> Column:
    """First character upper case, the rest lower case (``PLUG-IN HYBRID`` -> ``Plug-in hybrid``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
