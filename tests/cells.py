"""Build small cell tables and lookups for tests."""

from __future__ import annotations

import datetime as dt

from regionstats.schemas import SHEET_CELLS


class Date(str):
    """A date-typed cell, written as ISO text."""


def grid_rows(path: str, sheet: str, grid: list[list]) -> list[tuple]:
    """Dense cell rows of a grid: None is an empty cell, numbers are floats, Date is a date cell."""
    width = max(len(r) for r in grid)
    rows = []
    for r, line in enumerate(grid, start=1):
        for c in range(1, width + 1):
            v = line[c - 1] if c <= len(line) else None
            if v is None:
                rows.append((path, sheet, r, c, None, None))
            elif isinstance(v, Date):
                rows.append((path, sheet, r, c, "date", str(v)))
            elif isinstance(v, (int, float)):
                text = str(int(v)) if float(v).is_integer() else repr(float(v))
                rows.append((path, sheet, r, c, "float", text))
            else:
                rows.append((path, sheet, r, c, "string", v))
    return rows


def cells_df(spark, *sheets: tuple[str, str, list[list]]):
    rows = []
    for path, sheet, grid in sheets:
        rows.extend(grid_rows(path, sheet, grid))
    return spark.createDataFrame(rows, SHEET_CELLS)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
