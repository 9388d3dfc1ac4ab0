"""Release ids and file names from landing paths and download links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_id(c: Column | str) -> Column:
    """Second-to-last ``/`` segment: ``landing/abc123/evci9001_x.ods`` -> ``abc123``.

    NULL when there is no second-to-last segment.
    """
    c = _col(c)
    return F.when(c.contains("/"), F.substring_index(F.substring_index(c, "/", -2), "/", 1))


def file_name(c: Column | str) -> Column:
    """Last ``/`` segment of a path (a byte scan, no regular expression or array)."""
    return F.substring_index(_col(c), "/", -1)


def is_charger_workbook(path: Column | str) -> Column:
    """Charger statistics workbooks carry ``evci9001_`` in their file name."""
    return file_name(path).contains("evci9001_")


def is_vehicle_workbook(path: Column | str) -> Column:
    """Vehicle licensing workbooks carry ``veh0142`` in their file name."""
    return file_name(path).contains("veh0142")
