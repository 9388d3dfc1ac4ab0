"""Schemas of the stored input tables and of every published table."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, F64, I32, I64, TS = StringType(), DateType(), DoubleType(), IntegerType(), LongType(), TimestampType()

REGION_LOOKUP = _schema(("region_ons", S), ("region_name", S), ("parent", S), ("parent_ons", S))
SHEET_CELLS = _schema(
    ("path", S), ("sheet", S), ("row_idx", I32), ("col_idx", I32), ("value_type", S), ("value", S)
)
LANDED_FILES = _schema(("path", S), ("modificationTime", TS), ("length", I64), ("content", BinaryType()))
LANDING_PAGES = _schema(("page_id", I64), ("url", S), ("html", S))
PROCESSED_FILES = _schema(("filename", S), ("processed_at", TS))
CHARGERS = _schema(
    ("region_ons", S), ("region_name", S), ("quarter", D),
    ("all_chargers", F64), ("fast_chargers", F64), ("other_chargers", F64),
)
EV_REGISTRATIONS = _schema(("region_ons", S), ("quarter", D), ("fuel_type", S), ("vehicles", F64))

TABLE_SCHEMAS = {
    "region_lookup": REGION_LOOKUP,
    "sheet_cells": SHEET_CELLS,
    "landed_files": LANDED_FILES,
    "landed_lookups": LANDED_FILES,
    "landing_pages": LANDING_PAGES,
    "processed_files": PROCESSED_FILES,
    "chargers": CHARGERS,
    "ev_registrations": EV_REGISTRATIONS,
}

# Published tables.
CLEAN_CHARGERS = _schema(
    ("release_id", S), ("region_ons", S), ("region_name", S), ("quarter", D),
    ("all_chargers", F64), ("fast_chargers", F64), ("other_chargers", F64),
)
DEVICES_SPEEDS = _schema(("release_id", S), ("date", D), ("speed", S), ("chargers", F64), ("proportion", F64))
DEVICES_LOCATIONS = _schema(("release_id", S), ("date", D), ("location", S), ("chargers", F64), ("proportion", F64))
URBAN_RURAL = _schema(("release_id", S), ("date", D), ("area_type", S), ("chargers", F64), ("proportion", F64))
CLEAN_EV_REGISTRATIONS = _schema(
    ("release_id", S), ("region_ons", S), ("quarter", D), ("fuel_type", S), ("vehicles", F64)
)
REGION_CLOSURE = _schema(("ancestor_ons", S), ("descendant_ons", S))
FILTERED_HIERARCHY = _schema(
    ("region_ons", S), ("region_name", S), ("parent", S), ("depth", I32),
    *[(f"level{i}", S) for i in range(1, 7)],
)
CELLS_QUARANTINE = _schema(("path", S), ("reason", S))
