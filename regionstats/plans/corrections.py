"""Deliveries of charger workbooks, where a known workbook may come again with corrected content.

A lasting record holds each loaded workbook's fingerprint, cells and cleaned
rows. Only workbooks whose fingerprint is new are cleaned, and only regions and
quarters that they list, now or before, are merged again. The record of
workbooks is replaced last: after a failure the next run repeats the merge.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionstats.functions import is_charger_workbook, release_id
from regionstats.operators.cells import ROW_KEY, distinct_cells
from regionstats.operators.history import newest_per_key
from regionstats.plans import releases
from regionstats.schemas import SHEET_CELLS
from regionstats.sources.store import TableStore, materialize, release, write_counted

WORKBOOKS, HISTORY = "loaded_workbooks", "chargers_history"
WORKBOOKS_SCHEMA = "path string, release_id string, last_period date, fingerprint string, load string"
HISTORY_SCHEMA = (
    "region_ons string, quarter date, region_name string, all_chargers double, fast_chargers double, other_chargers double, release_id string"
)
_CELLS_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SHEET_CELLS) + ", load string"


def _content(*columns: str) -> Column:
    """Hash of columns in which a missing value differs from an empty one."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit("")))])


def fingerprints(cells: DataFrame) -> DataFrame:
    """``path, fingerprint`` of each workbook: equal for equal cells, whatever their order. ``cells`` has each cell once."""
    columns = ["sheet", "row_idx", "col_idx", "value_type", "value"]
    hashed = cells.select("path", _content(*columns).alias("a"), _content(*reversed(columns)).alias("b"))
    return hashed.groupBy("path").agg(F.concat_ws("-", F.count(F.lit(1)), F.hex(F.bit_xor("a")), F.hex(F.bit_xor("b"))).alias("fingerprint"))


def _changed_cells(recorded: DataFrame, corrected: DataFrame) -> DataFrame:
    """``path, corrected_cells``: cells that differ between two loads of a workbook, or that only one has."""
    both = recorded.join(corrected.select("path", F.explode(F.array("load", "known_load")).alias("load")), ["path", "load"])
    content = _content("value_type", "value")
    compared = both.groupBy("path", "sheet", "row_idx", "col_idx").agg(
        ((F.count(F.lit(1)) == 1) | (F.min(content) != F.max(content))).alias("differs")
    )
    return compared.groupBy("path").agg(F.count_if("differs").alias("corrected_cells"))


def _changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """``release_id, changed_rows``: rows of the history whose figure for all chargers is another one than before.

    Repeated rows of a region and quarter are compared in order of their figures.
    """
    key = ["release_id", "region_ons", "quarter", "region_name"]
    tagged = before.withColumn("new", F.lit(False)).unionByName(after.withColumn("new", F.lit(True)))
    figures = F.struct("all_chargers")
    compared = tagged.groupBy(*key).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("new") == new, figures))).alias(name) for name, new in (("old", False), ("now", True))
    ])
    differ = F.filter("now", lambda figure, i: ~figure.eqNullSafe(F.get("old", i)))
    return compared.groupBy("release_id").agg(F.sum(F.size(differ)).alias("changed_rows"))


def load_delivery(store: TableStore, cells: DataFrame) -> DataFrame:
    """Merge the charger workbooks of a delivery that are new or corrected into the stored history.

    ``cells`` has all charger workbooks of each release that it has any of.
    Returns one row per workbook of the delivery: ``path, release_id,
    corrected`` (it was loaded before with other content), ``corrected_cells``
    and ``changed_rows``, the rows of the history from its release that now have
    another figure. A delivery without changes writes nothing to the store.
    """
    spark = store.spark
    # Written once without repeats: a delivery can be a small part of a large table, or costly to derive.
    # Rows of sheets meet in one task first, so their cells are sorted once.
    delivered, _ = materialize(distinct_cells(cells.where(is_charger_workbook("path")).repartition(*ROW_KEY)), "delivered-cells")
    known = store.read(WORKBOOKS, WORKBOOKS_SCHEMA)
    old = known.select("path", F.col("fingerprint").alias("known_fingerprint"), F.col("load").alias("known_load"))
    periods = releases.release_coverage(delivered).select("path", "last_period")
    load = uuid.uuid4().hex
    given, _ = materialize(
        fingerprints(delivered).join(periods, "path").join(old, "path", "left").select(
            "path", release_id("path").alias("release_id"), "last_period", "fingerprint", F.lit(load).alias("load"), "known_load",
            F.coalesce(F.col("fingerprint") != F.col("known_fingerprint"), F.lit(False)).alias("corrected"),
        ), "delivered-workbooks",
    )
    to_load = given.where("corrected or known_load is null").select("release_id").distinct()
    if to_load.isEmpty():
        release(delivered)
        nothing = F.lit(0).cast("long")
        return given.select("path", "release_id", "corrected", nothing.alias("corrected_cells"), nothing.alias("changed_rows"))

    # Each load adds a folder to both records; rows of superseded loads are left out when reading.
    write_counted(releases.of_releases(delivered, to_load).select(*SHEET_CELLS.names), f"{store.root}/loaded_cells/load={load}")
    release(delivered)
    recorded = spark.read.schema(_CELLS_SCHEMA).parquet(f"{store.root}/loaded_cells")
    own = recorded.where(F.col("load") == load).drop("load")
    write_counted(releases._charger_rows(own), f"{store.root}/loaded_rows/load={load}")
    rows = spark.read.schema(f"{HISTORY_SCHEMA}, load string").parquet(f"{store.root}/loaded_rows")

    workbooks, _ = materialize(
        known.join(to_load, "release_id", "left_anti").unionByName(
            given.join(to_load, "release_id", "left_semi").select(*known.columns)
        ), "workbooks",
    )
    order = workbooks.groupBy("release_id", "load").agg(F.max("last_period").alias("last_period"))
    superseded = known.join(to_load, "release_id", "left_semi").select("release_id", "load").distinct()
    listed = rows.where(F.col("load") == load).unionByName(rows.join(superseded, ["release_id", "load"], "left_semi").select(*rows.columns))
    touched, _ = materialize(listed.select(F.col("region_ons").alias("r"), F.col("quarter").alias("q")).distinct(), "touched-keys")
    same_key = (F.col("region_ons") == F.col("r")) & F.col("quarter").eqNullSafe(F.col("q"))
    current = rows.join(order.select("release_id", "load"), ["release_id", "load"], "left_semi").drop("load")
    merged = newest_per_key(current.join(touched, same_key, "left_semi"), order, releases.CHARGER_KEY)
    before = store.read(HISTORY, HISTORY_SCHEMA)
    store.replace(HISTORY, before.join(touched, same_key, "left_anti").unionByName(merged.select(*before.columns)))

    corrected = given.where("corrected")
    cell_counts = _changed_cells(recorded, corrected)
    of_corrected = corrected.select("release_id").distinct()
    row_counts = _changed_rows(*[h.join(of_corrected, "release_id", "left_semi") for h in (before, store.read(HISTORY, HISTORY_SCHEMA))])
    report, _ = materialize(
        given.join(cell_counts, "path", "left").join(row_counts, "release_id", "left").select(
            "path", "release_id", "corrected", *[
                F.when(F.col("corrected"), F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in ("corrected_cells", "changed_rows")
            ],
        ), "delivery",
    )
    store.replace(WORKBOOKS, workbooks)
    return report
