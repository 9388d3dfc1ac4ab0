"""Atomic tables kept by quarter, of which a new release rewrites only those that changed.

Rows lie in one folder for each run and quarter. A small index names the run
that holds each quarter's current rows; replacing it switches all quarters of
a table at once, and a run that fails before leaves the table as it was.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.plans import cleaning, models, releases
from regionstats.plans.concurrent import run_all
from regionstats.sources.store import TableStore, materialize, write_counted

INDEX = "quarter date, run string"
CHANGES = "model string, quarter date, old_rows bigint, new_rows bigint"
#: For each kind of workbook: the model kept by quarter, its columns, and how cells become its rows.
ATOMIC = {
    releases.CHARGERS: (
        "chargers_atomic", "region_ons string, quarter date, all_chargers double, fast_chargers double",
        cleaning.clean_chargers, models.chargers_atomic,
    ),
    releases.VEHICLES: (
        "evs_atomic", "region_ons string, quarter date, fuel_type string, vehicles double",
        cleaning.clean_ev_registrations, models.evs_atomic,
    ),
}


def read_quarters(store: TableStore, table: str, columns: str) -> DataFrame:
    """All current rows of ``table``. Its index has one row for each calendar quarter, so it is sent to every task."""
    index = store.read(f"{table}__index", INDEX).select(F.col("quarter").alias("_quarter"), F.col("run").alias("_run"))
    rows = store.spark.read.schema(f"{columns}, run string, part date").parquet(f"{store.root}/{table}__rows")
    current = (F.col("run") == F.col("_run")) & F.col("part").eqNullSafe(F.col("_quarter"))
    return rows.join(F.broadcast(index), current, "left_semi").drop("run", "part")


def _in(rows: DataFrame, quarters: DataFrame, how: str) -> DataFrame:
    """``rows`` whose quarter is (``left_semi``) or isn't (``left_anti``) in ``quarters``, a missing one included."""
    listed = F.broadcast(quarters.select(F.col("quarter").alias("_quarter")))
    return rows.join(listed, F.col("quarter").eqNullSafe(F.col("_quarter")), how)


def replace_quarters(store: TableStore, table: str, rows: DataFrame, quarters: DataFrame) -> None:
    """Give the listed ``quarters`` of ``table`` the rows they have in ``rows``; those without any are removed."""
    run = uuid.uuid4().hex
    chosen = _in(rows, quarters, "left_semi")
    write_counted(chosen.withColumn("part", F.col("quarter")), f"{store.root}/{table}__rows/run={run}", ["part"])
    others = _in(store.read(f"{table}__index", INDEX), quarters, "left_anti")
    store.replace(f"{table}__index", others.unionByName(chosen.select("quarter").distinct().withColumn("run", F.lit(run))))


def changed_quarters(old: DataFrame, new: DataFrame) -> DataFrame:
    """``quarter, old_rows, new_rows`` where both tables differ in any column, repeats counted and order ignored."""
    sides = old.withColumns({"old": F.lit(1), "new": F.lit(0)}).unionByName(new.withColumns({"old": F.lit(0), "new": F.lit(1)}))
    rows = sides.groupBy(*old.columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return rows.groupBy("quarter").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"), F.max(F.col("old") != F.col("new")).alias("changed")
    ).where("changed").drop("changed")


def update_atomic_quarters(store: TableStore, cells: DataFrame, chargers: DataFrame, registrations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Bring both atomic tables up to the latest valid workbooks; ``model, quarter, old_rows, new_rows`` of each change.

    The first run starts from ``chargers`` and ``registrations``. Afterwards
    each table equals a full rebuild from its latest workbook, quarters that
    the workbook lacks are gone, and a second run changes nothing. A kind
    without a valid workbook keeps its table.
    """
    spark = store.spark
    closure = models.region_closure(lookup)
    _, latest = releases.usable_workbooks(cells)
    staged = releases.stage_cells(store, "latest_cells", cells.where(F.col("path").isin([path for path, _ in latest.values()])))

    def update(kind: str, stored: DataFrame) -> DataFrame:
        table, columns, clean, atomic = ATOMIC[kind]
        if not store.exists(f"{table}__index"):
            first, _ = materialize(atomic(stored, closure), table)
            replace_quarters(store, table, first, first.select("quarter").distinct())
        if kind not in latest:
            return spark.createDataFrame([], CHANGES)
        new, _ = materialize(atomic(clean(staged), closure), table)
        changes, found = materialize(changed_quarters(read_quarters(store, table, columns), new), "changed-quarters")
        if found:
            replace_quarters(store, table, new, changes)
        return changes.select(F.lit(table).alias("model"), "quarter", "old_rows", "new_rows")

    stored = {releases.CHARGERS: chargers, releases.VEHICLES: registrations}
    found = run_all({kind: functools.partial(update, kind, rows) for kind, rows in stored.items()})
    return found[releases.CHARGERS].unionByName(found[releases.VEHICLES])
