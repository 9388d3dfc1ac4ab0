"""From landed files to finished models in one run.

New workbooks are decoded and checked first. Only then are tables replaced,
models built over them and the releases recorded, in that order, so a failed
run leaves the ledger as it was and the next run starts over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.functions import file_name, release_id
from regionstats.plans import releases
from regionstats.plans.concurrent import run_all
from regionstats.schemas import CHARGERS, EV_REGISTRATIONS, PROCESSED_FILES, REGION_LOOKUP
from regionstats.sources.lookups import LOOKUP_FILE, landed_lookup_lines
from regionstats.sources.store import TableStore, materialize
from regionstats.sources.workbook import decode_workbooks, decoded_cells, spreadsheet_files, unreadable_files

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = "path string, reason string"
#: Tables made of several releases, where the newest figure of each region and period stays.
MERGED = {"chargers": releases.newest_chargers, "ev_registrations": releases.newest_vehicles}


def quarantine(store: TableStore, failures: DataFrame) -> None:
    """Keep each failing file with its reason once; a rerun over the same files writes nothing."""
    known = store.read(QUARANTINE, QUARANTINE_SCHEMA)
    fresh, found = materialize(failures.join(known, ["path", "reason"], "left_anti"), "new-failures")
    if found:
        store.replace(QUARANTINE, known.unionByName(fresh))


def refresh_from_landing(
    store: TableStore, files: DataFrame, lookup_files: DataFrame, lookup: DataFrame, chargers: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Load every new, valid workbook of ``files``; ``table_name, rows`` for each table written.

    A workbook is new when the store's ledger lacks its release id. Unreadable
    and wrongly laid out workbooks are quarantined. Without a valid new one,
    no table changes and the result is empty. A kind without workbooks keeps
    its tables, as the lookup stays without a landed lookup file: what the
    store holds, or else ``chargers``, ``registrations`` and ``lookup``.
    """
    spark = store.spark
    ledger = store.read(releases.LEDGER, PROCESSED_FILES).select("filename")
    workbooks = spreadsheet_files(files).where(releases.workbook_kind().isNotNull())
    new = workbooks.join(ledger, release_id("path") == F.col("filename"), "left_anti")
    decoded, _ = materialize(decode_workbooks(new), "decoded")
    cells = decoded_cells(decoded)
    failures, _ = materialize(releases.validate_workbook_layout(cells), "layout-failures")
    misplaced = failures.select("path", F.concat_ws(": ", "sheet", "problem").alias("reason"))
    quarantine(store, unreadable_files(decoded).unionByName(misplaced))
    valid = releases.valid_cells(cells, failures)
    loaded, _ = materialize(valid.select("path").distinct(), "loaded-workbooks")
    kinds = {r["kind"] for r in loaded.select(releases.workbook_kind().alias("kind")).distinct().collect()}
    if not kinds:
        return spark.createDataFrame([], "table_name string, rows bigint")

    staged = releases.stage_cells(TableStore(spark, f"{store.root}/staging"), "cells", valid)
    tables = {table: MERGED.get(table, clean)(staged) for kind in sorted(kinds) for table, clean in releases.PUBLISHED_CLEAN_TABLES[kind].items()}
    if not lookup_files.where(file_name("path") == LOOKUP_FILE).isEmpty():
        tables["region_lookup"] = landed_lookup_lines(lookup_files)
    rows = run_all({table: (lambda t=table, df=df: store.replace(t, df)) for table, df in tables.items()})

    given = {"chargers": (chargers, CHARGERS), "ev_registrations": (registrations, EV_REGISTRATIONS), "region_lookup": (lookup, REGION_LOOKUP)}
    current = [store.read(table, schema) if store.exists(table) else table_given for table, (table_given, schema) in given.items()]
    rows |= {r["model"]: r["rows"] for r in releases.build_models(store, *current).collect()}
    rows[releases.LEDGER] = releases.commit_release(store, loaded.select(release_id("path").alias("release_id"))).count()
    return spark.createDataFrame(sorted(rows.items()), "table_name string, rows bigint")
