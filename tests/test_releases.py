"""Ledger, history merges and the refresh: idempotence and recovery."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regionstats.plans import releases
from regionstats.schemas import PROCESSED_FILES
from regionstats.session import new_store
from regionstats.sources.store import TableStore
from regionstats.sources.tables import read_table


def _store(spark, name):
    return TableStore(spark, new_store(spark, name))


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "release_id string")


def test_commit_release_once_and_rerun(spark):
    store = _store(spark, "ledger-test")
    releases.seed_ledger(store, spark.createDataFrame([("r1", dt.datetime(2024, 1, 1))], PROCESSED_FILES))
    after = releases.commit_release(store, _ids(spark, "r1", "r2", "r2", None))
    rows = {r.filename: r.processed_at for r in after.collect()}
    assert set(rows) == {"r1", "r2"} and rows["r1"] == dt.datetime(2024, 1, 1)
    versions = store.versions(releases.LEDGER)
    again = releases.commit_release(store, _ids(spark, "r1", "r2"))
    assert store.versions(releases.LEDGER) == versions
    assert sorted(r.filename for r in again.collect()) == ["r1", "r2"]


def test_store_keeps_previous_version_after_failed_write(spark):
    store = _store(spark, "store-test")
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    bad = spark.createDataFrame([("a",)], "x string").selectExpr("raise_error('boom') AS x")
    with pytest.raises(Exception):
        store.replace("t", bad)
    assert [r.x for r in store.read("t").collect()] == [1]


def test_merge_history_one_by_one_equals_all_at_once(spark, sf0001):
    cells = read_table(spark, sf0001, "sheet_cells")
    together = _store(spark, "merge-all")
    all_at_once = releases.merge_vehicles_history(together, cells)
    coverage = releases.release_coverage(cells).where("kind = 'vehicles'").orderBy("last_period", "release_id")
    ordered = [r.release_id for r in coverage.select("release_id", "last_period").distinct()
               .orderBy("last_period", "release_id").collect()]
    stepwise = _store(spark, "merge-steps")
    for rid in ordered:
        releases.merge_vehicles_history(stepwise, cells.where(f"path LIKE 'landing/{rid}/%'"))
    key = ["region_ons", "quarter", "fuel_type", "vehicles", "release_id"]
    one_by_one = sorted(tuple(r) for r in stepwise.read("vehicles_history").select(*key).collect())
    assert one_by_one == sorted(tuple(r) for r in all_at_once.select(*key).collect())
    versions = together.versions("vehicles_history")
    releases.merge_vehicles_history(together, cells)
    assert together.versions("vehicles_history") == versions


def test_refresh_skips_when_nothing_new_and_keeps_ledger_on_failure(spark, sf0001):
    cells = read_table(spark, sf0001, "sheet_cells")
    lookup = read_table(spark, sf0001, "region_lookup")
    store = _store(spark, "refresh-test")
    releases.seed_ledger(store, read_table(spark, sf0001, "processed_files"))
    before = sorted(r.filename for r in store.read(releases.LEDGER).collect())

    # A lookup whose parent codes fail to compute, made up to force the model build to fail.
    @F.udf("string")
    def unreadable(code):
        raise ValueError("lookup unreadable")

    broken = lookup.withColumn("parent_ons", unreadable("parent_ons"))
    with pytest.raises(Exception):
        releases.refresh_release(store, cells, broken)
    assert sorted(r.filename for r in store.read(releases.LEDGER).collect()) == before

    recorded = sorted(r.release_id for r in releases.refresh_release(store, cells, lookup).collect())
    assert recorded and set(recorded).isdisjoint(before)
    assert sorted(r.filename for r in store.read(releases.LEDGER).collect()) == sorted(before + recorded)
    assert store.exists("chargers_atomic") and store.exists("evs_atomic")
    assert releases.refresh_release(store, cells, lookup).count() == 0


def test_lookup_csv_replaces_stored_lookup_only_when_present(spark, tmp_path):
    store = _store(spark, "lookup-test")
    stored = spark.createDataFrame([("K0", "Kingdom", None, None)], "region_ons string, region_name string, parent string, parent_ons string")
    missing = f"{tmp_path}/region_lookup.csv"
    assert [r.region_ons for r in releases.current_lookup(store, stored, missing).collect()] == ["K0"]
    with open(missing, "w") as out:
        out.write("region_ons,region_name,parent,parent_ons\nK0,Kingdom,,\nE0,England,Kingdom,K0\n")
    got = sorted((r.region_ons, r.parent_ons) for r in releases.current_lookup(store, stored, missing).collect())
    assert got == [("E0", "K0"), ("K0", None)]
    assert sorted(r.region_ons for r in releases.current_lookup(store, stored, None).collect()) == ["E0", "K0"]


def test_store_writes_again_after_a_failed_write(spark):
    store = _store(spark, "store-retry")

    # A column that fails while the table is written, made up for the test.
    @F.udf("int")
    def failing(x):
        raise ValueError("write interrupted")

    with pytest.raises(Exception):
        store.replace("t", spark.range(3).select(failing("id").alias("x")))
    assert store.read("t") is None
    store.replace("t", spark.createDataFrame([(5,)], "x int"))
    assert [r.x for r in store.read("t").collect()] == [5]


def test_refresh_with_nothing_new_writes_nothing(spark, sf0001):
    cells = read_table(spark, sf0001, "sheet_cells")
    lookup = read_table(spark, sf0001, "region_lookup")
    store = _store(spark, "refresh-idle")
    everything = releases.candidate_releases(cells).select(
        F.col("release_id").alias("filename"), F.current_timestamp().alias("processed_at")
    )
    releases.seed_ledger(store, everything)
    assert releases.refresh_release(store, cells, lookup).count() == 0
    assert not store.exists("layout_quarantine") and not store.exists("refresh_cells")
    assert not store.exists("chargers") and store.versions(releases.LEDGER) == [1]


def test_refresh_keeps_tables_of_a_kind_without_valid_workbook(spark, sf0001):
    """Charger sheets moved down one row (made up for the test) fail the layout check and leave the charger tables alone."""
    cells = read_table(spark, sf0001, "sheet_cells")
    lookup = read_table(spark, sf0001, "region_lookup")
    store = _store(spark, "refresh-invalid")
    assert releases.refresh_release(store, cells, lookup).count() == 2
    before = store.versions("chargers"), store.read("chargers_atomic").count()
    moved = cells.withColumn("row_idx", F.when(F.col("sheet") == "1a", F.col("row_idx") + 1).otherwise(F.col("row_idx")))
    renamed = moved.withColumn("path", F.regexp_replace("path", "^landing/", "landing/again-"))
    recorded = releases.refresh_release(store, renamed, lookup).collect()
    assert len(recorded) == 1 and recorded[0].release_id.startswith("again-")
    assert (store.versions("chargers"), store.read("chargers_atomic").count()) == before
    assert store.read("layout_quarantine").count() > 0
