"""From landed files and pages to models, alerts and quarter-wise tables."""

from __future__ import annotations

import datetime as dt

from regionstats.plans import jobs, landing, measures, models, quarters, releases
from regionstats.schemas import CHARGERS, LANDED_FILES, LANDING_PAGES, REGION_LOOKUP
from regionstats.session import new_store
from regionstats.sources.lookups import landed_lookup_lines
from regionstats.sources.store import TableStore
from regionstats.sources.tables import read_table
from regionstats.streaming import alerts, ingest

# A made-up lookup file: quoted names with a comma and a line break, a missing value and a repeated line.
LOOKUP_CSV = b'parent_ons,region_ons,region_name,parent\r\n,K,Kingdom,\r\nK,E,"East, far",Kingdom\r\nK,W,"West\r\nside",Kingdom\r\n,K,Kingdom,\r\n'


def test_lookup_lines(spark):
    when = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame([(f"landing/a/{name}", when, 1, bytearray(data)) for name, data in
                                   [("region_lookup.csv", LOOKUP_CSV), ("region_lookup_old.csv", LOOKUP_CSV), ("x/region_lookup.csv", b"")]], LANDED_FILES)
    kingdom = ("K", "Kingdom", None, None)
    assert sorted(map(tuple, landed_lookup_lines(files).collect()), key=str) == sorted(
        [kingdom, kingdom, ("E", "East, far", "Kingdom", "K"), ("W", "West\r\nside", "Kingdom", "K")], key=str)


def test_landed_files_become_models(spark, sf0001):
    """The first run fills all tables; the second finds nothing new and writes nothing."""
    store = TableStore(spark, new_store(spark, "landing-test"))
    ledger = read_table(spark, sf0001, "processed_files")
    releases.seed_ledger(store, ledger)
    inputs = [read_table(spark, sf0001, t) for t in ("landed_files", "landed_lookups", "region_lookup", "chargers", "ev_registrations")]
    rows = {r.table_name: r.rows for r in landing.refresh_from_landing(store, *inputs).collect()}
    assert {"chargers", "ev_registrations", "region_lookup", *releases.MODEL_NAMES, releases.LEDGER} <= set(rows)
    assert all(store.read(table).count() == n > 0 for table, n in rows.items())
    assert rows[releases.LEDGER] > ledger.count() and store.read(landing.QUARANTINE).count() > 0
    versions = {table: store.versions(table) for table in [*rows, landing.QUARANTINE]}
    assert landing.refresh_from_landing(store, *inputs).count() == 0
    assert {table: store.versions(table) for table in versions} == versions


def test_quarters_equal_a_full_rebuild(spark, sf0001):
    store = TableStore(spark, new_store(spark, "quarters-test"))
    cells, chargers, vehicles, lookup = (read_table(spark, sf0001, t) for t in ("sheet_cells", "chargers", "ev_registrations", "region_lookup"))
    changes = quarters.update_atomic_quarters(store, cells, chargers, vehicles, lookup).collect()
    assert {r.model for r in changes} == {"chargers_atomic", "evs_atomic"} and all(r.old_rows or r.new_rows for r in changes)
    _, latest = releases.usable_workbooks(cells)
    closure = models.region_closure(lookup)
    for kind, (table, columns, clean, atomic) in quarters.ATOMIC.items():
        rebuilt = atomic(clean(cells.where(cells.path == latest[kind][0])), closure)
        stored = quarters.read_quarters(store, table, columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, rebuilt.collect()))
    assert quarters.update_atomic_quarters(store, cells, chargers, vehicles, lookup).count() == 0


def test_alerts_come_once(spark, tmp_path):
    """Invented pages: two link one release, one links a loaded release, one links none."""
    link = '<a href="https://x.test/media/{}/{}">Data</a>'.format
    pages = [link("new1", "evci9001_1.ods"), link("new1", "evci9001_1.ods"), link("old1", "evci9001_0.ods"), "<p>none</p>", link("new1", "veh0142.ods")]
    ledger = spark.createDataFrame([("old1",)], "filename string")
    folders = f"{tmp_path}/alerts", f"{tmp_path}/checkpoint"
    for i, html in enumerate(pages):
        spark.createDataFrame([(i, "u", html)], LANDING_PAGES).write.mode("append").parquet(f"{tmp_path}/pages")
        if i != 1:
            found = alerts.alert_new_releases(ingest.listing_stream(spark, f"{tmp_path}/pages", LANDING_PAGES), ledger, *folders).collect()
    assert sorted((r.release_id, r.kind) for r in found) == [("new1", "chargers"), ("new1", "vehicles")]


def test_additive_totals(spark):
    """E doesn't report in the second quarter, so its area lies directly below the kingdom."""
    lookup = spark.createDataFrame([("K", "K", None, None), ("E", "E", "K", "K"), ("E1", "E1", "E", "E"), ("W", "W", "K", "K")], REGION_LOOKUP)
    q1, q2 = dt.date(2023, 1, 1), dt.date(2023, 4, 1)
    figures = [("K", q1, 100.0), ("K", q1, 90.0), ("E", q1, 60.0), ("E1", q1, 25.0), ("W", q1, 50.0), ("K", q2, 10.0), ("E", q2, None), ("E1", q2, 4.0), ("X", q2, 1.0), (None, q2, 5.0)]
    chargers = spark.createDataFrame([(code, None, q, n, None, None) for code, q, n in figures], CHARGERS)
    rows = measures.additive_charger_totals(chargers, models.region_closure(lookup)).collect()
    assert {(r.region_ons, r.quarter): (r.reported, r.regions_below, r.remainder) for r in rows} == {
        ("K", q1): (100.0, 2, -10.0), ("E", q1): (60.0, 1, 35.0), ("E1", q1): (25.0, 0, 25.0), ("W", q1): (50.0, 0, 50.0),
        ("K", q2): (10.0, 1, 6.0), ("E1", q2): (4.0, 0, 4.0), ("X", q2): (1.0, 0, 1.0),
    }


def test_jobs_run_over_odd_rows(spark, data_root):
    for job in (jobs.additive_charger_totals_job, jobs.alert_new_releases_job, jobs.refresh_from_landing_job, jobs.update_atomic_quarters_job):
        assert job(spark, f"{data_root}/odd").count() > 0
