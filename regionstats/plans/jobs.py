"""Runnable jobs: each reads the stored tables under ``data_dir`` and returns its result.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` so a
scheduler, a notebook or a test can run it the same way. Jobs that store
tables (models, histories, the ledger) write under the folder that the Spark
setting ``spark.regionstats.store`` names, where the next run finds them.
Without it each run takes a fresh folder of the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionstats.plans import (
    backfill, cleaning, closure_updates, corrections, forecast, landing, measures, models, published, quarters, releases,
)
from regionstats.functions import file_name
from regionstats.schemas import LANDING_PAGES
from regionstats.session import new_store
from regionstats.sources import landed, links, lookups, workbook
from regionstats.sources.store import TableStore, kept, scratch
from regionstats.sources.tables import read_table
from regionstats.streaming import alerts, ingest

STORE_SETTING = "spark.regionstats.store"


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_lookup")


def _closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.region_closure(_lookup(spark, data_dir))


def _chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chargers")


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ev_registrations")


# Hierarchy models.

def region_closure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestor/descendant pairs of the stored region lookup."""
    return _closure(spark, data_dir)


def filtered_hierarchy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region dimension with depth and level columns, walked by names."""
    return models.filtered_hierarchy(_lookup(spark, data_dir))


def chargers_atomic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finest-grain rows of the stored charger table."""
    return models.chargers_atomic(_chargers(spark, data_dir), _closure(spark, data_dir))


def evs_atomic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finest-grain rows of the stored vehicle table."""
    return models.evs_atomic(_registrations(spark, data_dir), _closure(spark, data_dir))


def hierarchy_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup lines that break the hierarchy: repeats, orphans, cycles, missing and mismatched names."""
    return models.hierarchy_anomalies(_lookup(spark, data_dir))


# Measures.

def _rolled_chargers(spark: SparkSession, data_dir: str, closure: DataFrame | None = None) -> DataFrame:
    closure = closure if closure is not None else _closure(spark, data_dir)
    return measures.rollup_chargers(models.chargers_atomic(_chargers(spark, data_dir), closure), closure)


def _rolled_vehicles(spark: SparkSession, data_dir: str, closure: DataFrame | None = None) -> DataFrame:
    closure = closure if closure is not None else _closure(spark, data_dir)
    return measures.rollup_vehicles(models.evs_atomic(_registrations(spark, data_dir), closure), closure)


def rollup_chargers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger totals at every level of the hierarchy."""
    return _rolled_chargers(spark, data_dir)


def rollup_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle totals by fuel at every level of the hierarchy."""
    return _rolled_vehicles(spark, data_dir)


def vehicles_share_of_parent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's plug-in vehicles as a share of its parent's, per quarter and fuel."""
    closure = _closure(spark, data_dir)
    return measures.vehicles_share_of_parent(_rolled_vehicles(spark, data_dir, closure), _lookup(spark, data_dir))


def fast_share_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fast devices by region and quarter."""
    return measures.fast_share_by_region(_rolled_chargers(spark, data_dir))


def charger_growth_multiple_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of each region's charger total, first to latest quarter."""
    return measures.charger_growth_multiple(_rolled_chargers(spark, data_dir))


def align_chargers_to_vehicle_quarters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger rows restricted to quarters the vehicle data covers."""
    return measures.align_chargers_to_vehicle_quarters(_chargers(spark, data_dir), _registrations(spark, data_dir))


def _vehicles_per_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    closure = _closure(spark, data_dir)
    return measures.vehicles_per_charger(
        _rolled_vehicles(spark, data_dir, closure), _rolled_chargers(spark, data_dir, closure)
    )


def vehicles_per_charger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per charging device by region and calendar quarter."""
    return _vehicles_per_charger(spark, data_dir)


def compare_neighbouring_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per charger of each region beside the others under the same parent."""
    return measures.compare_neighbouring_regions(_vehicles_per_charger(spark, data_dir), _lookup(spark, data_dir))


def stalled_rollouts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a region gained vehicles but no chargers."""
    return measures.stalled_rollouts(_vehicles_per_charger(spark, data_dir))


def regional_disparity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly chargers are spread over the regions under each parent, measured against vehicles."""
    return measures.regional_disparity(_vehicles_per_charger(spark, data_dir), _lookup(spark, data_dir))


def suspect_charger_figures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger figures that look like reporting errors."""
    return measures.suspect_charger_figures(_chargers(spark, data_dir))


def forecast_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of every region forecast for the coming year, and for the past year as a test."""
    return forecast.forecast_vehicles(_rolled_vehicles(spark, data_dir), _registrations(spark, data_dir))


def rank_regions_by_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest and lowest vehicles-per-charger regions per quarter."""
    return measures.rank_regions_by_ratio(_vehicles_per_charger(spark, data_dir), k=5)


def drilldown_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger totals by the first three named hierarchy levels."""
    lookup = _lookup(spark, data_dir)
    closure = models.region_closure(lookup)
    atomic = models.chargers_atomic(_chargers(spark, data_dir), closure)
    return measures.drilldown_totals(atomic, models.filtered_hierarchy(lookup), n=3)


def coverage_gap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each removed charger row the kept descendants fail to cover."""
    closure = _closure(spark, data_dir)
    chargers = _chargers(spark, data_dir)
    return measures.coverage_gap(chargers, models.chargers_atomic(chargers, closure), closure)


def additive_charger_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported chargers less those of the regions directly below, so figures of all levels add up."""
    return measures.additive_charger_totals(_chargers(spark, data_dir), _closure(spark, data_dir))


# Cleaning.

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def clean_chargers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, fast and other devices by region and quarter, from every charger workbook."""
    return cleaning.clean_chargers(_cells(spark, data_dir))


def clean_chargers_per_100k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per 100,000 people by region and quarter, from every charger workbook."""
    return cleaning.clean_chargers_per_100k(_cells(spark, data_dir))


def clean_devices_speeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by speed band and month with shares."""
    return cleaning.clean_devices_speeds(_cells(spark, data_dir))


def clean_devices_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by location type and month with shares."""
    return cleaning.clean_devices_locations(_cells(spark, data_dir))


def clean_urban_rural_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by rural-urban class and quarter with shares."""
    return cleaning.clean_urban_rural(_cells(spark, data_dir))


def clean_ev_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles by region, quarter end and fuel, from every vehicle workbook."""
    return cleaning.clean_ev_registrations(_cells(spark, data_dir))


def rapid_share_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rapid devices and their share, first to latest month, per charger release."""
    return measures.rapid_share_shift(cleaning.clean_devices_speeds(_cells(spark, data_dir)))


# Releases and the ledger.

def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "processed_files")


def _store(spark: SparkSession, name: str) -> TableStore:
    lasting = spark.conf.get(STORE_SETTING, None)
    return TableStore(spark, f"{lasting.rstrip('/')}/{name}" if lasting else new_store(spark, name))


def release_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods each decoded workbook covers."""
    return releases.release_coverage(_cells(spark, data_dir))


def unprocessed_releases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release ids in the landing cells that the ledger does not hold yet."""
    return releases.unprocessed_releases(_cells(spark, data_dir), _ledger(spark, data_dir))


def suppressed_cell_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppression and unavailability markers per workbook sheet."""
    return releases.suppressed_cell_counts(_cells(spark, data_dir))


def validate_workbook_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing sheets and bad header cells of every charger and vehicle workbook, kept as a quarantine table."""
    with scratch(spark, "layout-steps"):
        return releases.quarantine_failures(_store(spark, "layout"), _cells(spark, data_dir))


def merge_chargers_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every charger release merged into a stored current history, newest release winning.

    Workbooks with a wrong layout are quarantined instead.
    """
    store, cells = _store(spark, "history"), _cells(spark, data_dir)
    with scratch(spark, "history-steps"):
        return releases.merge_chargers_history(store, releases.valid_cells(cells, releases.quarantine_failures(store, cells)))


def merge_vehicles_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle release merged into a stored current history, newest release winning."""
    return releases.merge_vehicles_history(_store(spark, "history"), _cells(spark, data_dir))


def vehicles_per_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plug-in vehicles per 1,000 people, from the stored histories of both kinds of workbook."""
    chargers, vehicles = merge_chargers_history_job(spark, data_dir), merge_vehicles_history_job(spark, data_dir)
    return measures.vehicles_per_head(vehicles, chargers, cleaning.clean_chargers_per_100k(_cells(spark, data_dir)))


def charger_figures_as_published_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every charger figure ever published, with the releases that brought and replaced it."""
    store, cells = _store(spark, "published"), _cells(spark, data_dir)
    with scratch(spark, "published-steps"):
        return published.publish_figures(store, releases.valid_cells(cells, releases.quarantine_failures(store, cells)))


def load_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load charger workbooks that are new or whose content changed since the last run; what changed in each."""
    store, cells = _store(spark, "deliveries"), _cells(spark, data_dir)
    with scratch(spark, "delivery-steps"):
        valid = releases.valid_cells(cells, releases.quarantine_failures(store, cells))
        return kept(corrections.load_delivery(store, valid), "delivery-report")


def release_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger figures each release revised relative to the one before it."""
    return releases.release_revisions(_cells(spark, data_dir))


def commit_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the release ids not yet in the ledger and return the whole ledger."""
    store = _store(spark, "ledger")
    releases.seed_ledger(store, _ledger(spark, data_dir))
    new = releases.unprocessed_releases(_cells(spark, data_dir), store.read(releases.LEDGER))
    return releases.commit_release(store, new)


def build_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the four hierarchy models; rows stored per model."""
    return releases.build_models(
        _store(spark, "models"), _chargers(spark, data_dir), _registrations(spark, data_dir), _lookup(spark, data_dir)
    )


def refresh_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh over the landing cells; the release ids it recorded."""
    store = _store(spark, "refresh")
    releases.seed_ledger(store, _ledger(spark, data_dir))
    return releases.refresh_release(store, _cells(spark, data_dir), _lookup(spark, data_dir))


def refresh_from_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From newly landed files to finished models in one run; the rows of every table written."""
    store = _store(spark, "landing")
    releases.seed_ledger(store, _ledger(spark, data_dir))
    return landing.refresh_from_landing(
        store, read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "landed_lookups"),
        _lookup(spark, data_dir), _chargers(spark, data_dir), _registrations(spark, data_dir),
    )


def backfill_releases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all releases at once, each by a run of its own; rows loaded and still current for each."""
    with scratch(spark, "backfill-steps"):
        return kept(backfill.backfill_releases(_store(spark, "backfill"), _cells(spark, data_dir)), "backfilled-releases")


def update_region_closure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored closure up to the landed lookup files; the pairs added and removed."""
    files = read_table(spark, data_dir, "landed_lookups")
    there = not files.where(file_name("path") == lookups.LOOKUP_FILE).isEmpty()
    with scratch(spark, "closure-steps"):
        landed_lines = lookups.landed_lookup_lines(files) if there else None
        return kept(closure_updates.update_region_closure(_store(spark, "closure"), _lookup(spark, data_dir), landed_lines), "closure-changes")


def update_atomic_quarters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the quarters of the atomic tables that the latest workbooks changed; rows before and after."""
    return quarters.update_atomic_quarters(
        _store(spark, "quarters"), _cells(spark, data_dir), _chargers(spark, data_dir), _registrations(spark, data_dir), _lookup(spark, data_dir)
    )


# Sources.

def list_landed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed spreadsheet files (``*.ods``) with size and arrival time."""
    return landed.list_landed_files(read_table(spark, data_dir, "landed_files"), "*.ods")


def read_workbook_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every landed spreadsheet; unreadable files give no rows.

    The files are decoded once into a stored table; the unreadable ones are
    kept as a quarantine table with their path and reason.
    """
    store = _store(spark, "workbooks")
    files = workbook.spreadsheet_files(read_table(spark, data_dir, "landed_files"))
    store.replace("decoded", workbook.decode_workbooks(files))
    decoded = store.read("decoded")
    store.replace("quarantine", decoded.where("error IS NOT NULL").selectExpr("path", "error AS reason"))
    return workbook.decoded_cells(decoded)


def extract_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every real hyperlink of the release pages, in document order."""
    return links.extract_links(read_table(spark, data_dir, "landing_pages"))


def discover_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each release page's workbook link, its kind and release id."""
    return links.discover_release(links.extract_links(read_table(spark, data_dir, "landing_pages")))


# Streaming.

def ingest_new_releases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed-file listing once through the ingest; the files it ingested."""
    store = _store(spark, "ingest")
    releases.seed_ledger(store, _ledger(spark, data_dir))
    stream = ingest.listing_stream(spark, f"{data_dir}/landed_files.parquet")
    return ingest.ingest_new_releases(stream, store, f"{store.root}/_checkpoint")


def alert_new_releases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the release pages once; one alert for every release not loaded yet."""
    store = _store(spark, "alerts")
    pages = ingest.listing_stream(spark, f"{data_dir}/landing_pages.parquet", LANDING_PAGES)
    return alerts.alert_new_releases(pages, _ledger(spark, data_dir), f"{store.root}/alerts", f"{store.root}/_checkpoint")
