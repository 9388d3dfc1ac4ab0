"""Every job with an SQL statement of its result returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck_connection
from regionstats.plans import cleaning, jobs, measures, published, releases
from regionstats.sources import landed, links

CASES = {
    "align_chargers_to_vehicle_quarters": (
        jobs.align_chargers_to_vehicle_quarters_job, measures.ALIGN_CHARGERS_TO_VEHICLE_QUARTERS_SQL),
    "clean_chargers": (jobs.clean_chargers_job, cleaning.CLEAN_CHARGERS_SQL),
    "clean_chargers_per_100k": (jobs.clean_chargers_per_100k_job, cleaning.CLEAN_CHARGERS_PER_100K_SQL),
    "clean_devices_speeds": (jobs.clean_devices_speeds_job, cleaning.CLEAN_DEVICES_SPEEDS_SQL),
    "clean_devices_locations": (jobs.clean_devices_locations_job, cleaning.CLEAN_DEVICES_LOCATIONS_SQL),
    "clean_urban_rural": (jobs.clean_urban_rural_job, cleaning.CLEAN_URBAN_RURAL_SQL),
    "clean_ev_registrations": (jobs.clean_ev_registrations_job, cleaning.CLEAN_EV_REGISTRATIONS_SQL),
    "rapid_share_shift": (jobs.rapid_share_shift_job, measures.rapid_share_shift_sql(cleaning.CLEAN_DEVICES_SPEEDS_SQL)),
    "release_coverage": (jobs.release_coverage_job, releases.RELEASE_COVERAGE_SQL),
    "unprocessed_releases": (jobs.unprocessed_releases_job, releases.UNPROCESSED_RELEASES_SQL),
    "suppressed_cell_counts": (jobs.suppressed_cell_counts_job, releases.SUPPRESSED_CELL_COUNTS_SQL),
    "validate_workbook_layout": (jobs.validate_workbook_layout_job, releases.VALIDATE_WORKBOOK_LAYOUT_SQL),
    "merge_chargers_history": (jobs.merge_chargers_history_job, releases.MERGE_CHARGERS_HISTORY_SQL),
    "merge_vehicles_history": (jobs.merge_vehicles_history_job, releases.MERGE_VEHICLES_HISTORY_SQL),
    "release_revisions": (jobs.release_revisions_job, releases.RELEASE_REVISIONS_SQL),
    "refresh_release": (jobs.refresh_release_job, releases.REFRESH_RELEASE_SQL),
    "suspect_charger_figures": (jobs.suspect_charger_figures_job, measures.SUSPECT_CHARGER_FIGURES_SQL),
    "vehicles_per_head": (jobs.vehicles_per_head_job, measures.vehicles_per_head_sql(
        releases.MERGE_VEHICLES_HISTORY_SQL, releases.MERGE_CHARGERS_HISTORY_SQL, cleaning.CLEAN_CHARGERS_PER_100K_SQL)),
    "charger_figures_as_published": (jobs.charger_figures_as_published_job, published.CHARGER_FIGURES_AS_PUBLISHED_SQL),
    "list_landed_files": (jobs.list_landed_files_job, landed.LIST_LANDED_FILES_SQL),
    "extract_links": (jobs.extract_links_job, links.EXTRACT_LINKS_SQL),
    "discover_release": (jobs.discover_release_job, links.DISCOVER_RELEASE_SQL),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck, sql) >= 0


@pytest.fixture(scope="module")
def duck_odd(data_root):
    return duck_connection(f"{data_root}/odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, data_root, duck_odd, name):
    """The small copy with NULLs, repeated rows and repeated keys gives the same rows too."""
    job, sql = CASES[name]
    assert_same_rows(job(spark, f"{data_root}/odd"), duck_odd, sql) >= 0
