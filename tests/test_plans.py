"""Physical plans: Python runs only where Spark has no reader, and nothing funnels into one partition."""

from __future__ import annotations

import pytest

from regionstats.plans import jobs

JVM_ONLY = [
    "chargers_atomic_job", "evs_atomic_job", "rollup_chargers_job", "rollup_vehicles_job",
    "vehicles_per_charger_job", "rank_regions_by_ratio_job", "drilldown_totals_job", "coverage_gap_job",
    "charger_growth_multiple_job", "vehicles_share_of_parent_job", "hierarchy_anomalies_job",
    "clean_chargers_job", "clean_chargers_per_100k_job", "clean_devices_speeds_job",
    "clean_devices_locations_job", "clean_urban_rural_job", "clean_ev_registrations_job",
    "rapid_share_shift_job", "release_coverage_job", "unprocessed_releases_job",
    "suppressed_cell_counts_job", "validate_workbook_layout_job", "release_revisions_job",
    "filtered_hierarchy_job", "align_chargers_to_vehicle_quarters_job",
]
PYTHON_OPERATORS = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_single_partition(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
    assert "SinglePartition" not in plan, plan


def test_decoding_and_links_run_in_python_workers(spark, sf0001):
    assert "MapInArrow" in _plan(jobs.extract_links_job(spark, sf0001))


def test_scans_are_pruned(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # plans show all pushed filters
    plan = _plan(jobs.clean_ev_registrations_job(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "sheet_cells" in line]
    assert scans and all("EqualTo(sheet,VEH0142)" in line for line in scans)
    assert all("value#" in line and "value_type#" not in line for line in scans)
