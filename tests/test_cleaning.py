"""Cleaning jobs on small hand-built workbooks (cell tables)."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cells import Date, cells_df, d
from regionstats.operators import cells as cell_operators
from regionstats.plans import cleaning
from regionstats.sources.tables import read_table

BOOK = "landing/r1/evci9001_202310.ods"
TITLE = ["Table", None]
NOTE = ["Notes apply", None]
CODE, NAME = "Local authority / region code", "Local authority / region name"


def _rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_chargers_join_patch_and_remainder(spark):
    all_sheet = [TITLE, NOTE,
                 [CODE, NAME, "Jan-23", "Apr-23 [Note 2]", "Jul-23"],
                 ["E4", "Portsmouth [Note 3]", 30, 35, "[x]"],
                 ["W0", " Wales\n", 20, 20, 25]]
    fast_sheet = [TITLE, NOTE,
                  [CODE, NAME, "Jan-23 (25kW+)", "Apr-23 (25kW+) [Note 2]", "July-23 (25kW+)"],
                  ["E4", "Portsmouth", 6, 70, 8]]
    cells = cells_df(spark, (BOOK, "1a", all_sheet), (BOOK, "1b", fast_sheet), (BOOK, "1a", all_sheet))
    got = _rows(cleaning.clean_chargers(cells),
                "release_id", "region_ons", "region_name", "quarter", "all_chargers", "fast_chargers", "other_chargers")
    assert got == Counter({
        ("r1", "E4", "Portsmouth", d("2023-01-01"), 30.0, 6.0, 24.0): 1,
        ("r1", "E4", "Portsmouth", d("2023-04-01"), 35.0, 7.0, 28.0): 1,
        ("r1", "E4", "Portsmouth", d("2023-07-01"), None, 8.0, None): 1,
        ("r1", "W0", "Wales", d("2023-01-01"), 20.0, None, None): 1,
        ("r1", "W0", "Wales", d("2023-04-01"), 20.0, None, None): 1,
        ("r1", "W0", "Wales", d("2023-07-01"), 25.0, None, None): 1,
    })


def test_clean_chargers_fan_out_and_null_codes(spark):
    all_sheet = [TITLE, NOTE, [CODE, NAME, "Jan-23"], [None, "Unknown", 5], ["E4", "P", 9]]
    fast_sheet = [TITLE, NOTE, [CODE, NAME, "Jan-23"], [None, "Unknown", 1], ["E4", "P", 2], ["E4", "P", 3]]
    cells = cells_df(spark, (BOOK, "1a", all_sheet), (BOOK, "1b", fast_sheet))
    got = _rows(cleaning.clean_chargers(cells), "region_ons", "all_chargers", "fast_chargers")
    assert got == Counter({(None, 5.0, 1.0): 1, ("E4", 9.0, 2.0): 1, ("E4", 9.0, 3.0): 1})


def test_clean_chargers_per_100k_rounds_before_and_after(spark):
    code = CODE + " [Note 5]"
    all_sheet = [TITLE, NOTE, [code, NAME, "Apr-23"], ["E4", "Portsmouth", 10.004]]
    fast_sheet = [TITLE, NOTE, [CODE, NAME, "Apr-23 (25kW+)"], ["E4", "Portsmouth", 2.006]]
    cells = cells_df(spark, (BOOK, "2a", all_sheet), (BOOK, "2b", fast_sheet))
    got = _rows(cleaning.clean_chargers_per_100k(cells), "all_chargers", "fast_chargers", "other_chargers")
    assert got == Counter({(10.0, 2.01, 7.99): 1})


def test_unparseable_period_header_fails(spark):
    all_sheet = [TITLE, NOTE, [CODE, NAME, "Quarter 1"], ["E4", "P", 1]]
    cells = cells_df(spark, (BOOK, "1a", all_sheet), (BOOK, "1b", all_sheet))
    with pytest.raises(PySparkException):
        cleaning.clean_chargers(cells).collect()


def test_devices_speeds_shares(spark):
    header = ["Year [Note 1]", "Month", "3kW", "8kW", "50kW", "150kW", "Total", "Revised"]
    filler = [[2015 + i, "Annual", 100] for i in range(7)]
    grid = [["Table 4"], ["Notes"], [None], header, *filler,
            [2023, "July [Note 2]", 50, 30, 15, 5, 100],
            [2023, "October", 1, 2, "[x]", 0, 3],
            [2024, "January", 0, 0, 0, 0, 0]]
    got = _rows(cleaning.clean_devices_speeds(cells_df(spark, (BOOK, "4", grid))), "date", "speed", "chargers", "proportion")
    assert got == Counter({
        (d("2023-07-01"), "Slow", 50.0, 0.5): 1, (d("2023-07-01"), "Fast", 30.0, 0.3): 1,
        (d("2023-07-01"), "Rapid", 15.0, 0.15): 1, (d("2023-07-01"), "Ultra rapid", 5.0, 0.05): 1,
        (d("2023-10-01"), "Slow", 1.0, 0.333): 1, (d("2023-10-01"), "Fast", 2.0, 0.667): 1,
        (d("2023-10-01"), "Rapid", None, None): 1, (d("2023-10-01"), "Ultra rapid", 0.0, 0.0): 1,
        (d("2024-01-01"), "Slow", 0.0, None): 1, (d("2024-01-01"), "Fast", 0.0, None): 1,
        (d("2024-01-01"), "Rapid", 0.0, None): 1, (d("2024-01-01"), "Ultra rapid", 0.0, None): 1,
    })


def test_devices_locations_ignores_total(spark):
    grid = [["Table 5"], ["Notes"], [None], ["Year", "Month", "On street", "Destination", "En-route", "Other", "Total"],
            [2023, "July [Note 1]", 40, 40, 10, 10, 999]]
    got = _rows(cleaning.clean_devices_locations(cells_df(spark, (BOOK, "5", grid))), "date", "location", "proportion")
    assert got == Counter({
        (d("2023-07-01"), "on street", 0.4): 1, (d("2023-07-01"), "destination", 0.4): 1,
        (d("2023-07-01"), "en-route", 0.1): 1, (d("2023-07-01"), "other", 0.1): 1,
    })


def test_urban_rural_labels_dates_and_last_row(spark):
    grid = [["Table 6a"], ["Notes"], [None],
            ["Rural urban classification", Date("2023-07-01"), "Oct-23 [Note 1]"],
            ["Rural village", 20, 1],
            ["Total charging devices in rural areas", 20, 1],
            ["Total charging devices in urban areas [Note 3]", 55, 2],
            ["Unknown classification", 5, None],
            ["Total", 80, 4]]
    got = _rows(cleaning.clean_urban_rural(cells_df(spark, (BOOK, "6a", grid))), "date", "area_type", "chargers", "proportion")
    assert got == Counter({
        (d("2023-07-01"), "Rural village", 20.0, 0.2): 1, (d("2023-07-01"), "Rural", 20.0, 0.2): 1,
        (d("2023-07-01"), "Urban", 55.0, 0.55): 1, (d("2023-07-01"), "Unknown", 5.0, 0.05): 1,
        (d("2023-10-01"), "Rural village", 1.0, 0.25): 1, (d("2023-10-01"), "Rural", 1.0, 0.25): 1,
        (d("2023-10-01"), "Urban", 2.0, 0.5): 1, (d("2023-10-01"), "Unknown", None, None): 1,
    })


def test_ev_registrations_filters_sums_and_cutoff(spark):
    head = ["Units", "ONS Sort", "BodyType", "ONS Geography", "Fuel", "ONS Code", "Keepership", "2020 Q1", "2019 Q4", "2019 Q3"]
    body = [
        ["n", 1, "Cars", "g", "BATTERY ELECTRIC", "E2", "PRIVATE", 10, 8, 5],
        ["n", 1, "Cars", "g", "BATTERY ELECTRIC", "E2", "COMPANY", 4, "[c]", 1],
        ["n", 1, None, "g", "BATTERY ELECTRIC", "E2", "PRIVATE", 1, 1, 1],
        ["n", 1, "Cars", "g", "PLUG-IN HYBRID", "E2", "PRIVATE", "[c]", 2, 1],
        ["n", 1, "Total", "g", "BATTERY ELECTRIC", "E2", "PRIVATE", 99, 99, 99],
        ["n", 1, "Cars", "g", "Total", "E2", "PRIVATE", 99, 99, 99],
        ["n", 1, "Cars", "g", "BATTERY ELECTRIC", "E2", "Total", 99, 99, 99],
        ["n", 1, "Cars", "g", "BATTERY ELECTRIC", "[z]", "PRIVATE", 99, 99, 99],
        ["n", 1, "Cars", "g", "BATTERY ELECTRIC", None, "PRIVATE", 99, 99, 99],
    ]
    grid = [["VEH0142"], ["Units"], [None], ["Source"], head, *body]
    cells = cells_df(spark, ("landing/v1/veh0142.ods", "VEH0142", grid))
    got = _rows(cleaning.clean_ev_registrations(cells), "release_id", "region_ons", "quarter", "fuel_type", "vehicles")
    assert got == Counter({
        ("v1", "E2", d("2019-12-31"), "Battery electric", 9.0): 1,
        ("v1", "E2", d("2020-03-31"), "Battery electric", 15.0): 1,
        ("v1", "E2", d("2019-12-31"), "Plug-in hybrid", 2.0): 1,
        ("v1", "E2", d("2020-03-31"), "Plug-in hybrid", 0.0): 1,
    })


def test_stray_space_in_vehicle_headers_changes_nothing(spark, sf0001):
    """``Fuel `` with a trailing space, made up for the test, still names the fuel column."""
    cells = read_table(spark, sf0001, "sheet_cells").where("sheet = 'VEH0142'")
    spaced = cells.withColumn("value", F.when((F.col("row_idx") == 5) & (F.col("value") == "Fuel"), "Fuel ").otherwise(F.col("value")))
    rows = Counter(map(tuple, cleaning.clean_ev_registrations(cells).collect()))
    assert rows and rows == Counter(map(tuple, cleaning.clean_ev_registrations(spaced).collect()))


def test_vehicle_cells_are_spread_over_tasks_of_a_fixed_size(spark, sf0001, monkeypatch):
    cells = read_table(spark, sf0001, "sheet_cells")
    at_once = Counter(map(tuple, cleaning.clean_ev_registrations(cells).collect()))
    monkeypatch.setattr(cell_operators, "TASK_CELLS", 2000)
    assert at_once and at_once == Counter(map(tuple, cleaning.clean_ev_registrations(cells.unionByName(cells)).collect()))


def test_vehicle_cells_are_read_in_small_parts(spark, tmp_path, monkeypatch):
    """A task sorts what it reads, so a task gets one of these files and not as many as fit into Spark's usual split."""
    grid = [["VEH0142"], ["Units"], [None], ["Source"], ["Units", "ONS Sort", "BodyType", "ONS Geography", "Fuel", "ONS Code", "Keepership", "2020 Q1"]]
    cells_df(spark, ("landing/v1/veh0142.ods", "VEH0142", grid)).repartition(24).write.parquet(str(tmp_path / "cells"))
    monkeypatch.setattr(cell_operators, "READ_BYTES", 1 << 20)
    try:
        cleaning.clean_ev_registrations(spark.read.parquet(str(tmp_path / "cells")))
        assert spark.read.parquet(str(tmp_path / "cells")).rdd.getNumPartitions() >= 20
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
