"""Measures on small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from regionstats.plans import measures, models
from regionstats.schemas import CHARGERS, EV_REGISTRATIONS, REGION_LOOKUP

# An invented kingdom: two countries, one of them with two areas.
LOOKUP = [("K", "Kingdom", None, None), ("E", "East", "Kingdom", "K"), ("W", "West", "Kingdom", "K"), ("E1", "One", "East", "E"), ("E2", "Two", "East", "E")]
Q = [dt.date(2023, 1, 1), dt.date(2023, 4, 1), dt.date(2023, 7, 1), dt.date(2023, 10, 1)]


def _rolled(spark):
    """The east's own row is covered by its areas; its 50 chargers must not count beside their 40."""
    lookup = spark.createDataFrame(LOOKUP, REGION_LOOKUP)
    closure = models.region_closure(lookup)
    chargers = spark.createDataFrame(
        [("E", "East", Q[0], 50.0, 9.0, 41.0), ("E1", "One", Q[0], 30.0, 6.0, 24.0), ("E2", "Two", Q[0], 10.0, 2.0, 8.0), ("W", "West", Q[0], 20.0, None, None)], CHARGERS
    )
    vehicles = spark.createDataFrame(
        [("E1", dt.date(2023, 3, 31), "Battery", 60.0), ("E1", dt.date(2023, 3, 31), "Hybrid", 30.0), ("W", dt.date(2023, 3, 31), "Battery", 10.0)], EV_REGISTRATIONS
    )
    rolled = measures.rollup_chargers(models.chargers_atomic(chargers, closure), closure)
    return lookup, rolled, measures.rollup_vehicles(models.evs_atomic(vehicles, closure), closure)


def test_rollups_and_ratios(spark):
    lookup, chargers, vehicles = _rolled(spark)
    assert {r.region_ons: r.all_chargers for r in chargers.collect()} == {"K": 60.0, "E": 40.0, "W": 20.0, "E1": 30.0, "E2": 10.0}
    assert {(r.region_ons, r.fuel_type): r.vehicles for r in vehicles.collect()} == {
        ("K", "Battery"): 70.0, ("K", "Hybrid"): 30.0, ("E", "Battery"): 60.0, ("E", "Hybrid"): 30.0,
        ("E1", "Battery"): 60.0, ("E1", "Hybrid"): 30.0, ("W", "Battery"): 10.0,
    }
    shares = {r.region_ons: r.fast_share for r in measures.fast_share_by_region(chargers).collect()}
    assert shares["E"] == 0.2 and shares["W"] is None
    ratios = measures.vehicles_per_charger(vehicles, chargers)
    assert {r.region_ons: r.vehicles_per_charger for r in ratios.collect()} == {"K": 100 / 60, "E": 2.25, "E1": 3.0, "W": 0.5}
    ranked = {(r.side, r.region_ons): r.ratio_rank for r in measures.rank_regions_by_ratio(ratios, 1).collect()}
    assert ranked == {("highest", "E1"): 1, ("lowest", "W"): 1}
    of_parent = {(r.region_ons, r.fuel_type): r for r in measures.vehicles_share_of_parent(vehicles, lookup).collect()}
    assert set(of_parent) == {("E", "Battery"), ("E", "Hybrid"), ("W", "Battery"), ("E1", "Battery"), ("E1", "Hybrid")}
    beside = {r.region_ons: r for r in measures.compare_neighbouring_regions(ratios, lookup).collect()}
    assert set(beside) == {"E", "W", "E1"}
    assert (beside["E"].regions, beside["E"].group_rank, beside["E"].group_median) == (2, 2, 1.375)
    assert beside["E1"].times_median == 1.0 and beside["W"].group_rank == 1


def test_growth_and_stalled_spells(spark):
    rows = [("A", Q[0], 10.0, 5.0), ("A", Q[1], 20.0, 5.0), ("A", Q[2], 30.0, 4.0), ("A", Q[3], 40.0, 8.0), ("B", Q[0], 1.0, 1.0), ("B", Q[2], 2.0, 1.0), ("C", Q[0], None, 1.0), ("C", Q[1], 3.0, 1.0)]
    found = measures.stalled_rollouts(spark.createDataFrame(rows, "region_ons string, quarter date, vehicles double, chargers double")).collect()
    assert [tuple(r) for r in found] == [("A", Q[1], Q[2], 2, 20.0, -1.0)]
    rolled = spark.createDataFrame([("A", Q[0], None), ("A", Q[1], 4.0), ("A", Q[3], 10.0)], "region_ons string, quarter date, all_chargers double")
    grown = measures.charger_growth_multiple(rolled).first()
    assert (grown.first_quarter, grown.last_quarter, grown.multiple) == (Q[1], Q[3], 2.5)
