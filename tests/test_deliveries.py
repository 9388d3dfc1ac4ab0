"""Corrected workbooks, published figures, forecasts and checks of figures, on small invented tables."""

from __future__ import annotations

import datetime as dt

import pytest
from cells import cells_df

from regionstats.plans import corrections, forecast, measures, published, releases
from regionstats.schemas import CHARGERS, EV_REGISTRATIONS, REGION_LOOKUP
from regionstats.session import new_store
from regionstats.sources.store import TableStore

HEADER = ["Local authority / region code", "Local authority / region name"]


def _workbook(release: str, quarters: list[str], figures: dict[str, list]) -> list[tuple]:
    """Sheets of all and of fast devices; one of each region's devices is fast."""
    path = f"landing/{release}/evci9001_{release}.ods"
    lines = [[code, f"Area {code}", *values] for code, values in figures.items()]
    fast = [[code, name, *[None if v is None else 1 for v in values]] for code, name, *values in lines]
    return [(path, sheet, [["Title"], ["Note"], [*HEADER, *quarters], *rows]) for sheet, rows in (("1a", lines), ("1b", fast))]


FIRST = _workbook("r1", ["Jan-23"], {"A": [10], "B": [5], "C": [7]})
SECOND = _workbook("r2", ["Jan-23", "Apr-23"], {"A": [10, 12], "B": [6, 8]})
THIRD = _workbook("r3", ["Apr-23", "Jul-23"], {"A": [12, 15], "B": [9, None]})


def _history(store):
    return {(r.region_ons, str(r.quarter)[5:7]): (r.all_chargers, r.release_id) for r in store.read(corrections.HISTORY).collect()}


def test_only_corrected_workbooks_are_merged_again(spark):
    """The correction changes a figure, drops region A from January, so the older release's row shows again, and adds D."""
    store = TableStore(spark, new_store(spark, "corrections"))
    first = cells_df(spark, *FIRST, *SECOND)
    report = corrections.load_delivery(store, first.unionByName(first.limit(3))).collect()
    assert len(report) == 2 and not any(r.corrected for r in report)
    assert _history(store)["A", "01"] == (10.0, "r2") and _history(store)["C", "01"] == (7.0, "r1")
    versions = store.versions(corrections.HISTORY)
    assert not any(r.corrected for r in corrections.load_delivery(store, first.repartition(4)).collect())
    assert store.versions(corrections.HISTORY) == versions

    corrected = _workbook("r2", ["Jan-23", "Apr-23"], {"D": [10, 12], "B": [6, 9]})
    second = cells_df(spark, *FIRST, *corrected)
    report = {r.release_id: tuple(r)[2:] for r in corrections.load_delivery(store, second).collect()}
    # In each sheet D's code and name differ; in 1a also B's later figure.
    assert report == {"r1": (False, 0, 0), "r2": (True, 5, 3)}
    whole = releases.merge_chargers_history(TableStore(spark, new_store(spark, "whole")), second)
    assert _history(store) == {(r.region_ons, str(r.quarter)[5:7]): (r.all_chargers, r.release_id) for r in whole.collect()}
    assert _history(store)["A", "01"] == (10.0, "r1") and ("A", "04") not in _history(store)


def test_a_delivery_is_read_once(spark):
    """Cells can be costly to read or to derive, so each passes a single time, whether it is loaded or known already."""
    store = TableStore(spark, new_store(spark, "read-once"))
    cells = cells_df(spark, *FIRST, *SECOND)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    delivery = cells.mapInArrow(counted, cells.schema)
    for times in (1, 2):
        assert corrections.load_delivery(store, delivery).count() == 2
        assert seen.value == times * cells.count()


def _rows(figures):
    return {(r.region_ons, str(r.quarter)[5:7], r.from_release, r.until_release, r.all_chargers) for r in figures.collect()}


def test_published_figures_in_any_order(spark):
    expected = {
        ("A", "01", "r1", None, 10.0), ("B", "01", "r1", "r2", 5.0), ("B", "01", "r2", None, 6.0), ("C", "01", "r1", None, 7.0),
        ("A", "04", "r2", None, 12.0), ("B", "04", "r2", "r3", 8.0), ("B", "04", "r3", None, 9.0), ("A", "07", "r3", None, 15.0), ("B", "07", "r3", None, None),
    }
    every = cells_df(spark, *FIRST, *SECOND, *THIRD)
    store = TableStore(spark, new_store(spark, "published"))
    published.publish_figures(store, cells_df(spark, *FIRST))
    published.publish_figures(store, cells_df(spark, *SECOND))
    assert _rows(published.publish_figures(store, cells_df(spark, *THIRD))) == expected
    assert _rows(published.publish_figures(store, every)) == expected and store.versions(published.FIGURES) == [1, 2, 3]

    late = TableStore(spark, new_store(spark, "published-late"))
    published.publish_figures(late, cells_df(spark, *FIRST, *THIRD))
    with pytest.raises(ValueError, match="r2"):
        published.publish_figures(late, cells_df(spark, *SECOND))
    figures = published.publish_figures(late, every)
    assert _rows(figures) == expected
    order = releases.release_order(releases.release_coverage(every), releases.CHARGERS)
    standing = {(r.region_ons, str(r.quarter)[5:7]): r.all_chargers for r in published.figures_after(figures, order, "r2").collect()}
    assert standing == {("A", "01"): 10.0, ("B", "01"): 6.0, ("C", "01"): 7.0, ("A", "04"): 12.0, ("B", "04"): 8.0}


Q = [dt.date(2021 + i // 4, 3 * (i % 4) + 1, 1) for i in range(12)]


def test_forecasts_carry_the_trend_on(spark):
    """Region A grows by 10 a quarter, B shrinks to nothing, C has a single early figure and D only a late one."""
    rows = [("A", q, "Battery", 100.0 + 10 * i) for i, q in enumerate(Q)] + [("B", q, "Battery", max(0.0, 35.0 - 5 * i)) for i, q in enumerate(Q[:8])]
    rows += [("C", Q[2], "Battery", 4.0), ("D", Q[11], "Battery", 9.0), ("D", Q[10], "Battery", None)]
    rolled = spark.createDataFrame(rows, EV_REGISTRATIONS)
    found = {(r.part, r.region_ons, r.quarter): (r.forecast, r.actual) for r in forecast.forecast_vehicles(rolled, rolled).collect()}
    assert len(found) == 4 * 7
    assert found["test", "A", dt.date(2023, 3, 31)] == pytest.approx((180.0, 180.0))
    assert found["future", "A", dt.date(2024, 12, 31)][0] == pytest.approx(250.0) and found["future", "A", dt.date(2024, 12, 31)][1] is None
    assert found["test", "B", dt.date(2023, 12, 31)] == (0.0, None)
    assert found["future", "C", dt.date(2024, 3, 31)] == (4.0, None) and found["future", "D", dt.date(2024, 3, 31)] == (9.0, None)
    assert forecast.forecast_vehicles(rolled.limit(0), rolled.limit(0)).count() == 0


def test_forecasts_beat_the_latest_figure(spark, sf0001):
    from regionstats.plans import jobs

    rows = [r for r in jobs.forecast_vehicles_job(spark, sf0001).collect() if r.part == "test" and r.actual is not None]
    start = min(r.quarter for r in rows)
    latest = {}
    for r in sorted(jobs.rollup_vehicles_job(spark, sf0001).groupBy("region_ons", "quarter").sum("vehicles").collect(), key=lambda r: r.quarter):
        if r.quarter < start and r[2] is not None:
            latest[r.region_ons] = r[2]
    assert sum(abs(r.forecast - r.actual) for r in rows) < sum(abs(latest[r.region_ons] - r.actual) for r in rows)


def test_misplaced_chargers(spark):
    lookup = spark.createDataFrame([("A", "A", "P", "P"), ("A", "A", "P", "P"), ("B", "B", "P", "P"), ("B", "B", "S", "S"), ("N", "N", None, None)], REGION_LOOKUP)
    figures = [("A", Q[0], 50.0, 9.0), ("B", Q[0], 50.0, 1.0), ("A", Q[4], 10.0, 6.0), ("B", Q[4], 10.0, 4.0), ("A", Q[5], 10.0, 0.0), ("B", Q[5], None, 4.0), ("N", Q[0], 1.0, 1.0)]
    ratios = spark.createDataFrame(figures, "region_ons string, quarter date, vehicles double, chargers double")
    found = {(r.parent_ons, r.quarter): tuple(r)[2:] for r in measures.regional_disparity(ratios, lookup).collect()}
    assert found["P", Q[0]] == (2, pytest.approx(0.4), None) and found["P", Q[4]] == (2, pytest.approx(0.1), pytest.approx(-0.3))
    assert found["P", Q[5]] == (1, None, None) and found["S", Q[0]] == (1, 0.0, None) and len(found) == 5


def test_suspect_figures(spark):
    """Figures with gaps, a repeated row and a row without a code."""
    a = [("A", 10.0, 1.0), ("A", None, 2.0), ("A", 21.0, 9.0), ("A", 10.0, 2.0), ("A", 4.0, 5.0), ("A", 9.0, None)]
    rows = [(code, code, q, every, fast, None) for q, (code, every, fast) in zip(Q, a)] + [("A", "A", Q[0], 9.0, None, None), (None, "X", Q[0], 1.0, 5.0, None)]
    found = {tuple(r)[1:] for r in measures.suspect_charger_figures(spark.createDataFrame(rows, CHARGERS)).collect()}
    assert found == {
        (Q[2], "all_chargers", "too high", 21.0, 10.0, 10.0), (Q[4], "all_chargers", "too low", 4.0, 10.0, 9.0),
        (Q[2], "fast_chargers", "too high", 9.0, 2.0, 2.0), (Q[3], "fast_chargers", "too low", 2.0, 9.0, 5.0), (Q[4], "fast_chargers", "fast above all", 5.0, 2.0, None),
    }


def test_vehicles_for_each_thousand_people(spark):
    """100 devices at 50 for each 100,000 people are 200,000 people."""
    vehicles = spark.createDataFrame([("A", dt.date(2021, 3, 31), "Battery", 300.0), ("A", dt.date(2021, 3, 31), "Hybrid", 100.0), ("B", dt.date(2021, 3, 31), "Hybrid", 1.0)], EV_REGISTRATIONS)
    columns = "release_id string, region_ons string, quarter date, all_chargers double"
    history = spark.createDataFrame([("r1", "A", Q[0], 100.0), ("r1", "B", Q[0], 0.0)], columns)
    rates = spark.createDataFrame([("r1", "A", Q[0], 50.0), ("r2", "A", Q[0], 1.0), ("r1", "B", Q[0], 0.0)], columns)
    assert [tuple(r) for r in measures.vehicles_per_head(vehicles, history, rates).collect()] == [("A", Q[0], 400.0, 200_000.0, 2.0)]
