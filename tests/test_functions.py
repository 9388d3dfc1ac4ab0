"""Scalar functions against hand-derived cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from regionstats import functions as fn


def _apply(spark, func, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(func("v")).collect()]


def test_to_number(spark):
    got = _apply(spark, fn.to_number, ["12", "1e3", "[x]", "1,234", "1d", "NaN", " 14", "7 ", "-2.5E-1", ".5", None])
    assert got == [12.0, 1000.0, None, None, None, None, 14.0, 7.0, -0.25, 0.5, None]


def test_strip_trailing_note(spark):
    got = _apply(spark, fn.strip_trailing_note, ["A [Note 1]", "A [Note 1] [Note 2]", "A [note 1]", "Loxor ", "B [Note 3]\n"])
    assert got == ["A", "A [Note 1]", "A [note 1]", "Loxor", "B"]


def test_strip_brackets_and_parentheses(spark):
    assert _apply(spark, fn.strip_brackets, ["A [x] B [y]", "[Note 1] Rural "]) == ["A  B", "Rural"]
    assert _apply(spark, fn.strip_parentheses, ["Oct-23 (50kW+)", "Jan-20 (25kW+) x"]) == ["Oct-23", "Jan-20  x"]


def test_strip_whitespace_is_unicode_aware(spark):
    assert _apply(spark, fn.strip_whitespace, ["　 a b \n", "\t\x1fc\x85"]) == ["a b", "c"]


def test_repair_and_parse_month_labels(spark):
    assert _apply(spark, fn.repair_month_label, ["Sept-23", "July-23", "Oct-2023", "Jan-20"]) == [
        "Sep-23", "Jul-23", "Oct023", "Jan-20"]
    got = _apply(spark, fn.parse_month_label, ["Jan-68", "Jan-69", "oct-19", "Sep-23", None])
    assert got == [dt.date(2068, 1, 1), dt.date(1969, 1, 1), dt.date(2019, 10, 1), dt.date(2023, 9, 1), None]


@pytest.mark.parametrize("bad", ["junk", "Oct023", "Sept-23"])
def test_bad_month_label_raises(spark, bad):
    with pytest.raises(PySparkException):
        _apply(spark, fn.parse_month_label, [bad])


def test_month_year_and_quarter_end(spark):
    assert _apply(spark, fn.parse_month_year, ["July 2023", "january 2020"]) == [dt.date(2023, 7, 1), dt.date(2020, 1, 1)]
    assert _apply(spark, fn.parse_quarter_end, ["2019 Q4", "2020 Q1"]) == [dt.date(2019, 12, 31), dt.date(2020, 3, 31)]
    with pytest.raises(PySparkException):
        _apply(spark, fn.parse_quarter_end, ["2020-Q1"])


def test_capitalize_first(spark):
    assert _apply(spark, fn.capitalize_first, ["PLUG-IN HYBRID (DIESEL)", "battery electric"]) == [
        "Plug-in hybrid (diesel)", "Battery electric"]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(fn.round_half_even("v", 2)).collect()] == [0.12, 1.01, 2.5, None]
    assert [r[0] for r in df.select(fn.round_half_even("v", 0)).collect()] == [0.0, 1.0, 2.0, None]


def test_release_id_and_file_name(spark):
    paths = ["https://example.org/media/abc123/evci9001_x.ods", "landing/r1/veh0142.ods", "plain.ods"]
    assert _apply(spark, fn.release_id, paths) == ["abc123", "r1", None]
    assert _apply(spark, fn.file_name, paths) == ["evci9001_x.ods", "veh0142.ods", "plain.ods"]


def test_quarter_bounds(spark):
    df = spark.createDataFrame([(dt.date(2023, 5, 1),), (dt.date(2019, 12, 31),)], "v date")
    assert [r[0] for r in df.select(fn.quarter_start("v")).collect()] == [dt.date(2023, 4, 1), dt.date(2019, 10, 1)]
    assert [r[0] for r in df.select(fn.quarter_end("v")).collect()] == [dt.date(2023, 6, 30), dt.date(2019, 12, 31)]
