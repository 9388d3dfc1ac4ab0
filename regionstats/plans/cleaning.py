"""Cleaning jobs: footnoted wide workbook sheets to typed long tables.

Each job reads the cell table of every landed workbook at once and carries
``release_id`` (the folder a workbook landed in), so all releases are cleaned
in one pass; choosing a release to publish is a separate step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.functions import (
    capitalize_first,
    is_charger_workbook,
    is_vehicle_workbook,
    month_start,
    parse_month_label,
    parse_month_year,
    parse_quarter_end,
    release_id,
    repair_month_label,
    round_half_even,
    strip_brackets,
    strip_parentheses,
    strip_trailing_note,
    to_number,
)
from regionstats.functions.text import WHITESPACE_CLASS
from regionstats.operators.cells import chosen_values, sheet_table
from regionstats.operators.tables import left_join_null_safe, not_marked, recode, share_of_total

# Sheet geometry of the charger workbook: header row and first data row per table.
REGION_SHEETS_HEADER_ROW = 3
REGION_SHEETS_FIRST_ROW = 4
SPEEDS_HEADER_ROW, SPEEDS_FIRST_ROW = 4, 12
LOCATIONS_HEADER_ROW, LOCATIONS_FIRST_ROW = 4, 5
URBAN_RURAL_HEADER_ROW, URBAN_RURAL_FIRST_ROW = 4, 5
VEHICLES_HEADER_ROW = 5

# Sheet 4: device counts by speed band, columns 3 to 6 in this order.
SPEED_BANDS = ["Slow", "Fast", "Rapid", "Ultra rapid"]
# Sheet 5: device counts by location type, columns 3 to 6 in this order.
LOCATION_TYPES = ["on street", "destination", "en-route", "other"]
# Sheet 6a: labels of the subtotal rows and their short names.
AREA_TYPE_LABELS = {
    "Total charging devices in rural areas": "Rural",
    "Total charging devices in urban areas": "Urban",
    "Unknown classification": "Unknown",
}
# Vehicle sheet: the identifying columns used, by header text, among the first seven.
VEHICLE_ID_HEADERS = {"body_type": "BodyType", "fuel": "Fuel", "keepership": "Keepership", "code": "ONS Code"}
VEHICLE_ID_COLUMNS = 7
# Vehicle rows dropped: unknown geography and the total rows of each breakdown.
VEHICLE_MARKERS = {"code": "[z]", "body_type": "Total", "fuel": "Total", "keepership": "Total"}
# ISO date text as written for date cells.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# Vehicle figures are kept from this quarter on.
VEHICLES_FROM = dt.date(2019, 10, 1)
# A known reporting error: fast devices in Portsmouth for April 2023 were 7.
PATCH_REGION_TEXT = "Portsmouth"
PATCH_QUARTER = dt.date(2023, 4, 1)
PATCH_FAST_CHARGERS = 7.0


def _region_sheets(cells: DataFrame, all_sheet: str, fast_sheet: str) -> DataFrame:
    """Long rows of a sheet pair; each header's quarter is parsed once per workbook column.

    Spark pushes each side's sheet filter into its own scan, so the two sheets
    are read separately, each scan reading only its sheet.
    """
    quarter = F.when(F.col("sheet") == all_sheet, _all_quarter("header")).otherwise(_fast_quarter("header"))
    return sheet_table(
        cells, [all_sheet, fast_sheet], REGION_SHEETS_HEADER_ROW, REGION_SHEETS_FIRST_ROW,
        path_filter=is_charger_workbook("path"),
        ids_by_position={"code": 1, "name": 2},
        first_value_col=3,
        header_values={"quarter": quarter},
    )


def _all_quarter(header: str):
    return parse_month_label(strip_trailing_note(header))


def _all_side(t: DataFrame, measure: str, rounded: bool) -> DataFrame:
    value = to_number("value")
    if rounded:
        value = round_half_even(value, 2)
    return t.select(
        "path",
        F.col("code").alias("region_ons"),
        strip_trailing_note("name").alias("region_name"),
        "quarter",
        value.alias(measure),
    )


def _fast_quarter(header: str):
    return parse_month_label(repair_month_label(strip_parentheses(strip_trailing_note(header))))


def _join_all_and_fast(all_side: DataFrame, fast_side: DataFrame, rounded: bool) -> DataFrame:
    joined = left_join_null_safe(all_side, fast_side, ["path", "region_ons", "quarter"])
    other = F.col("all_chargers") - F.col("fast_chargers")
    if rounded:
        other = round_half_even(other, 2)
    return joined.select(
        release_id("path").alias("release_id"),
        "region_ons", "region_name", "quarter", "all_chargers", "fast_chargers",
        other.alias("other_chargers"),
    )


def clean_chargers(cells: DataFrame) -> DataFrame:
    """All, fast and other devices by region and quarter from sheets 1a and 1b of every charger workbook."""
    t = _region_sheets(cells, "1a", "1b")
    all_side = _all_side(t.where(F.col("sheet") == "1a"), "all_chargers", rounded=False)
    fast = t.where(F.col("sheet") == "1b")
    quarter = F.col("quarter")
    patched = F.when(
        strip_trailing_note("name").contains(PATCH_REGION_TEXT) & (quarter == F.lit(PATCH_QUARTER)),
        F.lit(PATCH_FAST_CHARGERS),
    ).otherwise(to_number("value"))
    fast_side = fast.select(
        "path", F.col("code").alias("region_ons"), quarter.alias("quarter"), patched.alias("fast_chargers")
    )
    return _join_all_and_fast(all_side, fast_side, rounded=False)


def clean_chargers_per_100k(cells: DataFrame) -> DataFrame:
    """The same per 100,000 people from sheets 2a and 2b, rounded to 2 places, without the patch."""
    t = _region_sheets(cells, "2a", "2b")
    all_side = _all_side(t.where(F.col("sheet") == "2a"), "all_chargers", rounded=True)
    fast_side = t.where(F.col("sheet") == "2b").select(
        "path", F.col("code").alias("region_ons"), "quarter",
        round_half_even(to_number("value"), 2).alias("fast_chargers"),
    )
    return _join_all_and_fast(all_side, fast_side, rounded=True)


def _collapse_runs(c):
    return F.regexp_replace(c, WHITESPACE_CLASS + "+", " ")


def _category_by_position(names: list[str], first_col: int):
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.col("col_idx") - (first_col - 1))


def _with_share(rows: DataFrame, category: str) -> DataFrame:
    shared = share_of_total(rows, ["path", "date"], "chargers", scale=3)
    return shared.select(release_id("path").alias("release_id"), "date", category, "chargers", "proportion")


def clean_devices_speeds(cells: DataFrame) -> DataFrame:
    """Devices by speed band and month, with each band's share of the month's total."""
    t = sheet_table(
        cells, ["4"], SPEEDS_HEADER_ROW, SPEEDS_FIRST_ROW,
        path_filter=is_charger_workbook("path"),
        ids_by_position={"year": 1, "month": 2},
        first_value_col=3, last_value_col=3 + len(SPEED_BANDS) - 1,
    )
    label = _collapse_runs(F.concat(_collapse_runs(strip_brackets("month")), F.lit(" "), F.col("year")))
    rows = t.select(
        "path",
        parse_month_year(label).alias("date"),
        _category_by_position(SPEED_BANDS, 3).alias("speed"),
        to_number("value").alias("chargers"),
    )
    return _with_share(rows, "speed")


def clean_devices_locations(cells: DataFrame) -> DataFrame:
    """Devices by location type and month, with each type's share of the month's total."""
    t = sheet_table(
        cells, ["5"], LOCATIONS_HEADER_ROW, LOCATIONS_FIRST_ROW,
        path_filter=is_charger_workbook("path"),
        ids_by_position={"year": 1, "month": 2},
        first_value_col=3, last_value_col=3 + len(LOCATION_TYPES) - 1,
    )
    label = _collapse_runs(F.concat(strip_brackets("month"), F.lit(" "), F.col("year")))
    rows = t.select(
        "path",
        parse_month_year(label).alias("date"),
        _category_by_position(LOCATION_TYPES, 3).alias("location"),
        to_number("value").alias("chargers"),
    )
    return _with_share(rows, "location")


def clean_urban_rural(cells: DataFrame) -> DataFrame:
    """Devices by rural-urban class and quarter, with each class's share of the quarter's total.

    The share's denominator includes the subtotal rows, as published.
    """
    # A date-typed header is a date; so is an untyped header whose text is exactly an ISO date.
    is_date = (F.col("header_type") == "date") | (
        F.col("header_type").isNull() & F.col("header").rlike(ISO_DATE_PATTERN)
    )
    date = F.when(is_date, month_start(F.to_date(F.col("header")))).otherwise(
        parse_month_label(strip_brackets("header"))
    )
    t = sheet_table(
        cells, ["6a"], URBAN_RURAL_HEADER_ROW, URBAN_RURAL_FIRST_ROW,
        path_filter=is_charger_workbook("path"),
        ids_by_position={"label": 1},
        first_value_col=2,
        drop_trailing_rows=1,
        header_values={"date": date},
    )
    rows = t.select(
        "path",
        "date",
        recode(strip_brackets("label"), AREA_TYPE_LABELS).alias("area_type"),
        to_number("value").alias("chargers"),
    )
    return _with_share(rows, "area_type")


def clean_ev_registrations(cells: DataFrame) -> DataFrame:
    """Vehicles by region, quarter end and fuel from every vehicle workbook, totals removed.

    Only cells of wanted rows and quarters are shuffled. Rows are summed per
    release, region, quarter and fuel with map-side partial aggregation, so
    even a region holding a large share of the rows reaches the shuffle as one
    partial row per task.
    """
    t = chosen_values(
        cells, "VEH0142", VEHICLES_HEADER_ROW,
        path_filter=is_vehicle_workbook("path"),
        id_columns=VEHICLE_ID_COLUMNS, ids_by_header=VEHICLE_ID_HEADERS,
        keep_rows=not_marked(VEHICLE_MARKERS) & F.col("code").isNotNull() & F.col("fuel").isNotNull(),
        header_values={"quarter": parse_quarter_end("header")},
        keep_columns=F.col("quarter") >= F.lit(VEHICLES_FROM),
    )
    rows = t.select(
        release_id("path").alias("release_id"),
        F.col("code").alias("region_ons"),
        "quarter",
        capitalize_first("fuel").alias("fuel_type"),
        to_number("value").alias("vehicles"),
    )
    return rows.groupBy("release_id", "region_ons", "quarter", "fuel_type").agg(
        F.coalesce(F.sum("vehicles"), F.lit(0.0)).alias("vehicles")
    )


# Independent statements of the cleaning jobs in SQL (DuckDB dialect) over a view named
# sheet_cells. Small text helpers below only spell out the same expression each time.
_SQL_WS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def sql_trim(e: str) -> str:
    return f"regexp_replace({e}, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def sql_note(e: str) -> str:
    return sql_trim(f"regexp_replace({e}, '{_SQL_WS}*\\[Note \\p{{Nd}}+\\]\\n?$', '')")


def sql_brackets(e: str) -> str:
    return sql_trim(f"regexp_replace({e}, '\\[.*?\\]', '', 'g')")


def sql_parens(e: str) -> str:
    return sql_trim(f"regexp_replace({e}, '\\(.*?\\)', '', 'g')")


def sql_collapse(e: str) -> str:
    return f"regexp_replace({e}, '{_SQL_WS}+', ' ', 'g')"


def sql_num(e: str) -> str:
    pattern = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    return (
        f"CASE WHEN regexp_matches({e}, '{pattern}') "
        f"THEN CAST(regexp_replace({e}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def sql_month(e: str) -> str:
    return f"CAST(try_strptime({e}, '%b-%y') AS DATE)"


def sql_month_year(e: str) -> str:
    return f"CAST(try_strptime({e}, '%B %Y') AS DATE)"


def sql_release(e: str) -> str:
    return f"string_split({e}, '/')[-2]"


def sql_cells(sheets: str, file_text: str) -> str:
    return (
        "SELECT DISTINCT path, sheet, row_idx, col_idx, value_type, value FROM sheet_cells "
        f"WHERE sheet IN ({sheets}) AND contains(string_split(path, '/')[-1], '{file_text}')"
    )


def _sql_region_pair(all_sheet: str, fast_sheet: str, rounded: bool, patched: bool) -> str:
    def measure(e: str) -> str:
        return f"round_even({e}, 2)" if rounded else e

    fast = measure(sql_num("value"))
    if patched:
        fast = (
            f"CASE WHEN contains({sql_note('name')}, 'Portsmouth') "
            f"AND {sql_month(_fast_label_sql())} = DATE '2023-04-01' THEN 7.0 ELSE {fast} END"
        )
    return f"""
WITH c AS ({sql_cells(f"'{all_sheet}', '{fast_sheet}'", 'evci9001_')}),
h AS (SELECT path, sheet, col_idx, value AS header FROM c WHERE row_idx = 3),
r AS (SELECT path, sheet, row_idx,
             max(CASE WHEN col_idx = 1 THEN value END) AS code,
             max(CASE WHEN col_idx = 2 THEN value END) AS name
      FROM c WHERE row_idx >= 4 GROUP BY path, sheet, row_idx),
v AS (SELECT c.path, c.sheet, c.value, h.header, r.code, r.name
      FROM c JOIN r ON r.path = c.path AND r.sheet = c.sheet AND r.row_idx = c.row_idx
      LEFT JOIN h ON h.path = c.path AND h.sheet = c.sheet AND h.col_idx = c.col_idx
      WHERE c.row_idx >= 4 AND c.col_idx >= 3),
a AS (SELECT path, code AS region_ons, {sql_note('name')} AS region_name,
             {sql_month(sql_note('header'))} AS quarter, {measure(sql_num('value'))} AS all_chargers
      FROM v WHERE sheet = '{all_sheet}'),
b AS (SELECT path, code AS region_ons, {sql_month(_fast_label_sql())} AS quarter, {fast} AS fast_chargers
      FROM v WHERE sheet = '{fast_sheet}')
SELECT {sql_release('a.path')} AS release_id, a.region_ons, a.region_name, a.quarter,
       a.all_chargers, b.fast_chargers, {measure('a.all_chargers - b.fast_chargers')} AS other_chargers
FROM a LEFT JOIN b ON a.path = b.path AND a.region_ons IS NOT DISTINCT FROM b.region_ons
                   AND a.quarter IS NOT DISTINCT FROM b.quarter
"""


def _fast_label_sql() -> str:
    e = sql_parens(sql_note("header"))
    return f"CASE WHEN length({e}) > 6 THEN left({e}, 3) || right({e}, 3) ELSE {e} END"


def _sql_by_month(sheet: str, first_row: int, names: list[str], category: str, label: str) -> str:
    listed = ", ".join(f"'{n}'" for n in names)
    return f"""
WITH c AS ({sql_cells(f"'{sheet}'", 'evci9001_')}),
r AS (SELECT path, row_idx,
             max(CASE WHEN col_idx = 1 THEN value END) AS year,
             max(CASE WHEN col_idx = 2 THEN value END) AS month
      FROM c WHERE row_idx >= {first_row} GROUP BY path, row_idx),
d AS (SELECT c.path, {sql_month_year(label)} AS date, [{listed}][c.col_idx - 2] AS {category},
             {sql_num('c.value')} AS chargers
      FROM c JOIN r ON r.path = c.path AND r.row_idx = c.row_idx
      WHERE c.row_idx >= {first_row} AND c.col_idx BETWEEN 3 AND {2 + len(names)})
SELECT {sql_release('path')} AS release_id, date, {category}, chargers,
       CASE WHEN date IS NULL THEN NULL
            ELSE round_even(chargers / nullif(sum(chargers) OVER (PARTITION BY path, date), 0), 3) END AS proportion
FROM d
"""


CLEAN_CHARGERS_SQL = _sql_region_pair("1a", "1b", rounded=False, patched=True)

CLEAN_CHARGERS_PER_100K_SQL = _sql_region_pair("2a", "2b", rounded=True, patched=False)

CLEAN_DEVICES_SPEEDS_SQL = _sql_by_month(
    "4", SPEEDS_FIRST_ROW, SPEED_BANDS, "speed",
    sql_collapse(f"{sql_collapse(sql_brackets('r.month'))} || ' ' || r.year"),
)

CLEAN_DEVICES_LOCATIONS_SQL = _sql_by_month(
    "5", LOCATIONS_FIRST_ROW, LOCATION_TYPES, "location",
    sql_collapse(f"{sql_brackets('r.month')} || ' ' || r.year"),
)

_AREA_CASES = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in AREA_TYPE_LABELS.items())

CLEAN_URBAN_RURAL_SQL = f"""
WITH c AS ({sql_cells("'6a'", 'evci9001_')}),
last AS (SELECT path, max(row_idx) AS last_row FROM c GROUP BY path),
h AS (SELECT path, col_idx, value_type AS header_type, value AS header FROM c WHERE row_idx = 4),
r AS (SELECT path, row_idx, max(CASE WHEN col_idx = 1 THEN value END) AS label
      FROM c WHERE row_idx >= 5 GROUP BY path, row_idx),
d AS (SELECT c.path,
             CASE WHEN h.header_type = 'date'
                    OR (h.header_type IS NULL AND regexp_matches(h.header, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$'))
                  THEN CAST(date_trunc('month', CAST(h.header AS DATE)) AS DATE)
                  ELSE {sql_month(sql_brackets('h.header'))} END AS date,
             CASE {sql_brackets('r.label')} {_AREA_CASES} ELSE {sql_brackets('r.label')} END AS area_type,
             {sql_num('c.value')} AS chargers
      FROM c JOIN r ON r.path = c.path AND r.row_idx = c.row_idx
      JOIN last ON last.path = c.path
      LEFT JOIN h ON h.path = c.path AND h.col_idx = c.col_idx
      WHERE c.row_idx >= 5 AND c.row_idx <= last.last_row - 1 AND c.col_idx >= 2)
SELECT {sql_release('path')} AS release_id, date, area_type, chargers,
       CASE WHEN date IS NULL THEN NULL
            ELSE round_even(chargers / nullif(sum(chargers) OVER (PARTITION BY path, date), 0), 3) END AS proportion
FROM d
"""

_QUARTER_SQL = r"^(\d{4}) Q([1-4])$"

CLEAN_EV_REGISTRATIONS_SQL = f"""
WITH c AS ({sql_cells("'VEH0142'", 'veh0142')}),
h AS (SELECT path, col_idx, value AS header FROM c WHERE row_idx = 5),
r AS (SELECT c.path, c.row_idx,
             max(CASE WHEN h.header = 'BodyType' AND c.col_idx <= 7 THEN c.value END) AS body_type,
             max(CASE WHEN h.header = 'Fuel' AND c.col_idx <= 7 THEN c.value END) AS fuel,
             max(CASE WHEN h.header = 'Keepership' AND c.col_idx <= 7 THEN c.value END) AS keepership,
             max(CASE WHEN h.header = 'ONS Code' AND c.col_idx <= 7 THEN c.value END) AS code
      FROM c LEFT JOIN h ON h.path = c.path AND h.col_idx = c.col_idx
      WHERE c.row_idx >= 6 GROUP BY c.path, c.row_idx),
v AS (SELECT c.path, r.code, r.fuel,
             CASE WHEN regexp_matches(h.header, '{_QUARTER_SQL}') THEN last_day(make_date(
                 CAST(regexp_extract(h.header, '{_QUARTER_SQL}', 1) AS INTEGER),
                 3 * CAST(regexp_extract(h.header, '{_QUARTER_SQL}', 2) AS INTEGER), 1)) END AS quarter,
             {sql_num('c.value')} AS vehicles
      FROM c JOIN r ON r.path = c.path AND r.row_idx = c.row_idx
      LEFT JOIN h ON h.path = c.path AND h.col_idx = c.col_idx
      WHERE c.row_idx >= 6 AND c.col_idx >= 8
        AND r.code IS DISTINCT FROM '[z]' AND r.body_type IS DISTINCT FROM 'Total'
        AND r.fuel IS DISTINCT FROM 'Total' AND r.keepership IS DISTINCT FROM 'Total')
SELECT {sql_release('path')} AS release_id, code AS region_ons, CAST(quarter AS DATE) AS quarter,
       upper(left(fuel, 1)) || lower(substr(fuel, 2)) AS fuel_type,
       coalesce(sum(vehicles), 0.0) AS vehicles
FROM v
WHERE code IS NOT NULL AND fuel IS NOT NULL AND quarter >= DATE '2019-10-01'
GROUP BY 1, 2, 3, 4
"""
