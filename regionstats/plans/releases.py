"""Release bookkeeping: coverage, layout checks, the ledger, history merges and the refresh.

A release is a folder of landed workbooks (``landing/<release id>/<file>``).
The ledger records release ids already published, so a scheduled refresh
only does work when a new release has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionstats.functions import (
    is_charger_workbook,
    is_vehicle_workbook,
    parse_month_label,
    parse_quarter_end,
    release_id,
    strip_trailing_note,
    strip_whitespace,
)
from regionstats.operators.cells import distinct_cells
from regionstats.operators.history import newest_per_key
from regionstats.plans import cleaning, models
from regionstats.plans.concurrent import run_all
from regionstats.plans.cleaning import (
    CLEAN_CHARGERS_SQL,
    CLEAN_EV_REGISTRATIONS_SQL,
    sql_month,
    sql_note,
    sql_release,
    sql_trim,
)
from regionstats.schemas import CHARGERS as CHARGERS_TABLE
from regionstats.schemas import EV_REGISTRATIONS, PROCESSED_FILES, REGION_LOOKUP, SHEET_CELLS
from regionstats.sources.store import TableStore, materialize
from regionstats.sources.tables import read_optional_csv

CHARGERS, VEHICLES = "chargers", "vehicles"

# Sheets each kind of workbook must have.
REQUIRED_SHEETS = {
    CHARGERS: ["1a", "1b", "2a", "2b", "4", "5", "6a"],
    VEHICLES: ["VEH0142"],
}
# Header cells the cleaning jobs rely on: (sheet, row, column, expected trimmed text).
EXPECTED_HEADER_CELLS = [
    ("1a", 3, 1, "Local authority / region code"),
    ("1b", 3, 1, "Local authority / region code"),
    ("2a", 3, 1, "Local authority / region code [Note 5]"),
    ("2b", 3, 1, "Local authority / region code"),
    ("1a", 3, 2, "Local authority / region name"),
    ("1b", 3, 2, "Local authority / region name"),
    ("2a", 3, 2, "Local authority / region name"),
    ("2b", 3, 2, "Local authority / region name"),
    ("4", 4, 2, "Month"),
    ("5", 4, 2, "Month"),
    ("6a", 4, 1, "Rural urban classification"),
]
# The vehicle sheet's seven identifying headers on row 5, in any order.
VEHICLE_ID_NAMES = ["Units", "BodyType", "Fuel", "Keepership", "ONS Sort", "ONS Code", "ONS Geography"]
# Cell texts that mark suppressed or unavailable figures.
MARKERS = ["[x]", "[c]", "[z]"]

LEDGER = "processed_files"


def workbook_kind(path: str = "path"):
    """``chargers`` or ``vehicles`` from the file name; NULL for other files."""
    return F.when(is_charger_workbook(path), F.lit(CHARGERS)).when(is_vehicle_workbook(path), F.lit(VEHICLES))


def release_coverage(cells: DataFrame) -> DataFrame:
    """Per workbook: release id, kind, first and last period and the number of periods.

    Reads only the header row of sheet ``1a`` (charger workbooks) or
    ``VEH0142`` (vehicle workbooks); both filters reach the Parquet scan.
    """
    charger_headers = cells.where(
        is_charger_workbook("path") & (F.col("sheet") == "1a") & (F.col("row_idx") == 3) & (F.col("col_idx") >= 3)
    ).select("path", F.lit(CHARGERS).alias("kind"), parse_month_label(strip_trailing_note("value")).alias("period"))
    vehicle_headers = cells.where(
        ~is_charger_workbook("path") & is_vehicle_workbook("path") & (F.col("sheet") == "VEH0142")
        & (F.col("row_idx") == 5) & (F.col("col_idx") >= 8)
    ).select("path", F.lit(VEHICLES).alias("kind"), parse_quarter_end("value").alias("period"))
    periods = charger_headers.unionByName(vehicle_headers).where(F.col("period").isNotNull())
    return periods.groupBy("path", "kind").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.countDistinct("period").alias("n_periods"),
    ).select("path", release_id("path").alias("release_id"), "kind", "first_period", "last_period", "n_periods")


def release_order(coverage: DataFrame, kind: str) -> DataFrame:
    """``(release_id, last_period)`` of one kind, one row per release (its latest workbook)."""
    return coverage.where(F.col("kind") == kind).groupBy("release_id").agg(F.max("last_period").alias("last_period"))


def candidate_releases(cells: DataFrame) -> DataFrame:
    """Distinct release ids of the charger and vehicle workbooks in the cell table."""
    paths = cells.select("path").where(is_charger_workbook("path") | is_vehicle_workbook("path")).distinct()
    return paths.select(release_id("path").alias("release_id")).where(F.col("release_id").isNotNull()).distinct()


def unprocessed_releases(cells: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Release ids in the landing cells that the ledger does not hold; all of them without a ledger."""
    candidates = candidate_releases(cells)
    if ledger is None:
        return candidates
    return candidates.join(ledger.select(F.col("filename").alias("release_id")), "release_id", "left_anti")


def suppressed_cell_counts(cells: DataFrame) -> DataFrame:
    """Marker cells (``[x]``, ``[c]``, ``[z]`` after trimming) per workbook, sheet and marker.

    Marker cells are selected before repeated cells are removed, so only the
    few marker cells are shuffled.
    """
    marker = strip_whitespace("value")
    marked = cells.where(marker.isin(MARKERS)).select("path", "sheet", "row_idx", "col_idx", marker.alias("marker"))
    return marked.dropDuplicates(["path", "sheet", "row_idx", "col_idx"]).groupBy("path", "sheet", "marker").agg(
        F.count(F.lit(1)).alias("cells")
    )


def validate_workbook_layout(cells: DataFrame) -> DataFrame:
    """One row per missing sheet or bad header of each charger or vehicle workbook.

    The expectations are a fixed handful of rows, broadcast to every task; the
    checked cells are the header rows only.
    """
    spark = cells.sparkSession
    books = cells.select("path", "sheet").where(workbook_kind().isNotNull()).distinct().withColumn("kind", workbook_kind())
    required = spark.createDataFrame(
        [(k, s) for k, sheets in REQUIRED_SHEETS.items() for s in sheets], "kind string, sheet string"
    )
    workbooks = books.select("path", "kind").distinct()
    missing = (
        workbooks.join(F.broadcast(required), "kind")
        .join(books.select("path", "sheet"), ["path", "sheet"], "left_anti")
        .select("path", "sheet", F.lit("missing sheet").alias("problem"))
    )

    expected = spark.createDataFrame(
        [(CHARGERS, s, r, c, t) for s, r, c, t in EXPECTED_HEADER_CELLS],
        "kind string, sheet string, row_idx int, col_idx int, expected string",
    )
    header_rows = distinct_cells(
        cells.where(F.col("row_idx").isin(3, 4, 5) & (F.col("col_idx") <= 7) & workbook_kind().isNotNull())
    ).select("path", "sheet", "row_idx", "col_idx", strip_whitespace("value").alias("text"))
    wanted = books.join(F.broadcast(expected), ["kind", "sheet"])
    checked = wanted.join(header_rows, ["path", "sheet", "row_idx", "col_idx"], "left")
    bad_cells = checked.where(~F.col("text").eqNullSafe(F.col("expected"))).select("path", "sheet")

    vehicle_ids = header_rows.where(
        is_vehicle_workbook("path") & (F.col("sheet") == "VEH0142") & (F.col("row_idx") == 5)
    ).groupBy("path", "sheet").agg(F.array_sort(F.collect_list(F.coalesce("text", F.lit("")))).alias("ids"))
    vehicle_books = books.where((F.col("kind") == VEHICLES) & (F.col("sheet") == "VEH0142")).select("path", "sheet")
    bad_ids = (
        vehicle_books.join(vehicle_ids, ["path", "sheet"], "left")
        .where(~F.coalesce(F.col("ids") == F.array_sort(F.array(*[F.lit(n) for n in VEHICLE_ID_NAMES])), F.lit(False)))
        .select("path", "sheet")
    )
    bad = bad_cells.unionByName(bad_ids).distinct().select("path", "sheet", F.lit("bad header").alias("problem"))
    return missing.unionByName(bad)


def quarantine_failures(store: TableStore, cells: DataFrame) -> DataFrame:
    """Store the layout failures of ``cells`` as ``layout_quarantine``, unless they are there already, and return them."""
    found, _ = materialize(validate_workbook_layout(cells), "layout-failures")

    def differ(known: DataFrame) -> DataFrame | None:
        same = known.exceptAll(found).isEmpty() and found.exceptAll(known).isEmpty()
        return None if same and store.exists("layout_quarantine") else found

    return store.update("layout_quarantine", differ, "path string, sheet string, problem string")


def valid_cells(cells: DataFrame, failures: DataFrame) -> DataFrame:
    """Cells of workbooks with no layout failure."""
    return cells.join(failures.select("path").distinct(), "path", "left_anti")


# History merges.

RELEASE_ORDER = "release_id string, last_period date"


def merge_history(store: TableStore, table: str, cells: DataFrame, clean, order: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert releases into a stored history where the newest release wins each key.

    ``order`` lists every release with its last period. The history keeps the
    merged releases beside it, so a rerun with no new release writes nothing
    and leaves the table unchanged. Otherwise only the new releases' cells are
    cleaned (``clean`` maps cells to rows with a ``release_id``), merged with
    the current history by :func:`newest_per_key` and written as a new version;
    the release list is written last, so a failure in between only repeats an
    idempotent merge next time.
    """
    releases_table = f"{table}__releases"
    merged = store.read(releases_table, RELEASE_ORDER)
    fresh, found = materialize(order.join(merged, "release_id", "left_anti"), "new-releases")
    current = store.read(table)
    if not found:
        return current if current is not None else clean(cells.limit(0))
    rows = clean(of_releases(cells, fresh))
    if current is not None:
        rows = current.unionByName(rows)
    known = merged.unionByName(fresh)
    store.replace(table, newest_per_key(rows, known, keys))
    store.replace(releases_table, known)
    return store.read(table)


def of_releases(cells: DataFrame, releases: DataFrame) -> DataFrame:
    """The cells of workbooks whose release id is in ``releases``."""
    return cells.join(releases.select("release_id"), release_id("path") == F.col("release_id"), "left_semi")


def _charger_rows(cells: DataFrame) -> DataFrame:
    return cleaning.clean_chargers(cells).where(F.col("region_ons").isNotNull()).select(
        "region_ons", "quarter", "region_name", "all_chargers", "fast_chargers", "other_chargers", "release_id"
    )


def _vehicle_rows(cells: DataFrame) -> DataFrame:
    return cleaning.clean_ev_registrations(cells).select("region_ons", "quarter", "fuel_type", "vehicles", "release_id")


CHARGER_KEY = ["region_ons", "quarter"]
VEHICLE_KEY = ["region_ons", "quarter", "fuel_type"]


def newest_chargers(cells: DataFrame) -> DataFrame:
    """Per region and quarter, all charger rows of the newest release in ``cells`` that holds it."""
    return newest_per_key(_charger_rows(cells), release_order(release_coverage(cells), CHARGERS), CHARGER_KEY)


def newest_vehicles(cells: DataFrame) -> DataFrame:
    """Per region, quarter and fuel, the row of the newest release in ``cells`` that holds it."""
    return newest_per_key(_vehicle_rows(cells), release_order(release_coverage(cells), VEHICLES), VEHICLE_KEY)


def merge_chargers_history(store: TableStore, cells: DataFrame, table: str = "chargers_history") -> DataFrame:
    """Current charger history: per region and quarter, all rows of the newest release holding it."""
    return merge_history(store, table, cells, _charger_rows, release_order(release_coverage(cells), CHARGERS), CHARGER_KEY)


def merge_vehicles_history(store: TableStore, cells: DataFrame, table: str = "vehicles_history") -> DataFrame:
    """Current vehicle history: per region, quarter and fuel, the row of the newest release holding it."""
    return merge_history(store, table, cells, _vehicle_rows, release_order(release_coverage(cells), VEHICLES), VEHICLE_KEY)


def numbered_releases(order: DataFrame) -> DataFrame:
    """``release_id, number`` in order of last period, then id, counted from 1.

    Releases are numbered within the year of their last period and moved up by
    the releases of earlier years, so no task has to order them all; only one
    count for each year reaches the driver.
    """
    dated = order.withColumn("year", F.year("last_period"))
    before, total = {}, 0
    for r in sorted(dated.groupBy("year").count().collect(), key=lambda r: r["year"]):
        before[r["year"]], total = total, total + r["count"]
    earlier = F.create_map(*(F.lit(x) for item in before.items() for x in item)) if before else F.create_map(F.lit(0), F.lit(0))
    place = F.row_number().over(Window.partitionBy("year").orderBy("last_period", "release_id"))
    return dated.select("release_id", (place + earlier[F.col("year")]).alias("number"))


def release_revisions(cells: DataFrame) -> DataFrame:
    """Charger figures a release changed relative to the release just before it.

    Keys held by exactly one row in both releases are compared; a NULL and a
    number differ, two NULLs are equal.
    """
    singles = _charger_rows(cells).groupBy("release_id", *CHARGER_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.first("all_chargers").alias("all_chargers")
    ).where(F.col("n") == 1)
    numbered = singles.join(numbered_releases(release_order(release_coverage(cells), CHARGERS)), "release_id")
    key = Window.partitionBy(*CHARGER_KEY).orderBy("number")
    compared = numbered.select(
        *CHARGER_KEY, "number", F.lag("number").over(key).alias("old_number"),
        F.lag("release_id").over(key).alias("old_release_id"), F.col("release_id").alias("new_release_id"),
        F.lag("all_chargers").over(key).alias("old_all_chargers"), F.col("all_chargers").alias("new_all_chargers"),
    )
    changed = (F.col("old_number") == F.col("number") - 1) & ~F.col("old_all_chargers").eqNullSafe(F.col("new_all_chargers"))
    return compared.where(changed).drop("number", "old_number")


# Ledger.

def commit_release(store: TableStore, release_ids: DataFrame) -> DataFrame:
    """Record release ids in the stored ledger once each, stamped with one commit time.

    Ids already in the ledger are skipped, so a rerun adds nothing. A failure
    leaves the ledger as it was, and runs that commit at once all keep their
    ids. Returns the whole ledger after the commit.
    """
    ids = release_ids.select(F.col("release_id").alias("filename")).where("filename is not null").distinct()
    given, _ = materialize(ids.withColumn("processed_at", F.current_timestamp()), "committed-releases")

    def add(ledger: DataFrame) -> DataFrame | None:
        fresh = given.join(ledger.select("filename"), "filename", "left_anti")
        return None if fresh.isEmpty() else ledger.unionByName(fresh)

    return store.update(LEDGER, add, PROCESSED_FILES)


def seed_ledger(store: TableStore, ledger: DataFrame) -> None:
    """Start a store's ledger from an existing ledger table when it has none yet."""
    if not store.exists(LEDGER):
        store.replace(LEDGER, ledger.select("filename", "processed_at"))


# Models and the whole refresh.

MODEL_NAMES = ["region_closure", "filtered_hierarchy", "chargers_atomic", "evs_atomic"]


def build_models(store: TableStore, chargers: DataFrame, registrations: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rebuild and store the four hierarchy models, closure first; report rows stored per model.

    Each model replaces its table whole; both atomic models read the closure
    just stored. Any failure propagates, so the run fails and reports nothing.
    """
    counts = run_all({
        "region_closure": lambda: store.replace("region_closure", models.region_closure(lookup)),
        "filtered_hierarchy": lambda: store.replace("filtered_hierarchy", models.filtered_hierarchy(lookup)),
    })
    closure = store.read("region_closure")
    counts.update(run_all({
        "chargers_atomic": lambda: store.replace("chargers_atomic", models.chargers_atomic(chargers, closure)),
        "evs_atomic": lambda: store.replace("evs_atomic", models.evs_atomic(registrations, closure)),
    }))
    return store.spark.createDataFrame([(m, counts[m]) for m in MODEL_NAMES], "model string, rows bigint")


def latest_workbooks(coverage_rows) -> dict[str, tuple[str, str]]:
    """The latest workbook of each kind as ``{kind: (path, release_id)}``.

    ``coverage_rows`` are collected :func:`release_coverage` rows (one per
    workbook). Latest means the latest last period, ties going to the greater path.
    """
    best: dict[str, tuple] = {}
    for r in coverage_rows:
        key = (r.last_period, r.path)
        if r.kind not in best or key > best[r.kind][0]:
            best[r.kind] = (key, r.path, r.release_id)
    return {kind: (path, rid) for kind, (_, path, rid) in best.items()}


def usable_workbooks(cells: DataFrame) -> tuple[DataFrame, dict[str, tuple[str, str]]]:
    """All layout failures, and the latest workbook of each kind without one (see :func:`latest_workbooks`)."""
    failures, _ = materialize(validate_workbook_layout(cells), "layout-failures")
    return failures, latest_workbooks(release_coverage(valid_cells(cells, failures)).collect())


def stage_cells(store: TableStore, table: str, cells: DataFrame) -> DataFrame:
    """``cells`` stored by sheet, so that each cleaning job reads its own sheets only."""
    store.replace(table, cells, partition_by=["sheet"])
    return store.read(table, SHEET_CELLS)


# Tables cleaned from each kind of workbook.
PUBLISHED_CLEAN_TABLES = {
    CHARGERS: {
        "chargers": cleaning.clean_chargers,
        "chargers_per_100k": cleaning.clean_chargers_per_100k,
        "devices_speeds": cleaning.clean_devices_speeds,
        "devices_locations": cleaning.clean_devices_locations,
        "urban_rural": cleaning.clean_urban_rural,
    },
    VEHICLES: {"ev_registrations": cleaning.clean_ev_registrations},
}


def current_lookup(store: TableStore, lookup: DataFrame, lookup_csv: str | None = None) -> DataFrame:
    """The region lookup to build models with.

    A lookup CSV, when one has landed at ``lookup_csv``, replaces the stored
    lookup; otherwise the stored lookup stays, and ``lookup`` seeds the store
    the first time.
    """
    landed = read_optional_csv(store.spark, lookup_csv, REGION_LOOKUP) if lookup_csv else None
    if landed is not None:
        store.replace("region_lookup", landed)
    elif not store.exists("region_lookup"):
        store.replace("region_lookup", lookup.select("region_ons", "region_name", "parent", "parent_ons"))
    return store.read("region_lookup")


def refresh_release(
    store: TableStore, cells: DataFrame, lookup: DataFrame, lookup_csv: str | None = None
) -> DataFrame:
    """Gate on the ledger, publish the latest workbooks' tables, rebuild the models, then commit.

    Workbooks failing the layout checks are left out before anything else is
    read from them (their failures are stored as ``layout_quarantine`` once the
    run goes ahead). If neither the latest charger nor the latest vehicle
    release is new, nothing is written and the result is empty. Otherwise the
    cleaned tables are replaced, the four models are rebuilt over them, and only
    then are the new release ids recorded; any failure raises before the ledger
    is touched. A kind without a valid workbook keeps the tables it has.
    Returns the ids recorded.
    """
    spark = store.spark
    failures, latest = usable_workbooks(cells)
    ids = spark.createDataFrame([(rid,) for _, rid in latest.values()], "release_id string")
    new_ids = ids.join(
        store.read(LEDGER, PROCESSED_FILES).select(F.col("filename").alias("release_id")), "release_id", "left_anti"
    ).distinct()
    new = [r.release_id for r in new_ids.collect()]
    if not new:
        return spark.createDataFrame([], "release_id string")

    store.replace("layout_quarantine", failures)
    latest_cells = stage_cells(store, "refresh_cells", cells.where(F.col("path").isin([path for path, _ in latest.values()])))
    publish = {
        table: (lambda t=table, clean=clean: store.replace(t, clean(latest_cells).drop("release_id")))
        for kind in latest for table, clean in PUBLISHED_CLEAN_TABLES[kind].items()
    }
    run_all(publish)
    facts = store.read("chargers", CHARGERS_TABLE), store.read("ev_registrations", EV_REGISTRATIONS)
    build_models(store, *facts, current_lookup(store, lookup, lookup_csv))
    commit_release(store, spark.createDataFrame([(i,) for i in new], "release_id string"))
    return spark.createDataFrame([(i,) for i in sorted(new)], "release_id string")


# Independent statements of the release reports in SQL (DuckDB dialect) over views named
# after the stored tables.
_SQL_FILE = "string_split(path, '/')[-1]"
_SQL_QUARTER = r"^(\d{4}) Q([1-4])$"


def _coverage_sql(source: str) -> str:
    quarter_end = (
        f"CASE WHEN regexp_matches(value, '{_SQL_QUARTER}') THEN CAST(last_day(make_date("
        f"CAST(regexp_extract(value, '{_SQL_QUARTER}', 1) AS INTEGER), "
        f"3 * CAST(regexp_extract(value, '{_SQL_QUARTER}', 2) AS INTEGER), 1)) AS DATE) END"
    )
    return f"""
WITH c AS (
    SELECT DISTINCT path, sheet, row_idx, col_idx, value FROM {source}
    WHERE (sheet = '1a' AND row_idx = 3 AND col_idx >= 3 AND contains({_SQL_FILE}, 'evci9001_'))
       OR (sheet = 'VEH0142' AND row_idx = 5 AND col_idx >= 8 AND contains({_SQL_FILE}, 'veh0142')
           AND NOT contains({_SQL_FILE}, 'evci9001_'))),
p AS (
    SELECT path, CASE WHEN sheet = '1a' THEN 'chargers' ELSE 'vehicles' END AS kind,
           CASE WHEN sheet = '1a' THEN {sql_month(sql_note('value'))} ELSE {quarter_end} END AS period
    FROM c)
SELECT path, {sql_release('path')} AS release_id, kind, min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT period) AS n_periods
FROM p WHERE period IS NOT NULL GROUP BY path, kind
"""


RELEASE_COVERAGE_SQL = _coverage_sql("sheet_cells")

UNPROCESSED_RELEASES_SQL = f"""
SELECT DISTINCT {sql_release('path')} AS release_id FROM sheet_cells
WHERE (contains({_SQL_FILE}, 'evci9001_') OR contains({_SQL_FILE}, 'veh0142'))
  AND {sql_release('path')} IS NOT NULL
  AND {sql_release('path')} NOT IN (SELECT filename FROM processed_files)
"""

SUPPRESSED_CELL_COUNTS_SQL = f"""
WITH c AS (
    SELECT DISTINCT path, sheet, row_idx, col_idx, {sql_trim('value')} AS marker FROM sheet_cells
    WHERE {sql_trim('value')} IN ('[x]', '[c]', '[z]'))
SELECT path, sheet, marker, count(*) AS cells FROM c GROUP BY path, sheet, marker
"""

_REQUIRED_VALUES = ", ".join(f"('{k}', '{s}')" for k, sheets in REQUIRED_SHEETS.items() for s in sheets)
_EXPECTED_VALUES = ", ".join(f"('{s}', {r}, {c}, '{t}')" for s, r, c, t in EXPECTED_HEADER_CELLS)
_VEHICLE_ID_LIST = ", ".join(f"'{n}'" for n in VEHICLE_ID_NAMES)

VALIDATE_WORKBOOK_LAYOUT_SQL = f"""
WITH f AS (SELECT DISTINCT path, sheet, {_SQL_FILE} AS file FROM sheet_cells),
b AS (SELECT path, sheet, CASE WHEN contains(file, 'evci9001_') THEN 'chargers'
                               WHEN contains(file, 'veh0142') THEN 'vehicles' END AS kind FROM f),
books AS (SELECT * FROM b WHERE kind IS NOT NULL),
req AS (SELECT * FROM (VALUES {_REQUIRED_VALUES}) t(kind, sheet)),
wb AS (SELECT DISTINCT path, kind FROM books),
missing AS (
    SELECT wb.path, req.sheet, 'missing sheet' AS problem FROM wb JOIN req ON req.kind = wb.kind
    WHERE NOT EXISTS (SELECT 1 FROM books x WHERE x.path = wb.path AND x.sheet = req.sheet)),
exp AS (SELECT * FROM (VALUES {_EXPECTED_VALUES}) t(sheet, row_idx, col_idx, expected)),
hc AS (SELECT DISTINCT path, sheet, row_idx, col_idx, {sql_trim('value')} AS text FROM sheet_cells
       WHERE row_idx IN (3, 4, 5) AND col_idx <= 7),
bad_cells AS (
    SELECT books.path, books.sheet FROM books JOIN exp ON exp.sheet = books.sheet AND books.kind = 'chargers'
    LEFT JOIN hc ON hc.path = books.path AND hc.sheet = books.sheet
                AND hc.row_idx = exp.row_idx AND hc.col_idx = exp.col_idx
    WHERE hc.text IS DISTINCT FROM exp.expected),
vids AS (SELECT path, sheet, list_sort(list(coalesce(text, ''))) AS ids FROM hc
         WHERE sheet = 'VEH0142' AND row_idx = 5 AND contains({_SQL_FILE}, 'veh0142') GROUP BY path, sheet),
bad_ids AS (
    SELECT books.path, books.sheet FROM books LEFT JOIN vids ON vids.path = books.path AND vids.sheet = books.sheet
    WHERE books.kind = 'vehicles' AND books.sheet = 'VEH0142'
      AND (vids.ids IS NULL OR vids.ids <> list_sort([{_VEHICLE_ID_LIST}])))
SELECT path, sheet, problem FROM missing
UNION ALL
SELECT DISTINCT path, sheet, 'bad header' AS problem FROM (SELECT * FROM bad_cells UNION ALL SELECT * FROM bad_ids)
"""

_CHARGER_ORDER_SQL = f"""
SELECT release_id, max(last_period) AS last_period FROM ({RELEASE_COVERAGE_SQL}) WHERE kind = 'chargers'
GROUP BY release_id
"""

_VEHICLE_ORDER_SQL = f"""
SELECT release_id, max(last_period) AS last_period FROM ({RELEASE_COVERAGE_SQL}) WHERE kind = 'vehicles'
GROUP BY release_id
"""

MERGE_CHARGERS_HISTORY_SQL = f"""
WITH failing AS (SELECT DISTINCT {sql_release('path')} AS release_id FROM ({VALIDATE_WORKBOOK_LAYOUT_SQL})
                 WHERE contains({_SQL_FILE}, 'evci9001_')),
r AS (SELECT * FROM ({CLEAN_CHARGERS_SQL}) WHERE region_ons IS NOT NULL AND release_id NOT IN (SELECT release_id FROM failing)),
ranked AS (
    SELECT r.*, dense_rank() OVER (PARTITION BY r.region_ons, r.quarter
                                   ORDER BY o.last_period DESC, r.release_id DESC) AS newest
    FROM r JOIN ({_CHARGER_ORDER_SQL}) o ON o.release_id = r.release_id)
SELECT region_ons, quarter, region_name, all_chargers, fast_chargers, other_chargers, release_id
FROM ranked WHERE newest = 1
"""

MERGE_VEHICLES_HISTORY_SQL = f"""
WITH ranked AS (
    SELECT r.*, dense_rank() OVER (PARTITION BY r.region_ons, r.quarter, r.fuel_type
                                   ORDER BY o.last_period DESC, r.release_id DESC) AS newest
    FROM ({CLEAN_EV_REGISTRATIONS_SQL}) r JOIN ({_VEHICLE_ORDER_SQL}) o ON o.release_id = r.release_id)
SELECT region_ons, quarter, fuel_type, vehicles, release_id FROM ranked WHERE newest = 1
"""

RELEASE_REVISIONS_SQL = f"""
WITH r AS (SELECT * FROM ({CLEAN_CHARGERS_SQL}) WHERE region_ons IS NOT NULL),
o AS ({_CHARGER_ORDER_SQL}),
singles AS (
    SELECT r.release_id, r.region_ons, r.quarter, any_value(r.all_chargers) AS all_chargers
    FROM r JOIN o ON o.release_id = r.release_id
    GROUP BY r.release_id, r.region_ons, r.quarter HAVING count(*) = 1),
prev AS (SELECT release_id, lag(release_id) OVER (ORDER BY last_period, release_id) AS prev_id FROM o)
SELECT n.region_ons, n.quarter, old.release_id AS old_release_id, n.release_id AS new_release_id,
       old.all_chargers AS old_all_chargers, n.all_chargers AS new_all_chargers
FROM singles n JOIN prev p ON p.release_id = n.release_id
JOIN singles old ON old.release_id = p.prev_id AND old.region_ons = n.region_ons
                AND old.quarter IS NOT DISTINCT FROM n.quarter
WHERE old.all_chargers IS DISTINCT FROM n.all_chargers
"""

REFRESH_RELEASE_SQL = f"""
WITH failing AS (SELECT DISTINCT path FROM ({VALIDATE_WORKBOOK_LAYOUT_SQL})),
usable AS (SELECT * FROM sheet_cells WHERE path NOT IN (SELECT path FROM failing)),
cov AS ({_coverage_sql('usable')}),
latest AS (
    SELECT release_id, row_number() OVER (PARTITION BY kind ORDER BY last_period DESC, path DESC) AS rn FROM cov)
SELECT DISTINCT release_id FROM latest
WHERE rn = 1 AND release_id NOT IN (SELECT filename FROM processed_files)
"""
