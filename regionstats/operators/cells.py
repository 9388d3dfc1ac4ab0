"""Operators over the cell table ``(path, sheet, row_idx, col_idx, value_type, value)``.

A decoded workbook is kept as one row per cell, so workbooks with different
period columns share one schema and many releases are cleaned in one job.
Turning a wide sheet into long rows needs three things per value cell: the
header text of its column, the identifying cells of its row, and the cell
itself. The header row is a small per-workbook lookup, written once with its
size counted and broadcast when under a bound, joined on
``(path, sheet, col_idx)``; the row's identifying cells are attached with a
window partitioned by ``(path, sheet, row_idx)`` -- one shuffle that also
co-locates exact repeats of a cell, so removing them needs no second shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionstats.functions import strip_whitespace
from regionstats.sources.store import broadcast_if_small

CELL_KEY = ["path", "sheet", "row_idx", "col_idx"]
ROW_KEY = ["path", "sheet", "row_idx"]
#: Chosen cells that one task holds while it removes repeats (a few hundred bytes each).
TASK_CELLS = 250_000
#: Bytes of stored cells that one task reads. They compress so well that Spark's usual 128 MB hold tens of millions of cells.
READ_BYTES = 16 << 20


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per (path, sheet, row_idx, col_idx); repeated cells are exact copies."""
    return cells.dropDuplicates(CELL_KEY)


def select_sheets(cells: DataFrame, sheets: Iterable[str], path_filter: Column | None = None) -> DataFrame:
    """Cells of the named sheets, optionally of matching paths only (both pushed to the scan)."""
    cond = F.col("sheet").isin(list(sheets))
    if path_filter is not None:
        cond = cond & path_filter
    return cells.where(cond)


def header_cells(cells: DataFrame, header_row: int) -> DataFrame:
    """The header row of each sheet as ``(path, sheet, col_idx, header_type, header)``."""
    return (
        cells.where(F.col("row_idx") == header_row)
        .select("path", "sheet", "col_idx", F.col("value_type").alias("header_type"), F.col("value").alias("header"))
        .dropDuplicates(["path", "sheet", "col_idx"])
    )


def last_rows(cells: DataFrame) -> DataFrame:
    """The last row number of each sheet, ``(path, sheet, last_row)``; one small row per sheet."""
    return cells.groupBy("path", "sheet").agg(F.max("row_idx").alias("last_row"))


def sheet_table(
    cells: DataFrame,
    sheets: Iterable[str],
    header_row: int,
    first_row: int,
    *,
    path_filter: Column | None = None,
    ids_by_position: Mapping[str, int] | None = None,
    first_value_col: int = 1,
    last_value_col: int | None = None,
    drop_trailing_rows: int = 0,
    header_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Long form of wide sheets: one row per data row and value column.

    Data rows run from ``first_row`` to the sheet's last row minus
    ``drop_trailing_rows``. Identifying cells are named by 1-based
    column position (``ids_by_position``). Value cells are columns
    ``first_value_col`` to ``last_value_col``. Each output row carries ``path, sheet, row_idx,
    col_idx``, the column's ``header_type`` and ``header``, the named ids, and
    the cell's ``value_type`` and ``value``. Repeated cells count once; empty
    cells stay as rows with NULL value, as in the sheet.

    ``header_values`` derives typed columns from each value column's header
    (for example its period); they are computed once per workbook column in
    the small header table, not once per cell.
    """
    ids_by_position = dict(ids_by_position or {})
    sheets = list(sheets)
    scoped = select_sheets(cells, sheets, path_filter)
    body = scoped.where(F.col("row_idx") >= first_row)
    if drop_trailing_rows:
        last = broadcast_if_small(last_rows(scoped), "last-rows")
        body = body.join(last, ["path", "sheet"]).where(
            F.col("row_idx") <= F.col("last_row") - drop_trailing_rows
        ).drop("last_row")
    headers = header_cells(scoped, header_row)
    derived = list((header_values or {}).items())
    if derived:
        in_value_cols = F.col("col_idx") >= first_value_col
        if last_value_col is not None:
            in_value_cols = in_value_cols & (F.col("col_idx") <= last_value_col)
        headers = headers.select("*", *[F.when(in_value_cols, expr).alias(name) for name, expr in derived])
    # The header lookup is written once with its size known: broadcast when small, so the
    # cells are shuffled only once (by row, for the window); a shuffle join beyond the bound.
    headers = broadcast_if_small(headers, "headers")
    body = body.join(headers, ["path", "sheet", "col_idx"], "left")

    # Ordered by column with a whole-partition frame: the sort that groups a row's
    # cells also orders them by column, which the removal of repeats below reuses.
    row = Window.partitionBy(*ROW_KEY).orderBy("col_idx").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    id_cols = []
    for name, position in ids_by_position.items():
        id_cols.append(F.max(F.when(F.col("col_idx") == position, F.col("value"))).over(row).alias(name))

    in_values = F.col("col_idx") >= first_value_col
    if last_value_col is not None:
        in_values = in_values & (F.col("col_idx") <= last_value_col)
    derived_names = [name for name, _ in derived]
    assembled = body.select(*CELL_KEY, "header_type", "header", *derived_names, *id_cols, "value_type", "value")
    return assembled.where(in_values).dropDuplicates(CELL_KEY)


def chosen_values(
    cells: DataFrame,
    sheet: str,
    header_row: int,
    *,
    id_columns: int,
    ids_by_header: Mapping[str, str],
    keep_rows: Column,
    header_values: Mapping[str, Column],
    keep_columns: Column,
    path_filter: Column | None = None,
) -> DataFrame:
    """Long form of a large wide sheet of which only some rows and columns are wanted.

    The first ``id_columns`` columns identify a row; ``ids_by_header`` names
    those to use by the trimmed text of their header, whatever order a release
    puts them in. ``header_values`` derives typed columns from the other
    headers. ``keep_rows`` filters on the ids and ``keep_columns`` on the
    derived columns. Both choices are made on small tables first, so cells of
    other rows and columns are dropped at the scan and never shuffled. Each
    value cell comes once with its key, ids, derived columns and ``value``.
    """
    # A task sorts the cells that identify its rows, so its memory follows from what it reads.
    cells.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)
    scoped = select_sheets(cells, [sheet], path_filter)
    is_id = F.col("col_idx") <= id_columns
    headers = header_cells(scoped, header_row).select(
        "path", "sheet", "col_idx", F.when(is_id, strip_whitespace("header")).alias("header_name"),
        *[F.when(~is_id, value).alias(name) for name, value in header_values.items()],
    )
    headers = broadcast_if_small(headers, "headers")
    body = scoped.where(F.col("row_idx") > header_row)
    named = headers.where(F.col("header_name").isin(list(ids_by_header.values()))).select("path", "sheet", "col_idx", "header_name")
    rows = body.where(is_id).join(named, ["path", "sheet", "col_idx"]).groupBy(*ROW_KEY).agg(
        *[F.max(F.when(F.col("header_name") == text, F.col("value"))).alias(name) for name, text in ids_by_header.items()]
    )
    columns = headers.where(keep_columns).select("path", "sheet", "col_idx", *header_values)
    values = body.where(~is_id).join(columns, ["path", "sheet", "col_idx"])
    wanted = broadcast_if_small(rows.where(keep_rows), "rows")
    widths = columns.groupBy("path").agg(F.count(F.lit(1)).alias("width"))
    count = wanted.groupBy("path").agg(F.count(F.lit(1)).alias("height")).join(widths, "path").agg(F.sum(F.col("width") * F.col("height"))).first()[0]
    tasks = -(-(count or 0) // TASK_CELLS)
    if tasks > 1:
        # Repeats meet by row, in tasks of a fixed size; otherwise a task holds all cells of a file that compresses well.
        values = values.repartition(tasks, *ROW_KEY)
    chosen = values.join(wanted, ROW_KEY)
    return chosen.select(*CELL_KEY, *ids_by_header, *header_values, "value").distinct()
