"""Decode OpenDocument spreadsheets into the dense cell table, as a distributed job.

Each landed file is one row ``(path, content)``; ``mapInArrow`` decodes the
files of a partition in the Python worker and streams Arrow batches of cells
back, so the work spreads by file over the cluster (a single ODS file is a zip
and cannot be split). The decoder mirrors how a spreadsheet reader turns a
sheet into a grid:

* repeated rows and cells expand; covered (merged-away) cells are empty;
* empty cells and rows are only written when content follows them, so
  trailing filler disappears while interior blanks stay;
* every row is padded to the widest row, giving a dense rectangle;
* floats come from the ``office:value`` attribute (whole numbers without
  ``.0``), dates from ``office:date-value``; other cells are their text,
  paragraphs joined by newlines and ``text:s`` expanded to spaces;
* cells whose text is a common missing-value marker are empty.

A file that is not a readable spreadsheet yields no cells, only a
quarantine row with its path and the reason.
"""

from __future__ import annotations

import io
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.functions import file_name

_OFFICE = "urn:oasis:names:tc:opendocument:xmlns:office:1.0"
_TABLE = "urn:oasis:names:tc:opendocument:xmlns:table:1.0"
_TEXT = "urn:oasis:names:tc:opendocument:xmlns:text:1.0"
_T = f"{{{_TABLE}}}"
_TABLE_TAG, _ROW_TAG = f"{_T}table", f"{_T}table-row"
_CELL_TAG, _COVERED_TAG = f"{_T}table-cell", f"{_T}covered-table-cell"
_NAME_ATTR = f"{_T}name"
_ROWS_REPEATED, _COLS_REPEATED = f"{_T}number-rows-repeated", f"{_T}number-columns-repeated"
_VALUE_TYPE, _VALUE, _DATE_VALUE = f"{{{_OFFICE}}}value-type", f"{{{_OFFICE}}}value", f"{{{_OFFICE}}}date-value"
_P, _S, _TAB, _BREAK = f"{{{_TEXT}}}p", f"{{{_TEXT}}}s", f"{{{_TEXT}}}tab", f"{{{_TEXT}}}line-break"
_SPACE_COUNT = f"{{{_TEXT}}}c"
_ANNOTATION = f"{{{_OFFICE}}}annotation"

# Cell texts read as missing values (the default missing-value strings of common CSV/Excel readers).
MISSING_TEXTS = frozenset([
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])

# Compressed workbooks that one task decodes.
PARTITION_BYTES = 32 << 20

CELL_COLUMNS = ["path", "sheet", "row_idx", "col_idx", "value_type", "value", "error"]
DECODED_SCHEMA = (
    "path string, sheet string, row_idx int, col_idx int, value_type string, value string, error string"
)
_ARROW_SCHEMA = pa.schema([
    ("path", pa.string()), ("sheet", pa.string()), ("row_idx", pa.int32()), ("col_idx", pa.int32()),
    ("value_type", pa.string()), ("value", pa.string()), ("error", pa.string()),
])


def _text_of(elem: ET.Element) -> str:
    """Text of an element, with spacing elements expanded and annotations skipped."""
    parts = [elem.text or ""]
    for child in elem:
        if child.tag == _ANNOTATION:
            pass
        elif child.tag == _S:
            parts.append(" " * int(child.get(_SPACE_COUNT, "1")))
        elif child.tag == _TAB:
            parts.append("\t")
        elif child.tag == _BREAK:
            parts.append("\n")
        else:
            parts.append(_text_of(child))
        parts.append(child.tail or "")
    return "".join(parts)


def _format_float(raw: str) -> str:
    number = float(raw)
    if number.is_integer():
        return str(int(number))
    return repr(number)


def _cell_value(cell: ET.Element) -> tuple[str, str] | None:
    """``(value_type, value)`` of a cell, or None when it is empty."""
    if cell.tag == _COVERED_TAG:
        return None
    kind = cell.get(_VALUE_TYPE)
    if kind is None:
        return None
    if kind == "float":
        return "float", _format_float(cell.get(_VALUE))
    if kind == "date":
        return "date", cell.get(_DATE_VALUE)[:10]
    text = "\n".join(_text_of(p) for p in cell if p.tag == _P)
    if text == "" or text in MISSING_TEXTS:
        return None
    return "string", text


class _Sheet:
    """Accumulates one sheet's rows, keeping trailing filler out and padding at the end."""

    def __init__(self, name: str):
        self.name = name
        self.rows: list[tuple[int, list[tuple[str, str] | None]]] = []
        self.next_row = 1
        self.pending_empty_rows = 0
        self.width = 0

    def add_row(self, row: ET.Element) -> None:
        cells: list[tuple[str, str] | None] = []
        pending = 0
        for cell in row:
            if cell.tag not in (_CELL_TAG, _COVERED_TAG):
                continue
            repeat = int(cell.get(_COLS_REPEATED, "1"))
            value = _cell_value(cell)
            if value is None:
                pending += repeat
            else:
                cells.extend([None] * pending)
                pending = 0
                cells.extend([value] * repeat)
        repeat = int(row.get(_ROWS_REPEATED, "1"))
        if not cells:
            self.pending_empty_rows += repeat
            return
        for _ in range(self.pending_empty_rows):
            self.rows.append((self.next_row, []))
            self.next_row += 1
        self.pending_empty_rows = 0
        self.width = max(self.width, len(cells))
        for _ in range(repeat):
            self.rows.append((self.next_row, cells))
            self.next_row += 1

    def cells(self) -> Iterator[tuple[int, int, str | None, str | None]]:
        for row_idx, cells in self.rows:
            for col_idx in range(1, self.width + 1):
                value = cells[col_idx - 1] if col_idx <= len(cells) else None
                if value is None:
                    yield row_idx, col_idx, None, None
                else:
                    yield row_idx, col_idx, value[0], value[1]


def decode_ods(content: bytes) -> Iterator[tuple[str, int, int, str | None, str | None]]:
    """Every cell of every sheet of an ODS file as ``(sheet, row_idx, col_idx, value_type, value)``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open("content.xml") as xml:
        sheet: _Sheet | None = None
        for event, elem in ET.iterparse(xml, events=("start", "end")):
            if event == "start":
                if elem.tag == _TABLE_TAG:
                    sheet = _Sheet(elem.get(_NAME_ATTR))
                continue
            if elem.tag == _ROW_TAG and sheet is not None:
                sheet.add_row(elem)
                elem.clear()
            elif elem.tag == _TABLE_TAG and sheet is not None:
                for row_idx, col_idx, kind, value in sheet.cells():
                    yield sheet.name, row_idx, col_idx, kind, value
                sheet = None
                elem.clear()


def _decode_batches(batches: Iterator[pa.RecordBatch], batch_rows: int = 65536) -> Iterator[pa.RecordBatch]:
    columns: dict[str, list] = {c: [] for c in CELL_COLUMNS}

    def flush():
        batch = pa.RecordBatch.from_pydict(columns, schema=_ARROW_SCHEMA)
        for c in CELL_COLUMNS:
            columns[c] = []
        return batch

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            # A row without a sheet closes each file: readable, or broken for the reason given.
            reason = None
            try:
                for cell in decode_ods(content):
                    for c, v in zip(CELL_COLUMNS, (path, *cell, None)):
                        columns[c].append(v)
                    if len(columns["path"]) >= batch_rows:
                        yield flush()
            except Exception as exc:  # any failure makes the whole file unreadable
                reason = f"{type(exc).__name__}: {exc}"
            for c in CELL_COLUMNS:
                columns[c].append({"path": path, "error": reason}.get(c))
            if len(columns["path"]) >= batch_rows:
                yield flush()
    if columns["path"]:
        yield flush()


def spreadsheet_files(files: DataFrame, suffix: str = ".ods") -> DataFrame:
    """Landed files whose name ends with ``suffix`` (case-sensitive)."""
    return files.where(file_name("path").endswith(suffix))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decoded cells and failures of ``(path, content)`` rows, with an ``error`` column.

    Rows with a NULL ``error`` and a sheet are cells; each readable file also
    gets one row with neither (see :func:`readable_files`); rows with an
    ``error`` name an unreadable file and why. A worker holds one sheet at a
    time, so a file that breaks midway may have rows of earlier sheets:
    :func:`decoded_cells` leaves them out.
    Files are spread over partitions first, by their total size where a
    ``length`` column tells it, so large landings decode in parallel.
    """
    parts = max(1, files.sparkSession.sparkContext.defaultParallelism)
    if "length" in files.columns:
        parts = max(parts, (files.agg(F.sum("length")).first()[0] or 0) // PARTITION_BYTES)
    spread = files.select("path", "content").repartition(parts, "path")
    return spread.mapInArrow(_decode_batches, DECODED_SCHEMA)


def read_workbook_cells(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(cells, quarantine)`` of landed spreadsheet files.

    Decode once and persist the result (for example with
    :class:`~regionstats.sources.store.TableStore`) before using both parts,
    or the files are decoded twice.
    """
    decoded = decode_workbooks(spreadsheet_files(files))
    return decoded_cells(decoded), unreadable_files(decoded)


def readable_files(decoded: DataFrame) -> DataFrame:
    """Paths of the files in a :func:`decode_workbooks` result that decoded as spreadsheets."""
    return decoded.where(F.col("error").isNull() & F.col("sheet").isNull()).select("path")


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """``path, reason`` of the files in a :func:`decode_workbooks` result that are no whole spreadsheets."""
    return decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def decoded_cells(decoded: DataFrame) -> DataFrame:
    """The cells of the readable files in a :func:`decode_workbooks` result."""
    return decoded.where(F.col("sheet").isNotNull()).drop("error").join(unreadable_files(decoded), "path", "left_anti")
