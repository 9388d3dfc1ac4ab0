"""Workbook decoding, link extraction and landed-file listing."""

from __future__ import annotations

import datetime as dt
import io
import time
import zipfile

from regionstats.schemas import LANDED_FILES, LANDING_PAGES
from regionstats.sources import landed, links, tables, workbook
from regionstats.sources.store import materialize

NS = (
    'xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
    'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" '
    'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0"'
)


def ods_bytes(tables_xml: str) -> bytes:
    """A minimal OpenDocument spreadsheet holding the given table elements."""
    content = (
        f'<?xml version="1.0" encoding="UTF-8"?><office:document-content {NS}>'
        f"<office:body><office:spreadsheet>{tables_xml}</office:spreadsheet></office:body></office:document-content>"
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("mimetype", "application/vnd.oasis.opendocument.spreadsheet")
        z.writestr("content.xml", content)
    return buf.getvalue()


def s(text: str) -> str:
    return f'<table:table-cell office:value-type="string"><text:p>{text}</text:p></table:table-cell>'


def f(value: str, repeat: int = 1) -> str:
    rep = f' table:number-columns-repeated="{repeat}"' if repeat > 1 else ""
    return f'<table:table-cell office:value-type="float" office:value="{value}"{rep}><text:p>x</text:p></table:table-cell>'


def empty(repeat: int = 1) -> str:
    rep = f' table:number-columns-repeated="{repeat}"' if repeat > 1 else ""
    return f"<table:table-cell{rep}/>"


def row(*cells: str, repeat: int = 1) -> str:
    rep = f' table:number-rows-repeated="{repeat}"' if repeat > 1 else ""
    return f"<table:table-row{rep}>{''.join(cells)}</table:table-row>"


SHEET_A = (
    '<table:table table:name="A">'
    + row(s("Title"), empty(1000))
    + row(empty(50))                                     # interior blank row stays
    + row(s("a<text:s text:c=\"2\"/>b"), f("3.0"), f("2.5"), empty(3), s("z"), empty(900))
    + row(f("7", 2), '<table:covered-table-cell/>', s("NA"), '<table:table-cell office:value-type="date" '
          'office:date-value="2023-04-01T00:00:00"><text:p>01/04/2023</text:p></table:table-cell>', repeat=2)
    + row('<table:table-cell office:value-type="string"><text:p>line one</text:p><text:p>line two</text:p>'
          '<office:annotation><text:p>comment</text:p></office:annotation></table:table-cell>')
    + row(empty(1000), repeat=1048000)                   # trailing filler goes
    + "</table:table>"
)
SHEET_B = '<table:table table:name="B">' + row(empty(5), repeat=10) + "</table:table>"


def _expected_a():
    grid = {
        1: ["string:Title"],
        2: [],
        3: ["string:a  b", "float:3", "float:2.5", None, None, None, "string:z"],
        4: ["float:7", "float:7", None, None, "date:2023-04-01"],
        5: ["float:7", "float:7", None, None, "date:2023-04-01"],
        6: ["string:line one\nline two"],
    }
    out = set()
    for r, cells in grid.items():
        for c in range(1, 8):
            v = cells[c - 1] if c <= len(cells) else None
            kind, text = (v.split(":", 1) if v else (None, None))
            out.add(("A", r, c, kind, text))
    return out


def test_decode_ods_dense_rectangle():
    got = set(workbook.decode_ods(ods_bytes(SHEET_A + SHEET_B)))
    assert got == _expected_a()


def test_read_workbook_cells_job_and_quarantine(spark):
    good = ods_bytes(SHEET_A)
    truncated = good[: len(good) // 2]  # a download cut short, made up for the test
    when = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame([
        ("landing/r1/evci9001_a.ods", when, len(good), bytearray(good)),
        ("landing/r2/evci9001_b.ods", when, len(truncated), bytearray(truncated)),
        ("landing/r3/notes.txt", when, 4, bytearray(b"text")),
    ], LANDED_FILES)
    cells, quarantine = workbook.read_workbook_cells(files)
    got = {(r.sheet, r.row_idx, r.col_idx, r.value_type, r.value) for r in cells.collect()}
    assert got == _expected_a()
    assert {r.path for r in cells.collect()} == {"landing/r1/evci9001_a.ods"}
    assert [r.path for r in quarantine.collect()] == ["landing/r2/evci9001_b.ods"]


def test_list_landed_files(spark):
    when = dt.datetime(2025, 1, 1)
    files = spark.createDataFrame([
        ("landing/r1/evci9001_a.ods", when, 10, bytearray(b"0123456789")),
        ("landing/r1/readme.txt", when, 2, bytearray(b"hi")),
        ("landing/r2/BOOK.ODS", when, 1, bytearray(b"x")),
    ], LANDED_FILES)
    got = [(r.path, r.length) for r in landed.list_landed_files(files, "*.ods").collect()]
    assert got == [("landing/r1/evci9001_a.ods", 10)]


# A made-up release page with the awkward markup real pages carry.
PAGE = """<html><head><script>var s = '<a href="https://x.test/media/zz/evci9001_old.ods">';</script>
<style>a[href] { color: red }</style></head><body>
<!-- <a href="https://x.test/media/old/evci9001_1.ods">old</a> -->
<a name="top">Top</a><a href="">empty</a><A HREF='https://x.test/guide?a=1&amp;b=2'>Guide</A>
<a class=x href=https://x.test/plain>plain</a>
<a href="https://x.test/media/rel42/evci9001_202510.ods">Data</a>
<a href="https://x.test/media/mirror/evci9001_202510.ods">Mirror</a></body></html>"""


def test_extract_links_and_discover(spark):
    pages = spark.createDataFrame([(1, "https://x.test/p", PAGE), (2, "https://x.test/q", "<p>no links</p>")], LANDING_PAGES)
    found = [(r.page_id, r.pos, r.href) for r in links.extract_links(pages).orderBy("page_id", "pos").collect()]
    assert found == [
        (1, 1, "https://x.test/guide?a=1&b=2"),
        (1, 2, "https://x.test/plain"),
        (1, 3, "https://x.test/media/rel42/evci9001_202510.ods"),
        (1, 4, "https://x.test/media/mirror/evci9001_202510.ods"),
    ]
    first = [tuple(r) for r in links.discover_release(links.extract_links(pages)).collect()]
    assert first == [(1, "https://x.test/media/rel42/evci9001_202510.ods", "chargers", "rel42")]


def _cell_xml(kind, value):
    from xml.sax.saxutils import escape

    if kind is None:
        return "<table:table-cell/>"
    if kind == "float":
        return f'<table:table-cell office:value-type="float" office:value="{value}"><text:p>{value}</text:p></table:table-cell>'
    if kind == "date":
        return f'<table:table-cell office:value-type="date" office:date-value="{value}"><text:p>{value}</text:p></table:table-cell>'
    paragraphs = "".join(f"<text:p>{escape(p)}</text:p>" for p in value.split("\n"))
    return f'<table:table-cell office:value-type="string">{paragraphs}</table:table-cell>'


def test_stored_workbook_round_trips_through_the_decoder(spark, sf0001):
    """Cells of a stored charger workbook, written back as ODS, decode to the same dense cells."""
    from regionstats.sources.tables import read_table

    cells = read_table(spark, sf0001, "sheet_cells")
    path = sorted(r.path for r in cells.select("path").distinct().collect() if "evci9001_" in r.path)[0]
    rows = {tuple(r) for r in cells.where(cells.path == path).select("sheet", "row_idx", "col_idx", "value_type", "value").collect()}
    tables = []
    for sheet in sorted({r[0] for r in rows}):
        grid = {}
        for _, r, c, kind, value in (x for x in rows if x[0] == sheet):
            grid[(r, c)] = (kind, value)
        last_row = max(r for r, _ in grid)
        width = max(c for _, c in grid)
        body = "".join(
            "<table:table-row>" + "".join(_cell_xml(*grid.get((r, c), (None, None))) for c in range(1, width + 1))
            + "</table:table-row>"
            for r in range(1, last_row + 1)
        )
        tables.append(f'<table:table table:name="{sheet}">{body}</table:table>')
    decoded = set(workbook.decode_ods(ods_bytes("".join(tables))))
    assert decoded == rows


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffle_files()
    assert materialize(spark.range(1000).groupBy("id").count(), "groups")[1] == 1000
    waited = 0
    while (left := shuffle_files() - before) and waited < 50:
        time.sleep(0.1)
        waited += 1
    assert not left


def test_tasks_grow_with_stored_cells(spark, tmp_path, monkeypatch):
    def most_tasks(cells: int) -> int:
        rows = spark.range(cells).selectExpr("'a.ods' path", "'1a' sheet", "int(id) row_idx", "1 col_idx", "'string' value_type", "uuid() value")
        rows.write.parquet(f"{tmp_path}/{cells}/sheet_cells.parquet")
        tables.read_table(spark, f"{tmp_path}/{cells}", "sheet_cells")
        return int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))

    monkeypatch.setattr(tables, "CELL_BYTES", 10_000)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert most_tasks(20_000) > 3 * most_tasks(5_000) > 3 * usual
    monkeypatch.undo()
    assert most_tasks(10) == usual
