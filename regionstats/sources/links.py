"""Hyperlinks of release web pages, and the workbook link each release page carries.

Pages are parsed in the Python workers (``mapInArrow``) with the standard
library's HTML parser, which already ignores markup inside comments, scripts
and styles, lower-cases tag and attribute names, reads single, double and
unquoted values, and decodes character references such as ``&amp;``. Each
page is parsed whole; pages spread over partitions by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.functions import release_id

LINKS_SCHEMA = "page_id bigint, pos int, href string"
_ARROW_SCHEMA = pa.schema([("page_id", pa.int64()), ("pos", pa.int32()), ("href", pa.string())])

# Workbook links: the charger statistics workbook and the vehicle licensing workbook.
CHARGER_LINK_TEXT = "evci9001_"
VEHICLE_LINK_TEXT = "veh0142.ods"


class _AnchorCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        href = None
        for name, value in attrs:
            if name == "href":
                href = value
        if href:
            self.hrefs.append(href)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)


def page_links(html: str) -> list[str]:
    """Non-empty ``href`` values of the anchors of a page, in document order."""
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


def _links_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, positions, hrefs = [], [], []
        for page_id, html in zip(batch.column("page_id").to_pylist(), batch.column("html").to_pylist()):
            if html is None:
                continue
            for pos, href in enumerate(page_links(html), start=1):
                ids.append(page_id)
                positions.append(pos)
                hrefs.append(href)
        yield pa.RecordBatch.from_pydict({"page_id": ids, "pos": positions, "href": hrefs}, schema=_ARROW_SCHEMA)


def extract_links(pages: DataFrame) -> DataFrame:
    """``(page_id, pos, href)`` for every real anchor with a non-empty href, 1-based per page."""
    return pages.select("page_id", "html").mapInArrow(_links_batches, LINKS_SCHEMA)


def discover_release(links: DataFrame) -> DataFrame:
    """Per page, the first workbook link, its kind and the release id it carries.

    The first match is a ``min_by`` over the link position, an aggregate that
    needs no ordering of a page's links in one task.
    """
    is_charger = F.col("href").contains(CHARGER_LINK_TEXT)
    matches = links.where(is_charger | F.col("href").contains(VEHICLE_LINK_TEXT))
    first = matches.groupBy("page_id").agg(F.min_by("href", "pos").alias("href"))
    return first.select(
        "page_id",
        "href",
        F.when(F.col("href").contains(CHARGER_LINK_TEXT), F.lit("chargers")).otherwise(F.lit("vehicles")).alias("kind"),
        release_id("href").alias("release_id"),
    )


# Link extraction restated with regular expressions (DuckDB dialect) over a view named
# landing_pages: comments, scripts and styles are cut out, then every <a ...> start tag's
# href value is taken, unquoted and entity-decoded. It agrees with the parser on
# well-formed pages and serves as an independent check of it.
_SQL_HREF = r"""(?i)\shref\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
_SQL_STRIPPED = (
    "regexp_replace(regexp_replace(regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), "
    "'(?is)<script\\b.*?</script\\s*>', '', 'g'), '(?is)<style\\b.*?</style\\s*>', '', 'g')"
)

_SQL_HREF_LITERAL = _SQL_HREF.replace("'", "''")
_SQL_UNQUOTED = (
    "CASE WHEN quoted LIKE '\"%' OR quoted LIKE '''%' THEN substr(quoted, 2, length(quoted) - 2) ELSE quoted END"
)
_SQL_DECODED = (
    f"replace(replace(replace(replace(replace({_SQL_UNQUOTED}, '&lt;', '<'), '&gt;', '>'), "
    "'&quot;', '\"'), '&#39;', ''''), '&amp;', '&')"
)

EXTRACT_LINKS_SQL = f"""
WITH pages AS (
    SELECT page_id, regexp_extract_all({_SQL_STRIPPED}, '(?i)<a(\\s[^>]*)?>', 0) AS tags FROM landing_pages),
tags AS (SELECT page_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS i FROM pages),
vals AS (
    SELECT page_id, i, regexp_extract(tag, '{_SQL_HREF_LITERAL}', 1) AS quoted
    FROM tags WHERE regexp_matches(tag, '{_SQL_HREF_LITERAL}')),
decoded AS (SELECT page_id, i, {_SQL_DECODED} AS href FROM vals)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY i) AS INTEGER) AS pos, href
FROM decoded WHERE href <> ''
"""

DISCOVER_RELEASE_SQL = f"""
WITH l AS ({EXTRACT_LINKS_SQL}),
m AS (SELECT * FROM l WHERE contains(href, '{CHARGER_LINK_TEXT}') OR contains(href, '{VEHICLE_LINK_TEXT}')),
f AS (SELECT page_id, arg_min(href, pos) AS href FROM m GROUP BY page_id)
SELECT page_id, href,
       CASE WHEN contains(href, '{CHARGER_LINK_TEXT}') THEN 'chargers' ELSE 'vehicles' END AS kind,
       string_split(href, '/')[-2] AS release_id
FROM f
"""
