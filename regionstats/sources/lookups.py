"""Region lookup files that land beside the workbooks, as rows of ``(path, content)``."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.functions import file_name
from regionstats.schemas import REGION_LOOKUP

LOOKUP_FILE = "region_lookup.csv"
_COLUMNS = REGION_LOOKUP.fieldNames()


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = csv.ConvertOptions(
        column_types={c: pa.string() for c in _COLUMNS}, include_columns=_COLUMNS, include_missing_columns=True,
        null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=True,
    )
    for batch in batches:
        for content in batch.column("content"):
            if content.as_py():
                yield from csv.open_csv(io.BytesIO(content.as_py()), parse_options=csv.ParseOptions(newlines_in_values=True), convert_options=options)


def landed_lookup_lines(files: DataFrame) -> DataFrame:
    """Every data line, repeats included, of the files named ``region_lookup.csv``.

    Columns are found by their header names and are missing values where a file
    lacks them; so are empty fields. Quoted fields may hold commas and line
    breaks. Each file is read in blocks by one task.
    """
    named = files.where(file_name("path") == LOOKUP_FILE).select("path", "content")
    parts = max(1, files.sparkSession.sparkContext.defaultParallelism)
    return named.repartition(parts, "path").select("content").mapInArrow(_lines, REGION_LOOKUP)
