"""The landing folder: new files as a binary listing ``(path, modificationTime, length, content)``."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.functions import file_name


def scan_landed_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Files under ``folder`` (recursively) whose name matches ``glob``, with their bytes.

    ``content`` is only read when selected, so a listing of names and sizes
    touches no file contents.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def glob_regex(glob: str) -> str:
    """A case-sensitive regular expression equivalent to a file-name glob (``*``, ``?``, ``[...]``)."""
    out, i = [], 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[" and "]" in glob[i + 1:]:
            end = glob.index("]", i + 1)
            body = glob[i + 1:end]
            out.append("[" + ("^" + body[1:] if body.startswith("!") else body) + "]")
            i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "(?s)^" + "".join(out) + "\\z"


def list_landed_files(files: DataFrame, glob: str = "*.ods") -> DataFrame:
    """Landed files whose name (last ``/`` segment) matches ``glob``: path, arrival time, size in bytes."""
    matching = files.where(file_name("path").rlike(glob_regex(glob)))
    return matching.select("path", "modificationTime", F.col("length").cast("bigint").alias("length"))


# The ``*.ods`` listing stated in SQL (DuckDB dialect) over a view named landed_files.
LIST_LANDED_FILES_SQL = r"""
SELECT path, CAST(modificationTime AS TIMESTAMP) AS modificationTime, CAST(length AS BIGINT) AS length
FROM landed_files
WHERE regexp_matches(string_split(path, '/')[-1], '^.*\.ods$')
"""
