"""Exact deduplication of documents with DataFrame functions only.

Documents are grouped by a 128-bit hash of their normalised text together with
the text itself, so the aggregation compares bytes within a hash group and two
texts that share a hash stay apart. Spark combines copies on the map side
before the shuffle: a text that makes up a third of all rows leaves each task
as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of these characters (space, tab, line breaks, vertical tab, form feed) count as one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised_text(text: Column) -> Column:
    """``text`` with each run of white space replaced by one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``content_hash, text_sha256, keep_id, group_size``.

    ``keep_id`` is the smallest id with the text (null only when every copy
    lacks an id) and ``group_size`` the number of rows with it.
    """
    return (
        docs.select(F.col(id_col).alias("id"), normalised_text(F.col(text_col)).alias("content"))
        .withColumn("content_hash", F.md5("content"))
        .groupBy("content_hash", "content")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("content_hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Missing and empty texts are equal to each other, other columns are not
    looked at, and an empty table gives an empty result. A row without an id is
    counted in its group and kept only when no copy has an id. Rows repeated
    with the same id are all marked alike.
    """
    rows = docs.select(F.col(id_col), normalised_text(F.col(text_col)).alias("content")).select(
        F.col(id_col), F.md5("content").alias("content_hash"), F.sha2("content", 256).alias("text_sha256")
    )
    return rows.join(exact_groups(docs, id_col, text_col), ["content_hash", "text_sha256"]).select(
        F.col(id_col),
        "keep_id",
        "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, the one with the smallest id; columns stay as they are.

    Rows repeated with one id and text count once, different texts under one id
    all stay. Of copies that all lack an id, one stays.
    """
    content = normalised_text(F.col(text_col))
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.md5(content).alias("content_hash"), F.sha2(content, 256).alias("text_sha256"))
    keys = ["content_hash", "text_sha256"]
    first = exact_groups(docs, id_col, text_col).select(*(F.col(k).alias(f"kept_{k}") for k in keys), "keep_id")
    same = F.col(f"document.{id_col}").eqNullSafe(F.col("keep_id"))
    for key in keys:
        same &= F.col(key) == F.col(f"kept_{key}")
    return rows.join(first, same, "left_semi").dropDuplicates(keys).select("document.*")
