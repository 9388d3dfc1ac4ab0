"""Find and remove passages of a benchmark in training documents, with DataFrame functions only.

Each run of ten words of a benchmark item is a window. All windows are sent to
every executor as a hash table, whose size is measured first; a larger table is
sent in parts, one scan of the documents for each. A scan hashes every window of
a document, looks it up and compares the words themselves. Only hits leave the
scan: no text is shuffled.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionstats.sources.store import BROADCAST_BYTES, materialize

#: Words of a window. A shorter item is one window.
WINDOW = 10
#: Everything but letters, digits and non-ASCII characters separates words.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def normalised_words(text: Column) -> Column:
    """The words of ``text`` in order, A-Z in lower case; a missing text has none."""
    text = F.coalesce(text, F.lit(""))
    # In plain ASCII, Spark's own lower does the same and is faster.
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, f"[{SEPARATORS}]+"), "")


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``words, items`` for each distinct window of ``benchmark``: its words and the ids (as text) of its items."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("words"))
    return windows.groupBy("words").agg(F.collect_set("item").alias("items"))


def _hits(docs: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """``id, text_hash, n_words, start, stop, items`` for every place of ``docs`` where one of the broadcast ``windows`` occurs.

    A document gives a row for each place and length, and one for its empty
    window. Rows, hashes and lookups are one loop of generated code. A window
    that the end of a text cuts short differs from every stored one.
    """
    place, size = F.col("place"), F.greatest(F.size("words"), F.lit(1))
    length = F.when(place < 0, F.lit(0)).otherwise(F.get(F.lit(lengths).cast("array<int>"), F.floor(place / size).cast("int")))
    placed = docs.select("*", F.explode(F.sequence(F.lit(-1), F.size("words") * len(lengths) - 1)).alias("place"))
    placed = placed.select("id", "text_hash", "words", (F.greatest(place, F.lit(0)) % size).alias("start"), length.alias("length"))
    own = F.slice("words", F.col("start") + 1, F.col("length"))
    # The hash alone is the join key. As a second key, the words would be compared for every row instead of for hits.
    same = (F.xxhash64(own) == F.xxhash64("window")) & F.coalesce(own == F.col("window"), F.lit(False))
    return placed.join(F.broadcast(windows), same).select(
        "id", "text_hash", F.size("words").alias("n_words"), "start", (F.col("start") + F.col("length")).alias("stop"), "items"
    )


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document: its id, ``text_hash``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the stretches of words (``start`` from 0, ``stop`` after the
    last) that windows of ``benchmark`` cover, in order and apart; ``items`` are
    the ids of the items with a window there, as text and in order. A missing
    or empty text has no words and no spans. Rows repeated with one id and text
    give one row; of different texts with one id, each has its own. Items
    without words count for nothing; an item without an id marks words but isn't
    listed. Other columns may hold anything.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), normalised_words(F.col(text_col)).alias("words"))
    windows, _ = materialize(benchmark_windows(benchmark), "benchmark-windows")
    texts = F.aggregate(F.concat("words", "items"), F.lit(64).cast("long"), lambda size, text: size + 24 + F.octet_length(text))
    measured = windows.agg(F.sum(texts).alias("bytes"), F.collect_set(F.size("words")).alias("lengths")).first()
    lengths, parts = sorted(measured["lengths"]), 1 + (measured["bytes"] or 0) // BROADCAST_BYTES
    # Every document has the empty window, so each comes out of the first scan.
    empty = spark.range(1).select(*(F.array().cast("array<string>").alias(name) for name in ("window", "items")))
    part = F.pmod(F.xxhash64("words"), F.lit(parts))
    sent = [windows.where(part == number).withColumnRenamed("words", "window") for number in range(parts)]
    hits = functools.reduce(DataFrame.unionByName, (_hits(rows, table, lengths) for table in [sent[0].unionByName(empty), *sent[1:]]))

    document = ["id", "text_hash"]
    order = Window.partitionBy(*document).orderBy("start", "stop")
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = hits.withColumn("begins", (F.coalesce(reached, F.lit(-1)) < F.col("start")).cast("int"))
    spans = apart.withColumn("span", F.sum("begins").over(order)).groupBy(*document, "span").agg(
        F.max("n_words").alias("n_words"), F.min("start").alias("start"), F.max("stop").alias("stop"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    found = F.filter(F.sort_array(F.collect_list(F.struct("start", "stop"))), lambda s: s["stop"] > s["start"])
    return spans.groupBy(*document).agg(
        F.max("n_words").alias("n_words"), found.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    ).withColumnRenamed("id", id_col)


def covered_words(spans: Column) -> Column:
    """How many words ``spans`` hold together."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what separates each from the next word."""
    word = rf"[^{SEPARATORS}]+[{SEPARATORS}]*"
    pieces = F.regexp_extract_all(text, F.lit(word), F.lit(0))
    begins, ends = F.concat(F.array(F.lit(0)), spans["stop"]), F.concat(spans["start"], F.array(F.size(pieces)))
    kept = F.zip_with(begins, ends, lambda begin, end: F.slice(pieces, begin + 1, end - begin))
    return F.concat(F.regexp_extract(text, f"^[{SEPARATORS}]*", 0), F.array_join(F.flatten(kept), ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, whole: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that ``benchmark`` has too, or without the documents that hold one (``whole``).

    Columns, and rows without a passage, stay as they are, repeated ones included.
    """
    found = benchmark_passages(docs, benchmark, id_col, text_col).where(F.size("spans") > 0)
    found = found.select(F.col(id_col).alias("_found_id"), F.col("text_hash").alias("_found_text"), F.col("spans").alias("_found_spans"))
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    same = F.col(f"document.{id_col}").eqNullSafe(F.col("_found_id")) & (F.xxhash64(f"document.{text_col}") == F.col("_found_text"))
    if whole:
        return rows.join(found, same, "left_anti").select("document.*")
    text = F.col(f"document.{text_col}")
    cut = F.when(F.col("_found_spans").isNull(), text).otherwise(without_spans(text, F.col("_found_spans")))
    return rows.join(found, same, "left").select(F.col("document").withField(text_col, cut).alias("document")).select("document.*")
