"""Mix sources to target weights by whole documents, as a subset-sum budget.

Each source gets a share of the mix by weight. Its documents are counted by
exact length; a plan takes about the same share of every length and closes the
remaining gap with a bounded knapsack over the lengths that are left. Documents
of a length are then drawn in a seeded order. Plans work on counts of lengths,
of which there are few however many documents there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from regionstats.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which the documents of one source and length are dealt, so that a common length isn't drawn in one task.
PARTS = 256


def shared_budget(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Split ``budget`` by weight; no share exceeds ``most`` times its size, and what is over is shared again."""
    room = np.array([most * s for s in sizes], dtype=float)
    weight, out = np.array(weights, dtype=float), np.zeros(len(sizes))
    open_ = np.ones(len(sizes), dtype=bool)
    left = min(float(budget), float(room.sum()))
    while open_.any():
        share = left * weight / weight[open_].sum()
        over = open_ & (share >= room)
        if not over.any():
            out[open_] = share[open_]
            break
        out[over] = room[over]
        left -= float(room[over].sum())
        open_ &= ~over
    return out.tolist()


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their total comes as near below ``budget`` as possible.

    A proportional share of every length comes first, with what rounding leaves
    carried on to the next shorter length. It leaves a gap of a few documents,
    which a knapsack over reachable totals (one bit each) fills from documents
    not yet taken.
    """
    order = np.argsort(-lengths)
    kept_back = min(int(budget), 8 * int(np.median(lengths)))
    taken, left = np.zeros(len(lengths), dtype=np.int64), int(budget) - kept_back
    rest = int((lengths * counts).sum())
    for i in order.tolist():
        length, count = int(lengths[i]), int(counts[i])
        if length and rest:
            taken[i] = min(count, (left * count * length // rest + length // 2) // length, left // length)
        left -= int(taken[i]) * length
        rest -= count * length
    left += kept_back
    reach, steps = 1, []
    for i in order[::-1].tolist():
        length, spare = int(lengths[i]), int(counts[i] - taken[i])
        spare = min(spare, left // length if length else 0)
        size = 1
        while spare > 0 and not reach >> left & 1:
            size = min(size, spare)
            steps.append((reach, i, size))
            reach |= (reach << size * length) & ((1 << left + 1) - 1)
            spare, size = spare - size, size * 2
    total = reach.bit_length() - 1
    for before, i, size in reversed(steps):
        if not before >> total & 1:
            taken[i] += size
            total -= size * int(lengths[i])
    return taken


def mix_sources(
    docs: DataFrame, weights: Sequence[float], budget: float, most: int = 2, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often each document enters the mix: ``id_col, size, source_size, target, copies, taken``.

    Sizes are words. Sources, in order of their names with a missing name last,
    take ``weights`` in turn and share ``budget`` times all words; a target
    stays within ``most`` times its source. Up to whole multiples of a source
    every document is taken, and the rest is drawn by ``seed``, so reruns
    agree. Texts without words have size 0, count for nothing and are taken as
    often as the source's whole multiples. Rows repeated with the same id are
    drawn alike when possible; an empty table gives an empty result. The driver
    holds one row for each source.
    """
    spark = docs.sparkSession
    sized, _ = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "id"))
        .withColumn("part", F.pmod("draw", F.lit(PARTS)).cast("int")),
        "document-sizes",
    )
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["total"] for r in totals]
    targets = shared_budget(sizes, [weights[i % len(weights)] for i in range(len(totals))], budget * sum(sizes), most)
    goals = [(r["source"], s, t, *(divmod(round(t), s) if s else (1, 0))) for r, s, t in zip(totals, sizes, targets, strict=True)]
    shares = spark.createDataFrame([g[:4] for g in goals], "source string, source_size long, target double, whole int")
    rest = {g[0]: g[4] for g in goals}

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        name = group["source"].iloc[0]
        taken = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), rest[None if pd.isna(name) else name])
        return group.assign(quota=taken)[["source", "size", "quota"]]

    quotas = lengths.groupBy("source").applyInPandas(fit, "source string, size long, quota long")
    by_part = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(by_part), F.lit(0)))
    parts = _same(parts, quotas, "source", "size").withColumn("quota", F.greatest(F.col("quota") - F.col("before"), F.lit(0)))
    drawn = Window.partitionBy("source", "size", "part").orderBy("draw", "id")
    ranked = sized.withColumn("place", F.row_number().over(drawn))
    chosen = _same(_same(ranked, parts.select("source", "size", "part", "quota"), "source", "size", "part"), shares, "source")
    copies = F.col("whole") + (F.col("place") <= F.col("quota")).cast("int")
    return chosen.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def _same(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on ``keys``, where missing values are equal."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    condition = [left[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return left.join(renamed, condition).drop(*(f"_{k}" for k in keys))


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each row as often as ``mix`` takes it; rows without an id are left out."""
    copies = mix.where("copies > 0").select(F.col(id_col).alias("taken_id"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    return rows.join(copies, F.col(f"document.{id_col}") == F.col("taken_id")).select("document.*")
