"""Exact top-k search by inner product, without random access to vectors.

Each component of a block of vectors is a list sorted by value. A query reads
all lists from the end that helps it most, ever deeper. What it has read gives
every vector a lower and an upper bound for its score: components not yet seen
lie between the next value in their list and the list's far end. Once no other
vector's upper bound reaches the k-th best lower bound, reading stops and the
few vectors left get their exact scores. Many queries read a block together,
so that a level of depth costs a few matrix products.

Blocks of vectors meet blocks of queries in Spark tasks; the best of each
block are ranked once more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors and queries that meet in one task.
BLOCK, QUERIES = 8192, 1024
#: Shares of the lists that are read before each look at the bounds.
LEVELS = (0.9, 0.97)
#: Times k vectors that may be left for exact scores.
LEFT = 8


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """``id, vector`` with components ``floor(scale * x)``.

    Vectors that are missing or empty, or hold a missing or non-finite
    component, are left out, as are rows without an id.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & usable).select(F.col(id_col).alias("id"), vector.alias("vector"))


def _exact_type(vectors: np.ndarray, queries: np.ndarray) -> type:
    """The fastest number type in which all sums are exact."""
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    return np.float32 if most < 2**22 else np.float64 if most < 2**51 else np.int64


def bounds(values: np.ndarray, rank: np.ndarray, lists: np.ndarray, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest scores that each vector can have for each query once ``depth`` entries of every list are read."""
    n, kind = len(values), values.dtype
    if depth == n:
        scores = values @ queries.T
        return scores, scores
    rising, falling = np.maximum(queries, 0).T, np.minimum(queries, 0).T
    high, low = rank >= n - depth, rank < depth
    seen = (values * high) @ rising + (values * low) @ falling
    unseen_high, unseen_low = (~high).astype(kind), (~low).astype(kind)
    upper = seen + unseen_high @ (lists[n - depth - 1][:, None] * rising) + unseen_low @ (lists[depth][:, None] * falling)
    lower = seen + unseen_high @ (lists[0][:, None] * rising) + unseen_low @ (lists[-1][:, None] * falling)
    return lower, upper


def best_of_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best vectors of a block, itself excepted: numbers of queries, ids and scores.

    Ties go to the smaller id, as they do over all blocks.
    """
    kind = _exact_type(vectors, queries)
    n = len(ids)
    order = np.argsort(vectors, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(vectors, order, axis=0).astype(kind)
    values, queries = vectors.astype(kind), queries.astype(kind)
    waiting = np.arange(len(queries))
    found = [(np.zeros(0, np.int64),) * 3]
    for level in (*LEVELS, 1.0):
        depth = min(n, math.ceil(level * n))
        lower, upper = bounds(values, rank, lists, queries[waiting], depth)
        own = ids[:, None] == query_ids[waiting][None, :]
        least = np.iinfo(np.int64).min if kind is np.int64 else -np.inf
        lower = np.where(own, least, lower)
        bar = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(waiting), least)
        open_ = (upper >= bar) & ~own
        done = open_.sum(axis=0) <= (LEFT * k if depth < n else n)
        for column in np.flatnonzero(done):
            query, rows = waiting[column], np.flatnonzero(open_[:, column])
            scores = upper[rows, column] if depth == n else values[rows] @ queries[query]
            best = np.lexsort((ids[rows], -scores))[:k]
            found.append((np.full(len(best), query), ids[rows[best]], scores[best].astype(np.int64)))
        waiting = waiting[~done]
        if not len(waiting):
            break
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each vector that ``is_query`` holds for: its ``k`` best others as ``query_id, rank, vec_id, score``.

    Ties go to the smaller id; with fewer than ``k`` others, all are returned.
    Vectors of unequal length raise an error. An empty table gives an empty
    result.
    """
    whole = quantised(vectors, id_col, vector_col)
    asking = quantised(vectors.where(is_query), id_col, vector_col)
    n, length, longest = whole.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if length != longest:
        raise ValueError(f"vectors have from {length} to {longest} components")
    sizes = n, asking.count()
    blocks, groups = (max(1, -(-n // size)) for n, size in zip(sizes, (BLOCK, QUERIES), strict=True))
    kind = whole.schema["id"].dataType.simpleString()

    def pack(table: pa.Table) -> pa.Table:
        vector = table["vector"].combine_chunks().flatten().to_numpy().astype(np.int64)
        small = vector.astype(np.int16)
        return pa.table({"block": table["block"].slice(0, 1), "ids": [table["id"].to_numpy().tobytes()], "values": [(small if (small == vector).all() else vector).tobytes()]})

    def packed(rows: DataFrame, parts: int, name: str) -> DataFrame:
        split = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        return split.groupBy("block").applyInArrow(pack, "block int, ids binary, values binary").withColumnsRenamed({c: f"{name}_{c}" for c in ("block", "ids", "values")})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["v_ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                queries, rows, scores = best_of_block(ids, _rows(row["v_values"], len(ids), length), asked, _rows(row["q_values"], len(asked), length), k)
                yield pa.record_batch({"query_id": asked[queries], "vec_id": rows, "score": scores})

    meeting = packed(whole.select(F.col("id").cast("long"), "vector"), blocks, "v").withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = meeting.join(packed(asking.select(F.col("id").cast("long"), "vector"), groups, "q"), "q_block")
    found = pairs.repartition(blocks * groups, "v_block", "q_block").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("query_id").cast(kind), "rank", F.col("vec_id").cast(kind), "score")


def _rows(values: bytes, count: int, length: int) -> np.ndarray:
    """The vectors of a packed block, one a row."""
    return np.frombuffer(values, np.int16 if len(values) == 2 * count * length else np.int64).reshape(count, length).astype(np.int64)
