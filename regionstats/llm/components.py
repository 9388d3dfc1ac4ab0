"""Connected components of a large graph of numbered nodes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from regionstats.sources.store import materialize

#: Links that one task joins at once (16 bytes each, and a few times that while it works).
BLOCK = 1_000_000


def block_roots(node: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node that these links connect to a smaller one, and the smallest that it is connected to."""
    ids, ends = np.unique(np.concatenate((node, root)), return_inverse=True)
    one, other = ends[: len(node)], ends[len(node) :]
    lowest = np.arange(len(ids))
    while len(one):
        # Of two joined trees, the top of one goes below the other's smaller top; then all nodes point to their top.
        np.minimum.at(lowest, np.maximum(lowest[one], lowest[other]), np.minimum(lowest[one], lowest[other]))
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
        apart = lowest[one] != lowest[other]
        one, other = one[apart], other[apart]
    below = lowest != np.arange(len(ids))
    return ids[below], ids[lowest[below]]


def _shortened(block: int):
    """Replace each block of links by links to the smallest node that the block connects, which are never more."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def joined() -> pa.RecordBatch:
            node, root = block_roots(*(np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("node", "root")))
            return pa.record_batch({"node": node, "root": root})

        for batch in batches:
            if held and rows + batch.num_rows > block:
                yield joined()
                held, rows = [], 0
            held.append(batch)
            rows += batch.num_rows
        if held:
            yield joined()

    return shorten


def connected_components(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, two integer ids); the root is the smallest id reachable.

    Each task first joins the links that it has, ``block`` at a time. When no
    more than one block is left, one task joins the rest. Otherwise rounds
    follow: each hooks a node's larger neighbours, then its smaller ones, to the
    smallest node it knows, which shortens all paths at once; the number of
    rounds grows with the logarithm of the longest path. Rounds are written to
    the shared folder, so a lost executor repeats one round at most. The work
    stops when a round changes no link. A link between a node and itself says
    nothing; without links there are no rows.
    """
    shape = "node long, root long"
    ends = [F.greatest("a", "b").cast("long").alias("node"), F.least("a", "b").cast("long").alias("root")]
    current, rows = materialize(links.where("a != b").select(*ends).mapInArrow(_shortened(block), shape), "components")
    if rows <= block:
        return materialize(current.coalesce(1).mapInArrow(_shortened(block), shape), "components")[0]
    before = None
    while True:
        both = current.unionByName(current.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        hooked = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        lowest = hooked.groupBy("node").agg(F.min("root").alias("least"))
        inner = hooked.join(lowest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        # A round never adds rows, so repeated ones need no shuffle of their own; the last round leaves one for each node.
        seen = Observation()
        changed = inner.unionByName(lowest.withColumnRenamed("least", "root")).observe(
            seen, F.sum(F.xxhash64("node", "root").bitwiseAND(F.lit(0x7FFFFFFF))).alias("links")
        )
        current, rows = materialize(changed, "components")
        state = rows, seen.get["links"]
        if state == before:
            return current
        before = state
