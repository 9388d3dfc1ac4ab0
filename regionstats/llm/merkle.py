"""Merkle manifest of a table: one root hash for all rows, and a short proof for each of them.

A row's leaf is the hash of its columns. Each part of the table (such as a
language) has a tree over its leaves, eight nodes to a parent, and the parts'
roots are the leaves of a last tree. Positions come from a distributed sort.

Only every third level is stored. Its nodes are the roots of aligned subtrees
of 512 nodes of the stored level below. A proof needs the levels between too:
a task regenerates those of one subtree from its stored nodes, takes the
siblings of each path and lets them go. Subtrees are independent, so a large
part is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionstats.sources.store import materialize

#: Children of a node, and levels from one stored level to the next.
WIDTH, STEP = 8, 3
SUBTREE = WIDTH**STEP
#: One level of a proof: how many siblings stand before the node, and the hashes of all siblings, joined.
PROOF = "array<struct<before int, siblings string>>"


def leaf_hash(columns: Sequence[str]) -> Column:
    """Hash of a row: each column as its length in UTF-8 bytes, a colon and its value, or ``-`` where it is missing."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` lead to."""

    def parent(node: Column, level: Column) -> Column:
        split = level["before"] * 64
        return F.sha2(F.concat(F.substr(level["siblings"], F.lit(1), split), node, F.substr(level["siblings"], split + 1)), 256)

    return F.aggregate(proof, leaf, parent)


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` (with ``tree``) with their ``place`` in their tree, counted from 0, and the tree's ``height``.

    Each task numbers the rows of its range of the order; only one count for
    each range and tree is added up, so a tree that holds most rows needs no
    task of its own.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered, _ = materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "ordered-nodes")
    task = F.shiftright("row", 33)
    tasks = numbered.groupBy("tree", task.alias("task")).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("task")) - F.col("rows")
    # As many levels as the last place has digits in base 8; a lone node is its own root.
    last = F.sum("rows").over(tree) - 1
    height = F.when(last > 0, F.length(F.conv(last.cast("string"), 10, WIDTH))).otherwise(0)
    tasks = tasks.select("tree", "task", (before - F.col("first")).alias("shift"), height.alias("height"))
    placed = numbered.withColumn("task", task).join(tasks, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift"))
    return materialize(placed.drop("row", "task", "shift"), "placed-nodes")[0]


def _levels(table: pa.Table) -> tuple[list[int], list[list[str]]]:
    """The order of a subtree's stored nodes, and its levels from them up to its root."""
    order = sorted(range(table.num_rows), key=table["place"].to_pylist().__getitem__)
    hashes = table["hash"].to_pylist()
    levels = [[hashes[i] for i in order]]
    for _ in range(min(STEP, table["height"][0].as_py())):
        nodes = levels[-1]
        levels.append([sha256("".join(nodes[i : i + WIDTH]).encode()).hexdigest() for i in range(0, len(nodes), WIDTH)])
    return order, levels


def _subtree() -> Column:
    """The number of the aligned subtree that holds a node."""
    return F.expr(f"place div {SUBTREE}").alias("subtree")


def _levels_above(leaves: DataFrame) -> list[DataFrame]:
    """Every third level above ``leaves``, up to the roots: ``tree, place, height, hash``; ``height`` counts the levels above."""

    def top(table: pa.Table) -> pa.Table:
        place, height = table["place"][0].as_py() // SUBTREE, max(0, table["height"][0].as_py() - STEP)
        return pa.table({"tree": table["tree"].slice(0, 1), "place": pa.array([place], pa.int64()), "height": pa.array([height], pa.int32()), "hash": _levels(table)[1][-1]})

    level, above = leaves.select("tree", "place", "height", "hash"), []
    # A tree of which one node is left is finished; its root goes up as it is.
    while (level.agg(F.max("height")).first()[0] or 0) > 0:
        level, _ = materialize(level.groupBy("tree", _subtree()).applyInArrow(top, "tree string, place long, height int, hash string"), "tree-level")
        above.append(level)
    return above


def _with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``tree_root`` and ``proof``: their own siblings, then those of their subtree's root in ``above``."""
    kept = [f for f in nodes.schema if f.name != "height"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + f", tree_root string, proof {PROOF}"

    def extract(table: pa.Table, upper: pa.Table) -> pa.Table:
        order, levels = _levels(table)
        rest, found = upper["proof"][0].as_py(), [None] * len(order)
        for place, row in enumerate(order):
            own = []
            for level in levels[:-1]:
                start, before = place - place % WIDTH, place % WIDTH
                run = level[start : start + WIDTH]
                own.append({"before": before, "siblings": "".join(run[:before] + run[before + 1 :])})
                place //= WIDTH
            found[row] = own + rest
        kind = pa.list_(pa.struct([("before", pa.int32()), ("siblings", pa.string())]))
        root = pa.array([upper["tree_root"][0].as_py()] * len(order), pa.string())
        return pa.table({**{f.name: table[f.name] for f in kept}, "tree_root": root, "proof": pa.array(found, kind)})

    upper = above.select("tree", F.col("place").alias("subtree"), "tree_root", "proof")
    return nodes.groupBy("tree", _subtree()).cogroup(upper.groupBy("tree", "subtree")).applyInArrow(extract, schema)


def _proven(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest of the stored ``levels`` with its proofs; ``roots`` are the highest with theirs."""
    for level in [*levels[-2:0:-1], levels[0]]:
        roots = _with_proofs(level, roots)
    return roots


@dataclass
class Manifest:
    """Stored levels of a table's trees (``parts``) and of the tree over their roots (``tops``), and the hash of it all.

    ``root`` is None for an empty table.
    """

    columns: list[str]
    id_col: str
    parts: list[DataFrame]
    tops: list[DataFrame]
    root: str | None


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", part_col: str = "lang") -> Manifest:
    """Hash ``columns`` of every row of ``docs`` and build the trees.

    The rows of each ``part_col`` value are the leaves of a tree, in order of
    ``id_col``; a missing id comes first, and rows with one id follow their
    hashes. Parts are in the order of their names' bytes, rows without a name
    being the first. A missing value and an empty one have different hashes.
    """
    # "" is the part without a name; "=" before the other names keeps their order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf_hash(columns).alias("hash"))
    leaves = _placed(rows, ["id", "hash"])
    parts = [leaves, *_levels_above(leaves)]
    tops = _placed(parts[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "hash"), ["part"])
    tops = [tops, *_levels_above(tops)]
    root = tops[-1].first()
    return Manifest(list(columns), id_col, parts, tops, root["hash"] if root else None)


def proofs(manifest: Manifest, docs: DataFrame | None = None) -> DataFrame:
    """For every row of the manifest: its id, ``leaf``, ``part_root``, ``root`` and ``proof`` (see :func:`folded`).

    With ``docs``, another state of the table, ``claimed`` is the hash that the
    row with this id has there, missing when there is none; rows repeated with
    one id are matched in order of their hashes.
    """
    leaves = manifest.parts[0]
    if docs is not None:
        nth = F.row_number().over(Window.partitionBy("id").orderBy("hash"))
        claims = docs.select(F.col(manifest.id_col).alias("id"), leaf_hash(manifest.columns).alias("hash")).withColumn("nth", nth)
        claims = claims.select(F.col("id").alias("claimed_id"), F.col("nth").alias("claimed_nth"), F.col("hash").alias("claimed"))
        same = F.col("id").eqNullSafe(F.col("claimed_id")) & (F.col("nth") == F.col("claimed_nth"))
        leaves = leaves.withColumn("nth", nth).join(claims, same, "left").drop("nth", "claimed_id", "claimed_nth")
    none = F.array().cast(PROOF).alias("proof")
    tops = _proven(manifest.tops, manifest.tops[-1].select("tree", "place", F.col("hash").alias("tree_root"), none))
    roots = tops.select(F.col("part").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("hash").alias("tree_root"), "proof")
    found = _proven([leaves, *manifest.parts[1:]], roots)
    root = F.lit(manifest.root).cast("string").alias("root")
    claimed = ["claimed"] if docs is not None else []
    return found.select(F.col("id").alias(manifest.id_col), F.col("hash").alias("leaf"), F.col("tree_root").alias("part_root"), root, "proof", *claimed)


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Check another state of the table against ``manifest``: :func:`proofs` with ``folded_root`` and ``verified``.

    ``folded_root`` is where the row as it is in ``docs`` leads to; a row that
    changed or is missing there isn't verified.
    """
    rows = proofs(manifest, docs).withColumn("folded_root", folded(F.col("claimed"), F.col("proof")))
    return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
