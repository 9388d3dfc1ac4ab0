"""The stored region closure, brought up to a new lookup by changing only pairs that differ.

A region's ancestors change only when it lies below a line that changed. Those
regions are found with one join to the stored closure. Their ancestors are
derived again, starting from unchanged regions above them; all others stay.

The closure is a base table and the changes since, so that an update writes only
the pairs that it adds or removes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.operators.hierarchy import ANCESTOR, DESCENDANT, transitive_closure
from regionstats.schemas import REGION_LOOKUP
from regionstats.sources.store import TableStore, materialize

PAIR = [ANCESTOR, DESCENDANT]
CLOSURE, CHANGES, LOOKUP = "region_closure", "region_closure_changes", "region_lookup"
CHANGES_SCHEMA = f"{ANCESTOR} string, {DESCENDANT} string, change string, step int"
ADDED, REMOVED = "added", "removed"


def stored_closure(store: TableStore) -> DataFrame:
    """All current pairs: those of the base table without removed ones, and added ones."""
    changes = store.read(CHANGES, CHANGES_SCHEMA).groupBy(*PAIR).agg(F.max_by("change", "step").alias("change"))
    base = store.read(CLOSURE).select(*PAIR).join(changes.select(*PAIR), PAIR, "left_anti")
    return base.unionByName(changes.where(F.col("change") == ADDED).select(*PAIR))


def _edges(lookup: DataFrame) -> DataFrame:
    """``parent, node`` for each line below a region that has a line itself, and for each region with no parent at all."""
    nodes = lookup.where("region_ons is not null").select(F.col("region_ons").alias("node")).distinct()
    lines = lookup.where("region_ons is not null and parent_ons is not null").select(F.col("parent_ons").alias("parent"), F.col("region_ons").alias("node"))
    below = lines.join(nodes.withColumnRenamed("node", "parent"), "parent", "left_semi").distinct()
    return below.unionByName(nodes.select(F.lit(None).cast("string").alias("parent"), "node"))


def closure_changes(closure: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Pairs that only one of the closures of the lookups ``old`` and ``new`` holds, with ``change``; ``closure`` is that of ``old``."""
    before, after = _edges(old).withColumn("old", F.lit(1)), _edges(new).withColumn("old", F.lit(-1))
    changed = before.unionByName(after).groupBy("parent", "node").agg(F.sum("old").alias("old")).where("old != 0").select("node").distinct()
    below = closure.join(changed.withColumnRenamed("node", ANCESTOR), ANCESTOR, "left_semi").select(F.col(DESCENDANT).alias("node"))
    affected, found = materialize(below.unionByName(changed).distinct(), "affected-regions")
    if not found:
        return closure.limit(0).withColumn("change", F.lit(ADDED))

    lines = new.join(affected.withColumnRenamed("node", "region_ons"), "region_ons", "left_semi")
    inner, _ = materialize(transitive_closure(lines), "affected-pairs")
    entries = after.where("parent is not null").join(affected, "node", "left_semi").join(affected.withColumnRenamed("node", "parent"), "parent", "left_anti")
    above = entries.join(closure.withColumnRenamed(DESCENDANT, "parent"), "parent").select(ANCESTOR, "node").distinct()
    outer = above.join(inner.withColumnRenamed(ANCESTOR, "node"), "node").select(*PAIR)
    now = inner.select(*PAIR).unionByName(outer).distinct().withColumn("old", F.lit(-1))
    known = closure.join(affected.withColumnRenamed("node", DESCENDANT), DESCENDANT, "left_semi").select(*PAIR, F.lit(1).alias("old"))
    pairs = known.unionByName(now).groupBy(*PAIR).agg(F.sum("old").alias("old")).where("old != 0")
    return pairs.select(*PAIR, F.when(F.col("old") > 0, REMOVED).otherwise(ADDED).alias("change"))


def update_region_closure(store: TableStore, lookup: DataFrame, landed: DataFrame | None) -> DataFrame:
    """Store ``landed`` as the lookup and update the closure; the pairs that changed, with ``change``.

    The first run stores ``lookup`` and its closure. Without a landed lookup
    nothing changes. The lookup is stored last, so an interrupted update is
    completed by the next run, and one more run changes nothing.
    """
    if not store.exists(CLOSURE):
        store.replace(CLOSURE, transitive_closure(lookup))
    if not store.exists(LOOKUP):
        store.replace(LOOKUP, lookup.select(*REGION_LOOKUP.names))
    nothing = store.spark.createDataFrame([], f"{ANCESTOR} string, {DESCENDANT} string, change string")
    if landed is None:
        return nothing
    new, _ = materialize(landed.where("region_ons is not null"), "landed-lookup")
    changes, found = materialize(closure_changes(stored_closure(store), store.read(LOOKUP), new), "closure-changes")
    if found:
        latest = F.lit(len(store.versions(CHANGES)) + 1)
        store.update(CHANGES, lambda earlier: earlier.unionByName(changes.withColumn("step", latest)), CHANGES_SCHEMA)
    store.replace(LOOKUP, new)
    return changes
