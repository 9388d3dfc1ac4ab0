"""The four hierarchy models built over the stored tables.

``region_closure`` and ``filtered_hierarchy`` describe the regional hierarchy;
``chargers_atomic`` and ``evs_atomic`` keep only the finest-grain rows per
quarter, so a dashboard can sum them at any level without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.operators.hierarchy import atomize_facts, flatten_levels, transitive_closure, walk_paths

# The root of the name walk: lines named like this are roots even when they have a parent.
ROOT_NAME = "United Kingdom"


def region_closure(lookup: DataFrame) -> DataFrame:
    """Every (ancestor_ons, descendant_ons) pair of the lookup by code, each code its own ancestor."""
    return transitive_closure(lookup, node="region_ons", parent="parent_ons")


def filtered_hierarchy(lookup: DataFrame, max_depth: int = 6) -> DataFrame:
    """Region dimension walked down by names from the roots, with depth and six level columns."""
    walked = walk_paths(lookup, root_name=ROOT_NAME, max_depth=max_depth)
    flat = flatten_levels(walked, n=6)
    return flat.select(
        "region_ons", "region_name", "parent", F.col("depth").cast("int").alias("depth"),
        *[f"level{i}" for i in range(1, 7)],
    )


def chargers_atomic(chargers: DataFrame, closure: DataFrame) -> DataFrame:
    """Finest-grain charger rows per quarter: region_ons, quarter, all and fast chargers."""
    kept = atomize_facts(chargers, closure, node="region_ons", period="quarter")
    return kept.select("region_ons", "quarter", "all_chargers", "fast_chargers")


def evs_atomic(registrations: DataFrame, closure: DataFrame) -> DataFrame:
    """Finest-grain vehicle rows per quarter; a descendant with any fuel removes every fuel of its ancestor."""
    kept = atomize_facts(registrations, closure, node="region_ons", period="quarter")
    return kept.select("region_ons", "quarter", "fuel_type", "vehicles")


def hierarchy_anomalies(lookup: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Lookup lines that break the hierarchy, one row per code and problem.

    Identical repeated lines count once. Problems: ``repeated code`` (a code on
    two or more different lines), ``orphan`` (a parent code with no line of its
    own), ``cycle`` (a code that is its own strict ancestor), ``no name``,
    ``named like parent`` and ``parent name mismatch`` (the parent name matches
    none of the names on the parent code's lines). Comparisons are exact.
    Every check is an aggregate or an equi-join; the cycle test looks for
    closure pairs that also hold reversed.
    """
    lines = lookup.select("region_ons", "region_name", "parent", "parent_ons").distinct()
    codes = lines.select(F.col("region_ons").alias("parent_ons")).distinct()
    closure = closure if closure is not None else region_closure(lookup)

    def tagged(df: DataFrame, problem: str) -> DataFrame:
        return df.select("region_ons", F.lit(problem).alias("problem"))

    repeated = lines.groupBy("region_ons").count().where(F.col("count") > 1)
    orphan = lines.where(F.col("parent_ons").isNotNull()).join(codes, "parent_ons", "left_anti")
    strict = closure.where(F.col("ancestor_ons") != F.col("descendant_ons"))
    there, back = strict.alias("there"), strict.alias("back")
    on_cycle = there.join(
        back,
        (F.col("there.ancestor_ons") == F.col("back.descendant_ons"))
        & (F.col("there.descendant_ons") == F.col("back.ancestor_ons")),
        "left_semi",
    ).select(F.col("ancestor_ons").alias("region_ons"))
    own_parent = lines.where(F.col("parent_ons") == F.col("region_ons"))
    no_name = lines.where(F.col("region_name").isNull())
    like_parent = lines.where(F.col("region_name") == F.col("parent"))
    with_parent = lines.where(F.col("parent").isNotNull() & F.col("parent_ons").isNotNull()).join(
        codes, "parent_ons", "left_semi"
    ).alias("l")
    names = lines.select(F.col("region_ons").alias("p_ons"), F.col("region_name").alias("p_name")).alias("m")
    mismatch = with_parent.join(
        names, (F.col("l.parent_ons") == F.col("m.p_ons")) & (F.col("l.parent") == F.col("m.p_name")), "left_anti"
    )
    found = (
        tagged(repeated, "repeated code")
        .unionByName(tagged(orphan, "orphan"))
        .unionByName(tagged(on_cycle, "cycle"))
        .unionByName(tagged(own_parent, "cycle"))
        .unionByName(tagged(no_name, "no name"))
        .unionByName(tagged(like_parent, "named like parent"))
        .unionByName(tagged(mismatch, "parent name mismatch"))
    )
    return found.distinct()
