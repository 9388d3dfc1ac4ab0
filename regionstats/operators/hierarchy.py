"""Ragged-hierarchy operators: closure, name walk, atomisation and roll-up.

All joins here use plain equality, so NULL keys never match; that is what lets
rows with unknown or missing codes pass through atomisation untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from regionstats.sources.store import broadcast_if_small, fresh_folder, materialize

ANCESTOR = "ancestor_ons"
DESCENDANT = "descendant_ons"


def transitive_closure(
    lookup: DataFrame,
    node: str = "region_ons",
    parent: str = "parent_ons",
    max_rounds: int = 64,
) -> DataFrame:
    """Reflexive transitive closure of a parent/child lookup as ``(ancestor_ons, descendant_ons)``.

    Every node (a non-NULL ``node`` value with a line of its own) is its own
    ancestor; a line whose ``parent`` equals a node makes its ``node`` a child of
    it, to any depth. Several parents are allowed and cycles terminate.

    The loop is semi-naive with path doubling and carries each pair's shortest
    distance. The first written round holds every pair up to distance 2;
    round ``k`` then adds the band of pairs whose shortest path is longer than
    ``2**k`` and at most ``2**(k+1)``, by joining the previous band with
    everything found so far and dropping known pairs. Distances stay exact: a
    shortest path splits at its ``2**k``-th step into a pair of the previous
    band and a known pair. The loop stops as soon as a band has no pair at its
    full reach, since a longer shortest path would have one as its prefix. A
    hierarchy of depth ``D`` takes about ``log2(D)`` rounds, each a single
    join and one shuffle. Every band is written to the shared
    checkpoint folder and read back, so lineage never grows and a lost
    executor only recomputes the current round.
    """
    spark = lookup.sparkSession
    folder = fresh_folder(spark, "closure")
    nodes = lookup.where(F.col(node).isNotNull()).select(F.col(node).alias(ANCESTOR)).distinct()
    edges = (
        lookup.where(F.col(node).isNotNull() & F.col(parent).isNotNull())
        .select(F.col(parent).alias(ANCESTOR), F.col(node).alias(DESCENDANT), F.lit(1).alias(_DIST))
        # Only codes with a line of their own are ancestors, so edges hang off nodes.
        .join(nodes, ANCESTOR, "left_semi")
    )
    selves = nodes.select(ANCESTOR, F.col(ANCESTOR).alias(DESCENDANT), F.lit(0).alias(_DIST))
    # The first round also takes two-step paths (edge joined to edge), so the
    # written base already holds every pair up to distance 2.
    up, down = edges.alias("up"), edges.alias("down")
    two_steps = up.join(down, F.col(f"up.{DESCENDANT}") == F.col(f"down.{ANCESTOR}")).select(
        F.col(f"up.{ANCESTOR}").alias(ANCESTOR), F.col(f"down.{DESCENDANT}").alias(DESCENDANT), F.lit(2).alias(_DIST)
    )
    base = (
        selves.unionByName(edges).unionByName(two_steps)
        .groupBy(ANCESTOR, DESCENDANT).agg(F.min(_DIST).alias(_DIST))
    )
    closure, _, longest = _write_round(base, f"{folder}/round-0")
    reach = 2
    band = closure.where(F.col(_DIST) == reach)
    for k in range(1, max_rounds + 1):
        if longest < reach:
            return closure.select(ANCESTOR, DESCENDANT)
        b, c = band.alias("b"), closure.alias("c")
        longer = (
            b.join(c, F.col(f"b.{DESCENDANT}") == F.col(f"c.{ANCESTOR}"))
            .select(
                F.col(f"b.{ANCESTOR}").alias(ANCESTOR),
                F.col(f"c.{DESCENDANT}").alias(DESCENDANT),
                (F.col(f"b.{_DIST}") + F.col(f"c.{_DIST}")).alias(_DIST),
            )
            .join(closure, [ANCESTOR, DESCENDANT], "left_anti")
            .groupBy(ANCESTOR, DESCENDANT)
            .agg(F.min(_DIST).alias(_DIST))
        )
        band, found, longest = _write_round(longer, f"{folder}/round-{k}")
        if found == 0:
            return closure.select(ANCESTOR, DESCENDANT)
        closure = closure.unionByName(band)
        reach *= 2
    raise RuntimeError(f"closure did not converge in {max_rounds} rounds")


# Shortest path length of a closure pair while the closure is built.
_DIST = "distance"


def _write_round(df: DataFrame, path: str) -> tuple[DataFrame, int, int]:
    """Write one band and read it back; its size and longest distance are observed during the write."""
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), F.max(_DIST).alias("longest"))
    counted.write.mode("errorifexists").parquet(path)
    stats = seen.get
    return df.sparkSession.read.parquet(path), int(stats["rows"]), int(stats["longest"] or 0)


def walk_paths(
    lookup: DataFrame,
    root_name: str = "United Kingdom",
    max_depth: int = 6,
    node: str = "region_ons",
    name: str = "region_name",
    parent: str = "parent",
) -> DataFrame:
    """Walk a lookup down from its roots by *name*, carrying depth and the path of names.

    A root is a line whose ``parent`` is NULL or whose ``name`` is ``root_name``.
    A line extends a walked line of depth below ``max_depth`` when its ``parent``
    equals that line's name and its own name differs (exact text; NULL never
    matches). Every line takes part, repeats included, so repeated lines and
    equal-named parents multiply rows. Each level is written once and joined to
    the lookup for the next, so there are at most ``max_depth - 1`` joins.
    """
    lines = lookup.select(F.col(node), F.col(name), F.col(parent))
    level = lines.where(F.col(parent).isNull() | (F.col(name) == F.lit(root_name))).select(
        node, name, parent, F.lit(1).alias("depth"), F.array(F.col(name)).alias("path")
    )
    level, rows = materialize(level, "level")
    levels = [level]
    child = lines.alias("c")
    while rows and len(levels) < max_depth:
        up = level.select(
            F.col(name).alias("p_name"), F.col("depth").alias("p_depth"), F.col("path").alias("p_path")
        ).alias("p")
        level = up.join(
            child, (F.col(f"c.{parent}") == F.col("p.p_name")) & (F.col(f"c.{name}") != F.col("p.p_name"))
        ).select(
            F.col(f"c.{node}").alias(node), F.col(f"c.{name}").alias(name), F.col(f"c.{parent}").alias(parent),
            (F.col("p.p_depth") + 1).alias("depth"),
            F.concat(F.col("p.p_path"), F.array(F.col(f"c.{name}"))).alias("path"),
        )
        level, rows = materialize(level, "level")
        levels.append(level)
    walked = levels[0]
    for more in levels[1:]:
        walked = walked.unionByName(more)
    return walked


def flatten_levels(paths: DataFrame, n: int = 6, path: str = "path") -> DataFrame:
    """Spread a path of names over ``level1`` .. ``level{n}``, NULL past its end."""
    cols = [c for c in paths.columns if c != path]
    return paths.select(
        *cols, *[F.try_element_at(F.col(path), F.lit(i)).alias(f"level{i}") for i in range(1, n + 1)]
    )


def strict_pairs(closure: DataFrame) -> DataFrame:
    """Closure pairs whose ancestor differs from the descendant."""
    return closure.where(F.col(ANCESTOR) != F.col(DESCENDANT))


def covered_keys(facts: DataFrame, closure: DataFrame, node: str, period: str) -> DataFrame:
    """Distinct (node, period) pairs that have a fact at some strict descendant.

    Facts are first reduced to distinct (node, period) so a hot node or a long
    run of repeated rows costs one row before the closure join.
    """
    present = (
        facts.where(F.col(node).isNotNull() & F.col(period).isNotNull()).select(node, period).distinct().alias("f")
    )
    pairs = strict_pairs(closure).alias("cp")
    return (
        present.join(pairs, F.col(f"f.{node}") == F.col(f"cp.{DESCENDANT}"))
        .select(F.col(f"cp.{ANCESTOR}").alias(node), F.col(f"f.{period}").alias(period))
        .distinct()
    )


def atomize_facts(facts: DataFrame, closure: DataFrame, node: str = "region_ons", period: str = "quarter") -> DataFrame:
    """Keep a fact row only when no strict descendant of its node has a row in its period.

    Presence of a row counts, whatever its measures. Comparisons are plain
    equality: rows with a NULL node or period, and nodes missing from the
    closure, are kept. Repeated rows are kept as they are. Other key columns
    (such as fuel) are deliberately not part of the test.
    """
    # Covered keys are bounded by codes x periods, not by the fact rows: written once
    # and broadcast when under the bound, so the facts are never shuffled for the anti join.
    covered = broadcast_if_small(covered_keys(facts, closure, node, period), "covered")
    return facts.join(covered, [node, period], "left_anti")


def _sum_or_null(c: str) -> Column:
    return F.sum(F.col(c)).alias(c)


def rollup_to_ancestors(
    atomic: DataFrame,
    closure: DataFrame,
    measures: Sequence[str],
    node: str = "region_ons",
    keys: Sequence[str] = ("quarter",),
) -> DataFrame:
    """Totals of atomic rows for every ancestor (itself included) and key.

    Sums skip NULLs and are NULL when every input is NULL. Rows are first
    pre-aggregated per (node, keys), so a hot node or the root, which is an
    ancestor of everything, never drags raw rows through the closure join;
    the partial sums are then re-aggregated per ancestor (map-side combine).
    Nodes without a closure row (unknown or NULL codes) fall out of the inner join.
    """
    keys = list(keys)
    partial = (
        atomic.where(F.col(node).isNotNull()).groupBy(node, *keys).agg(*[_sum_or_null(m) for m in measures]).alias("a")
    )
    joined = partial.join(closure.alias("cl"), F.col(f"a.{node}") == F.col(f"cl.{DESCENDANT}"))
    return joined.groupBy(F.col(f"cl.{ANCESTOR}").alias(node), *[F.col(f"a.{k}").alias(k) for k in keys]).agg(
        *[F.sum(F.col(f"a.{m}")).alias(m) for m in measures]
    )
