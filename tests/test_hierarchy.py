"""Closure, name walk, atomisation and roll-up on small hand-built hierarchies."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regionstats.operators.hierarchy import atomize_facts, rollup_to_ancestors, transitive_closure
from regionstats.plans import models
from regionstats.schemas import REGION_LOOKUP

# A small invented hierarchy: kingdom, two countries, a region with two areas, one more region.
LOOKUP = [
    ("K0", "United Kingdom", None, None),
    ("E0", "England", "United Kingdom", "K0"),
    ("W0", "Wales", "United Kingdom", "K0"),
    ("E1", "London", "England", "E0"),
    ("E4", "Portsmouth", "England", "E0"),
    ("E2", "Westminster", "London", "E1"),
    ("E3", "Hackney", "London", "E1"),
]


def _lookup(spark, rows=LOOKUP):
    return spark.createDataFrame(rows, REGION_LOOKUP)


def _pairs(df):
    return sorted((r.ancestor_ons, r.descendant_ons) for r in df.collect())


def test_closure_golden(spark):
    pairs = _pairs(models.region_closure(_lookup(spark)))
    assert len(pairs) == 19
    assert ("K0", "E3") in pairs and ("E1", "E2") in pairs and ("E4", "E4") in pairs
    assert ("E4", "E2") not in pairs


def test_closure_chain_orphan_cycle_and_multiple_parents(spark):
    chain = [(f"C{i}", f"c{i}", None if i == 0 else f"c{i - 1}", None if i == 0 else f"C{i - 1}") for i in range(7)]
    assert len(_pairs(models.region_closure(_lookup(spark, chain)))) == 28
    odd = [
        ("A", "a", None, None),
        ("B", "b", "a", "A"),
        ("B", "b2", "x", "X"),          # second parent code without a line of its own
        ("X1", "x1", "gone", "RETIRED"),  # orphan
        ("Y", "y", "z", "Z"),
        ("Z", "z", "y", "Y"),          # two-node cycle
        ("Z", "z", "y", "Y"),          # repeated line
    ]
    pairs = _pairs(models.region_closure(_lookup(spark, odd)))
    assert ("RETIRED", "X1") not in pairs and ("X", "B") not in pairs
    assert {("Y", "Y"), ("Y", "Z"), ("Z", "Y"), ("Z", "Z")} <= set(pairs)
    assert ("X1", "X1") in pairs and ("A", "B") in pairs
    assert len(pairs) == len(set(pairs))


def _bfs_closure(lines):
    nodes = {n for n, _ in lines if n is not None}
    children = defaultdict(set)
    for n, p in lines:
        if n is not None and p is not None:
            children[p].add(n)
    out = set()
    for a in nodes:
        seen, todo = {a}, [a]
        while todo:
            for c in children[todo.pop()]:
                if c not in seen:
                    seen.add(c)
                    todo.append(c)
        out |= {(a, d) for d in seen}
    return sorted(out)


codes = st.sampled_from([f"N{i}" for i in range(9)])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(codes, st.one_of(st.none(), codes, st.just("GONE"))), min_size=1, max_size=14))
def test_closure_equals_graph_search(spark, lines):
    lookup = spark.createDataFrame([(n, n.lower(), None, p) for n, p in lines], REGION_LOOKUP)
    assert _pairs(transitive_closure(lookup)) == _bfs_closure(lines)


def test_filtered_hierarchy_golden(spark):
    rows = {r.region_ons: r for r in models.filtered_hierarchy(_lookup(spark)).collect()}
    assert rows["E3"].depth == 4
    assert [rows["E3"][f"level{i}"] for i in range(1, 7)] == ["United Kingdom", "England", "London", "Hackney", None, None]
    assert rows["K0"].depth == 1


def test_filtered_hierarchy_drops_and_multiplies(spark):
    lines = LOOKUP + [
        ("E9", "Orphan", "Nowhere", "Z9"),
        ("E8", "london", "england", "E0"),      # parent name in another case: never reached
        ("E7", "England", "England", "E0"),     # named like its parent
        ("E5", "Soho", "London", "E1"),
        ("E6", "London", "England", "E0"),      # a second region named London
    ]
    rows = Counter(r.region_ons for r in models.filtered_hierarchy(_lookup(spark, lines)).collect())
    assert "E9" not in rows and "E8" not in rows and "E7" not in rows
    assert rows["E5"] == 2 and rows["E2"] == 2 and rows["E6"] == 1
    chain = [(f"C{i}", f"c{i}", None if i == 0 else f"c{i - 1}", None) for i in range(8)]
    depths = sorted(r.depth for r in models.filtered_hierarchy(_lookup(spark, chain)).collect())
    assert depths == [1, 2, 3, 4, 5, 6]


Q = [dt.date(2023, m, 1) for m in (1, 4, 7, 10)] + [dt.date(2024, 1, 1)]

FACTS = [
    # complete children: only the leaves stay
    ("K0", Q[0], 100.0), ("E0", Q[0], 80.0), ("W0", Q[0], 20.0), ("E1", Q[0], 50.0),
    ("E2", Q[0], 30.0), ("E3", Q[0], 20.0), ("E4", Q[0], 30.0),
    # ragged: London has no areas this quarter
    ("K0", Q[1], 110.0), ("E0", Q[1], 90.0), ("W0", Q[1], 20.0), ("E1", Q[1], 55.0), ("E4", Q[1], 35.0),
    # skipped levels
    ("K0", Q[2], 120.0), ("E2", Q[2], 40.0),
    # a NULL measure still removes its parent; unknown codes and NULL codes stay
    ("E1", Q[3], 60.0), ("E2", Q[3], None), ("Z9", Q[3], 5.0), (None, Q[3], 1.0), ("Z9", Q[3], 5.0),
    ("E2", None, 7.0),
]


def _facts(spark, rows=FACTS):
    return spark.createDataFrame(rows, "region_ons string, quarter date, all_chargers double")


def test_atomize_golden(spark):
    closure = models.region_closure(_lookup(spark))
    kept = Counter((r.region_ons, r.quarter) for r in atomize_facts(_facts(spark), closure).collect())
    assert kept == Counter({
        ("W0", Q[0]): 1, ("E2", Q[0]): 1, ("E3", Q[0]): 1, ("E4", Q[0]): 1,
        ("W0", Q[1]): 1, ("E1", Q[1]): 1, ("E4", Q[1]): 1,
        ("E2", Q[2]): 1,
        ("E2", Q[3]): 1, ("Z9", Q[3]): 2, (None, Q[3]): 1,
        ("E2", None): 1,
    })


def test_fuel_is_not_part_of_the_key(spark):
    closure = models.region_closure(_lookup(spark))
    regs = spark.createDataFrame(
        [("E1", Q[4], "Battery electric", 900.0), ("E1", Q[4], "Plug-in hybrid", 300.0), ("E2", Q[4], "Battery electric", 600.0)],
        "region_ons string, quarter date, fuel_type string, vehicles double",
    )
    kept = [(r.region_ons, r.fuel_type) for r in models.evs_atomic(regs, closure).collect()]
    assert kept == [("E2", "Battery electric")]


def test_atomize_laws(spark):
    closure = models.region_closure(_lookup(spark))
    once = atomize_facts(_facts(spark), closure)
    twice = atomize_facts(once, closure)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    pairs = {(a, d) for a, d in _pairs(closure) if a != d}
    kept = {(r.region_ons, r.quarter) for r in once.collect()}
    assert not any((a, dsc) in pairs for a, q in kept for dsc, q2 in kept if q == q2)


def test_rollup_totals_hold_when_children_are_complete(spark):
    closure = models.region_closure(_lookup(spark))
    atomic = atomize_facts(_facts(spark), closure)
    totals = {(r.region_ons, r.quarter): r.all_chargers
              for r in rollup_to_ancestors(atomic, closure, ["all_chargers"]).collect()}
    assert totals[("K0", Q[0])] == 100.0 and totals[("E1", Q[0])] == 50.0
    assert totals[("K0", Q[1])] == 110.0
    assert totals[("K0", Q[2])] == 40.0
    assert totals[("E1", Q[3])] is None
    assert ("Z9", Q[3]) not in totals


def test_hierarchy_anomalies_golden(spark):
    lines = LOOKUP + [
        ("E4", "Portsmouth City", "England", "E0"),   # a code renamed: two different lines
        ("E2", "Westminster", "London", "E1"),        # an identical repeated line counts once
        ("X1", "Oldtown", "Gone", "RETIRED"),         # parent code without a line
        ("Y1", "Y", "Z", "Z1"), ("Z1", "Z", "Y", "Y1"),  # two codes that are each other's parent
        ("S1", "Selfie", "Selfie", "S1"),             # its own parent, named like it
        ("N1", None, "England", "E0"),                # no name
        ("M1", "Mayfair", "london", "E1"),            # parent name differs in case
    ]
    got = sorted((r.region_ons, r.problem) for r in models.hierarchy_anomalies(_lookup(spark, lines)).collect())
    assert got == sorted([
        ("E4", "repeated code"),
        ("X1", "orphan"),
        ("Y1", "cycle"), ("Z1", "cycle"), ("S1", "cycle"),
        ("S1", "named like parent"),
        ("N1", "no name"),
        ("M1", "parent name mismatch"),
    ])


def test_top_and_bottom_k_matches_plain_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from regionstats.operators.ranking import top_and_bottom_k

    # Many ties and a NULL, spread over few buckets so bucket winners must be re-ranked; q3 has mostly distinct values.
    rows = [("q1" if i % 3 else "q2", f"r{i}", float((i * 7) % 5) if i % 11 else None) for i in range(60)]
    rows += [("q3", f"r{i}", float((i * 7) % 23)) for i in range(30)]
    df = spark.createDataFrame(rows, "quarter string, region string, v double")
    got = sorted(tuple(r) for r in top_and_bottom_k(df, ["quarter"], "v", 3, buckets=2)
                 .select("quarter", "side", "rank", "region").collect())
    valued = df.where("v IS NOT NULL")
    want = []
    for side, order in (("highest", F.col("v").desc()), ("lowest", F.col("v").asc())):
        r = valued.withColumn("rank", F.rank().over(Window.partitionBy("quarter").orderBy(order))).where("rank <= 3")
        want += [(x.quarter, side, x["rank"], x.region) for x in r.collect()]
    assert got == sorted(want)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=20),
    st.lists(st.integers(min_value=0, max_value=9), min_size=21, max_size=21),
    st.integers(min_value=1, max_value=7),
)
def test_atomic_totals_are_conserved_and_partition_free(spark, parents, leaf_values, partitions):
    # A random tree: node i+1 hangs under an earlier node; every node reports the sum of its leaves.
    n = len(parents) + 1
    parent = {i + 1: p % (i + 1) for i, p in enumerate(parents)}
    children = defaultdict(list)
    for c, p in parent.items():
        children[p].append(c)
    totals = {}

    def total(v):
        if v not in totals:
            totals[v] = float(leaf_values[v]) if not children[v] else sum(total(c) for c in children[v])
        return totals[v]

    lookup = spark.createDataFrame(
        [(f"N{v}", f"n{v}", None if v == 0 else f"n{parent[v]}", None if v == 0 else f"N{parent[v]}") for v in range(n)],
        REGION_LOOKUP,
    )
    facts = spark.createDataFrame(
        [(f"N{v}", Q[0], total(v)) for v in range(n)], "region_ons string, quarter date, all_chargers double"
    )
    closure = models.region_closure(lookup)
    atomic = atomize_facts(facts, closure)
    kept = sorted(tuple(r) for r in atomic.collect())
    assert sum(r[2] for r in kept) == total(0)
    assert all(not children[int(r[0][1:])] for r in kept)
    spread = sorted(tuple(r) for r in atomize_facts(facts.repartition(partitions), closure).collect())
    assert spread == kept
