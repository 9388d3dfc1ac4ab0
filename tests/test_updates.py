"""Stores with several writers, runs' own folders, closure updates and overlapping loads."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from regionstats.plans import closure_updates, models, releases
from regionstats.schemas import REGION_LOOKUP
from regionstats.session import checkpoint_root, new_store
from regionstats.sources.store import TableStore, kept, materialize, release, scratch
from regionstats.sources.tables import read_table


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "release_id string")


def test_interleaved_commits_keep_both_releases(spark):
    """The second commit ends while the first one is between reading the ledger and writing it."""
    store = TableStore(spark, new_store(spark, "two-writers"))
    releases.commit_release(store, _ids(spark, "r0"))
    calls = []

    def slow(ledger):
        if not calls:
            releases.commit_release(TableStore(spark, store.root), _ids(spark, "r2"))
        calls.append(1)
        return ledger.unionByName(ledger.limit(1).withColumn("filename", F.lit("r1")))

    ledger = store.update(releases.LEDGER, slow)
    assert sorted(r.filename for r in ledger.collect()) == ["r0", "r1", "r2"] and len(calls) == 2
    assert store.versions(releases.LEDGER) == [1, 2, 3]


def _folders(spark) -> set[str]:
    root = checkpoint_root(spark).removeprefix("file:") + "/regionstats-store"
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_intermediate_tables_go_with_their_run(spark):
    before = _folders(spark)
    with scratch(spark, "run"):
        first, _ = materialize(spark.range(5), "step")
        second, _ = materialize(first.where("id > 1"), "step")
        release(first)
        assert second.count() == 3
        result = kept(second, "result")
    with pytest.raises(ZeroDivisionError), scratch(spark, "failing-run"):
        materialize(spark.range(5), "step")
        raise ZeroDivisionError
    assert result.count() == 3 and len(_folders(spark) - before) == 1


def _lookup(spark, lines):
    return spark.createDataFrame([(a, a, None, b) for a, b in lines], REGION_LOOKUP)


def test_closure_updates_equal_a_rebuild(spark):
    """Random edits of a small lookup: cycles, several parents, parents without a line, regions that come and go."""
    draw = random.Random(7)
    store = TableStore(spark, new_store(spark, "closure-updates"))
    lines = [(f"c{draw.randrange(12)}", draw.choice([None, *(f"c{k}" for k in range(14))])) for _ in range(16)]
    lookup = _lookup(spark, lines)
    pairs = {tuple(r) for r in models.region_closure(lookup).collect()}
    assert closure_updates.update_region_closure(store, lookup, None).count() == 0
    for _ in range(4):
        lines = [x for x in lines if draw.random() > 0.2] + [(f"c{draw.randrange(14)}", f"c{draw.randrange(14)}") for _ in range(2)]
        new = _lookup(spark, lines)
        changes = {tuple(r) for r in closure_updates.update_region_closure(store, lookup, new).collect()}
        expected = {tuple(r) for r in models.region_closure(new).collect()}
        assert changes == {(*p, "added") for p in expected - pairs} | {(*p, "removed") for p in pairs - expected}
        assert sorted(tuple(r) for r in closure_updates.stored_closure(store).collect()) == sorted(expected)
        pairs = expected
    assert closure_updates.update_region_closure(store, lookup, new).count() == 0
