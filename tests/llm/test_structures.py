"""The conversation trie, benchmark passages and the manifest against plain versions of the same."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionstats.llm import decontamination, merkle, prefix_trie


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows, leaves, saved, children = set(), defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves[path] or 1
        own = len(path[-1][1].encode()) * (len(members[path]) - 1) if path else 0
        saved[path] += own
        if path:
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
            children[path[:-1]] += 1
        above = members[path[:-1]][0] if path else None
        hashed = hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
        rows.add((members[path][0], len(path), above, len(members[path]), children[path], leaves[path], saved[path], hashed))
    return rows


@pytest.mark.parametrize("block_turns", [1, 7, prefix_trie.BLOCK_TURNS])
def test_trie_in_blocks_of_any_size(spark, block_turns):
    """Invented chat turns with few different texts, so that many conversations begin alike."""
    draw = random.Random(block_turns)
    rows, plain = [], defaultdict(list)
    for conv_id in range(80):
        for turn in range(draw.randrange(0, 6) if conv_id % 4 else 2):
            role, text = draw.choice(("user", None)), draw.choice(("héllo", "yes", None, "")) if conv_id % 4 else "the same"
            rows.append((conv_id, turn if turn else None, role, text, "other"))
            plain[conv_id].append((role or "", text or ""))
    plain |= {i: [] for i in range(80) if i not in plain}
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")], "conv_id long, turn long, role string, text string, path string").repartition(3)
    found = prefix_trie.prefix_trie(turns, spark.range(80).withColumnRenamed("id", "conv_id"), block_turns).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == _plain_trie(plain)
    assert prefix_trie.prefix_trie(turns.where("false")).count() == 0


def test_a_very_long_conversation(spark):
    """One invented conversation of 3,000 turns beside its first half."""
    turns = spark.range(3000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text"))
    rows = prefix_trie.prefix_trie(turns.unionByName(turns.where("turn < 1500").withColumn("conv_id", F.lit(2))), block_turns=100).collect()
    assert len(rows) == 3001 and sum(r.n_convs for r in rows) == 3001 + 1501
    assert next(r.saved_tokens for r in rows if not r.depth) == sum(len(str(i)) for i in range(1500))


def test_ranges_of_least_values():
    values = np.random.default_rng(1).integers(0, 5, 50)
    table = prefix_trie.LeastTable(values)
    for at in range(50):
        for depth in range(6):
            left, right = (int(x[0]) for x in table.extents(np.array([at]), np.array([depth])))
            assert all(values[left + 1 : right + 1] >= depth) or left == right
            assert (left == 0 or values[left] < depth) and (right == 49 or values[right + 1] < depth)
    first, last = np.array([0, 3, 7, 49]), np.array([49, 3, 11, 49])
    assert table.least(first, last).tolist() == [values[i : j + 1].min() for i, j in zip(first, last, strict=True)]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def benchmark(spark):
    """Invented items: long ones, one of three words, repeated, empty and missing ones."""
    long = " ".join(f"Item{k}" for k in range(14))
    rows = [(1, long), (2, long.upper() + " more"), (2, long), (3, "three Größe words"), (4, ""), (5, None), (None, " ".join("abcdefghijkl")), (10, "!?")]
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.fixture(scope="module")
def suspects(spark):
    """Invented documents around the items."""
    long = [f"item{k}" for k in range(14)]
    texts = [
        "before, " + "-".join(long) + "; after", " ".join(long[:9]), " ".join(long[:10]), "x " + " ".join(long[4:]) + " y " + " ".join(long[:10]),
        "THREE größe words three größe", "three GRÖSSE words", None, "", "...", "a b c d e f g h i j k l", " ".join(long * 300),
    ]
    return spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, words string").repartition(2)


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 500])
def test_benchmark_passages(suspects, benchmark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    windows = defaultdict(set)
    for item in benchmark.collect():
        words = WORD.findall(_lower(item.text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])] |= {str(item.item_id)} - {"None"}
    found = {r.doc_id: r for r in decontamination.benchmark_passages(suspects, benchmark).collect()}
    for doc in suspects.collect():
        words, hit, items = WORD.findall(_lower(doc.text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= ids
        r = found.pop(doc.doc_id)
        assert (r.n_words, {i for s in r.spans for i in range(s.start, s.stop)}, r["items"]) == (len(words), hit, sorted(items))
    assert not found
    assert decontamination.benchmark_passages(suspects.where("false"), benchmark).count() == 0
    assert decontamination.benchmark_passages(suspects, benchmark.where("false")).where("size(spans) > 0").count() == 0


def test_passages_are_cut_out(suspects, benchmark):
    given = suspects.unionByName(suspects)
    texts = {r.doc_id: r.text for r in decontamination.decontaminate(given, benchmark).collect()}
    assert texts[0] == "before, after" and texts[3] == "x y " and texts[4] == "three größe" and texts[10] == "" and texts[6] is None
    assert texts[1] == " ".join(f"item{k}" for k in range(9))
    kept = decontamination.decontaminate(given, benchmark, whole=True)
    assert kept.columns == given.columns and sorted(r.doc_id for r in kept.collect()) == sorted(2 * [1, 5, 6, 7, 8])


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_manifest_proves_rows_and_finds_changes(spark):
    """Parts of 600, 9, 8 and 1 rows, one without a name; ids with gaps and missing texts."""
    rows = [(7 * i, None if i % 50 == 3 else f"Text é {i}", "big" if i < 600 else "nine" if i < 609 else None if i < 617 else "", "x") for i in range(618)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, hash string").repartition(5)
    columns = ["doc_id", "lang", "text"]
    leaves = defaultdict(list)
    for doc_id, text, lang, _ in rows:
        leaves[lang].append(_hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text))))
    roots = {lang: _plain_root(nodes) for lang, nodes in leaves.items()}
    manifest = merkle.build_manifest(docs, columns)
    assert manifest.root == _plain_root([roots[lang] for lang in (None, "", "big", "nine")])

    changed = docs.where("doc_id != 14").withColumn("text", F.when(F.col("doc_id") == 700, "forged").otherwise(F.col("text")))
    found = merkle.verify(manifest, changed).collect()
    assert sorted(r.doc_id for r in found if not r.verified) == [14, 700] and len(found) == len(rows)
    langs = {doc_id: lang for doc_id, _, lang, _ in rows}
    for r in found:
        node = r.leaf
        for level in r.proof:
            node = _hash(level.siblings[: 64 * level.before], node, level.siblings[64 * level.before :])
        assert node == r.root == manifest.root and r.part_root == roots[langs[r.doc_id]]
    nothing = merkle.build_manifest(docs.where("false"), columns)
    assert nothing.root is None and merkle.verify(nothing, docs).count() == 0


def test_rows_with_one_id_or_none(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (None, "c", "x"), (None, None, None)], "doc_id long, text string, lang string")
    rows = merkle.verify(merkle.build_manifest(docs, ["doc_id", "text"]), docs).collect()
    assert len(rows) == 5 and all(r.verified for r in rows)
