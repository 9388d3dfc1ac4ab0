"""Deduplication, encoding, counting and mixing against plain versions of the same."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from regionstats.llm import byte_pairs, exact_dedup, mixing, near_dedup, token_counts, token_files
from regionstats.sources.store import materialize


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_exact_duplicates(documents, texts, nothing):
    groups = defaultdict(list)
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    for i, text in plain.items():
        groups[text].append(i)
    rows = exact_dedup.exact_duplicates(documents).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = groups[plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), min(same) == r.doc_id)
    kept = exact_dedup.drop_exact_duplicates(documents.unionByName(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in groups.values())
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_texts_without_an_id_or_sharing_one_stay(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (None, "c"), (None, "a"), (2, "b"), (None, None), (3, "")]
    kept = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, "a"), (1, "b"), (None, "c"), (3, "")]))


def test_mixed_documents_keep_columns_of_any_name(documents):
    given = documents.withColumnsRenamed({"kept": "_id", "target": "copy"}).withColumn("_copy", F.lit(1))
    mix = mixing.mix_sources(given, (5, 2, 1), 1.5)
    assert mixing.mixed_documents(given, mix).columns == given.columns


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    sets = {}
    for i, text in texts.items():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[b] > root[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    root[b], changed = root[a], True
    rows = near_dedup.near_duplicates(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_dedup.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("crowd", [8, near_dedup.CROWD])
def test_near_duplicates_in_a_crowded_region(spark, monkeypatch, crowd):
    """Copies of an invented text, each with another word changed, are similar to it but not to each other."""

    def copies(name: str, count: int) -> list[str]:
        words = [f"{name}{k}" for k in range(100)]
        return [" ".join([*words[:at], f"changed{at}", *words[at + 1 :]]) for at in range(4, 96, 92 // count)]

    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    whole = " ".join(f"first{k}" for k in range(100))
    with_original = [*copies("first", 18), whole]
    without = copies("second", 18)
    docs = spark.createDataFrame(list(enumerate(with_original + without)), "doc_id long, text string")
    rows = near_dedup.near_duplicates(docs).collect()
    alone = {i: i for i in range(len(with_original), len(with_original + without))}
    assert {r.doc_id: r.component_id for r in rows} == dict.fromkeys(range(len(with_original)), 0) | alone


def test_sets_with_several_common_differences_form_one_region(spark):
    rows = [(7, 1, False, [10, 11, 12, 30], 4), (7, 2, False, [10, 11, 12, 40], 4), (7, 3, False, [30, 50], 2), (7, 4, False, [60], 1)]
    compared = spark.createDataFrame(rows, "region long, id long, linked boolean, apart array<long>, firsts int")
    regions = {}
    for r in near_dedup._sharing(compared).collect():
        regions.setdefault(r.region, []).append(r.id)
    assert sorted(map(sorted, regions.values())) == [[1, 2], [1, 3]]


def test_connected_sets_form_no_further_regions(spark, monkeypatch):
    """Sets of numbers, made up for the test: one component whose sets share differences in pairs, and one set apart."""
    written = []
    monkeypatch.setattr(near_dedup, "CROWD", 4)
    monkeypatch.setattr(near_dedup, "materialize", lambda df, name: written.append((name, *materialize(df, name))) or written[-1][1:])
    own = {k: [*range(80), *range(100 + 20 * (k // 2), 120 + 20 * (k // 2))] for k in range(12)} | {12: [*range(80), *range(900, 920)]}
    members = spark.createDataFrame([(7, k) for k in own], "region long, id long")
    sets = spark.createDataFrame([(k, near_dedup.packed(np.array(x, np.uint64))) for k, x in own.items()], "id long, shingles binary")
    connected = [(k, 0) for k in range(1, 12)]
    roots = near_dedup._joined_regions(members, sets, spark.createDataFrame(connected, "node long, root long"), 85)
    assert sorted(map(tuple, roots.collect())) == connected
    assert sum(rows for name, _, rows in written if name == "regions") == 0


def test_pipeline_drops_texts_with_two_changed_words(spark):
    words = [f"word{k}" for k in range(100)]
    changed = [*words[:30], "other", *words[31:70], "another", *words[71:]]
    docs = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.distinct_contents(spark, docs, "").collect()] == [0]


def test_token_ids_counts_and_files_agree_with_the_library(spark, documents, texts, tokenizer, nothing):
    library = Tokenizer.from_file(tokenizer)
    ids = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, tokenizer), tokenizer).collect()
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in rows} == ids
    assert {r.doc_id: r.decoded_text for r in rows} == texts
    assert sorted(byte_pairs.encode_and_decode(documents, tokenizer).collect()) == sorted(rows)
    counts = token_counts.count_tokens(documents, tokenizer).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts} == {i: (len(texts[i].encode()), len(ids[i])) for i in ids}

    written = token_files.write_token_files(documents, tokenizer)
    start = 0
    for r in sorted(token_files.read_documents(spark, written).collect(), key=lambda r: r.doc_id):
        assert (r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (start, [*ids[r.doc_id], token_files.END_ID])
        start += len(ids[r.doc_id]) + 1
    first = token_files.TokenFile(f"{written.folder}/{written.files[0][0]}")
    sequence, mask = first.sequence(0)
    assert len(sequence) == len(mask) == token_files.SEQUENCE and mask[0]
    for empty in (byte_pairs.encode_documents(nothing, tokenizer), token_counts.count_tokens(nothing, tokenizer)):
        assert empty.count() == 0
    assert token_files.read_documents(spark, token_files.write_token_files(nothing, tokenizer)).count() == 0


def test_mix_meets_targets(documents, texts, nothing):
    mix = mixing.mix_sources(documents, (5, 2, 1), 1.5)
    rows = mix.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all(r.size == len(_words(texts[r.doc_id])) and r.taken == r.copies * r.size <= 2 * r.size for r in rows)
    assert sorted(map(tuple, mixing.mix_sources(documents, (5, 2, 1), 1.5).collect())) == sorted(map(tuple, rows))
    taken = defaultdict(int)
    for r in rows:
        taken[(r.source_size, r.target)] += r.taken
    assert all(abs(words - target) <= 2 for (_, target), words in taken.items())
    assert mixing.mixed_documents(documents, mix).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(nothing, (1,), 1.5).count() == 0


def test_budgets():
    assert mixing.shared_budget([100, 100, 100], [5, 2, 1], 450, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    lengths, counts = np.array([7, 5, 3]), np.array([2, 2, 2])
    for budget in range(31):
        best = max(7 * a + 5 * b + 3 * c for a in range(3) for b in range(3) for c in range(3) if 7 * a + 5 * b + 3 * c <= budget)
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and best - 3 <= int(taken @ lengths) <= budget


def test_small_regions_give_one_link_for_each_joined_set():
    """Sets of numbers, made up for the test: 30 that differ in one number each, and one that is unlike them."""
    sets = [np.array([*range(40), 100 + k], np.uint64) for k in range(30)] + [np.arange(20, 60, dtype=np.uint64)]
    both = near_dedup.common_sizes(sets)
    assert both.tolist() == [[len(np.intersect1d(x, y)) for y in sets] for x in sets]
    region = pa.table({"region": [1] * 31, "id": range(31), "root": range(31), "shingles": [near_dedup.packed(x) for x in sets]})
    links = near_dedup._region_links(85)(region)
    assert links.to_pylist() == [{"a": 0, "b": k} for k in range(1, 30)]
