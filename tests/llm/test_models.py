"""Trained models against brute force and on held-out texts; the vector search against all scores."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from regionstats.llm import language_id, language_model, toxicity, vector_search
from regionstats.llm.arrays import word_hashes


def test_word_model_is_a_distribution(spark, documents, nothing):
    """The probabilities of every known token and of an unknown one sum to 1 after any word."""
    texts = ["a b a c", "b a", "a a b", None, ""]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert (model.tokens, model.kinds, model.texts) == (14, 4, 5)
    a, b, c, unseen = word_hashes(pa.array(["a b c unseen"]))[0]
    for before in (a, b, c, unseen):
        pairs = [np.array([before, after], np.uint64) for after in (a, b, c, language_model.END, unseen)]
        total = sum(10 ** model.log_probabilities(pair, np.array([0, 2]))[0][1] for pair in pairs)
        assert abs(total - 1) < 1e-9
    assert language_model.score(documents, language_model.train(nothing)).count() == documents.count()


def test_languages_of_held_out_texts(documents, nothing):
    model = language_id.train(documents.where("doc_id % 4 != 2"))
    rows = {r.document.doc_id: r for r in language_id.identify(documents, model).collect()}
    held_out = [r for i, r in rows.items() if i % 4 == 2 and r.document.lang]
    assert sum(r.lang_pred == r.document.lang for r in held_out) >= 0.95 * len(held_out)
    assert all(rows[i].lang_pred == language_id.UNDETERMINED and rows[i].score == 0 for i in range(140, 144))
    assert language_id.in_known_language(documents, model).columns == documents.columns
    assert {r.lang_pred for r in language_id.identify(documents, language_id.train(nothing)).collect()} == {language_id.UNDETERMINED}
    codes = language_id.codewords(12)
    assert len(np.unique(codes, axis=0)) == 12


def test_language_of_a_short_text_depends_on_nothing_else(documents):
    model = language_id.train(documents)
    texts = ["der", "the water", "a", "", None, "die", "of", "wasser und", "é"]
    alone = [tuple(x[0] for x in model.predict(pa.array([t], pa.string()))) for t in texts]
    for order in (range(9), reversed(range(9)), (4, 2, 0, 7, 5, 1, 3, 8, 6)):
        order = list(order)
        best, score = model.predict(pa.array([texts[i] for i in order], pa.string()))
        assert list(zip(best, score, strict=True)) == [alone[i] for i in order]


def test_toxicity_of_held_out_texts(spark, documents, nothing):
    """Invented texts; the made-up word "grumpf" stands for an insult."""
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choice("one two three four five six".split()) for _ in range(30)) + (" Grumpf!" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert min(scores[i] for i in range(300, 400, 4)) > 0.7 > 0.3 > max(scores[i] for i in range(301, 400, 4))
    untrained = toxicity.score(documents, toxicity.train(documents, labels.limit(0))).collect()
    assert len(untrained) == documents.count() and all(0 <= r.score <= 1 for r in untrained)


def test_toxicity_keeps_the_share_of_toxic_texts(spark):
    """Invented texts that tell nothing about their labels score the share of toxic ones, however few are drawn."""
    draw = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(draw.choice("one two three four five six".split()) for _ in range(30))) for i in range(4000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(4000)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score(docs, toxicity.train(docs, labels, per_class=400)).collect()]
    assert 0.05 < np.mean(scores) < 0.2


def test_vector_search_equals_all_scores(spark):
    draw = np.random.default_rng(2)
    vectors = np.round(draw.normal(size=(300, 6)), 1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (303, []), (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(64 * vectors).astype(int)
    scores = whole @ whole.T
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(frame, frame.vec_id % 20 == 0, 5).collect()}
    want = {}
    for q in range(0, 300, 20):
        best = [i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:5]
        want |= {(q, rank): (i, scores[q, i]) for rank, i in enumerate(best, 1)}
    assert found == want
    assert vector_search.top_k(frame.limit(0), frame.vec_id % 20 == 0, 5).count() == 0
