"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit, a binary classifier over
byte trigrams tells whether a text's language has it set; a text gets the
language whose codeword costs least, where a confident wrong bit costs more
than a doubtful one. With more bits than languages need, single wrong bits are
outvoted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.llm.arrays import chunks, text_buffers

#: Name of no language: the text is missing or has no letter.
UNDETERMINED = "und"
#: Trigrams are hashed to this many features.
FEATURES = 1 << 15
_BYTES = np.arange(256)
#: Letters stay; digits, punctuation and control characters become a space.
_LETTERS = np.where((_BYTES >= 128) | ((_BYTES >= 97) & (_BYTES <= 122)), _BYTES, 32).astype(np.uint32)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: every way to part few languages, else the best of several random codes."""
    if languages <= 6:
        columns = list(itertools.product((1, -1), repeat=max(0, languages - 1)))[1:]
        return np.array([[1, *c] for c in columns], dtype=np.int64).reshape(-1, max(1, languages)).T
    draw = np.random.default_rng(0)
    codes = [draw.choice((-1, 1), (languages, int(12 * np.log2(languages)))) for _ in range(40)]

    def nearest(code: np.ndarray) -> int:
        return int((code @ code.T - 2 * code.shape[1] * np.eye(languages)).max())

    return min(codes, key=nearest)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of each position of all texts in lower case, and where the texts begin.

    Two spaces follow each text, so its last features hold nothing of the next one.
    """
    raw, at = text_buffers(pc.utf8_lower(texts.cast(pa.large_string())))
    letters = np.full(len(raw) + 2 * len(at), 32, np.uint32)
    places = np.arange(len(raw)) + 2 * np.repeat(np.arange(len(at) - 1), np.diff(at))
    letters[places] = _LETTERS[raw]
    three = letters[places] << np.uint32(16) | letters[places + 1] << np.uint32(8) | letters[places + 2]
    return (three * np.uint32(2654435761)) >> np.uint32(17), at


@dataclass
class LanguageModel:
    """Languages, their codewords, and each bit's weight for every trigram."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text the number of its language and how sure that is, from 0 to 1."""
        features, at = trigrams(texts)
        size = np.maximum(np.diff(at), 1)
        owners = np.flatnonzero(np.diff(at))
        margins = np.zeros((len(texts), self.codes.shape[1]))
        if len(owners):
            for bit, weights in enumerate(self.weights):
                margins[owners, bit] = np.add.reduceat(weights[features], at[:-1][owners])
        margins /= np.sqrt(size)[:, None]
        loss = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in self.codes], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / share.sum(axis=1)


def train(labelled: DataFrame, per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn every language that occurs in ``lang_col``.

    Of each language about ``per_language`` texts are used, drawn by a hash of
    their ids (all, if there are fewer), so the model's cost is the same for
    any corpus. Rows without a language or text are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    found = sorted((r["lang"], r["n"]) for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect())
    languages = [lang for lang, _ in found]
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel([], codes, np.zeros((0, FEATURES)))
    share = F.create_map(*(F.lit(x) for lang, n in found for x in (lang, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), FEATURES))
        for batch in chunks(batches, "text"):
            features, at = trigrams(batch.column("text"))
            owner = np.repeat([languages.index(x) for x in batch.column("lang").to_pylist()], np.diff(at))
            totals += np.bincount(owner * FEATURES + features, minlength=totals.size).reshape(totals.shape)
        yield pa.record_batch({"counts": [totals.tobytes()]})

    parts = rows.where(drawn).select("text", "lang").repartition(8).mapInArrow(count, "counts binary").collect()
    totals = sum(np.frombuffer(p["counts"]).reshape(len(languages), FEATURES) for p in parts)
    shares = (totals + 0.5) / (totals + 0.5).sum(axis=1, keepdims=True)
    weights = [np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0)) for bit in codes.T]
    return LanguageModel(languages, codes, np.array(weights).reshape(-1, FEATURES))


def identify(docs: DataFrame, model: LanguageModel, sure: float = 0.6, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``document`` (all its columns), with ``lang_pred``, ``score`` and ``ambiguous``.

    A missing text or one without any letter is ``und`` with score 0, as is
    every text when no language was learned. ``ambiguous`` marks texts whose
    score is below ``sure``. Only the text decides; other columns may hold
    anything, under any names.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNDETERMINED])
        for batch in chunks(batches, "text"):
            known = batch.column("lettered").fill_null(False).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = model.predict(batch.column("text")) if model.languages else (np.zeros(len(known), int), np.zeros(len(known)))
            best, score = np.where(known, best, len(model.languages)), np.where(known, score, 0.0)
            yield pa.record_batch({"document": batch.column("document"), "lang_pred": names.take(pa.array(best)), "score": score, "ambiguous": score < sure})

    rows = docs.select(F.struct(*docs.columns).alias("document"), F.col(text_col).alias("text"), F.col(text_col).rlike(r"\p{L}").alias("lettered"))
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(predict, f"document {kind}, lang_pred string, score double, ambiguous boolean")


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that have a language of ``model``, with all their columns.

    Texts that are ``und`` go, and so do those that fit no language much
    better than another (a score below ``least``).
    """
    return identify(docs, model, text_col=text_col).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("document.*")
