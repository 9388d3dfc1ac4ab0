"""Toxicity scores from two Kneser-Ney word models, one per class.

Words of toxic and of ordinary texts are counted apart, once for each text that
has them, so that one text that repeats a word is no proof. Each class discounts
its own counts and gives what it saves to a backoff that both share: the counts
of both classes. A word that only one class has seen speaks for that class; a
rare word that neither knows well says almost nothing.

Log-likelihoods are compared per word, over the whole text and for its most
toxic expression, so that a few insults count in a long text as well. A logistic
curve, fitted on texts kept out of the counts, turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.llm.arrays import U64, chunks, counted, word_hashes
from regionstats.llm.hash_tables import HashTable, Partials, build_table, merged
from regionstats.llm.language_model import count_of_counts, discounts

#: What a key counts: toxic or ordinary texts with the word.
TOXIC, ORDINARY = range(2)
_RANGES = 8
_BYTES = np.arange(256)
#: Words end at white space and at ASCII signs other than letters and digits, so "word!!" is the same as "word".
_APART = (_BYTES < 128) & ~np.isin(_BYTES, [*range(48, 58), *range(65, 91), *range(97, 123)])


def _keys(words: np.ndarray, kind: int) -> np.ndarray:
    return words & ~U64(1) | U64(kind)


@dataclass
class ToxicityModel:
    """Counts of both classes, and the curve from both comparisons (and a constant) to probability."""

    counts: HashTable
    curve: tuple[float, float, float] = (1.0, 1.0, 0.0)

    def word_ratios(self, words: np.ndarray) -> np.ndarray:
        """For ``words`` in order, log of their probability in toxic over ordinary texts."""
        totals = self.counts.totals
        seen = [self.counts.values(_keys(words, kind), "counts")[0].astype(float) for kind in (TOXIC, ORDINARY)]
        size, kinds = (sum(totals.get(f"{name}{kind}", 0) for kind in (TOXIC, ORDINARY)) for name in ("sum", "entries"))
        shared = (seen[TOXIC] + seen[ORDINARY] + 0.5) / (size + 0.5 * (kinds + 1))
        logs = []
        for kind in (TOXIC, ORDINARY):
            n = [totals.get(f"n{k}{kind}", 0) for k in range(1, 5)]
            off, size = discounts(n), max(1, totals.get(f"sum{kind}", 0))
            saved = off[1] * n[0] + off[2] * n[1] + off[3] * (totals.get(f"entries{kind}", 0) - n[0] - n[1])
            logs.append(np.log((seen[kind] - off[np.minimum(seen[kind], 3).astype(int)]) / size + max(saved / size, 1e-9) * shared))
        unknown = (seen[TOXIC] == 0) & (seen[ORDINARY] == 0)
        return np.where(unknown, 0.0, logs[0] - logs[1])

    def compare(self, texts: pa.Array) -> np.ndarray:
        """How much likelier each text is in toxic texts, per word: its likeliest word and its mean; 0 for no words."""
        words, at = word_hashes(texts, _APART)
        distinct, which = np.unique(words, return_inverse=True)
        each = self.word_ratios(distinct)[which]
        out = np.zeros((len(texts), 2))
        filled = np.flatnonzero(np.diff(at))
        if len(filled):
            out[filled, 0] = np.maximum.reduceat(each, at[:-1][filled])
            out[filled, 1] = np.add.reduceat(each, at[:-1][filled]) / np.diff(at)[filled]
        return out

    def probability(self, compared: np.ndarray) -> np.ndarray:
        """The fitted curve, from 0 to 1."""
        return _logistic(with_constant(compared) @ np.array(self.curve))


def with_constant(compared: np.ndarray) -> np.ndarray:
    """The comparisons with a column of ones."""
    return np.column_stack([compared, np.ones(len(compared))])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_curve(compared: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic curve, by Newton steps with a light penalty."""
    rows = with_constant(compared)
    weights, penalty = np.zeros(rows.shape[1]), 0.1 * np.eye(rows.shape[1])
    for _ in range(50):
        p = _logistic(rows @ weights)
        curvature = (rows * (p * (1 - p))[:, None]).T @ rows + penalty
        weights = weights + np.linalg.solve(curvature, rows.T @ (labels - p) - penalty @ weights)
    return tuple(weights.tolist())


def train(
    docs: DataFrame, labels: DataFrame, per_class: int = 12_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``id_col, label_col``: 1 or 0) marks.

    Of each class about ``per_class`` labelled texts are used, drawn by a hash
    of their ids. That bound makes the list of drawn ids small enough to send
    to every worker, so the texts themselves aren't shuffled. A fifth of them
    is kept out of the counts to fit the curve, whose constant is then set back
    to the classes' true shares. Missing labels and texts are left out; without
    any label every text scores one half.
    """
    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)").dropna()
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    ordinary, toxic = (min(1.0, per_class / sizes.get(label, 1)) for label in (0, 1))
    share = F.when(F.col("toxic") == 1, toxic).otherwise(ordinary)
    draw = F.pmod(F.xxhash64("label_id"), F.lit(1 << 20))
    drawn = known.where(draw < share * (1 << 20)).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    sample = texts.join(F.broadcast(drawn), F.col("id") == F.col("label_id")).select("id", "text", "toxic")
    kept_out = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(5)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Partials(_RANGES)
        for batch in chunks(batches, "text"):
            words, at = word_hashes(batch.column("text"), _APART)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(at))
            distinct, which = np.unique(words, return_inverse=True)
            in_text, word = np.divmod(np.unique(owner * max(1, len(distinct)) + which), max(1, len(distinct)))
            toxic = batch.column("toxic").to_numpy()[in_text] == 1
            for kind, chosen in ((TOXIC, word[toxic]), (ORDINARY, word[~toxic])):
                yield from held.add(*counted(_keys(distinct[chosen], kind)))
        yield from held.rest()

    def by_kind(table: pa.Table) -> tuple[dict[str, np.ndarray], dict[str, int]]:
        keys, counts = merged(table)
        totals: dict[str, int] = {}
        for kind in (TOXIC, ORDINARY):
            own = counts[keys & U64(1) == kind]
            totals |= {f"{name}{kind}": n for name, n in {**count_of_counts(own), "sum": int(own.sum())}.items()}
        return {"keys": keys, "counts": counts.astype(np.uint32)}, totals

    model = ToxicityModel(build_table(sample.where(~kept_out).mapInArrow(count, Partials.schema), "toxic-words", _RANGES, by_kind))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            likeliest, mean = model.compare(batch.column("text")).T
            yield pa.record_batch({"likeliest": likeliest, "mean": mean, "toxic": batch.column("toxic")})

    fitted = sample.where(kept_out).mapInArrow(compare, "likeliest double, mean double, toxic int").toPandas()
    if fitted["toxic"].nunique() == 2:
        *weights, constant = fit_curve(fitted[["likeliest", "mean"]].to_numpy(), fitted["toxic"].to_numpy())
        model.curve = (*weights, constant - float(np.log(toxic / ordinary)))
    return model


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every row: the probability, from 0 to 1, that the text is toxic.

    A missing or empty text gets the score of a text that speaks for neither
    class. Only the text decides; ids may be null or repeat.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            yield pa.record_batch({"id": batch.column("id"), "score": model.probability(model.compare(batch.column("text")))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, score double").withColumnRenamed("id", id_col)
