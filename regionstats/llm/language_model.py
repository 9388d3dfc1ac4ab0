"""A word bigram model with interpolated modified Kneser-Ney smoothing.

Spark counts all words, then all pairs of neighbouring words, each combined
within tasks before the shuffle. Words and pairs lie in the shared folder as
sorted hash arrays; workers map them to score documents, so the model may be
larger than their memory. A pair is stored as an invertible hash of two word
numbers, which spreads frequent first words evenly and never confuses pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.llm.arrays import U64, chunks, counted, mix, row_sums, unmix, word_hashes
from regionstats.llm.hash_tables import HashTable, Partials, build_table, mapped_arrays, merged, ranges_for

#: The token that closes every text.
END = U64(0x656E64)
#: What is counted for a word besides its frequency: followers seen once, twice, more often; distinct words before it.
ONCE, TWICE, OFTEN, BEFORE = range(4)
#: Weight that each known or unknown word gets on top of its count in the baseline.
ADDED = 0.1


def with_ends(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words with ``END`` after each text, and where the texts begin."""
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from the numbers of entries seen 1 to 4 times.

    Where a corpus is too small to have all four numbers, the plain discount or one half is used.
    """
    y = n[0] / (n[0] + 2 * n[1]) if n[0] and n[1] else 0.5
    own = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if n[k] and n[k + 1] else y for k in range(3)]
    return np.array([0.0, *(min(max(d, 0.01), k + 0.99) for k, d in enumerate(own))])


def count_of_counts(counts: np.ndarray) -> dict[str, int]:
    """How many entries were seen 1, 2, 3 and 4 times, and how many there are."""
    return {**{f"n{k}": int((counts == k).sum()) for k in range(1, 5)}, "entries": len(counts)}


@dataclass
class BigramModel:
    """The stored counts and what follows from their totals."""

    words: HashTable
    pairs: HashTable
    contexts: HashTable
    texts: int

    @property
    def tokens(self) -> int:
        """Tokens that the model has learned from, ends included."""
        return self.words.totals.get("tokens", 0)

    @property
    def kinds(self) -> int:
        """Distinct tokens."""
        return self.words.starts[-1]

    def log_probabilities(self, tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after the token before it, and each token's training count."""
        distinct, which = np.unique(tokens, return_inverse=True)
        numbers, (counts,) = self.words.find(distinct), self.words.values(distinct, "counts")
        first = self.kinds  # stands before each text
        numbers, counts = np.append(numbers, first), np.append(counts, self.texts)
        order = np.argsort(numbers)
        known = order[numbers[order] >= 0]
        extra = np.zeros((4, len(numbers)))
        for kind in range(4):
            extra[kind, known] = self.contexts.values(context_keys(numbers[known], kind, self.kinds), "counts")[0]
        lower, pairs = discounts_of(self.contexts.totals), discounts_of(self.pairs.totals)
        types = max(1, self.pairs.totals.get("entries", 0))
        freed = sum(lower[k] * self.contexts.totals.get(f"n{k}", 0) for k in (1, 2))
        more = self.contexts.totals.get("entries", 0) - sum(self.contexts.totals.get(f"n{k}", 0) for k in (1, 2))
        spare = (freed + lower[3] * more) / types if self.tokens else 1.0
        alone = (extra[BEFORE] - lower[np.minimum(extra[BEFORE], 3).astype(int)]) / types + spare / (self.kinds + 1)

        previous = np.concatenate(([len(distinct)], which[:-1]))
        previous[at[:-1]] = len(distinct)
        a, b = numbers[previous], numbers[which]
        both = np.flatnonzero((a >= 0) & (b >= 0))
        keys, same = np.unique(pair_keys(a[both], b[both]), return_inverse=True)
        seen = np.zeros(len(tokens))
        seen[both] = self.pairs.values(keys, "counts")[0][same]
        total = counts[previous].astype(float)
        given = np.maximum(total, 1)
        back = (pairs[1] * extra[ONCE] + pairs[2] * extra[TWICE] + pairs[3] * extra[OFTEN])[previous] / given
        back[total == 0] = 1.0
        kept = (seen - pairs[np.minimum(seen, 3).astype(int)]) / given
        return np.log10(kept + back * alone[which]), counts[which]


def discounts_of(totals: dict[str, int]) -> np.ndarray:
    """``discounts`` from a table's totals."""
    return discounts([totals.get(f"n{k}", 0) for k in range(1, 5)])


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of word numbers."""
    return mix(first.astype(U64) << U64(32) | second.astype(U64))


def context_keys(numbers: np.ndarray, kind: int, kinds: int) -> np.ndarray:
    """A key for what is counted of a word, spread evenly and in the order of the words' numbers."""
    return (numbers.astype(U64) * U64(4) + U64(kind)) * U64((2**64 - 1) // (4 * kinds + 4))


def _totalled(table: pa.Table) -> tuple[dict[str, np.ndarray], dict[str, int]]:
    keys, counts = merged(table)
    return {"keys": keys, "counts": counts.astype(np.uint32)}, {"tokens": int(counts.sum()), **count_of_counts(counts)}


def train(docs: DataFrame, text_col: str = "text") -> BigramModel:
    """Learn from every text of ``docs`` (a missing one is empty)."""
    texts, ranges = docs.select(F.col(text_col).alias("text")), ranges_for(docs, text_col)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Partials(ranges)
        for batch in chunks(batches, "text"):
            yield from held.add(*counted(with_ends(*word_hashes(batch.column("text")))[0]))
        yield from held.rest()

    words = build_table(texts.mapInArrow(count_words, Partials.schema), "words", ranges, _totalled)
    kinds = words.starts[-1]
    if kinds >= 2**32 - 1:
        raise ValueError(f"{kinds} distinct words; pairs hold word numbers of 32 bits")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Partials(ranges)
        for batch in chunks(batches, "text"):
            tokens, at = with_ends(*word_hashes(batch.column("text")))
            distinct, which = np.unique(tokens, return_inverse=True)
            numbers = words.find(distinct)[which]
            previous = np.concatenate(([kinds], numbers[:-1]))
            previous[at[:-1]] = kinds
            yield from held.add(*counted(pair_keys(previous, numbers)))
        yield from held.rest()

    pairs = build_table(texts.mapInArrow(count_pairs, Partials.schema), "word-pairs", ranges, _totalled)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Partials(ranges)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                stored = mapped_arrays(f"{pairs.folder}/{file}")
                for at in range(0, len(stored["keys"]), 1 << 20):
                    both, seen = unmix(stored["keys"][at : at + (1 << 20)]), stored["counts"][at : at + (1 << 20)]
                    first, second = both >> U64(32), both & U64(0xFFFFFFFF)
                    for kind, chosen in ((ONCE, first[seen == 1]), (TWICE, first[seen == 2]), (OFTEN, first[seen > 2]), (BEFORE, second)):
                        yield from held.add(*counted(context_keys(chosen, kind, kinds)))
        yield from held.rest()

    def with_continuations(table: pa.Table) -> tuple[dict[str, np.ndarray], dict[str, int]]:
        keys, counts = merged(table)
        before = keys // U64((2**64 - 1) // (4 * kinds + 4)) % U64(4) == BEFORE
        return {"keys": keys, "counts": counts.astype(np.uint32)}, count_of_counts(counts[before])

    files = docs.sparkSession.createDataFrame([(f,) for f in pairs.files if f], "file string").repartition(ranges)
    contexts = build_table(files.mapInArrow(count_contexts, Partials.schema), "word-contexts", ranges, with_continuations)
    return BigramModel(words, pairs, contexts, texts.count())


def score(docs: DataFrame, model: BigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: ``id_col, n_tokens, n_known, base_score, score, perplexity``.

    ``score`` is the log10 probability of the text and its end; ``base_score``
    the same from smoothed word frequencies alone. ``n_known`` counts tokens
    that the model has seen. A missing or empty text is its end alone; ids may
    be null or repeat; a model of no texts gives every token the same
    probability.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            tokens, at = with_ends(*word_hashes(batch.column("text")))
            logs, counts = model.log_probabilities(tokens, at)
            base = np.log10((counts + ADDED) / (model.tokens + ADDED * (model.kinds + 1)))
            size, total = np.diff(at), row_sums(logs, at)
            yield pa.record_batch({
                "id": batch.column("id"), "n_tokens": size, "n_known": row_sums((counts > 0).astype(np.int64), at),
                "base_score": row_sums(base, at), "score": total, "perplexity": 10.0 ** np.minimum(-total / size, 300),
            })

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    columns = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return rows.mapInArrow(read, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
