"""Token counts of documents without encoding them.

Most pre-tokens occur in many documents. Each distinct one is encoded once and
its number of pieces stored; a document's count is then the sum, over its
distinct pre-tokens, of frequency times pieces. Token ids are never kept.

The table of pieces grows with the corpus, so it isn't broadcast: it lies in
the shared folder as sorted hashes, and workers map the parts they look up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.llm.arrays import U64, chunks, counted, packed, row_sums, text_buffers, unpacked
from regionstats.llm.byte_pairs import pre_tokens, vocabulary
from regionstats.llm.hash_tables import HashTable, build_table, key_range, ranges_for

#: Pre-tokens that a task holds before it hands them on, and recent ones it doesn't hand on twice.
_HELD, _RECENT = 400_000, 1 << 21


def _distinct(texts: DataFrame, tokenizer: str, ranges: int) -> DataFrame:
    """The distinct pre-tokens of each task by hash range: their hashes and their strings."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = tuple(vocabulary(tokenizer).special)
        recent = np.zeros(_RECENT, U64)
        held: list[tuple[np.ndarray, list[str]]] = []

        def hand_on() -> Iterator[pa.RecordBatch]:
            keys = np.concatenate([k for k, _ in held])
            strings = pa.array([s for _, part in held for s in part], pa.string())
            keys, first = np.unique(keys, return_index=True)
            strings = strings.take(pa.array(first))
            edges = np.searchsorted(key_range(keys, ranges), np.arange(ranges + 1))
            for part in np.flatnonzero(np.diff(edges)):
                a, b = int(edges[part]), int(edges[part + 1])
                raw, at = text_buffers(strings.slice(a, b - a))
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "keys": [packed(keys[a:b])], "strings": [raw.tobytes()], "ends": [packed(at[1:])]})
            held.clear()

        for batch in chunks(batches, "text"):
            joined, starts, ends, keys, _ = pre_tokens(batch.column("text").fill_null("").to_pylist(), special)
            slot = (keys & U64(_RECENT - 1)).astype(np.int64)
            new = np.flatnonzero(recent[slot] != keys)
            new = new[np.unique(keys[new], return_index=True)[1]]
            recent[slot[new]] = keys[new]
            held.append((keys[new], [joined[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]))
            if sum(len(k) for k, _ in held) >= _HELD:
                yield from hand_on()
        if held:
            yield from hand_on()

    return texts.mapInArrow(collect, "part int, keys binary, strings binary, ends binary")


def piece_table(docs: DataFrame, tokenizer: str, text_col: str = "text") -> HashTable:
    """The number of pieces of every distinct pre-token in ``docs``, by its hash."""

    def encode(table: pa.Table) -> tuple[dict[str, np.ndarray], dict[str, int]]:
        known = vocabulary(tokenizer)
        keys, sizes = [], []
        seen = np.zeros(0, U64)
        for row in table.to_batches(max_chunksize=1):
            own, raw = unpacked(row["keys"][0].as_py()), row["strings"][0].as_py()
            ends = unpacked(row["ends"][0].as_py()).astype(np.int64)
            starts = np.concatenate(([0], ends[:-1]))
            new = ~np.isin(own, seen, assume_unique=True)
            spans = zip(starts[new].tolist(), ends[new].tolist(), strict=True)
            sizes.append(np.array([len(known.quick_pieces(raw[a:b].decode())) for a, b in spans], np.int64))
            keys.append(own[new])
            seen = np.union1d(seen, own[new])
        all_keys, all_sizes = counted(np.concatenate(keys), np.concatenate(sizes))
        return {"keys": all_keys, "pieces": all_sizes.astype(np.uint32)}, {}

    ranges = ranges_for(docs, text_col)
    return build_table(_distinct(docs.select(F.col(text_col).alias("text")), tokenizer, ranges), "piece-counts", ranges, encode)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_tokens`` for every row of ``docs``.

    Counts are those of the vocabulary file ``tokenizer`` without added special
    tokens. A missing or empty text has no bytes and no tokens; ids may be null
    or repeat, and other columns play no part.
    """
    pieces = piece_table(docs, tokenizer, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = tuple(vocabulary(tokenizer).special)
        for batch in chunks(batches, "text"):
            _, at = text_buffers(batch.column("text"))
            _, _, keys, rows = pre_tokens(batch.column("text").fill_null("").to_pylist(), special)[1:]
            distinct, which = np.unique(keys, return_inverse=True)
            size = max(1, len(distinct))
            owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            pairs, frequency = counted(owner * size + which)
            tokens = frequency * pieces.values(distinct, "pieces")[0][pairs % size]
            sums = row_sums(tokens, np.searchsorted(pairs, np.arange(len(rows)) * size))
            yield pa.record_batch({"id": batch.column("id"), "n_bytes": np.diff(at), "n_tokens": sums.astype(np.int64)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
