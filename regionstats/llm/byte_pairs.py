"""Byte-pair encoding and decoding of documents with a published vocabulary.

A pre-token's symbols form a doubly linked list. A priority queue holds the
rank of every neighbouring pair that can merge; the lowest rank merges first,
and entries whose symbols have changed since are skipped. Decoding joins the
vocabulary's byte strings. The vocabulary file is read by each worker from a
path that all of them see (it is never part of the data).

Text is split into pre-tokens for a whole batch at once, and each worker
remembers the pieces of recent pre-tokens in tables of fixed size.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.llm.arrays import U64, chunks, span_hashes

_EDGE, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)
#: Unicode's white space outside ASCII: next line, no-break and ogham space, the widths of U+2000, separators, ideographic space.
_WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that stay together with their apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Pre-tokens that a worker remembers, and pieces kept for them.
_SLOTS, _POOL = 1 << 20, 1 << 22
#: Rank of a pair that doesn't merge.
_NEVER = 1 << 31


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or other."""
    first = np.array([unicodedata.category(chr(c))[0] for c in range(0x110000)])
    out = np.full(0x110000, _OTHER, dtype=np.uint8)
    out[first == "L"], out[first == "N"] = _LETTER, _NUMBER
    out[[0x20, *range(0x09, 0x0E), *_WIDE_SPACES]] = _SPACE
    return out


def pre_tokens(texts: list[str], whole: tuple[str, ...] = ()) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into runs of letters, of numbers, of other signs and of white space.

    A single space before a visible run belongs to it, as an apostrophe does to
    the endings of contractions. The strings of ``whole`` are never split.
    Returns all texts joined, the start and end of each pre-token in that
    string, its 64-bit hash, and where each text's pre-tokens begin.
    """
    joined = "\0".join(texts) + "\0" * 4
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    gaps = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind = _classes()[points]
    kind[gaps] = kind[-3:] = _EDGE
    forced, inner = [gaps, gaps + 1], []
    for word in whole:
        at = joined.find(word)
        while at >= 0:
            kind[at : at + len(word)] = _EDGE
            forced.append(np.array([at, at + len(word)]))
            inner.append(np.arange(at + 1, at + len(word)))
            at = joined.find(word, at + len(word))
    before = np.concatenate((np.zeros(1, np.uint8), kind[:-1]))
    visible = kind >= _LETTER
    after_space = np.concatenate(([False], (points[:-1] == 0x20) & (kind[:-1] == _SPACE)))
    start = (kind != before) & ~(visible & after_space)
    start[:-1] |= (kind[:-1] == _SPACE) & visible[1:]
    marks = np.flatnonzero(start & (points == 0x27))
    marks = marks[kind[marks + 1] == _LETTER]
    for ending in _ENDINGS:
        same = marks
        for k, letter in enumerate(ending, 1):
            same = same[points[same + k] == ord(letter)]
        start[same + 1] = False
        start[same + 1 + len(ending)] = True
    start[np.concatenate(forced)] = True
    if inner:
        start[np.concatenate(inner)] = False
    starts = np.flatnonzero(start[: gaps[-1] + 1]) if len(texts) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], starts[-1:] + 1)
    is_gap = np.zeros(len(points), dtype=bool)
    is_gap[gaps] = True
    keep = ~is_gap[starts]
    starts, ends = starts[keep], ends[keep]
    return joined, starts, ends, span_hashes(points, starts, ends), np.concatenate(([0], np.searchsorted(starts, gaps)))


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file.

    Bytes that print in Latin-1 stand for themselves; the others take the code
    points from 256 on, in order.
    """
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printing else next(others)) for b in range(256)]


class BytePairs:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids: dict[str, int] = stored["model"]["vocab"]
        characters = byte_characters()
        self.of_byte = [ids[c] for c in characters]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        bytes_of = {c: b for b, c in enumerate(characters)}
        self.strings = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        #: For each left symbol, the rank of its merge with each right symbol; and the symbol that each rank makes.
        self.ranks: list[dict[int, int]] = [{} for _ in self.strings]
        self.merged_as: list[int] = []
        for rank, pair in enumerate(stored["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left]].setdefault(ids[right], rank)
            self.merged_as.append(ids[left + right])
        for text, i in ids.items():
            self.strings[i] = bytes(bytes_of[c] for c in text)
        for text, i in self.special.items():
            self.strings[i] = text.encode()
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(_SLOTS, U64)
        self.at, self.lengths = np.zeros(_SLOTS, np.int64), np.zeros(_SLOTS, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    @functools.cached_property
    def compiled(self) -> tiktoken.Encoding:
        """The same merges in compiled code, for jobs that need ids only as a means."""
        if self.merged_as != sorted(self.merged_as):
            raise ValueError("the vocabulary's ids aren't in the order of its merges")
        ranks = {text: i for i, text in enumerate(self.strings) if i not in self.special.values()}
        return tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def quick_pieces(self, pre_token: str) -> list[int]:
        """What ``pieces`` returns, by compiled code."""
        if pre_token in self.special:
            return [self.special[pre_token]]
        return self.compiled.encode_ordinary(pre_token)

    def pieces(self, pre_token: str) -> list[int]:
        """The ids of one pre-token."""
        if pre_token in self.special:
            return [self.special[pre_token]]
        of_byte, ranks_of, merged_as = self.of_byte, self.ranks, self.merged_as
        ids = [of_byte[b] for b in pre_token.encode("utf-8", "replace")]
        last = len(ids) - 1
        ranks = [ranks_of[a].get(b, _NEVER) for a, b in zip(ids, ids[1:], strict=False)]
        queue = [rank << 32 | i for i, rank in enumerate(ranks) if rank != _NEVER]
        heapq.heapify(queue)
        after, before = list(range(1, last + 2)), list(range(-1, last))
        while queue:
            top = heapq.heappop(queue)
            i = top & 0xFFFFFFFF
            if ranks[i] != top >> 32:
                continue
            ids[i] = merged = merged_as[top >> 32]
            right = after[i]
            after[i] = following = after[right]
            ids[right] = -1
            if right < last:
                ranks[right] = _NEVER
            if following <= last:
                before[following] = i
                ranks[i] = rank = ranks_of[merged].get(ids[following], _NEVER)
                if rank != _NEVER:
                    heapq.heappush(queue, rank << 32 | i)
            else:
                ranks[i] = _NEVER
            left = before[i]
            if left >= 0:
                ranks[left] = rank = ranks_of[ids[left]].get(merged, _NEVER)
                if rank != _NEVER:
                    heapq.heappush(queue, rank << 32 | left)
        return [i for i in ids if i >= 0]

    def encode(self, texts: list[str], quick: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and where each text's ids begin (one more at the end)."""
        pieces = self.quick_pieces if quick else self.pieces
        joined, starts, ends, keys, rows = pre_tokens(texts, tuple(self.special))
        if self.used > _POOL:
            self._clear()
        slot = (keys & U64(_SLOTS - 1)).astype(np.int64)
        at, lengths = self.at[slot], self.lengths[slot]
        new = np.flatnonzero(self.keys[slot] != keys)
        if len(new):
            _, first, same = np.unique(keys[new], return_index=True, return_inverse=True)
            first = new[first]
            found = [pieces(joined[a:b]) for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            places = self.used + np.cumsum(sizes) - sizes
            self._store(np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())))
            self.keys[slot[first]], self.at[slot[first]], self.lengths[slot[first]] = keys[first], places, sizes
            at[new], lengths[new] = places[same], sizes[same]
        total = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        where = np.repeat(at - total[:-1], lengths) + np.arange(total[-1])
        return self.pool[where], total[rows]

    def _store(self, ids: np.ndarray) -> None:
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate((self.pool, np.zeros_like(self.pool)))
        self.pool[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that aren't valid UTF-8 become the replacement character."""
        strings = self.strings
        return b"".join([strings[i] for i in ids.tolist()]).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> BytePairs:
    """The vocabulary at ``path``, read once by each worker process."""
    return BytePairs(path)


def _encoder(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn batches of ``id, text`` into ``id, token_ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            ids, at = vocabulary(tokenizer).encode(batch.column("text").fill_null("").to_pylist())
            data = pa.py_buffer(ids.astype("<u4").tobytes())
            column = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((at * 4).astype(np.int32).tobytes()), data])
            yield pa.record_batch({"id": batch.column("id"), "token_ids": column})

    return encode


def _decoder(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add ``decoded_text`` to batches of ``id, token_ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "token_ids"):
            texts = [vocabulary(tokenizer).decode(np.frombuffer(x.as_py() or b"", dtype="<u4")) for x in batch.column("token_ids")]
            yield pa.record_batch({"id": batch.column("id"), "token_ids": batch.column("token_ids"), "decoded_text": pa.array(texts, pa.string())})

    return decode


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` for every row: its text's ids as unsigned 32-bit little-endian integers.

    A missing or empty text has no ids; ids may be null or repeat, and other
    columns play no part. A special token's string inside a text becomes that
    token, as tokenizers do by default.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_encoder(tokenizer), f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """``encoded`` (``id_col, token_ids``) with ``decoded_text``; missing ids decode to an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), "token_ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_decoder(tokenizer), f"id {kind}, token_ids binary, decoded_text string").withColumnRenamed("id", id_col)


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What :func:`decode_documents` gives for the encoded ``docs``, with one worker and one vocabulary for each task."""
    encode, decode = _encoder(tokenizer), _decoder(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: decode(encode(batches)), f"id {kind}, token_ids binary, decoded_text string").withColumnRenamed("id", id_col)
