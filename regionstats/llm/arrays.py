"""Whole batches of text as numpy arrays: words, spans and their 64-bit hashes.

Tasks receive text in Arrow batches. These helpers split and hash a batch with
a fixed number of array operations, so the Python work per word stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BLOCK = 1 << 18
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPREAD = U64(0x9E3779B97F4A7C15)
#: Bytes of text that are worked on at once; a longer text is taken alone.
CHUNK_BYTES = 384 << 10


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK + 1, base, dtype=U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)
_BYTES = np.arange(256, dtype=np.uint8)
#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: A-Z in lower case, every other byte as it is.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads them evenly (see ``unmix``)."""
    x = values.astype(U64, copy=True)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def unmix(values: np.ndarray) -> np.ndarray:
    """The values that ``mix`` turned into ``values``."""
    back = U64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    x = values.astype(U64, copy=True)
    x ^= x >> U64(32)
    x *= back
    x ^= x >> U64(32)
    x *= back
    x ^= x >> U64(32)
    return x


def _scattered(values: np.ndarray) -> np.ndarray:
    x = (values.astype(U64) + U64(1)) * _SPREAD
    x ^= x >> U64(32)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``; spans are in order and don't overlap."""
    out = np.zeros(len(starts), dtype=U64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + _BLOCK, side="right"))
        if j <= i:
            total, power = 0, 1
            for at in range(base, int(ends[i]), _BLOCK):
                part = _scattered(values[at : min(at + _BLOCK, int(ends[i]))])
                total = (total + int((part * _POWERS[: len(part)]).sum(dtype=U64)) * power) % (1 << 64)
                power = power * int(_POWERS[_BLOCK]) % (1 << 64)
            out[i] = total
            i += 1
            continue
        block = _scattered(values[base : int(ends[j - 1])])
        block *= _POWERS[: len(block)]
        sums = np.zeros(len(block) + 1, dtype=U64)
        np.cumsum(block, out=sums[1:])
        first = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[first]) * _INVERSES[first]
        i = j
    return mix(out + (ends - starts).astype(U64) * _SPREAD)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text in them; a missing text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``limit`` bytes of text, or of one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_buffers(batch.column(text_col))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def word_hashes(texts: pa.Array, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased) in order, and where each text's words begin (one more at the end).

    ``apart`` tells for each byte whether it separates words.
    """
    raw, at = text_buffers(texts)
    if not len(raw):
        return np.zeros(0, U64), np.zeros(len(at), np.int64)
    inside = ~apart[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return span_hashes(LOWER[raw], starts, ends), np.searchsorted(starts, at)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values[offsets[i]:offsets[i + 1]]`` for each i, empty spans giving 0."""
    sums = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys`` in order and how often each occurs (or the sum of its ``counts``)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts.astype(np.int64), first)


def packed(values: np.ndarray) -> bytes:
    """Sorted or small integers as bytes that compress well: differences, one plane per byte."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The 64-bit values that ``packed`` wrote, unsigned."""
    planes = np.frombuffer(data, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel()).view(U64)
