"""Tables of sorted 64-bit keys in the shared folder, memory-mapped by workers.

Spark gathers partial counts by key range; one task per range merges them,
writes the sorted keys and their values as an uncompressed Arrow file, and
returns the file's name. Only files of tasks that succeeded are listed, so a
task that runs again after a lost executor leaves at most an unused file.
Workers map the files they need: memory holds pages that lookups touch, not
whole tables.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from regionstats.llm.arrays import U64, counted, packed, unpacked
from regionstats.session import new_store
from regionstats.sources.store import materialize

#: Keys held by a task before it hands them on.
HELD_KEYS = 3_000_000
#: Bytes of text whose keys share one range, so that a range fits a task.
RANGE_BYTES = 40 << 20
_MAPPED: dict[str, dict[str, np.ndarray]] = {}


def _filesystem(path: str):
    """The Arrow file system and the path on it, or None for a path that the operating system can open."""
    if path.startswith("file:"):
        return None, "/" + path[len("file:") :].lstrip("/")
    if "://" not in path:
        return None, path
    return pa.fs.FileSystem.from_uri(path)


def write_stream(path: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> None:
    """Write ``batches`` as an uncompressed Arrow stream file at ``path``, local or remote."""
    files, path = _filesystem(path)
    if files is None:
        os.makedirs(os.path.dirname(path), exist_ok=True)
    with pa.OSFile(path, "wb") if files is None else files.open_output_stream(path) as out, pa.ipc.new_stream(out, schema) as writer:
        for batch in batches:
            writer.write_batch(batch)


def map_stream(path: str) -> pa.Table:
    """The batches of an Arrow stream file as a table over mapped memory.

    A file on a remote store is first copied to a nameless local file.
    """
    files, path = _filesystem(path)
    if files is None:
        return pa.ipc.open_stream(pa.memory_map(path)).read_all()
    with tempfile.NamedTemporaryFile() as copy:
        with files.open_input_stream(path) as source:
            while part := source.read(8 << 20):
                copy.write(part)
        copy.flush()
        return pa.ipc.open_stream(pa.memory_map(copy.name)).read_all()


def write_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Write equally long arrays to a new file in ``folder`` and return its name."""
    name = f"{uuid.uuid4().hex}.arrow"
    batch = pa.record_batch({k: pa.array(v) for k, v in arrays.items()})
    write_stream(f"{folder}/{name}", batch.schema, iter([batch]))
    return name


def mapped_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file that ``write_arrays`` wrote; each process maps a file once."""
    if path not in _MAPPED:
        table = map_stream(path)
        _MAPPED[path] = {n: (table[n].chunk(0).to_numpy() if table.num_rows else np.zeros(0, table[n].type.to_pandas_dtype())) for n in table.column_names}
    return _MAPPED[path]


def key_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The number of the range that holds each key; ranges are even and follow the keys' order."""
    return ((keys >> U64(32)) * U64(ranges) >> U64(32)).astype(np.int64)


@dataclass
class HashTable:
    """Where each range of sorted keys lies, the rows before it, and totals gathered while merging."""

    folder: str
    files: list[str]
    starts: list[int]
    totals: dict[str, int] = field(default_factory=dict)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each of the sorted ``keys`` in the whole table, -1 where it is absent."""
        out = np.full(len(keys), -1, dtype=np.int64)
        for part, at, rows, hit in self._hits(keys):
            out[at][hit] = rows + self.starts[part]
        return out

    def values(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        """The values of each of the sorted ``keys``, 0 where a key is absent."""
        out = [np.zeros(len(keys), dtype=np.int64) for _ in names]
        for part, at, rows, hit in self._hits(keys):
            arrays = mapped_arrays(f"{self.folder}/{self.files[part]}")
            for column, name in zip(out, names, strict=True):
                column[at][hit] = arrays[name][rows]
        return out

    def _hits(self, keys: np.ndarray) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        edges = np.searchsorted(key_range(keys, len(self.files)), np.arange(len(self.files) + 1))
        for part in np.flatnonzero(np.diff(edges)):
            if not self.files[part]:
                continue
            at = slice(int(edges[part]), int(edges[part + 1]))
            stored = mapped_arrays(f"{self.folder}/{self.files[part]}")["keys"]
            if not len(stored):
                continue
            rows = np.minimum(np.searchsorted(stored, keys[at]), len(stored) - 1)
            hit = stored[rows] == keys[at]
            yield int(part), at, rows[hit], hit


def ranges_for(docs: DataFrame, text_col: str) -> int:
    """How many key ranges a table over ``docs`` needs: in proportion to its bytes of text."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, -(-int(size) // RANGE_BYTES))


class Partials:
    """Counts of a task by key, combined as they come and handed on by key range."""

    schema = "part int, keys binary, counts binary"

    def __init__(self, ranges: int):
        self.ranges, self.held, self.size = ranges, [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take distinct keys; now and then hand on what is held."""
        self.held.append((keys, counts))
        self.size += len(keys)
        if self.size >= HELD_KEYS:
            merged = counted(*map(np.concatenate, zip(*self.held, strict=True)))
            self.held, self.size = [merged], len(merged[0])
            if self.size >= HELD_KEYS * 2 // 3:
                yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Hand on all that is held, one row for each key range."""
        if self.size:
            keys, counts = counted(*map(np.concatenate, zip(*self.held, strict=True)))
            edges = np.searchsorted(key_range(keys, self.ranges), np.arange(self.ranges + 1))
            for part in np.flatnonzero(np.diff(edges)):
                at = slice(int(edges[part]), int(edges[part + 1]))
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "keys": [packed(keys[at])], "counts": [packed(counts[at])]})
        self.held, self.size = [], 0


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all partial counts of one range with their sums."""
    keys = [unpacked(x.as_py()) for x in table["keys"]]
    counts = [unpacked(x.as_py()).astype(np.int64) for x in table["counts"]]
    return counted(np.concatenate(keys), np.concatenate(counts))


def build_table(
    partials: DataFrame, name: str, ranges: int, arrays: Callable[[pa.Table], tuple[dict[str, np.ndarray], dict[str, int]]]
) -> HashTable:
    """Merge ``partials`` (by ``part``) into a table.

    ``arrays`` turns the partial rows of one range into its arrays (``keys``
    sorted) and into numbers, which are summed into the table's totals. The
    driver receives one short row for each range.
    """
    folder = new_store(partials.sparkSession, name)

    def merge(table: pa.Table) -> pa.Table:
        columns, totals = arrays(table)
        file = write_arrays(folder, **columns)
        return pa.table({
            "part": table["part"].slice(0, 1), "file": [file], "n": pa.array([len(columns["keys"])], pa.int64()),
            "names": pa.array([list(totals)], pa.list_(pa.string())), "sums": pa.array([[int(x) for x in totals.values()]], pa.list_(pa.int64())),
        })

    listed, _ = materialize(
        partials.groupBy("part").applyInArrow(merge, "part int, file string, n long, names array<string>, sums array<long>"), f"{name}-files"
    )
    return listed_table(folder, ranges, listed.collect())


def listed_table(folder: str, ranges: int, rows: list[Row]) -> HashTable:
    """The table whose ranges' files are in ``rows``."""
    files, sizes, totals = [""] * ranges, [0] * ranges, {}
    for row in rows:
        files[row["part"]], sizes[row["part"]] = row["file"], row["n"]
        for key, value in zip(row["names"], row["sums"], strict=True):
            totals[key] = totals.get(key, 0) + value
    return HashTable(folder, files, [0, *np.cumsum(sizes).tolist()], totals)
