"""Token ids as Arrow stream files of equal-length sequences.

Documents are joined in order of their ids, each closed by an end id, and cut
into sequences of one length. A file is an Arrow stream of batches with two
fixed-size-list columns: the ids, and a mask that is false in the padding of
the last sequence. Because nothing is compressed and all sequences are equally
long, a reader maps the file and finds any sequence by arithmetic, without
copying. A second stream lists where each document begins.

Each task writes its own range of ids under a new name and returns the name,
so only files of tasks that succeeded are ever listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.arrays import chunks
from regionstats.llm.byte_pairs import vocabulary
from regionstats.llm.hash_tables import map_stream, write_stream
from regionstats.session import new_store
from regionstats.sources.store import materialize

#: Ids in a sequence, and sequences in a batch.
SEQUENCE, BATCH = 2048, 64
END_ID = 0


class TokenFile:
    """Random access to the sequences and documents of one file, over mapped memory."""

    def __init__(self, path: str):
        table = map_stream(path)
        self.batches = [b.column("ids") for b in table.to_batches()]
        self.masks = [b.column("mask") for b in table.to_batches()]
        self.length = table.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sequence ``i`` (a view of the file) and its mask."""
        batch, row = divmod(i, BATCH)
        mask = self.masks[batch].slice(row, 1).flatten()
        return self.batches[batch].slice(row, 1).flatten().to_numpy(), mask.to_numpy(zero_copy_only=False)

    def span(self, start: int, size: int) -> np.ndarray:
        """``size`` ids from position ``start`` of the file on."""
        step, parts = self.length * BATCH, []
        while size > 0:
            batch, at = divmod(start, step)
            parts.append(self.batches[batch].flatten().to_numpy()[at : at + size])
            start, size = start + len(parts[-1]), size - len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


@dataclass
class TokenFiles:
    """All files in order: ``(ids file, documents file, ids in the files before it)``, and the type of document ids."""

    folder: str
    files: list[tuple[str, str, int]]
    id_type: str


def _sequences(parts: Iterator[np.ndarray], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Batches of equal-length sequences from arrays of ids; only the last is padded."""
    step = SEQUENCE * BATCH
    held, size = [], 0

    def batch(ids: np.ndarray) -> pa.RecordBatch:
        rows = -(-len(ids) // SEQUENCE)
        mask = np.arange(rows * SEQUENCE) < len(ids)
        ids = np.pad(ids, (0, len(mask) - len(ids)))
        return pa.record_batch({"ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), SEQUENCE), "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), SEQUENCE)})

    for part in parts:
        held.append(part.astype(kind))
        size += len(part)
        if size >= step:
            ids = np.concatenate(held)
            for at in range(0, size - size % step, step):
                yield batch(ids[at : at + step])
            held, size = [ids[size - size % step :]], size % step
    if size:
        yield batch(np.concatenate(held))


def write_token_files(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> TokenFiles:
    """Encode every text, close it with ``END_ID`` and write all ids in order of ``id_col``.

    A missing or empty text is its end id alone. Rows without an id come
    first; rows with the same id follow each other, in order of their texts'
    hashes. An empty table gives no files. Other columns play no part.
    """
    spark = docs.sparkSession
    folder = new_store(spark, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(tokenizer)
        kind = np.dtype(np.uint16 if len(known.strings) <= 1 << 16 else np.uint32)
        owners, sizes = [], []

        def encoded() -> Iterator[np.ndarray]:
            for batch in chunks(batches, "text"):
                ids, at = known.encode(batch.column("text").fill_null("").to_pylist(), quick=True)
                # A copy: a slice would keep the whole batch with its texts in memory.
                owners.append(batch.column("id").take(pa.array(np.arange(batch.num_rows))))
                sizes.append(np.diff(at) + 1)
                yield np.insert(ids, at[1:], END_ID)

        name = uuid.uuid4().hex
        lists = {"ids": pa.list_(pa.from_numpy_dtype(kind), SEQUENCE), "mask": pa.list_(pa.bool_(), SEQUENCE)}
        parts = encoded()
        first = next(parts, None)
        if first is None:
            return

        def all_parts() -> Iterator[np.ndarray]:
            yield first
            yield from parts

        write_stream(f"{folder}/{name}-ids.arrow", pa.schema(lists), _sequences(all_parts(), kind))
        ids, size = pa.chunked_array(owners).combine_chunks(), np.concatenate(sizes)
        index = pa.record_batch({"id": ids, "start": np.cumsum(size) - size, "n_tokens": size})
        write_stream(f"{folder}/{name}-documents.arrow", index.schema, iter([index]))
        yield pa.record_batch({"name": [name], "first": ids.slice(0, 1), "n": pa.array([int(size.sum())], pa.int64())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    listed, _ = materialize(ordered.mapInArrow(write, f"name string, first {kind}, n long"), "token-file-list")
    files, before = [], 0
    for row in listed.orderBy(F.col("first").asc_nulls_first()).collect():
        files.append((f"{row['name']}-ids.arrow", f"{row['name']}-documents.arrow", before))
        before += row["n"]
    return TokenFiles(folder, files, kind)


def read_documents(spark: SparkSession, written: TokenFiles, id_col: str = "doc_id") -> DataFrame:
    """Every document read back from the files: ``id_col, start, token_ids`` (unsigned 32-bit, little-endian), one task a file.

    ``start`` counts the ids of all documents before it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids_file, documents_file, before in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                ids, index = TokenFile(f"{written.folder}/{ids_file}"), map_stream(f"{written.folder}/{documents_file}")
                for part in index.to_batches(max_chunksize=1000):
                    spans = zip(part["start"].to_pylist(), part["n_tokens"].to_pylist(), strict=True)
                    tokens = [ids.span(start, size).astype("<u4").tobytes() for start, size in spans]
                    yield pa.record_batch({"id": part["id"], "start": part["start"].to_numpy() + before, "token_ids": pa.array(tokens, pa.binary())})

    names = spark.createDataFrame(written.files, "ids string, documents string, before long")
    spread = names.repartition(max(1, len(written.files)))
    return spread.mapInArrow(read, f"id {written.id_type}, start long, token_ids binary").withColumnRenamed("id", id_col)
