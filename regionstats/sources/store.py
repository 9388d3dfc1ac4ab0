"""Published tables that are replaced one version at a time, and a run's intermediate tables.

Parquet overwrite is not atomic: a reader can see a half-written folder, and
a table cannot be overwritten while it is being read. A new version is
therefore written to a folder of its own first. A small file named after the
version's number then says which folder holds it. Only one writer can create
that file, so of two writers that start from the same version one succeeds, and
the other one starts again from what is there now. A failed or interrupted
write leaves the current version as it is. Files are listed, read and renamed
through Hadoop's FileSystem API. The folder needs a file system on which a
rename never replaces a file (HDFS), or a mounted one with hard links.

Intermediate tables are written below the shared checkpoint folder. Inside
:func:`scratch` they belong to the run and are removed at its end.
"""

from __future__ import annotations

import os
import uuid
import weakref
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from regionstats.session import new_store

_VERSION_WIDTH = 8
# Lets Spark remove the shuffle files of an action when it ends.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables of up to this many bytes in memory are sent to every executor.
BROADCAST_BYTES = 64 << 20


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), there


class TableStore:
    """Versioned Parquet tables under ``root``: ``root/<table>/v00000001`` names the folder of the first version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self, table: str) -> list[int]:
        """Complete versions of ``table``, oldest first."""
        files, folder = _file_system(self.spark, f"{self.root}/{table}")
        if not files.exists(folder):
            return []
        found = []
        for status in files.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                # Earlier releases of this library kept the rows in a folder of that name.
                if status.isFile() or files.exists(_file_system(self.spark, f"{self.root}/{table}/{name}/_SUCCESS")[1]):
                    found.append(int(name[1:]))
        return sorted(found)

    def _version_path(self, table: str, version: int) -> str:
        path = f"{self.root}/{table}/v{version:0{_VERSION_WIDTH}d}"
        files, there = _file_system(self.spark, path)
        if files.getFileStatus(there).isDirectory():
            return path
        stream = files.open(there)
        try:
            return f"{self.root}/{table}/{self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
        finally:
            stream.close()

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame | None:
        """The current version of ``table``; an empty frame of ``schema`` (or None) when absent."""
        return self._read(table, max(self.versions(table), default=0), schema)

    def _read(self, table: str, version: int, schema: StructType | str | None = None) -> DataFrame | None:
        if not version:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self._version_path(table, version))

    def _claim(self, table: str, version: int, folder: str) -> bool:
        """Make ``folder`` this ``version`` of ``table``; False when another writer has made one."""
        target = f"{self.root}/{table}/v{version:0{_VERSION_WIDTH}d}"
        files, note = _file_system(self.spark, f"{self.root}/{table}/_{folder}")
        out = files.create(note, False)
        out.write(bytearray(folder, "utf-8"))
        out.close()
        if files.getScheme() != "file":
            done = files.rename(note, _file_system(self.spark, target)[1])
            if not done:
                files.delete(note, False)
            return done
        try:
            os.link(note.toUri().getPath(), _file_system(self.spark, target)[1].toUri().getPath())
        except FileExistsError:
            return False
        finally:
            files.delete(note, False)
        return True

    def replace(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the next version of ``table`` and return its row count.

        The count is observed while writing, so it costs no second pass. Name
        the schema when reading a table with ``partition_by`` columns, or Spark
        guesses their types. Of writers that replace a table at once, the last
        one's rows are current; see :meth:`update` for changes that must add up.
        """
        folder = f"data-{uuid.uuid4().hex}"
        rows = write_counted(df, f"{self.root}/{table}/{folder}", partition_by)
        while not self._claim(table, max(self.versions(table), default=0) + 1, folder):
            pass
        return rows

    def update(self, table: str, change: Callable[[DataFrame | None], DataFrame | None], schema: StructType | str | None = None) -> DataFrame | None:
        """Replace ``table`` by what ``change`` makes of its current version, and return it.

        When another writer finishes first, ``change`` is called again with that
        writer's version, so no change is lost. It returns None to leave the
        table as it is.
        """
        while True:
            version = max(self.versions(table), default=0)
            df = change(self._read(table, version, schema))
            if df is None:
                return self._read(table, version, schema)
            folder = f"data-{uuid.uuid4().hex}"
            write_counted(df, f"{self.root}/{table}/{folder}")
            if self._claim(table, version + 1, folder):
                return self._read(table, version + 1, schema)
            _delete(self.spark, f"{self.root}/{table}/{folder}")


def write_counted(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as Parquet at ``path`` (which must not exist) and return the rows written."""
    return _write_observed(df, path, partition_by)["rows"]


def _write_observed(df: DataFrame, path: str, partition_by: Sequence[str] = (), **measures: Column) -> dict[str, int]:
    """Write ``df`` as Parquet at ``path``; its ``rows`` and other ``measures``, seen while writing.

    Whatever follows reads the written copy. The session is therefore set to drop
    shuffle files at the end of each action; otherwise those of all steps stay on
    the executors' disks until the driver next collects garbage.
    """
    df.sparkSession.conf.set(_REMOVE_SHUFFLES, "true")
    seen = Observation()
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[value.alias(name) for name, value in measures.items()])
    counted.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return {name: int(value or 0) for name, value in seen.get.items()}


def _delete(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run wrote."""
    files, there = _file_system(spark, folder)
    files.delete(there, True)


_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)
_WRITTEN: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[None]:
    """Let intermediate tables written inside belong to this run, and remove them at its end, failed or not.

    What is used afterwards must be stored, or written by :func:`kept`.
    """
    folder = new_store(spark, name)
    before = _SCRATCH.set(folder)
    try:
        yield
    finally:
        _SCRATCH.reset(before)
        _delete(spark, folder)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder for an intermediate table, inside the run's own when there is one."""
    run = _SCRATCH.get()
    return f"{run}/{name}-{uuid.uuid4().hex[:12]}" if run else new_store(spark, name) + "/data"


def materialize(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write ``df`` once to a fresh folder under the shared checkpoint location; return it read back and its rows.

    The written copy has an exact size, cuts lineage and survives lost executors.
    """
    path = fresh_folder(df.sparkSession, name)
    rows = write_counted(df, path)
    table = df.sparkSession.read.parquet(path)
    _WRITTEN[table] = path
    return table, rows


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a result that stays when the run's scratch folder goes."""
    path = new_store(df.sparkSession, name) + "/data"
    write_counted(df, path)
    return df.sparkSession.read.parquet(path)


def release(*tables: DataFrame) -> None:
    """Remove tables that :func:`materialize` returned, once what follows from them is written."""
    for table in tables:
        if table in _WRITTEN:
            _delete(table.sparkSession, _WRITTEN.pop(table))


def broadcast_if_small(df: DataFrame, name: str, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` written once and read back; marked for broadcast when its rows take at most ``max_bytes`` in memory.

    Larger inputs stay an ordinary join side, so the join falls back to a
    shuffle instead of shipping an oversized table to every executor.
    """
    path = fresh_folder(df.sparkSession, name)
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    row = sum(texts, F.lit(16 * (len(df.columns) + 1)))
    size = _write_observed(df, path, bytes=F.sum(row))["bytes"]
    table = df.sparkSession.read.parquet(path)
    return F.broadcast(table) if size <= max_bytes else table
