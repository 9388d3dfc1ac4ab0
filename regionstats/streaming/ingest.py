"""Incremental ingest: process only workbooks that arrived since the last run.

The landing folder is read as a file stream with ``trigger(availableNow=True)``:
each run picks up exactly the files that arrived since the previous run, and
the stream checkpoint records which files were handed out, so a restart after
a stop neither repeats nor skips files. Each micro-batch, in order:

1. decodes its spreadsheet files once into a staging table, partitioned by
   batch and sheet (unreadable files go to a quarantine table with the reason);
2. keeps the files of releases that were not in the ledger before this ingest
   first saw them;
3. cleans each of these releases from all its staged files, those of earlier
   batches included, and replaces the release's partition of every published
   table; workbooks with a wrong layout go to the quarantine instead;
4. records the ingested files, then appends the new release ids to the
   ledger -- the ledger is always written last.

Every write of a batch replaces what the same batch or release wrote before,
and the ledger skips ids it already holds, so a replayed batch records
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regionstats.functions import release_id
from regionstats.plans.concurrent import run_all
from regionstats.plans.releases import LEDGER, PUBLISHED_CLEAN_TABLES, commit_release, valid_cells, validate_workbook_layout
from regionstats.schemas import LANDED_FILES, PROCESSED_FILES
from regionstats.sources.store import TableStore
from regionstats.sources.workbook import DECODED_SCHEMA, decode_workbooks, decoded_cells, readable_files, spreadsheet_files

STAGING = "staging"
INGESTED = "ingested_files"
QUARANTINE = "quarantine"
STAGED_SCHEMA = f"{DECODED_SCHEMA}, release_id string, batch_id long"
INGESTED_SCHEMA = "path string, release_id string"
QUARANTINE_SCHEMA = "path string, reason string, batch_id long"

# Tables published per release, from either kind of workbook.
PUBLISHED = {table: clean for tables in PUBLISHED_CLEAN_TABLES.values() for table, clean in tables.items()}


def landing_stream(spark: SparkSession, folder: str, glob: str = "*.ods", max_files_per_trigger: int = 1000) -> DataFrame:
    """Files landing under ``folder`` as a stream of ``(path, modificationTime, length, content)``."""
    return (
        spark.readStream.format("binaryFile")
        .schema(LANDED_FILES)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )


def _exists(spark: SparkSession, path: str, folder: bool = False) -> bool:
    """Whether ``path`` exists (as a folder)."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(there) and (not folder or files.getFileStatus(there).isDirectory())


def listing_stream(spark: SparkSession, table: str, schema: StructType = LANDED_FILES) -> DataFrame:
    """A stored table, by default a binary listing, read as a stream: one Parquet file or a folder of them."""
    reader = spark.readStream.schema(schema)
    if _exists(spark, table, folder=True):
        return reader.parquet(table)
    folder, _, name = table.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Write ``df`` by ``columns``, replacing the partitions that it has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with the types of ``schema``, partition columns included; empty before the first write."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


class ReleaseIngest:
    """The ``foreachBatch`` handler of the ingest stream, writing under ``store``."""

    def __init__(self, store: TableStore):
        self.store = store
        self.root = store.root

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return read_or_empty(spark, self.table_path(name), schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        numbered = F.lit(batch_id).cast("long").alias("batch_id")
        decoded = decode_workbooks(spreadsheet_files(batch.select("path", "content")))
        overwrite_partitions(decoded.select("*", release_id("path").alias("release_id"), numbered), self.table_path(STAGING), "batch_id", "sheet")
        staged = self.read(spark, STAGING, STAGED_SCHEMA)
        own = staged.where(F.col("batch_id") == batch_id)
        failed = own.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"), "batch_id")

        # Releases that this ingest recorded itself stay open for files that land later.
        recorded = self.read(spark, INGESTED, INGESTED_SCHEMA).select("release_id").distinct()
        ledger = self.store.read(LEDGER, PROCESSED_FILES).select(F.col("filename").alias("release_id"))
        closed = ledger.join(recorded, "release_id", "left_anti")
        releases = readable_files(own).select(release_id("path").alias("release_id")).distinct().join(closed, "release_id", "left_anti")
        self.store.replace("open_releases", releases)
        releases = self.store.read("open_releases")
        files = staged.join(releases, "release_id", "left_semi")
        cells = decoded_cells(files).drop("batch_id", "release_id")
        self.store.replace("layout_failures", validate_workbook_layout(cells))
        failures = self.store.read("layout_failures")
        misplaced = failures.select("path", F.concat_ws(": ", "sheet", "problem").alias("reason"), numbered)
        overwrite_partitions(failed.unionByName(misplaced), self.table_path(QUARANTINE), "batch_id")
        if releases.isEmpty():
            return
        valid = valid_cells(cells, failures)
        run_all({
            table: (lambda t=table, clean=clean: overwrite_partitions(clean(valid), self.table_path(f"published/{t}"), "release_id"))
            for table, clean in PUBLISHED.items()
        })
        ingested = readable_files(files).distinct().select("path", release_id("path").alias("release_id"))
        overwrite_partitions(ingested, self.table_path(INGESTED), "release_id")
        commit_release(self.store, releases)


def ingest_new_releases(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Run the ingest over everything available now; return ``(path, release_id)`` of files ingested.

    ``stream`` is a streaming binary listing (see :func:`landing_stream`).
    ``checkpoint`` is the stream's checkpoint folder on shared storage; reuse
    it across runs so each run continues where the last one stopped.
    """
    handler = ReleaseIngest(store)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler.read(stream.sparkSession, INGESTED, INGESTED_SCHEMA)
