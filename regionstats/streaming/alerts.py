"""One alert for every release that web pages announce and that has not been loaded yet.

Pages are read as a stream. Alerts of each batch are stored in a partition of
their own, without those that other batches hold, so a repeated batch writes
the same again and a release on several pages is alerted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionstats.sources.links import discover_release, extract_links
from regionstats.streaming.ingest import overwrite_partitions, read_or_empty

ALERTS_SCHEMA = "release_id string, kind string, href string, batch_id long"


def alert_new_releases(pages: DataFrame, ledger: DataFrame, alerts: str, checkpoint: str) -> DataFrame:
    """Read all ``pages`` available now and return every alert so far: ``release_id, kind, href``.

    ``pages`` is a stream of ``page_id, html``; ``ledger`` lists loaded release
    ids as ``filename`` and stays as it is. ``alerts`` and ``checkpoint`` are
    folders on shared storage; use them again and each run continues where the
    last one stopped. Pages without a workbook link count for nothing.
    """
    spark = pages.sparkSession
    loaded = ledger.select(F.col("filename").alias("release_id"))

    def store(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        found = discover_release(extract_links(batch)).join(loaded, "release_id", "left_anti")
        distinct = found.groupBy("release_id", "kind").agg(F.min("href").alias("href"))
        earlier = read_or_empty(session, alerts, ALERTS_SCHEMA).where(F.col("batch_id") != batch_id)
        same = distinct["release_id"].eqNullSafe(earlier["release_id"]) & (distinct["kind"] == earlier["kind"])
        new = distinct.join(earlier, same, "left_anti")
        overwrite_partitions(new.withColumn("batch_id", F.lit(batch_id).cast("long")), alerts, "batch_id")

    stream = pages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    stream.start().awaitTermination()
    return read_or_empty(spark, alerts, ALERTS_SCHEMA).drop("batch_id")
