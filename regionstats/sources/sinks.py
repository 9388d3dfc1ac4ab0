"""Publishing to a relational database through Spark's JDBC writer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def replace_table_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int = 8,
) -> None:
    """Replace a database table with ``df``: drop, recreate from the frame's schema, fill.

    Partitions write in parallel, at most ``max_connections`` at a time (the
    frame is repartitioned for the write only, so the work before it stays spread out),
    in batches of ``batch_size`` rows. No index column is added.
    """
    options = dict(properties or {})
    options.setdefault("batchsize", str(batch_size))
    (
        df.repartition(max_connections)
        .write.mode("overwrite")
        .option("truncate", "false")
        .jdbc(url, table, properties=options)
    )
