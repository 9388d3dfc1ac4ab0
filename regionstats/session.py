"""Spark session and shared-storage helpers.

Jobs that persist tables (models, histories, the ledger) or cut lineage with
``checkpoint()`` write under the folder the cluster names in
``spark.checkpoint.dir``. That setting is read from the session; a private
folder is only created when it is unset on a local master (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "regionstats") -> SparkSession:
    """A local session with the settings these jobs assume (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). When neither is set and the master is local, a private
    folder is created and registered; on a cluster an unset folder is an
    error, because a machine-local path would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so checkpoints and stored tables survive lost executors"
        )
    folder = tempfile.mkdtemp(prefix="regionstats-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run's stored tables, under the shared checkpoint folder; Spark creates it when it writes."""
    return f"{checkpoint_root(spark).rstrip('/')}/regionstats-store/{name}-{uuid.uuid4().hex[:12]}"
