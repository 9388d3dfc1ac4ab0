"""Reading stored tables: one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regionstats.schemas import TABLE_SCHEMAS

#: Bytes of stored workbook cells for each task after a shuffle. They take up to a hundred times as much while they are sorted.
CELL_BYTES = 4 << 20
#: Bytes of shuffled rows up to which Spark joins small tasks into one.
JOINED_BYTES = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, selecting the documented columns in order."""
    if name == "sheet_cells":
        _size_tasks(spark, table_path(data_dir, name))
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _size_tasks(spark: SparkSession, path: str) -> None:
    """Let the number of tasks after a shuffle grow with the cells at ``path``, so that a task's memory doesn't."""
    there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stored = there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(there).getLength()
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-stored // CELL_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", tasks)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", JOINED_BYTES)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_optional_csv(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A headed CSV file read with a fixed schema, or None when the file is absent."""
    if not path_exists(spark, path):
        return None
    return spark.read.csv(path, schema=schema, header=True, enforceSchema=False)
