"""Reading the tables of a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

#: About how many rows one task groups by columns whose values hardly repeat.
GROUPED_ROWS = 250_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Spread an input stored in fewer splits than the cluster has cores.

    A table written as one file with one row group is read by a single task, and heavy
    per-row work on it (such as parsing) would run on one core. When the input has
    fewer partitions than ``defaultParallelism`` it is hash-partitioned on
    ``unique_key`` (unique per row, so evenly); a large table already has far more
    splits and is left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *unique_key)
    return df


def spread_groups(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Deal ``df`` by ``columns``, which it is then grouped by, to tasks of about GROUPED_ROWS rows.

    Well compressed files hold millions of rows in one split, and a task that groups a whole split
    keeps all its groups in memory. Combining before the shuffle saves nothing where nearly every
    row is a group of its own, so the rows are shuffled first and grouped where they arrive.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(rows / GROUPED_ROWS)), *columns)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def remove_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that the calling job wrote itself, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
