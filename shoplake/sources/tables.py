"""Lake tables: Parquet directories, optionally partitioned by a date column.

A table is addressed by its path.  Overwrite replaces the whole table unless a dynamic
partition overwrite is asked for, which replaces only the partitions present in the new
data.  Writes of partitioned tables are rebalanced on the partition column first, so
each partition gets a few large files even when one day is much bigger than the rest.
A partitioned write without rows leaves no data file, so the columns of such a table are
kept beside it in a folder that readers of the data skip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

TABLE_FORMAT = "parquet"
#: Holds the columns of a partitioned table that was written without rows.
COLUMNS_FOLDER = "_columns"


def scan_table(spark: SparkSession, path: str, fmt: str = TABLE_FORMAT) -> DataFrame:
    """Read a lake table with its partition columns; a table without rows keeps its columns."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not table_exists(spark, f"{path}/{COLUMNS_FOLDER}"):
            raise
    return spark.read.format(fmt).load(f"{path}/{COLUMNS_FOLDER}")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def try_scan_table(spark: SparkSession, path: str, fmt: str = TABLE_FORMAT) -> DataFrame | None:
    """The table, or None when it has not been written yet."""
    if not table_exists(spark, path):
        return None
    try:
        return scan_table(spark, path, fmt)
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: Sequence[str] | str | None = None, dynamic: bool = False,
                fmt: str = TABLE_FORMAT) -> None:
    """Write a DataFrame as a lake table.

    mode "append" adds files, "overwrite" replaces the table, or with `dynamic` only the
    partitions that the new data holds.
    """
    if isinstance(partition_by, str):
        partition_by = [partition_by]
    columns = df.schema
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    if partition_by and try_scan_table(df.sparkSession, path, fmt) is None:
        df.sparkSession.createDataFrame([], columns).write.format(fmt).save(f"{path}/{COLUMNS_FOLDER}")


def write_and_read(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write a table whole and return it as read back from storage."""
    write_table(df, path, mode=mode, partition_by=partition_by)
    return scan_table(df.sparkSession, path).select(*df.columns)
