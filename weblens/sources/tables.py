"""Batch readers for the stored tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens import schemas
from weblens.functions.text import digits_to_long


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw queue messages (key, value, topic, partition, offset, timestamp)."""
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def read_stored_history(spark: SparkSession, path: str) -> DataFrame:
    """Hits stored by an earlier run, one row per row key, all text."""
    return spark.read.schema(schemas.STORED_HISTORY).parquet(path)


def history_as_hits(stored: DataFrame) -> DataFrame:
    """Stored history rows whose ``sstime`` is 1-13 digits, with the time
    as BIGINT (``sstime``) and the original text kept as ``sstime_text``.
    Rows with any other time are left out, since they have no event time."""
    return (
        stored.withColumn("sstime_text", F.col("sstime"))
        .withColumn("sstime", digits_to_long(F.col("sstime_text")))
        .where(F.col("sstime").isNotNull())
    )


def read_stored_report(spark: SparkSession, path: str) -> DataFrame:
    """The daily report as the relational table held it (day as text)."""
    return spark.read.schema(schemas.STORED_REPORT).parquet(path)


def read_profile_lines(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated profile lines with their load position."""
    return spark.read.schema(schemas.PROFILE_LINES).parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table as versioned cells."""
    return spark.read.schema(schemas.CELLS).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Makes the folder ``path`` if it is missing, so that it can be read as a stream."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds at least one data file."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(conf).listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False
