"""Shared loading steps for the ready-to-run jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from weblens.operators import parsing
from weblens.session import use_utc
from weblens.sources import tables

# What the daily report needs of a hit.
REPORT_COLUMNS = ["reporttime", "uvid", "ssid", "cip"]


def messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_messages(spark, tables.table_path(root, "weblog_messages"))


def values(spark: SparkSession, root: str) -> DataFrame:
    return parsing.message_values(messages(spark, root))


def hits(spark: SparkSession, root: str, reuse: bool = False) -> DataFrame:
    """Cleaned hits of the message table.  With ``reuse`` the parsed hits
    are kept (memory, spilling to disk) for plans that read them in many
    branches; lost blocks are rebuilt from the scan.  Identical calls share
    one cache entry."""
    out = parsing.clean_hits(values(spark, root))
    return out.persist(StorageLevel.MEMORY_AND_DISK) if reuse else out


def hits_with_copies(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned hits with the copies of messages read twice, for jobs that
    count distinct keys or look for first days: copies cannot change these,
    and nothing is shuffled to drop them."""
    return parsing.clean_hits(parsing.message_values(messages(spark, root), dedupe=False))


def report_hits(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Some columns of the cleaned hits, each queue position once.  Copies are
    dropped after parsing, so no line is shuffled."""
    return hits_with_copies(spark, root).select("partition", "offset", *columns).distinct()


def flag_hits(spark: SparkSession, root: str) -> DataFrame:
    """What flags need of the cleaned hits, each queue position once, kept for
    plans that read them in many branches."""
    return report_hits(spark, root, "arrival", "sstime", *REPORT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_stored_history(spark, tables.table_path(root, "weblog_history"))


def stored_report(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_stored_report(spark, tables.table_path(root, "traffic_report"))


def profile_lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_profile_lines(spark, tables.table_path(root, "profile_lines"))


def profile_cells(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.read_cells(spark, tables.table_path(root, "profile_cells"))
