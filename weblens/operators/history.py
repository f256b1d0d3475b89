"""The hit history: a table of stored hits, searchable by time, visitor,
session, IP and row-key pattern.

Two layouts are read:

* the *stored export* of the wide-column store: one row per row key, all
  cells text (``sstime`` included);
* the history this library writes (:func:`write_history`): typed columns,
  partitioned by ``reporttime`` and sorted by ``sstime`` inside files, so a
  time range prunes day folders and Parquet row groups.

Scans are plain filters, so Catalyst pushes the column and time predicates
into the scan; regular expressions run on the scanned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.functions.text import digits_to_long
from weblens.functions.time import utc_date
from weblens.operators.hits import with_row_key
from weblens.schemas import HISTORY_FIELDS, HIT_COLUMNS, HIT_IDENTITY, STORED_HISTORY_COLUMNS
from weblens.sources.tables import has_data

# Widest time the text history can carry (13 digits of milliseconds).
MAX_TIME_MS = 9_999_999_999_999


# Times of exactly 13 digits (2001 to 2286) order the same as text and as
# numbers, which lets a time range also bound the text.
_MIN_13_DIGITS = 10**12
_MAX_13_DIGITS = 10**13


def _time_range(lo: int | None, hi: int | None) -> Column:
    t = digits_to_long(F.col("sstime"))
    cond = t.isNotNull()
    if lo is not None:
        cond = cond & (t >= F.lit(lo))
    if hi is not None:
        cond = cond & (t < F.lit(hi))
    if lo is not None and _MIN_13_DIGITS <= lo and (hi is None or hi <= _MAX_13_DIGITS):
        # Every row in range has a 13-digit time, so the same bounds hold on
        # its text: plain comparisons that Parquet can prune with.
        text = F.col("sstime") >= F.lit(str(lo))
        if hi is not None and hi < _MAX_13_DIGITS:
            text = text & (F.col("sstime") < F.lit(str(hi)))
        cond = text & cond
    return cond


def range_scan(stored: DataFrame, lo: int | None, hi: int | None, pattern: str | None) -> DataFrame:
    """Stored hits with ``lo <= sstime < hi`` (numeric; rows whose time is
    not 1-13 digits are excluded) whose row key contains a match of
    ``pattern`` (Java regex, unanchored search)."""
    cond = _time_range(lo, hi)
    if pattern is not None:
        cond = cond & F.col("row_key").rlike(pattern)
    return stored.where(cond).select(*STORED_HISTORY_COLUMNS)


def regex_scan(stored: DataFrame, pattern: str) -> DataFrame:
    """Stored hits whose row key contains a match of ``pattern``."""
    return stored.where(F.col("row_key").rlike(pattern)).select(*STORED_HISTORY_COLUMNS)


def by_column(stored: DataFrame, column: str, value: str, lo: int | None, hi: int | None) -> DataFrame:
    """Stored hits whose ``column`` equals ``value`` exactly, in a time range.
    The equality is pushed into the Parquet scan."""
    return stored.where((F.col(column) == F.lit(value)) & _time_range(lo, hi)).select(
        *STORED_HISTORY_COLUMNS
    )


def match_count(stored: DataFrame, lo: int | None, hi: int | None, pattern: str | None) -> DataFrame:
    """One row: how many stored hits a range scan selects, and whether any."""
    return range_scan(stored, lo, hi, pattern).agg(F.count(F.lit(1)).alias("matches")).select(
        "matches", (F.col("matches") > 0).alias("seen")
    )


def history_cells(stored: DataFrame, family: str = "cf1") -> DataFrame:
    """Stored rows as cells (row_key, family, qualifier, value); absent
    (null) cells give no row, empty strings are kept."""
    return (
        stored.unpivot("row_key", HISTORY_FIELDS, "qualifier", "value")
        .where(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value")
    )


def cells_to_history(cells: DataFrame) -> DataFrame:
    """Pivot history cells back to one row per row key."""
    return (
        cells.groupBy("row_key")
        .pivot("qualifier", HISTORY_FIELDS)
        .agg(F.first("value"))
        .select(*STORED_HISTORY_COLUMNS)
    )


def global_positions(df: DataFrame, order: str, out: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (unique values).

    The rows are range-partitioned on ``order`` and sorted within each range,
    the only shuffle of them all.  The generated ids then hold the range (upper
    bits) and the place in it (lower 33 bits), and a tiny table of per-range
    counts gives each range its starting offset.  The sorted rows are kept
    (memory, spilling to disk), so both readers see the same ranges.
    """
    local = (
        df.repartitionByRange(order).sortWithinPartitions(order)
        .withColumn("_id", F.monotonically_increasing_id()).persist()
        .withColumn("_range", F.shiftright("_id", 33))
        .withColumn("_local", F.col("_id").bitwiseAND((1 << 33) - 1) + 1)
    )
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_range",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    # One row per range partition: a bounded, tiny broadcast.
    return local.join(F.broadcast(starts), "_range").select(
        (F.col("_start") + F.col("_local")).cast("bigint").alias(out),
        *[c for c in df.columns],
    )


def ordered(stored: DataFrame) -> DataFrame:
    """Every stored hit with its 1-based position in row-key byte order."""
    return global_positions(stored.select("row_key", "sstime"), "row_key").select(
        "pos", "row_key", "sstime"
    )


def dedup(stored: DataFrame) -> DataFrame:
    """Collapse hits stored twice under row keys that differ only in the
    final spreading number (all cells equal, nulls equal).  Keeps the
    smallest row key of each group and counts the copies."""
    prefix = F.regexp_replace("row_key", "_[0-9]*$", "")
    return (
        stored.withColumn("_prefix", prefix)
        .groupBy("_prefix", *HISTORY_FIELDS)
        .agg(F.min("row_key").alias("row_key"), F.count(F.lit(1)).alias("copies"))
        .select(*STORED_HISTORY_COLUMNS, "copies")
    )


def stored_as_history(stored: DataFrame) -> DataFrame:
    """Stored export rows in the typed history layout (rows whose time is
    not 1-13 digits cannot be placed on a day and are left out)."""
    t = digits_to_long(F.col("sstime"))
    return stored.where(t.isNotNull()).select(
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("arrival"),
        "url",
        "urlname",
        "uvid",
        "ssid",
        "sscount",
        t.alias("sstime"),
        "cip",
        F.timestamp_millis(t).alias("ts"),
        utc_date(t).alias("reporttime"),
        "row_key",
    )


def write_history(hits: DataFrame, path: str, mode: str = "append") -> None:
    """Append hits to the typed history table at ``path``.

    Rows are range-partitioned on (reporttime, sstime), so each task writes
    one contiguous stretch of time into one or two day folders, and sorted
    by sstime inside each file, which makes Parquet row-group statistics
    prune time ranges.  Hits that lack a row key get one.
    """
    if "row_key" not in hits.columns:
        hits = with_row_key(hits)
    (
        hits.select(*HIT_COLUMNS, "row_key")
        .repartitionByRange("reporttime", "sstime")
        .sortWithinPartitions("reporttime", "sstime")
        .write.mode(mode)
        .partitionBy("reporttime")
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The typed history table written by :func:`write_history`."""
    return spark.read.parquet(path).select(*HIT_COLUMNS, "row_key")


def scan_written(history: DataFrame, lo: int, hi: int, uvid: str | None = None,
                 ssid: str | None = None, cip: str | None = None) -> DataFrame:
    """Hits of the typed history with ``lo <= sstime < hi`` and the given
    ids (exact).  The event-time range is also stated on the day partition
    column, which Catalyst cannot derive from ``sstime`` itself, so only the
    day folders in range are listed and read; the ``sstime`` bounds then
    prune row groups of the time-sorted files."""
    cond = (
        (F.col("reporttime") >= F.date_from_unix_date(F.lit(lo // 86_400_000)))
        & (F.col("reporttime") <= F.date_from_unix_date(F.lit((hi - 1) // 86_400_000)))
        & (F.col("sstime") >= F.lit(lo))
        & (F.col("sstime") < F.lit(hi))
    )
    for column, value in (("uvid", uvid), ("ssid", ssid), ("cip", cip)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return history.where(cond)


def identity_summary(hits: DataFrame, history: DataFrame) -> DataFrame:
    """Per hit identity over new hits and stored history: whether each side
    has it and how many rows of both carry it (nulls compare equal)."""
    both = hits.select(*HIT_IDENTITY, F.lit(False).alias("h"), F.lit(True).alias("s")).unionByName(
        history.select(*HIT_IDENTITY, F.lit(True).alias("h"), F.lit(False).alias("s"))
    )
    return both.groupBy(*HIT_IDENTITY).agg(
        F.max("h").alias("in_history"),
        F.max("s").alias("in_stream"),
        F.count(F.lit(1)).alias("copies"),
    )


def identity_match(left: DataFrame, right: DataFrame) -> list[Column]:
    """Null-safe equality on the hit identity."""
    return [left[c].eqNullSafe(right[c]) for c in HIT_IDENTITY]


def one_per_identity(hits: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per hit identity (nulls equal): the one with the smallest
    (arrival, partition, offset, row_key), so reruns choose the same row.
    Identities that ``known`` has are left out, found in the same grouping."""
    cols = [c for c in hits.columns if c not in HIT_IDENTITY]
    order = F.struct(*[c for c in ("arrival", "partition", "offset", "row_key") if c in hits.columns])
    rows = hits.select(*HIT_IDENTITY, F.struct(*cols).alias("_r"), order.alias("_order"), F.lit(False).alias("_known"))
    if known is not None:
        rows = rows.unionByName(known.select(*HIT_IDENTITY, F.lit(True).alias("_known")), allowMissingColumns=True)
    return (
        rows.groupBy(*HIT_IDENTITY)
        .agg(F.min_by("_r", "_order").alias("_r"), F.max("_known").alias("_known"))
        .where("NOT _known")
        .select(*HIT_IDENTITY, "_r.*")
        .select(*hits.columns)
    )


def merge_new_hits(spark: SparkSession, hits: DataFrame, path: str) -> None:
    """Append to the history at ``path`` the hits whose identity it does not
    hold yet, each identity once.  Rerunning with the same hits adds
    nothing.  The lookup reads only the day folders the new hits touch.
    """
    stored = None
    if has_data(spark, path):
        days = hits.select("reporttime").distinct()
        stored = read_history(spark, path).join(days, "reporttime", "left_semi")
    write_history(one_per_identity(hits, stored), path)
