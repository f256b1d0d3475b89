"""The daily report: page views, unique visitors, sessions, new IPs and new
visitors per day, and its variants.

The report is built on *key presence*: one row per (day, kind, key) with the
number of hits.  Presence is a single aggregation whose map-side partial
aggregates collapse hot keys (a shared NAT address, a busy visitor) before
the shuffle, and every metric is a small aggregate over it:

* pv      = hits of the day (summed over the visitor rows),
* uv / vv = visitor / session rows of the day,
* newip / newcust = IP / visitor keys whose earliest day is the day.

The same presence table is what the streaming job keeps up to date, so the
batch and streaming reports share one definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.time import local_date, utc_date, utc_half_day_start
from weblens.schemas import REPORT_COLUMNS, REPORT_METRICS

KIND_VISITOR = "visitor"
KIND_SESSION = "session"
KIND_IP = "ip"

# kind -> hit column it counts.
KEY_COLUMNS = {KIND_VISITOR: "uvid", KIND_SESSION: "ssid", KIND_IP: "cip"}


def _stack_keys(hits: DataFrame, day: Column, kinds=(KIND_VISITOR, KIND_SESSION, KIND_IP),
                extra: list[Column] | None = None) -> DataFrame:
    """One row per hit and kind: (reporttime, kind, key, *extra)."""
    entries = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(KEY_COLUMNS[k]).alias("key")) for k in kinds]
    )
    return hits.select(day.alias("reporttime"), *(extra or []), F.inline(entries))


def key_presence(hits: DataFrame, day: Column | None = None) -> DataFrame:
    """Which visitors, sessions and IPs were active on each day, with their
    hit counts: (reporttime, kind, key, hits)."""
    day = F.col("reporttime") if day is None else day
    return (
        _stack_keys(hits, day)
        .groupBy("reporttime", "kind", "key")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def report_from_presence(presence: DataFrame) -> DataFrame:
    """The five metrics per day from a key-presence table.

    The per-day side and the first-day side are both small aggregates of the
    presence table; adaptive execution broadcasts the smaller one at run
    time, from its measured size.
    """
    per_day = presence.groupBy("reporttime").agg(
        F.sum(F.when(F.col("kind") == KIND_VISITOR, F.col("hits"))).cast("bigint").alias("pv"),
        F.count_if(F.col("kind") == KIND_VISITOR).cast("bigint").alias("uv"),
        F.count_if(F.col("kind") == KIND_SESSION).cast("bigint").alias("vv"),
    )
    return per_day.join(new_keys_per_day(presence), "reporttime", "left").select(
        "reporttime",
        "pv",
        "uv",
        "vv",
        F.coalesce("newip", F.lit(0)).cast("bigint").alias("newip"),
        F.coalesce("newcust", F.lit(0)).cast("bigint").alias("newcust"),
    )


def first_days(presence: DataFrame, kinds=(KIND_IP, KIND_VISITOR)) -> DataFrame:
    """Earliest active day per (kind, key): (kind, key, first_day)."""
    return (
        presence.where(F.col("kind").isin(*kinds))
        .groupBy("kind", "key")
        .agg(F.min("reporttime").alias("first_day"))
    )


def new_keys_per_day(presence: DataFrame) -> DataFrame:
    """Counts of IPs and visitors by the day they were first active."""
    return (
        first_days(presence)
        .groupBy(F.col("first_day").alias("reporttime"))
        .agg(
            F.count_if(F.col("kind") == KIND_IP).alias("newip"),
            F.count_if(F.col("kind") == KIND_VISITOR).alias("newcust"),
        )
    )


def daily_report(hits: DataFrame, zone: str = "UTC") -> DataFrame:
    """The documented daily report per calendar day in ``zone`` (UTC by
    default, using the hits' ``reporttime``)."""
    day = F.col("reporttime") if zone == "UTC" else local_date(F.col("sstime"), zone)
    return report_from_presence(key_presence(hits, day)).select(*REPORT_COLUMNS)


def daily_report_after_history(hits: DataFrame, history: DataFrame) -> DataFrame:
    """The daily report of ``hits``, where an IP or visitor is new on its first
    day over the hits and the stored ``history`` (with ``sstime`` as BIGINT)
    together, and only if a hit of that day has it."""
    kinds = (KIND_IP, KIND_VISITOR)
    presence = key_presence(hits)
    new = presence.where(F.col("kind").isin(*kinds)).select("kind", "key", F.col("reporttime").alias("hit_day"), F.col("reporttime").alias("day"))
    old = _stack_keys(history, utc_date(F.col("sstime")), kinds).select(
        "kind", "key", F.lit(None).cast("date").alias("hit_day"), F.col("reporttime").alias("day"))
    firsts = (
        new.unionByName(old).groupBy("kind", "key")
        .agg(F.min("hit_day").alias("reporttime"), F.min("day").alias("first"))
        .where("reporttime = first")
        .groupBy("reporttime")
        .agg(F.count_if(F.col("kind") == KIND_IP).alias("newip"), F.count_if(F.col("kind") == KIND_VISITOR).alias("newcust"))
    )
    rest = report_from_presence(presence).drop("newip", "newcust").join(firsts, "reporttime", "left")
    return rest.na.fill(0, ["newip", "newcust"]).select(*REPORT_COLUMNS)


def daily_pv(hits: DataFrame) -> DataFrame:
    """Page views per day: every hit counts one."""
    return hits.groupBy("reporttime").agg(F.count(F.lit(1)).alias("pv"))


def daily_distinct(hits: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of ``column`` per day.  Spark plans this as a partial
    aggregate on (day, value) followed by a count, so no task holds a whole
    day's values."""
    return hits.groupBy("reporttime").agg(F.count_distinct(column).alias(name))


def daily_uv(hits: DataFrame) -> DataFrame:
    """Unique visitors per day (exact, case and white space significant)."""
    return daily_distinct(hits, "uvid", "uv")


def daily_vv(hits: DataFrame) -> DataFrame:
    """Sessions per day; a session spanning midnight counts on both days."""
    return daily_distinct(hits, "ssid", "vv")


def _daily_new(hits: DataFrame, column: str, name: str) -> DataFrame:
    days = hits.select("reporttime").distinct()
    firsts = (
        hits.groupBy(column)
        .agg(F.min("reporttime").alias("reporttime"))
        .groupBy("reporttime")
        .agg(F.count(F.lit(1)).alias(name))
    )
    return days.join(firsts, "reporttime", "left").select(
        "reporttime", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    )


def daily_newip(hits: DataFrame) -> DataFrame:
    """IPs per day whose earliest day is that day; 0 on days with none."""
    return _daily_new(hits, "cip", "newip")


def daily_newcust(hits: DataFrame) -> DataFrame:
    """Visitors per day whose earliest day is that day; 0 on days with none."""
    return _daily_new(hits, "uvid", "newcust")


def daily_uv_approx(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate unique visitors per day (HyperLogLog++), for days too
    large for exact distinct counts.  ``rsd`` is the relative standard
    deviation; 0.01 keeps the error well inside 5%."""
    return hits.groupBy("reporttime").agg(
        F.approx_count_distinct("uvid", rsd).cast("bigint").alias("uv_est")
    )


def daily_vv_approx(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate sessions per day (HyperLogLog++)."""
    return hits.groupBy("reporttime").agg(
        F.approx_count_distinct("ssid", rsd).cast("bigint").alias("vv_est")
    )


def daily_report_half_day(hits: DataFrame) -> DataFrame:
    """Daily report where visitors and sessions are counted per UTC half-day
    and the two halves added, as a period that restarts at noon does."""
    half = utc_half_day_start(F.col("sstime")).alias("half")
    halves = (
        _stack_keys(hits, F.col("reporttime"), kinds=(KIND_VISITOR, KIND_SESSION), extra=[half])
        .groupBy("reporttime", "half", "kind", "key")
        .agg(F.count(F.lit(1)).alias("hits"))
        .groupBy("reporttime")
        .agg(
            F.count_if(F.col("kind") == KIND_VISITOR).cast("bigint").alias("uv"),
            F.count_if(F.col("kind") == KIND_SESSION).cast("bigint").alias("vv"),
        )
    )
    full = daily_report(hits)
    return full.drop("uv", "vv").join(halves, "reporttime").select(*REPORT_COLUMNS)


def metric_rows(report: DataFrame, value_name: str) -> DataFrame:
    """A report in long form: (reporttime, metric, value_name)."""
    return report.select(
        "reporttime",
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias(value_name))
                  for m in REPORT_METRICS]
            )
        ),
    )


# DuckDB SQL for the documented report, over the view ``hits`` defined by
# ``weblens.operators.parsing.CLEAN_HITS_SQL``.
DAILY_REPORT_BODY_SQL = """
d AS (SELECT reporttime, count(*) AS pv, count(DISTINCT uvid) AS uv, count(DISTINCT ssid) AS vv
      FROM hits GROUP BY 1),
i AS (SELECT reporttime, count(*) AS n
      FROM (SELECT min(reporttime) AS reporttime FROM hits GROUP BY cip) GROUP BY 1),
c AS (SELECT reporttime, count(*) AS n
      FROM (SELECT min(reporttime) AS reporttime FROM hits GROUP BY uvid) GROUP BY 1),
report AS (
  SELECT reporttime, pv, uv, vv, CAST(coalesce(i.n, 0) AS BIGINT) AS newip,
         CAST(coalesce(c.n, 0) AS BIGINT) AS newcust
  FROM d LEFT JOIN i USING (reporttime) LEFT JOIN c USING (reporttime)
)"""
