"""Jobs over the tracker message table: cleaning, validation and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import parsing, report
from weblens.operators.parsing import CLEAN_HITS_SQL
from weblens.operators.report import DAILY_REPORT_BODY_SQL
from weblens.plans import common
from weblens.plans.common import REPORT_COLUMNS
from weblens.sources.tables import history_as_hits


def message_values(spark: SparkSession, root: str) -> DataFrame:
    """Tracker messages as decoded lines, each queue position once."""
    return common.values(spark, root).select(*parsing.VALUE_COLUMNS)


def clean_hits(spark: SparkSession, root: str) -> DataFrame:
    """Tracker lines parsed into typed hits."""
    return common.hits(spark, root)


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tracker messages that cannot be parsed, with the rule they break."""
    return parsing.rejected_lines(common.values(spark, root))


def session_fields(spark: SparkSession, root: str) -> DataFrame:
    """Session tokens of accepted lines, expanded."""
    return parsing.session_fields(common.values(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected messages per arrival day and reason."""
    return parsing.reject_reason_counts(common.values(spark, root))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads delivered as more than one message."""
    return parsing.duplicate_payloads(common.values(spark, root))


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The documented five-metric report per UTC day."""
    return report.daily_report(common.report_hits(spark, root, *REPORT_COLUMNS))


def daily_report_after_history(spark: SparkSession, root: str) -> DataFrame:
    """The report where IPs and visitors known from stored history aren't new."""
    history = history_as_hits(common.stored_history(spark, root))
    return report.daily_report_after_history(
        common.report_hits(spark, root, *REPORT_COLUMNS), history)


def daily_pv(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_pv(common.report_hits(spark, root, "reporttime"))


def daily_uv(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_uv(common.hits_with_copies(spark, root))


def daily_vv(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_vv(common.hits_with_copies(spark, root))


def daily_newip(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_newip(common.hits_with_copies(spark, root))


def daily_newcust(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_newcust(common.hits_with_copies(spark, root))


def daily_uv_approx(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_uv_approx(common.hits_with_copies(spark, root))


def daily_vv_approx(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_vv_approx(common.hits_with_copies(spark, root))


def daily_report_half_day(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_report_half_day(common.hits(spark, root, reuse=True))


def daily_report_in_zone(spark: SparkSession, root: str, zone: str = "Asia/Shanghai") -> DataFrame:
    return report.daily_report(common.report_hits(spark, root, "sstime", *REPORT_COLUMNS), zone=zone)


def daily_key_presence(spark: SparkSession, root: str) -> DataFrame:
    """Active visitors, sessions and IPs per day, with hit counts."""
    return report.key_presence(common.report_hits(spark, root, *REPORT_COLUMNS))


# DuckDB SQL for the validation summary.
REJECT_REASON_COUNTS_SQL = parsing.REJECT_REASON_COUNTS_SQL

# DuckDB SQL stating the documented report over the raw message table.
DAILY_REPORT_SQL = (
    "WITH " + CLEAN_HITS_SQL + "," + DAILY_REPORT_BODY_SQL + "\nSELECT * FROM report"
)
DAILY_REPORT_AFTER_HISTORY_SQL = "WITH " + CLEAN_HITS_SQL + """,
both_ AS (
  SELECT cip, uvid, reporttime FROM hits
  UNION ALL
  SELECT cip, uvid, CAST(epoch_ms(CAST(sstime AS BIGINT)) AS DATE) FROM weblog_history
  WHERE regexp_full_match(sstime, '[0-9]{1,13}')),
i AS (SELECT cip, min(reporttime) AS d FROM both_ GROUP BY 1),
c AS (SELECT uvid, min(reporttime) AS d FROM both_ GROUP BY 1)
SELECT reporttime, count(*) AS pv, count(DISTINCT h.uvid) AS uv, count(DISTINCT ssid) AS vv,
       count(DISTINCT h.cip) FILTER (i.d = reporttime) AS newip,
       count(DISTINCT h.uvid) FILTER (c.d = reporttime) AS newcust
FROM hits h JOIN i ON i.cip = h.cip JOIN c ON c.uvid = h.uvid GROUP BY 1"""
DAILY_PV_SQL = "WITH " + CLEAN_HITS_SQL + "\nSELECT reporttime, count(*) AS pv FROM hits GROUP BY 1"
DAILY_UV_SQL = (
    "WITH " + CLEAN_HITS_SQL
    + "\nSELECT reporttime, count(DISTINCT uvid) AS uv FROM hits GROUP BY 1"
)
DAILY_VV_SQL = (
    "WITH " + CLEAN_HITS_SQL
    + "\nSELECT reporttime, count(DISTINCT ssid) AS vv FROM hits GROUP BY 1"
)
DAILY_NEWIP_SQL = (
    "WITH " + CLEAN_HITS_SQL + "," + DAILY_REPORT_BODY_SQL
    + "\nSELECT reporttime, newip FROM report"
)
DAILY_NEWCUST_SQL = (
    "WITH " + CLEAN_HITS_SQL + "," + DAILY_REPORT_BODY_SQL
    + "\nSELECT reporttime, newcust FROM report"
)
DAILY_KEY_PRESENCE_SQL = "WITH " + CLEAN_HITS_SQL + """
SELECT reporttime, 'visitor' AS kind, uvid AS key, count(*) AS hits FROM hits GROUP BY 1, 2, 3
UNION ALL
SELECT reporttime, 'session', ssid, count(*) FROM hits GROUP BY 1, 2, 3
UNION ALL
SELECT reporttime, 'ip', cip, count(*) FROM hits GROUP BY 1, 2, 3
"""
DAILY_REPORT_HALF_DAY_SQL = "WITH " + CLEAN_HITS_SQL + "," + DAILY_REPORT_BODY_SQL + """,
halves AS (
  SELECT reporttime, sum(u) AS uv, sum(s) AS vv FROM (
    SELECT reporttime, sstime // 43200000 AS half, count(DISTINCT uvid) AS u,
           count(DISTINCT ssid) AS s
    FROM hits GROUP BY 1, 2) GROUP BY 1
)
SELECT r.reporttime, r.pv, CAST(h.uv AS BIGINT) AS uv, CAST(h.vv AS BIGINT) AS vv,
       r.newip, r.newcust
FROM report r JOIN halves h USING (reporttime)
"""
DAILY_REPORT_IN_ZONE_SQL = "WITH " + CLEAN_HITS_SQL.replace(
    "CAST(epoch_ms(CAST(ps[3] AS BIGINT)) AS DATE) AS reporttime",
    "CAST(timezone('Asia/Shanghai', to_timestamp(CAST(ps[3] AS BIGINT) / 1000.0)) AS DATE)"
    " AS reporttime",
) + "," + DAILY_REPORT_BODY_SQL + "\nSELECT * FROM report"
