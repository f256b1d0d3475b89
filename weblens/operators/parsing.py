"""From raw queue messages to typed hits and quarantined lines.

A tracker line is pipe-separated with no quoting.  Fields by position:
0 url, 1 page name, 13 visitor id, 14 session token ``ssid_sscount_sstime``,
15 client IP.  Lines with fewer than 16 fields (after trailing empty fields
are dropped), a session token of fewer than three parts, or an event time
that is not 1-13 ASCII digits are rejected with the first rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.text import is_digits, split_dropping_trailing, utf8_text
from weblens.functions.time import instant, utc_date

TRACKER_TOPIC = "weblog"
MIN_FIELDS = 16
MIN_TOKEN_PARTS = 3
#: Positions of the fields that a hit takes.
HIT_FIELDS = (0, 1, 13, 14, 15)

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_SESSION = "bad_session"
REASON_BAD_TIME = "bad_time"

VALUE_COLUMNS = ["partition", "offset", "arrival", "line"]


def message_values(messages: DataFrame, topic: str = TRACKER_TOPIC, dedupe: bool = True) -> DataFrame:
    """Tracker messages as text lines, one row per queue position.

    Keeps ``topic`` only, decodes the payload as UTF-8 (invalid bytes become
    U+FFFD, a null payload stays null) and drops copies of a message read
    twice under the same (partition, offset).  A redelivery under a new
    offset is a separate message.

    A copy is the same row again, so in batch the dedup is a ``distinct``:
    a hash aggregate keyed on the queue position and the line, shuffled on
    a uniformly spread key, with no sort.  On a
    stream it is a stateful ``dropDuplicates`` on the position that keeps
    every position seen, so copies are dropped however far apart they
    come.  Consumers that are insensitive to copies may pass
    ``dedupe=False``.
    """
    values = messages.where(F.col("topic") == F.lit(topic)).select(
        "partition", "offset", F.col("timestamp").alias("arrival"),
        utf8_text(F.col("value")).alias("line"),
    )
    if not dedupe:
        return values
    # Decoding before the dedup keeps the decoded line a plain column, so
    # parsing filters pushed below the dedup do not decode again.
    return values.dropDuplicates(["partition", "offset"]) if values.isStreaming else values.distinct()


def classify(values: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason`` (null for an accepted line)."""
    fields = split_dropping_trailing(F.col("line"), "|")
    token = F.get(F.col("_f"), 14)
    parts = split_dropping_trailing(token, "_")
    time_text = F.get(F.col("_p"), 2)
    reason = (
        F.when(F.col("line").isNull() | (F.size("_f") < MIN_FIELDS), F.lit(REASON_TOO_FEW_FIELDS))
        .when(F.size("_p") < MIN_TOKEN_PARTS, F.lit(REASON_BAD_SESSION))
        .when(~is_digits(time_text), F.lit(REASON_BAD_TIME))
    )
    return (
        values.withColumn("_f", fields)
        .withColumn("_p", F.when(F.size("_f") >= MIN_FIELDS, parts))
        .withColumn("reason", reason)
    )


def without_unused_text(classified: DataFrame) -> DataFrame:
    """Rows of :func:`classify` with only the text that hits or rejects take, for
    jobs that keep them: an accepted line's used fields, a rejected line itself."""
    accepted = F.col("reason").isNull()
    fields = [F.get(F.col("_f"), i) if i in HIT_FIELDS else F.lit(None).cast("string") for i in range(MIN_FIELDS)]
    return classified.withColumns({"_f": F.when(accepted, F.array(*fields)), "line": F.when(~accepted, F.col("line"))})


def _only(classified: DataFrame, accepted: bool, fields: list) -> DataFrame:
    """Rows of one status, projected to ``fields``.

    Written as a generator over a zero- or one-element array rather than a
    filter: a filter would be pushed below the parsing projections with the
    split expressions copied into it, splitting each line many times."""
    keep = F.col("reason").isNull() if accepted else F.col("reason").isNotNull()
    return classified.select(F.inline(F.when(keep, F.array(F.struct(*fields)))))


def hits_from_classified(classified: DataFrame) -> DataFrame:
    """Accepted rows of :func:`classify` as hits (with the raw ``_token``)."""
    sstime = F.get(F.col("_p"), 2).cast("bigint")
    return _only(classified, True, [
        "partition",
        "offset",
        "arrival",
        F.get(F.col("_f"), 0).alias("url"),
        F.get(F.col("_f"), 1).alias("urlname"),
        F.get(F.col("_f"), 13).alias("uvid"),
        F.get(F.col("_p"), 0).alias("ssid"),
        F.get(F.col("_p"), 1).alias("sscount"),
        sstime.alias("sstime"),
        F.get(F.col("_f"), 15).alias("cip"),
        F.get(F.col("_f"), 14).alias("_token"),
    ]).withColumn("ts", instant(F.col("sstime"))).withColumn("reporttime", utc_date(F.col("sstime")))


def clean_hits(values: DataFrame) -> DataFrame:
    """Accepted tracker lines as typed hits.

    Columns: partition, offset, arrival, url, urlname, uvid, ssid, sscount,
    sstime (epoch ms), cip, ts and reporttime (UTC date of sstime).  Text is
    kept exactly as sent.
    """
    return hits_from_classified(classify(values)).drop("_token")


def session_fields(values: DataFrame) -> DataFrame:
    """The session token of each accepted line, expanded."""
    return hits_from_classified(classify(values)).select(
        "partition",
        "offset",
        F.col("_token").alias("token"),
        "ssid",
        "sscount",
        "sstime",
        F.col("ts").alias("event_time"),
    )


def rejected_lines(values: DataFrame) -> DataFrame:
    """Messages that cannot be parsed, with the first rule they break."""
    return rejects_from_classified(classify(values))


def rejects_from_classified(classified: DataFrame) -> DataFrame:
    """Rejected rows of :func:`classify`."""
    return _only(classified, False, ["partition", "offset", "arrival", "line", "reason"])


def reject_reason_counts(values: DataFrame) -> DataFrame:
    """Messages per UTC arrival day and status ('ok' or the reject reason)."""
    return (
        classify(values)
        .select(
            F.to_date("arrival").alias("arrival_day"),
            F.coalesce(F.col("reason"), F.lit("ok")).alias("status"),
        )
        .groupBy("arrival_day", "status")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def duplicate_payloads(values: DataFrame) -> DataFrame:
    """Line texts delivered as two or more distinct messages.

    Grouping on the text gets map-side partial aggregation, so a line
    repeated many times does not pile up in one task.
    """
    return (
        values.where(F.col("line").isNotNull())
        .groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


# DuckDB SQL for the cleaned hits, over a view named ``weblog_messages``.
# Used to check the Spark jobs.  Invalid UTF-8 payloads fall back to DuckDB's
# escaped text, which keeps every ASCII field (ids, session token, IP) intact.
CLEAN_HITS_SQL = """
msg AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS arrival,
         coalesce(try(decode("value")), CAST("value" AS VARCHAR)) AS line
  FROM weblog_messages WHERE topic = 'weblog'
),
split_msg AS (
  SELECT *, string_split(rtrim(line, '|'), '|') AS fs FROM msg
),
parts_msg AS (
  SELECT *, CASE WHEN len(fs) >= 16 THEN string_split(rtrim(fs[15], '_'), '_') END AS ps
  FROM split_msg
),
classified AS (
  SELECT *, CASE
      WHEN line IS NULL OR len(fs) < 16 THEN 'too_few_fields'
      WHEN len(ps) < 3 THEN 'bad_session'
      WHEN NOT regexp_full_match(ps[3], '[0-9]{1,13}') THEN 'bad_time'
    END AS reason
  FROM parts_msg
),
hits AS (
  SELECT "partition", "offset", arrival, fs[1] AS url, fs[2] AS urlname, fs[14] AS uvid,
         ps[1] AS ssid, ps[2] AS sscount, CAST(ps[3] AS BIGINT) AS sstime, fs[16] AS cip,
         CAST(epoch_ms(CAST(ps[3] AS BIGINT)) AS DATE) AS reporttime
  FROM classified WHERE reason IS NULL
)"""

REJECT_REASON_COUNTS_SQL = "WITH " + CLEAN_HITS_SQL + """
SELECT CAST(arrival AS DATE) AS arrival_day, coalesce(reason, 'ok') AS status,
       count(*) AS lines
FROM classified GROUP BY 1, 2
"""
