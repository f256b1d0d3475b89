"""Explicit schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Raw queue messages, as a Kafka source delivers them (``timestamp_type`` is
# Kafka's ``timestampType``).
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# Hits stored by an earlier run of the wide-column history: every cell is text.
STORED_HISTORY = T.StructType(
    [T.StructField(c, T.StringType()) for c in
     ["row_key", "url", "urlname", "uvid", "ssid", "sscount", "sstime", "cip"]]
)

HISTORY_FIELDS = ["url", "urlname", "uvid", "ssid", "sscount", "sstime", "cip"]
STORED_HISTORY_COLUMNS = ["row_key"] + HISTORY_FIELDS

# Cleaned hits.
HIT_COLUMNS = [
    "partition", "offset", "arrival", "url", "urlname", "uvid", "ssid",
    "sscount", "sstime", "cip", "ts", "reporttime",
]

# The hit identity: two rows with equal values (nulls equal) are one hit.
HIT_IDENTITY = ["sstime", "uvid", "ssid", "sscount", "cip"]

REPORT_METRICS = ["pv", "uv", "vv", "newip", "newcust"]
REPORT_COLUMNS = ["reporttime"] + REPORT_METRICS

# The stored daily report, as the relational table keeps it.
STORED_REPORT = T.StructType(
    [T.StructField("reporttime", T.StringType())]
    + [T.StructField(m, T.IntegerType()) for m in REPORT_METRICS]
)

PROFILE_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)

CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)
