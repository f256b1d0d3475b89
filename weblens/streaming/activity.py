"""Per-day key activity from the stream, so arbitrarily late hits update
their own day.

Each micro-batch writes its hits' presence rows (reporttime, kind, key, hits)
under its batch id; the activity table is their sum.  Then page views, visitors
and sessions of the days that the batch touched are counted anew from the folders
of these days alone.

A second query reads the activity table as a stream and keeps the first day of
each address and visitor in the state store, which looks up only the keys that
arrive.  A key that turns out to be older adds one to its new first day and takes
one from the old.  It sees one row per batch, day and key, however busy the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.operators.report import KIND_IP, KIND_SESSION, KIND_VISITOR, key_presence
from weblens.operators import parsing
from weblens.schemas import REPORT_COLUMNS
from weblens.sources.tables import make_folder
from weblens.streaming import report_state, snapshots
from weblens.streaming.common import AVAILABLE_NOW, DEFAULT_TRIGGER, run_to_end, start_stream, write_batch
from weblens.streaming.positions import ReadPositions

ACTIVITY_DDL = "kind STRING, key STRING, hits BIGINT, reporttime DATE, batch BIGINT"
DAY_COUNTS_DDL = "reporttime DATE, pv BIGINT, uv BIGINT, vv BIGINT"


def read_activity(spark: SparkSession, out: str) -> DataFrame:
    """The activity table: hits per (reporttime, kind, key) over all batches."""
    raw = spark.read.schema(ACTIVITY_DDL).parquet(f"{out}/activity")
    return raw.groupBy("reporttime", "kind", "key").agg(F.sum("hits").alias("hits"))


class ActivityBatch:
    def __init__(self, out: str):
        self.out = out.rstrip("/")
        self.positions = ReadPositions(f"{self.out}/positions")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        presence = key_presence(parsing.clean_hits(self.positions.keep_unread(batch, batch_id))).persist()
        try:
            write_batch(presence, f"{self.out}/activity", batch_id, ["reporttime"], cluster_by=["kind", "key"])
            days = [r.reporttime for r in presence.select("reporttime").distinct().collect()]
            touched = read_activity(spark, self.out).where(F.col("reporttime").isin(days))
            of = lambda kind: F.col("kind") == kind
            counts = touched.groupBy("reporttime").agg(
                F.sum(F.when(of(KIND_VISITOR), F.col("hits"))).alias("pv"), F.count_if(of(KIND_VISITOR)).alias("uv"), F.count_if(of(KIND_SESSION)).alias("vv"))
            earlier = snapshots.read_before(spark, f"{self.out}/day_counts", DAY_COUNTS_DDL, batch_id)
            if earlier is not None:
                counts = counts.unionByName(earlier.where(~F.col("reporttime").isin(days)))
            snapshots.write(counts, f"{self.out}/day_counts", batch_id)
            self.positions.record(batch, batch_id)
        finally:
            presence.unpersist()


def start_activity(messages: DataFrame, out: str, checkpoint: str,
                   trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Starts both queries and returns the second; with ``"available_now"`` the
    first has then run to its end."""
    spark, out = messages.sparkSession, out.rstrip("/")
    make_folder(spark, f"{out}/activity")
    values = parsing.message_values(messages, dedupe=False)
    first = start_stream(values.writeStream.foreachBatch(ActivityBatch(out)).option("checkpointLocation", f"{checkpoint}/activity"), trigger)
    if trigger == AVAILABLE_NOW:
        run_to_end(first)
    activity = spark.readStream.schema(ACTIVITY_DDL).parquet(f"{out}/activity").where(F.col("kind").isin(KIND_IP, KIND_VISITOR))
    moves = report_state.first_day_moves(activity.select(F.unix_date("reporttime").alias("day"), "kind", "key"))
    return report_state.start_events(moves, out, f"{checkpoint}/first_days", trigger)


def read_day_report(spark: SparkSession, out: str) -> DataFrame:
    """The report as of what both queries have written so far."""
    counts = snapshots.read_before(spark, f"{out.rstrip('/')}/day_counts", DAY_COUNTS_DDL)
    firsts = report_state.totals(report_state.read_events(spark, out)).select("reporttime", "newip", "newcust")
    return counts.join(firsts, "reporttime", "left").fillna(0, ["newip", "newcust"]).select(*REPORT_COLUMNS)
