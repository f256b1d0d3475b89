"""Backfill: the main job run once, in batch, over a whole message table.

Writes, under the output folder:

* ``rejects``  quarantined lines with the reason,
* ``history``  stored history merged with the cleaned hits, one row per hit
  identity (sstime, uvid, ssid, sscount, cip), partitioned by report day,
* ``report``   the daily report: computed for every day with a message hit,
  the stored report's rows (added per day) for the other days.

Every output is overwritten, so running it twice gives the same tables.
The stream job (:mod:`weblens.streaming.report_job`) gives the same report.

Command line::

    python -m weblens.plans.backfill --messages PATH --history PATH \
        --stored-report PATH --output PATH
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import history as hist
from weblens.operators import parsing
from weblens.operators.report import key_presence, report_from_presence
from weblens.operators.stored_report import per_day
from weblens.schemas import HIT_COLUMNS, HIT_IDENTITY, REPORT_COLUMNS
from weblens.session import new_work_dir, use_utc
from weblens.sources.tables import (
    read_messages,
    read_stored_history,
    read_stored_report,
    table_path,
)


def merged_history(hits: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per hit identity over stored history and new hits; a stored
    row wins, then the earliest-arriving message."""
    seed = hist.stored_as_history(stored).withColumn("_rank", F.lit(0))
    new = hist.with_row_key(hits).select(*HIT_COLUMNS, "row_key").withColumn("_rank", F.lit(1))
    both = seed.unionByName(new)
    cols = [c for c in [*HIT_COLUMNS, "row_key"] if c not in HIT_IDENTITY]
    order = F.struct("_rank", "arrival", "partition", "offset", "row_key")
    return (
        both.groupBy(*HIT_IDENTITY)
        .agg(F.min_by(F.struct(*cols), order).alias("r"))
        .select(*HIT_IDENTITY, "r.*")
        .select(*HIT_COLUMNS, "row_key")
    )


def report_over_history(history: DataFrame, message_days: DataFrame,
                        stored_report: DataFrame) -> DataFrame:
    """Computed rows for days with message hits, stored rows for others."""
    live = report_from_presence(key_presence(history)).join(
        message_days, "reporttime", "left_semi")
    others = per_day(stored_report).join(live.select("reporttime"), "reporttime", "left_anti")
    return live.select(*REPORT_COLUMNS).unionByName(others.select(*REPORT_COLUMNS))


def run(spark: SparkSession, messages: DataFrame, stored_history: DataFrame,
        stored_report: DataFrame, out: str) -> None:
    use_utc(spark)
    out = out.rstrip("/")
    classified = parsing.classify(parsing.message_values(messages)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        parsing.rejects_from_classified(classified).write.mode("overwrite").parquet(f"{out}/rejects")
        hits = parsing.hits_from_classified(classified).drop("_token")
        hist.write_history(merged_history(hits, stored_history), f"{out}/history", mode="overwrite")
        days = hits.select("reporttime").distinct()
        stored_days = hist.read_history(spark, f"{out}/history")
        report = report_over_history(stored_days, days, stored_report)
        report.write.mode("overwrite").parquet(f"{out}/report")
    finally:
        classified.unpersist()


def run_files(spark: SparkSession, messages_path: str, history_path: str, report_path: str,
              out: str) -> None:
    run(spark, read_messages(spark, messages_path), read_stored_history(spark, history_path),
        read_stored_report(spark, report_path), out)


def batch_report_and_history(spark: SparkSession, root: str) -> DataFrame:
    """The backfill over the table folder; the report it wrote, read back."""
    out = new_work_dir(spark, "backfill")
    run_files(spark, table_path(root, "weblog_messages"), table_path(root, "weblog_history"),
              table_path(root, "traffic_report"), out)
    return spark.read.parquet(f"{out}/report").select(*REPORT_COLUMNS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Backfill history, rejects and the daily report.")
    parser.add_argument("--messages", required=True)
    parser.add_argument("--history", required=True)
    parser.add_argument("--stored-report", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("weblens-backfill").getOrCreate()
    run_files(spark, args.messages, args.history, args.stored_report, args.output)


if __name__ == "__main__":
    main()
