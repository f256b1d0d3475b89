"""How visitors come back over the days.

Both reports start from one row per visitor and active day, an aggregate that
shrinks hits before the shuffle.  No visitor's days are ever paired with each
other: a day is compared with the visitor's first day, or spread over the
windows that it counts in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_days(hits: DataFrame) -> DataFrame:
    """``uvid, reporttime``: the days on which each visitor has a hit."""
    return hits.select("uvid", "reporttime").distinct()


def retention(days: DataFrame) -> DataFrame:
    """Of the visitors first seen on a day, how many came back each number of
    days later, and their share.  ``days``: :func:`active_days`."""
    first = days.groupBy("uvid").agg(F.min("reporttime").alias("first_day"))
    counts = days.join(first, "uvid").groupBy("first_day", F.datediff("reporttime", "first_day").alias("days_since")).agg(
        F.count(F.lit(1)).alias("visitors"))
    # Everyone is there on the first day itself.
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("visitors"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_since", "visitors", cohort.alias("cohort"), (F.col("visitors") / cohort).alias("rate"))


def active_visitors(days: DataFrame, week: int = 7, month: int = 30) -> DataFrame:
    """Per day with a hit: distinct visitors of the day, of the ``week`` and of
    the ``month`` days that end with it, and the first as a share of the last.

    A visitor counts on the days from each active day until the window's end or
    the next active day, whichever comes first.  These stretches don't overlap,
    so their beginnings and ends, summed up day by day, give distinct visitors
    without copying a visitor to every day of a window."""
    following = F.lead("reporttime").over(Window.partitionBy("uvid").orderBy("reporttime"))
    stretches = days.withColumn("next", following)

    def changes(length: int, name: str):
        until = F.least(F.date_add("reporttime", length), F.coalesce("next", F.date_add("reporttime", length)))
        return [F.struct(F.col("reporttime").alias("day"), *[F.lit(int(n == name)).alias(n) for n in ("week", "month")]),
                F.struct(until.alias("day"), *[F.lit(-int(n == name)).alias(n) for n in ("week", "month")])]

    daily = days.groupBy("reporttime").agg(F.count(F.lit(1)).alias("day_visitors"))
    moved = stretches.select(F.inline(F.array(*changes(week, "week"), *changes(month, "month")))).groupBy("day").agg(
        F.sum("week").alias("week"), F.sum("month").alias("month"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    standing = moved.select("day", F.sum("week").over(so_far).alias("week_visitors"), F.sum("month").over(so_far).alias("month_visitors"))
    return daily.join(standing, F.col("reporttime") == F.col("day")).select(
        "reporttime", "day_visitors", "week_visitors", "month_visitors", (F.col("day_visitors") / F.col("month_visitors")).alias("stickiness"))
