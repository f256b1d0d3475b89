"""Plan shape: no nested-loop or cartesian joins, no Python evaluation in
the batch jobs, filters reach the Parquet scan."""

import pytest

from weblens.plans import traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_scan_reads_needed_columns_only(spark, small):
    plan = _plan(traffic.daily_pv(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "key#" not in scan.split("]")[0] and "timestamp_type" not in scan.split("]")[0]
