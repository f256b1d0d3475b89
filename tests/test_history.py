import pytest

from weblens.operators import history as hist
from weblens.plans import common
from helpers import rows


def test_cells_pivot_back(spark, small):
    stored = common.stored_history(spark, small)
    back = hist.cells_to_history(hist.history_cells(stored))
    assert rows(back) == rows(stored)


def test_known_identities_are_left_out_without_a_join(spark):
    # Hits made up for the test: one known, one with nulls known, one new and sent twice.
    made = spark.createDataFrame(
        [(1, "a", "s", "1", "i", 5), (2, None, "s", "1", None, 6), (3, "b", "s", "1", "i", 8), (3, "b", "s", "1", "i", 7)],
        "sstime long, uvid string, ssid string, sscount string, cip string, offset long")
    fresh = hist.one_per_identity(made, made.where("sstime < 3"))
    assert [(r.sstime, r.offset) for r in fresh.collect()] == [(3, 7)]
    assert "Join" not in fresh._jdf.queryExecution().optimizedPlan().toString()
