import pytest
from weblens.plans import keyed as keyed_plans
from helpers import assert_matches_sql

# The four demo rows of the keyed-table loader, plus keys that sort
# differently as bytes and as numbers.
DEMO = ["1 tom 23", "2 rose 18", "3 jim 25", "4 jary 30"]


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines, 1)), "line_no BIGINT, value STRING")


@pytest.mark.parametrize("name", ["keyed_load", "keyed_rejects", "rows_to_cells",
                                  "cells_to_rows", "keyed_range_scan", "keyed_format",
                                  "keyed_upsert", "profile_load", "profile_range_print"])
def test_matches_sql(spark, data_dir, name):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        assert_matches_sql(getattr(keyed_plans, name)(spark, root), root,
                           getattr(keyed_plans, f"{name.upper()}_SQL"))
