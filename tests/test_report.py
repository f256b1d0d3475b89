import pytest
from pyspark.sql import functions as F

from weblens.operators import report
from weblens.plans import common, traffic
from helpers import assert_matches_sql, rows, sql_rows


@pytest.mark.parametrize("name", ["daily_report", "daily_pv", "daily_uv", "daily_vv",
                                  "daily_newip", "daily_newcust", "daily_key_presence",
                                  "daily_report_half_day", "daily_report_in_zone",
                                  "daily_report_after_history"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_dir, name, folder):
    root = f"{data_dir}/{folder}"
    assert_matches_sql(getattr(traffic, name)(spark, root), root,
                       getattr(traffic, f"{name.upper()}_SQL"))


def test_laws(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    hits = common.hits(spark, root)
    rep = report.daily_report(hits).collect()
    for r in rep:
        assert r.newcust <= r.uv <= r.pv and r.vv <= r.pv
    assert sum(r.newip for r in rep) == hits.select("cip").distinct().count()
    assert sum(r.newcust for r in rep) == hits.select("uvid").distinct().count()
    half = {r.reporttime: r for r in traffic.daily_report_half_day(spark, root).collect()}
    for r in rep:
        assert r.uv <= half[r.reporttime].uv <= 2 * r.uv


def test_independent_of_row_order(spark, small):
    hits = common.hits(spark, small)
    shuffled = hits.orderBy(F.rand(7)).repartition(5)
    assert rows(report.daily_report(shuffled)) == rows(report.daily_report(hits))


def test_utc_zone_equals_daily_report(spark, small):
    hits = common.hits(spark, small)
    assert rows(report.daily_report(hits, zone="UTC")) == rows(report.daily_report(hits))


@pytest.mark.parametrize("fn,exact,col", [
    (traffic.daily_uv_approx, traffic.DAILY_UV_SQL, "uv_est"),
    (traffic.daily_vv_approx, traffic.DAILY_VV_SQL, "vv_est"),
])
def test_approx_within_bounds(spark, data_dir, fn, exact, col):
    root = f"{data_dir}/sf0.01"
    want = dict(sql_rows(root, exact))
    got = {r["reporttime"]: r[col] for r in fn(spark, root).collect()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= max(0.05 * n, 3), (day, got[day], n)
