import re

import pytest
from pyspark.sql import functions as F

from weblens import schemas
from weblens.operators import parsing
from weblens.plans import traffic
from helpers import assert_matches_sql, rows

# Tracker lines made up for the test: one per parsing rule.
LINES = {
    "plain": ("/a|a|2|3|4|5|6|7|8|9|10|11|12|77|501_0_1704099600000|10.0.0.1", None),
    "blank_middle": ("/a|首页||||||||||||77|501_0_1704099600000|10.0.0.1", None),
    "ipv6": ("/a|a||||||||||||77|501_0_1704099600000|0:0:0:0:0:0:0:1", None),
    "extra_field": ("/a|a||||||||||||77|501_0_1704099600000|10.0.0.1|x", None),
    "extra_part": ("/a|a||||||||||||77|501_0_1704099600000_9|10.0.0.1", None),
    "empty_ip_mid": ("/a|a||||||||||||77|501_0_1704099600000||x", None),
    "empty_ip_end": ("/a|a||||||||||||77|501_0_1704099600000|", "too_few_fields"),
    "short": ("/a|a|77", "too_few_fields"),
    "short_token": ("/a|a||||||||||||77|501_0|10.0.0.1", "bad_session"),
    "pipe_in_url": ("/a?q=x|y|a||||||||||||77|501_0_1704099600000|10.0.0.1", "bad_session"),
    "text_time": ("/a|a||||||||||||77|501_0_soon|10.0.0.1", "bad_time"),
    "padded_time": ("/a|a||||||||||||77|501_0_ 1704099600000|10.0.0.1", "bad_time"),
    "signed_time": ("/a|a||||||||||||77|501_0_-5|10.0.0.1", "bad_time"),
    "huge_time": ("/a|a||||||||||||77|501_0_9000000000000000000|10.0.0.1", "bad_time"),
    "empty": ("", "too_few_fields"),
    "null": (None, "too_few_fields"),
}


def _messages(spark, lines):
    import datetime

    data = [
        (None, None if v is None else v.encode("utf-8"), "weblog", 0, i,
         datetime.datetime(2024, 1, 1, 9, 0, 0), 0)
        for i, v in enumerate(lines)
    ]
    return spark.createDataFrame(data, schemas.MESSAGES)


def test_each_rule(spark):
    names = list(LINES)
    values = parsing.message_values(_messages(spark, [LINES[n][0] for n in names]))
    reasons = {r["offset"]: r["reason"] for r in parsing.rejected_lines(values).collect()}
    hits = {r["offset"]: r for r in parsing.clean_hits(values).collect()}
    for i, name in enumerate(names):
        want = LINES[name][1]
        assert reasons.get(i) == want, name
        assert (i in hits) == (want is None), name
    plain = hits[names.index("plain")]
    assert (plain.url, plain.urlname, plain.uvid, plain.ssid, plain.sscount, plain.sstime, plain.cip) == (
        "/a", "a", "77", "501", "0", 1704099600000, "10.0.0.1")
    assert str(plain.reporttime) == "2024-01-01"
    assert hits[names.index("empty_ip_mid")].cip == ""
    assert hits[names.index("blank_middle")].urlname == "首页"


def _java_split(text, sep):
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _expected(values):
    """Brute-force parse of decoded lines, one at a time."""
    hits, rejects = {}, {}
    for r in values:
        key = (r["partition"], r["offset"])
        line = r["line"]
        f = _java_split(line, "|") if line is not None else []
        if line is None or len(f) < 16:
            rejects[key] = "too_few_fields"
            continue
        p = _java_split(f[14], "_")
        if len(p) < 3:
            rejects[key] = "bad_session"
            continue
        if not re.fullmatch(r"[0-9]{1,13}", p[2]):
            rejects[key] = "bad_time"
            continue
        hits[key] = (f[0], f[1], f[13], p[0], p[1], int(p[2]), f[15])
    return hits, rejects


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    raw = spark.read.parquet(f"{root}/weblog_messages.parquet").where("topic = 'weblog'").collect()
    decoded = {}
    for r in raw:
        v = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        decoded[(r["partition"], r["offset"])] = {"partition": r["partition"], "offset": r["offset"],
                                                  "line": v}
    want_hits, want_rejects = _expected(decoded.values())
    values = traffic.message_values(spark, root)
    got_lines = {(r["partition"], r["offset"]): r["line"] for r in values.collect()}
    assert got_lines == {k: v["line"] for k, v in decoded.items()}
    got_hits = {
        (r["partition"], r["offset"]): (r.url, r.urlname, r.uvid, r.ssid, r.sscount, r.sstime, r.cip)
        for r in traffic.clean_hits(spark, root).collect()
    }
    assert got_hits == want_hits
    got_rejects = {(r["partition"], r["offset"]): r["reason"]
                   for r in traffic.rejected_lines(spark, root).collect()}
    assert got_rejects == want_rejects


def test_reason_counts_match_sql(spark, small):
    assert_matches_sql(traffic.reject_reason_counts(spark, small), small,
                       parsing.REJECT_REASON_COUNTS_SQL)


def test_duplicate_payloads(spark, small):
    values = traffic.message_values(spark, small).where("line IS NOT NULL").collect()
    by_line = {}
    for r in values:
        by_line.setdefault(r["line"], []).append(r["arrival"])
    want = {k: (len(v), min(v), max(v)) for k, v in by_line.items() if len(v) > 1}
    got = {r["line"]: (r["copies"], r["first_arrival"], r["last_arrival"])
           for r in traffic.duplicate_payloads(spark, small).collect()}
    assert got == want


def test_session_fields(spark, small):
    got = rows(traffic.session_fields(spark, small).select("partition", "offset", "ssid", "sstime"))
    want = rows(traffic.clean_hits(spark, small).select("partition", "offset", "ssid", "sstime"))
    assert got == want
    tokens = traffic.session_fields(spark, small).where(
        ~F.col("token").startswith(F.concat("ssid", F.lit("_"), "sscount", F.lit("_")))
    ).count()
    assert tokens == 0


def test_kept_lines_hold_only_used_text(spark):
    lines = spark.createDataFrame([(0, i, v) for i, (v, _) in enumerate(LINES.values())], "partition int, offset bigint, line string")
    whole = parsing.classify(lines.withColumn("arrival", F.lit(None).cast("timestamp")))
    kept = parsing.without_unused_text(whole)
    for part in (parsing.hits_from_classified, parsing.rejects_from_classified):
        assert rows(part(kept)) == rows(part(whole))
    assert kept.where("reason IS NULL AND (line IS NOT NULL OR _f[4] IS NOT NULL)").isEmpty()
