"""Jobs over the keyed profile table: load, upsert, scan and print."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import keyed
from weblens.plans import common
from weblens.session import new_work_dir
from weblens.sources.tables import read_cells, read_profile_lines

RANGE_START = "2"
RANGE_STOP = "4"


def keyed_load(spark: SparkSession, root: str) -> DataFrame:
    return keyed.load_lines(common.profile_lines(spark, root))


def keyed_rejects(spark: SparkSession, root: str) -> DataFrame:
    return keyed.rejected_lines(common.profile_lines(spark, root))


def rows_to_cells(spark: SparkSession, root: str) -> DataFrame:
    loaded = keyed.load_lines(common.profile_lines(spark, root))
    return keyed.rows_to_cells(keyed.latest_rows(loaded))


def cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    return keyed.cells_to_rows(common.profile_cells(spark, root))


def keyed_range_scan(spark: SparkSession, root: str, start: str = RANGE_START,
                     stop: str = RANGE_STOP) -> DataFrame:
    rows = keyed.cells_to_rows(common.profile_cells(spark, root))
    return keyed.key_range(rows, start, stop).select("row_key", "name", "age")


def keyed_format(spark: SparkSession, root: str) -> DataFrame:
    return keyed.format_rows(keyed.cells_to_rows(common.profile_cells(spark, root)))


def load_profiles(spark: SparkSession, lines_path: str, table_path: str, out: str) -> str:
    """Loader job: parse the profile lines at ``lines_path``, write rejects
    to ``out/rejects``, and write a new version of the keyed table at
    ``table_path`` (its cells plus the puts) to ``out/cells``.  Returns the
    new table's location."""
    lines = read_profile_lines(spark, lines_path)
    cells = read_cells(spark, table_path)
    keyed.rejected_lines(lines).write.mode("overwrite").parquet(f"{out}/rejects")
    version = keyed.next_version(cells, int(time.time() * 1000))
    new_cells = cells.unionByName(keyed.put_cells(keyed.load_lines(lines), version))
    keyed.write_cells(new_cells, f"{out}/cells", mode="overwrite")
    return f"{out}/cells"


def print_range(spark: SparkSession, table_path: str, start: str, stop: str, out: str) -> str:
    """Range reader job: ``name:age`` of every profile with
    ``start <= row_key < stop`` (bytes), written as a text folder."""
    rows = keyed.cells_to_rows(read_cells(spark, table_path), qualifiers=["name", "age"])
    keyed.format_rows(keyed.key_range(rows, start, stop)).select("line").write.mode(
        "overwrite"
    ).text(out)
    return out


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the profile lines as puts; the current cells afterwards, read
    back from the new table version."""
    work = new_work_dir(spark, "keyed")
    table = load_profiles(spark, f"{root}/profile_lines.parquet",
                          f"{root}/profile_cells.parquet", work)
    return keyed.current_cells(read_cells(spark, table))


def profile_load(spark: SparkSession, root: str) -> DataFrame:
    """The loader job; one row per row key of the new table version."""
    work = new_work_dir(spark, "profiles")
    table = load_profiles(spark, f"{root}/profile_lines.parquet",
                          f"{root}/profile_cells.parquet", work)
    rows = keyed.cells_to_rows(read_cells(spark, table), qualifiers=["name", "age"])
    return rows.select("row_key", "name", "age")


def profile_range_print(spark: SparkSession, root: str, start: str = RANGE_START,
                        stop: str = RANGE_STOP) -> DataFrame:
    """The range reader job; the printed lines, read back."""
    out = new_work_dir(spark, "profile-print") + "/lines"
    print_range(spark, f"{root}/profile_cells.parquet", start, stop, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


_SPLIT = """
lines AS (
  SELECT line_no, value, string_split(rtrim(value, ' '), ' ') AS f FROM profile_lines
),
loaded AS (
  SELECT line_no, f[1] AS row_key, f[2] AS name, f[3] AS age FROM lines
  WHERE len(f) >= 3 AND f[1] <> '' AND rtrim(value, ' ') <> ''
)"""

KEYED_LOAD_SQL = "WITH " + _SPLIT + "\nSELECT * FROM loaded"

KEYED_REJECTS_SQL = "WITH " + _SPLIT + """
SELECT line_no, value,
  CASE WHEN rtrim(value, ' ') = '' OR len(f) < 3 THEN 'too_few_fields' ELSE 'empty_key' END AS reason
FROM lines WHERE NOT (len(f) >= 3 AND f[1] <> '' AND rtrim(value, ' ') <> '')
"""

ROWS_TO_CELLS_SQL = "WITH " + _SPLIT + """,
latest AS (SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY line_no DESC) = 1)
SELECT row_key, 'cf1' AS family, 'name' AS qualifier, name AS value FROM latest
UNION ALL SELECT row_key, 'cf1', 'age', age FROM latest
"""

_CURRENT = """
cur AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value
        FROM profile_cells GROUP BY ALL),
prof AS (
  SELECT row_key,
    max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'name') AS name,
    max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'age') AS age,
    max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'city') AS city
  FROM cur GROUP BY row_key
)"""

CELLS_TO_ROWS_SQL = "WITH " + _CURRENT + "\nSELECT * FROM prof"

KEYED_RANGE_SCAN_SQL = "WITH " + _CURRENT + """
SELECT row_key, name, age FROM prof
WHERE CAST(row_key AS BLOB) >= CAST('2' AS BLOB) AND CAST(row_key AS BLOB) < CAST('4' AS BLOB)
"""

KEYED_FORMAT_SQL = "WITH " + _CURRENT + """
SELECT row_key, name || ':' || age AS line FROM prof WHERE name IS NOT NULL AND age IS NOT NULL
"""

PROFILE_RANGE_PRINT_SQL = "WITH " + _CURRENT + """
SELECT name || ':' || age AS line FROM prof
WHERE name IS NOT NULL AND age IS NOT NULL
  AND CAST(row_key AS BLOB) >= CAST('2' AS BLOB) AND CAST(row_key AS BLOB) < CAST('4' AS BLOB)
"""

_UPSERTED = "WITH " + _SPLIT + "," + _CURRENT.replace("prof AS", "unused AS") + """,
latest AS (SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY line_no DESC) = 1),
puts AS (
  SELECT row_key, 'cf1' AS family, 'name' AS qualifier, name AS value FROM latest
  UNION ALL SELECT row_key, 'cf1', 'age', age FROM latest
),
after AS (
  SELECT * FROM cur c WHERE NOT EXISTS (
    SELECT 1 FROM puts p WHERE p.row_key = c.row_key AND p.family = c.family
      AND p.qualifier = c.qualifier)
  UNION ALL SELECT * FROM puts
)"""

KEYED_UPSERT_SQL = _UPSERTED + "\nSELECT * FROM after"

PROFILE_LOAD_SQL = _UPSERTED + """
SELECT row_key,
  max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'name') AS name,
  max(value) FILTER (WHERE family = 'cf1' AND qualifier = 'age') AS age
FROM after GROUP BY row_key
"""


def main(argv: list[str] | None = None) -> None:
    """Command line for the loader and the range printer::

        python -m weblens.plans.keyed load --lines PATH --table PATH --output PATH
        python -m weblens.plans.keyed print --table PATH --start 2 --stop 4 --output PATH
    """
    import argparse

    parser = argparse.ArgumentParser(description="Keyed profile table jobs.")
    sub = parser.add_subparsers(dest="job", required=True)
    load = sub.add_parser("load", help="apply profile lines as puts; write a new table version")
    load.add_argument("--lines", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--output", required=True)
    show = sub.add_parser("print", help="print name:age for a half-open row-key range")
    show.add_argument("--table", required=True)
    show.add_argument("--start", default=RANGE_START)
    show.add_argument("--stop", default=RANGE_STOP)
    show.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"weblens-keyed-{args.job}").getOrCreate()
    if args.job == "load":
        load_profiles(spark, args.lines, args.table, args.output)
    else:
        print_range(spark, args.table, args.start, args.stop, args.output)


if __name__ == "__main__":
    main()
