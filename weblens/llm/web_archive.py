"""Web archives (WARC) of pages, and their index.

Pages become ``response`` records.  Of equal payloads of at least
LEAST_SHARED bytes only that with the largest page id is stored; the others
become ``revisit`` records that name it.  Spark's text writer stores the
records, with the blank lines that end a record as its separator, so archives
can be in any file system that Spark writes to.

Reading streams through each archive and cuts it by the lengths the records
state.  The index lists captures by URL key (host name turned round, then the
path) and time.  Tasks sort the captures they read into runs; these are dealt
out by ranges of key and time and merged by a tree of losers, with the runs on
disk, so a partition may exceed memory.  Partitions in order give every URL's
capture history.  Each entry names the archive and the place in it, counted in
bytes after decompression, from which :func:`read_record` fetches the record.

Defined results: a null page is empty, and empty and short payloads are never
shared; a null URL becomes an empty one; pages without ``captured_at`` count as
captured one second apart, by id, from 1970 on.  Repeated rows are records of
their own.  An empty table gives no archives and an empty index.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

END = "\r\n\r\n"
LEAST_SHARED = 1000
#: Captures that a task sorts at once, and that it reads back from a run at once.
RUN, BLOCK = 50_000, 500

CAPTURES = ("url_key string, captured_at string, page_id bigint, payload_bytes bigint, payload_digest string, "
            "record_type string, refers_to bigint, archive string, position bigint")
_names = [x.split()[0] for x in CAPTURES.split(", ")]
_types = [pa.int64() if x.endswith("bigint") else pa.string() for x in CAPTURES.split(", ")]


def records(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``record``, the text of each page's record without the
    separator that ends it."""
    payload = F.coalesce("html", F.lit(""))
    when = F.col("captured_at") if "captured_at" in pages.columns else F.timestamp_seconds("page_id")
    rows = pages.select(
        "page_id", payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload).alias("digest"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.date_format(F.to_utc_timestamp(when, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    stored = rows.where(F.col("bytes") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    shared = stored.where("n > 1").select("digest", "stored")
    rows = rows.join(shared, "digest", "left")
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.lit(False)) & (F.col("bytes") >= LEAST_SHARED)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    refers = F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "stored",
                      F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "page_id", F.lit(">"), F.when(revisit, refers).otherwise(F.lit("")),
        F.lit("\r\nWARC-Target-URI: "), "url", F.lit("\r\nWARC-Date: "), "date", F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(END))
    return rows.select("page_id", F.concat(head, block).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes compressed archives into the new folder ``path``."""
    records(pages).select("record").write.option("lineSep", END).option("compression", "gzip").text(path)


def url_key(url: str) -> str:
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL
        return url.lower()
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def parse(pieces: Iterable[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Place, headers and block of each record of a stream that comes in pieces,
    which may end anywhere."""
    end, data, size, wanted, at = END.encode(), [], 0, 0, 0
    for piece in pieces:
        data.append(piece)
        size += len(piece)
        while size and size >= wanted:
            joined = b"".join(data)
            head, found, rest = joined.partition(end)
            if not found:
                data, wanted = [joined], 0
                break
            headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            length = int(headers["Content-Length"])
            if len(rest) < length + len(end):
                data, wanted = [joined], len(head) + len(end) + length + len(end)
                break
            yield at, headers, rest[:length]
            at += len(head) + length + 2 * len(end)
            data, size, wanted = [rest[length + len(end):]], len(rest) - length - len(end), 0


def capture(headers: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record; sizes and digests are those of the full payload."""
    number = lambda name: int(headers[name].removeprefix("<urn:page:").removesuffix(">")) if name in headers else None
    http, _, payload = block.partition(END.encode())
    revisit = headers["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
    return (url_key(headers["WARC-Target-URI"]), headers["WARC-Date"], number("WARC-Record-ID"), size, digest, headers["WARC-Type"], number("WARC-Refers-To"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _types)], _names)


_order = itemgetter(0, 1, 2)


def _archived(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, dict[str, str], bytes]]:
    """Archive, place, headers and block of each record.  A task reads one archive after the other."""
    rows = (x for b in batches for x in zip(b["archive"].to_pylist(), b["value"].to_pylist()))
    for archive, parts in groupby(rows, itemgetter(0)):
        for found in parse(value.encode() + END.encode() for _, value in parts):
            yield archive, *found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    run = []
    for archive, at, headers, block in _archived(batches):
        run.append((*capture(headers, block), archive, at))
        if len(run) == RUN:
            yield _batch(sorted(run, key=_order))
            run = []
    yield _batch(sorted(run, key=_order))


def merge(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs.  Inner nodes hold the run that lost there, so each
    row is compared once on each level on its way up."""
    n = len(runs)
    heads = [next(r, None) for r in runs]
    wins = lambda a, b: heads[b] is None or heads[a] is not None and _order(heads[a]) <= _order(heads[b])
    losers, winner = [0] * n, list(range(-n, n))
    for node in range(n - 1, 0, -1):  # leaves are n .. 2n - 1
        a, b = (winner[x] if x < n else x - n for x in (2 * node, 2 * node + 1))
        winner[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winner[1] if n > 1 else 0
    while n and heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + n) // 2
        while node:
            if not wins(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What arrives is a row of sorted runs, one from each task that read
    archives: a new one begins where the order falls back."""
    with tempfile.TemporaryFile() as disk:
        runs, block, last = [], [], None

        def put() -> None:
            if block:
                runs[-1].append(disk.tell())
                pickle.dump(block, disk)
                block.clear()

        def rows(places: list[int]) -> Iterator[tuple]:
            for place in places:
                disk.seek(place)
                yield from pickle.load(disk)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if last is None or _order(row) < last:
                    put()
                    runs.append([])
                elif len(block) == BLOCK:
                    put()
                block.append(row)
                last = _order(row)
        put()
        out = []
        for row in merge([rows(r) for r in runs]):
            out.append(row)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).option("lineSep", END).text(path)
    return text.select("value", F.col("_metadata.file_name").alias("archive"))


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, by URL key and time over all
    partitions in order."""
    runs = _stored(spark, path).mapInArrow(_runs, CAPTURES)
    return runs.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(_merged, CAPTURES)


def read_record(spark: SparkSession, path: str, archive: str, position: int) -> DataFrame:
    """``headers, payload`` of the record that an index entry points to.  Only
    its archive is read.  A revisit has no payload; the page it refers to has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, at, headers, block in _archived(batches):
            if at == position:
                payload = block.partition(END.encode())[2]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([list(headers.items())], pa.map_(pa.string(), pa.string())), pa.array([payload])], ["headers", "payload"])

    return _stored(spark, f"{path}/{archive}").mapInArrow(find, "headers map<string,string>, payload binary")
