"""Removal of passages that stand in an earlier document, exact to the word.

A window is WINDOW words in a row.  A window that also starts in a document
with a smaller id is a repeat, and every word that a repeat covers goes.

Windows are compared in buckets.  Each window belongs to its minimiser, the
smallest hash among its runs of RUN words, and neighbouring windows mostly share
it; such a run of windows (a super-k-mer) travels as one string, not window by
window.  Strings of one bucket are sent together and compressed, equal ones
once with the list of places they come from.  A bucket numbers its words, sorts
its windows and compares equal neighbours word by word, so hashes only order
them and never decide.

Defined results: a null text has no words; texts shorter than a window lose
nothing; within one document nothing is a repeat; rows that repeat an id must
repeat the text, and are treated alike; rows with a null id are left as they
are and don't count as earlier documents.  Extra columns pass through, and
``kept``, ``n_words`` and ``n_removed`` are replaced if the table has them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.llm.batches import small

WINDOW, RUN = 13, 3
#: Buckets for each of the session's shuffle partitions.
BUCKETS = 8
#: Documents whose strings are sent together: at most this many characters.
TOGETHER = 6_000_000
_odd = np.random.default_rng(3).integers(1, 2**63, WINDOW, dtype="u8") | np.uint64(1)


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of the n values from each place on."""
    done, out = 1, values
    while done < n:
        step = min(done, n - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def super_kmers(words: list[bytes], ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, windows and minimiser of each super-k-mer.  ``words`` are
    those of several documents, which end at ``ends``."""
    if len(words) < WINDOW:
        return (np.empty(0, int),) * 3
    each = np.fromiter(map(crc32, words), "u8", len(words))
    runs = each[:len(words) - RUN + 1].copy()
    for k in range(1, RUN):
        runs = (runs * np.uint64(0x9E3779B97F4A7C15)) ^ each[k:len(words) - RUN + 1 + k]
    runs = (runs * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
    # The place below the hash makes windows with one minimiser recognisable.
    least = _smallest(runs << np.uint64(32) | np.arange(len(runs), dtype="u8"), WINDOW - RUN + 1)
    inside = np.ones(len(least), bool)
    for k in range(1, WINDOW):
        crossing = ends[:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < len(least))]] = False
    new = np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]] & inside
    first = np.flatnonzero(new)
    stops = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True]) + 1
    return first, stops - first, (least[first] >> np.uint64(32)).astype(int)


def _packed(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=3)

    def send(docs: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
        ends = np.cumsum([len(x) for x in texts])
        words = [w for x in texts for w in x]
        first, windows, minimiser = super_kmers(words, ends)
        whose = np.searchsorted(ends, first, "right")
        start = first - np.r_[0, ends][whose]
        ids = np.array(docs, "i8")[whose]
        bucket = minimiser % buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        out = []
        for part in np.split(order, cuts) if len(order) else ():
            strings: dict[bytes, int] = {}
            which = [strings.setdefault(b" ".join(words[a:a + n + WINDOW - 1]), len(strings)) for a, n in zip(first[part].tolist(), windows[part].tolist())]
            places = (ids[part], start[part].astype("i4"), np.array(which, "i4"))
            out.append((int(bucket[part[0]]), squeeze.compress(pickle.dumps((*places, b"\n".join(strings))))))
        columns = list(zip(*out)) or [[], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary())], ["bucket", "packed"])

    docs, texts, size = [], [], 0
    for batch in small(batches):
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            docs.append(doc)
            texts.append((text or "").encode().split())
            size += len(text or "")
            if size > TOGETHER:
                yield send(docs, texts)
                docs, texts, size = [], [], 0
    if docs:
        yield send(docs, texts)


def _equal_windows(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for each window of word numbers starting at ``at``, equal for
    equal windows only."""
    factors = _odd.copy()
    while True:
        hashes = np.zeros(len(at), "u8")
        for k in range(WINDOW):
            hashes = hashes * factors[k] + codes[at + k]
            hashes ^= hashes >> np.uint64(31)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        left, right = at[order[:-1][same]], at[order[1:][same]]
        if all((codes[left + k] == codes[right + k]).all() for k in range(WINDOW)):
            out = np.empty(len(at), int)
            out[order] = np.cumsum(np.r_[0, ~same]) if len(at) else 0
            return out
        factors += np.uint64(2)  # two windows had one hash: hash anew


def repeats(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated windows of one bucket: document, first word of the super-k-mer,
    and a bit for each of its windows."""
    opened, strings, whose = [pickle.loads(zstandard.decompress(x)) for x in parts], {}, []
    for *_, which, joined in opened:
        known = np.array([strings.setdefault(x, len(strings)) for x in joined.split(b"\n")])
        whose.append(known[which])
    docs, starts, whose = (np.concatenate(x) for x in ([o[0] for o in opened], [o[1] for o in opened], whose))
    words = pc.split_pattern(pa.array(list(strings), pa.large_binary()).cast(pa.large_string()), " ")
    lengths = words.value_lengths().to_numpy()
    codes = words.flatten().dictionary_encode().indices.to_numpy().astype("u8")
    windows = lengths - WINDOW + 1
    first = np.cumsum(lengths) - lengths
    of = np.repeat(np.arange(len(lengths)), windows)
    within = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    number = _equal_windows(codes, first[of] + within)
    earliest = np.full(len(lengths), np.iinfo("i8").max)
    np.minimum.at(earliest, whose, docs)
    least = np.full(number.max() + 1, np.iinfo("i8").max)
    np.minimum.at(least, number, earliest[of])
    least = least[number]  # of each window, the smallest document that has it
    bits = np.zeros(len(docs), "i8")
    begin = (np.cumsum(windows) - windows)[whose]
    for k in range(int(windows.max())):
        there = np.flatnonzero(windows[whose] > k)
        bits[there] |= (least[begin[there] + k] < docs[there]).astype("i8") << k
    hit = bits > 0
    return docs[hit], starts[hit], bits[hit]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(parts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in repeats(parts)], ["__id", "start", "bits"])

    now, parts = None, []
    for batch in batches:
        for bucket, packed in zip(batch["bucket"].to_pylist(), batch["packed"].to_pylist()):
            if bucket != now and parts:
                yield result(parts)
                parts = []
            now = bucket
            parts.append(packed)
    if parts:
        yield result(parts)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``__id, start, bits``: super-k-mers with repeated windows; ``start`` is
    the first word, bit k stands for the window k words later."""
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    packed = texts.mapInArrow(lambda x: _packed(x, buckets), "bucket int, packed binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_found, "__id bigint, start int, bits bigint")


def keep(text: str | None, starts: list[int] | None, bits: list[int] | None) -> tuple[str, int, int]:
    """The words left, joined by one space, the number of words and of those removed."""
    words = (text or "").encode().split()
    if not starts:
        return b" ".join(words).decode(), len(words), 0
    gone = np.zeros(len(words) + 1, int)
    for start, mask in zip(starts, bits):
        while mask:
            k = (mask & -mask).bit_length() - 1
            gone[start + k] += 1
            gone[start + k + WINDOW] -= 1
            mask &= mask - 1
    stays = np.cumsum(gone[:-1]) == 0
    left = [w for w, x in zip(words, stays.tolist()) if x]
    return b" ".join(left).decode(), len(words), len(words) - len(left)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the words left, joined by one space), ``n_words``
    and ``n_removed``."""
    found = repeated_windows(docs).groupBy("__id").agg(F.collect_list(F.struct("start", "bits")).alias("__repeats"))
    kind = T.StructType.fromDDL("kept string, n_words bigint, n_removed bigint")

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, starts: pa.Array, bits: pa.Array) -> pa.Array:
        made = list(zip(*map(keep, texts.to_pylist(), starts.to_pylist(), bits.to_pylist()))) or [[]] * 3
        return pa.StructArray.from_arrays([pa.array(made[0], pa.string()), *[pa.array(x, pa.int64()) for x in made[1:]]], kind.names)

    joined = docs.join(found, F.col("doc_id") == F.col("__id"), "left")
    made = joined.withColumn("__repeats", cut("text", "__repeats.start", "__repeats.bits"))
    return made.withColumns({c: F.col(f"__repeats.{c}") for c in kind.names}).drop("__id", "__repeats")
