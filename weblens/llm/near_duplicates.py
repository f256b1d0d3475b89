"""Near-duplicate documents by order MinHash.

A document is its sequence of SHINGLE-word shingles, each labelled with its
occurrence number, so all are different.  For each of REPEATS random orders the
two smallest shingles are taken and hashed *in text order*: documents agree on
such a sketch when they share shingles and their order, that is when few edits
lead from one to the other.

1. Equal texts are merged first; one document stands for all its copies.
2. Documents that agree on a sketch form a group.  The group is read as a
   sorted stream, most central documents first (those whose sketches most
   others share).  A document is paired with each leader that looks alike: its
   shingles are dealt into BINS bins, and the smallest ones of so many of them
   agree that the texts may well be SIMILARITY alike.  If there is none, it becomes a leader.  So a group of n copies gives
   about n pairs, and texts only 0.6 alike give almost none.
3. Each pair is aligned: the longest common subsequence of the two shingle
   sequences, within the band of offsets that a similarity of SIMILARITY
   allows.  Similarity is the share of common shingles among all of both.
4. Linked documents form classes, named by their smallest id.
5. A leader that fails the alignment says nothing about the rest of its group.
   So all pairs of a group that look alike and stand in
   different classes are aligned too: first each document with the one most
   like it, which joins most classes that belong together, then all others.

Defined results: null and blank texts count as empty, and all empty texts are
copies of each other; texts shorter than a shingle match only equal texts; an
id that occurs on several rows is one document, whose smallest text by digest
counts; rows with a null id have no class, and are kept when near duplicates are
removed.  An empty table gives an empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.batches import small
from weblens.session import new_work_dir

SHINGLE, SIMILARITY = 5, 0.8
REPEATS = 24
#: Bins of shingles, and by how many standard deviations the share of them that agree may fall short of SIMILARITY.
#: By calculation 99.7% of pairs 0.8 alike pass; of long texts 0.7 alike 14%, 0.6 alike hardly any.  Short texts
#: have most of their shingles in the bins, so theirs tell more.
BINS, BELOW = 256, 3.3
#: Leaders whose texts are held together, and members aligned with them in one task.
LEADERS, CHUNK = 64, 500
#: Groups are compared in parts of about this many documents, two parts in a task.
PART = 2000
_seeds = np.random.default_rng(7).integers(1, 2**63, (2, REPEATS), dtype="u8") | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's shingles with their occurrence numbers."""
    words = (text or "").lower().encode().split()
    n = len(words) - SHINGLE + 1
    if n < 1:
        return np.empty(0, "u8")
    each = np.fromiter(map(crc32, words), "u8", len(words))
    out = np.zeros(n, "u8")
    for k in range(SHINGLE):
        out = (out ^ each[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    order = np.argsort(out, kind="stable")
    same = np.r_[False, out[order][1:] == out[order][:-1]]
    if same.any():
        place = np.arange(n)
        occurrence = np.empty(n, "u8")
        occurrence[order] = place - np.maximum.accumulate(np.where(same, 0, place))
        out = out ^ occurrence * np.uint64(0xD6E8FEB86659FD93)
    return out


def sketch(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each order the hash of the two smallest shingles in text order, and
    for each bin one byte of its smallest shingle, 0 if it is empty."""
    if len(values) < 2:
        values = np.r_[values, values]
    mixed = values * _seeds[0][:, None]
    mixed ^= mixed >> np.uint64(32)
    rows = np.arange(REPEATS)
    first = mixed.argmin(1)
    bins = np.full(BINS, 2**64 - 1, "u8")
    np.minimum.at(bins, (mixed[0] // np.uint64(2**64 // BINS)).astype("i8"), mixed[0])
    least = np.where(bins == 2**64 - 1, 0, 1 + (bins >> np.uint64(20)) % np.uint64(255)).astype("u1")
    mixed[rows, first] = np.uint64(2**64 - 1)
    second = mixed.argmin(1)
    early, late = values[np.minimum(first, second)], values[np.maximum(first, second)]
    return ((early * _seeds[1]) ^ (late >> np.uint64(1))).astype("i8"), least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        out = []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            values = shingles(text)
            sketches, least = sketch(values) if len(values) else (np.empty(0, "i8"), np.empty(0, "u1"))
            digest = hashlib.blake2b((text or "").encode() if (text or "").strip() else b"", digest_size=16).digest()
            out.append((doc, digest, sketches.tolist(), least.tobytes()))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()))],
            ["doc_id", "digest", "sketches", "least"])


def _least_shares() -> np.ndarray:
    """For each number of filled bins the least share of a pair that may be alike."""
    filled = np.arange(BINS + 1).clip(1)
    shingles_of_both = -BINS * np.log1p(-np.minimum(filled, BINS - 0.5) / BINS)
    unseen = np.where(filled < BINS, 1 - filled / shingles_of_both, 1).clip(0)
    return SIMILARITY - BELOW * np.sqrt(SIMILARITY * (1 - SIMILARITY) / filled * unseen) - 0.5 / filled


_least_share = _least_shares()


def likeness(values: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of agreeing bins, of those that either side fills, for each row, and
    whether it may be that of a pair SIMILARITY alike.  The bins are a sample,
    without repeats, of the shingles of both.  The fewer it has, the more the share
    varies, and the less is asked; the more of all shingles it has, the less it varies."""
    filled = np.maximum(((values | own) > 0).sum(1), 1)
    share = ((values == own) & (own > 0)).sum(1) / filled
    return share, share >= _least_share[filled]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a group follow each other.  Keeps the leaders' values only."""
    group, leaders, values, n = None, [], np.empty((16, BINS), "u1"), 0
    for batch in batches:
        out = []
        for band, key, doc, least in zip(*(batch[c].to_pylist() for c in ("band", "sketch", "doc_id", "least"))):
            if group != (band, key):
                group, n = (band, key), 0
                leaders.clear()
            own = np.frombuffer(least, "u1")
            near = np.flatnonzero(likeness(values[:n], own)[1]) if n else ()
            out += [(leaders[k], doc) for k in near]
            if not len(near):
                if n == len(values):
                    values = np.concatenate([values, np.empty_like(values)])
                values[n] = own
                leaders.append(doc)
                n += 1
        columns = list(zip(*out)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["leader", "member"])


def _pairs_between(batches: Iterator[pa.RecordBatch], nearest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of different classes.  Rows of two parts of a group follow each
    other; pairs within a part are found where it stands alone, and pairs that
    agree on several sketches at the first of them."""
    def result(pairs: list[np.ndarray]) -> pa.RecordBatch:
        both = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), "i8")
        return pa.RecordBatch.from_arrays([pa.array(both.min(0)), pa.array(both.max(0))], ["leader", "member"])

    tile, n = None, 0
    values, known, bands = np.empty((16, BINS), "u1"), np.empty((16, 3), "i8"), np.empty((16, REPEATS), "i8")
    for batch in batches:
        out, size = [], 0
        columns = ("band", "sketch", "low", "high", "part", "class_id", "doc_id", "least")
        sketches = batch["sketches"].flatten().to_numpy().reshape(-1, REPEATS)
        for *now, part, class_id, doc, least, sketched in zip(*(batch[c].to_pylist() for c in columns), sketches):
            if tile != now:
                tile, n = now, 0
            own = np.frombuffer(least, "u1")
            if n:
                alike, enough = likeness(values[:n], own)
                apart = known[:n, 1] != class_id
                if now[2] != now[3]:
                    apart &= known[:n, 2] != part
                near = np.flatnonzero(apart & enough)
                if nearest and len(near):
                    near = near[[alike[near].argmax()]]
                elif len(near):
                    near = near[~(bands[near, :now[0]] == sketched[:now[0]]).any(1)]
                if len(near):
                    out.append(np.stack([known[near, 0], np.full(len(near), doc)]))
                    size += len(near)
            if n == len(values):
                values, known, bands = (np.concatenate([x, np.empty_like(x)]) for x in (values, known, bands))
            values[n], known[n], bands[n] = own, (doc, class_id, part), sketched
            n += 1
            if size > 100_000:
                yield result(out)
                out, size = [], 0
        yield result(out)


def alignment(a: np.ndarray, order: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two shingle sequences by their longest common subsequence,
    0 if it is below SIMILARITY for sure; ``order`` sorts ``a``.  Places further
    apart than the band can't be matched in a pair that reaches SIMILARITY, as
    all shingles between would have to be unmatched."""
    total = len(a) + len(b)
    if min(len(a), len(b)) < max(SIMILARITY * max(len(a), len(b)), 1):
        return 0.0
    i = order[np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)]
    j = np.flatnonzero(a[i] == b)
    if len(j) < SIMILARITY * (total - len(j)):
        return 0.0
    i = i[j]
    i = i[np.abs(i - j) <= total * (1 - SIMILARITY) / (1 + SIMILARITY)]
    length = len(i)
    if length and (np.diff(i) < 0).any():
        ends: list[int] = []
        for x in i.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        length = len(ends)
    return length / (total - length)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The leaders' rows stand before those of their members."""
    now, own = None, {}
    for batch in small(batches):
        out = []
        for *chunk, doc, leaders, text in zip(*(batch[c].to_pylist() for c in ("block", "chunk", "doc_id", "leaders", "text"))):
            if now != chunk:
                now, own = chunk, {}
            values = shingles(text)
            if leaders is None:
                own[doc] = values, np.argsort(values)
            else:
                out += [(leader, doc) for leader in leaders if alignment(*own[leader], values) >= SIMILARITY]
        columns = list(zip(*out)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored in the shared folder, so that lost executors cost one step at most."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_sketches(texts: DataFrame) -> DataFrame:
    """``band, sketch, n, doc_id`` of the n > 1 texts that agree on a sketch."""
    entries = texts.select("doc_id", F.posexplode("sketches").alias("band", "sketch"))
    groups = entries.groupBy("band", "sketch").agg(F.count("*").alias("n")).where("n > 1")
    return entries.join(groups, ["band", "sketch"]).select("band", "sketch", "n", "doc_id")


def pairs_with_leaders(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """``leader, member`` of different texts."""
    central = shared.groupBy("doc_id").agg(F.sum("n").alias("central")).join(texts.select("doc_id", "least"), "doc_id")
    ordered = shared.join(central, "doc_id").repartition("band", "sketch").sortWithinPartitions("band", "sketch", F.desc("central"), "doc_id")
    return ordered.select("band", "sketch", "doc_id", "least").mapInArrow(_pairs, "leader bigint, member bigint").distinct()


def pairs_between_classes(shared: DataFrame, texts: DataFrame, found: DataFrame, nearest: bool) -> DataFrame:
    """``leader, member`` of texts that look alike and stand in
    different classes; with ``nearest`` only the most alike for each text."""
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    placed = shared.join(found, F.col("doc_id") == F.col("id"), "left").select("band", "sketch", "n", "doc_id", class_id)
    mixed = placed.groupBy("band", "sketch").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a < b")
    parts = F.ceil(F.col("n") / PART)
    members = placed.join(mixed.select("band", "sketch"), ["band", "sketch"]).join(texts.select("doc_id", "least", "sketches"), "doc_id").withColumns(
        {"part": F.pmod(F.xxhash64("doc_id"), parts), "other": F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))})
    tile = ["band", "sketch", "low", "high"]
    tiles = members.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).select(*tile, "part", "class_id", "doc_id", "least", "sketches")
    dealt = tiles.repartition(*tile).sortWithinPartitions(*tile)
    return dealt.mapInArrow(lambda x: _pairs_between(x, nearest), "leader bigint, member bigint").distinct()


def verified_links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose texts align.  A text is sent once to each block
    of leaders it is paired with, not once for each pair."""
    blocks = pairs.select("leader").distinct().count() // LEADERS + 1
    dealt = pairs.withColumn("block", F.pmod(F.xxhash64("leader"), F.lit(blocks)))
    members = dealt.groupBy("block", "member").agg(F.collect_list("leader").alias("leaders"))
    chunks = members.groupBy("block").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    each = members.join(chunks, "block").select("block", F.pmod(F.xxhash64("member"), "chunks").alias("chunk"), F.col("member").alias("doc_id"), "leaders")
    leaders = dealt.select("block", F.col("leader").alias("doc_id")).distinct().join(chunks, "block").select(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), "doc_id", F.lit(None).cast("array<bigint>").alias("leaders"))
    texts = docs.select("doc_id", "text").join(each.unionByName(leaders), "doc_id")
    ordered = texts.repartition("block", "chunk").sortWithinPartitions("block", "chunk", F.col("leaders").isNotNull())
    return ordered.select("block", "chunk", "doc_id", "leaders", "text").mapInArrow(_links, "a bigint, b bigint")


def classes(links: DataFrame) -> DataFrame:
    """``id, class_id`` for every linked id; a class is named by its smallest id.

    Each round points every id to the smallest class among its neighbours' and
    then to that class's own class, which halves the distances.  Rounds are
    written to the shared folder, so lost executors cost one round at most.
    ``links`` are read in each, so they should be stored too.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("class_id")), "classes")
    while True:
        near = both.join(found, both.b == found.id).groupBy("a").agg(F.min("class_id").alias("near"))
        step = found.join(near, found.id == near.a).select("id", F.least("class_id", "near").alias("to"), F.col("class_id").alias("was"))
        up = found.select(F.col("id").alias("to"), F.col("class_id").alias("up"))
        step = written(step.join(up, "to").select("id", F.least("to", "up").alias("class_id"), "was"), "classes")
        found = step.select("id", "class_id")
        if step.where("class_id <> was").isEmpty():
            return found


def all_links(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Links that join all texts which share a sketch, look alike and align."""
    shared = written(shared_sketches(texts), "sketches")
    # Joined the same way at every size, so that all texts are shuffled once and only these again.
    docs = written(docs.hint("merge").join(shared.select("doc_id").distinct(), "doc_id"), "texts")
    tested = written(pairs_with_leaders(shared, texts), "pairs")
    links = written(verified_links(tested, docs), "links")
    tested = tested.select(F.least("leader", "member").alias("leader"), F.greatest("leader", "member").alias("member"))
    for nearest in (True, False):
        pairs = pairs_between_classes(shared, texts, classes(links), nearest)
        pairs = written(pairs.join(tested, ["leader", "member"], "left_anti"), "pairs")
        links = links.unionByName(written(verified_links(pairs, docs), "links"))
        tested = tested.unionByName(pairs)
    return links


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every document: the smallest id of the near
    duplicates it belongs to, its own if it has none."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signatures = written(docs.mapInArrow(_signatures, "doc_id bigint, digest binary, sketches array<bigint>, least binary"), "signatures")
    copies = signatures.groupBy("digest").agg(F.min("doc_id").alias("first"))
    membership = written(signatures.select("doc_id", "digest").join(copies, "digest").groupBy("doc_id").agg(F.min("first").alias("first")), "copies")
    texts = signatures.join(membership.where("doc_id = first").select("doc_id"), "doc_id")
    found = classes(all_links(texts, docs))
    joined = membership.join(found, F.col("first") == F.col("id"), "left")
    return joined.select("doc_id", F.coalesce("class_id", "first").alias("class_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that have the smallest id of their class, one row each,
    and all rows with a null id."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select(F.col("doc_id").alias("__kept"))
    rows = docs.join(kept, F.col("doc_id") == F.col("__kept"), "left_semi")
    row = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return rows.withColumn("__row", row).where("__row = 1").drop("__row").unionByName(docs.where("doc_id IS NULL"))
