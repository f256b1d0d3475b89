"""Exact similarity join of documents by their word shingles.

A document is the set of its shingles of GRAM words.  Two documents link when
their sets share at least PERCENT of all shingles of both.  Documents joined by
links, directly or through others, form a component.

1. Equal sets are merged first; one document stands for all its copies.
2. Shingles have one fixed order, rare ones first.  Two sets that link share one
   of their first ``n - ceil(0.85n) + 1`` shingles, so only these are looked up.
   How far into this order the first shared one stands bounds what they share.
3. Each document is compared with the first document that has one of these
   shingles.  That joins most similar documents, and makes as many pairs as
   there are entries, however many documents share a shingle.
4. Linked documents are parted into *groups* of about GROUP.  The *token-group
   matrix* says which groups hold a shingle: each group stores the union of its
   documents' shingles.  A document looks up the groups of other components, as
   nothing is to be gained within its own.  The shingles it shares with a
   group's union bound its similarity to every document in it, and only groups
   that can reach PERCENT are opened and compared one by one.

How frequent shingles are is counted in a table of fixed size, which only decides
about their order and never about a link.  Shingles are compared by 64-bit hashes.

Defined results: words are separated by ASCII white space, and A-Z count as a-z;
fewer than GRAM words make one shingle; texts without words, null ones included,
have no shingles and no links; an id that occurs on several rows is one document,
whose smallest set by digest counts; rows with a null id are left out.  An empty
table gives an empty result.  Only ``doc_id`` and ``text`` are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from weblens.llm.batches import small
from weblens.llm.near_duplicates import classes, written

GRAM, PERCENT = 4, 85
#: Documents of a group; groups whose shingles are held together; documents compared with them in one task.
GROUP, TOGETHER, CHUNK = 32, 32, 1000
#: Counters of shingles, and the parts in which tasks add them up.
SLOTS, PARTS = 2**21, 32
#: Words of 64 bits in which wanted documents are marked.
WORDS = 2**18


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's different shingles."""
    words = (text or "").encode().lower().split()
    size = min(GRAM, len(words))
    if not size:
        return np.empty(0, "u8")
    each = np.fromiter(map(xxh3_64_intdigest, words), "u8", len(words))
    out = np.full(len(words) - size + 1, size, "u8")
    for k in range(size):
        out = (out ^ each[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def digest_of(found: np.ndarray) -> bytes:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def looked_up(n: int) -> int:
    """How many of n shingles must be looked up: a set that links shares one."""
    return n - -(-PERCENT * n // 100) + 1


def frequencies(docs: DataFrame) -> np.ndarray:
    """For each slot of hashes how frequent its shingles are, roughly: eight
    times the binary logarithm."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, "u4")
        for batch in small(batches):
            found = [shingles(x) % np.uint64(SLOTS) for x in batch["text"].to_pylist()]
            total += np.bincount(np.concatenate([np.empty(0, "i8"), *found]).astype("i8"), minlength=SLOTS).astype("u4")
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in np.split(total, PARTS)])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, "u4").astype("f8")
        levels = [np.round(8 * np.log2(x + 1)).clip(0, 255).astype("u1").tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], ["part", "levels"])

    counted = docs.select("text").mapInArrow(count, "part int, counts binary").repartition(PARTS, "part").mapInArrow(add, "part int, levels binary")
    levels = {r.part: np.frombuffer(r.levels, "u1") for r in counted.collect()}  # SLOTS bytes in all
    return np.concatenate([levels.get(k, np.zeros(SLOTS // PARTS, "u1")) for k in range(PARTS)])


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n, digest, rare``: the size of each document's set, a digest of
    it, and the shingles to look up."""
    level = docs.sparkSession.sparkContext.broadcast(frequencies(docs))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = [shingles(x) for x in batch["text"].to_pylist()]
            rare = [x[np.argsort(level.value[x % np.uint64(SLOTS)], kind="stable")[:looked_up(len(x))]].astype("i8") if len(x) else x.astype("i8") for x in sets]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array([digest_of(x) for x in sets], pa.binary()),
                pa.array(rare, pa.list_(pa.int64()))], ["doc_id", "n", "digest", "rare"])

    return docs.mapInArrow(work, "doc_id bigint, n bigint, digest binary, rare array<bigint>")


def marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``wanted``, and a few others.
    Each wanted id sets one bit of a table of fixed size, so no text has to be
    shuffled to tell that it is not needed."""
    word, bit = F.expr(f"pmod(xxhash64(doc_id), {WORDS})"), F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id, 1), 64) as int))")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return docs.withColumn("word", word).join(F.broadcast(marks), "word").where(F.col("bits").bitwiseAND(bit) != 0).select(*docs.columns)


def texts_of(docs: DataFrame, known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, digest, text`` of the documents in ``known`` (``doc_id, digest``),
    at least of those in ``wanted``."""
    # Always joined the same way, so that the cost grows with the input alone.
    return marked(docs, wanted).hint("merge").join(known, "doc_id").select("doc_id", "digest", "text")


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the groups' documents stand before those of the documents that
    are compared with them."""
    now, members, unions = None, {}, {}
    for batch in small(batches):
        out = []
        columns = ("block", "chunk", "doc_id", "group", "groups", "digest", "text")
        for *task, doc, group, groups, digest, text in zip(*(batch[c].to_pylist() for c in columns)):
            if task != now:
                now, members, unions = task, {}, {}
            own = shingles(text)
            if digest != digest_of(own):
                continue  # another text under the same id
            if groups is None:
                members.setdefault(group, []).append((doc, own))
                continue
            for g in groups:
                if g not in unions:
                    unions[g] = _union(members.pop(g))
                found = _first_link(own, *unions[g])
                if found is not None:
                    out.append((found, doc))
        columns = list(zip(*out)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def _union(members: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """The group's matrix in compressed rows: its different shingles, where the
    documents of each start, these documents, and all ids and sizes."""
    ids, sets = zip(*members)
    sizes = np.array([len(x) for x in sets])
    every, whose = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(every, kind="stable")
    union, starts = np.unique(every[order], return_index=True)
    return union, np.r_[starts, len(every)], whose[order], np.array(ids), sizes


def _first_link(own: np.ndarray, union: np.ndarray, starts: np.ndarray, whose: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> int | None:
    at = np.minimum(np.searchsorted(union, own), len(union) - 1)
    at = at[union[at] == own]
    if 100 * len(at) < PERCENT * len(own):
        return None  # no document of the group can be similar enough
    counts = starts[at + 1] - starts[at]
    within = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    common = np.bincount(whose[np.repeat(starts[at], counts) + within], minlength=len(ids))
    good = np.flatnonzero(100 * common >= PERCENT * (sizes + len(own) - common))
    return int(ids[good[0]]) if len(good) else None


def links(pairs: DataFrame, members: DataFrame, docs: DataFrame, known: DataFrame) -> DataFrame:
    """``a, b``: for each of ``pairs`` (``group, doc_id``) a document of the
    group that links with the other, if there is one.  ``members``: ``group,
    doc_id``.  ``known``: ``doc_id, digest``.  A document is sent once to each
    block of groups, not to each group."""
    groups = pairs.select("group").distinct()
    members = members.join(groups, "group")
    texts = texts_of(docs, known, pairs.select("doc_id").unionAll(members.select("doc_id")))
    blocks = groups.count() // TOGETHER + 1
    block = F.pmod(F.xxhash64("group"), F.lit(blocks)).alias("block")
    queries = pairs.select(block, "group", "doc_id").groupBy("block", "doc_id").agg(F.collect_list("group").alias("groups"))
    chunks = queries.groupBy("block").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    each = queries.join(chunks, "block").select("block", F.pmod(F.xxhash64("doc_id"), "chunks").alias("chunk"), "doc_id", F.lit(None).cast("bigint").alias("group"), "groups")
    held = members.select(block, "group", "doc_id").join(chunks, "block").select(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"), "doc_id", "group", F.lit(None).cast("array<bigint>").alias("groups"))
    rows = texts.join(each.unionByName(held), "doc_id").repartition("block", "chunk").sortWithinPartitions("block", "chunk", F.col("groups").isNotNull())
    return rows.select("block", "chunk", "doc_id", "group", "groups", "digest", "text").mapInArrow(_linked, "a bigint, b bigint")


def pairs_with_first(entries: DataFrame) -> DataFrame:
    """``group, doc_id``: each document with the first that has one of its
    shingles, if their sizes allow a link."""
    both = entries.where("doc_id <> first.doc_id")
    able = _can_link(F.col("n"), F.col("rest"), F.col("first.n"), F.col("first.n"), F.col("first.rest"))
    return both.where(able).select(F.col("first.doc_id").alias("group"), "doc_id").distinct()


def _can_link(n: Column, rest: Column, least: Column, most: Column, rests: Column) -> Column:
    """Whether a set of n shingles can link with one of ``least`` to ``most``, if
    the first shingle in the fixed order that both have is this one.  It and the
    ``rest`` after it are then all that they can share."""
    sizes = (100 * n >= PERCENT * least) & (100 * most >= PERCENT * n)
    return sizes & ((100 + PERCENT) * F.least(rest, rests) >= PERCENT * (n + least))


def groups_of(found: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id, n, component, size, group``: every document's component, the
    number of its documents, and its group within it."""
    placed = sets.select("doc_id", "n").join(found, F.col("doc_id") == F.col("id"), "left").select("doc_id", "n", F.coalesce("class_id", "doc_id").alias("component"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("size"))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / GROUP))
    return placed.join(sizes, "component").withColumn("group", F.when(F.col("size") <= GROUP, F.xxhash64("component")).otherwise(F.xxhash64("component", part)))


def pairs_between_components(entries: DataFrame, placed: DataFrame) -> DataFrame:
    """``group, doc_id``: documents and groups of other components that share a
    looked-up shingle.  Of two components the smaller one's documents ask."""
    rows = entries.select("shingle", "doc_id", "rest").join(placed, "doc_id")
    mixed = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    rows = rows.join(mixed, "shingle")
    matrix = rows.groupBy("shingle", "group", F.col("component").alias("other"), F.col("size").alias("others")).agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("rest").alias("rests"))
    asking = rows.select("shingle", "doc_id", "n", "rest", "component", "size")
    smaller = (F.col("size") < F.col("others")) | (F.col("size") == F.col("others")) & (F.col("component") < F.col("other"))
    meet = asking.join(matrix, "shingle").where(smaller & _can_link(*map(F.col, ("n", "rest", "least", "most", "rests"))))
    return meet.select("group", "doc_id").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document; a component is
    named by its smallest id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    made = written(document_sets(docs), "sets")
    own = made.select("doc_id", "n", "digest").groupBy("doc_id").agg(F.min(F.struct("digest", "n")).alias("own")).select("doc_id", "own.*")
    first = F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id"))
    copies = own.groupBy("digest").agg(F.min("doc_id").alias("first"))
    membership = written(own.join(copies, "digest").select("doc_id", "n", "digest", first.alias("first")), "copies")
    alone = membership.where("doc_id = first AND n > 0").select("doc_id", "digest")
    entries = made.join(alone, ["doc_id", "digest"]).select("doc_id", "n", F.posexplode("rare").alias("before", "shingle"))
    entries = entries.select("doc_id", "n", (F.col("n") - F.col("before")).alias("rest"), "shingle")
    same = Window.partitionBy("shingle")
    entries = entries.withColumns({"df": F.count("*").over(same), "first": F.min(F.struct("doc_id", "n", "rest")).over(same)})
    entries = written(entries.where("df > 1").drop("df"), "entries")
    sizes = entries.select("doc_id", "n").distinct()

    pairs = written(pairs_with_first(entries), "pairs")
    leaders = pairs.select("group", F.col("group").alias("doc_id")).distinct()
    found = written(links(pairs, leaders, docs, alone), "links")
    placed = written(groups_of(classes(found), sizes), "groups")
    pairs = written(pairs_between_components(entries, placed), "pairs")
    found = classes(found.unionByName(written(links(pairs, placed.select("group", "doc_id"), docs, alone), "links")))
    joined = membership.join(found, F.col("first") == F.col("id"), "left")
    return joined.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("class_id", "first").alias("component_id"))
