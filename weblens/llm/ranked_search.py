"""Ranked lexical search over an index of compressed posting lists.

Documents are indexed in shards, groups of documents that one task reads in a
row.  A shard has one list per term; its postings (document, occurrences) are
compressed in blocks of BLOCK, and each block states its last document, the most
occurrences and the fewest terms of a document in it, which bound every score in
the block.  The index holds all terms of all documents and serves any queries.

A shard answers a query by MaxScore over these blocks.  While it goes through
its documents in order, the score of the tenth-best so far splits the lists:
lists whose bounds together can't reach it are *non-essential* and propose no
documents.  Documents proposed by the other lists are checked against the block
bounds of the non-essential ones, and only blocks that can still matter are
decompressed.  The best documents of all shards are then merged.

A document of n terms, among N documents with L terms in all, has
``m = 100 - 90 + 90 * n * N div L``.  A term in df documents weighs
``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and adds
``w * (10**9 * tf div (1000 * tf + 8m))`` to documents that hold it tf times.

Defined results: null texts and texts without terms are not counted and never
found; equal scores go by document id; repeated rows are ranked one by one;
documents or queries with a null id are left out, as no result could name them.
Queries without terms, or whose terms no document holds, have no rows, and rows
that repeat a query's id are one query with the terms of all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.batches import small
from weblens.session import new_work_dir

BLOCK = 256
#: Characters and documents of a shard, at most (but for a single longer text).
SHARD_CHARS, SHARD_DOCS = 12_000_000, 20_000
#: Queries answered together: their lists travel to a shard's task once.
TOGETHER = 1000
#: Documents looked at before the first scores are known.
FIRST_STEP = 256

_kept = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
INDEX = ("shard bigint, term string, df bigint, last array<int>, most array<int>, least array<int>, cut array<int>, "
         "postings binary, ids array<bigint>, lengths array<int>")


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode().translate(_kept).split()


def compressed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers below 2**28 in seven bits a byte, the last byte of
    each without its top bit; and the number of bytes of each."""
    size = 1 + (values >= 1 << 7) + (values >= 1 << 14) + (values >= 1 << 21)
    ends = np.cumsum(size)
    out = np.empty(int(ends[-1]) if len(ends) else 0, "u1")
    for k in range(4):
        there = size > k
        out[ends[there] - 1 - k] = (values[there] >> 7 * k) & 127 | (128 if k else 0)
    return out, size


def decompressed(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128)
    size = np.diff(ends, prepend=-1)
    low, out = (data & 127).astype("i8"), np.zeros(len(ends), "i8")
    for k in range(int(size.max()) if len(size) else 0):
        there = size > k
        out[there] |= low[ends[there] - k] << 7 * k
    return out


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype("i4")), pa.array(values.astype(values.dtype)))


def shard_index(shard: int, ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
    """One row per term, and one without a term for the documents and their lengths."""
    order = np.argsort(ids, kind="stable")
    lengths = np.array([len(x) for x in texts], "i4")[order]
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts[k] for k in order)), "i8", int(lengths.sum()))
    both, tf = np.unique(codes * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    term, doc = both // len(ids), both % len(ids)
    df = np.bincount(term, minlength=len(numbers))
    within = np.arange(len(term)) - np.repeat(np.cumsum(df) - df, df)
    first = np.flatnonzero(within % BLOCK == 0)  # postings that begin a block
    gaps = np.diff(doc, prepend=0)
    gaps[first] = doc[first]
    data, size = compressed(np.stack([gaps, tf], 1).ravel())
    stops = np.r_[first[1:], len(term)]
    cut = np.cumsum(size)[2 * stops - 1]
    blocks = -(-df // BLOCK)
    ends = cut[np.cumsum(blocks) - 1]  # of each term's list
    begins = np.r_[0, ends[:-1]]
    n, none = len(numbers), pa.array([None], pa.int64())
    own = lambda x: pa.concat_arrays([_lists(x.astype("i4"), blocks), pa.array([None], pa.list_(pa.int32()))])
    lists = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.r_[0, ends].astype("i4")), pa.py_buffer(data)])
    empty = lambda kind: pa.nulls(n, pa.list_(kind))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, shard)), pa.array([*map(bytes.decode, numbers), None], pa.string()), pa.concat_arrays([pa.array(df), none]),
        own(doc[stops - 1]), own(np.maximum.reduceat(tf, first)), own(np.minimum.reduceat(lengths[doc], first)), own(cut - np.repeat(begins, blocks)),
        pa.concat_arrays([lists, pa.array([None], pa.binary())]),
        pa.concat_arrays([empty(pa.int64()), pa.array([np.array(ids)[order]], pa.list_(pa.int64()))]),
        pa.concat_arrays([empty(pa.int32()), pa.array([lengths], pa.list_(pa.int32()))]),
    ], [x.split()[0] for x in INDEX.split(", ")])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in small(batches):
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            if size + len(text or "") > SHARD_CHARS and ids or len(ids) == SHARD_DOCS:
                yield shard_index(shard, ids, texts)
                shard, ids, texts, size = shard + 1, [], [], 0
            found = terms(text)
            if found:
                ids.append(doc)
                texts.append(found)
                size += len(text)
    if ids:
        yield shard_index(shard, ids, texts)


def write_index(docs: DataFrame, path: str) -> None:
    """Indexes every document, from ``doc_id`` and ``text``."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    rows.mapInArrow(_indexed, INDEX).write.parquet(path)


class Shard:
    """The lists of one shard that the queries need."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, documents: int, total: int):
        self.ids, self.lists = ids, {}
        self.norms = 80 + 8 * (90 * lengths.astype("i8") * documents // total)
        self.norm_of = lambda n: 80 + 8 * (90 * n.astype("i8") * documents // total)

    def add(self, term: str, weight: int, last: np.ndarray, most: np.ndarray, least: np.ndarray, cut: np.ndarray, postings: bytes) -> None:
        most = most.astype("i8")
        bounds = weight * (10**9 * most // (1000 * most + self.norm_of(least)))
        self.lists[term] = weight, last, bounds, np.r_[0, cut], np.frombuffer(postings, "u1"), int(bounds.max()), {}

    def block(self, term: str, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of one block, kept for the shard's other queries."""
        weight, _, _, cut, data, _, opened = self.lists[term]
        if k not in opened:
            pairs = decompressed(data[cut[k]:cut[k + 1]])
            docs, tf = np.cumsum(pairs[::2]), pairs[1::2]
            opened[k] = docs, weight * (10**9 * tf // (1000 * tf + self.norms[docs]))
        return opened[k]

    def best(self, query: list[str], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the query's best documents, best first."""
        query = sorted((t for t in query if t in self.lists), key=lambda t: self.lists[t][5])
        reach = np.cumsum([self.lists[t][5] for t in query])  # of the lists up to each
        docs, scores, low, step = np.empty(0, "i8"), np.empty(0, "i8"), 0, FIRST_STEP
        while low < len(self.ids):
            high = min(low + step, len(self.ids))
            # Documents come in order, so a later one must beat the last of the best.
            least = int(scores[-1]) if len(scores) == top else 0
            split = int(np.searchsorted(reach, least, "right"))
            if split == len(query):
                break
            sums = np.zeros(high - low, "i8")
            for term in query[split:]:
                last = self.lists[term][1]
                for k in range(int(np.searchsorted(last, low)), min(int(np.searchsorted(last, high - 1)) + 1, len(last))):
                    at, adds = self.block(term, k)
                    a, b = np.searchsorted(at, (low, high))
                    sums[at[a:b] - low] += adds[a:b]
            found = np.flatnonzero(sums)
            sums = sums[found]
            found += low
            if split:
                found, sums = self._completed(found, sums, query[:split], int(reach[split - 1]), least)
            good = sums > least
            docs, scores = np.r_[docs, found[good]], np.r_[scores, sums[good]]
            order = np.lexsort((docs, -scores))[:top]
            docs, scores = docs[order], scores[order]
            low, step = high, step * 2
        return self.ids[docs], scores

    def _completed(self, docs: np.ndarray, sums: np.ndarray, rest: list[str], reach: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Adds the non-essential lists to documents that can still exceed ``least``."""
        able = sums + reach > least
        docs, sums = docs[able], sums[able]
        bounds, where = np.zeros((len(rest), len(docs)), "i8"), np.zeros((len(rest), len(docs)), int)
        for i, term in enumerate(rest):
            _, last, most, *_ = self.lists[term]
            where[i] = np.searchsorted(last, docs)
            bounds[i] = np.where(where[i] < len(last), most[np.minimum(where[i], len(last) - 1)], 0)
        for i in range(len(rest) - 1, -1, -1):
            able = sums + bounds[:i + 1].sum(0) > least
            docs, sums, bounds, where = docs[able], sums[able], bounds[:, able], where[:, able]
            for k in np.unique(where[i][bounds[i] > 0]).tolist():
                mine = np.flatnonzero(where[i] == k)
                at, adds = self.block(rest[i], k)
                place = np.minimum(np.searchsorted(at, docs[mine]), len(at) - 1)
                sums[mine] += np.where(at[place] == docs[mine], adds[place], 0)
        return docs, sums


def _answered(batches: Iterator[pa.RecordBatch], documents: int, total: int, top: int) -> Iterator[pa.RecordBatch]:
    """Rows of a shard follow each other, that with the documents first."""
    now, shard, queries = None, None, defaultdict(list)

    def result() -> pa.RecordBatch:
        found = [(item, *shard.best(query, top)) for item, query in queries.items()]
        items = np.repeat(np.array([x[0] for x in found], "i8"), [len(x[1]) for x in found])
        ids, scores = (np.concatenate([np.empty(0, "i8"), *(x[k] for x in found)]) for k in (1, 2))
        return pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    for batch in batches:
        columns = {c: batch[c] for c in batch.schema.names}
        for row in range(batch.num_rows):
            value = lambda c: columns[c][row].values.to_numpy()
            key = columns["part"][row].as_py(), columns["shard"][row].as_py()
            if key != now:
                if queries:
                    yield result()
                now, shard = key, Shard(value("ids"), value("lengths"), documents, total)
                queries = defaultdict(list)
                continue
            term = columns["term"][row].as_py()
            shard.add(term, columns["weight"][row].as_py(), *map(value, ("last", "most", "least", "cut")), columns["postings"][row].as_py())
            for item in columns["items"][row].as_py():
                queries[item].append(term)
    if queries:
        yield result()


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term``, each once, from ``item_id`` and ``text``."""
    split = F.split(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), F.explode(split).alias("term"))
    return rows.where("term <> '' AND item_id IS NOT NULL").distinct()


def search(queries: DataFrame, path: str, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: each query's best documents in the
    index at ``path``."""
    spark = queries.sparkSession
    index = spark.read.parquet(path)
    counted = index.where("term IS NULL").agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n))).first()
    documents, total = counted[0] or 0, counted[1] or 1
    parts = queries.count() // TOGETHER + 1
    wanted = query_terms(queries).withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(parts))).groupBy("part", "term").agg(F.collect_list("item_id").alias("items"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.sum("df") + 1)))
    weights = index.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(weight.alias("weight"))
    used = wanted.join(weights, "term")
    lists = index.join(used, "term").drop("ids", "lengths", "df")
    heads = index.where("term IS NULL").select("shard", "ids", "lengths", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    rows = lists.unionByName(heads, allowMissingColumns=True)
    order = ["part", "shard"]
    dealt = rows.repartition(*order).sortWithinPartitions(*order, F.col("term").isNotNull())
    found = dealt.mapInArrow(lambda x: _answered(x, documents, total, top), "item_id bigint, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def best_documents(queries: DataFrame, docs: DataFrame, top: int = 10) -> DataFrame:
    """:func:`search` over an index of ``docs`` made for the purpose."""
    path = new_work_dir(docs.sparkSession, "index")
    write_index(docs, path)
    return search(queries, path, top)
