"""Packing of tokenised documents into training sequences of a fixed size.

Whole windows are cut off long documents, which leaves one remainder shorter
than a window per document.  Combinations of two or three remainder lengths
that fill a window exactly are enumerated; non-negative least squares finds how
often each has to be repeated to use up the histogram of remainders; the counts
are rounded so that no length is used more often than it occurs.  What is left
is laid end to end greedily and cut at the windows' ends.  The last tokens go
into sequences whose size is a power of two, so nothing is padded.

Texts are tokenised once, into a table in the shared folder.  Only the histogram
of remainders reaches the driver, and its size is fixed: one count per length
and salt.  Documents are dealt out by length and salt, so that many copies of
one length spread over tasks, and stream through them; the place of a document
follows from its rank among those of its length.

Defined results: a null text counts as empty and becomes the end token alone;
repeated rows are packed one by one; an empty table gives no pieces.  Of the
input, ``doc_id`` and ``text`` are used; other columns are ignored.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weblens.llm.batches import small
from weblens.session import new_work_dir

SALTS = 16
#: Words whose ids a worker keeps; it starts anew beyond them.
KEPT_WORDS = 1_500_000
#: Partners tried for the longest remainder of a three-piece combination.
SPREAD = 4
STEPS = 300

PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def _signs_of_bytes() -> str:
    """The characters that byte-level vocabularies write for bytes 0 to 255:
    visible ones stand for themselves, the others follow from 256 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return "".join(chr(256 + hidden.index(byte)) if byte in hidden else chr(byte) for byte in range(256))


class Words(dict):
    """word -> its ids as the bytes of unsigned 16- or 32-bit integers, filled as
    words come.  Texts are cut at white space, which no token spans.

    Most new words are plain letters.  Tokenizers that put letters in lower case
    and keep them together get those past their general preparation of texts,
    which takes most of their time."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.type = "H" if self.tokenizer.get_vocab_size() <= 2**16 else "I"
        self.signs = _signs_of_bytes()
        self.direct = all(self.of_letters(self.lowered(x)) == self.prepared(x) for x in ("Word", "\u00c4\u00dfe\u0301\u0416", "\u65e5\u672c"))
        self.closing = self.direct and all(self.prepared(f"ab{x}") == self.prepared("ab") + self.prepared(x) for x in ",.")

    def prepared(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def lowered(self, text: str) -> str:
        text = normalize("NFC", text)
        # Sigma is the one letter whose small form depends on its neighbours.
        return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()

    def of_letters(self, lowered: str) -> list[int]:
        signs = lowered if lowered.isascii() else lowered.encode().decode("latin-1").translate(self.signs)
        return [x.id for x in self.tokenizer.model.tokenize(signs)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        text = word.decode()
        lowered = self.lowered(text)
        if self.closing and text[-1] in ",." and lowered[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = array(self.type, self.of_letters(lowered) if self.direct and lowered.isalpha() else self.prepared(text)).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str | None, end: int) -> bytes:
        return b"".join([*map(self.__getitem__, (text or "").encode().split()), array(self.type, [end]).tobytes()])


@lru_cache(1)
def words(path: str) -> Words:
    return Words(path)


def tokenised(docs: DataFrame, path: str, end: int, window: int) -> DataFrame:
    """``doc_id, ids, tokens, rest, salt``; ``rest``: tokens beyond whole windows."""
    schema = "doc_id bigint, ids binary, tokens bigint"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words(path)
        size = np.dtype(known.type).itemsize
        for batch in small(batches):
            ids = [known.encode(x, end) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(ids, pa.binary()), pa.array([len(x) // size for x in ids], pa.int64())],
                ["doc_id", "ids", "tokens"])

    made = docs.select("doc_id", "text").mapInArrow(encode, schema)
    return made.withColumns({"rest": (F.col("tokens") % window).cast("int"), "salt": F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(SALTS)).cast("int")})


def combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows of two or three of the lengths (0: none) that add up to the window."""
    there = np.zeros(window + 1, bool)
    there[lengths] = True
    found = [np.stack([lengths, window - lengths, 0 * lengths], 1)]
    small = lengths[lengths <= window // 3]
    for k in range(SPREAD):
        second = small + (window - 3 * small) * k // (2 * SPREAD)
        found.append(np.stack([window - small - second, second, small], 1))
    rows = -np.sort(-np.concatenate(found), axis=1)
    return np.unique(rows[(there[rows] | (rows == 0)).all(1)], axis=0).astype(int)


def repeats(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination: minimises the squared difference to
    the histogram over non-negative counts by multiplicative steps, then rounds
    without using a length more often than it occurs."""
    counts, wanted = np.ones(len(rows)), histogram.astype(float)
    wanted[0] = 0
    for _ in range(STEPS):
        used = np.bincount(rows.ravel(), np.repeat(counts, 3), len(histogram))
        used[0] = 0
        counts *= wanted[rows].sum(1) / np.maximum(used[rows].sum(1), 1e-9)
    left, whole = histogram.copy(), np.zeros(len(rows), int)
    for i in np.argsort(-counts):
        need = {x: list(rows[i]).count(x) for x in rows[i] if x}
        whole[i] = min([int(round(counts[i])), *(left[x] // n for x, n in need.items())])
        for x, n in need.items():
            left[x] -= whole[i] * n
    return whole


class Plan:
    """Where the documents of each remainder length go, by rank."""

    def __init__(self, counts: np.ndarray, whole: np.ndarray, window: int):
        """counts, whole: documents and whole windows by remainder length and salt."""
        self.window, histogram = window, counts.sum(1)
        self.first_rank = np.cumsum(counts, 1) - counts
        rows = combinations(np.flatnonzero(histogram[1:]) + 1, window)
        times = repeats(rows, histogram)
        rows, times = rows[times > 0], times[times > 0]
        first = np.cumsum(times) - times
        self.slots = [[] for _ in range(window)]  # per length: first rank, sequence, offset
        taken = np.zeros(window, int)
        for row, n, sequence in zip(rows.tolist(), times.tolist(), first.tolist()):
            offset = 0
            for x in filter(None, row):
                self.slots[x].append((int(taken[x]), sequence, offset))
                taken[x] += n
                offset += x
        self.taken, left = taken, histogram - taken
        left[0] = 0
        tokens = left * np.arange(window)
        self.stream = np.cumsum(tokens) - tokens
        self.sequences, self.total = int(times.sum()), int(tokens.sum())
        #: Ends of the sequences at the stream's end, which are powers of two.
        ends, at = [], self.total // window * window
        self.tail = at
        for bit in range(window.bit_length() - 1, -1, -1):
            if (self.total - at) >> bit & 1:
                ends.append(at + (1 << bit))
                at = ends[-1]
        self.tail_ends = ends
        after = self.sequences + self.tail // window + len(ends)
        self.first_whole = after + (np.cumsum(whole) - whole.ravel()).reshape(whole.shape)

    def places(self, rest: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """(length, sequence, offset) of each piece of a remainder."""
        if rank < self.taken[rest]:
            slot = max(s for s in self.slots[rest] if s[0] <= rank)
            yield rest, slot[1] + rank - slot[0], slot[2]
            return
        at = int(self.stream[rest]) + (rank - int(self.taken[rest])) * rest
        end = at + rest
        while at < end:
            if at < self.tail:
                sequence, start = at // self.window, at // self.window * self.window
                stop = start + self.window
            else:
                k = next(k for k, x in enumerate(self.tail_ends) if at < x)
                sequence, start, stop = self.tail // self.window + k, (self.tail_ends[k - 1] if k else self.tail), self.tail_ends[k]
            stop = min(stop, end)
            yield stop - at, self.sequences + sequence, at - start
            at = stop


def pack(docs: DataFrame, path: str | None = None, end: int = 2, window: int = 4096) -> DataFrame:
    """Every document's pieces with their place in a sequence: ``doc_id``,
    ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  ``path``: the tokenizer's file, which every worker must have;
    ``end``: the token that closes a document."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = new_work_dir(docs.sparkSession, "tokens")
    tokenised(docs, path, end, window).write.parquet(stored)
    tokens = docs.sparkSession.read.parquet(stored)
    counts, whole = np.zeros((2, window, SALTS), int)
    groups = tokens.groupBy("rest", "salt").agg(F.count("*").alias("n"), F.sum(F.floor(F.col("tokens") / window)).alias("whole"))
    for r in groups.collect():  # at most window * SALTS rows
        counts[r.rest, r.salt], whole[r.rest, r.salt] = r.n, r.whole
    plan = docs.sparkSession.sparkContext.broadcast(Plan(counts, whole, window))
    names = [x.split()[0] for x in PIECES.split(", ")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, group, rank, sequence = plan.value, None, 0, 0
        words.cache_clear()  # all texts are stored as ids by now
        for batch in small(batches):
            out = []
            for doc, ids, n, rest, salt in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "tokens", "rest", "salt"))):
                if group != (rest, salt):
                    group, rank, sequence = (rest, salt), int(here.first_rank[rest, salt]), int(here.first_whole[rest, salt])
                ids = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                at = 0
                while at + window <= n:
                    out.append((doc, at, window, ids[at:at + window].tobytes(), n, sequence, 0))
                    at, sequence = at + window, sequence + 1
                for length, to, offset in here.places(rest, rank) if rest else ():
                    out.append((doc, at, length, ids[at:at + length].tobytes(), n, to, offset))
                    at += length
                rank += 1
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if x == "ids" else pa.int64()) for x, c in zip(names, columns)], names)

    dealt = tokens.repartition("rest", "salt").sortWithinPartitions("rest", "salt")
    return dealt.mapInArrow(place, PIECES)
