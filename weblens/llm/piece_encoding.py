"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a model.  One pass over a word visits, at
each position, every piece that ends there (the automaton's output links) and
relaxes the best score of that position: a Viterbi search without a trie walk
from every start.

Models trained by merging pairs (BPE) allow a step only if merging the two
neighbouring pieces' text gives just those two pieces.  Exactly one path then
remains, and it is the one that merging the whole word gives, so the ids equal
those of the library the model comes from.  Characters without a piece become
byte pieces.

Pieces never continue past a space, so texts are cut there and each task keeps
the ids of words it has seen.

Defined results: a null text counts as empty and has no ids.  Rows are
independent; extra columns pass through, and an existing column called ``ids``
or ``decoded`` is replaced.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: Any normal form changes this text.
PROBE = " \ufb01\uff21\u2460\t  e\u0301 \u212b\u00ad X  "
#: Words whose ids a worker keeps; it starts anew beyond them.
KEPT_WORDS = 1_500_000


class Pieces(dict):
    """word -> its ids as the bytes of 32-bit integers, filled as words come."""

    def __init__(self, path: str):
        super().__init__()
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        ids = range(self.size)
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.text = {i: model.id_to_piece(i) for i in plain}
        self.length = [len(self.text.get(i, "")) for i in ids]
        self.score = {i: model.get_score(i) for i in plain}
        self.ids = {x: i for i, x in self.text.items()}
        #: Characters that stand side by side in some piece.
        self.beside = {x[k:k + 2] for x in self.ids for k in range(len(x) - 1)}
        #: Merged models number their pieces downwards from 0.
        self.merged = all(s == int(s) for s in self.score.values())
        self.halves = {i: self.last_merge(x) for i, x in self.text.items()} if self.merged else {}
        self.fits_after = {}
        #: Models that leave texts as they are, but for spaces.
        self.plain = model.normalize(PROBE) == SPACE + PROBE.replace(" ", SPACE)
        self.automaton = ahocorasick.Automaton()
        for i, x in self.text.items():
            self.automaton.add_word(x, (i, len(x)))
        self.automaton.make_automaton()
        inside = "" if any(SPACE in x.lstrip(SPACE) for x in self.text.values()) else SPACE
        line = "" if any("\n" in x for x in self.text.values()) else "\n"
        #: Where pieces can't cross: before a run of spaces, and around line breaks.
        self.words = re.compile(f"\n|{inside}*[^{inside}{line}]+|{inside}+" if inside and line else r"(?s).+")
        self.bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                      else self.text.get(i, "").replace(SPACE, " ").encode() for i in ids]

    def last_merge(self, text: str) -> tuple[int, int] | None:
        """The two pieces that merging the neighbours of ``text``, best piece
        first, joins last; None for one character, ``(-1, -1)`` if merging
        doesn't give one piece."""
        parts, last = list(text), None
        while len(parts) > 1:
            best = max(((self.score[i], -k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None), default=None)
            if best is None:
                return -1, -1
            k = -best[1]
            last = self.ids.get(parts[k], -1), self.ids.get(parts[k + 1], -1)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return last

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces gives just these two.  Undoes
        their merges, latest first; at each point, the halves that touch must
        not have had a better merge with each other than the one undone."""
        if self.halves[right] == (-1, -1):
            return False
        bound = -np.inf  # a merge across happens if its score is above
        while left >= 0:
            across = self.ids.get(self.text[left] + self.text[right])
            if across is not None and self.score[across] > bound:
                return False
            a, b = self.halves[left], self.halves[right]
            if a and (not b or self.score[left] < self.score[right]):
                left, bound = a[1], self.score[left]
            elif b:
                right, bound = b[0], self.score[right] - 0.5  # of equal merges the left one comes first
            else:
                break
        return True

    def best_path(self, word: str, pieces: list[int]) -> None:
        """Sets the last piece of the best path to each position."""
        scores = [0.0] + [-np.inf] * len(word)
        for last, (piece, n) in self.automaton.iter(word):
            total = scores[last + 1 - n] + self.score[piece]
            if total > scores[last + 1]:
                scores[last + 1], pieces[last + 1] = total, piece

    def merged_path(self, word: str, pieces: list[int]) -> None:
        """The same for merged models, where one piece fits each position, so
        that there are no scores to compare."""
        fits_after, size = self.fits_after, self.size
        for last, (piece, n) in self.automaton.iter(word):
            if pieces[last + 1] < 0:
                key = pieces[last + 1 - n] * size + piece
                fits = fits_after.get(key)
                if fits is None:
                    fits = fits_after[key] = self.fits(pieces[last + 1 - n], piece)
                if fits:
                    pieces[last + 1] = piece

    def search(self, word: str) -> list[int]:
        """The ids of characters that all stand side by side in pieces, or of one."""
        if len(word) == 1:
            return [self.ids[word]] if word in self.ids else [self.byte_ids[b] for b in word.encode()]
        pieces = [-1] * (len(word) + 1)
        self.merged_path(word, pieces) if self.merged else self.best_path(word, pieces)
        out, end, length = [], len(word), self.length
        while end:
            piece = pieces[end]
            out.append(piece)
            end -= length[piece]
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(self.fits_after) >= KEPT_WORDS:
            self.fits_after.clear()
        cuts = [k for k in range(1, len(word)) if word[k - 1:k + 1] not in self.beside]
        if cuts:  # no piece goes across
            parts = [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]
            ids = self[word] = b"".join([self.get(x) or self.searched(x) for x in parts])
            return ids
        return self.searched(word)

    def searched(self, part: str) -> bytes:
        ids = self[part] = array("i", self.search(part)).tobytes()
        return ids

    def encode(self, text: str) -> np.ndarray:
        normal = SPACE + text.replace(" ", SPACE) if self.plain else self.model.normalize(text)
        words = self.words.findall(normal) if text else []
        return np.frombuffer(b"".join(map(self.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype="int32")
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, "<i4"), *ids])))


def with_ids(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with the ids of ``text``; ``path``: the model file, which every
    worker must have."""
    path = model_path(path)

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _lists([pieces(path).encode(x or "") for x in texts.to_pylist()])

    return docs.withColumn("ids", encode("text"))


def with_decoded(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for."""
    path = model_path(path)

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        return pa.array([pieces(path).decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    return encoded.withColumn("decoded", decode("ids"))


def with_round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with both ``ids`` and ``decoded``, from one pass over the texts."""
    path = model_path(path)
    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    @F.arrow_udf(kind)
    def both(texts: pa.Array) -> pa.Array:
        ids = [pieces(path).encode(x or "") for x in texts.to_pylist()]
        return pa.StructArray.from_arrays([_lists(ids), pa.array([pieces(path).decode(x) for x in ids], pa.string())], kind.names)

    made = docs.withColumn("ids", both("text"))
    return made.withColumns({"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")})
