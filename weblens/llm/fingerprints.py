"""Document fingerprints by winnowing.

Words are hashed, the hashes of K words in a row are combined by a rolling
(cyclic) hash, and of every WINDOW such values in a row the smallest is kept,
the rightmost of equal ones, with its position.  Two texts that share a passage
of at least ``K + WINDOW - 1`` words therefore share a kept value, wherever the
passage stands.  A shorter text keeps all the values it has, and a
text of fewer than K words the hash of all its words.

Defined results: a null text counts as empty; a text without words has an empty
fingerprint; equal texts have equal fingerprints.  Rows are independent, and
extra columns pass through.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K, WINDOW = 4, 8
LAST = 2**31 - 1


def _runs(values: Column, n: int, combine) -> Column:
    """``combine`` of the n values from each position on; one of all values if
    there are fewer than n."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - n, F.lit(0))), lambda i: combine(i))


def _rolling(hashes: Column) -> Column:
    turned = lambda i, j: F.coalesce(F.get(hashes, i + j), F.lit(0).cast("long"))
    rotate = lambda h, bits: F.shiftleft(h, bits).bitwiseOR(F.shiftrightunsigned(h, 64 - bits)) if bits else h

    def combine(i: Column) -> Column:
        out = turned(i, 0)
        for j in range(1, K):
            out = out.bitwiseXOR(rotate(turned(i, j), 7 * j))
        # The smallest value has the smallest hash and, among equal ones, the largest position.
        return F.shiftleft(F.shiftrightunsigned(out, 32), 31).bitwiseOR(F.lit(LAST).cast("long") - i)

    return _runs(hashes, K, combine)


def _kept(values: Column) -> Column:
    smallest = lambda i: F.array_min(F.slice(values, i + 1, WINDOW))
    return F.array_distinct(F.when(F.size(values) < WINDOW, values).otherwise(_runs(values, WINDOW, smallest)))


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column: ``columns`` names the
    new column by the text's.  A fingerprint is an array of kept values in
    text order; see :func:`hashes`, :func:`positions`."""
    names = list(columns.values())
    words = lambda c: F.filter(F.split(F.coalesce(c, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    out = docs.withColumns({new: F.transform(words(F.col(old)), lambda w: F.xxhash64(w)) for old, new in columns.items()})
    out = out.withColumns({c: F.when(F.size(c) > 0, _rolling(F.col(c))).otherwise(F.array().cast("array<bigint>")) for c in names})
    return out.withColumns({c: F.when(F.size(c) > 0, _kept(F.col(c))).otherwise(F.col(c)) for c in names})


def hashes(fingerprint: Column) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda v: F.shiftright(v, 31)))


def positions(fingerprint: Column) -> Column:
    """First word of each kept value, from 0."""
    return F.transform(fingerprint, lambda v: F.lit(LAST).cast("long") - v.bitwiseAND(F.lit(LAST).cast("long")))


def as_text(fingerprint: Column) -> Column:
    """``hash:position`` of each kept value, hexadecimal and decimal."""
    one = lambda v: F.concat(F.lower(F.hex(F.shiftright(v, 31))), F.lit(":"), F.lit(LAST).cast("long") - v.bitwiseAND(F.lit(LAST).cast("long")))
    return F.array_join(F.transform(fingerprint, one), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the two texts' kept hashes that both have: 0 to 1, and 1 for
    two empty fingerprints.  Give it arrays of :func:`hashes`."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)
