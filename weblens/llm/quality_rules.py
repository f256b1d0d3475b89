"""Quality rules with a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measured
values and one bit per failed rule, so a policy (a named set of rules) is a
bitwise test on stored rows, and the effect of dropping a rule is a count over
distinct bit patterns: neither reads a text again.

Defined results: a null text counts as empty, and an empty text has no words.
Repeated rows are judged one by one; an empty table gives an empty ledger.
Extra columns pass through untouched; an existing column called ``ledger`` is
replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]

#: Rule name and the condition under which a document fails it.  A rule's bit
#: is its position, so new rules go to the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "2 * n_upper > word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A version of the filter: the rules that reject a document."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_words"))
FULL = Policy("full", tuple(RULES))


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # splits at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        0 if text.islower() else sum(map(str.isupper, text)),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    columns = zip(*map(measure, texts.to_pylist())) if len(texts) else [[]] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def with_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``ledger`` struct: MEASURES and ``failed``, one bit per
    rule of RULES that the text fails."""
    measured = docs.withColumn("ledger", _measures("text"))
    bits = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        for m in sorted(MEASURES, key=len, reverse=True):
            condition = condition.replace(m, f"ledger.{m}")
        bits = bits + F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0)
    return measured.withColumn("ledger", F.col("ledger").withField("failed", bits))


def passes(policy: Policy) -> Column:
    """True where the ledger has none of the policy's rules failed."""
    return F.col("ledger.failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """For each policy and rule: documents that fail it (``failing``), and
    those kept if the policy dropped just that rule (``only_this_rule``).

    Documents are counted by bit pattern first, so at most ``2 ** rules`` rows
    are compared with the policies, however large the ledger is.
    """
    patterns = ledger.groupBy(F.col("ledger.failed").alias("failed")).agg(F.count("*").alias("n"))
    tests = F.array(*[
        F.struct(F.lit(p.name).alias("policy"), F.lit(r).alias("rule"),
                 F.lit(p.mask).cast("long").alias("mask"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
        for p in policies for r in p.rules
    ])
    hit = F.col("failed").bitwiseAND(F.col("t.bit")) != 0
    alone = F.col("failed").bitwiseAND(F.col("t.mask")) == F.col("t.bit")
    return (
        patterns.select("failed", "n", F.explode(tests).alias("t"))
        .groupBy("t.policy", "t.rule")
        .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failing"),
             F.coalesce(F.sum(F.when(alone, F.col("n"))), F.lit(0)).alias("only_this_rule"))
    )
