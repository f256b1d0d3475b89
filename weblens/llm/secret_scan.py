"""Secret scan over a trigram inverted index.

Each rule's regular expression yields a Boolean query over trigrams: the ones
that every match must contain.  The index lists, for each trigram that some
rule asks for, the documents holding it; intersecting the lists gives the few
documents in which a rule can match at all, and only there its expression runs.
A rule without a mandatory trigram (a run of hexadecimal digits has none) runs
on every document.

The index is kept in blocks of BLOCK document ids, so no list grows with the
corpus, and lists hold a document once however often its row is repeated.

Defined results: a null text counts as empty and has no secrets; rows with a
null ``doc_id`` share one index entry and are still scanned one by one; an
empty table gives an empty result.  Extra columns pass through; an existing
column called ``secrets`` is replaced.  Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.pattern_spans import spans

BLOCK = 4096
NO_ID = -(2**63)


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.
    The expression must mean the same to Python (for its trigrams) and Java."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]++:[^\s/:@]++@"),
]


def literal_paths(pattern: str) -> list[str]:
    """The ways through an expression, each as its literal text with a line
    break wherever other text can stand.  Sets and alternatives of up to eight
    members are followed one by one."""

    def paths(items) -> list[str]:
        out = [""]
        for op, value in items:
            out = [a + b for a in out for b in step(str(op), value)]
        return out

    def step(op: str, value) -> list[str]:
        if op == "LITERAL":
            return [chr(value)]
        if op == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            return [chr(v) for _, v in value]
        if op == "SUBPATTERN":
            return paths(value[-1])
        if op == "BRANCH":
            return [x for branch in value[1] for x in paths(branch)]
        if op == "MAX_REPEAT" and value[:2] == (0, 1) and all(str(o) == "LITERAL" for o, _ in value[2]):
            return ["", *paths(value[2])]
        if op == "MAX_REPEAT" and value[0] > 0:
            return [f"{x}\n" for x in paths(value[2])]
        return ["\n"]

    return paths(regex_tree.parse(pattern))


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Sets of lower-case trigrams; a text with a match has all of one set.
    None if some way through the expression has no trigram."""
    ways = {
        frozenset(run[i:i + 3] for run in path.lower().split("\n") for i in range(len(run) - 2))
        for path in literal_paths(pattern)
    }
    least = [w for w in ways if not any(other < w for other in ways)]
    return None if frozenset() in ways else sorted(map(sorted, least))


def _key() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``block`` and ``postings``: trigram -> ids of the block's documents that
    hold it, in upper or lower case."""
    held = docs.select(_key().alias("id"), F.lower("text").alias("low")).select(
        "id", F.explode(F.array_compact(F.array(*[F.when(F.col("low").contains(t), F.lit(t)) for t in trigrams]))).alias("trigram"))
    lists = held.groupBy(F.floor(F.col("id") / BLOCK).alias("block"), "trigram").agg(F.collect_set("id").alias("ids"))
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "ids"))).alias("postings"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``id`` and ``kinds``: the indexed rules that can match in a document."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    index = trigram_index(docs, sorted({t for q in queries.values() for ts in q for t in ts}))
    ids = lambda t: F.coalesce(F.try_element_at("postings", F.lit(t)), F.array().cast("array<bigint>"))
    found = [
        F.struct(F.lit(kind).alias("kind"), reduce(F.array_union, [reduce(F.array_intersect, map(ids, ts)) for ts in q]).alias("ids"))
        for kind, q in queries.items()
    ]
    per_rule = index.select(F.inline(F.array(*found)))
    return per_rule.select("kind", F.explode("ids").alias("id")).groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _ranked(hits: Column, rank: int) -> Column:
    return F.transform(hits, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))


def with_secrets(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: ``(start, kind, end)`` of every match, in code
    points with the end exclusive, by start and then in the rules' order."""
    rules = rules or RULES
    # The names can't clash with the documents' own columns.
    found = candidates(docs, rules).select(F.col("id").alias("__id"), F.col("kinds").alias("__kinds"))
    joined = docs.join(found, _key() == F.col("__id"), "left")
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<struct<start:int,rank:int,end:int>>")
    each = []
    for rank, rule in enumerate(rules):
        hits = _ranked(spans(text, rule.pattern, rule.group, rule.least), rank)
        if trigram_query(rule.pattern):
            hits = F.when(F.array_contains("__kinds", rule.kind), hits).otherwise(none)
        else:
            hits = F.when(text.rlike(rule.pattern), hits).otherwise(none)
        each.append(hits)
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform(F.array_sort(F.concat(*each)),
                        lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["rank"]).alias("kind"), s["end"].alias("end")))
    return joined.withColumn("secrets", named).drop("__id", "__kinds")
