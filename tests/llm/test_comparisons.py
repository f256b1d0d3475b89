"""Ranked search, the similarity join and token alignment against plain
computations over rows made up here, among them nulls, ties and repeated rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest

from weblens.llm import fingerprints, pseudonyms, ranked_search, secret_scan, similarity_join

SCHEMA = "doc_id long, text string, term string, n string, rank string"


def _prose(pick: random.Random, n: int, parts=("ta", "re", "mi", "so", "É", "th")) -> str:
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 2))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(5)
    made = {i: _prose(pick, pick.choice([3, 40, 200])) for i in range(40)}
    family = _prose(pick, 120).split()
    for i in range(40, 80):  # related texts, some of them similar enough to link
        words = list(family)
        for _ in range(pick.randint(0, 8)):
            words[pick.randrange(len(words))] = _prose(pick, 1)
        made[i] = " ".join(words)
    return made | {80: None, 81: "", 82: " \n", 83: made[3], 84: made[50].upper(), 85: _prose(pick, 9000), 86: "a▁b", 87: "x  y\n\n z ", 88: "</s> <|endoftext|>"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in texts.items()] + [(None, "ta re", "x", "x", "x")], SCHEMA).repartition(3)


def test_ranked_search(spark, docs, texts, monkeypatch):
    items = {1: "ta re mi ta", 2: "thth É so.", 3: None, 4: "nowhere-to-be-found", 5: texts[45]}
    queries = spark.createDataFrame(list(items.items()), "item_id long, text string")
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 4)
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = {i: Counter(terms(t)) for i, t in texts.items() if terms(t)}
    n, total = len(held), sum(sum(x.values()) for x in held.values())
    df = Counter(t for x in held.values() for t in x)
    want = []
    for item, text in items.items():
        scores = []
        for doc, x in held.items():
            m = 10 + 90 * sum(x.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * x[t] // (1000 * x[t] + 8 * m)) for t in set(terms(text)) if x[t])
            scores.append((-score, doc))
        want += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:10])]
    assert sorted(map(tuple, ranked_search.best_documents(queries, docs).collect())) == sorted(want)


def test_similarity_join(docs, texts, monkeypatch):
    monkeypatch.setattr(similarity_join, "GROUP", 4)
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set() for i, w in words.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert 1 < len({component[i] for i in range(40, 80)}) < 40


def test_few_unneeded_texts_are_read_again(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "'ta re' AS text")
    wanted = spark.range(0, 20000, 20).selectExpr("id AS doc_id")
    kept = {r.doc_id for r in similarity_join.marked(docs, wanted.unionAll(wanted)).collect()}
    assert kept >= set(range(0, 20000, 20)) and len(kept) < 1050


def _running(ids: list[int], size: list[bytes]) -> list[int]:
    out, at = [], 0
    for x in ids:
        at += len(size[x])
        out.append(at)
    return out


def test_texts_made_to_exhaust_the_stack(spark):
    # Long runs made up for the test.
    rows = [(1, "a@b" + ".c" * 20_000), (2, "-----BEGIN " + "A " * 20_000 + "PRIVATE KEY-----")]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_pseudonyms for r in pseudonyms.with_pseudonyms(made, "k").collect()} == {1: 1, 2: 0}
    assert {r.doc_id: [s.kind for s in r.secrets] for r in secret_scan.with_secrets(made).collect()} == {1: [], 2: ["private_key"]}


def test_short_texts_keep_a_likeness_after_an_edit(spark):
    made = spark.createDataFrame([("one two three four five six seven eight", "one two three four five six other words")], "a string, b string")
    both = fingerprints.with_fingerprints(made, {"a": "x", "b": "y"})
    near = both.select(fingerprints.likeness(*[fingerprints.hashes(both[c]) for c in "xy"])).first()[0]
    assert 0.5 < near < 1
