"""Operators and stages against plain scans of texts put together at random."""

from __future__ import annotations

import random
import re
from itertools import combinations

import ahocorasick
import pytest

import corpus_pipeline
from weblens.llm import fingerprints, piece_encoding, pseudonyms, quality_rules, secret_scan, web_archive

# Fragments made up for the tests: credentials, parts of them, and text around them.
SECRET_PARTS = ["token", "PassWord", "api_key", "apikey", "secret", '"', "'", " ", " ", "=", ":", "\n", "é", "AKIA", "Q" * 16, "ab12" * 6, "0f" * 13,
                "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "ghp_", "x" * 36, "xoxb-", "1234567890", "AIza", "Z" * 35, "sk_live_", "eyJ", "a" * 8, ".",
                "https://", "user", "@", "hunter22", "\U0001f600", "/", f"eyJ{'b' * 9}.eyJ{'c' * 9}."]


def _secrets(text: str) -> list[tuple[int, int, str, int]]:
    found = []
    for rank, rule in enumerate(secret_scan.RULES):
        for m in re.finditer(rule.pattern, text, re.ASCII):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), rank, rule.kind, m.end()))
    return sorted(found)


def test_secret_index_finds_what_scanning_every_text_finds(spark):
    pick = random.Random(21)
    rows = [(i * 37, "".join(pick.choices(SECRET_PARTS, k=pick.randint(1, 40)))) for i in range(3000)]
    made = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.secrets] for r in made}
    expected = {i: [(start, kind, end) for start, _, kind, end in _secrets(text)] for i, text in rows}
    assert got == expected
    assert {kind for spans in expected.values() for _, kind, _ in spans} == {r.kind for r in secret_scan.RULES}


def test_quality_measures(spark):
    pick = random.Random(22)
    parts = ["a", "b", "Cd", "é", "#", "<|>", " ", " ", " ", "\n", "\n", "\t", "\x0b", "\xa0", " "]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 120))) for _ in range(500)]
    made = quality_rules.with_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in made:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        lines = [x for x in r.text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [words[k:k + 3] for k in range(len(words) - 2)]
        repeated = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text)), sum(x in lines[:k] for k, x in enumerate(lines)), len(repeated))
        assert tuple(r.ledger)[:5] == expected, r.text


@pytest.mark.parametrize("digits", [1, 2, 3, 4])
def test_pseudonyms_of_digits_are_one_to_one(spark, digits):
    every = [f"{x:0{digits}}" for x in range(10**digits)]
    numbers = spark.createDataFrame([(x,) for x in every], "x string")
    made = {r.x: r.y for r in numbers.select("x", pseudonyms.permute_digits(numbers.x, "key", "t", 4).alias("y")).collect()}
    assert sorted(made.values()) == every and made != dict(zip(every, every))


def test_pseudonyms_replace_all_values_and_nothing_else(spark):
    # Personal data made up for the test.
    pick = random.Random(23)
    octets = lambda: ".".join(str(pick.randrange(256)) for _ in range(4))
    day = lambda: f"{pick.randrange(1800, 2200)}-{pick.randint(1, 12):02}-{pick.randint(1, 28):02}"
    makers = {r"\d+(?:\.\d+){3}": octets, r"\d{4}-\d\d-\d\d": day, r"u[0-9a-f]{16}@example\.org": lambda: f"n{pick.randrange(99)}@mail.example.com"}
    rows, kinds = [], []
    for i in range(400):
        shapes = pick.choices(list(makers), k=4)
        kinds.append(shapes)
        rows.append((i, [makers[x]() for x in shapes]))
    docs = spark.createDataFrame([(i, "é: " + ", ".join(values) + " end") for i, values in rows], "doc_id long, text string")
    new: dict[str, str] = {}
    for r in pseudonyms.with_pseudonyms(docs, "key").collect():
        assert r.text.startswith("é: ") and r.text.endswith(" end")
        values = r.text[3:-4].split(", ")
        for shape, old, value in zip(kinds[r.doc_id], rows[r.doc_id][1], values, strict=True):
            assert re.fullmatch(shape, value)
            assert new.setdefault(old, value) == value  # equal values stay linked
    assert len(set(new.values())) == len(new)


def test_fingerprints_keep_the_smallest_hash_of_every_window(spark):
    pick = random.Random(24)
    texts = [" ".join(pick.choices("abcdefgh", k=n)) for n in range(0, 120, 7)]
    made = fingerprints.with_fingerprints(spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(99, texts[-1])], "doc_id long, text string"), {"text": "own"})
    own = {r.doc_id: r.h for r in made.select("doc_id", fingerprints.hashes(made.own).alias("h")).collect()}
    assert own[99] == own[len(texts) - 1]
    for i, text in enumerate(texts):
        n_windows = len(text.split()) - fingerprints.K - fingerprints.WINDOW + 2
        assert len(own[i]) >= n_windows / fingerprints.WINDOW  # one value at least for each stretch of WINDOW k-grams


def test_best_path_is_the_best_of_all_splits():
    pick = random.Random(25)
    texts = [*"abc", "ab", "bc", "ca", "abc", "bca", "aab", "cc"]
    search = piece_encoding.Pieces.__new__(piece_encoding.Pieces)
    search.score = {i: -pick.uniform(1, 9) for i in range(len(texts))}
    search.automaton = ahocorasick.Automaton()
    for i, x in enumerate(texts):
        search.automaton.add_word(x, (i, len(x)))
    search.automaton.make_automaton()
    for _ in range(200):
        word = "".join(pick.choices("abc", k=pick.randint(1, 9)))
        splits = ([word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)))] for n in range(len(word)) for cuts in combinations(range(1, len(word)), n))
        best = max((x for x in splits if all(p in texts for p in x)), key=lambda x: sum(search.score[texts.index(p)] for p in x))
        last, found, at = [-1] * (len(word) + 1), [], len(word)
        search.best_path(word, last)
        while at:
            found.insert(0, texts[last[at]])
            at -= len(found[0])
        assert found == best


def test_index_entries_lead_to_their_records(spark, tmp_path):
    # Pages made up to hold the archive's own separators.
    pages = [(i, f"http://h{i % 3}.example/{i}", f"é{i}\r\n\r\n" * (i * 40 % 500)) for i in range(12)]
    folder = f"{tmp_path}/archives"
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 5)  # several archives
    try:
        web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    index = web_archive.capture_index(spark, folder).collect()
    assert len({(r.archive, r.position) for r in index}) == len(pages) and len({r.archive for r in index}) > 1
    for r in index[:5]:
        (record,) = web_archive.read_record(spark, folder, r.archive, r.position).collect()
        assert bytes(record.payload).decode() == pages[r.page_id][2]
        assert record.headers["WARC-Target-URI"] == pages[r.page_id][1]


@pytest.fixture(scope="module")
def corpus(spark):
    pick = random.Random(26)
    prose = lambda n: " ".join("".join(pick.choices(["ta", "re", "mi", "so", "lu"], k=4)) for _ in range(n))
    passage = prose(60)
    # The address is made up for the test.
    rows = [(1, f"{prose(80)}\n{passage}"), (2, f"{passage} {prose(80)}"), (3, f"{prose(70)} jo@mail.example.com"), (4, "short"), (5, None), (6, "")]
    names = ["ledger", "kept", "n_words", "n_removed", "n_pseudonyms", "dotted.name"]
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"`{c}` string" for c in names)
    return spark.createDataFrame([(i, t, len(t or ""), *[f"{c}{i}" for c in names]) for i, t in rows], schema)


def _rows(stage, spark, corpus) -> dict:
    made = stage(spark, corpus, "")
    assert made.columns == corpus.columns
    found = {r.doc_id: r for r in made.collect()}
    assert all(r[c] == f"{c}{i}" for i, r in found.items() for c in corpus.columns[3:])
    return found


def test_quality_stage(spark, corpus):
    assert sorted(_rows(corpus_pipeline.quality, spark, corpus)) == [1, 2, 3]


def test_repeats_stage(spark, corpus):
    before, after = {r.doc_id: r for r in corpus.collect()}, _rows(corpus_pipeline.repeats, spark, corpus)
    assert all(after[i].text == before[i].text for i in (1, 3, 4, 5, 6))
    assert after[2].text.split() == before[2].text.split()[60:] and after[2].n_chars == len(after[2].text)


def test_private_data_stage(spark, corpus):
    before, after = {r.doc_id: r for r in corpus.collect()}, _rows(corpus_pipeline.private_data, spark, corpus)
    assert all(after[i].text == before[i].text for i in (1, 2, 4, 5, 6))
    assert "jo@" not in after[3].text and after[3].text.endswith("@example.org") and after[3].n_chars == len(after[3].text)


def test_sequences_stage(spark, corpus):
    pieces = corpus_pipeline.sequences(spark, corpus, "").collect()
    assert {r.doc_id for r in pieces} == {1, 2, 3, 4, 5, 6}
    assert all(sum(r.length for r in pieces if r.doc_id == i) == next(r.doc_tokens for r in pieces if r.doc_id == i) for i in range(1, 7))
