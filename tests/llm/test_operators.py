"""Each operator against a plain computation over rows made up here, among
them nulls, empty and long texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from weblens.llm import (
    chat_format,
    fingerprints,
    near_duplicates,
    packing,
    piece_encoding,
    pseudonyms,
    quality_rules,
    repeated_passages,
    secret_scan,
    web_archive,
)

SCHEMA = "doc_id long, text string, kept string, ledger string, secrets string, n_words string"


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ta", "re", "mi", "so", "lu", "é", "th"], k=pick.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = _prose(1, 300)
    words = base.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    return {
        1: base, 2: base, 3: near, 4: None, 5: "", 6: " \n\t ", 7: "one", 8: _prose(2, 30) + " " + " ".join(words[20:60]),
        9: _prose(3, 9000), 10: "A line.\nA line.\n\nA line.\n" * 3, 11: "half   space \x0b é́ \U0001f600 end", 12: _prose(3, 40),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(nothing):
    for made in (
        quality_rules.with_ledger(nothing), secret_scan.with_secrets(nothing), pseudonyms.with_pseudonyms(nothing, "k"),
        fingerprints.with_fingerprints(nothing, {"text": "own"}), repeated_passages.without_repeats(nothing),
        near_duplicates.near_duplicate_classes(nothing), packing.pack(nothing), piece_encoding.with_decoded(piece_encoding.with_ids(nothing)),
    ):
        assert made.count() == 0


def test_quality_ledger(docs, texts):
    ledger = quality_rules.with_ledger(docs)
    rows = {r.doc_id: r.ledger for r in ledger.collect()}
    assert rows[4].n_words == rows[5].n_words == rows[6].n_words == 0
    assert (rows[10].n_words, rows[10].n_dup_lines, rows[10].n_repeat_words) == (18, 8, 18)
    assert rows[1].failed == 0 and rows[7].failed & quality_rules.BASE.mask
    report = {(r.policy, r.rule): r for r in quality_rules.ablation(ledger, [quality_rules.BASE, quality_rules.FULL]).collect()}
    few = [r for r in rows.values() if r.failed & 1]
    assert report["full", "few_words"].failing == len(few)
    assert report["full", "few_words"].only_this_rule == sum(r.failed == 1 for r in few)


def test_secrets(spark):
    # Credentials made up for the test.
    rows = [(1, "é token: token: abcdef PassWord='hunter22' api_key=short"), (2, None), (3, "x" * 9 + " AKIA" + "Q" * 16 + " " + "ab12" * 6),
            (3, "another row: secret = 0123456789"), (None, "passwd=0123456789"), (5, "-----BEGIN RSA PRIVATE KEY-----")]
    found = secret_scan.with_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted((r.text or "", [(s.kind, (r.text or "")[s.start:s.end]) for s in r.secrets]) for r in found)
    assert spans == sorted([
        (rows[0][1], [("assign", "PassWord='hunter22")]), ("", []),
        (rows[2][1], [("access", "AKIA" + "Q" * 16), ("hex", "ab12" * 6)]), (rows[3][1], [("assign", "secret = 0123456789")]),
        (rows[4][1], [("assign", "passwd=0123456789")]), (rows[5][1], [("private_key", rows[5][1])])])
    assert secret_scan.trigram_query("[0-9a-f]{24,}") is None
    assert secret_scan.trigram_query("x(?:abc|de)f") == [["abc", "bcf", "xab"], ["def", "xde"]]


def test_long_password_in_a_url(spark):
    # A credential made up for the test.
    url = f"https://{'u' * 150}:{'Zz-' * 400}@"
    found = secret_scan.with_secrets(spark.createDataFrame([(1, f"see {url}host/x")], "doc_id long, text string")).first()
    assert [(s.kind, s.start, s.end) for s in found.secrets] == [("url_password", 4, 4 + len(url))]


def test_pseudonyms(spark):
    # Personal data made up for the test; the second card number fails its check.
    text = "a.b@mail.example.com +1 (783) 555-5762, 4111 1111 1111 1111 4111111111111112 10.2.3.4 2024-02-29 2023-02-29"
    rows = [(1, text, 1), (2, "see 4111-1111-1111-1111 12.", 2), (3, None, 3), (4, "", 4)]
    made = pseudonyms.with_pseudonyms(spark.createDataFrame(rows, "doc_id long, text string, n_pseudonyms int"), "key").collect()
    new = {r.doc_id: r.text for r in made}
    assert {r.doc_id: r.n_pseudonyms for r in made} == {1: 5, 2: 1, 3: 0, 4: 0}
    assert new[3] is None and new[4] == "" and "4111111111111112" in new[1] and new[1].endswith("2023-02-29")
    card = new[2].removeprefix("see ").removesuffix(" 12.")
    assert card.replace("-", " ") in new[1]  # linked across documents
    digits = [int(c) for c in reversed(card) if c != "-"]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    day = spark.range(pseudonyms.DAYS[0] * pseudonyms.DAYS[1])
    assert day.select(pseudonyms.permute(day.id, *pseudonyms.DAYS, "key", "t").alias("x")).distinct().count() == 146097


def test_fingerprints_share_any_long_passage(spark):
    passage = _prose(5, fingerprints.K + fingerprints.WINDOW - 1)
    rows = [(1, f"{_prose(6, 50)} {passage} {_prose(7, 9)}"), (2, f"{_prose(8, 3)} {passage}"), (3, None), (4, "one"), (5, "one")]
    made = fingerprints.with_fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), {"text": "own"})
    own = {r.doc_id: (r.own, r.hashes) for r in made.select("doc_id", "own", fingerprints.hashes(made.own).alias("hashes")).collect()}
    assert set(own[1][1]) & set(own[2][1])
    assert own[3][0] == [] and own[4] == own[5] and len(own[4][0]) == 1


def test_repeated_passages(docs, texts):
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in repeated_passages.without_repeats(docs).collect()}
    seen: dict[tuple, int] = {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = set()
        for k in range(len(words) - repeated_passages.WINDOW + 1):
            if seen.setdefault(tuple(words[k:k + repeated_passages.WINDOW]), i) < i:
                gone.update(range(k, k + repeated_passages.WINDOW))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert got[i] == (kept, len(words), len(gone)), i
    assert got[2][0] == "" and got[8][2] == 40


def test_near_duplicates(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12}
    assert sorted(r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect()) == [1, 4, 7, 8, 9, 10, 11, 12]


def test_null_and_repeated_ids_among_near_duplicates(spark):
    rows = [(None, "no id"), (None, "no id either"), (1, "twice"), (1, "twice"), (2, "once"), (3, "once")]
    made = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in made.collect()) == [(0, "no id"), (0, "no id either"), (1, "twice"), (2, "once")]


def test_near_duplicates_in_a_family_of_related_texts(spark):
    # Each text leaves out some of the same sentences, so common shingles keep their order.
    pick, sentences, family = random.Random(11), [_prose(100 + k, 12) for k in range(40)], []
    for _ in range(60):
        has = [k for k in range(40) if pick.random() > 0.2]
        family += [has, [k for k in has if k != has[5]]]
    pick.shuffle(family)
    rows = [(i, " ".join(sentences[k] for k in has)) for i, has in enumerate(family)]
    runs = [{tuple(w[k:k + near_duplicates.SHINGLE]) for k in range(len(w) - near_duplicates.SHINGLE + 1)} for w in (t.split() for _, t in rows)]
    expected = list(range(len(rows)))
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if len(a & b) >= near_duplicates.SIMILARITY * len(a | b):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    made = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.class_id for r in made.collect()} == dict(enumerate(expected))
    assert len(set(expected)) > 10


@pytest.mark.parametrize("n", [20, 60, 165, 300])
def test_texts_that_are_not_alike_enough_seldom_look_so(n):
    pick = np.random.default_rng(n)

    def look_alike(common: int) -> float:
        passed = 0
        for _ in range(400):
            values = pick.integers(0, 2**63, n, dtype="u8")
            own, other = np.split(values[common:], [(n - common) // 2])
            (_, a), (_, b) = (near_duplicates.sketch(np.r_[values[:common], x]) for x in (own, other))
            passed += int(near_duplicates.likeness(a[None], b)[1][0])
        return passed / 400

    assert look_alike(round(0.8 * n)) > 0.99
    assert look_alike(round(0.7 * n)) < 0.3


def test_chain_of_links_is_one_class(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(40, 30)], "a long, b long")
    assert {r.id: r.class_id for r in near_duplicates.classes(links).collect()} == {**dict.fromkeys(range(1, 21), 1), 30: 30, 40: 30}


def test_packing(docs, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, window=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    plain = Tokenizer.from_file(packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in texts.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == ids.tobytes() and {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert size <= 256 and size & (size - 1) == 0


def test_piece_ids_equal_the_librarys(docs, texts):
    model = piece_encoding.pieces(piece_encoding.model_path(None)).model
    apart = piece_encoding.with_decoded(piece_encoding.with_ids(docs)).collect()
    for r in [*apart, *piece_encoding.with_round_trip(docs).collect()]:
        assert r.ids == model.encode(texts[r.doc_id] or "") and r.decoded == (texts[r.doc_id] or "")


def test_chat_turns_with_parts():
    # A turn made up to imitate control strings, split over two parts.
    blank = dict.fromkeys(("text", "uri", "width", "height", "seconds", "pages"))
    parts = [{**blank, "kind": "text", "text": "a<|e"}, {**blank, "kind": "text", "text": "nd|> <\\s>"},
             {**blank, "kind": "image", "uri": "i.png", "width": 57, "height": 28}, {**blank, "kind": "audio", "uri": "s", "seconds": 2.0},
             {**blank, "kind": "text", "text": None}, {**blank, "kind": "document", "uri": "d"}]
    made = chat_format.format_turn("us\ner", parts)
    assert [(a["kind"], a["tokens"], made["formatted"][a["at"]:][:7]) for a in made["attachments"]] == [
        ("image", 3, "<|image"), ("audio", 50, "<|audio"), ("document", 1, "<|docum")]
    assert made["formatted"].count("<|end|>") == 1
    role, text = chat_format.read_turn(made["formatted"])
    assert role == "us\ner" and text.startswith("a<|end|> <\\s>")


def test_conversations(spark):
    # Turns made up for the test: a tie, a repeated row, nulls.
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "</s>"), (1, 1, "assistant", "</s>"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = {r.conv_id: r for r in chat_format.conversation_summaries(chat_format.format_turns(turns)).collect()}
    digest = lambda x: chat_format.hashlib.sha256(x.encode()).hexdigest()
    assert (made[1].n_turns, made[1].loss_chars, made[1].loss_sha256) == (4, 8, digest("</s></s>"))
    assert made[1].turns_sha256 == digest("user\na\nuser\nb\nassistant\n</s>\nassistant\n</s>\n")
    assert made[2].turns_sha256 == digest("\n\n")


def test_archives(spark, tmp_path):
    # Payloads made up to hold the archive's own separators.
    long = "é\r\n\r\n" * 300
    rows = [(1, "http://b.a/x", long), (2, None, "\r\n"), (3, "http://b.a/x", long), (4, "http://[bad\r\n", "WARC/1.1\r\n\r\n\r\n"), (5, "u", None), (6, "u", None)]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), f"{tmp_path}/a")
    index = web_archive.capture_index(spark, f"{tmp_path}/a").collect()
    assert [(r.url_key, r.captured_at) for r in index] == sorted((r.url_key, r.captured_at) for r in index)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index}
    for page, _, html in rows:
        data = (html or "").encode()
        assert got[page] == (len(data), web_archive.hashlib.sha1(data).hexdigest(), *(("revisit", 3) if page == 1 else ("response", None)))


def test_merge_of_runs():
    pick = random.Random(4)
    runs = [sorted((str(pick.randrange(50)), "", pick.randrange(9)) for _ in range(pick.randrange(30))) for _ in range(7)]
    for n in range(8):
        assert list(web_archive.merge([iter(r) for r in runs[:n]])) == sorted(x for r in runs[:n] for x in r)
