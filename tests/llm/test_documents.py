"""Operators over documents against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import string
import re

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash

from salesmart.llm.fingerprints import containment, distinct_shingles, merged, resemblance, with_fingerprint
from salesmart.llm.language_id import identify_language, learn_languages, with_known_language
from salesmart.llm.personal_data import KINDS, examples, find_personal_data, luhn, trained
from salesmart.llm.piece_tokens import encode_and_decode
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.simhash import covering_masks, near_duplicate_groups, one_per_group
from salesmart.llm.token_files import read_token_files, write_token_files
from salesmart.llm.tool_calls import call_levels, link_tool_calls

SCHEMA = "doc_id bigint, text string, simhash string"
ODD = [None, "", " ", "\n\n", "  a  b ", "é é ß İ", "漢字かな交じり文" * 30, "😀 <s> </s> <|endoftext|> <|ENDOFTEXT|>", "x" * 5000, "ab " * 3000]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = ODD + [prose(i, 20 + 9 * i) for i in range(25)]
    texts += [prose(5, 60) + prose(3, 40), prose(24, 200)[:900], prose(24, 236), prose(24, 236)]
    return [(3 * i, t, "x") for i, t in enumerate(texts)] + [(None, prose(24, 236), None), (0, prose(1, 50), None)]


def test_pieces_equal_the_library(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    found = encode_and_decode(spark.createDataFrame(rows, SCHEMA), path).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = lib.encode(r.text or "")
        assert (r.piece_ids, r.piece_text) == (ids, lib.decode(ids))


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_equal_the_library(spark, rows, scratch, encoding):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    lib = tokenizers.Tokenizer.from_file(path)
    unique = [r for r in rows if r[0] and r[0] > 0]
    docs = spark.createDataFrame(unique, SCHEMA).repartition(3)
    write_token_files(docs, path, scratch + "/tokens", end_id=1, files=4, encoding=encoding)
    start = 0
    for r, (doc_id, text, _) in zip(read_token_files(spark, scratch + "/tokens").orderBy("doc_id").collect(), unique, strict=True):
        ids = lib.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(r) == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_repeated_strings_are_cut(spark, rows):
    data = [(r[1] or "").encode() for r in rows]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    expected = []
    for (doc_id, _, _), d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = len(re.findall("1+", "".join(map(str, gone.astype(int)))))
        expected.append((doc_id, len(d), int(gone.sum()), spans, np.frombuffer(d, np.uint8)[~gone].tobytes()))
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(repr, expected)) == sorted(repr((*r[:4], bytes(r[4]))) for r in found)


def test_masks_leave_out_any_four_bits():
    rng, masks = random.Random(4), covering_masks(4)
    for _ in range(20_000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not bits & m for m in masks)


def test_close_fingerprints_are_grouped(spark, rows):
    base = prose(50, 400).split()
    near = [(1000 + i, " ".join([*base[:i], "new", *base[i + 1 :]]).upper(), None) for i in range(60)]
    rows = [r for r in rows if r[0]] + near
    prints = {}
    for doc_id, text, _ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        counts = [sum(xxhash.xxh64_intdigest(s, 42) >> b & 1 for s in shingles) for b in range(64)]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * counts[b] > len(shingles))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    docs = spark.createDataFrame(rows, SCHEMA)
    found = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.simhash % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert {r.doc_id for r in one_per_group(docs).collect()} == set(group.values())


def test_fingerprints_estimate_what_texts_share(spark):
    parts = [prose(i, 700) for i in range(3)]
    texts = [("a", parts[0] + " " + parts[1], parts[1] + " " + parts[2]), ("b", parts[0], parts[0]), ("c", None, " "), ("d", "one two", "one three")]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(texts, "k string, a string, b string"), "a", "x"), "b", "y")
    found = df.select("k", resemblance("x", "y"), containment("x", "y"), distinct_shingles("x"), distinct_shingles(merged("x", "y")), "x", "y")
    got = {r[0]: r for r in found.collect()}
    assert got["a"][1] == pytest.approx(1 / 3, abs=0.15) and got["a"][2] == pytest.approx(0.5, abs=0.2)
    assert got["a"][3] == pytest.approx(1400, rel=0.3) and got["a"][4] == pytest.approx(2100, rel=0.3)
    assert got["b"][1:3] == (1.0, 1.0) and got["b"].x == got["b"].y
    assert got["c"][1:4] == (1.0, 1.0, 0.0) and got["d"][1:4] == (0.0, 0.0, 1.0)


def test_languages_are_told_by_compression(spark):
    letters = {"xx": "abcdefgh", "yy": "ijklmnop"}
    texts = []
    for i in range(120):
        lang, rng = ("xx", "yy")[i % 2], random.Random(i)
        words = ["".join(random.Random(w).choices(letters[lang], k=5)) for w in rng.choices(range(50), k=80)]
        texts.append((i, " ".join(words), lang))
    docs = spark.createDataFrame([*texts, (200, None, "xx"), (201, "12 -", None)], "doc_id bigint, text string, lang string")
    known = learn_languages(docs.where("doc_id < 60"))
    found = {r.doc_id: r for r in identify_language(docs, known).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in texts)
    assert (found[200].lang_pred, found[201].lang_pred, found[201].lang_margin) == ("und", "und", 0.0)
    assert with_known_language(docs, known).count() == 120
    # Number signs are no letters, and half a text in either language is too close to call.
    mixed = [(1, "½ ² Ⅷ 12"), (2, texts[70][1] + " " + texts[71][1]), (3, texts[70][1])]
    told = identify_language(spark.createDataFrame(mixed, "doc_id bigint, text string"), known, least_margin=0.2).collect()
    assert {r.doc_id: r.lang_pred for r in told} == {1: "und", 2: "und", 3: "xx"}
    assert learn_languages(docs.limit(0)) == {}


def test_a_language_of_copies_is_learned(spark):
    # Texts made up for the test: one notice many times over, and a few others.
    others = [(prose(i, 30), "xx") for i in range(5)]
    rows = spark.range(20_000).selectExpr("'a notice that is everywhere' AS text", "'xx' AS lang")
    known = learn_languages(rows.unionByName(spark.createDataFrame(others, "text string, lang string")))
    assert all(text.encode() in known["xx"] for text, _ in others)


def test_short_texts_of_unknown_languages_go(spark):
    # Sentences made up for the test.
    known = {
        "en": b"yesterday evening we walked along the shore and talked about how the town has changed over the last years then it began to rain",
        "de": "gestern abend gingen wir lange am ufer entlang und sprachen darüber wie sich die stadt verändert hat dann begann es zu regnen".encode(),
    }
    clean = ["We talked about the rain.", "The town", "Dann gingen wir entlang.", "We walked along the shore. " * 20]
    unknown = ["Вчера вечером мы долго гуляли по набережной.", "昨日は天気がよかったので、公園へ行きました。", "Вчера мы гуляли. " * 30, "12 -", None]
    docs = spark.createDataFrame([*enumerate(clean + unknown)], "doc_id bigint, text string")
    assert {r.doc_id for r in with_known_language(docs, known).collect()} == set(range(len(clean)))
    assert with_known_language(docs, {}).count() == 0


def test_languages_take_one_python_process_a_task(spark):
    docs = spark.createDataFrame([(1, "some words", "kept")], "lang_pred bigint, text string, `a.b` string")
    known = with_known_language(docs, {"xx": b"some words of a language"})
    assert known._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert known.schema == docs.schema and known.collect() == docs.collect()


def test_personal_data(spark):
    # People, numbers and addresses made up for the test.
    card = next(n for n in map(str, range(4000_0000_0000_0000, 4000_0000_0000_0100)) if luhn(n))
    text = f"Mail a.b@mail.example.com or 1.2.3.4 and 1.2.3.999, card {card}, +1 (555) 010-2030, call (310) 555-0142 now."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "order 2024-01-15 of 12 items")], "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end], s.by_pattern) for s in r.personal_data] for r in find_personal_data(docs).collect()}
    assert found == {
        1: [
            ("email", "a.b@mail.example.com", True),
            ("ip", "1.2.3.4", True),
            ("card", card, True),
            ("phone", "+1 (555) 010-2030", True),
            ("phone", "(310) 555-0142", False),
        ],
        2: [],
        3: [],
    }


def test_secrets_accounts_and_addresses(spark):
    # Secrets, accounts and addresses made up for the test; the second text only looks like them.
    rng = random.Random(3)
    key, issued = "".join(rng.choices("0123456789abcdef", k=40)), "ghp_" + "".join(rng.choices(string.ascii_letters + string.digits, k=36))
    held = [
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("iban", "BE68 5390 0754 7034"),
        ("secret", key),
        ("secret", issued),
        ("secret", "hunter2024"),
        ("address", "221 Baker Street"),
        ("address", "Bergstraße 7"),
        ("address", "12 rue de Rivoli"),
        ("address", "Calle Mayor 15"),
    ]
    text = (
        f'Pay to {held[0][1]} or {held[1][1]} IS ok. token = "{key}" then {issued} and my password is hunter2024. '
        "She lives at 221 Baker Street, he in Bergstraße 7, they at 12 rue de Rivoli or Calle Mayor 15."
    )
    other = f"DE88 3704 0044 0532 0130 00, commit {key}, password: required, annual-report-final-2023. In 2019 Wall Street fell."
    docs = spark.createDataFrame([(1, text), (2, other)], "doc_id bigint, text string")
    rows = {r.doc_id: r.personal_data for r in find_personal_data(docs).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in rows[1]] == held
    assert rows[2] == []


def test_judged_candidates_are_right_on_unseen_examples():
    trees, thresholds = trained()
    x, y = examples(4000, seed=9)
    yes = trees.score(x) >= thresholds[x[:, : len(KINDS)].argmax(axis=1)]
    assert y[yes].mean() > 0.98
    assert yes[y > 0].mean() > 0.95


def test_calls_come_after_all_that_they_use(spark):
    rng = random.Random(6)
    uses = {i: sorted(rng.sample(range(i), min(i, rng.choice([0, 1, 1, 2, 3])))) for i in range(60)}
    level = {}
    for i, used in uses.items():
        level[i] = 1 + max((level[j] for j in used), default=-1)
    rows = [(1, str(i), [str(j) for j in used]) for i, used in uses.items()] + [(1, "a", ["b", "0"]), (1, "b", ["a"]), (1, "c", ["b"]), (2, "0", None)]
    found = call_levels(spark.createDataFrame(rows, "conv_id int, call_id string, after array<string>")).collect()
    expected = {(1, str(i)): n for i, n in level.items()} | {(1, "a"): None, (1, "b"): None, (1, "c"): None, (2, "0"): 0}
    assert {(r.conv_id, r.call_id): r.level for r in found} == expected


def test_tool_calls_are_linked(spark):
    # Calls and results made up for the test.
    tools = {"add": {"a": ("integer", True), "b": ("integer", False)}}
    calls = [(1, "c0", 0, "add", '{"b":2, "a":1}', None)]
    calls += [(1, f"c{i}", i, "add", '{"a":1}', [f"c{i - 1}", "c0", "gone"]) for i in range(1, 40)]
    calls += [(2, "p", 1, "add", '{"a":"x","z":1}', ["q"]), (2, "q", 2, "sub", "{}", ["p"]), (2, None, 3, "add", "no", None), (3, "d", 1, "add", '{"a":1}', None), (3, "d", 2, "add", '{"a":2}', None)]
    results = [(1, "c0", 1, "3"), (1, "c0", 2, "4"), (2, "p", 2, None), (9, "lost", 1, "r")]
    schema = "conv_id bigint, call_id string, turn bigint, name string, arguments string, after array<string>"
    df = link_tool_calls(spark.createDataFrame(calls, schema), spark.createDataFrame(results, "conv_id bigint, call_id string, turn bigint, content string"), tools)
    found = {(r.conv_id, r.call_id, r.turn): r for r in df.collect()}
    assert len(found) == len(calls) + 1
    assert [found[1, f"c{i}", i].level for i in range(40)] == list(range(40))
    assert found[1, "c0", 0].message == '{"arguments":{"a":1,"b":2},"id":"c0","name":"add","result":"3"}'
    assert found[2, "p", 1].errors == ["unexpected z", "a is no integer"] and found[2, "p", 1].level is None
    status = {k: r.status for k, r in found.items() if k[0] != 1}
    assert status == {(2, "p", 1): "invalid", (2, "q", 2): "invalid", (2, None, 3): "invalid", (3, "d", 1): "repeated", (3, "d", 2): "repeated", (9, "lost", 1): "orphan"}
    assert (found[1, "c0", 0].status, found[1, "c1", 1].status) == ("linked", "unanswered")


def test_known_languages_are_told_by_compression(spark):
    # Letters made up for the test: one sample holds less than half of the text, but word for
    # word; the other holds all its letter groups, but no word.
    text = " ".join("".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=9)) for i in range(60))
    groups = [text[i : i + 3] for i in range(len(text) - 2)]
    random.Random(1).shuffle(groups)
    known = {"xx": text[: len(text) * 2 // 5].encode(), "yy": "".join(groups).encode()}
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert identify_language(docs, known).first().lang_pred == "xx"
    assert with_known_language(docs, known).count() == 0
    assert with_known_language(docs, {"yy": known["yy"]}).count() == 1
