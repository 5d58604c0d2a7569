"""Every corpus operator on empty tables and clashing columns, patterns against plain
expressions, and the whole pipeline. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

import corpus_pipeline
from salesmart.llm.decontaminate import find_items, without_items
from salesmart.llm.fingerprints import with_fingerprint
from salesmart.llm.language_id import identify_language, with_known_language
from salesmart.llm.personal_data import find_personal_data, luhn, pattern_spans
from salesmart.llm.piece_tokens import encode_and_decode
from salesmart.llm.repeats import remove_repeats
from salesmart.llm.simhash import near_duplicate_groups, one_per_group
from salesmart.llm.token_files import read_token_files, write_token_files
from salesmart.llm.tool_calls import link_tool_calls

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ITEMS = "item_id bigint, text string"

# name -> function of documents; each adds or replaces the columns named here.
OPERATORS = {
    "fingerprint": lambda docs: with_fingerprint(docs),
    "kept n_bytes": lambda docs: remove_repeats(docs),
    "personal_data": lambda docs: find_personal_data(docs),
    "piece_ids piece_text": lambda docs: encode_and_decode(docs, PIECES),
    "simhash component_id": lambda docs: near_duplicate_groups(docs),
    "lang_pred lang_margin": lambda docs: identify_language(docs, {"xx": b"some words of a language"}),
    "matches": lambda docs: find_items(docs, docs.sparkSession.createDataFrame([(1, "a benchmark item of some length")], ITEMS)),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, added):
    clashing = "".join(f", {name} string" for name in added.split())
    schema = f"doc_id bigint, text string{clashing}"
    docs = spark.createDataFrame([(1, "some words here", *["old"] * len(added.split())), (2, None, *[None] * len(added.split()))], schema)
    found = OPERATORS[added](docs)
    assert set(added.split()) <= set(found.columns) and len(set(found.columns)) == len(found.columns)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert set(rows) == {1, 2}
    assert all(rows[1][name] != "old" for name in added.split())
    assert OPERATORS[added](docs.limit(0)).count() == 0


def test_filters_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert with_known_language(docs, {}).count() == 0
    assert one_per_group(docs).count() == 0
    assert without_items(docs, spark.createDataFrame([], ITEMS)).count() == 0


def test_token_files_of_an_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), WORDS, f"{scratch}/tokens", end_id=1)
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0


def test_no_tool_calls(spark):
    calls = spark.createDataFrame([], "conv_id bigint, call_id string, turn bigint, name string, arguments string, after array<string>")
    results = spark.createDataFrame([], "conv_id bigint, call_id string, turn bigint, content string")
    assert link_tool_calls(calls, results, {}).count() == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(k, *m.span()) for k, (form, right) in enumerate(checks) for m in re.finditer(form, text) if right(m)]


def test_patterns_equal_plain_expressions():
    rng = random.Random(9)
    alphabets = ("a@.", "a@.-+ é", "12.", "0123456789 -", "0123456789", "+1 ().-", "a@.1+- \n")
    for _ in range(40_000):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 40)))
        assert pattern_spans(text) == plain_spans(text), text


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, scratch):
    vocabulary = {lang: [f"{a}{b}{c}" for a in letters for b in letters for c in letters]
                  for lang, letters in {"xx": ("ba", "do", "ki", "lu", "me"), "yy": ("thr", "sch", "opf", "ung", "eit")}.items()}

    def prose(seed, lang, n=120):
        return " ".join(random.Random(seed).choices(vocabulary[lang], k=n))

    item = prose(999, "xx", 25)
    shared = "a line that two documents share"
    docs = [(i, prose(i, ("xx", "yy")[i % 2]), ("xx", "yy")[i % 2]) for i in range(40)]
    docs += [
        (100, docs[3][1], "yy"),
        (101, prose(101, "xx") + " " + item + " " + prose(102, "xx"), "xx"),
        (102, prose(103, "xx") + "\n" + shared, "xx"),
        (103, prose(104, "xx") + "\n" + shared, "xx"),
        (104, None, None),
        (105, "12 34", None),
    ]
    spark.createDataFrame(
        [(i, t, lang, None if t is None else len(t)) for i, t, lang in docs], "doc_id bigint, text string, lang string, n_chars bigint"
    ).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], ITEMS).write.parquet(f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    # A copy of one line is left without text by the line stage; nothing else is that empty.
    assert set(found) == {*range(40), 100, 102, 103}
    assert (found[100]["text"], found[100]["n_chars"], found[100]["piece_ids"]) == ("", 0, [])
    assert shared in found[102]["text"] and shared not in found[103]["text"]
    assert found[103]["n_chars"] == len(found[103]["text"])
    assert found[0]["piece_text"] == found[0]["text"]
