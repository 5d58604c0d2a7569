from __future__ import annotations

import random

from salesmart.llm import decontaminate
from salesmart.llm.decontaminate import CHARS_PER_EDIT, LEAST, Items, align, find_items, without_items


def distance(pattern, text):
    """Plain table of the fewest edits between the pattern and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuvz") for _ in range(rng.randint(2, 9))) for _ in range(n))


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        i = rng.randrange(len(chars))
        chars[i : i + 1] = rng.choice([[], ["#"], [chars[i], "#"]])
    return "".join(chars)


def test_alignment_counts_edits():
    rng = random.Random(3)
    for _ in range(200):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        b = "".join(rng.choice("abc") for _ in range(rng.randint(0, 20)))
        assert align(a, b)[0] == distance(a, b)


def test_finds_items_with_few_edits(spark):
    # Texts made up for the test: items put into other words, some of them edited.
    rng = random.Random(5)
    items = [words(rng, n) for n in (12, 16, 20, 40, 60)]
    docs, planted = [], {}
    for i in range(120):
        item = i % len(items)
        edits = [0, 3, len(items[item]) // CHARS_PER_EDIT * 6 // 10, len(items[item])][i // 5 % 4]
        body = edited(rng, items[item], edits)
        docs.append((i, words(rng, rng.randint(0, 60)) + " " + body.upper() + " " + words(rng, 30)))
        planted[i] = item if edits < len(items[item]) else None
    docs += [(1000, None), (1001, ""), (1002, items[3][150:]), (None, items[0])]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, matches string")
    bench = spark.createDataFrame([*enumerate(items), (7, None), (8, "tiny")], "item_id bigint, text string")
    found = {r.doc_id: r for r in find_items(df, bench).collect()}
    for i, item in planted.items():
        assert [m.item_id for m in found[i].matches] == ([] if item is None else [item]), i
        if item is not None:
            m = found[i].matches[0]
            assert distance(items[item], found[i].text[m.start : m.end].lower()) <= len(items[item]) // 5
    assert [m.item_id for m in found[1002].matches] == [3]
    kept = {r.doc_id for r in without_items(df, bench).collect()}
    assert kept == {i for i, item in planted.items() if item is None} | {1000, 1001}
    assert without_items(df, bench.limit(0)).count() == len(docs)


def test_finds_quotes_wherever_they_begin():
    # Texts made up for the test: parts of items put into other words.
    rng = random.Random(8)
    items = [words(rng, 80)[:n] for n in (LEAST + 15, 140, 151, 240, 390)]
    index = Items(list(range(len(items))), items)
    for k, item in enumerate(items):
        for begin in range(0, len(item) - LEAST - 10 + 1, 5):
            quote = item[begin : begin + LEAST + 10]
            before = words(rng, rng.randint(0, 30)) + " "
            for edits in (0, 5):
                text = before + edited(rng, quote, edits) + " " + words(rng, 20)
                (found,) = index.search([text])[0]
                assert found["item_id"] == k and found["edits"] <= edits + 2
                assert abs(found["start"] - len(before)) <= 12
                assert abs(found["end"] - len(before) - len(quote)) <= 12
        assert index.search([before + item[: LEAST - 20] + " " + words(rng, 20)]) == [[]]


def test_short_items_are_found_as_words(spark, monkeypatch):
    # Items and texts made up for the test; a small block size takes several passes.
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 5)
    bench = spark.createDataFrame(
        [(1, "x = 7"), (2, "Zebra"), (3, "c++"), (4, "  "), (5, "zebra"), (6, "?!"), (7, "zeb")], "item_id int, text string"
    )
    texts = ["a zebra, x = 7", "zebras and 1x = 7", "use C++ or c++x", "zebra", "?!  ", "zeb\u00e9 zeb"]
    found = find_items(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"), bench).collect()
    assert {r.doc_id: sorted((m.item_id, m.start, m.end) for m in r.matches) for r in found} == {
        0: [(1, 9, 14), (2, 2, 7), (5, 2, 7)],
        1: [],
        2: [(3, 4, 7)],
        3: [(2, 0, 5), (5, 0, 5)],
        4: [],
        5: [(7, 5, 8)],
    }
