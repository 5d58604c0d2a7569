"""Runs of repeated words against a plain search, and the texts that remain."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from salesmart.llm.word_runs import CommonExtensions, find_runs, with_runs


def runs_by_hand(words, min_length=12):
    """(start, length, period) of every run, by start, then period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_length, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def some_words(rng):
    n, k = rng.randint(0, 70), rng.choice([1, 2, 3, 9])
    words = [rng.randrange(k) for _ in range(n)]
    if n and rng.random() < 0.6:
        a = rng.randrange(n)
        p = rng.randint(1, n - a)
        words[a:] = [words[a + i % p] for i in range(n - a)]
    return words


def test_agreement_of_all_pairs():
    rng = random.Random(2)
    for _ in range(30):
        words = some_words(rng) + [-1]
        a, b = np.array([(i, j) for i in range(len(words)) for j in range(len(words)) if i != j] or [(0, 0)]).T
        if len(words) < 2:
            continue
        expected = [next(n for n in range(len(words)) if max(i, j) + n >= len(words) or words[i + n] != words[j + n]) for i, j in zip(a, b)]
        assert CommonExtensions(np.array(words)).lengths(a, b).tolist() == expected


@pytest.mark.parametrize("min_length", [5, 12, 30])
def test_runs_of_several_texts(min_length):
    rng = random.Random(min_length)
    for _ in range(300):
        texts = [some_words(rng) for _ in range(rng.randint(1, 5))]
        words = np.array([w for t in texts for w in t], np.int64)
        doc = np.array([i for i, t in enumerate(texts) for _ in t], np.int64)
        start, length, period = find_runs(words, doc, min_length)
        before = np.cumsum([0] + [len(t) for t in texts])
        expected = [(s + before[i], n, q) for i, t in enumerate(texts) for s, n, q in runs_by_hand(t, min_length)]
        assert list(zip(start.tolist(), length.tolist(), period.tolist())) == expected


def test_short_runs_are_refused():
    with pytest.raises(ValueError):
        find_runs(np.array([1, 1, 1]), np.array([0, 0, 0]), 4)


def test_texts_with_runs(spark):
    rng = random.Random(4)
    blank = lambda: rng.choice([" ", "  ", "\t", "\n", " \r\n", "\x0b", "\x0c"])
    texts = [None, "", "  ", "one", "na " * 500, "    " * 12, "long " + "a b c d " * 9000]
    texts += ["".join(f"w{w}{blank()}" for w in some_words(rng)) for _ in range(150)]
    # A repeated row, a missing id, and a column with the name of an added one.
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, "x " * 20, "old"), (3, "one", "old")]
    found = with_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string").repartition(3))
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted(((r["doc_id"], r["text"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()), key=repr)

    expected = []
    for doc_id, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = runs_by_hand(words) if len(words) < 2000 else [(1, 36000, 4)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        expected.append((doc_id, text, runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(expected, key=repr)
    assert with_runs(spark.createDataFrame([], "text string")).count() == 0
