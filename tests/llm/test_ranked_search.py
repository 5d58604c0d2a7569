"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from salesmart.llm import ranked_search
from salesmart.llm.jobs import benchmark_neighbours
from salesmart.llm.ranked_search import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def by_hand(docs, items, k):
    """Rows (item_id, rank, doc_id, score) for (doc_id, text) and (item_id, text) rows."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(c.total() for _, c in counted)
    held_in = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            score = 0
            m = 75 + (25 * c.total() * n_docs) // max(1, n_terms)
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_in[t] + 1)))
                score += weight * ((10**9 * c[t]) // (1000 * c[t] + 12 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1):
            out.append((item_id, rank, doc_id, -score))
    return out


def ranked(spark, docs, items, k, owners=3):
    found = search(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
        spark.createDataFrame(items, "item_id int, text string"),
        k,
        owners,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.mark.parametrize("owners", [1, 4])
def test_scores_and_ranks(spark, monkeypatch, owners):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(ranked_search, "BUNDLE_ITEMS", 5)
    rng = random.Random(owners)
    words = ["the", "The", "a", "É", "é", "x1", "日本", "don't", "blue;green"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randint(0, 40))) for i in range(120)]
    # Repeated texts tie; a text without terms, none at all, a long one and rows without an id.
    docs += [(900 - i, "the w1 w2") for i in range(30)]
    docs += [(500, None), (501, ""), (502, "!?"), (503, text(5000)), (None, "w3 w4 w5 w6 w7"), (7, "w3 again")]
    items = [(i, text(rng.randint(1, 12))) for i in range(9)] + [(20, None), (21, "..."), (22, "unheard"), (None, "w5 w6")]
    assert ranked(spark, docs, items, 4, owners) == sorted(by_hand(docs, items, 4), key=repr)
    # An equal item row changes nothing.
    assert ranked(spark, docs, items + [items[0]], 4, owners) == sorted(by_hand(docs, items, 4), key=repr)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "word")], 3) == []
    assert ranked(spark, [(1, "word")], [], 3) == []


def test_job_over_stored_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()
    found = sorted(map(tuple, benchmark_neighbours(spark, small_dir).collect()), key=repr)
    assert found == sorted(by_hand(docs, items, 20), key=repr)
