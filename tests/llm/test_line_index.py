from __future__ import annotations

import re

import numpy as np
import pytest

from salesmart.llm.cuckoo import CuckooFilter
from salesmart.llm.line_index import LineIndex

# Lines made up for the test.
A, B, C = "  The first shared line\t", "another Shared line here", "only once in all the texts"
ROWS = [
    (3, f"{A}\n{B}\nshort"),
    (1, f"x\n{A.upper()}\n\n{A}"),
    (2, f"{C}\n{B}\r\nshort\n{B}"),
    (4, None),
    (5, ""),
    (None, f"{A}\n{B}"),
    (6, "ÄÖÜ ß 1234\nÄÖÜ ß 123"),
    (7, "ÄÖÜ ß 1234\nÄÖÜ ß 123"),
]


def expected(rows):
    def key(line):
        k = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
        return k if len(k) >= 10 else None

    held = {}
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                held.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if doc_id is None or key(x) is None or min(held[key(x)]) == doc_id]
        out[doc_id] = (None if text is None else "\n".join(stay), len(lines), len(lines) - len(stay))
    return out


def found(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


def test_drops_lines_of_earlier_documents(spark, scratch):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in ROWS], "doc_id bigint, text string, n_lines string")
    index = LineIndex(spark, scratch + "/index", shards=3)
    index.add(docs)
    assert found(index.deduplicate(docs)) == expected(ROWS)


def test_later_batches_and_deletions_leave_no_trace(spark, scratch):
    schema = "doc_id bigint, text string"
    first, later = ROWS[2:], ROWS[:2]
    index = LineIndex(spark, scratch + "/index", shards=3)
    index.add(spark.createDataFrame(first, schema))
    # Each step opens the folder anew, as a later session would.
    index = LineIndex(spark, scratch + "/index", shards=3)
    index.add(spark.createDataFrame(later, schema))
    index = LineIndex(spark, scratch + "/index", shards=3)
    assert found(index.deduplicate(spark.createDataFrame(ROWS, schema))) == expected(ROWS)
    index.delete(spark.createDataFrame([(1, None), (6, None), (2, None)], schema))
    index = LineIndex(spark, scratch + "/index", shards=3)
    left = [r for r in ROWS if r[0] not in (1, 2, 6)]
    assert found(index.deduplicate(spark.createDataFrame(left, schema))) == expected(left)
    index.add(spark.createDataFrame(later[1:], schema))
    left = [r for r in ROWS if r[0] not in (2, 6)]
    assert found(index.deduplicate(spark.createDataFrame(left, schema))) == expected(left)


@pytest.mark.parametrize("batches", [1, 3])
def test_a_line_that_most_documents_hold(spark, scratch, batches):
    # Texts made up for the test: one line is everywhere, others come in threes.
    rows = [(i, f"a very common line\nline number {i // 3} of the text\n{i}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    index = LineIndex(spark, scratch + "/index", shards=3)
    index.add(docs, batches)
    assert len(LineIndex(spark, scratch + "/index").layers) == batches
    assert found(index.deduplicate(docs)) == expected(rows)


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    index = LineIndex(spark, scratch + "/index")
    index.add(docs)
    assert index.deduplicate(docs).count() == 0


@pytest.mark.parametrize("n", [1, 3, 50, 20_000])
def test_filter_never_misses(n):
    keys = np.random.default_rng(n).integers(0, 256, (2 * n, 16), np.uint8)
    made = CuckooFilter.load(CuckooFilter.of(keys[:n]).dump())
    assert made.contains(keys[:n]).all()
    assert made.contains(keys[n:]).mean() < 0.01 + 1 / n
    made.remove(keys[: n // 2])
    assert made.contains(keys[n // 2 : n]).all()
