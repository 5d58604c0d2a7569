"""Packed sequences: every piece once, no gaps, few sequences, tokens as the tokenizer gives them."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salesmart.llm.jobs import WORD_TOKENIZER, packed_pieces, tokenizer_file
from salesmart.llm.packing import pack, plan_sequences, sequences, token_pieces
from salesmart.llm.token_files import TextEncoder


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))


def filled(counts) -> list[list[tuple[int, int]]]:
    """(offset, length) of the pieces in each sequence of the plan."""
    plan = plan_sequences(np.array(counts, np.int64))
    out = [[] for _ in range(int((plan[:, 3] + plan[:, 2]).max(initial=0)))]
    numbers = {}
    for length, first, count, sequence, offset in plan.tolist():
        numbers.setdefault(length, []).extend(range(first, first + count))
        for k in range(count):
            out[sequence + k].append((offset, length))
    assert {n: sorted(v) for n, v in numbers.items()} == {n: list(range(c)) for n, c in enumerate(counts) if c}
    return [sorted(s) for s in out]


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The least number of sequences, by trying everything."""
    if not lengths:
        return 0
    head, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for k in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), k):
            if head + sum(rest[i] for i in chosen) <= capacity:
                left = tuple(x for i, x in enumerate(rest) if i not in chosen)
                best = min(best, 1 + fewest(left, capacity))
    return best


@pytest.mark.parametrize("capacity", [1, 2, 7, 40, 300])
def test_plan_places_every_piece_without_gaps(capacity):
    rng = np.random.default_rng(capacity)
    for size in (0, 1, 5, 60, 3000):
        lengths = rng.integers(1, capacity + 1, size)
        plan = filled(np.bincount(lengths, minlength=capacity + 1).tolist())
        for sequence in plan:
            end = 0
            for offset, length in sequence:
                assert offset == end
                end += length
            assert 0 < end <= capacity
        # Each but one of the sequences is more than half full, whatever the lengths.
        assert len(plan) <= 2 * -(-int(lengths.sum()) // capacity) + 1


def test_plan_is_close_to_the_fewest_sequences():
    rng = random.Random(3)
    for _ in range(60):
        lengths = tuple(rng.randint(1, 12) for _ in range(7))
        found = len(filled(np.bincount(lengths, minlength=13).tolist()))
        assert fewest(lengths, 12) <= found <= fewest(lengths, 12) + 1


def test_exact_fills_with_one_two_and_three_others():
    counts = np.bincount([90, 10, 80, 15, 5, 70, 11, 12, 7], minlength=101)
    assert len(filled(counts.tolist())) == 3


def test_parts_of_texts_have_the_ids_of_whole_texts(library):
    encode = TextEncoder(library.to_str())
    encode.cache.capacity = 3000
    rng = random.Random(5)
    signs = "abzEZ019 '',.<|>|-_\t\n\x0b\x1c\x85 éÉß½ⅧΣςńİıſK ”“'s't're'll日本🙂̸`^~"
    marks = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "don't", "we'Re"]
    for often in (0, 0.02, 0.1):
        for _ in range(40):
            texts = [None, ""] + [
                "".join(rng.choice(marks if rng.random() < often else signs) for _ in range(rng.randint(0, 40)))
                for _ in range(100)
            ]
            lengths, ids = encode(pa.array(texts, pa.string()))
            expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
            assert lengths.tolist() == [len(e) for e in expected]
            assert ids.tolist() == [i for e in expected for i in e]


def test_documents_come_back_from_their_sequences(spark, tmp_path, library):
    rng = random.Random(7)
    texts = [None, "", "same words"] + ["same words"] * 40 + [" ".join(["word"] * n) for n in (15, 16, 17, 200)]
    texts += [" ".join(rng.choice(["a", "bird", "sings", "2024!"]) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    # Rows without an id, with a repeated id, and a column that clashes with an added one.
    rows = [(None if i == 5 else i // 2 if i < 4 else i, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, offset int").repartition(5)
    token_pieces(docs, tokenizer_file(WORD_TOKENIZER), 16, 0).write.parquet(f"{tmp_path}/pieces")
    packed = pack(spark.read.parquet(f"{tmp_path}/pieces"), 16)
    by_sequence = {r["sequence_id"]: r["tokens"] for r in sequences(packed).collect()}
    assert max(map(len, by_sequence.values())) <= 16

    found = []
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"] or -1, r["start"])):
        assert by_sequence[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["tokens"]
        found.append((r["doc_id"], r["start"], tuple(r["tokens"])))
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [(doc_id, at, tuple(ids[at : at + 16])) for at in range(0, len(ids), 16)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    token_pieces(docs, tokenizer_file(WORD_TOKENIZER), 16, 0).write.parquet(f"{tmp_path}/pieces")
    assert pack(spark.read.parquet(f"{tmp_path}/pieces"), 16).count() == 0


def test_job_fills_almost_every_sequence(spark, small_dir):
    rows = packed_pieces(spark, small_dir).collect()
    used = len({r["sequence_id"] for r in rows})
    assert used <= -(-sum(r["length"] for r in rows) // 2048) + 1
    assert all(r["length"] == 2048 for r in rows if (r["doc_id"], r["piece"] + 1) in {(q["doc_id"], q["piece"]) for q in rows if q["piece"]})
