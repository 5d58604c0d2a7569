"""Encode texts with a SentencePiece BPE model by rounds of merges over numpy arrays, and decode.

The symbols of all new words of a block lie in one flat array. In each round every word
finds the lowest rank among its adjacent pairs and merges the pairs of that rank from left
to right; then the array is compacted. Rounds end when no word has a pair left.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from salesmart.llm.batches import lists, texts, with_computed
from salesmart.llm.lookup import KeyTable
from salesmart.llm.units import UnitCache, per_text

SPACE = "▁"
#: Runs of spaces with the word after them; no piece reaches over their edges.
UNIT = re.compile(f"\n|[ {SPACE}]*[^ {SPACE}\n]+|[ {SPACE}]+")
NO_PAIR = np.iinfo(np.int32).max
_SHIFT = 21
_BYTE = re.compile("<0x([0-9A-F]{2})>")


class PieceModel:
    """Vocabulary, merge ranks and byte pieces of a model without text normalisation."""

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = lib.get_piece_size()
        pieces = [lib.id_to_piece(i) for i in range(size)]
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) for i in range(size)]
        usable = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.size = size
        self.byte_ids = np.zeros(256, np.int32)
        self.piece_text = [p.replace(SPACE, " ") for p in pieces]
        for i, p in enumerate(pieces):
            if lib.is_byte(i):
                value = int(_BYTE.fullmatch(p)[1], 16)
                self.byte_ids[value] = i
                # Bytes beyond ASCII wait as surrogates until their neighbours are there.
                self.piece_text[i] = chr(value if value < 128 else 0xDC00 + value)
            elif lib.is_control(i):
                self.piece_text[i] = ""
            elif lib.is_unknown(i):
                self.piece_text[i] = " ⁇ "
        self.leading_space = {i for p, i in usable.items() if p.startswith(SPACE)}

        #: Symbol of each code point: its piece, or beyond the vocabulary.
        self.of_char = np.arange(0x110000, dtype=np.int64) + size
        for p, i in usable.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        scores = np.array([lib.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

        def symbol(part: str) -> int:
            return int(self.of_char[ord(part)]) if len(part) == 1 else usable.get(part, -1)

        pairs, touching = {}, set()
        for p, i in usable.items():
            for k in range(1, len(p)):
                touching.add(ord(p[k - 1]) << _SHIFT | ord(p[k]))
                left, right = symbol(p[:k]), symbol(p[k:])
                if left >= 0 and right >= 0:
                    pairs[left << _SHIFT | right] = i
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.ranks = rank[self.merged]
        self.pair_table = KeyTable(self.keys)
        self.touching = KeyTable(np.array(sorted(touching), np.int64))
        #: Pieces that can merge on at once, before equal pairs further right have their turn.
        self.eager = np.zeros(size, bool)
        for part in (self.keys >> _SHIFT, self.keys & ((1 << _SHIFT) - 1)):
            known = part < size
            self.eager[part[known & (self.ranks <= rank[np.where(known, part, 0)])]] = True

    def encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each unit, and all ids in a row."""
        text = "".join(units).replace(" ", SPACE)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        unit = np.repeat(np.arange(len(units)), np.fromiter(map(len, units), np.int64, len(units)))
        left = self._merge(self.of_char[chars], unit, chars)
        at = np.flatnonzero(left >= 0)
        symbols, unit = left[at], unit[at]
        unknown = symbols >= self.size
        if unknown.any():
            raw = [list(chr(s - self.size).encode()) for s in symbols[unknown].tolist()]
            counts = np.ones(len(symbols), np.int64)
            counts[unknown] = [len(r) for r in raw]
            spelled = np.repeat(unknown, counts)
            symbols, unit = np.repeat(symbols, counts), np.repeat(unit, counts)
            symbols[spelled] = self.byte_ids[np.array([b for r in raw for b in r])]
        return np.bincount(unit, minlength=len(units)), symbols.astype(np.int32)

    def _merge(self, symbols: np.ndarray, unit: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """Merge until no pair remains; merged symbols stay at their first character, others are -1."""
        out = np.full(len(symbols), -1, np.int64)
        if not len(symbols):
            return out
        apart = (unit[1:] != unit[:-1]) | (self.touching.find(chars[:-1] << _SHIFT | chars[1:]) < 0)
        word = np.concatenate([[0], np.cumsum(apart)])
        place = np.arange(len(symbols))
        while len(symbols):
            at = self.pair_table.find(symbols[:-1] << _SHIFT | symbols[1:])
            found = (at >= 0) & (word[1:] == word[:-1])
            rank = np.full(len(symbols), NO_PAIR, np.int32)
            rank[:-1][found] = self.ranks[at[found]]
            starts = np.concatenate([[0], np.flatnonzero(word[1:] != word[:-1]) + 1])
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)

            done = lowest == NO_PAIR
            out[place[done]] = symbols[done]
            best = rank == lowest
            best &= ~done
            # Of overlapping pairs in a run, every second one merges, from the left.
            index = np.arange(len(symbols))
            opens = best.copy()
            opens[1:] &= ~best[:-1]
            run = np.maximum.accumulate(np.where(opens, index, 0))
            taken = np.flatnonzero(best & ((index - run) % 2 == 0))
            if len(taken):
                into = self.merged[at[taken]]
                first = np.concatenate([[True], word[taken[1:]] != word[taken[:-1]]])
                leads = np.flatnonzero(first)
                alone = np.repeat(self.eager[into[leads]], np.diff(np.append(leads, len(taken))))
                taken, into = taken[first | ~alone], into[first | ~alone]
                symbols[taken] = into
                done[taken + 1] = True
            keep = ~done
            symbols, word, place = symbols[keep], word[keep], place[keep]
        return out

    def decode(self, ids: list[int]) -> str:
        """Text of ids; the space set before every text is taken off again."""
        text = "".join(map(self.piece_text.__getitem__, ids))
        if ids and ids[0] in self.leading_space:
            text = text[1:]
        if text.isascii() or text.isprintable():
            return text
        try:
            text.encode()
            return text
        except UnicodeEncodeError:
            joined = text.encode("utf-8", "surrogateescape").decode("utf-8", "surrogateescape")
            return re.sub("[\udc80-\udcff]", "�", joined)


@lru_cache(maxsize=2)
def _ready(model: bytes) -> tuple[PieceModel, UnitCache]:
    pieces = PieceModel(model)
    return pieces, UnitCache(pieces.encode_units)


def encode(model: PieceModel, cache: UnitCache, block: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each text, and all ids in a row."""
    units, counts = [], []
    for text in block:
        found = UNIT.findall(" " + text) if text else []
        units += found
        counts.append(len(found))
    lengths, ids = cache.ids(units)
    return per_text(lengths, counts), ids


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add `piece_ids` (array of int) and `piece_text` (those ids decoded) to every row.

    Whole texts are encoded, without begin or end ids. A null or empty text has no ids and
    decodes to the empty text. All rows and columns stay; columns of the two new names are
    replaced. `model_file` is read where the job is started.
    """
    data = Path(model_file).read_bytes()

    def setup():
        model, cache = _ready(data)

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            lengths, ids = encode(model, cache, texts(block, text))
            ends = np.cumsum(lengths).tolist()
            plain = [model.decode(ids[e - n : e].tolist()) for e, n in zip(ends, lengths.tolist())]
            return [lists(ids, lengths), pa.array(plain, pa.string())]

        return compute

    return with_computed(docs, text, "piece_ids array<int>, piece_text string", setup)
