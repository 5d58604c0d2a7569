"""Language identification by compression.

Text of each language serves as a raw-content dictionary of a zstandard compressor. A text
is compressed with every dictionary; the language that makes it smallest is predicted, and
the margin to the second smallest tells how sure that is. Whether a text is of the predicted
language at all is told by its letter groups, which works for texts of any length. Only
letters count: texts are lower-cased and everything between words becomes one space.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.batches import texts, with_computed

UNDETERMINED = "und"
#: Labelled documents collected for each language, on average, and bytes kept of their text.
SAMPLE_DOCS = 150
DICTIONARY_BYTES = 64 << 10
#: Whole texts are compressed in pieces, so that the dictionary counts in all of a long text.
PIECE_BYTES = 4 << 10
#: A text is of a known language if that language's sample holds this share of its letter groups.
LEAST_SHARE = 0.5
#: With a lesser margin, a text may as well be of another known language.
CLEAR_MARGIN = 0.2
#: Matches of three bytes make short words count.
_SETTINGS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_GREEDY,
    min_match=3,
    search_log=4,
    window_log=17,
    hash_log=16,
    chain_log=16,
    write_content_size=False,
    write_dict_id=False,
)
_WORD = re.compile(r"[^\W\d_]+")
# Signs such as ½ or Ⅷ count as parts of words in patterns, but are no letters.
_NUMBER_SIGNS = {
    c: " " for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal()
}
_WITHOUT_SIGNS = str.maketrans(_NUMBER_SIGNS)


def _letters(text: str) -> bytes:
    if not text.isascii() and not _NUMBER_SIGNS.keys().isdisjoint(set(text)):
        text = text.translate(_WITHOUT_SIGNS)
    return " ".join(_WORD.findall(text.lower())).encode("utf-8", "replace")


def _groups(data: bytes) -> np.ndarray:
    """All groups of three neighbouring bytes as integers."""
    codes = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.int32)
    return codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]


def learn_languages(labelled: DataFrame, label: str = "lang", text: str = "text") -> dict[str, bytes]:
    """A dictionary for each language from a bounded sample of labelled rows.

    About `SAMPLE_DOCS` distinct texts of each language, or all if there are fewer, are drawn by
    a hash of the text, so copies neither add to the sample nor thin it out. In the order of that
    hash, the first `DICTIONARY_BYTES` of them joined are kept, the most frequent language
    first. Rows without label or letters are left out.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(label, text)
    found = rows.groupBy(label).agg(F.count("*"), F.approx_count_distinct(F.xxhash64(text))).collect()
    counts = {r[0]: r[1] for r in found}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, _, n in found for x in (lang, min(1.0, SAMPLE_DOCS / max(n, 1)))])
    drawn = F.pmod(F.xxhash64(text), F.lit(1 << 30)) <= share[F.col(label)] * (1 << 30)
    by_language = defaultdict(bytearray)
    # No more of a text than fits a dictionary leaves its task.
    sample = rows.where(drawn).select(label, F.xxhash64(text), F.substring(text, 1, DICTIONARY_BYTES)).distinct()
    for lang, _, sample in sorted(sample.collect(), key=tuple):
        if len(by_language[lang]) < DICTIONARY_BYTES:
            by_language[lang] += _letters(sample) + b" "
    often = sorted(by_language, key=lambda lang: (-counts[lang], lang))
    return {lang: bytes(by_language[lang][:DICTIONARY_BYTES]) for lang in often}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, data in dictionaries:
        d = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(compression_params=_SETTINGS)
        out.append((lang, zstandard.ZstdCompressor(dict_data=d, compression_params=_SETTINGS)))
    return out


def classify(data: bytes, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float]:
    """Language and margin of one text, given its letters."""
    if not compressors or not data:
        return UNDETERMINED, 0.0
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    sizes = sorted(((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors), key=lambda x: x[0])
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0]


class KnownGroups:
    """Letter groups of all dictionaries, and which language's dictionary holds them."""

    def __init__(self, dictionaries: dict[str, bytes]):
        samples = [np.unique(_groups(d)) for d in dictionaries.values()]
        self.keys = np.unique(np.concatenate([*samples, [-1]]))
        self.held = np.array([np.isin(self.keys, s) for s in samples]).reshape(len(samples), len(self.keys))
        self.places = {lang: i for i, lang in enumerate(dictionaries)}

    def share(self, data: bytes, lang: str | None = None) -> float:
        """Share of the groups in a text's letters that the dictionary of `lang` holds; 0 without letters.

        Without `lang`, the largest share that any one dictionary holds.
        """
        if not data or not len(self.held):
            return 0.0
        groups = _groups(data)
        at = np.searchsorted(self.keys, groups, side="right") - 1
        counts = np.bincount(at[self.keys[at] == groups], minlength=len(self.keys))
        held = self.held if lang is None else self.held[self.places[lang]]
        return float((held @ counts).max() / len(groups))


def identify_language(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    text: str = "text",
    least_margin: float = 0.0,
    with_share: bool = False,
) -> DataFrame:
    """Add `lang_pred` and `lang_margin` (0 to 1) to every row, from its whole text alone.

    Texts that are null or have no letter get `und` and margin 0. Equally small languages are
    taken in the order of the dictionaries, with margin 0. With a single known language the margin is 1.
    Texts with a margin below `least_margin` are rejected: they get `und` and keep their margin.

    `with_share` also adds `lang_share`: the share of the text's letter groups that occur in the
    dictionary of its language, or in that of any one if the margin is narrow, as in texts of a
    word or two.
    """
    known = tuple(dictionaries.items())

    def setup():
        compressors = _compressors(known)
        groups = KnownGroups(dictionaries) if with_share else None

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            named, margins, shares = [], [], []
            for data in map(_letters, texts(block, text)):
                lang, margin = classify(data, compressors)
                named.append(lang if margin >= least_margin else UNDETERMINED)
                margins.append(margin)
                if groups:
                    shares.append(groups.share(data, lang if margin >= CLEAR_MARGIN else None))
            told = [pa.array(named, pa.string()), pa.array(margins, pa.float64())]
            return told + [pa.array(shares, pa.float64())] * with_share

        return compute

    added = "lang_pred string, lang_margin double" + ", lang_share double" * with_share
    return with_computed(docs, text, added, setup)


def with_known_language(docs: DataFrame, dictionaries: dict[str, bytes], least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents of a known language, however short; columns stay as they are.

    Compression tells the language of each. Those stay of whose letter groups at least the given
    share is known (see `identify_language`). Documents without letters go. Both are told in one
    step, so that a task has one Python process and gets each text once.
    """
    places = [f"_{i}" for i in range(len(docs.columns))]
    text = places[docs.columns.index("text")]
    told = identify_language(docs.toDF(*places), dictionaries, text, with_share=True)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_share") > 0) & (F.col("lang_share") >= least_share)
    return told.where(known).select(*places).toDF(*docs.columns)
