"""Document fingerprints: the lowest hashes of a text's word shingles.

A fingerprint (array of bigint, ascending) stands for the set of all shingles. Fingerprints
of parts merge into that of the whole, and two of them tell how alike their texts are, how
much of one lies in the other, and how many different shingles there are. All functions give
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 128
WORDS = 5


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", words: int = WORDS, size: int = SIZE) -> DataFrame:
    """Add the fingerprint of each whole text; a column of that name is replaced.

    Words are split at white space and letter case does not count. A text with fewer words
    than a shingle is one shingle; one without words, or a null, has an empty fingerprint.
    """
    kept = [c for c in docs.columns if c != name]
    split = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " ")
    # The hashes of words are used several times, so they get a step of their own.
    hashed = docs.select(*kept, F.transform(F.filter(split, lambda w: w != ""), lambda w: F.xxhash64(w)).alias("_words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - words, F.lit(0)))
    shingles = F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(words)]))
    lowest = F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)
    return hashed.select(*kept, F.when(F.size("_words") > 0, lowest).otherwise(F.array().cast("array<bigint>")).alias(name))


def merged(a: str, b: str, size: int = SIZE) -> Column:
    """Fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: str, b: str, size: int = SIZE) -> Column:
    """Share of shingles that both texts have among those of either; 1 if neither has any."""
    union = merged(a, b, size)
    both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))


def distinct_shingles(a: Column | str, size: int = SIZE) -> Column:
    """Number of different shingles: exact below `size`, else from how low the highest hash is."""
    a = F.col(a) if isinstance(a, str) else a
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: str, b: str, size: int = SIZE) -> Column:
    """Share of a's shingles that b has too; 1 if a has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: str) -> Column:
    """A fingerprint as hexadecimal digits, sixteen for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
