"""Joins against a side whose size is checked before it is broadcast.

A dimension or delta is broadcast only when its measured rows and bytes are under a
bound; beyond that the join is left to a shuffle, where adaptive execution splits
skewed partitions (a hot address or customer) across tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows and bytes a broadcast side may have. Every executor holds the broadcast
# relation in memory, so both are capped; text is measured, not assumed.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

_FIXED_WIDTH = 8


def _width(df: DataFrame):
    """Approximate bytes of one row: text by its UTF-8 length, other values 8 bytes."""
    parts = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(_FIXED_WIDTH))
    return sum(parts[1:], parts[0]) if parts else F.lit(0)


def fits_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """True when `df` has at most `max_rows` rows and about `max_bytes` of data.

    One distributed aggregate (partial counts per task), so no task sees more than
    its own input split.
    """
    rows, size = df.agg(F.count(F.lit(1)), F.sum(_width(df))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def hot_keys(df: DataFrame, keys, parts: int | None = None) -> DataFrame:
    """Key values holding more than a 1/(4 x parts) share of `df`'s rows.

    Counted with partial aggregation, so a hot value costs one row per task. At most
    4 x parts values can pass the share, which bounds the result for broadcasting.
    """
    keys = list(keys)
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_rows") * (4 * parts) > total).select(*keys)


def join_dimension(
    lines: DataFrame,
    members: DataFrame,
    keys,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join fact-sized `lines` to `members` on `keys` (plain equality), skew-safe.

    A small dimension is broadcast. With a large one both sides are shuffled, and lines of hot
    keys (a bounded set, see `hot_keys`) are dealt out over all tasks, each of which gets a
    copy of their few members, so no single key can fill one task. `lines` are joined in one
    pass, after one over their keys alone. Lines with a null key match nothing.
    `how` is "inner", "left" or "left_anti".
    """
    keys = list(keys)
    if fits_broadcast(members, max_rows, max_bytes):
        return lines.join(F.broadcast(members), keys, how)
    spark = lines.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = hot_keys(lines.select(*keys).dropna(), keys)
    hot = F.broadcast(spark.createDataFrame(found.collect(), found.schema).withColumn("_hot", F.lit(True)))
    spread = F.col("_hot") | reduce(or_, (F.col(k).isNull() for k in keys))
    part = F.when(spread, F.pmod(F.xxhash64(*lines.columns), F.lit(parts)).cast("int")).otherwise(0)
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = lines.join(hot, keys, "left").withColumn("_part", part).drop("_hot")
    copied = members.join(hot, keys, "left").withColumn("_part", F.explode(copies)).drop("_hot")
    return dealt.join(copied, [*keys, "_part"], how).drop("_part")


def null_safe_condition(left: DataFrame, right: DataFrame, columns) -> Column:
    """Equality on every column, with null equal to null."""
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def _packed(keys: DataFrame, key: str) -> DataFrame:
    """Whole-number keys as bits: one row for up to 512 neighbours, in eight numbers of 64 bits."""
    bit = f"shiftleft(1L, cast(`{key}` & 63 as int))"
    word = f"shiftright(`{key}`, 6) & 7"
    words = [F.expr(f"bit_or(if({word} = {i}, {bit}, 0L))").alias(f"_w{i}") for i in range(8)]
    blocks = keys.where(F.col(key).isNotNull()).groupBy(F.shiftright(key, 9).alias("_block")).agg(*words)
    return blocks.select("_block", F.array(*(f"_w{i}" for i in range(8))).alias("_words"))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, present: bool, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows whose `key` occurs in `keys`, or with `present` false those whose key does not.

    A null key occurs nowhere. `rows` stay where they are if the keys can be broadcast: as they
    are when they are few, else as bits when they are whole numbers that lie close enough
    together, as line ids do. Otherwise both sides shuffle on the key.
    """
    keys, how = keys.select(key), "left_semi" if present else "left_anti"
    if fits_broadcast(keys, max_broadcast_rows):
        return rows.join(F.broadcast(keys), key, how)
    if all(isinstance(df.schema[key].dataType, T.IntegerType) for df in (rows, keys)):
        low, high = keys.agg(F.min(key), F.max(key)).first()
        if low is None or (high >> 9) - (low >> 9) < max_broadcast_rows:
            marked = rows.withColumn("_block", F.shiftright(key, 9)).join(F.broadcast(_packed(keys, key)), "_block", "left")
            bit = F.expr(f"getbit(_words[shiftright(`{key}`, 6) & 7], `{key}` & 63)")
            return marked.where(F.coalesce(bit, F.lit(0)) == int(present)).select(*rows.columns)
    return rows.join(keys, key, how)


def rows_with_unseen_keys(
    new: DataFrame,
    existing: DataFrame,
    key: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of `new` whose `key` does not occur in `existing` (null keys are kept).

    When the new side's keys are few, the existing table is only scanned: its key
    column is semi-joined against the broadcast new keys, leaving the matched keys,
    which are then broadcast to drop rows. No shuffle of the large existing table.
    Otherwise the existing keys are looked up as in `filter_by_keys`.
    """
    present = new.select(key).where(F.col(key).isNotNull())
    # The new side's key column bounds its distinct keys, and the matched keys.
    if fits_broadcast(present, max_broadcast_rows):
        seen = existing.select(key).join(F.broadcast(present.distinct()), key, "left_semi").distinct()
        return new.join(F.broadcast(seen), key, "left_anti")
    return filter_by_keys(new, existing, key, False, max_broadcast_rows)
