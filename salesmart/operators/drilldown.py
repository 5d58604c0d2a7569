"""Sales at every level of time, product and place, with subtotals and distinct counts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.functions.measures import margin
from salesmart.operators.joins import join_dimension
from salesmart.session import new_work_folder

# From the widest level to the finest: all, the first column, both columns.
HIERARCHIES = (("year", "start_of_month"), ("category", "sub_category"), ("region", "state"))
MEMBERS = tuple(column for hierarchy in HIERARCHIES for column in hierarchy)


def _at_all_levels(cells: DataFrame, *kept: str) -> DataFrame:
    """Each finest-level row 27 times, with `kept` columns; members below a row's level are null.

    `level` numbers the combination, so that a missing member name is not taken for a subtotal.
    """
    types = {f.name: f.dataType for f in cells.select(*MEMBERS).schema.fields}
    rows = []
    for number, depths in enumerate(product(range(3), repeat=3)):
        shown = {c for hierarchy, depth in zip(HIERARCHIES, depths) for c in hierarchy[:depth]}
        members = [(F.col(c) if c in shown else F.lit(None)).cast(types[c]).alias(c) for c in MEMBERS]
        rows.append(F.struct(F.lit(number).alias("level"), *members))
    return cells.select(*kept, F.explode(F.array(*rows)).alias("cell")).select(*kept, "cell.*")


def _codes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A number for each distinct value, in order of appearance; null is a value like any other."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64)


def _together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number for each distinct pair, in order of appearance, so that pairs can be paired again."""
    return _codes(pa.array(a * (b.max() + 1) + b))


def _with_firsts(rows: pa.Table) -> pa.RecordBatch:
    """The member columns and `firsts` of whole entities, which the first column names.

    Bit n of `firsts` is set in one row for each entity and members shown at level n.
    """
    entity = _codes(rows[0])
    shown = []
    for upper, lower in HIERARCHIES:
        wide = _codes(rows[upper])
        shown.append((np.zeros_like(wide), wide, _together(wide, _codes(rows[lower]))))
    firsts, level = np.zeros(len(entity), np.int64), 0
    for times in (_together(entity, depth) for depth in shown[0]):
        for products in (_together(times, depth) for depth in shown[1]):
            for place in shown[2]:
                # Numbers grow exactly where a combination appears for the first time.
                highest = np.maximum.accumulate(_together(products, place))
                firsts |= (np.diff(highest, prepend=-1) > 0).astype(np.int64) << level
                level += 1
    return rows.select(MEMBERS).append_column("firsts", pa.array(firsts)).combine_chunks().to_batches()[0]


def _mark_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`_with_firsts` of rows sorted by entity; the last entity of a batch waits for the next."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = pc.index(batch[0], batch[0][-1]).as_py() if batch[0][-1].is_valid else 0
        if last:
            yield _with_firsts(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _with_firsts(pa.Table.from_batches(waiting))


def _distinct_per_level(lines: DataFrame, entity: str, name: str) -> DataFrame:
    """The number of distinct `entity` values as `name`, for each level and members.

    Repeats go first, so even a customer with a third of all lines has few rows left. Then the
    rows of one entity are brought together once and marked where they count at each of the 27
    levels, so that only the sums per finest member are repeated for the levels, never the lines.
    """
    together = lines.select(entity, *MEMBERS).distinct().repartition(entity).sortWithinPartitions(entity)
    schema = StructType([*together.select(*MEMBERS).schema.fields, StructField("firsts", LongType())])
    marked = together.mapInArrow(_mark_firsts, schema)
    counts = F.array(*(F.sum(F.getbit("firsts", F.lit(level))) for level in range(3 ** len(HIERARCHIES))))
    cells = marked.groupBy(*MEMBERS).agg(counts.alias(name))
    return _at_all_levels(cells, name).withColumn(name, F.col(name)[F.col("level")])


def sales_drilldown(fact: DataFrame, dim_product: DataFrame, geography: DataFrame) -> DataFrame:
    """One row for each combination of members that has sales, at each of the 27 levels.

    Null members mean all. Orders and customers are counted distinctly at every level, since
    one order can hold several categories and one customer can order in several months.
    """
    lines = join_dimension(fact, dim_product.select("product_id", "category", "sub_category"), ["product_id"])
    lines = join_dimension(lines, geography.select("geography_id", "region", "state"), ["geography_id"])
    lines = lines.withColumns({"year": F.year("order_date"), "start_of_month": F.trunc("order_date", "month")})
    lines = lines.select("order_id", "customer_id", *MEMBERS, "sales", "profit", "quantity")
    # Three sums read the lines, so the joins are done once and kept.
    folder = new_work_folder(fact.sparkSession, "drilldown")
    lines.write.parquet(folder)
    lines = fact.sparkSession.read.schema(lines.schema).parquet(folder)

    sums = lines.groupBy(*MEMBERS).agg(*(F.sum(c).alias(c) for c in ("sales", "profit", "quantity")))
    parts = [
        _at_all_levels(sums, "sales", "profit", "quantity"),
        _distinct_per_level(lines, "order_id", "orders"),
        _distinct_per_level(lines, "customer_id", "customers"),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    totals = together.groupBy("level", *MEMBERS).agg(
        F.sum("sales").cast("decimal(28,4)").alias("sales"),
        F.sum("profit").cast("decimal(28,4)").alias("profit"),
        F.sum("quantity").alias("quantity"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
    )
    return totals.select(*MEMBERS, "sales", "profit", "quantity", "orders", "customers", margin())
