"""Constraint checks. Each returns the violating rows; an empty result means it holds.

Parquet tables do not enforce keys, so loads run these before a version becomes
visible and raise `ConstraintViolation` on any finding.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import join_dimension
from salesmart.schemas import CUSTOMER_COLUMNS
from salesmart.session import shared_folder


class ConstraintViolation(Exception):
    """A check found rows that break a key, not-null or reference rule."""


def check_primary_key(df: DataFrame, cols) -> DataFrame:
    """Key values that are null or occur more than once, with their row_count."""
    cols = list(cols)
    any_null = None
    for c in cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | any_null)
    )


def check_unique(df: DataFrame, cols) -> DataFrame:
    """Fully non-null values of `cols` held by more than one row, with member_count.

    A row with a null in any column never conflicts, as in SQL UNIQUE.
    """
    cols = list(cols)
    return (
        df.dropna(subset=cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("member_count"))
        .where(F.col("member_count") > 1)
    )


def null_counts(df: DataFrame, cols) -> DataFrame:
    """One row per column: column_name and null_count, from a single pass."""
    cols = list(cols)
    counts = df.agg(
        *(F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols))
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)")


def check_not_null(df: DataFrame, cols) -> DataFrame:
    """Rows with a null in any of `cols`."""
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Distinct non-null `child_col` values with no `parent_col` row.

    The child's keys are reduced to distinct values before the anti join, so only
    one row per key value is shuffled, however skewed the child is.
    """
    keys = child.select(F.col(child_col).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_col).alias("_key"))
    return keys.join(parents, "_key", "left_anti").withColumnRenamed("_key", child_col)


def _reference_values(df: DataFrame, columns: dict[str, str], *kept: str) -> DataFrame:
    """`kept` columns with one row per non-null reference: its name and value as text.

    `columns` maps the name of a reference to the column that holds it.
    """
    values = F.array(
        *(F.struct(F.lit(name).alias("reference"), F.col(c).cast("string").alias("value")) for name, c in columns.items())
    )
    return df.select(*kept, F.inline(values)).where(F.col("value").isNotNull())


def missing_references(child: DataFrame, references) -> DataFrame:
    """Distinct (reference, value) of child columns whose parent lacks the value.

    `references` lists (child column, parent, parent column). The child is read once for
    all of them and reduced to distinct values before anything is joined, so neither a
    skewed child nor a large parent changes the plan or the result.
    """
    used = _reference_values(child, {col: col for col, _, _ in references}).distinct()
    known = reduce(DataFrame.unionByName, (_reference_values(parent, {col: key}) for col, parent, key in references))
    return used.join(known, ["reference", "value"], "left_anti")


def missing_by_reference(child: DataFrame, references) -> DataFrame:
    """One row per child column with missing parents: how many values, and the smallest."""
    return (
        missing_references(child, references)
        .groupBy("reference")
        .agg(F.count(F.lit(1)).alias("missing_values"), F.min("value").alias("smallest"))
    )


def orphan_lines(child: DataFrame, references, columns) -> DataFrame:
    """Distinct `columns` of child rows with any reference their parent lacks.

    `references` lists (child column, parent, parent column). The child is read twice:
    for the missing values, which are kept in a checkpoint, and for the rows that hold them.
    """
    shared_folder(child.sparkSession)  # where the checkpoint goes
    missing = missing_references(child, references).checkpoint()
    used = _reference_values(child, {col: col for col, _, _ in references}, *columns)
    return join_dimension(used, missing, ["reference", "value"]).select(*columns).distinct()


def customer_key_conflicts(typed: DataFrame) -> DataFrame:
    """Customer ids with more than one distinct (name, segment) record.

    Columns: customer_id, record_count.
    """
    records = (
        typed.where(F.col("customer_id").isNotNull()).select(*CUSTOMER_COLUMNS).distinct()
    )
    return (
        records.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
        .where(F.col("record_count") > 1)
    )


def raise_violations(checks: dict[str, DataFrame], sample: int = 5) -> None:
    """Run several checks as one Spark job; raise naming every check that found rows.

    Each check contributes at most `sample` example rows, as JSON text, so the
    result brought to the driver is bounded by the number of checks.
    """
    if not checks:
        return
    examples = [
        found.limit(sample).select(F.lit(what).alias("check"), F.to_json(F.struct("*")).alias("example"))
        for what, found in checks.items()
    ]
    union = examples[0]
    for more in examples[1:]:
        union = union.unionByName(more)
    rows = union.collect()
    if rows:
        failed: dict[str, list[str]] = {}
        for row in rows:
            failed.setdefault(row["check"], []).append(row["example"])
        shown = "; ".join(f"{what}: e.g. {', '.join(ex)}" for what, ex in failed.items())
        raise ConstraintViolation(shown)
