"""What is different about a new export, before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_comparison(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per column of `old`: missing, distinct and unseen values, and the shift in shares.

    Values are compared as they are. `share_distance` is half the sum of the differences between
    each value's shares in both exports: 0 for equal shares, 1 if they have no value in common.
    All columns are counted in one pass, with partial counts before anything is shuffled.
    """
    names = old.columns

    def values(export: DataFrame, in_old: int) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in names))
        return export.select(F.inline(cells)).select("column_name", "value", F.lit(in_old).alias("o"), F.lit(1 - in_old).alias("n"))

    # Every column has a row, also between empty exports.
    seed = old.sparkSession.createDataFrame([(c, None, 0, 0) for c in names], "column_name string, value string, o int, n int")
    counts = values(old, 1).unionByName(values(new, 0)).unionByName(seed).groupBy("column_name", "value").agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
    rows_of = lambda export: F.greatest(export.agg(F.count(F.lit(1))).scalar(), F.lit(1)).cast("double")
    there = F.col("value").isNotNull()
    unseen = there & (F.col("o") == 0)
    shares = counts.withColumn("apart", F.abs(F.col("o") / rows_of(old) - F.col("n") / rows_of(new)))
    return shares.groupBy("column_name").agg(
        F.sum(F.when(~there, F.col("o")).otherwise(0)).alias("old_nulls"),
        F.sum(F.when(~there, F.col("n")).otherwise(0)).alias("new_nulls"),
        F.count_if(there & (F.col("o") > 0)).alias("old_values"),
        F.count_if(there & (F.col("n") > 0)).alias("new_values"),
        F.count_if(unseen).alias("unseen_values"),
        F.sum(F.when(unseen, F.col("n")).otherwise(0)).alias("unseen_rows"),
        F.least(F.sum("apart") / 2, F.lit(1.0)).alias("share_distance"),
    )
