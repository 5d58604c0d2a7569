"""Per-batch results of a streaming job, kept as files without deleting any.

Every attempt at a micro-batch writes its own folder,
`<state>/<kind>/epoch=<n>/batch=<id>/attempt=<name>`. A batch that Spark replays after a
failure therefore adds a newer attempt instead of replacing files, and readers take
the newest attempt of each batch: the stream only moves past a batch once an attempt
has finished, and a later attempt exists only if an earlier one did not.

The first batch of each epoch merges everything before it into one result. Readers need
only the newest epoch: at most `EPOCH_BATCHES` batches and that merged result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.session import name_after, raise_unless_missing

EPOCH_BATCHES = 32

# Stands for all batches before an epoch.
_MERGED = -1


def _newest_epoch(spark: SparkSession, base: str) -> int:
    """The newest epoch whose merged result is complete; 0 before the first merge."""
    try:
        return spark.read.schema("epoch bigint").json(f"{base}/_merged/*").agg(F.max("epoch")).first()[0] or 0
    except AnalysisException as error:
        raise_unless_missing(error)
        return 0


def _stored(spark: SparkSession, base: str, epoch: int, schema: str) -> DataFrame:
    """Every attempt of an epoch's batches, with its batch and attempt."""
    full = T.StructType.fromDDL(f"{schema}, batch bigint, attempt string")
    folder = f"{base}/epoch={epoch}"
    try:
        return spark.read.schema(full).option("basePath", folder).parquet(f"{folder}/batch=*/attempt=*")
    except AnalysisException as error:
        raise_unless_missing(error)
        return spark.createDataFrame([], full)


def _write_attempt(df: DataFrame, base: str, epoch: int, batch_id: int, schema: str) -> None:
    earlier = _stored(df.sparkSession, base, epoch, schema).where(F.col("batch") == batch_id)
    attempt = name_after(earlier.agg(F.max("attempt")).first()[0])
    df.write.mode("errorifexists").parquet(f"{base}/epoch={epoch}/batch={batch_id}/attempt={attempt}")


def write_batch(
    df: DataFrame, state: str, kind: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Store one attempt of batch `batch_id`'s `kind` result.

    `merge` reduces the rows of several batches to the rows of one.
    """
    spark = df.sparkSession
    base = f"{state}/{kind}"
    epoch = batch_id // EPOCH_BATCHES
    if epoch > _newest_epoch(spark, base):
        _write_attempt(merge(read_batches(spark, state, kind, schema)), base, epoch, _MERGED, schema)
        spark.createDataFrame([(epoch,)], "epoch bigint").coalesce(1).write.json(f"{base}/_merged/{epoch}")
    _write_attempt(df, base, epoch, batch_id, schema)


def read_batches(spark: SparkSession, state: str, kind: str, schema: str) -> DataFrame:
    """The newest attempt of every stored batch of `kind`, old ones merged; empty before the first."""
    base = f"{state}/{kind}"
    stored = _stored(spark, base, _newest_epoch(spark, base), schema)
    # At most one row per batch of an epoch and its merged result.
    newest = stored.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    kept = stored.join(F.broadcast(newest), ["batch", "attempt"], "left_semi")
    return kept.select(*T.StructType.fromDDL(schema).names)
