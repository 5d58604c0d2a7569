"""Reading raw sales exports.

An export is 21 text columns. It arrives either as a header CSV file (the format of
the source system) or as Parquet with the same string columns. Both readers apply the
fixed raw schema, so nothing is inferred and columns are taken by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import RAW_COLUMNS, RAW_SCHEMA

# A value no export contains. Giving it as the CSV null marker leaves the parser's
# own rule in place: an unquoted empty field is null, a quoted one ("") is ''.
_NO_NULL_MARKER = "\u0000"

# Records of one written CSV file. With quoted line breaks a file is read by one task.
RECORDS_PER_FILE = 100_000


def csv_options(encoding: str = "UTF-8", multiline: bool = True) -> dict[str, object]:
    """Reader options for export CSV files.

    Comma separated, double-quote quoting with a doubled quote inside a value, blanks
    kept, and any record with the wrong number of fields failing the read. Quoted line
    breaks need `multiline`, which makes each file one task; exports without line
    breaks in values can turn it off to split large files.
    """
    return {
        "header": True,
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "multiLine": multiline,
        "encoding": encoding,
        "nullValue": _NO_NULL_MARKER,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "enforceSchema": True,
        "mode": "FAILFAST",
    }


def read_csv_export(
    spark: SparkSession, path: str, encoding: str = "UTF-8", multiline: bool = True
) -> DataFrame:
    """All 21 columns of a header CSV export (a file, folder or glob) as text."""
    return (
        spark.read.schema(RAW_SCHEMA)
        .options(**csv_options(encoding, multiline))
        .csv(path)
    )


def write_csv_export(raw: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write an export in the CSV form `read_csv_export` reads back unchanged.

    However large the export is, no file holds more than `records_per_file` records.
    """
    (
        raw.select(*RAW_COLUMNS)
        .write.mode("errorifexists")
        .options(
            header=True,
            sep=",",
            quote='"',
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            encoding="UTF-8",
            maxRecordsPerFile=records_per_file,
        )
        .csv(path)
    )


def read_parquet_export(spark: SparkSession, path: str) -> DataFrame:
    """An export stored as Parquet string columns, with the raw schema applied."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def spread_over_cores(df: DataFrame) -> DataFrame:
    """`df`, redistributed when it has far fewer partitions than the cluster has cores.

    A small export stored as one Parquet row group is read by a single task; typing
    and key work then run on one core. This shuffles the whole export, so it is meant for
    small ones: an export that gives at least half of the cores work is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def export_path(folder: str, name: str) -> str:
    """Path of the Parquet export `name` inside `folder`."""
    return f"{folder.rstrip('/')}/{name}.parquet"
