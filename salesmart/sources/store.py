"""Parquet storage of the warehouse, with whole-warehouse versions.

Layout below a root folder on a shared filesystem::

    versions/<version>/<table>/base/       rows written by a full load
    versions/<version>/<table>/<append>/   rows added by a refresh, or all rows after a correction
    versions/<version>/_appends/<append>/  marker naming the tables that an append counts for
    versions/<version>/_committed/         marker of a complete version
    _published/                            marker of a store whose views SQL users read

Readers see a version or an append only once its marker is written, so a load or refresh
that fails half-way changes no table. Names are numbered after the newest one that readers
see, whatever the clock says; a store therefore has one writer at a time. All reads and
writes go through Spark, so the root can be any Hadoop filesystem.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import (
    CORRECTIONS_SCHEMA,
    QUARANTINE_SCHEMA,
    RETURNS_SCHEMA,
    TYPED_SCHEMA,
    WAREHOUSE_SCHEMAS,
)
from salesmart.session import name_after, raise_unless_missing

# The typed export of each load and refresh, kept beside the warehouse tables.
STAGING_TABLE = "staging"
# Old and new values of loaded lines that later exports have corrected.
CORRECTIONS_TABLE = "corrections"
# Raw lines that a load has set aside.
QUARANTINE_TABLE = "quarantine"
# Returns of loaded lines, and returns of lines that the fact does not hold.
RETURNS_TABLE = "fact_returns"
UNMATCHED_RETURNS_TABLE = "unmatched_returns"

# Tables that hold rows only once an append has written some.
_OPTIONAL_SCHEMAS = {
    CORRECTIONS_TABLE: CORRECTIONS_SCHEMA,
    QUARANTINE_TABLE: QUARANTINE_SCHEMA,
    RETURNS_TABLE: RETURNS_SCHEMA,
    UNMATCHED_RETURNS_TABLE: RETURNS_SCHEMA,
}
_SCHEMAS = {**WAREHOUSE_SCHEMAS, STAGING_TABLE: TYPED_SCHEMA, **_OPTIONAL_SCHEMAS}

_BASE = "base"
_COMMIT_MARKER = "_committed"
_APPEND_MARKERS = "_appends"
_PUBLISHED_MARKER = "_published"
_APPEND_SCHEMA = "append string, table string, replaces boolean"

# Per table, the names of the folders that hold its rows.
Parts = dict[str, list[str]]


@dataclass(frozen=True)
class Warehouse:
    """The five tables of the star schema."""

    customer: DataFrame
    product: DataFrame
    geography: DataFrame
    date: DataFrame
    fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.customer,
            "dim_product": self.product,
            "dim_geography": self.geography,
            "dim_date": self.date,
            "fact_sales": self.fact,
        }


class WarehouseStore:
    """Versioned Parquet tables below `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _write_marker(self, path: str, rows: list[tuple], schema: str, mode: str = "errorifexists") -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).json(path)

    def _read_markers(self, path: str, schema: str) -> DataFrame:
        """The markers matching `path`; empty if there are none."""
        try:
            return self.spark.read.schema(schema).json(path)
        except AnalysisException as error:
            raise_unless_missing(error)
            return self.spark.createDataFrame([], schema)

    # -- versions -------------------------------------------------------------

    def _newest_version(self) -> str | None:
        markers = self._read_markers(f"{self.root}/versions/*/{_COMMIT_MARKER}", "version string")
        return markers.agg(F.max("version")).first()[0]

    def begin_version(self) -> str:
        """Folder of a new, not yet visible version."""
        return f"{self.root}/versions/{name_after(self._newest_version())}"

    def commit(self, version: str) -> None:
        """Make `version` the one readers see."""
        name = version.rsplit("/", 1)[-1]
        self._write_marker(f"{version}/{_COMMIT_MARKER}", [(name,)], "version string")

    def current_version(self) -> str | None:
        """The newest committed version, or None before the first load."""
        newest = self._newest_version()
        return None if newest is None else f"{self.root}/versions/{newest}"

    def require_version(self) -> str:
        version = self.current_version()
        if version is None:
            raise RuntimeError(f"no warehouse has been loaded into {self.root}")
        return version

    # -- appends --------------------------------------------------------------

    def _appends(self, version: str) -> list[tuple[str, str, bool]]:
        """(append, table, replaces) of all committed appends, oldest first."""
        markers = self._read_markers(f"{version}/{_APPEND_MARKERS}/*", _APPEND_SCHEMA)
        return sorted((r["append"], r["table"], bool(r["replaces"])) for r in markers.collect())

    def appends(self, version: str) -> Parts:
        """Per table, the names of its committed appends, oldest first."""
        found: Parts = {}
        for name, table, _ in self._appends(version):
            found.setdefault(table, []).append(name)
        return found

    def begin_append(self, version: str) -> str:
        """Name of a new, not yet visible append; give it to `write_table` as the part."""
        return name_after(max((names[-1] for names in self.appends(version).values()), default=None))

    def commit_append(self, version: str, append: str, changes: dict[str, bool]) -> None:
        """Make what `append` wrote into the tables `changes` visible, all at once.

        A table mapped to True consists of that part alone from now on; others gain its rows.
        """
        rows = [(append, table, replaces) for table, replaces in changes.items()]
        self._write_marker(f"{version}/{_APPEND_MARKERS}/{append}", rows, _APPEND_SCHEMA)

    # -- tables ---------------------------------------------------------------

    def write_table(self, version: str, table: str, df: DataFrame, part: str = _BASE) -> DataFrame:
        """Write `df` as one part of `table` in `version`; returns the stored rows."""
        df.write.mode("errorifexists").parquet(f"{version}/{table}/{part}")
        return self.read_parts(version, table, [part])

    def read_parts(self, version: str, table: str, parts: list[str]) -> DataFrame:
        """The named parts of one table, read with its fixed schema; empty for no parts."""
        schema = _SCHEMAS[table]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{version}/{table}/{part}" for part in parts))

    def visible_parts(self, version: str, append: str = "", changes: dict[str, bool] | None = None) -> Parts:
        """Per table, the parts that make up its rows; of the typed exports, the newest.

        With `append` and `changes`, as they would be once `commit_append` has taken these.
        """
        parts = {table: [] if table in _OPTIONAL_SCHEMAS else [_BASE] for table in _SCHEMAS}
        coming = [(append, table, replaces) for table, replaces in (changes or {}).items()]
        for name, table, replaces in [*self._appends(version), *coming]:
            parts[table] = [name] if replaces or table == STAGING_TABLE else [*parts[table], name]
        return parts

    def read(self, version: str | None = None, parts: Parts | None = None) -> Warehouse:
        """The warehouse as of `version` (default: the current one), or as these parts make it up."""
        version = version or self.require_version()
        parts = parts or self.visible_parts(version)
        return Warehouse(*(self.read_parts(version, table, parts[table]) for table in WAREHOUSE_SCHEMAS))

    def read_table(self, table: str, version: str | None = None) -> DataFrame:
        """One table by name, also one that stands beside the star schema."""
        version = version or self.require_version()
        return self.read_parts(version, table, self.visible_parts(version)[table])

    def newest_export(self, version: str | None = None) -> DataFrame:
        """The typed export that the last load or refresh of `version` took in."""
        return self.read_table(STAGING_TABLE, version)

    def fold_appends(self) -> str:
        """Rewrite the current version as a new one without appends; returns its folder.

        Many small appends, as a stream makes them, leave many small files to read.
        """
        current = self.require_version()
        folded = self.begin_version()
        append, beside = self.begin_append(folded), {}
        for table, parts in self.visible_parts(current).items():
            if table not in _OPTIONAL_SCHEMAS:
                self.write_table(folded, table, self.read_parts(current, table, parts))
            elif parts:
                self.write_table(folded, table, self.read_parts(current, table, parts), append)
                beside[table] = True
        if beside:
            self.commit_append(folded, append, beside)
        self.commit(folded)
        return folded

    # -- published views ------------------------------------------------------

    def mark_published(self) -> None:
        """Record that SQL users read this store, so that loads and refreshes renew its views."""
        self._write_marker(f"{self.root}/{_PUBLISHED_MARKER}", [(True,)], "published boolean", "ignore")

    def is_published(self) -> bool:
        return not self._read_markers(f"{self.root}/{_PUBLISHED_MARKER}", "published boolean").isEmpty()
