"""Publishing the warehouse for SQL users under fixed names.

Namespaces `stg`, `dw` and `sem` are created if absent. Every name is a view over Parquet
folders: the warehouse tables and the newest typed export over the store's own files, each
semantic and audit view over a snapshot computed when it is published.

Once a store is published, every load, refresh and streamed batch renews its views. All
snapshots are computed first, over rows that readers do not see yet; only then are the names
switched and the rows committed. If anything fails, every name is pointed back, so tables and
views change together or not at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality, semantic
from salesmart.plans.concurrent import run_together
from salesmart.session import new_stamp
from salesmart.sources.store import STAGING_TABLE, Parts, Warehouse, WarehouseStore

NAMESPACES = ("stg", "dw", "sem")
ViewBuilder = Callable[[Callable[[str], DataFrame]], DataFrame]
TYPED_VIEW = ("stg", "v1_fact_sales_typed")


def semantic_views(wh: Warehouse, audited: DataFrame) -> list[list[tuple[str, ViewBuilder]]]:
    """Builders of the nine analytical and two audit views, in dependency waves.

    Each builder receives a lookup of the snapshots published in earlier waves, so
    stacked views read their base view's snapshot instead of recomputing it. Views
    within a wave are independent. `audited` is the typed export the audit views
    compare with the fact.
    """
    return [
        [
            ("v_sales_monthly", lambda _: semantic.sales_monthly(wh.fact, wh.date)),
            ("v_customer_sales", lambda _: semantic.customer_sales(wh.fact, wh.customer)),
            ("v_product_sales", lambda _: semantic.product_sales(wh.fact, wh.product)),
            ("v_geography_sales", lambda _: semantic.geography_sales(wh.fact, wh.geography)),
            ("v_dq_duplicate_row_ids", lambda _: quality.duplicate_row_ids(audited)),
            ("v_dq_new_rows_not_loaded", lambda _: quality.rows_not_loaded(audited, wh.fact)),
        ],
        [
            ("v_sales_monthly_yoy", lambda t: semantic.sales_monthly_yoy(t("v_sales_monthly"))),
            ("v_sales_monthly_ma", lambda t: semantic.sales_monthly_ma(t("v_sales_monthly"))),
            ("v_seasonality_avg_monthly_sales", lambda t: semantic.seasonality(t("v_sales_monthly"))),
            ("v_customer_sales_ranked", lambda t: semantic.customer_sales_ranked(t("v_customer_sales"))),
        ],
        [
            (
                "v_kpi_top20pct_customers_sales_share",
                lambda t: semantic.top_customers_share(t("v_customer_sales_ranked")),
            ),
        ],
    ]


def _files(folder: str, parts: list[str]) -> str:
    """Query of all rows in these parts of a folder."""
    pattern = parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"
    return f"SELECT * FROM parquet.`{folder}/{pattern}`"


def compute_views(store: WarehouseStore, version: str, parts: Parts) -> dict[tuple[str, str], str]:
    """Compute every view over these parts of a version; returns each name's new query.

    Writes snapshots only: the views that SQL users see stay as they are.
    """
    spark, wh = store.spark, store.read(version, parts)
    queries = {("dw", table): _files(f"{version}/{table}", parts[table]) for table in wh.tables()}
    queries[TYPED_VIEW] = _files(f"{version}/{STAGING_TABLE}", parts[STAGING_TABLE])
    folder = f"{version}/published/{new_stamp()}"

    def snapshot(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    for wave in semantic_views(wh, store.read_parts(version, STAGING_TABLE, parts[STAGING_TABLE])):
        run_together(*(lambda n=name, b=build: b(snapshot).write.parquet(f"{folder}/{n}") for name, build in wave))
        queries |= {("sem", name): _files(folder, [name]) for name, _ in wave}
    return queries


def _current_query(spark: SparkSession, name: str) -> str | None:
    """The query behind a view, or None if there is no such view."""
    if not spark.catalog.tableExists(name):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return described.where("col_name = 'View Text'").first()["data_type"]


@contextmanager
def switched_views(spark: SparkSession, queries: dict[tuple[str, str], str]) -> Iterator[None]:
    """Give all names their new queries; if that or the block fails, they get the old ones back."""
    for ns in NAMESPACES:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}")
    before = {f"{ns}.{name}": _current_query(spark, f"{ns}.{name}") for ns, name in queries}
    try:
        for (ns, name), query in queries.items():
            spark.sql(f"CREATE OR REPLACE VIEW {ns}.{name} AS {query}")
        yield
    except BaseException:
        for name, query in before.items():
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}" if query else f"DROP VIEW IF EXISTS {name}")
        raise


def view_names(queries: dict[tuple[str, str], str]) -> list[tuple[str, str]]:
    """(namespace, name) of the views proper, without the warehouse tables."""
    return [(ns, name) for ns, name in queries if ns != "dw"]


def publish_views(spark: SparkSession, store: WarehouseStore) -> DataFrame:
    """Publish the store for SQL users; one row per view.

    Returns namespace, view_name and row_count, where row_count is the row count of
    a SQL query on the registered name.
    """
    version = store.require_version()
    queries = compute_views(store, version, store.visible_parts(version))
    with switched_views(spark, queries):
        store.mark_published()
    rows = [(ns, name, spark.table(f"{ns}.{name}").count()) for ns, name in view_names(queries)]
    return spark.createDataFrame(rows, "namespace string, view_name string, row_count bigint")


def published_totals(spark: SparkSession) -> DataFrame:
    """What SQL users find now: rows and total sales of every view, by querying its name."""
    views = [r for ns in ("stg", "sem") for r in spark.sql(f"SHOW VIEWS IN {ns}").collect()]
    names = [f"{r['namespace']}.{r['viewName']}" for r in views if not r["isTemporary"]]

    def totals(name: str) -> tuple:
        view = spark.table(name)
        sales = F.sum("sales") if "sales" in view.columns else F.lit(None)
        return *name.split("."), *view.agg(F.count(F.lit(1)), sales.cast("decimal(38,4)")).first()

    rows = run_together(*(lambda n=name: totals(n) for name in names))
    return spark.createDataFrame(rows, "namespace string, view_name string, row_count bigint, sales decimal(38,4)")


def commit_and_renew(store: WarehouseStore, version: str, parts: Parts, commit: Callable[[], None]) -> None:
    """Commit rows, and with them the views over `parts` if the store is published."""
    if not store.is_published():
        commit()
        return
    with switched_views(store.spark, compute_views(store, version, parts)):
        commit()


def renew_views(store: WarehouseStore) -> None:
    """Compute the views of a published store again, over its current rows."""
    version = store.require_version()
    commit_and_renew(store, version, store.visible_parts(version), lambda: None)
