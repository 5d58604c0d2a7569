"""Ready-to-run jobs over a folder of exports.

Each job takes a Spark session and a folder holding the exports as Parquet
(`store_lines`, the first export; `store_lines_delta`, the next one;
`store_lines_malformed`, an export that does not type; `store_returns`, returned lines;
`monthly_figures`, a monthly KPI series; `events`, what users did in the shop) and returns a DataFrame. Jobs that read the warehouse load it once per
session and export into a versioned store below the session's checkpoint folder,
then query the stored tables, as a scheduled load followed by dashboard queries
would. Jobs that show a whole load or refresh build their own store.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import approx, baskets, behaviour, comparison, constraints, dimensions, drilldown, forecast
from salesmart.operators import history, incremental, net_sales, quality, segments, semantic, staging
from salesmart.operators.facts import fact_sales as build_fact_sales
from salesmart.operators.joins import join_dimension
from salesmart.plans.correct import correcting_refresh as correct
from salesmart.plans.erase import ERASED, erase_lapsed_customers
from salesmart.plans.load import LoadResult, full_load, warehouse_references
from salesmart.plans.publish import publish_views, published_totals
from salesmart.plans.quarantine import load_with_quarantine as load_good_lines
from salesmart.plans.refresh import APPEND_ORDER, RefreshResult, incremental_refresh as refresh
from salesmart.plans.refresh import post_refresh_audit as refresh_audit
from salesmart.plans.returns import load_returns
from salesmart.schemas import CUSTOMER_HISTORY_SCHEMA, FACT_COLUMNS, FACT_REQUIRED, RAW_COLUMNS
from salesmart.session import new_work_folder
from salesmart.sources.exports import export_path, read_parquet_export, spread_over_cores
from salesmart.sources.store import Warehouse, WarehouseStore
from salesmart.streaming.duplicates import repeated_row_ids, start_duplicate_watch
from salesmart.streaming.fact_append import appended_lines, start_fact_append
from salesmart.streaming.monthly import monthly_sales_from_state, start_monthly_sales
from salesmart.streaming.sources import as_glob, read_export_stream
from salesmart.streaming.visits import EVENT_SCHEMA, start_visits, stored_visits

FIRST_EXPORT = "store_lines"
NEXT_EXPORT = "store_lines_delta"
MALFORMED_EXPORT = "store_lines_malformed"
MONTHLY_SERIES = "monthly_figures"
RETURNS_EXPORT = "store_returns"
EVENTS = "events"


# -- inputs -------------------------------------------------------------------


def raw_export(spark: SparkSession, folder: str, name: str = FIRST_EXPORT) -> DataFrame:
    """An export of `folder` as raw text, by name."""
    return read_parquet_export(spark, export_path(folder, name))


def typed_export(spark: SparkSession, folder: str, name: str = FIRST_EXPORT) -> DataFrame:
    """An export of `folder` after typing."""
    return staging.typed_staging(spread_over_cores(raw_export(spark, folder, name)))


def monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    """The stored monthly KPI series of `folder`."""
    return spark.read.parquet(export_path(folder, MONTHLY_SERIES))


# Loads and refreshes already run in this session, by application and input files.
_LOADED: dict[tuple, tuple[WarehouseStore, LoadResult]] = {}
_REFRESHED: dict[tuple, tuple[WarehouseStore, RefreshResult]] = {}
# Jobs may be called from several threads of one session; each input loads once.
_CACHE_LOCK = threading.RLock()


def _key(spark: SparkSession, folder: str, *exports: str) -> tuple:
    """Changes when a file of the exports is replaced."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([export_path(folder, name) for name in exports])
        .select("path", "length", "modificationTime")
    )
    return spark.sparkContext.applicationId, *sorted(map(tuple, files.collect()))


def load_first_export(spark: SparkSession, folder: str) -> tuple[WarehouseStore, LoadResult]:
    """A checked full load of the first export into a new store."""
    store = WarehouseStore(spark, new_work_folder(spark, "warehouse"))
    return store, full_load(spark, raw_export(spark, folder), store, spread_input=True)


def loaded_store(spark: SparkSession, folder: str) -> tuple[WarehouseStore, LoadResult]:
    """The store and load of the first export, loaded once per session."""
    key = _key(spark, folder, FIRST_EXPORT)
    with _CACHE_LOCK:
        if key not in _LOADED:
            _LOADED[key] = load_first_export(spark, folder)
        return _LOADED[key]


def loaded(spark: SparkSession, folder: str) -> LoadResult:
    """The warehouse of the first export, loaded once per session."""
    return loaded_store(spark, folder)[1]


def refreshed(spark: SparkSession, folder: str) -> tuple[WarehouseStore, RefreshResult]:
    """The warehouse after loading the first export and refreshing with the next."""
    key = _key(spark, folder, FIRST_EXPORT, NEXT_EXPORT)
    with _CACHE_LOCK:
        if key not in _REFRESHED:
            store, _ = load_first_export(spark, folder)
            _REFRESHED[key] = (store, refresh(spark, raw_export(spark, folder, NEXT_EXPORT), store, spread_input=True))
        return _REFRESHED[key]


def _warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return loaded(spark, folder).warehouse


# -- raw and typed staging ----------------------------------------------------


def typed_staging(spark: SparkSession, folder: str) -> DataFrame:
    """The first export typed: integers, fixed-point money, dates seven years later."""
    return typed_export(spark, folder)


def typing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every value of the malformed export that cannot be typed, to explain a failed load."""
    return staging.typing_rejects(raw_export(spark, folder, MALFORMED_EXPORT))


def raw_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first export as it lands."""
    return staging.raw_row_count(raw_export(spark, folder))


def raw_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest order-date text of the first export, compared as text."""
    return staging.raw_date_range(raw_export(spark, folder))


def raw_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty unchanged rows of the first export for a first look."""
    return staging.raw_preview(raw_export(spark, folder))


def typed_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest typed order and ship dates of the first export."""
    return staging.typed_date_range(typed_export(spark, folder))


def typed_sales_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest, largest and total typed line sales of the first export."""
    return staging.typed_sales_stats(typed_export(spark, folder))


def typed_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type names of the typed money columns, to confirm fixed-point typing."""
    return staging.typed_column_types(typed_export(spark, folder))


# -- star schema ----------------------------------------------------------------


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer records of the first export."""
    return dimensions.dim_customer(typed_export(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """One canonical record per product of the first export."""
    return dimensions.dim_product(typed_export(spark, folder))


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses of the first export with surrogate ids."""
    return dimensions.dim_geography(typed_export(spark, folder))


def unchecked_fact(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Fact rows of one export against its own geography, without any check."""
    typed = typed_export(spark, folder, name)
    return build_fact_sales(typed, dimensions.dim_geography(typed))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Unchecked fact rows of the next export against its own geography."""
    return unchecked_fact(spark, folder, NEXT_EXPORT)


def full_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a checked full load of the first export; returns the stored fact."""
    _, result = load_first_export(spark, folder)
    return result.warehouse.fact


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the good lines of the malformed export; each raw line with its faulty columns."""
    store = WarehouseStore(spark, new_work_folder(spark, "warehouse"))
    judged = load_good_lines(spark, raw_export(spark, folder, MALFORMED_EXPORT), store).judged
    return judged.select("row_id", (F.size("faulty_columns") == 0).alias("loaded"), "faulty_columns")


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the first export recorded under several records, and the one kept."""
    return dimensions.product_name_variants(typed_export(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each line of both exports with the customer record valid on its order date.

    The periods themselves are written as a table of their own.
    """
    exports = [typed_export(spark, folder), typed_export(spark, folder, NEXT_EXPORT)]
    table = new_work_folder(spark, "customer-history")
    history.customer_history(exports).write.parquet(table)
    periods = spark.read.schema(CUSTOMER_HISTORY_SCHEMA).parquet(table)
    return history.lines_with_record(exports[0].unionByName(exports[1]), periods)


def export_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """How the next export differs from the first one, column by column."""
    return comparison.export_comparison(raw_export(spark, folder), raw_export(spark, folder, NEXT_EXPORT))


def lapsed_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Every line after customers without an order for two years have lost their identity."""
    store, _ = load_first_export(spark, folder)
    wh = erase_lapsed_customers(store).warehouse
    named = join_dimension(wh.fact, wh.customer, ["customer_id"], "left")
    erased = F.startswith("customer_id", F.lit(ERASED))
    return named.select("row_id", "customer_id", "customer_name", "segment", erased.alias("erased"), "sales")


# -- checks ---------------------------------------------------------------------


def customer_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids of the next export with more than one name or segment."""
    return constraints.customer_key_conflicts(raw_export(spark, folder, NEXT_EXPORT))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per required fact column in the malformed export."""
    required = [c for c in FACT_REQUIRED if c in RAW_COLUMNS]
    return constraints.null_counts(raw_export(spark, folder, MALFORMED_EXPORT), required)


def foreign_key_orphan_lines(fact: DataFrame, wh: Warehouse) -> DataFrame:
    """Fact lines (row_id, order_date) with a reference their dimension lacks."""
    return constraints.orphan_lines(fact, warehouse_references(wh), ["row_id", "order_date"])


# -- semantic layer -------------------------------------------------------------


def sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly KPIs of the loaded first export."""
    wh = _warehouse(spark, folder)
    return semantic.sales_monthly(wh.fact, wh.date)


def sales_monthly_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year view of the stored monthly series."""
    return semantic.sales_monthly_yoy(monthly_series(spark, folder))


def sales_monthly_ma(spark: SparkSession, folder: str) -> DataFrame:
    """Three- and six-row moving averages of the stored monthly series."""
    return semantic.sales_monthly_ma(monthly_series(spark, folder))


def seasonality_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average sales per calendar month of the stored monthly series."""
    return semantic.seasonality(monthly_series(spark, folder))


def monthly_yoy_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year view of the loaded first export's monthly KPIs."""
    return semantic.sales_monthly_yoy(sales_monthly(spark, folder))


def yoy_latest_months(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty latest months against the year before."""
    return semantic.yoy_latest(monthly_yoy_from_lines(spark, folder))


def ma_earliest_months(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve earliest months with their moving averages."""
    return semantic.ma_earliest(semantic.sales_monthly_ma(sales_monthly(spark, folder)))


def seasonality_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly sales per calendar month of the loaded first export."""
    return semantic.seasonality(sales_monthly(spark, folder))


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard totals of the loaded first export."""
    return semantic.headline_kpis(_warehouse(spark, folder).fact)


def customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer KPIs of the loaded first export."""
    wh = _warehouse(spark, folder)
    return semantic.customer_sales(wh.fact, wh.customer)


def customer_sales_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Customer Pareto table of the loaded first export."""
    return semantic.customer_sales_ranked(customer_sales(spark, folder))


def top_customers_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sales from the top fifth of customers of the loaded first export."""
    return semantic.top_customers_share(customer_sales_ranked(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-product KPIs of the loaded first export."""
    wh = _warehouse(spark, folder)
    return semantic.product_sales(wh.fact, wh.product)


def geography_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address KPIs of the loaded first export."""
    wh = _warehouse(spark, folder)
    return semantic.geography_sales(wh.fact, wh.geography)


def order_basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines and units the orders of each segment and month have."""
    wh = _warehouse(spark, folder)
    return behaviour.order_basket_sizes(wh.fact, wh.customer)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each month's customers came back within a year."""
    return behaviour.customer_retention(_warehouse(spark, folder).fact)


def region_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per region against twelve rows before."""
    wh = _warehouse(spark, folder)
    return behaviour.region_month_growth(wh.fact, wh.geography)


def shipping_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Days to ship per order month and ship mode of the loaded first export."""
    wh = _warehouse(spark, folder)
    return semantic.shipping_lead_times(wh.fact, wh.date)


def discount_band_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Margins by year, category and discount band of the loaded first export."""
    wh = _warehouse(spark, folder)
    return semantic.discount_band_margins(wh.fact, wh.product)


def sales_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Sales at every level of time, product and place, subtotals included."""
    wh = _warehouse(spark, folder)
    return drilldown.sales_drilldown(wh.fact, wh.product, wh.geography)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance."""
    return baskets.products_bought_together(_warehouse(spark, folder).fact)


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per sub-category: the next twelve months, and the last six as a test."""
    wh = _warehouse(spark, folder)
    return forecast.sales_forecast(wh.fact, wh.product)


def net_sales_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the returns beside the first export; net sales by month, customer, product and address."""
    store, result = load_first_export(spark, folder)
    returns = load_returns(spark.read.parquet(export_path(folder, RETURNS_EXPORT)), store)
    return net_sales.net_sales_views(result.warehouse.fact, returns, result.warehouse.geography)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five groups of customers by how recently, how often and for how much they bought.

    The groups' definition is written to a work folder, with the measure of how compact they are.
    """
    behaviour_of = segments.buying_behaviour(_warehouse(spark, folder).fact)
    found = segments.find_segments(behaviour_of)
    columns = "means array<double>, deviations array<double>, centres array<array<double>>, spread double"
    row = (list(found.means), list(found.deviations), [list(c) for c in found.centres], found.spread)
    spark.createDataFrame([row], columns).coalesce(1).write.json(new_work_folder(spark, "segments"))
    return segments.assign_segments(behaviour_of, found)


# -- approximate KPIs -----------------------------------------------------------


def approx_monthly_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched monthly distinct orders, customers and products."""
    wh = _warehouse(spark, folder)
    return approx.approx_monthly_distinct_counts(wh.fact, wh.date)


def approx_product_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct customers and orders per product."""
    return approx.approx_product_reach(_warehouse(spark, folder).fact)


def approx_customer_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of customer sales totals."""
    return approx.approx_sales_quantiles(customer_sales(spark, folder))


def approx_top_customers_share(spark: SparkSession, folder: str) -> DataFrame:
    """Top-fifth customer share estimated from a sales quantile, without ranking."""
    return approx.approx_top_customers_share(customer_sales(spark, folder))


# -- validation and reconciliation ---------------------------------------------


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows beside fact rows of the loaded first export."""
    result = loaded(spark, folder)
    return quality.reconcile_row_counts(result.typed, result.warehouse.fact)


def dimension_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the four dimensions after loading the first export."""
    wh = _warehouse(spark, folder)
    return quality.dimension_counts(wh.customer, wh.product, wh.geography, wh.date)


def load_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row validation summary of the load of the first export."""
    result = loaded(spark, folder)
    wh = result.warehouse
    return quality.load_validation_report(result.typed, wh.customer, wh.product, wh.geography, wh.date, wh.fact)


def missing_geography_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines of the first export that the fact load drops for their address."""
    result = loaded(spark, folder)
    return quality.missing_geography(result.typed, result.warehouse.geography)


def fact_surplus_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows per line id in the unchecked fact of the next export."""
    return quality.fact_surplus_rows(unchecked_fact(spark, folder, NEXT_EXPORT))


def post_load_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and money totals after loading the first export."""
    return quality.post_load_totals(_warehouse(spark, folder).fact)


def reconcile_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly view totals beside the fact's totals."""
    return quality.reconcile(_warehouse(spark, folder).fact, sales_monthly(spark, folder), "monthly")


def reconcile_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer view totals beside the fact's totals."""
    return quality.reconcile(_warehouse(spark, folder).fact, customer_sales(spark, folder), "customer")


def reconcile_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product view totals beside the fact's totals."""
    return quality.reconcile(_warehouse(spark, folder).fact, product_sales(spark, folder), "product")


def reconcile_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Geography view totals beside the fact's totals."""
    return quality.reconcile(_warehouse(spark, folder).fact, geography_sales(spark, folder), "geography")


def semantic_view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and totals of the customer, product and geography views."""
    return quality.side_by_side(
        quality.view_totals(customer_sales(spark, folder), "customer"),
        quality.view_totals(product_sales(spark, folder), "product"),
        quality.view_totals(geography_sales(spark, folder), "geography"),
    )


def semantic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per grain: view rows and totals beside the fact's totals."""
    views = {
        "monthly": sales_monthly(spark, folder),
        "customer": customer_sales(spark, folder),
        "product": product_sales(spark, folder),
        "geography": geography_sales(spark, folder),
    }
    return quality.semantic_reconciliation(_warehouse(spark, folder).fact, views)


def duplicate_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids repeated in the next export, with their counts."""
    return quality.duplicate_row_ids(typed_export(spark, folder, NEXT_EXPORT))


def rows_not_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the next export whose id the loaded fact lacks."""
    return quality.rows_not_loaded(typed_export(spark, folder, NEXT_EXPORT), _warehouse(spark, folder).fact)


def audit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of repeated ids and not-yet-loaded lines of the next export."""
    return quality.audit_counts(typed_export(spark, folder, NEXT_EXPORT), _warehouse(spark, folder).fact)


def publish_semantic_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the loaded first export's warehouse and views for SQL users."""
    return publish_views(spark, loaded_store(spark, folder)[0])


# -- incremental refresh --------------------------------------------------------


def new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the next export the loaded warehouse has not seen."""
    return incremental.new_customers(typed_export(spark, folder, NEXT_EXPORT), _warehouse(spark, folder).customer)


def new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical records of products first seen in the next export."""
    return incremental.new_products(typed_export(spark, folder, NEXT_EXPORT), _warehouse(spark, folder).product)


def new_geographies(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses of the next export that are not members yet, with fresh ids."""
    return incremental.new_geographies(typed_export(spark, folder, NEXT_EXPORT), _warehouse(spark, folder).geography)


def new_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the next export to append, resolved against the extended geography."""
    typed = typed_export(spark, folder, NEXT_EXPORT)
    wh = _warehouse(spark, folder)
    added = incremental.new_geographies(typed, wh.geography)
    return incremental.new_facts(typed, wh.geography.unionByName(added), wh.fact)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact after refreshing the loaded first export with the next one."""
    return refreshed(spark, folder)[1].warehouse.fact


def post_refresh_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit counts and fact totals after the refresh."""
    result = refreshed(spark, folder)[1]
    return refresh_audit(result.typed, result.warehouse.fact)


def headline_kpis_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard totals after the refresh."""
    return semantic.headline_kpis(refreshed(spark, folder)[1].warehouse.fact)


def monthly_sales_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly KPIs after the refresh."""
    wh = refreshed(spark, folder)[1].warehouse
    return semantic.sales_monthly(wh.fact, wh.date)


def customer_pareto_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Top-fifth customer share after the refresh."""
    wh = refreshed(spark, folder)[1].warehouse
    ranked = semantic.customer_sales_ranked(semantic.customer_sales(wh.fact, wh.customer))
    return semantic.top_customers_share(ranked)


def correcting_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole fact after the next export has added lines and corrected loaded ones."""
    store, _ = load_first_export(spark, folder)
    return correct(spark, raw_export(spark, folder, NEXT_EXPORT), store, spread_input=True).warehouse.fact


def published_views_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and sales of every published view after a refresh, which renews them by itself."""
    store, _ = load_first_export(spark, folder)
    publish_views(spark, store)
    refresh(spark, raw_export(spark, folder, NEXT_EXPORT), store, spread_input=True)
    return published_totals(spark)


def refresh_rebuild_product_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose name after refresh differs from a rebuild over both exports."""
    wh = refreshed(spark, folder)[1].warehouse
    both = typed_export(spark, folder).unionByName(typed_export(spark, folder, NEXT_EXPORT))
    rebuilt = dimensions.dim_product(both)
    return (
        wh.product.select("product_id", F.col("product_name").alias("refreshed_name"))
        .join(rebuilt.select("product_id", F.col("product_name").alias("rebuilt_name")), "product_id")
        .where(~F.col("refreshed_name").eqNullSafe(F.col("rebuilt_name")))
    )


def refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a second refresh with the same export appends, per table (all zero)."""
    store, _ = load_first_export(spark, folder)
    delta = raw_export(spark, folder, NEXT_EXPORT)
    refresh(spark, delta, store)
    again = refresh(spark, delta, store).added
    rows = [(table, int(again.get(table, 0))) for table in ("dim_customer", "dim_product", "dim_geography", "dim_date", "fact_sales")]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint")


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped after its dimension appends, then run again to the end."""
    store, _ = load_first_export(spark, folder)
    delta = raw_export(spark, folder, NEXT_EXPORT)
    dimensions_only = [t for t in APPEND_ORDER if t != "fact_sales"]
    refresh(spark, delta, store, tables=dimensions_only)
    return refresh(spark, delta, store).warehouse.fact


# -- streaming ------------------------------------------------------------------


def streaming_fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the next export into a freshly loaded warehouse; returns appended lines."""
    store, _ = load_first_export(spark, folder)
    source = read_export_stream(spark, as_glob(export_path(folder, NEXT_EXPORT)))
    start_fact_append(source, store, new_work_folder(spark, "stream-checkpoint")).awaitTermination()
    return appended_lines(store).select(*FACT_COLUMNS)


def streaming_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the first export into live monthly KPIs; returns the view once it has arrived."""
    state = new_work_folder(spark, "stream-monthly")
    source = read_export_stream(spark, as_glob(export_path(folder, FIRST_EXPORT)))
    start_monthly_sales(source, state, f"{state}/_checkpoint").awaitTermination()
    return monthly_sales_from_state(spark, state)


def streaming_duplicate_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the next export through the repeated-id watch; returns the ids seen twice or more."""
    state = new_work_folder(spark, "stream-duplicates")
    source = read_export_stream(spark, as_glob(export_path(folder, NEXT_EXPORT)))
    start_duplicate_watch(source, state, f"{state}/_checkpoint").awaitTermination()
    return repeated_row_ids(spark, state)


def event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the user events into visits; returns the visits once all events have arrived."""
    state = new_work_folder(spark, "stream-visits")
    source = spark.readStream.schema(EVENT_SCHEMA).parquet(as_glob(export_path(folder, EVENTS)))
    start_visits(source, state, f"{state}/_checkpoint").awaitTermination()
    return stored_visits(spark, state)
