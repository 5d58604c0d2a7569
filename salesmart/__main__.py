"""Command line: load, refresh, publish and report on a warehouse.

    python -m salesmart load    --export PATH --warehouse ROOT [--format csv|parquet] [--single-line]
    python -m salesmart refresh --export PATH --warehouse ROOT [--format csv|parquet] [--single-line]
    python -m salesmart publish --warehouse ROOT
    python -m salesmart fold    --warehouse ROOT
    python -m salesmart report  VIEW --warehouse ROOT [--rows N]

Run it with `spark-submit` (or plain `python` for a local session); the session's
configuration, including `spark.checkpoint.dir`, comes from the launcher.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import quality, semantic
from salesmart.operators.dimensions import DEFAULT_CALENDAR_END, DEFAULT_CALENDAR_START
from salesmart.plans.load import full_load
from salesmart.plans.publish import publish_views, renew_views
from salesmart.plans.refresh import incremental_refresh
from salesmart.sources.exports import read_csv_export, read_parquet_export
from salesmart.sources.store import Warehouse, WarehouseStore

# Views the `report` command can show, by name.
REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "headline": lambda wh: semantic.headline_kpis(wh.fact),
    "monthly": lambda wh: semantic.sales_monthly(wh.fact, wh.date).orderBy("start_of_month"),
    "yoy": lambda wh: semantic.yoy_latest(semantic.sales_monthly_yoy(semantic.sales_monthly(wh.fact, wh.date))),
    "moving-averages": lambda wh: semantic.ma_earliest(semantic.sales_monthly_ma(semantic.sales_monthly(wh.fact, wh.date))),
    "seasonality": lambda wh: semantic.seasonality(semantic.sales_monthly(wh.fact, wh.date)).orderBy("month_number"),
    "customers": lambda wh: semantic.customer_sales(wh.fact, wh.customer).orderBy("sales", ascending=False),
    "pareto": lambda wh: semantic.top_customers_share(
        semantic.customer_sales_ranked(semantic.customer_sales(wh.fact, wh.customer))
    ),
    "products": lambda wh: semantic.product_sales(wh.fact, wh.product).orderBy("sales", ascending=False),
    "geography": lambda wh: semantic.geography_sales(wh.fact, wh.geography).orderBy("sales", ascending=False),
    "shipping": lambda wh: semantic.shipping_lead_times(wh.fact, wh.date).orderBy("start_of_month", "ship_mode"),
    "discounts": lambda wh: semantic.discount_band_margins(wh.fact, wh.product).orderBy("year", "category"),
    "totals": lambda wh: quality.post_load_totals(wh.fact),
}


def _read_export(spark: SparkSession, path: str, fmt: str, single_line: bool) -> DataFrame:
    if fmt == "parquet":
        return read_parquet_export(spark, path)
    return read_csv_export(spark, path, multiline=not single_line)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart", description="Retail sales warehouse on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, text in (("load", "rebuild the warehouse from an export"), ("refresh", "append an export's new rows")):
        cmd = commands.add_parser(name, help=text)
        cmd.add_argument("--export", required=True, help="export file, folder or glob")
        cmd.add_argument("--format", choices=("csv", "parquet"), default="csv")
        cmd.add_argument(
            "--single-line", action="store_true", help="no CSV value holds a line break: read large files in parallel"
        )
        cmd.add_argument("--warehouse", required=True, help="warehouse root folder")
        if name == "load":
            cmd.add_argument("--calendar-start", type=dt.date.fromisoformat, default=DEFAULT_CALENDAR_START)
            cmd.add_argument("--calendar-end", type=dt.date.fromisoformat, default=DEFAULT_CALENDAR_END)
    publish = commands.add_parser("publish", help="register tables and views for SQL users")
    publish.add_argument("--warehouse", required=True)
    fold = commands.add_parser("fold", help="rewrite the warehouse without its many small appends")
    fold.add_argument("--warehouse", required=True)
    report = commands.add_parser("report", help="show one view of the current warehouse")
    report.add_argument("view", choices=sorted(REPORTS))
    report.add_argument("--warehouse", required=True)
    report.add_argument("--rows", type=int, default=50)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"salesmart-{args.command}").getOrCreate()
    store = WarehouseStore(spark, args.warehouse)
    if args.command == "load":
        raw = _read_export(spark, args.export, args.format, args.single_line)
        result = full_load(spark, raw, store, args.calendar_start, args.calendar_end)
        quality.post_load_totals(result.warehouse.fact).show(truncate=False)
    elif args.command == "refresh":
        result = incremental_refresh(spark, _read_export(spark, args.export, args.format, args.single_line), store)
        for table, rows in result.added.items():
            print(f"{table}: {rows} rows added")
        for figure, value in result.audit.asDict().items():
            print(f"{figure}: {value}")
    elif args.command == "publish":
        publish_views(spark, store).show(truncate=False)
    elif args.command == "fold":
        store.fold_appends()
        renew_views(store)
    else:
        REPORTS[args.view](store.read()).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
