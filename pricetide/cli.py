"""Run the jobs from a shell or a scheduler. Secrets come from the environment, never from arguments."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics.fetching import missing_pages
from pricetide.jobs import (
    exports,
    fetch,
    imports,
    price_history,
    price_tasks,
    product_table,
    stock_bars,
)
from pricetide.operators.cleaning import DEFAULT_RULES, CleaningRules
from pricetide.operators.constraints import PRODUCT_CONTRACT, with_violations
from pricetide.operators.listings import flatten_listings
from pricetide.plans.catalog import all_plans
from pricetide.session import build_session
from pricetide.sinks.database import Database
from pricetide.sinks.warehouse import LAYOUTS, Warehouse
from pricetide.sources.archive import read_archive
from pricetide.sources.inputs import read_files, stream_files
from pricetide.sources.transports import HttpTransport
from pricetide.sources.watchlist import read_watchlist
from pricetide.streaming.bars import stream_daily_bars
from pricetide.streaming.offers import stream_latest_offers, stream_price_drops
from pricetide.streaming.price_history import stream_price_history
from pricetide.streaming.responses import stream_fetch_health, stream_listings

Args = argparse.Namespace

# Streams that need no input other than their source, as (start function, input type).
_STREAMS = {
    "listings": (stream_listings, "search_pages"),
    "fetch-health": (stream_fetch_health, "search_pages"),
    "latest-offers": (stream_latest_offers, "raw_listings"),
    "price-drops": (stream_price_drops, "raw_listings"),
    "bars": (stream_daily_bars, "series_payloads"),
}

_ARGUMENTS = {
    "--warehouse": dict(required=True, help="folder of the tables to keep"),
    "--watchlist": dict(
        required=True, help="JSON file of watched products, or a folder of them"
    ),
    "--responses": dict(
        help="Parquet search responses; by default those fetched into the warehouse"
    ),
    "--payloads": dict(
        help="Parquet series payloads; by default those fetched into the warehouse"
    ),
    "--listings": dict(required=True, help="Parquet files of saved raw results"),
    "--tickers": dict(required=True, help="Parquet files of followed symbols"),
    "--archive": dict(
        required=True, help="folder of old snapshot files, or a Parquet table of them"
    ),
    "--folder": dict(
        required=True, help="folder for the files, as an absolute path or a URI"
    ),
    "--source": dict(required=True, help="folder in which Parquet files arrive"),
    "--every": dict(
        help="keep running at this interval, such as '5 minutes'; by default stop when caught up"
    ),
    "--date": dict(type=date.fromisoformat, required=True, help="the run's date"),
    "--dates": dict(
        type=date.fromisoformat,
        nargs="+",
        help="the run dates to process; by default all",
    ),
    "--first-date": dict(type=date.fromisoformat),
    "--last-date": dict(type=date.fromisoformat),
    "--base-url": dict(required=True, help="scheme and host of the service"),
    "--site": dict(required=True, help="the marketplace's site code"),
    "--retry-missing": dict(
        action="store_true", help="also ask again for pages that landed unusable"
    ),
    "--connections": dict(
        type=int, default=8, help="the most connections to open at once"
    ),
    "--free-shipping-threshold": dict(
        type=float, default=DEFAULT_RULES.free_shipping_threshold
    ),
    "--fence-width": dict(type=float, default=DEFAULT_RULES.fence_width),
    "--run-folder": dict(
        required=True,
        help="where this run's tasks hand over; reuse it to resume the run",
    ),
    "--jdbc-url": dict(required=True),
    "--target-jdbc-url": dict(
        dest="jdbc_url", help="load this database instead of the warehouse's tables"
    ),
    "--unused-days": dict(
        type=float, default=7, help="how long a path must have been out of use"
    ),
    "--table-options": dict(
        default="", help="text to append to CREATE TABLE, such as distribution keys"
    ),
    "--skip-invalid": dict(
        action="store_true",
        help="leave out rows that break the limits, instead of failing",
    ),
    "--data-dir": dict(required=True, help="folder of input tables"),
    "--output": dict(
        help="new folder for the result as Parquet; by default its first rows are printed"
    ),
    "task": dict(choices=[*price_tasks.TASKS, "remaining"]),
    "table": dict(choices=LAYOUTS, metavar="table", help="one of: %(choices)s"),
    "stream": dict(choices=_STREAMS),
    "plan": dict(choices=all_plans(), metavar="plan", help="one of: %(choices)s"),
}
_SERVICE_OPTIONS = ("--date", "--base-url", "--connections")
_DATABASE_OPTIONS = ("--connections", "--table-options", "--skip-invalid")
_TARGET_OPTIONS = ("--target-jdbc-url", "--table-options")
_CLEANING_OPTIONS = ("--watchlist", "--free-shipping-threshold", "--fence-width")


def _build_cleaning_rules(args: Args) -> CleaningRules:
    return CleaningRules(
        free_shipping_threshold=args.free_shipping_threshold,
        fence_width=args.fence_width,
    )


def _build_database(args: Args) -> Database:
    user = os.environ.get("PRICETIDE_DB_USER")
    password = os.environ.get("PRICETIDE_DB_PASSWORD")
    return Database(args.jdbc_url, user, password, args.connections)


def _read_responses(spark: SparkSession, args: Args) -> DataFrame:
    if args.responses:
        return read_files(spark, args.responses, "search_pages")
    return Warehouse(spark, args.warehouse)["search_responses"].read()


def _read_listings_and_watchlist(
    spark: SparkSession, args: Args
) -> tuple[DataFrame, DataFrame]:
    return flatten_listings(
        read_files(spark, args.listings, "raw_listings")
    ), read_watchlist(spark, args.watchlist)


def _fetch_pages(spark: SparkSession, args: Args) -> None:
    """Fetch search pages for the watchlist, using the token in PRICETIDE_ACCESS_TOKEN."""
    watchlist = read_watchlist(spark, args.watchlist)
    warehouse = Warehouse(spark, args.warehouse)
    transport = HttpTransport(args.base_url, args.connections)
    token = os.environ.get("PRICETIDE_ACCESS_TOKEN")
    if args.retry_missing:
        existing_responses = warehouse["search_responses"].read([args.date.isoformat()])
        fetch.refetch_pages(
            missing_pages(existing_responses, watchlist),
            warehouse,
            transport,
            args.site,
            token,
        )
    fetch.fetch_search_pages(
        watchlist, [args.date], warehouse, transport, args.site, token
    )


def _run(spark: SparkSession, args: Args) -> None:
    """Run the daily price job on fetched responses, then print quarantine counts and constraint violations."""
    warehouse = Warehouse(spark, args.warehouse)
    price_history.run_price_history(
        args.watchlist,
        _read_responses(spark, args),
        warehouse,
        args.dates,
        _build_cleaning_rules(args),
    )
    quarantined, violations = (
        price_history.filter_run_dates(warehouse[table_name].read(), args.dates)
        for table_name in ("response_quarantine", "product_violations")
    )
    quarantined.groupBy("search_date", "reason").count().show()
    violations.filter("n_rows > 0").show()


def _fetch_and_load(spark: SparkSession, args: Args) -> None:
    """Fetch, clean and load one date in a single run, using the token in PRICETIDE_ACCESS_TOKEN."""
    transport = HttpTransport(args.base_url, args.connections)
    token = os.environ.get("PRICETIDE_ACCESS_TOKEN")
    marketplace = fetch.Marketplace(transport, args.site, token)
    warehouse = Warehouse(spark, args.warehouse)
    target = (
        imports.database_target(spark, _build_database(args), args.table_options)
        if args.jdbc_url
        else None
    )
    price_tasks.fetch_and_load_prices(
        args.watchlist,
        [args.date],
        marketplace,
        warehouse,
        target,
        rules=_build_cleaning_rules(args),
    )


def _run_tasks(spark: SparkSession, args: Args) -> None:
    """Run one task of the price job, or all remaining tasks."""
    warehouse = Warehouse(spark, args.warehouse)
    responses = _read_responses(spark, args)
    run = price_tasks.PriceRun(
        args.watchlist,
        responses,
        warehouse,
        args.run_folder,
        args.dates,
        _build_cleaning_rules(args),
    )
    if args.task == "remaining":
        price_tasks.run_remaining_tasks(run)
    else:
        price_tasks.run_task(run, args.task)


def _backfill(spark: SparkSession, args: Args) -> None:
    """Backfill dates missing from the warehouse using saved raw results."""
    inputs = _read_listings_and_watchlist(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    price_history.backfill_price_history(
        *inputs, warehouse, args.first_date, args.last_date, _build_cleaning_rules(args)
    ).show()


def _reprocess(spark: SparkSession, args: Args) -> None:
    """Reprocess saved raw results, overwriting existing rows for the same dates and searches."""
    inputs = _read_listings_and_watchlist(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    product_table.replace_search_days(*inputs, warehouse, _build_cleaning_rules(args))


def _repair(spark: SparkSession, args: Args) -> None:
    """Remove exact duplicates from the product table and rebuild the summary."""
    warehouse = Warehouse(spark, args.warehouse)
    product_table.repair_double_loads(warehouse["products"].read(), warehouse)


def _relabel(spark: SparkSession, args: Args) -> None:
    """Apply the current watchlist labels to historical rows in the product table."""
    report = product_table.relabel_products(
        read_watchlist(spark, args.watchlist), Warehouse(spark, args.warehouse)
    )
    report.filter("n_relabelled > 0").show()


def _compact(spark: SparkSession, args: Args) -> None:
    """Compact a table's small files."""
    Warehouse(spark, args.warehouse)[args.table].compact()


def _list_retired_paths(spark: SparkSession, args: Args) -> None:
    """Print a table's unused paths that are past the retention period and safe to delete."""
    for path in Warehouse(spark, args.warehouse)[args.table].retired_paths(
        timedelta(days=args.unused_days)
    ):
        print(path)


def _import_archive(spark: SparkSession, args: Args) -> None:
    """Import a folder of legacy snapshots into the product table."""
    warehouse = Warehouse(spark, args.warehouse)
    imports.import_archive(read_archive(spark, args.archive), warehouse)
    warehouse["archive_problems"].read().groupBy("problem").count().show()


def _export(spark: SparkSession, args: Args) -> None:
    """Export cleaned listings as files in the legacy column-oriented format."""
    exports.export_filtered_files(
        *_read_listings_and_watchlist(spark, args),
        args.folder,
        _build_cleaning_rules(args)
    )


def _export_searches(spark: SparkSession, args: Args) -> None:
    """Export fetched searches as the legacy raw, selected and metadata files."""
    exports.export_search_files(
        price_history.filter_run_dates(_read_responses(spark, args), args.dates),
        args.folder,
    )


def _load_database(spark: SparkSession, args: Args) -> None:
    """Load new dates into a SQL database, authenticating with PRICETIDE_DB_USER and PRICETIDE_DB_PASSWORD."""
    products = Warehouse(spark, args.warehouse)["products"].read()
    if args.skip_invalid:
        products = with_violations(products, PRODUCT_CONTRACT.checks()).filter(
            "reasons = ''"
        )
    imports.load_database(products, _build_database(args), args.table_options)


def _fetch_series(spark: SparkSession, args: Args) -> None:
    """Fetch daily series for the tracked tickers, using the API key in PRICETIDE_API_KEY."""
    tickers = read_files(spark, args.tickers, "tickers")
    warehouse = Warehouse(spark, args.warehouse)
    transport = HttpTransport(args.base_url, args.connections)
    api_key = os.environ.get("PRICETIDE_API_KEY")
    fetch.fetch_daily_series(tickers, args.date, warehouse, transport, api_key)


def _load_bars_to_database(spark: SparkSession, args: Args) -> None:
    """Fetch daily series for the tracked tickers and load new bars into a SQL database."""
    tickers = read_files(spark, args.tickers, "tickers")
    warehouse = Warehouse(spark, args.warehouse)
    transport = HttpTransport(args.base_url, args.connections)
    api_key = os.environ.get("PRICETIDE_API_KEY")
    stock_bars.run_bar_history(
        tickers,
        args.date,
        transport,
        api_key,
        _build_database(args),
        warehouse,
        args.table_options,
    )


def _merge_bars(spark: SparkSession, args: Args) -> None:
    """Parse fetched payloads into typed bars and merge them into the bar table."""
    warehouse = Warehouse(spark, args.warehouse)
    source = "series_payloads"
    payloads = (
        read_files(spark, args.payloads, source)
        if args.payloads
        else warehouse[source].read()
    )
    stock_bars.extract_daily_bars(payloads, warehouse)
    stock_bars.load_daily_bars(payloads, warehouse)
    warehouse["bar_profile"].read().show()


def _stream_prices(spark: SparkSession, args: Args) -> None:
    """Update the product and summary tables from a stream of raw results."""
    raw_listings = stream_files(spark, args.source, "raw_listings")
    watchlist = read_watchlist(spark, args.watchlist)
    warehouse = Warehouse(spark, args.warehouse)
    stream_price_history(
        raw_listings, watchlist, warehouse, _build_cleaning_rules(args), args.every
    ).awaitTermination()


def _stream(spark: SparkSession, args: Args) -> None:
    """Run the selected streaming query to update its table from incoming files."""
    start, source = _STREAMS[args.stream]
    stream_df = stream_files(spark, args.source, source)
    start(
        stream_df, Warehouse(spark, args.warehouse), every=args.every
    ).awaitTermination()


def _report(spark: SparkSession, args: Args) -> None:
    """Run a named plan on a folder of input tables."""
    result = all_plans()[args.plan](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


_COMMANDS = {
    "fetch-pages": (
        _fetch_pages,
        "--warehouse",
        "--watchlist",
        *_SERVICE_OPTIONS,
        "--site",
        "--retry-missing",
    ),
    "run": (_run, "--warehouse", *_CLEANING_OPTIONS, "--responses", "--dates"),
    "fetch-and-load": (
        _fetch_and_load,
        "--warehouse",
        *_CLEANING_OPTIONS,
        *_SERVICE_OPTIONS,
        "--site",
        *_TARGET_OPTIONS,
    ),
    "task": (
        _run_tasks,
        "task",
        "--warehouse",
        *_CLEANING_OPTIONS,
        "--responses",
        "--dates",
        "--run-folder",
    ),
    "backfill": (
        _backfill,
        "--warehouse",
        *_CLEANING_OPTIONS,
        "--listings",
        "--first-date",
        "--last-date",
    ),
    "reprocess": (_reprocess, "--warehouse", *_CLEANING_OPTIONS, "--listings"),
    "repair": (_repair, "--warehouse"),
    "relabel": (_relabel, "--warehouse", "--watchlist"),
    "compact": (_compact, "table", "--warehouse"),
    "retired": (_list_retired_paths, "table", "--warehouse", "--unused-days"),
    "import-archive": (_import_archive, "--warehouse", "--archive"),
    "export": (_export, *_CLEANING_OPTIONS, "--listings", "--folder"),
    "export-searches": (
        _export_searches,
        "--warehouse",
        "--responses",
        "--dates",
        "--folder",
    ),
    "load-database": (_load_database, "--warehouse", "--jdbc-url", *_DATABASE_OPTIONS),
    "fetch-series": (_fetch_series, "--warehouse", "--tickers", *_SERVICE_OPTIONS),
    "bars-to-database": (
        _load_bars_to_database,
        "--warehouse",
        "--tickers",
        *_SERVICE_OPTIONS,
        "--jdbc-url",
        "--table-options",
    ),
    "bars": (_merge_bars, "--warehouse", "--payloads"),
    "stream-prices": (
        _stream_prices,
        "--warehouse",
        *_CLEANING_OPTIONS,
        "--source",
        "--every",
    ),
    "stream": (_stream, "stream", "--warehouse", "--source", "--every"),
    "report": (_report, "plan", "--data-dir", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricetide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("pricetide").setLevel(logging.INFO)
    args.handler(build_session(), args)
