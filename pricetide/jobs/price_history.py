"""Daily price history job and its backfill from saved search results."""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from pricetide.jobs.extract import extract_listings
from pricetide.jobs.fetch import Marketplace, fetch_search_pages
from pricetide.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_listings,
    estimate_pair_skew,
)
from pricetide.operators.constraints import PRODUCT_CONTRACT, count_violations
from pricetide.operators.keys import union_all
from pricetide.operators.summary import summarise_prices
from pricetide.session import checkpoint, run_concurrently
from pricetide.sinks.loading import (
    LoadTarget,
    append_new_dates,
    guarded_append,
    is_in_dates,
)
from pricetide.sinks.snapshots import write_snapshots
from pricetide.sinks.warehouse import Warehouse
from pricetide.sources.watchlist import read_watchlist


def filter_run_dates(
    df: DataFrame, run_dates: Collection[datetime.date] | None
) -> DataFrame:
    return df if run_dates is None else df.filter(is_in_dates("search_date", run_dates))


def load_run_responses(
    source: DataFrame | Marketplace,
    watchlist: DataFrame,
    run_dates: Collection[datetime.date] | None,
    warehouse: Warehouse,
) -> DataFrame:
    """Read the responses for ``run_dates`` from a response log, or fetch them and land them in the warehouse."""
    if not isinstance(source, Marketplace):
        return filter_run_dates(source, run_dates)
    if run_dates is None:
        raise ValueError("Fetching needs the run's dates")
    return fetch_search_pages(
        watchlist,
        run_dates,
        warehouse,
        source.transport,
        source.site,
        source.access_token,
    )


def run_price_history(
    watchlist_path: str,
    source: DataFrame | Marketplace,
    warehouse: Warehouse,
    run_dates: Collection[datetime.date] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    target: LoadTarget | None = None,
) -> None:
    """Write snapshots and load ``products`` and ``summary`` for ``run_dates`` (default: all logged dates).

    Both tables are written to ``target``, which defaults to the warehouse, and dates already loaded are skipped.
    Constraint violations are counted in ``product_violations``; file-based tables still accept those rows.
    """
    watchlist, target = (
        read_watchlist(warehouse.spark, watchlist_path),
        target or warehouse,
    )
    listings, metadata = extract_listings(
        load_run_responses(source, watchlist, run_dates, warehouse), warehouse
    )
    skew = estimate_pair_skew(listings, watchlist)
    products = checkpoint(clean_listings(listings, watchlist, rules, skew))
    violations = count_violations(
        products, PRODUCT_CONTRACT.checks(), by=("search_date",)
    )
    run_concurrently(
        warehouse.spark,
        lambda: write_snapshots(warehouse, "filtered", products, metadata),
        lambda: append_new_dates(warehouse["product_violations"], violations),
        lambda: append_new_dates(target["products"], products),
        lambda: append_new_dates(target["summary"], summarise_prices(products, skew)),
    )


def backfill_price_history(
    listings: DataFrame,
    watchlist: DataFrame,
    warehouse: Warehouse,
    first_date: datetime.date | None = None,
    last_date: datetime.date | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill ``products`` and ``summary`` from flattened ``listings`` in the date range (default: all dates).

    Each table is checked separately, so a date missing from only one of them is still loaded. Returns one row
    per ``target`` and date with the input count ``batch_rows``, the ``outcome`` and the post-load ``table_rows``.
    """
    if first_date:
        listings = listings.filter(col("search_date") >= first_date)
    if last_date:
        listings = listings.filter(col("search_date") <= last_date)
    skew = estimate_pair_skew(listings, watchlist)
    products = checkpoint(
        clean_listings(listings, watchlist, rules, skew, arranged=True)
    )
    reports = run_concurrently(
        warehouse.spark,
        lambda: _load_missing_dates(warehouse, "products", products, arranged=True),
        lambda: _load_missing_dates(
            warehouse, "summary", checkpoint(summarise_prices(products, skew))
        ),
    )
    return union_all(*reports)


def _load_missing_dates(
    warehouse: Warehouse, table_name: str, df: DataFrame, arranged: bool = False
) -> DataFrame:
    table = warehouse[table_name]
    load_report = guarded_append(table, df, arranged=arranged).withColumnRenamed(
        "batch", "search_date"
    )
    row_counts = table.read().groupBy("search_date").agg(count("*").alias("table_rows"))
    return load_report.join(row_counts, "search_date").select(
        lit(table_name).alias("target"),
        "search_date",
        "batch_rows",
        "outcome",
        "table_rows",
    )
