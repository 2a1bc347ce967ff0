"""The price job's stages, from fetching to the daily summary."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import fetching
from pricetide.jobs import extract, fetch
from pricetide.jobs.product_table import watched_search_days
from pricetide.operators import cleaning, pages, summary
from pricetide.schemas import PAGE_KEY, RESPONSE_KEY, SEARCH_DAY
from pricetide.session import checkpoint
from pricetide.sinks.snapshots import read_snapshots, write_snapshots
from pricetide.sinks.warehouse import Warehouse
from pricetide.sources.inputs import read_listings, read_table
from pricetide.sources.transports import ReplayTransport


def fetch_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through each watchlist search by replaying logged responses, and return the requests made."""
    response_log = read_table(spark, data_dir, "search_pages")
    watchlist = read_table(spark, data_dir, "watchlist")
    transport = ReplayTransport(response_log, PAGE_KEY, "fetch_id")
    run_dates = pages.response_dates(response_log)
    responses = fetch.fetch_search_pages(
        watchlist, run_dates, Warehouse.temporary(spark), transport, "MKT"
    )
    return fetching.parse_page_responses(responses)


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract flattened listings from search responses, write snapshots and quarantine unusable responses."""
    listings, _ = extract.extract_listings(
        read_table(spark, data_dir, "search_pages"), Warehouse.temporary(spark)
    )
    return listings


def planned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the remaining pages to fetch for each search, based on its first page's paging metadata."""
    headers = pages.response_headers(read_table(spark, data_dir, "search_pages"))
    return pages.plan_pages(pages.search_metadata(pages.usable_pages(headers)))


def unusable_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search responses that the jobs quarantine, with their rejection reasons."""
    headers = pages.response_headers(read_table(spark, data_dir, "search_pages"))
    return headers.filter("reason IS NOT NULL").select(
        *RESPONSE_KEY, "status", "reason"
    )


def metadata_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write paging metadata per search and date as JSON snapshots and read them back."""
    warehouse = Warehouse.temporary(spark)
    headers = pages.response_headers(read_table(spark, data_dir, "search_pages"))
    write_snapshots(
        warehouse, "metadata", pages.search_metadata(pages.usable_pages(headers))
    )
    return read_snapshots(warehouse, "metadata")


def selected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened raw listings as JSON snapshots and read them back."""
    warehouse = Warehouse.temporary(spark)
    write_snapshots(warehouse, "selected", read_listings(spark, data_dir))
    return read_snapshots(warehouse, "selected")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned listings as labelled product rows and write them as filtered snapshots."""
    listings = read_listings(spark, data_dir)
    watchlist = read_table(spark, data_dir, "watchlist")
    cleaned = checkpoint(cleaning.clean_listings(listings, watchlist, arranged=True))
    search_days = watched_search_days(listings, watchlist)
    write_snapshots(
        Warehouse.temporary(spark), "filtered", cleaned, search_days, arranged=True
    )
    return cleaned


def price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price statistics per watchlist product, sorted by date and search."""
    prices = summary.price_analysis(
        read_listings(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )
    # orderBy samples its input. Shuffle first so the sampling pass does not cause the medians to be computed twice.
    return prices.hint("rebalance").orderBy(*SEARCH_DAY)


def fetch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each search's fetched listing counts with the totals reported by the API."""
    return fetching.fetch_reconciliation(read_table(spark, data_dir, "search_pages"))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's required search pages that have no usable response."""
    return fetching.missing_pages(
        read_table(spark, data_dir, "search_pages"),
        read_table(spark, data_dir, "watchlist"),
    )
