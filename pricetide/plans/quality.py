"""Data quality checks and impact reports for the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import cleaning_reports, searches, stable_fence, table_health
from pricetide.operators import profiling
from pricetide.schemas import SEARCH_DAY
from pricetide.sources.inputs import read_listings, read_table


def _read_listings_and_watchlist(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_listings(spark, data_dir), read_table(spark, data_dir, "watchlist")


def loaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product table's daily coverage to identify missing and partial loads."""
    products = read_table(spark, data_dir, "stored_products")
    watchlist = read_table(spark, data_dir, "watchlist")
    return table_health.loaded_dates(products, watchlist)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag for each search date."""
    return table_health.late_arrivals(read_table(spark, data_dir, "raw_listings"))


def search_word_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the API's results contain the search terms."""
    return searches.search_word_coverage(read_table(spark, data_dir, "raw_listings"))


def product_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming listings that violate the product table's constraints, per column and rule."""
    return table_health.product_contract_violations(
        *_read_listings_and_watchlist(spark, data_dir)
    )


def bar_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetched bar values that would overflow or lose precision in the narrow column types."""
    return table_health.bar_contract_violations(
        read_table(spark, data_dir, "series_payloads")
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys."""
    table_names = ("watchlist", "raw_listings", "stored_products", "stored_bars")
    return table_health.primary_key_violations(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each listing field per date."""
    return table_health.column_completeness(read_table(spark, data_dir, "raw_listings"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the product table's numeric columns per date and search, with exact quartiles."""
    return profiling.describe_numeric(
        read_table(spark, data_dir, "stored_products"), SEARCH_DAY
    )


def price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price outlier bounds per watchlist entry and date."""
    return cleaning_reports.price_outlier_bounds(
        *_read_listings_and_watchlist(spark, data_dir)
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings removed by each cleaning rule."""
    return cleaning_reports.filter_funnel(
        *_read_listings_and_watchlist(spark, data_dir)
    )


def keyword_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the listings removed by each exclusion keyword."""
    return cleaning_reports.keyword_impact(
        *_read_listings_and_watchlist(spark, data_dir)
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title words associated with markedly higher prices in the product table."""
    return cleaning_reports.keyword_suggestions(
        read_table(spark, data_dir, "stored_products")
    )


def rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's retained listings and mean price under alternative thresholds and outlier bounds."""
    return cleaning_reports.rule_sensitivity(
        *_read_listings_and_watchlist(spark, data_dir)
    )


def iterated_price_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove price outliers until convergence and summarise the remaining listings per date and search."""
    return stable_fence.iterative_outlier_summary(
        read_table(spark, data_dir, "raw_listings")
    )
