"""Streaming plans. Each processes all available data in an input table and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.schemas import LISTING_KEY
from pricetide.sinks.warehouse import Warehouse
from pricetide.sources.inputs import read_table, stream_table
from pricetide.streaming import bars, offers, price_history, responses


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the product and price summary tables from raw listings and return the summary."""
    warehouse = Warehouse.temporary(spark)
    raw_df = stream_table(spark, data_dir, "raw_listings")
    price_history.stream_price_history(
        raw_df, read_table(spark, data_dir, "watchlist"), warehouse
    ).awaitTermination()
    return warehouse["summary"].read()


def stream_extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current listings, handling out-of-order responses, retries and reruns."""
    warehouse = Warehouse.temporary(spark)
    responses.stream_listings(
        stream_table(spark, data_dir, "search_pages"), warehouse
    ).awaitTermination()
    return (
        warehouse["listings"]
        .read()
        .select(*LISTING_KEY, "fetch_id", "id", "title", "price")
    )


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily bars from incoming payloads and return the bar table."""
    warehouse = Warehouse.temporary(spark)
    bars.stream_daily_bars(
        stream_table(spark, data_dir, "series_payloads"), warehouse
    ).awaitTermination()
    return warehouse["bars"].read()


def stream_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each listing."""
    warehouse = Warehouse.temporary(spark)
    offers.stream_latest_offers(
        stream_table(spark, data_dir, "raw_listings"), warehouse
    ).awaitTermination()
    return warehouse["latest_offers"].read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and rate-limited fetches in sliding one-hour windows."""
    warehouse = Warehouse.temporary(spark)
    responses.stream_fetch_health(
        stream_table(spark, data_dir, "search_pages"), warehouse
    ).awaitTermination()
    return warehouse["fetch_health"].read()


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each listing whose price fell by more than 10% since its previous observation."""
    warehouse = Warehouse.temporary(spark)
    offers.stream_price_drops(
        stream_table(spark, data_dir, "raw_listings"), warehouse
    ).awaitTermination()
    return warehouse["price_drops"].read()
