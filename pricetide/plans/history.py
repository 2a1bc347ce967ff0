"""Time series analysis of product prices."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import price_series
from pricetide.sources.inputs import read_table


def price_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price change since its previous recorded date."""
    return price_series.price_daily_change(
        read_table(spark, data_dir, "stored_products")
    )


def price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily price series per product, forward-filling missing dates."""
    return price_series.price_calendar(read_table(spark, data_dir, "stored_products"))


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's rolling 7-day price statistics and 30-day minimum."""
    return price_series.price_rolling_stats(
        read_table(spark, data_dir, "stored_products")
    )


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly price and supply metrics by product, by category and overall."""
    return price_series.price_rollup(read_table(spark, data_dir, "stored_products"))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per category from matched listings."""
    return price_series.category_price_index(
        read_table(spark, data_dir, "stored_products")
    )


def price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear price trend for each product."""
    return price_series.price_trends(read_table(spark, data_dir, "stored_products"))


def record_low_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced below their product's minimum over the previous 30 days."""
    return price_series.record_low_alerts(
        read_table(spark, data_dir, "stored_products")
    )


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dates on which a product's price spiked or dropped relative to the previous 14 days."""
    return price_series.price_jumps(read_table(spark, data_dir, "stored_products"))


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly exchange rates to the main currency from products listed in both currencies."""
    return price_series.implied_exchange_rates(
        read_table(spark, data_dir, "raw_listings")
    )
