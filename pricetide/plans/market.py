"""Market analytics for offers, sellers and searches."""

from pyspark.sql import DataFrame, SparkSession

from pricetide.analytics import offers, searches, sellers, sketches
from pricetide.sources.inputs import read_listings, read_table


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest comparable offers per watchlist product and date."""
    return offers.cheapest_offers(
        read_listings(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned listings between runs of each search."""
    return offers.listing_churn(read_listings(spark, data_dir))


def discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check advertised discounts against each listing's actual prices over the previous 30 days."""
    return offers.discount_audit(read_listings(spark, data_dir))


def perk_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's prices with and without free shipping, interest-free instalments or used condition."""
    return offers.perk_premiums(read_listings(spark, data_dir))


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's prices by listing attribute."""
    return offers.attribute_profile(read_table(spark, data_dir, "stored_products"))


def tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's frequency and median relative price per category."""
    return offers.tag_profile(read_table(spark, data_dir, "stored_products"))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's product coverage, relative price and how often they had the lowest price."""
    return sellers.seller_scorecard(read_table(spark, data_dir, "stored_products"))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top seller's share and the Herfindahl-Hirschman index (HHI) per product and date."""
    return sellers.seller_concentration(read_table(spark, data_dir, "stored_products"))


def regional_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate relative prices by seller region and reputation level."""
    return sellers.regional_prices(read_table(spark, data_dir, "stored_products"))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of each pair of searches that share listings."""
    return searches.search_overlap(read_listings(spark, data_dir))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group searches into connected components based on shared listings."""
    return searches.product_groups(read_listings(spark, data_dir))


def approx_price_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price summary per watchlist entry using approximate medians."""
    return sketches.approx_price_analysis(
        read_listings(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price quantiles over its full history, with at most 0.2% rank error."""
    return sketches.approx_price_quantiles(read_listings(spark, data_dir))


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and seller counts per day, per week and overall."""
    return sketches.approx_market_reach(read_listings(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 sellers by number of search results."""
    return sketches.top_sellers(read_listings(spark, data_dir))
