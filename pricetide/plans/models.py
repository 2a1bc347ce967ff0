"""Train models on data up to a cutoff, save them and score later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetide.models import fair_price, forecast, seller_effects, titles, variants
from pricetide.models.store import ModelFolder
from pricetide.session import create_scratch_folder
from pricetide.sources.inputs import read_listings, read_table


def _create_model_folder(spark: SparkSession) -> ModelFolder:
    return ModelFolder(spark, create_scratch_folder(spark, "model"))


def bundle_title_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 1)
) -> DataFrame:
    """Predict the probability that each title describes a bundle, training on labels from before ``cutoff``."""
    labels = read_table(spark, data_dir, "title_labels")
    raw_listings = read_table(spark, data_dir, "raw_listings")
    return titles.classify_bundles(
        labels, raw_listings, cutoff, _create_model_folder(spark)
    )


def title_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each listing title that is not in the product table."""
    products = read_table(spark, data_dir, "stored_products")
    raw_listings = read_table(spark, data_dir, "raw_listings")
    return titles.classify_new_titles(
        products, raw_listings, _create_model_folder(spark)
    )


def fair_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 6)
) -> DataFrame:
    """Predict a fair price for each listing on or after ``cutoff`` from its product, condition, perks and title."""
    return fair_price.backtest_fair_prices(
        read_listings(spark, data_dir), cutoff, _create_model_folder(spark)
    )


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 26)
) -> DataFrame:
    """Forecast each product's daily price for the week after ``cutoff``, with an 80% prediction interval."""
    return forecast.backtest_forecast(
        read_table(spark, data_dir, "stored_products"),
        cutoff,
        _create_model_folder(spark),
    )


def seller_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's markup, controlling for the price level of the products they sell."""
    return seller_effects.seller_price_effects(
        read_table(spark, data_dir, "stored_products")
    )


def product_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily price history per product variant (brand and model) within each search."""
    return variants.variant_price_history(read_table(spark, data_dir, "raw_listings"))


def listing_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing in each search to a product variant (brand and model)."""
    return variants.resolve_listing_variants(
        read_table(spark, data_dir, "raw_listings")
    )
