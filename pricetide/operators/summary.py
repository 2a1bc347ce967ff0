"""Price statistics per search and date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, when

from pricetide.operators.cleaning import (
    DEFAULT_RULES,
    FENCE_KEY,
    CleaningRules,
    candidate_listings,
    drop_price_outliers,
    estimate_pair_skew,
)
from pricetide.operators.group_stats import Stats, aggregate, median, with_group_stats
from pricetide.operators.skew import Skew
from pricetide.schemas import SEARCH_DAY


def price_stats() -> Stats:
    """Return aggregates for the count, mean, exact median and minimum of the non-null prices."""
    return {
        "count": count("price"),
        "mean": avg("price"),
        "median": median("price"),
        "min": F.min("price"),
    }


def sample_std(column: str) -> Column:
    """Return the sample standard deviation: null for a single value, and exactly 0 if all values are equal."""
    return when((count(column) > 1) & (F.min(column) == F.max(column)), 0.0).otherwise(
        stddev_samp(column)
    )


def summarise_prices(products: DataFrame, skew: Skew | None = None) -> DataFrame:
    """Build one summary table row per date and search, aggregating across its watchlist entries."""
    return aggregate(
        products.select(*SEARCH_DAY, "price"), SEARCH_DAY, price_stats(), skew
    )


def price_analysis(
    listings: DataFrame, watchlist: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute daily price statistics for each watchlist product, using only comparable listings."""
    skew = estimate_pair_skew(listings, watchlist)
    prices = candidate_listings(listings, watchlist, rules, skew).select(
        *FENCE_KEY, "price"
    )
    return summarise_prices(drop_price_outliers(prices, rules.fence_width, skew), skew)


def daily_prices(products: DataFrame) -> DataFrame:
    """Compute the exact median ``price`` for each search and date present in ``products``."""
    return aggregate(
        products.select(*SEARCH_DAY, "price"), SEARCH_DAY, {"price": median("price")}
    )


def with_relative_price(products: DataFrame, skew: Skew | None = None) -> DataFrame:
    """Filter to positive prices and compare each with the others for the same date and search.

    Adds ``relative_price`` (price divided by the group median) and ``market_low`` (the group minimum).
    """
    stats = {"market_median": median("price"), "market_low": F.min("price")}
    enriched_df = with_group_stats(
        products.filter("price > 0"), SEARCH_DAY, stats, skew
    )
    return enriched_df.withColumn(
        "relative_price", col("price") / col("market_median")
    ).drop("market_median")
