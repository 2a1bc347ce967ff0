"""Approximate reports that use sketches to trade a known error for fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    stddev_samp,
)

from pricetide.functions.dates import week_start
from pricetide.functions.listing_fields import is_outlier
from pricetide.operators.cleaning import (
    DEFAULT_RULES,
    FENCE_KEY,
    CleaningRules,
    candidate_listings,
    keep_new,
    estimate_pair_skew,
)
from pricetide.session import checkpoint

# Bounds the quantile sketch's relative rank error at 1/500.
QUANTILE_ACCURACY = 500
# 2^14 registers give distinct counts a standard error of about 0.8%.
HLL_PRECISION = 14


def approx_price_analysis(
    listings: DataFrame, watchlist: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise prices per date and watchlist entry. Medians are approximate; all other aggregates are exact."""
    approx_median = percentile_approx("price", 0.5, QUANTILE_ACCURACY)
    skew = estimate_pair_skew(listings, watchlist)
    candidates = candidate_listings(listings, watchlist, rules, skew)
    prices = checkpoint(
        candidates.filter("price IS NOT NULL").select(*FENCE_KEY, "price")
    )
    # Sketches depend on merge order. Checkpoint so the reported centre matches the one used for filtering.
    group_stats = checkpoint(
        prices.groupBy(*FENCE_KEY).agg(
            count("*").alias("n_prices"),
            approx_median.alias("centre"),
            stddev_samp("price").alias("std"),
        )
    )
    return (
        skew.join(prices, group_stats, FENCE_KEY)
        .filter(~is_outlier(col("price"), col("centre"), col("std"), rules.fence_width))
        .groupBy(*FENCE_KEY, "n_prices", "centre")
        .agg(
            count("*").alias("count"),
            avg("price").alias("mean"),
            approx_median.alias("median"),
            F.min("price").alias("min"),
        )
        .drop("search_terms")
    )


def approx_price_quantiles(
    listings: DataFrame, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate price percentiles of new-condition listings over each search's full history."""
    quantiles = percentile_approx(
        "price", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        keep_new(listings)
        .filter("price IS NOT NULL")
        .groupBy("search_terms")
        .agg(
            count("*").alias("n_prices"),
            lit(list(percents)).alias("percent"),
            quantiles.alias("price"),
        )
        .select("search_terms", "n_prices", inline(arrays_zip("percent", "price")))
        .select("search_terms", "percent", "n_prices", "price")
    )


def approx_market_reach(listings: DataFrame) -> DataFrame:
    """Estimate distinct listings and sellers per day, per week and overall by merging daily HyperLogLog sketches."""
    daily = listings.groupBy("search_date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("id", HLL_PRECISION).alias("listings"),
        hll_sketch_agg("seller_id", HLL_PRECISION).alias("sellers"),
    )
    periods = create_map(
        lit("day"),
        "search_date",
        lit("week"),
        week_start("search_date"),
        lit("all"),
        lit(None),
    )
    period_start = coalesce("period", F.min("search_date")).alias("period_start")
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("listings", "sellers")
    )
    return (
        daily.select("*", explode(periods).alias("level", "period"))
        .groupBy("level", "period")
        .agg(period_start, F.sum("n_rows").alias("n_rows"), *estimates)
        .drop("period")
    )


def top_sellers(listings: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` sellers by exact number of search results.

    A sketch would cost more here: exact counts use map-side aggregation and are reduced in parallel
    after the shuffle, whereas all frequent-items sketches would be merged in a single task.
    """
    counts = (
        listings.filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(count("*").alias("n_rows"))
    )
    return counts.orderBy(desc("n_rows"), "seller_id").limit(n)
