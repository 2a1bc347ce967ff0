"""Reports on the impact of current and alternative cleaning rules. ``listings`` are flattened and unfiltered."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from pricetide.functions.evaluation import evaluate_once
from pricetide.functions.listing_fields import (
    outlier_bounds,
    is_above,
    is_below,
    is_outlier,
)
from pricetide.functions.text import distinct_keywords, distinct_words, title_matches
from pricetide.operators.cleaning import (
    DEFAULT_RULES,
    FENCE_KEY,
    CleaningRules,
    attach_watchlist,
    candidate_listings,
    fence_stats,
    has_cheap_free_shipping,
    has_keyword,
    is_interest_free,
    is_outside_fence,
    keep_new,
    estimate_pair_skew,
)
from pricetide.operators.group_stats import aggregate, median, with_group_stats
from pricetide.operators.skew import Skew
from pricetide.operators.summary import with_relative_price
from pricetide.schemas import SEARCH_DAY


def price_outlier_bounds(
    listings: DataFrame, watchlist: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute outlier bounds per date and watchlist entry, and count the prices beyond each bound."""
    skew = estimate_pair_skew(listings, watchlist)
    prices = (
        candidate_listings(listings, watchlist, rules, skew)
        .filter("price IS NOT NULL")
        .select(*FENCE_KEY, "price")
    )
    with_stats = with_group_stats(prices, FENCE_KEY, fence_stats(), skew)
    lower, upper = outlier_bounds(
        col("fence_median"), col("fence_std"), rules.fence_width
    )
    all_equal = (count("*") > 1) & (F.min("price") == F.max("price"))
    return with_stats.groupBy("search_date", "entry_id", "search_terms").agg(
        count("*").alias("n_prices"),
        first("fence_median").alias("median"),
        when(all_equal, 0.0).otherwise(first("fence_std")).alias("std"),
        first(lower).alias("lower_bound"),
        first(upper).alias("upper_bound"),
        count_if(is_below(col("price"), lower)).alias("n_below"),
        count_if(is_above(col("price"), upper)).alias("n_above"),
    )


def filter_funnel(
    listings: DataFrame, watchlist: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count removed listings per date and watchlist entry, attributing each to the first rule it fails."""
    row_rules = {
        "not_new": ~col("condition").eqNullSafe(rules.condition),
        "keyword": has_keyword(),
        "free_shipping": has_cheap_free_shipping(rules.free_shipping_threshold),
        "interest_free": is_interest_free(),
    }
    skew = estimate_pair_skew(listings, watchlist)
    classified = (
        attach_watchlist(listings, watchlist, skew)
        .withColumn(
            "fate",
            coalesce(*(when(violated, name) for name, violated in row_rules.items())),
        )
        .withColumn("price", when(isnull("fate"), col("price")))
    )
    with_stats = with_group_stats(classified, FENCE_KEY, fence_stats(), skew)
    outcome = coalesce(
        "fate", when(is_outside_fence(rules.fence_width), "outlier").otherwise("kept")
    )
    counts = (
        count_if(col("fate") == name).alias(f"n_{name}")
        for name in (*row_rules, "outlier", "kept")
    )
    by_entry = with_stats.withColumn("fate", outcome).groupBy(
        "search_date", "entry_id", "search_terms"
    )
    return by_entry.agg(count("*").alias("n_input"), *counts)


def keyword_impact(listings: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count each keyword's total and exclusive matches among its search's new-condition listings."""
    listings = keep_new(listings)
    skew = Skew.measure(listings, ["search_terms"])
    entries = watchlist.withColumn("each_keyword", distinct_keywords("keywords"))
    # Pre-filter with the cheap combined pattern so individual keywords are only tested on matching titles.
    matches = (
        attach_watchlist(listings, entries, skew)
        .filter(has_keyword())
        .withColumn(
            "matching",
            evaluate_once(
                F.filter(
                    "each_keyword", lambda keyword: title_matches("title", keyword)
                )
            ),
        )
        .withColumn("alone", size("matching") == 1)
        .withColumn("keyword", explode("matching"))
    )
    stats = {
        "n_matched": count("*"),
        "n_alone": count_if("alone"),
        "matched_median": median("price"),
    }
    keys = ["search_terms", "entry_id", "keyword"]
    match_stats = aggregate(matches.select(*keys, "alone", "price"), keys, stats, skew)
    listing_counts = listings.groupBy("search_terms").agg(count("*").alias("n_rows"))
    return (
        entries.join(listing_counts, "search_terms", "left")
        .withColumn("keyword", explode("each_keyword"))
        .join(match_stats, keys, "left")
        .fillna(0, ["n_rows", "n_matched", "n_alone"])
        .select("entry_id", "keyword", "n_rows", *stats)
    )


def keyword_suggestions(products: DataFrame, min_ratio: float = 1.3) -> DataFrame:
    """Compute the median relative price per search and title word. Words reaching ``min_ratio`` are ``suggested``."""
    skew = Skew.measure(products, ["search_terms"])
    relative_prices = with_relative_price(products, skew.refine(products, SEARCH_DAY))
    word = explode(distinct_words("title", r"[ \t\r\n]")).alias("word")
    words = relative_prices.select("search_terms", word, "id", "relative_price")
    stats = {
        "n_listings": count_distinct("id"),
        "price_ratio": median("relative_price"),
    }
    by_word = aggregate(words, ["search_terms", "word"], stats, skew)
    return by_word.filter("n_listings >= 2").withColumn(
        "suggested", col("price_ratio") >= min_ratio
    )


def rule_sensitivity(
    listings: DataFrame,
    watchlist: DataFrame,
    thresholds: Sequence[int] = (4000, 8000, 16000),
    widths: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Compute each search's retained count and mean price for every free-shipping threshold and outlier fence width.

    Each combination is evaluated as extra columns, so keyword matching and the shuffle run only once.
    """
    relaxed_rules = replace(DEFAULT_RULES, free_shipping_threshold=float("-inf"))
    skew = estimate_pair_skew(listings, watchlist)
    candidates = candidate_listings(
        listings, watchlist, relaxed_rules, skew
    ).withColumns(
        {
            f"price_{i}": when(~has_cheap_free_shipping(limit), col("price"))
            for i, limit in enumerate(thresholds)
        }
    )
    stats = {
        f"{name}_{i}": stat
        for i in range(len(thresholds))
        for name, stat in fence_stats(f"price_{i}").items()
    }
    with_stats = with_group_stats(candidates, FENCE_KEY, stats, skew)

    aggs, scenarios = [], []
    for i, threshold in enumerate(thresholds):
        for j, width in enumerate(widths):
            outlier = is_outlier(
                col("price"), col(f"fence_median_{i}"), col(f"fence_std_{i}"), width
            )
            valid = ~has_cheap_free_shipping(threshold) & ~outlier
            aggs += [
                count_if(valid).alias(f"n_{i}_{j}"),
                avg(when(valid, col("price"))).alias(f"mean_{i}_{j}"),
            ]
            param_cols = (lit(threshold).alias("threshold"), lit(width).alias("width"))
            n_kept = coalesce(f"n_{i}_{j}", lit(0)).alias("n_kept")
            scenarios.append(
                struct(*param_cols, n_kept, col(f"mean_{i}_{j}").alias("mean_price"))
            )

    searches = (
        listings.select("search_terms")
        .distinct()
        .join(watchlist, "search_terms", "semi")
    )
    by_search = searches.join(
        with_stats.groupBy("search_terms").agg(*aggs), "search_terms", "left"
    )
    return by_search.select("search_terms", inline(array(*scenarios)))
