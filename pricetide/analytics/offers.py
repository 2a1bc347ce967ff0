"""Reports on individual listings and their traits. ``listings`` are flattened and unfiltered."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from pricetide.functions.dates import calendar_window
from pricetide.functions.json_text import parse_payload
from pricetide.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    candidate_listings,
    drop_price_outliers,
    estimate_pair_skew,
)
from pricetide.operators.group_stats import aggregate, median
from pricetide.operators.keys import top_per_key
from pricetide.operators.skew import Skew
from pricetide.operators.summary import with_relative_price
from pricetide.schemas import SEARCH_DAY


def cheapest_offers(
    listings: DataFrame,
    watchlist: DataFrame,
    n: int = 3,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the ``n`` cheapest distinct listings per date and search, after applying the cleaning rules."""
    skew = estimate_pair_skew(listings, watchlist)
    candidates = candidate_listings(listings, watchlist, rules, skew)
    cleaned = drop_price_outliers(candidates, rules.fence_width, skew)
    offers = cleaned.filter("id IS NOT NULL AND price > 0")
    deduplicated = top_per_key(offers, [*SEARCH_DAY, "id"], ["price", "pos"], 1).drop(
        "place"
    )
    cheapest = top_per_key(deduplicated, SEARCH_DAY, ["price", "pos"], n)
    return cheapest.select(
        *SEARCH_DAY, "place", "pos", "id", "title", "price", "seller_id"
    )


def listing_churn(listings: DataFrame) -> DataFrame:
    """Count new, retained, returning and churned listings since each search's previous run."""
    # A listing has at most one distinct date per day, so its dates can be deduplicated and sorted in one shuffle.
    date_pairs = arrays_zip(
        col("dates").alias("search_date"),
        array_prepend("dates", lit(None)).alias("since"),
    )
    cohorts = (
        listings.filter("id IS NOT NULL")
        .groupBy("search_terms", "id")
        .agg(sort_array(collect_set("search_date")).alias("dates"))
        .select("search_terms", inline(date_pairs))
        .filter("search_date IS NOT NULL")
        .groupBy(*SEARCH_DAY, "since")
        .count()
    )
    # `since` is never later than the search's previous run, so only the latest cohort can count as retained.
    runs = cohorts.groupBy(*SEARCH_DAY).agg(
        F.sum("count").alias("n_listings"),
        F.sum(when(isnull("since"), col("count")).otherwise(0)).alias("n_new"),
        F.max("since").alias("latest_since"),
        max_by("count", "since").alias("latest_count"),
    )
    window = Window.partitionBy("search_terms").orderBy("search_date")
    n_retained = when(
        col("latest_since") == lag("search_date").over(window), col("latest_count")
    ).otherwise(0)
    return runs.withColumns(
        {"n_stayed": n_retained, "n_before": lag("n_listings", 1, 0).over(window)}
    ).selectExpr(
        *SEARCH_DAY,
        "n_listings",
        "n_new",
        "n_stayed",
        "n_listings - n_new - n_stayed AS n_returned",
        "n_before - n_stayed AS n_gone",
    )


def discount_audit(listings: DataFrame, days: int = 30) -> DataFrame:
    """Check each advertised discount against the listing's highest price in the preceding ``days``."""
    price = col("price")
    original = col("original_price")
    discount = when(
        original > price, struct(price, (-original).alias("largest_first"), original)
    )
    daily = (
        listings.filter("id IS NOT NULL AND price > 0")
        .groupBy("id", "search_date")
        .agg(F.max(price).alias("highest"), F.min(discount).alias("claim"))
    )
    prior_high = col("highest_before")
    verdict = (
        when(prior_high.isNull(), "unknown")
        .when(prior_high >= original, "supported")
        .otherwise("inflated")
    )
    return (
        daily.withColumn(
            "highest_before", F.max("highest").over(calendar_window("id", -days, -1))
        )
        .filter("claim IS NOT NULL")
        .select(
            "id", "search_date", "claim.price", "claim.original_price", "highest_before"
        )
        .withColumn("verdict", verdict)
    )


def perk_premiums(listings: DataFrame) -> DataFrame:
    """Compute, per search and trait, the median daily ratio of median prices with and without the trait."""
    is_new = col("condition") == "new"
    free_shipping = col("shipping_free")
    rate = col("installments_rate")
    traits = {
        "free_shipping": {
            "with": is_new & free_shipping,
            "without": is_new & ~free_shipping,
        },
        "interest_free": {
            "with": is_new & (rate == 0),
            "without": is_new & (rate != 0),
        },
        "used": {"with": col("condition") == "used", "without": is_new},
    }
    price_cols = {
        f"{segment}_{trait}": when(predicate, col("price"))
        for trait, segments in traits.items()
        for segment, predicate in segments.items()
    }
    medians = {name: median(name) for name in price_cols}
    segment_prices = (
        listings.filter("price > 0")
        .withColumns(price_cols)
        .select(*SEARCH_DAY, *price_cols)
    )
    daily = aggregate(segment_prices, SEARCH_DAY, medians)
    ratios = daily.select(
        "search_terms",
        *((col(f"with_{t}") / col(f"without_{t}")).alias(t) for t in traits),
    )
    return (
        ratios.unpivot("search_terms", list(traits), "trait", "ratio")
        .filter("ratio IS NOT NULL")
        # Each group has only one ratio per date, so Spark's built-in median is safe here.
        .groupBy("search_terms", "trait")
        .agg(count("*").alias("n_dates"), F.median("ratio").alias("price_ratio"))
    )


def attribute_profile(products: DataFrame) -> DataFrame:
    """Summarise each search's prices by attribute and value."""
    attributes = explode(parse_payload("attributes", "map<string,string>")).alias(
        "attribute_id", "attribute_value"
    )
    exploded = products.select("search_terms", "id", "price", attributes).filter(
        "attribute_value IS NOT NULL"
    )
    stats = {
        "n_rows": count("*"),
        "n_listings": count_distinct("id"),
        "median_price": median("price"),
        "min_price": F.min("price"),
    }
    keys = ["search_terms", "attribute_id", "attribute_value"]
    return aggregate(exploded, keys, stats, Skew.measure(products, ["search_terms"]))


def tag_profile(products: DataFrame) -> DataFrame:
    """Compute each tag's frequency and median relative price per category."""
    tag = explode(array_distinct(parse_payload("tags", "array<string>"))).alias("tag")
    tagged = (
        with_relative_price(products)
        .select("product_category", tag, "relative_price")
        .filter("tag IS NOT NULL")
    )
    stats = {"n_rows": count("*"), "relative_price": median("relative_price")}
    by_tag = aggregate(
        tagged,
        ["product_category", "tag"],
        stats,
        Skew.measure(products, ["product_category"]),
    )
    category_counts = products.filter("price > 0").groupBy("product_category").count()
    return by_tag.join(category_counts, "product_category").selectExpr(
        "product_category", "tag", "n_rows", "n_rows / count AS share", "relative_price"
    )
