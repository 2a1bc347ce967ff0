"""Reports on sellers. ``products`` are rows of the product table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, struct

from pricetide.operators.group_stats import aggregate, median
from pricetide.operators.grouping_sets import distinct_counts, expand_groupings
from pricetide.operators.skew import Skew, join_null_safe
from pricetide.operators.summary import with_relative_price
from pricetide.schemas import SEARCH_DAY
from pricetide.session import checkpoint


def seller_scorecard(products: DataFrame) -> DataFrame:
    """Summarise each seller's market coverage, median relative price and how often they are the cheapest."""
    relative_prices = checkpoint(
        with_relative_price(products).selectExpr(
            "seller_id",
            *SEARCH_DAY,
            "relative_price",
            "price = market_low AS is_cheapest"
        )
    )
    stats = {"relative_price": median("relative_price")}
    skew = Skew.measure(products, ["seller_id"])
    price_stats = aggregate(
        relative_prices.select("seller_id", "relative_price"),
        ["seller_id"],
        stats,
        skew,
    )
    market_stats = (
        relative_prices.groupBy("seller_id", *SEARCH_DAY)
        .agg(bool_or("is_cheapest").alias("is_cheapest"))
        .groupBy("seller_id")
        .agg(
            count_distinct("search_terms").alias("n_searches"),
            count("*").alias("n_markets"),
            count_if("is_cheapest").alias("n_cheapest"),
            F.min("search_date").alias("first_date"),
            F.max("search_date").alias("last_date"),
        )
    )
    listing_counts = (
        products.filter("price > 0")
        .groupBy("seller_id")
        .agg(count_distinct("id").alias("n_listings"))
    )
    scorecard = listing_counts.join(market_stats, "seller_id").join(
        price_stats, "seller_id"
    )
    return scorecard.select(
        "seller_id",
        "n_listings",
        "n_searches",
        "n_markets",
        "n_cheapest",
        "relative_price",
        "first_date",
        "last_date",
    )


def seller_concentration(products: DataFrame) -> DataFrame:
    """Compute the top seller's share and the Herfindahl-Hirschman index (HHI) per date and search."""
    return Skew.measure(products, SEARCH_DAY).per_key(products, _seller_concentration)


def _seller_concentration(products: DataFrame) -> DataFrame:
    offer_counts = products.groupBy(*SEARCH_DAY, "seller_id").agg(
        count_distinct("id").alias("offers")
    )
    seller_offers = col("offers")
    total_offers = F.sum("offers")
    return offer_counts.groupBy(*SEARCH_DAY).agg(
        total_offers.alias("n_offers"),
        count("*").alias("n_sellers"),
        F.min(struct(-seller_offers, "seller_id"))["seller_id"].alias("top_seller_id"),
        (F.max(seller_offers) / total_offers).alias("top_share"),
        (F.sum(F.pow(seller_offers, 2)) / F.pow(total_offers, 2)).alias("hhi"),
    )


def regional_prices(products: DataFrame) -> DataFrame:
    """Summarise relative prices by seller region and reputation, by each dimension separately, and overall."""
    region = "address_state_id"
    reputation = "seller_reputation"
    levels = {
        "both": (region, reputation),
        "region": (region,),
        "grade": (reputation,),
        "all": (),
    }
    keys = ["level", region, reputation]
    products = products.filter("price > 0").fillna("unrated", [reputation])
    skew = Skew.measure(expand_groupings(products, levels), keys)
    stats = {
        "n_rows": count("*"),
        "relative_price": median("relative_price"),
        "free_shipping_share": count_if("shipping_free") / count("*"),
    }
    relative_prices = with_relative_price(products).select(
        region, reputation, "relative_price", "shipping_free"
    )
    by_level = expand_groupings(
        relative_prices if skew.is_even else checkpoint(relative_prices), levels
    )
    price_stats = aggregate(by_level, keys, stats, skew, are_copies=True)
    seller_counts = distinct_counts(products, [], levels, {"n_sellers": "seller_id"})
    report = join_null_safe(price_stats, seller_counts, keys, "inner")
    return report.select(
        region,
        reputation,
        "n_rows",
        "n_sellers",
        "relative_price",
        "free_shipping_share",
    )
