"""Incrementally update the product and summary tables to match a batch run over all listings received so far."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from pricetide.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    candidate_listings,
    is_outside_fence,
    search_bucket,
    with_fence_stats,
)
from pricetide.operators.listings import flatten_listings, to_product_rows
from pricetide.operators.skew import Skew
from pricetide.operators.summary import summarise_prices
from pricetide.schemas import LISTING_KEY, SEARCH_DAY
from pricetide.session import checkpoint, run_concurrently
from pricetide.sinks.loading import (
    read_matching_rows,
    replace_keys,
    deduplicate_new_rows,
)
from pricetide.sinks.warehouse import Warehouse
from pricetide.streaming.runner import start_stream


def process_candidate_batch(
    batch_df: DataFrame, warehouse: Warehouse, rules: CleaningRules = DEFAULT_RULES
) -> None:
    """Append new candidates and recompute products and summaries for the affected dates and searches.

    A late-arriving row shifts the outlier bounds, which can make a previously excluded price valid.
    All candidates are therefore stored, including outliers.
    """
    batch_df = checkpoint(batch_df)
    search_days = checkpoint(batch_df.select(*SEARCH_DAY).distinct())
    candidates_table = warehouse["candidates"]
    products_table = warehouse["products"]
    stored_df = read_matching_rows(candidates_table, search_days)
    new_df = deduplicate_new_rows(batch_df, stored_df, [*LISTING_KEY, "entry_id"])
    affected_df = stored_df.withColumn("is_fresh", lit(False)).unionByName(
        new_df.withColumn("is_fresh", lit(True))
    )
    skew = Skew.measure(affected_df, SEARCH_DAY)
    with_stats_df = checkpoint(
        with_fence_stats(affected_df, skew, search_bucket(search_days))
    )
    inliers_df = with_stats_df.filter(~is_outside_fence(rules.fence_width))
    run_concurrently(
        batch_df.sparkSession,
        lambda: candidates_table.append(
            with_stats_df.filter("is_fresh"), arranged=True
        ),
        lambda: replace_keys(products_table, inliers_df, search_days, arranged=True),
        lambda: replace_keys(
            warehouse["summary"], summarise_prices(inliers_df, skew), search_days
        ),
    )


def stream_price_history(
    results: DataFrame,
    watchlist: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start maintaining ``products`` and ``summary`` from a stream of raw results."""
    candidates = to_product_rows(
        candidate_listings(flatten_listings(results), watchlist, rules)
    )
    return start_stream(
        "price_history",
        candidates,
        lambda df: process_candidate_batch(df, warehouse, rules),
        warehouse,
        every,
    )
