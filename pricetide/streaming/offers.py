"""Streams that track the latest state and the price drops of each listing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions.listing_fields import is_below
from pricetide.jobs.listing_prices import (
    find_late_arriving_ids,
    lowest_daily_prices,
    record_daily_prices,
    with_history,
)
from pricetide.operators.cleaning import keep_new
from pricetide.operators.keys import latest_per_key
from pricetide.session import checkpoint, run_concurrently
from pricetide.sinks.loading import replace_keys
from pricetide.sinks.warehouse import Warehouse
from pricetide.streaming.runner import start_stream, start_upsert_stream


def latest_offers(results: DataFrame) -> DataFrame:
    """Return each listing's latest observation and all-time aggregates. Supports batch and streaming input."""
    date_desc = (-unix_date("search_date")).alias("age")
    observation = struct(date_desc, "search_terms", "pos", "title", "price")
    offers = (
        results.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.max("search_date").alias("last_date"),
            F.min(observation).alias("latest"),
            F.min("search_date").alias("first_date"),
            count("*").alias("n_sightings"),
            F.min("price").alias("lowest_price"),
        )
    )
    latest_columns = ("latest.search_terms", "latest.title", "latest.price")
    return offers.select(
        "id", "last_date", *latest_columns, "first_date", "n_sightings", "lowest_price"
    )


def stream_latest_offers(
    results: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start upserting into ``latest_offers``. State is one row per listing, in RocksDB when using ``build_session``."""
    return start_upsert_stream(
        "latest_offers", latest_offers(results), "id", warehouse, every
    )


def price_drops(prices: DataFrame, ratio: float) -> DataFrame:
    """Return the daily prices that are below ``ratio`` times the listing's previous price."""
    window = Window.partitionBy("id").orderBy("search_date")
    lagged_df = prices.withColumns(
        {
            "previous_date": lag("search_date").over(window),
            "previous_price": lag("price").over(window),
        }
    )
    return lagged_df.filter(is_below(col("price"), ratio * col("previous_price")))


def process_price_batch(
    batch_df: DataFrame, warehouse: Warehouse, ratio: float
) -> None:
    """Merge price observations and recompute each listing's alerts from its earliest date in the batch onward.

    A late-arriving row can therefore add, update or retract an alert. An in-order row is compared only with
    the listing's latest price, without reading or rewriting its history.
    """
    history_table = warehouse["new_goods_prices"]
    latest_table = warehouse["last_new_goods_prices"]
    prices = checkpoint(lowest_daily_prices(batch_df))
    earliest_dates = prices.groupBy("id").agg(F.min("search_date").alias("earliest"))
    previous_prices = latest_table.read().join(earliest_dates, "id", "semi")
    late_ids = (
        None
        if latest_table.is_empty
        else find_late_arriving_ids(prices, previous_prices, "search_date")
    )
    merged = lowest_daily_prices(
        with_history(prices, history_table, late_ids).unionByName(previous_prices)
    )
    merged = checkpoint(merged.join(earliest_dates, "id"))
    is_affected = col("search_date") >= col("earliest")
    alerts = price_drops(merged, ratio).filter(is_affected)
    keys = merged.filter(is_affected).select("id", "search_date")
    run_concurrently(
        batch_df.sparkSession,
        lambda: record_daily_prices(history_table, prices),
        lambda: replace_keys(warehouse["price_drops"], alerts, keys),
    )
    replace_keys(
        latest_table,
        latest_per_key(merged, ["id"], "search_date"),
        earliest_dates.select("id"),
    )


def stream_price_drops(
    results: DataFrame,
    warehouse: Warehouse,
    ratio: float = 0.9,
    every: str | None = None,
) -> StreamingQuery:
    """Start maintaining ``price_drops`` from the new-condition listings in a stream of raw results."""
    prices = keep_new(results).filter("price > 0").select("id", "search_date", "price")
    return start_stream(
        "price_drops",
        prices,
        lambda batch_df: process_price_batch(batch_df, warehouse, ratio),
        warehouse,
        every,
    )
