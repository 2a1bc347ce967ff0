"""Daily listing prices and the SCD Type 2 price versions derived from them.

Merges are incremental, so cost scales with batch size rather than history size. A listing whose new prices all
follow its last known date needs only its current row. History is read only for listings with late-arriving prices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, first, lag, lead

from pricetide.session import checkpoint
from pricetide.sinks.table import Table
from pricetide.sinks.warehouse import CURRENT, Warehouse


def lowest_daily_prices(listings: DataFrame) -> DataFrame:
    """Return the minimum price per id and date across all searches. Even a hot key yields one row per date."""
    return (
        listings.dropna(subset=["id", "price"])
        .groupBy("id", "search_date")
        .agg(F.min("price").alias("price"))
    )


def record_daily_prices(history: Table, prices: DataFrame) -> None:
    """Append prices that are new or lower than all stored for their id and date. Existing rows are not rewritten."""
    existing = history.read(history.partitions_of(prices)).toDF(
        "old_id", "old_search_date", "old_price"
    )
    join_condition = expr(
        "old_id = id AND old_search_date = search_date AND old_price <= price"
    )
    history.append(prices.join(existing, join_condition, "anti"))


def find_late_arriving_ids(
    prices: DataFrame, current: DataFrame, last_date_col: str
) -> DataFrame | None:
    """Return ids with a price dated on or before ``last_date_col`` in their ``current`` row, or None if none exist."""
    joined = prices.join(
        current.select("id", col(last_date_col).alias("known_until")), "id"
    )
    late_ids = checkpoint(
        joined.filter("search_date <= known_until").select("id").distinct()
    )
    return None if late_ids.isEmpty() else late_ids


def with_history(prices: DataFrame, history: Table, ids: DataFrame | None) -> DataFrame:
    """Combine daily ``prices`` with the stored history for ``ids``, keeping the minimum per id and date."""
    return (
        prices
        if ids is None
        else lowest_daily_prices(
            history.read().join(ids, "id", "semi").unionByName(prices)
        )
    )


def price_versions(prices: DataFrame, current_versions: DataFrame) -> DataFrame:
    """Collapse each id's consecutive equal daily prices into one version with a validity period.

    An id in ``current_versions`` continues from that version, and all of its prices must be dated after it.
    """
    daily_versions = prices.selectExpr(
        "id",
        "1 AS version",
        "price",
        "search_date AS valid_from",
        "search_date AS last_seen",
        "1L AS n_dates",
    )
    id_window = Window.partitionBy("id").orderBy("valid_from")
    return (
        daily_versions.unionByName(current_versions.drop("valid_to"))
        .withColumn("changed", col("price") != lag("price").over(id_window))
        .withColumn(
            "version",
            (
                first("version").over(id_window) + count_if("changed").over(id_window)
            ).cast("int"),
        )
        .groupBy("id", "version", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_dates").alias("n_dates"),
        )
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy("id").orderBy("version")),
        )
    )


def merge_price_versions(listings: DataFrame, warehouse: Warehouse) -> None:
    """Merge listing observations from any date into ``price_versions``.

    A late-arriving price can split a version in two, which cannot be resolved from the versions alone.
    Daily prices are therefore also stored, and used to rebuild the versions of ids with late-arriving data.
    """
    versions = warehouse["price_versions"]
    history = warehouse["listing_prices"]
    prices = checkpoint(lowest_daily_prices(listings))
    batch_ids = prices.select("id")
    affected_pieces = set(versions.pieces_matching(batch_ids, [CURRENT]))
    late_ids = (
        find_late_arriving_ids(
            prices, versions.read_pieces(affected_pieces), "last_seen"
        )
        if affected_pieces
        else None
    )
    if late_ids is None:
        existing = versions.read_pieces(affected_pieces)
    else:
        affected_pieces.update(versions.pieces_matching(late_ids))
        existing = versions.read_pieces(affected_pieces).join(late_ids, "id", "anti")
    current = existing.filter("valid_to IS NULL")
    unchanged = existing.filter("valid_to IS NOT NULL").unionByName(
        current.join(batch_ids, "id", "anti")
    )
    rebuilt = price_versions(
        with_history(prices, history, late_ids), current.join(batch_ids, "id", "semi")
    )

    record_daily_prices(history, prices)
    versions.replace(affected_pieces, unchanged.unionByName(rebuilt))
