"""Maintain one current record per seller."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from pricetide.session import checkpoint
from pricetide.sinks.loading import merge
from pricetide.sinks.warehouse import Warehouse

# For records with the same date, fresh search results take precedence over stored product rows.
FROM_PRODUCTS, FROM_LISTINGS = 0, 1

_DETAIL_COLUMNS = ("seller_nickname", "seller_reputation", "address_state_name")


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return each seller's latest record with its earliest ``first_date``. The output can be merged again as input."""
    latest = F.max(struct("last_date", "precedence", *_DETAIL_COLUMNS)).alias("latest")
    records = df.groupBy("seller_id").agg(
        F.min("first_date").alias("first_date"), latest
    )
    return records.select("seller_id", "first_date", "latest.*")


def merge_sellers(df: DataFrame, precedence: int, warehouse: Warehouse) -> None:
    """Upsert ``sellers`` from product rows or flattened listings. Older records never overwrite newer ones."""
    updates = (
        df.filter("seller_id IS NOT NULL")
        .groupBy(col("seller_id").cast("string").alias("seller_id"), *_DETAIL_COLUMNS)
        .agg(
            F.min("search_date").alias("first_date"),
            F.max("search_date").alias("last_date"),
        )
        .withColumn("precedence", lit(precedence))
    )
    merge(warehouse["sellers"], checkpoint(updates), _get_latest_records)
