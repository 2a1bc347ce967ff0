"""Flatten nested search results into listings and convert them to product rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, to_json

from pricetide.functions.listing_fields import attributes_to_map
from pricetide.schemas import CLEANED_LISTING, FLAT_FIELDS, SEARCH_RESULT

# Maps flat fields to their paths in a search result. Fields with the same name in both are omitted.
NESTED_PATHS = {
    "installments_quantity": "installments.quantity",
    "installments_rate": "installments.rate",
    "seller_id": "seller.id",
    "seller_nickname": "seller.nickname",
    "address_state_id": "address.state_id",
    "address_state_name": "address.state_name",
    "seller_reputation": "seller.seller_reputation.level_id",
    "shipping_pick_up": "shipping.store_pick_up",
    "shipping_free": "shipping.free_shipping",
    "shipping_logistic_type": "shipping.logistic_type",
}


def flatten_listings(results: DataFrame) -> DataFrame:
    """Replace the search result columns with the 18 flat fields. Other columns are preserved and come first."""
    passthrough_cols = [name for name in results.columns if name not in SEARCH_RESULT]
    fields = [f"{NESTED_PATHS.get(name, name)} AS {name}" for name in FLAT_FIELDS]
    return results.withColumn(
        "attributes", attributes_to_map(col("attributes"))
    ).selectExpr(*passthrough_cols, *fields)


def with_product_fields(listings: DataFrame) -> DataFrame:
    """Convert flat listing fields to the product table's format. Collections are cheaper to shuffle as JSON strings."""
    return listings.withColumns(
        {
            "original_price": coalesce("original_price", "price"),
            "tags": to_json("tags"),
            "attributes": to_json("attributes"),
            "seller_id": col("seller_id").cast("string"),
        }
    )


def to_product_rows(labelled_listings: DataFrame) -> DataFrame:
    """Convert flat listings with watchlist labels to rows of ``entry_id``, ``pos`` and the product columns."""
    return with_product_fields(labelled_listings).select(*CLEANED_LISTING)
