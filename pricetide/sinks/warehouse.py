"""The warehouse tables maintained by the jobs, and their storage layouts."""

from pyspark.sql import SparkSession

from pricetide import schemas
from pricetide.session import create_scratch_folder
from pricetide.sinks.table import Layout, Table

# Partition for current price versions, whose valid_to is null.
CURRENT = "current"

_REASON = {"reason": "string"}


def _date_layout(columns: schemas.Columns) -> Layout:
    return Layout(columns, "search_date")


def _date_and_search_layout(
    columns: schemas.Columns, file_format: str = "parquet"
) -> Layout:
    return Layout(
        columns, "search_date", cluster_by=("search_terms",), format=file_format
    )


LAYOUTS = {
    # Core warehouse tables.
    "products": _date_and_search_layout(schemas.PRODUCT),
    "summary": _date_and_search_layout(schemas.PRICE_SUMMARY),
    "bars": Layout(
        schemas.STORED_BAR | {"payload_id": "bigint"},
        "bar_date",
        "month",
        ("symbol", "bar_date"),
    ),
    # Raw responses from the two APIs.
    "search_responses": _date_layout(
        schemas.SEARCH_RESPONSE | {"request_path": "string"}
    ),
    "series_payloads": Layout(
        schemas.SERIES_PAYLOAD | {"request_path": "string", "run_date": "date"},
        "run_date",
    ),
    # Snapshots of each stage of the price job.
    "raw_snapshots": _date_and_search_layout(
        schemas.RESPONSE_KEY | {"body": "string"}, "json"
    ),
    "metadata_snapshots": _date_and_search_layout(schemas.SEARCH_METADATA, "json"),
    "selected_snapshots": _date_and_search_layout(schemas.FLAT_LISTING, "json"),
    "filtered_snapshots": _date_and_search_layout(schemas.CLEANED_LISTING, "json"),
    # Quarantined records and data quality reports.
    "response_quarantine": _date_layout(schemas.SEARCH_RESPONSE | _REASON),
    "bar_quarantine": Layout(
        schemas.PAYLOAD_KEY
        | {"bar_id": "int", "key": "string", "content": "string"}
        | _REASON
    ),
    "product_quarantine": _date_layout(
        schemas.CLEANED_LISTING | {"broken_columns": "string", "reasons": "string"}
    ),
    "refused_products": _date_layout(schemas.PRODUCT | {"verdict": "string"}),
    "product_violations": _date_layout(
        {
            "search_date": "date",
            "column_name": "string",
            "rule": "string",
            "n_rows": "bigint",
        }
    ),
    "imported_days": Layout(schemas.SEARCH_DAY),
    "archive_problems": Layout({"file_name": "string", "problem": "string"}),
    "bar_profile": Layout(
        {
            "column_name": "string",
            "data_type": "string",
            "n_rows": "bigint",
            "n_filled": "bigint",
        }
    ),
    # Derived tables that are kept up to date with the input.
    "fetched_bars": Layout(schemas.DAILY_BAR),
    "usable_pages": _date_and_search_layout(
        schemas.SEARCH_METADATA | {"page_offset": "bigint", "body": "string"}
    ),
    "listings": _date_and_search_layout(schemas.FLAT_LISTING | {"fetch_id": "bigint"}),
    "candidates": _date_and_search_layout(schemas.CLEANED_LISTING),
    "listing_prices": _date_layout(schemas.LISTING_PRICE),
    "new_goods_prices": _date_layout(schemas.LISTING_PRICE),
    "last_new_goods_prices": Layout(schemas.LISTING_PRICE, cluster_by=("id",)),
    "price_drops": _date_layout(
        schemas.LISTING_PRICE | {"previous_date": "date", "previous_price": "double"}
    ),
    "price_versions": Layout(
        schemas.PRICE_VERSION, "valid_to", "month", ("id", "version"), undated=CURRENT
    ),
    "latest_offers": Layout(schemas.LATEST_OFFER, cluster_by=("id",)),
    "sellers": Layout(
        schemas.SELLER | {"precedence": "int"}, cluster_by=("seller_id",)
    ),
    "fetch_health": Layout(
        schemas.FETCH_HEALTH, "window_start", "month", ("window_start",)
    ),
}


class Warehouse:
    """A directory of tables. ``warehouse["products"]`` opens a table at its latest version.

    ``locations`` overrides the paths of individual tables, as in ``Warehouse(spark, root, products=path)``.
    """

    def __init__(self, spark: SparkSession, root: str, **locations: str):
        if unknown := locations.keys() - LAYOUTS.keys():
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.root = str(root)
        self._locations = locations

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def __getitem__(self, name: str) -> Table:
        return Table(
            self.spark, self._locations.get(name, f"{self.root}/{name}"), LAYOUTS[name]
        )

    def register_views(self, prefix: str = "") -> None:
        """Register the current snapshot of each existing table as a temporary view for ``spark.sql``."""
        for name in LAYOUTS:
            if (table := self[name]).exists:
                table.read().createOrReplaceTempView(prefix + name)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_streams/{name}"
