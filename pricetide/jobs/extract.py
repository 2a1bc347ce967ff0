"""Extract flattened listings from search responses and write snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from pricetide.operators.keys import union_all
from pricetide.operators.pages import (
    inspect_responses,
    limit_to_primary,
    response_dates,
    search_metadata,
    flatten_page_results,
    usable_pages,
    join_response_bodies,
)
from pricetide.schemas import FLAT_LISTING, RESPONSE_KEY, SEARCH_DAY
from pricetide.session import checkpoint, run_concurrently
from pricetide.sinks.loading import quarantine, read_matching_rows
from pricetide.sinks.snapshots import write_snapshots
from pricetide.sinks.table import Table
from pricetide.sinks.warehouse import Warehouse

# Joined pages are not clustered by date. Above this many dates, writing without a shuffle creates too many files.
_MAX_UNSHUFFLED_DATES = 7


def extract_listings(
    responses: DataFrame, warehouse: Warehouse, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid responses and snapshot the rest. Return the flattened listings and search metadata.

    Previously saved pages for the same dates and searches are included, so an older fetch cannot overwrite newer data.
    """
    responses = _with_saved_pages(responses, warehouse["raw_snapshots"])
    is_invalid = col("reason").isNotNull()
    inspected = checkpoint(
        inspect_responses(responses).withColumn("body", when(is_invalid, col("body")))
    )
    headers = usable_pages(inspected.drop("body"))
    metadata = search_metadata(headers)
    skip_shuffle = len(response_dates(inspected)) <= _MAX_UNSHUFFLED_DATES

    def process_bodies() -> DataFrame:
        page_limits = headers.select(*RESPONSE_KEY).join(
            limit_to_primary(headers, strict), list(RESPONSE_KEY), "left"
        )
        pages = checkpoint(join_response_bodies(page_limits, responses))

        def select_listings() -> DataFrame:
            selected = checkpoint(
                flatten_page_results(
                    pages.filter("primary_results IS NOT NULL")
                ).select(*FLAT_LISTING)
            )
            write_snapshots(warehouse, "selected", selected, metadata, skip_shuffle)
            return selected

        def write_raw_snapshots() -> None:
            write_snapshots(warehouse, "raw", pages, headers, skip_shuffle)

        return run_concurrently(warehouse.spark, select_listings, write_raw_snapshots)[
            0
        ]

    listings, *_ = run_concurrently(
        warehouse.spark,
        process_bodies,
        lambda: write_snapshots(warehouse, "metadata", metadata),
        lambda: quarantine(
            warehouse["response_quarantine"], inspected.filter(is_invalid)
        ),
    )
    return listings, metadata


def _with_saved_pages(responses: DataFrame, snapshots: Table) -> DataFrame:
    if not snapshots.partitions_of(responses):
        return responses
    saved_pages = read_matching_rows(snapshots, responses.select(*SEARCH_DAY)).join(
        responses, list(RESPONSE_KEY), "anti"
    )
    return union_all(responses, saved_pages.withColumn("status", lit(200)))
