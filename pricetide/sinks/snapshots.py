"""Snapshots of each stage of the price job: 'raw', 'metadata', 'selected' and 'filtered'.

Snapshots are gzipped JSON Lines, partitioned by date and sorted by search. Also partitioning by search would
create millions of small files, and search terms contain characters that are invalid in directory names.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetide.operators.keys import latest_per_key
from pricetide.schemas import PAGE_KEY, SEARCH_DAY
from pricetide.sinks.loading import read_matching_rows, replace_keys
from pricetide.sinks.warehouse import Warehouse


def write_snapshots(
    warehouse: Warehouse,
    stage: str,
    df: DataFrame,
    search_days: DataFrame | None = None,
    arranged: bool = False,
) -> None:
    """Overwrite the snapshots for ``search_days`` (default: those in ``df``), even if the replacement is empty.

    Raw and metadata snapshots store ``fetch_id`` and keep the latest fetch regardless of write order.
    """
    table = warehouse[f"{stage}_snapshots"]
    keys_df = (df if search_days is None else search_days).select(*SEARCH_DAY)
    if "fetch_id" in table.layout.columns and table.partitions_of(keys_df):
        combined_df = read_matching_rows(table, keys_df).unionByName(
            df.select(*table.layout.columns)
        )
        df = latest_per_key(
            combined_df,
            [name for name in PAGE_KEY if name in table.layout.columns],
            "fetch_id",
        )
    replace_keys(table, df, keys_df, arranged)


def read_snapshots(
    warehouse: Warehouse,
    stage: str,
    search_date: datetime.date | None = None,
    search_terms: str | None = None,
) -> DataFrame:
    """Read snapshots with their declared schema, optionally filtered by date, search terms or both."""
    df = warehouse[f"{stage}_snapshots"].read(
        None if search_date is None else [search_date.isoformat()]
    )
    return (
        df if search_terms is None else df.filter(col("search_terms") == search_terms)
    )
