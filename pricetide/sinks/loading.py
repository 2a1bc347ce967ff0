"""Idempotent table load strategies.

These functions evaluate ``df`` more than once, so checkpoint it if it is expensive to compute. Pass ``arranged=True``
to skip the shuffle for input already partitioned by date and search, as ``clean_listings`` output can be.
"""

import datetime
from collections.abc import Callable, Collection, Iterable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from pricetide.operators.keys import deduplicate_by_key, find_duplicate_keys
from pricetide.session import checkpoint
from pricetide.sinks.table import Table, repartition_for_layout


class DatedTable(Protocol):
    """A file-based or database table that reports which ``search_date`` values have been loaded."""

    def loaded_dates(self) -> set[datetime.date]: ...

    def append(self, df: DataFrame, arranged: bool = False) -> None: ...


class LoadTarget(Protocol):
    """Destination for the price job's ``products`` and ``summary``: a warehouse or a name-to-table mapping."""

    def __getitem__(self, name: str) -> DatedTable: ...


def is_in_dates(date_col: Column | str, dates: Collection[datetime.date]) -> Column:
    """Build a predicate testing whether ``date_col`` is in ``dates``. Supports predicate pushdown."""
    return (col(date_col) if isinstance(date_col, str) else date_col).isin(
        sorted(dates)
    )


def guarded_append(
    table: DatedTable,
    df: DataFrame,
    batch_key: Column | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Append each batch in full, or skip it if any of its dates are already loaded.

    ``batch_key`` maps ``search_date`` to a date identifying its batch. By default each date is a separate batch;
    a constant puts all rows in one. Accepted batches are written in a single append. Returns a report with
    ``batch``, ``batch_rows``, ``overlap_dates`` and ``outcome``. A skipped batch is not an error.
    """
    loaded_dates = table.loaded_dates()
    is_loaded = is_in_dates("search_date", loaded_dates)
    if batch_key is None:
        batch_key, skipped_batches = col("search_date"), loaded_dates
    else:
        skipped_batches = {
            batch_date
            for (batch_date,) in df.filter(is_loaded)
            .select(batch_key)
            .distinct()
            .collect()
        }
    table.append(df.filter(~is_in_dates(batch_key, skipped_batches)), arranged)
    return (
        df.groupBy("search_date")
        .count()
        .groupBy(batch_key.alias("batch"))
        .agg(
            F.sum("count").alias("batch_rows"),
            count_if(is_loaded).alias("overlap_dates"),
        )
        .withColumn(
            "outcome", when(col("overlap_dates") == 0, "loaded").otherwise("skipped")
        )
    )


def append_new_dates(table: DatedTable, df: DataFrame) -> None:
    """Append rows for dates not yet loaded. Equivalent to ``guarded_append`` by date, without the report."""
    table.append(df.filter(~is_in_dates("search_date", table.loaded_dates())))


def mark_duplicate_keys(
    df: DataFrame, existing_df: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Add ``verdict``: 'rejected' if any key column is null, 'duplicate' if the key exists, otherwise 'appended'."""
    keys = list(keys)
    keys_df = checkpoint(existing_df.select(*keys).distinct()).withColumn(
        "_held", lit(True)
    )
    return df.join(keys_df, keys, "left").select(
        *df.columns, _append_status(keys, col("_held")).alias("verdict")
    )


def _append_status(keys: list[str], key_exists: Column) -> Column:
    has_null_key = array_contains(array(*map(isnull, keys)), True)
    return (
        when(has_null_key, "rejected")
        .when(key_exists, "duplicate")
        .otherwise("appended")
    )


def append_new_keys(
    table: Table, df: DataFrame, keys: Iterable[str], arranged: bool = False
) -> DataFrame:
    """Append rows whose key has no nulls and is not yet in the table. Return all rows with their ``verdict``.

    If the key includes the table's date column, only rows in existing partitions are joined to the existing keys.
    """
    keys, layout = list(keys), table.layout
    partitions, may_exist = None, lit(True)
    if layout.date_column in keys:
        partitions = table.partitions_of(df)
        may_exist = (
            layout.partition.cast("string").isin(sorted(partitions)).eqNullSafe(True)
        )
    joined_df = mark_duplicate_keys(df.filter(may_exist), table.read(partitions), keys)
    new_df = df.filter(~may_exist).withColumn(
        "verdict", _append_status(keys, lit(False))
    )
    shuffled, unshuffled = (
        part.filter("verdict = 'appended'").select(*layout.columns)
        for part in (joined_df, new_df)
    )
    if arranged:
        shuffled = repartition_for_layout(shuffled, layout).select(*layout.columns)
    table.append(shuffled.unionByName(unshuffled), arranged)
    return joined_df.unionByName(new_df)


def read_matching_rows(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the rows that match a row in ``keys_df``, which must include the table's date column."""
    return table.read(table.partitions_of(keys_df)).join(
        keys_df, keys_df.columns, "semi"
    )


def deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Return one row of ``df`` per key not in ``existing_df``, so redelivered rows are counted only once."""
    keys = list(keys)
    new_df = df.join(existing_df, keys, "anti")
    # Duplicates within a batch are rare, and checking for them shuffles only the key columns.
    return (
        new_df
        if find_duplicate_keys(df, keys).isEmpty()
        else checkpoint(deduplicate_by_key(new_df, keys))
    )


def replace_keys(
    table: Table, df: DataFrame, keys_df: DataFrame, arranged: bool = False
) -> None:
    """Delete existing rows that match ``keys_df`` on all of its columns and insert ``df``.

    Only files with matching rows are rewritten. If ``arranged`` is set, only their retained rows are shuffled.
    """
    if table.is_empty:
        table.append(df, arranged)
        return
    keys_df = checkpoint(keys_df.distinct())
    partitions = (
        table.partitions_of(keys_df)
        if table.layout.date_column in keys_df.columns
        else None
    )
    data_files = table.pieces_matching(keys_df, partitions)
    retained_df = table.read_pieces(data_files).join(keys_df, keys_df.columns, "anti")
    if arranged and data_files:
        retained_df = repartition_for_layout(retained_df, table.layout).select(
            *retained_df.columns
        )
    table.replace(
        data_files, retained_df.unionByName(df.select(*retained_df.columns)), arranged
    )


def merge(
    table: Table, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the partitions affected by ``df``, applying ``merge_fn`` to the union of existing and new rows."""
    data_files = table.pieces(table.partitions_of(df))
    existing_df = table.read_pieces(data_files)
    table.replace(
        data_files, merge_fn(existing_df.unionByName(df.select(*existing_df.columns)))
    )


def quarantine(table: Table, df: DataFrame) -> None:
    """Store invalid rows for inspection, skipping duplicates and rows that are already quarantined."""
    existing_df = table.read(table.partitions_of(df))
    table.append(df.select(*existing_df.columns).subtract(existing_df))
