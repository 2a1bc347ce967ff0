"""Operators for ranking, deduplicating and combining keyed rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64


def top_per_key(
    df: DataFrame, keys: Iterable[str], order_by: Iterable[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(df: DataFrame, keys: Iterable[str], sequence_col: str) -> DataFrame:
    """Return the row with the highest ``sequence_col`` for each key. Nulls rank lowest."""
    return top_per_key(df, keys, [desc(sequence_col)], 1).drop("place")


def deduplicate_by_key(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep one row per key, chosen by row hash so that the result does not depend on input order."""
    return top_per_key(df, keys, [xxhash64(*df.columns)], 1).drop("place")


def find_duplicate_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``n_rows``. Keys containing a null are ignored."""
    keys = list(keys)
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
