"""Skew-safe ordered window functions for keys with any number of rows.

Rows are range-partitioned into evenly sized segments. The window runs within each segment, and
values carried over from earlier segments are joined from a table with one row per segment.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, spark_partition_id, struct

from pricetide.operators.skew import Skew, get_hot_key_threshold
from pricetide.session import checkpoint


def with_previous(
    df: DataFrame, keys: Iterable[str], sequence_col: str, columns: Iterable[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``sequence_col`` and ``columns`` from the key's preceding row (null if none).

    ``sequence_col`` must be unique within each key.
    """
    keys = list(keys)
    record = struct(sequence_col, *columns)
    if Skew.measure(df, keys).is_even:
        return df.withColumn(
            "previous",
            lag(record).over(Window.partitionBy(*keys).orderBy(sequence_col)),
        )

    df = _range_partition(df, keys, sequence_col)
    segment_keys = [*keys, "_segment"]
    carryover = lag(F.max(record)).over(Window.partitionBy(*keys).orderBy("_segment"))
    carryover_df = df.groupBy(*segment_keys).agg(carryover.alias("_handover"))
    previous = coalesce(
        lag(record).over(Window.partitionBy(*segment_keys).orderBy(sequence_col)),
        "_handover",
    )
    return (
        df.join(carryover_df, segment_keys)
        .withColumn("previous", previous)
        .drop("_segment", "_handover")
    )


def with_running_total(
    df: DataFrame, keys: Iterable[str], sequence_col: str, column: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``column`` per key, including the current row.

    Rows are ordered by ``sequence_col``, which must be unique within each key.
    """
    keys = list(keys)
    df = _range_partition(df, keys, sequence_col)
    segment_keys = [*keys, "_segment"]
    carryover = F.sum(F.sum(column)).over(
        Window.partitionBy(*keys).orderBy("_segment")
    ) - F.sum(column)
    carryover_df = df.groupBy(*segment_keys).agg(carryover.alias("_handover"))
    total = col("_handover") + F.sum(column).over(
        Window.partitionBy(*segment_keys).orderBy(sequence_col)
    )
    return (
        df.join(carryover_df, segment_keys)
        .withColumn("running_total", total)
        .drop("_segment", "_handover")
    )


def _range_partition(df: DataFrame, keys: list[str], sequence_col: str) -> DataFrame:
    spark = df.sparkSession
    n_segments = max(
        math.ceil(df.count() / get_hot_key_threshold(spark)),
        spark.sparkContext.defaultParallelism,
    )
    # Range boundaries are sampled, so checkpoint to keep segment IDs stable for downstream steps.
    partitioned_df = df.repartitionByRange(n_segments, *keys, sequence_col)
    return checkpoint(partitioned_df.withColumn("_segment", spark_partition_id()))
