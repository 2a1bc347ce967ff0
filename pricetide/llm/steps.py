"""Helpers for materialising intermediate tables in the shared folder and computing global running totals."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    spark_partition_id,
    struct,
)

from pricetide.filesystem import Folder
from pricetide.session import create_scratch_folder, get_shared_folder

SaveFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Its shuffle files are not needed after the write, so Spark is allowed to clean them up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def save_result(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that backs an operator's result. The files are kept until the application ends."""
    return _materialise(df, f"{create_scratch_folder(df.sparkSession, 'result')}/rows")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that materialises DataFrames as temporary tables, which are deleted on exit.

    A materialised table survives executor loss. It is also joined with a plain shuffle, which lets adaptive
    query execution split skewed partitions. That is not possible when one side comes directly from an aggregation.
    """
    table_ids = itertools.count()
    with Folder(spark, get_shared_folder(spark)).temporary("pricetide-work") as folder:
        yield lambda df: _materialise(df, f"{folder}/{next(table_ids)}")


def with_stored_order(df: DataFrame, column_name: str) -> DataFrame:
    """Add a sort key column for the Parquet file and row order, falling back to the current partition and row order."""
    try:
        metadata = df.metadataColumn("_metadata")
        partition_id = regexp_extract(
            metadata["file_name"], r"^part-(\d+)", 1
        ).try_cast("long")
        return df.withColumn(
            column_name,
            struct(partition_id.alias("part"), metadata["row_index"].alias("row")),
        )
    except AnalysisException:
        partition_id = spark_partition_id().cast("long")
        return df.withColumn(
            column_name,
            struct(
                partition_id.alias("part"), monotonically_increasing_id().alias("row")
            ),
        )


def total(df: DataFrame, amount: Column) -> int:
    """Return the sum of ``amount``, or 0 if ``df`` is empty."""
    return df.agg(F.sum(amount)).first()[0] or 0


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], save: SaveFn, **amounts: Column
) -> DataFrame:
    """Add a column per keyword with that amount's running total in ``order_by`` order, excluding the current row.

    Range partitions are summed in parallel. Only one subtotal per partition is gathered and broadcast.
    """
    partitioned_df = save(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )

    def sum_preceding(amount: Column, window) -> Column:
        return coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    offsets_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets_df = offsets_df.withColumns(
        {name: sum_preceding(col(name), Window.orderBy("_range")) for name in amounts}
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    totals = {
        name: col(name) + sum_preceding(amount, partition_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumns(totals)
        .drop("_range")
    )
