"""Detect hot keys (keys with too many rows for one task) and perform skew-safe joins."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from pricetide.session import checkpoint, create_local_dataframe

HOT_KEY_SETTING = "spark.pricetide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000
TASK_ROWS_SETTING = "spark.pricetide.taskRows"
DEFAULT_TASK_ROWS = 500_000
MAX_BROADCAST_ROWS = 100_000
_MAX_PUSHED_KEYS = 20
# Salt buckets are hash-partitioned, so each must be much smaller than a partition to balance the load.
_SALTS_PER_TASK = 16
_MAX_SALTS = 2**20


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows of a single key allowed in one task."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count for ``n_rows`` that uses the whole cluster and bounds the rows in memory per task.

    Spark sizes partitions by compressed bytes, which is a poor estimate of memory use for repetitive data.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def materialise_lookup(lookup_df: DataFrame) -> DataFrame | None:
    """Materialise a narrow lookup table for repeated joins, or return None if it is empty.

    The table is broadcast only if it has at most ``MAX_BROADCAST_ROWS`` rows. Otherwise it is
    checkpointed, so that joins against it are plain shuffle joins whose skewed partitions AQE can split.
    """
    rows = lookup_df.take(MAX_BROADCAST_ROWS + 1)
    if not rows:
        return None
    if len(rows) > MAX_BROADCAST_ROWS:
        return checkpoint(lookup_df)
    return broadcast(
        create_local_dataframe(lookup_df.sparkSession, rows, lookup_df.schema)
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Iterable[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, matching how ``groupBy`` treats nulls."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class Skew:
    """The hot keys detected for a set of key columns.

    A measurement remains valid for any subset of the rows and any finer-grained key. It can be taken
    once on a source table, scanning only the key columns, and reused in every downstream step.
    """

    keys: tuple[str, ...]
    limit: int
    hot_keys: DataFrame | None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Iterable[str],
        weight: str | None = None,
        limit: int | None = None,
    ) -> "Skew":
        """Detect hot keys by counting rows per key, or by summing the ``weight`` column if given.

        A key is hot if it has more than ``limit`` rows, which defaults to ``get_hot_key_threshold``.
        """
        keys = tuple(keys)
        limit = limit or get_hot_key_threshold(df.sparkSession)
        counts_df = df.groupBy(*keys).agg(
            (F.sum(weight) if weight else count("*")).alias("_key_rows")
        )
        return cls(
            keys, limit, materialise_lookup(counts_df.filter(col("_key_rows") > limit))
        )

    @property
    def is_even(self) -> bool:
        """Whether there are no hot keys."""
        return self.hot_keys is None

    def refine(self, df: DataFrame, keys: Iterable[str]) -> "Skew":
        """Return the skew of a finer-grained key. Scans ``df`` only if the coarser key has hot values."""
        return (
            Skew(tuple(keys), self.limit, None)
            if self.is_even
            else Skew.measure(self.hot_rows(df), keys)
        )

    @cached_property
    def largest(self) -> int:
        """An upper bound on the row count of any key."""
        return (
            self.limit
            if self.is_even
            else self.hot_keys.agg(F.max("_key_rows")).first()[0]
        )

    def hot_rows(self, df: DataFrame) -> DataFrame:
        if self.is_even:
            return df.filter(lit(False))
        return join_null_safe(
            df.filter(self._may_be_hot), self.hot_keys, self.keys, "semi"
        )

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        return (
            df if self.is_even else join_null_safe(df, self.hot_keys, self.keys, "anti")
        )

    def per_key(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform``, a chain of aggregations that never combine rows from different keys.

        Non-hot keys are shuffled once for the whole chain, into partitions of bounded size. Hot keys are
        reshuffled for each aggregation, by its finer-grained grouping key.
        """
        # The aggregations' hash tables are all in memory at once, so a task holds each row more than once.
        n_partitions = estimate_num_partitions(df.sparkSession, 2 * df.count())
        non_hot_df = transform(
            self.ordinary_rows(df).repartition(n_partitions, *self.keys)
        )
        return (
            non_hot_df
            if self.is_even
            else non_hot_df.unionByName(transform(self.hot_rows(df)))
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: Iterable[str],
        salt: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to a lookup table with few rows per key, without shuffling a hot key into one partition.

        The lookup table is broadcast if its row count is small enough. Otherwise the hot keys are salted.
        The salt defaults to the row's input partition ID, which also spreads exact duplicates and is
        stable when a task is recomputed. ``how`` is 'inner', 'left' or 'anti'.
        """
        on = list(on)
        if self.is_even:
            return df.join(lookup_df, on, how)
        lookup_df = checkpoint(lookup_df)
        if lookup_df.count() <= MAX_BROADCAST_ROWS:
            return df.join(broadcast(lookup_df), on, how)

        common_keys = [key for key in self.keys if key in on]
        salts_needed = ceil(F.sum("_key_rows") * _SALTS_PER_TASK / self.limit)
        salts_df = materialise_lookup(
            self.hot_keys.groupBy(*common_keys).agg(
                least(salts_needed, lit(_MAX_SALTS)).alias("_salts")
            )
        )
        n_salts = coalesce("_salts", lit(1))
        row_salt = pmod(spark_partition_id() if salt is None else salt, n_salts)
        all_salts = explode(sequence(lit(0), n_salts - 1))
        salted_df = (
            join_null_safe(df, salts_df, common_keys, "left")
            .withColumn("_salt", row_salt)
            .drop("_salts")
        )
        replicated_df = (
            join_null_safe(lookup_df, salts_df, common_keys, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")

    @cached_property
    def _may_be_hot(self) -> Column:
        """A pushdown predicate that lets scans skip files without hot keys. Always true if there are many hot keys."""
        rows = self.hot_keys.take(_MAX_PUSHED_KEYS + 1)
        if len(rows) > _MAX_PUSHED_KEYS:
            return lit(True)
        return reduce(
            or_,
            (
                reduce(and_, (col(key).eqNullSafe(row[key]) for key in self.keys))
                for row in rows
            ),
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], salt: Column, how: str = "inner"
) -> DataFrame:
    """Measure skew on the join keys and apply ``Skew.join``. ``df`` should be cheap to scan twice."""
    return Skew.measure(df, on).join(df, lookup_df, on, salt, how)
