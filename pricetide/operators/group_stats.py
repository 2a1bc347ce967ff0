"""Grouped statistics with exact quantiles, for groups of any size.

An exact quantile requires sorting a group's values. That is cheap for a group known to fit in one
task, but infeasible for a hot key. For hot keys, a mergeable sketch first finds a narrow bracket
(lower and upper bound) around the quantile, and values are clamped to it. Clamping preserves the
quantile but reduces n values to O(sqrt(n)) distinct ones, which are counted before the shuffle.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    raise_error,
    signum,
    sort_array,
    when,
)

from pricetide.operators.skew import Skew, materialise_lookup, join_null_safe
from pricetide.session import checkpoint


@dataclass(frozen=True)
class Quantile:
    """The exact, linearly interpolated quantile of a double column's non-null values."""

    column: str
    fraction: float


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


Stats = Mapping[str, Column | Quantile]


def aggregate(
    df: DataFrame,
    keys: Iterable[str],
    stats: Stats,
    skew: Skew | None = None,
    are_copies: bool = False,
) -> DataFrame:
    """Return one row per group, with a column for each Spark aggregate or ``Quantile`` in ``stats``.

    ``skew`` may be measured on an upstream table or a coarser key; if omitted, it is measured on ``df``.
    Hot-key rows are checkpointed because they are read several times, so pass only the required columns.
    Set ``are_copies`` to skip the checkpoint when ``df`` replicates stored rows across several groups,
    as those are cheaper to recompute.
    """
    keys = list(keys)
    quantiles = _filter_quantiles(stats)
    skew = skew or Skew.measure(df, keys)
    if skew.is_even or not quantiles:
        return _aggregate_non_hot_keys(df, keys, stats)
    non_hot_df = skew.ordinary_rows(df)
    hot_df = skew.hot_rows(df)
    hot_df = hot_df if are_copies else checkpoint(hot_df)
    if set(skew.keys) != set(keys):
        # Re-measure on the grouping keys: most groups within a coarser hot key are not hot themselves.
        skew = Skew.measure(hot_df, keys)
        non_hot_df = non_hot_df.unionByName(skew.ordinary_rows(hot_df))
        hot_df = skew.hot_rows(hot_df)
    agg_df = _aggregate_non_hot_keys(non_hot_df, keys, stats)
    return (
        agg_df
        if skew.is_even
        else agg_df.unionByName(_aggregate_hot_keys(hot_df, keys, stats, skew))
    )


def with_group_stats(
    df: DataFrame,
    keys: Iterable[str],
    stats: Stats,
    skew: Skew | None = None,
    partition_cols: Iterable[str] = (),
) -> DataFrame:
    """Add each group's quantiles, and other statistics of the same columns, to every row.

    Non-hot keys use a window with a single shuffle. Hot-key rows are not repartitioned: their
    statistics are aggregated separately and joined back. The shuffle partitions by ``partition_cols``,
    which must be constant within each group, or by the keys of ``skew`` if none are given.
    """
    keys = list(keys)
    quantiles = _filter_quantiles(stats)
    skew = skew or Skew.measure(df, keys)
    partitioned_df = skew.ordinary_rows(df).repartition(*(partition_cols or skew.keys))
    non_hot_df = with_window_stats(
        partitioned_df, dict.fromkeys([*keys, *partition_cols]), stats
    )
    if skew.is_even:
        return non_hot_df
    hot_df = skew.hot_rows(df)
    values_df = checkpoint(
        hot_df.select(*keys, *sorted({q.column for q in quantiles.values()}))
    )
    stats_df = materialise_lookup(_aggregate_hot_keys(values_df, keys, stats, skew))
    if stats_df is None:
        return non_hot_df
    has_more_columns = len(hot_df.columns) > len(values_df.columns)
    return non_hot_df.unionByName(
        join_null_safe(
            hot_df if has_more_columns else values_df, stats_df, keys, "inner"
        )
    )


def with_window_stats(df: DataFrame, keys: Iterable[str], stats: Stats) -> DataFrame:
    """Add group statistics like ``with_group_stats``, for groups known to fit in one task.

    No shuffle is needed if ``df`` is already partitioned by a subset of ``keys``.
    """
    percentiles = {
        name: percentile(q.column, q.fraction)
        for name, q in _filter_quantiles(stats).items()
    }
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: stat.over(window) for name, stat in {**stats, **percentiles}.items()}
    )


def quantile_of_sorted(array_col: str, fraction: float) -> Column:
    """Return the interpolated quantile of a sorted array column, or null if the array is empty."""
    rank = f"{fraction}D * (size({array_col}) - 1)"
    lower = f"get({array_col}, int(floor({rank})))"
    upper = f"get({array_col}, int(ceil({rank})))"
    weight = f"({rank} - floor({rank}))"
    return expr(
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )


def _filter_quantiles(stats: Stats) -> dict[str, Quantile]:
    return {name: stat for name, stat in stats.items() if isinstance(stat, Quantile)}


def _aggregate_non_hot_keys(df: DataFrame, keys: list[str], stats: Stats) -> DataFrame:
    """Aggregate groups known to fit in one task. A sorted list is much cheaper to shuffle than a percentile buffer."""
    quantiles = _filter_quantiles(stats)
    sorted_values = {
        name: sort_array(collect_list(q.column)) for name, q in quantiles.items()
    }
    agg_df = df.groupBy(*keys).agg(
        *(stat.alias(name) for name, stat in {**stats, **sorted_values}.items())
    )
    return agg_df.withColumns(
        {name: quantile_of_sorted(name, q.fraction) for name, q in quantiles.items()}
    )


def _aggregate_hot_keys(
    df: DataFrame, keys: Iterable[str], stats: Stats, skew: Skew
) -> DataFrame:
    """Aggregate a DataFrame that contains only hot keys. It must be cheap enough to scan three times."""
    keys = list(keys)
    quantiles = _filter_quantiles(stats)
    agg_exprs = [
        stat.alias(name) for name, stat in stats.items() if name not in quantiles
    ]
    quantiles_df = _compute_hot_key_quantiles(df, keys, quantiles, skew)
    return (
        join_null_safe(df.groupBy(*keys).agg(*agg_exprs), quantiles_df, keys, "inner")
        if agg_exprs
        else quantiles_df
    )


def _brackets(
    df: DataFrame,
    keys: list[str],
    quantiles: Mapping[str, Quantile],
    max_group_size: int,
) -> DataFrame:
    """Compute bounds around the two values adjacent to each quantile, per group. Small groups need no bounds."""
    # Higher accuracy means a larger sketch but a narrower bracket; the square root balances the two.
    accuracy = math.isqrt(max_group_size) + 1
    # Allow 1 / accuracy each for sketch error, rank rounding and the second interpolation point.
    margin = 3 / accuracy

    def estimate_bracket(quantile: Quantile) -> Column:
        fractions = [
            q.fraction for q in quantiles.values() if q.column == quantile.column
        ]
        probs = [
            p
            for fraction in fractions
            for p in (max(fraction - margin, 0.0), min(fraction + margin, 1.0))
        ]
        shared_sketch = percentile_approx(quantile.column, probs, accuracy)
        bounds = F.slice(shared_sketch, 2 * fractions.index(quantile.fraction) + 1, 2)
        return when(count(quantile.column) > accuracy, bounds)

    brackets = array(*map(estimate_bracket, quantiles.values())).alias("_brackets")
    agg_df = df.groupBy(*keys).agg(count("*").alias("_rows"), brackets)
    return agg_df.filter(col("_rows") > accuracy).drop("_rows")


def _compute_hot_key_quantiles(
    df: DataFrame, keys: list[str], quantiles: Mapping[str, Quantile], skew: Skew
) -> DataFrame:
    """Clamp values to each quantile's bracket, count them, and compute frequency-weighted percentiles."""
    brackets_df = materialise_lookup(_brackets(df, keys, quantiles, skew.largest))
    if brackets_df is None:
        df = df.withColumn("_brackets", lit(None).cast("array<array<double>>"))
    else:
        df = join_null_safe(df, brackets_df, keys, "left")
    value = col("_value")
    bracket = col("_brackets")[col("_quantile")]
    lower, upper = bracket[0], bracket[1]
    columns = array(*(quantile.column for quantile in quantiles.values()))
    counts_df = (
        df.select(*keys, "_brackets", posexplode(columns).alias("_quantile", "_value"))
        .withColumn(
            "_clamped",
            when(value < lower, lower).when(value > upper, upper).otherwise(value),
        )
        .groupBy(
            *keys,
            "_quantile",
            "_clamped",
            signum(value - col("_clamped")).alias("_side"),
        )
        .agg(count("*").alias("_n"))
    )

    def compute_quantile(index: int, quantile: Quantile) -> Column:
        """Compute the exact quantile, failing the job if the exact counts show the sketch exceeded its error bound."""
        clamped = when(col("_quantile") == index, col("_clamped"))
        below, within, above = (
            F.sum(expr(f"if(_quantile = {index} AND _side = {s}, _n, 0)"))
            for s in (-1, 0, 1)
        )
        rank = quantile.fraction * (below + within + above - 1)
        is_out_of_bounds = (below + above > 0) & (
            (floor(rank) < below) | (ceil(rank) >= below + within)
        )
        error = raise_error(f"The bracket missed a quantile of {quantile.column}")
        return when(is_out_of_bounds, error).otherwise(
            percentile(clamped, quantile.fraction, col("_n"))
        )

    return counts_df.groupBy(*keys).agg(
        *(
            compute_quantile(i, quantiles[name]).alias(name)
            for i, name in enumerate(quantiles)
        )
    )
