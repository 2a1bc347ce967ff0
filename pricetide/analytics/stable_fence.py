"""Iterative outlier removal (sigma clipping), repeated until no more prices are dropped."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from pricetide.functions.listing_fields import (
    PRICE_TOLERANCE,
    outlier_bounds,
    is_outlier,
)
from pricetide.operators.cleaning import DEFAULT_RULES, CleaningRules, keep_new
from pricetide.operators.keys import union_all
from pricetide.operators.sequences import with_running_total
from pricetide.operators.skew import Skew, materialise_lookup
from pricetide.schemas import SEARCH_DAY, ddl
from pricetide.session import checkpoint, checkpoint_to_parquet

_OUTCOME_FIELDS = {
    "n_start": "bigint",
    "n_kept": "bigint",
    "rounds": "int",
    "median": "double",
    "min": "double",
    "max": "double",
}


def iterative_outlier_summary(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Summarise new-condition prices per date and search after iterative outlier removal, with the ``rounds`` taken.

    Rows are pre-aggregated to a count per price. A group whose distinct prices fit in one task converges
    locally, regardless of its row count; only larger groups need Spark jobs for every iteration.
    """
    if rules.fence_width < 1:
        raise ValueError(
            "Repeating a fence narrower than one deviation can drop every price"
        )
    prices = (
        keep_new(listings, rules.condition)
        .where("price IS NOT NULL")
        .select(*SEARCH_DAY, "price")
    )
    price_counts = prices.groupBy(*SEARCH_DAY, "price").count()
    skew = Skew.measure(prices, SEARCH_DAY).refine(price_counts, SEARCH_DAY)
    summary = _trim_outliers_locally(
        skew.ordinary_rows(price_counts), rules.fence_width
    )
    if skew.is_even:
        return summary
    return union_all(
        summary,
        _trim_outliers_distributed(
            checkpoint(skew.hot_rows(price_counts)), rules.fence_width
        ),
    )


def _trim_outliers_locally(price_counts: DataFrame, width: float) -> DataFrame:
    @pandas_udf(ddl(_OUTCOME_FIELDS))
    def trim_outliers(prices: pd.Series, counts: pd.Series) -> pd.DataFrame:
        """Trim and summarise groups, vectorised across the batch. Each row holds a group's sorted prices and counts."""
        group_idx = np.repeat(np.arange(len(prices)), prices.map(len))
        price, count = np.concatenate(prices.to_numpy()), np.concatenate(
            counts.to_numpy()
        )
        n_start = np.bincount(group_idx, count).astype("int64")
        rounds = np.zeros(len(prices), "int32")
        while True:
            offsets = np.flatnonzero(np.diff(group_idx, prepend=-1))
            n, cumulative_counts = np.add.reduceat(count, offsets), count.cumsum()
            min_price, median_low, median_high, max_price = (
                price[
                    cumulative_counts.searchsorted(n.cumsum() - n + rank, side="right")
                ]
                for rank in (0, (n - 1) // 2, n // 2, n - 1)
            )
            centre = (median_low + median_high) / 2
            mean = np.add.reduceat(count * price, offsets) / n
            variance = np.add.reduceat(
                count * (price - mean[group_idx]) ** 2, offsets
            ) / np.maximum(n - 1, 1)
            outlier_mask = (
                abs(price - centre[group_idx])
                > width * np.sqrt(variance)[group_idx] + PRICE_TOLERANCE
            )
            if not outlier_mask.any():
                return pd.DataFrame(
                    dict(
                        zip(
                            _OUTCOME_FIELDS,
                            (n_start, n, rounds, centre, min_price, max_price),
                        )
                    )
                )
            rounds[np.unique(group_idx[outlier_mask])] += 1
            group_idx, price, count = (
                group_idx[~outlier_mask],
                price[~outlier_mask],
                count[~outlier_mask],
            )

    groups = price_counts.groupBy(*SEARCH_DAY).agg(
        sort_array(collect_list(struct("price", "count"))).alias("tally")
    )
    converged = groups.withColumn(
        "outcome", trim_outliers("tally.price", "tally.count")
    )
    return converged.select(*SEARCH_DAY, "outcome.*")


def _trim_outliers_distributed(price_counts: DataFrame, width: float) -> DataFrame:
    """Trim outliers by narrowing ``low`` and ``high``. Retained prices are contiguous, so they are ranked only once."""
    ranked = checkpoint_to_parquet(
        with_running_total(price_counts, SEARCH_DAY, "price", "count")
    )
    centre, std = col("median"), col("std")
    lower, upper = outlier_bounds(centre, std, width)
    has_outliers = is_outlier(col("min"), centre, std, width) | is_outlier(
        col("max"), centre, std, width
    )

    initial_ranges = ranked.groupBy(*SEARCH_DAY).agg(
        F.sum("count").alias("n_start"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    ranges = materialise_lookup(initial_ranges.withColumn("rounds", lit(0)))
    converged = []
    while ranges is not None:
        group_stats = checkpoint_to_parquet(
            union_all(*converged, _compute_range_stats(ranked, ranges))
        )
        next_ranges = group_stats.where(has_outliers).select(
            *SEARCH_DAY,
            "n_start",
            (col("rounds") + 1).alias("rounds"),
            greatest("min", lower - PRICE_TOLERANCE).alias("low"),
            least("max", upper + PRICE_TOLERANCE).alias("high"),
        )
        ranges = materialise_lookup(next_ranges)
        converged = [group_stats.where(~has_outliers)]
    return converged[0].select(*SEARCH_DAY, *_OUTCOME_FIELDS)


def _compute_range_stats(ranked: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute each range's statistics in two scans: the mean and median rank, then standard deviation and median."""
    range_stats = (
        ranked.join(ranges, list(SEARCH_DAY))
        .where("price BETWEEN low AND high")
        .groupBy(*SEARCH_DAY, "n_start", "rounds")
        .agg(
            F.sum("count").alias("n_kept"),
            F.min("price").alias("min"),
            F.max("price").alias("max"),
            expr("sum(count * price) / sum(count) AS mean"),
            expr("(min(running_total - count) + 1 + max(running_total)) / 2 AS middle"),
        )
    )
    median_low, median_high = (
        expr(f"min(price) FILTER (WHERE running_total >= {fn}(middle))")
        for fn in ("floor", "ceil")
    )
    std = expr("sqrt(try_divide(sum(count * pow(price - mean, 2)), sum(count) - 1))")
    return (
        ranked.join(materialise_lookup(range_stats), list(SEARCH_DAY))
        .where("price BETWEEN min AND max")
        .groupBy(*SEARCH_DAY, "n_start", "rounds", "n_kept", "min", "max")
        .agg(((median_low + median_high) / 2).alias("median"), std.alias("std"))
    )
