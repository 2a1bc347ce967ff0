"""Filter out listings whose prices are not comparable.

Each listing is joined to every watchlist entry for its search. Pairs that pass four row-level filters
are *candidates*. The outlier fence then compares each candidate with the others for the same date
and entry. Except in ``condition``, a null value never causes a listing to be dropped.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    exists,
    expr,
    lit,
    pmod,
    stddev_samp,
    when,
    xxhash64,
)

from pricetide.functions.listing_fields import is_outlier
from pricetide.functions.text import distinct_keywords, must_match_alone, title_matches
from pricetide.operators.group_stats import (
    Stats,
    median,
    with_group_stats,
    with_window_stats,
)
from pricetide.operators.listings import to_product_rows, with_product_fields
from pricetide.operators.skew import (
    MAX_BROADCAST_ROWS,
    Skew,
    materialise_lookup,
    estimate_num_partitions,
)
from pricetide.schemas import CLEANED_LISTING, SEARCH_DAY

FENCE_KEY = (*SEARCH_DAY, "entry_id")
_BUCKETS_PER_TASK = 4


@dataclass(frozen=True)
class CleaningRules:
    """Settings that determine which prices are comparable.

    ``condition`` is the only item condition kept. Below ``free_shipping_threshold``, the cost of free
    shipping is assumed to be included in the price. ``fence_width`` is the distance from the median, in
    sample standard deviations, beyond which a price is an outlier.
    """

    condition: str = "new"
    free_shipping_threshold: float = 8000
    fence_width: float = 2


DEFAULT_RULES = CleaningRules()


def join_entries(
    listings: DataFrame, entries: DataFrame, skew: Skew | None = None
) -> DataFrame:
    """Join listings to watchlist entries on ``search_terms``.

    The watchlist grows with the data, so it is broadcast only while it is small. Otherwise the hot keys
    in ``skew`` are salted; without ``skew``, as in streaming, adaptive query execution splits them.
    """
    if skew is None:
        return listings.join(entries, "search_terms")
    return skew.join(
        listings, entries, ["search_terms"], salt=xxhash64("search_date", "pos")
    )


def attach_watchlist(
    listings: DataFrame, watchlist: DataFrame, skew: Skew | None = None
) -> DataFrame:
    """Join the watchlist, combining each entry's keywords into one regex alternation, ``pattern``.

    The few keywords that must be matched separately go in ``other_patterns``.
    """
    entries = (
        watchlist.withColumn("keywords", distinct_keywords("keywords"))
        .withColumn("other_patterns", F.filter("keywords", must_match_alone))
        .withColumn("keywords", array_except("keywords", "other_patterns"))
        .withColumn(
            "pattern",
            expr("CASE WHEN size(keywords) > 0 THEN array_join(keywords, '|') END"),
        )
        .drop("keywords")
    )
    return join_entries(listings, entries, skew)


def estimate_pair_skew(
    listings: DataFrame, watchlist: DataFrame, keys: Iterable[str] = tuple(SEARCH_DAY)
) -> Skew:
    """Estimate the watchlist join's skew without running it in full, by counting a search's rows once per entry."""
    counts = listings.groupBy(*keys).count().join(watchlist, "search_terms")
    return Skew.measure(counts, keys, weight="count")


def has_keyword() -> Column:
    matches_other_pattern = exists(
        "other_patterns", lambda pattern: title_matches("title", pattern)
    )
    return coalesce(
        title_matches("title", col("pattern")) | matches_other_pattern, lit(False)
    )


def has_cheap_free_shipping(threshold: float) -> Column:
    return coalesce(col("shipping_free") & (col("price") < threshold), lit(False))


def is_interest_free() -> Column:
    return col("installments_rate").eqNullSafe(0.0)


def is_outside_fence(width: float) -> Column:
    """Check whether the price is an outlier in its group. Requires the ``fence_stats`` columns."""
    return is_outlier(col("price"), col("fence_median"), col("fence_std"), width)


def fence_stats(price_col: str = "price") -> Stats:
    return {"fence_median": median(price_col), "fence_std": stddev_samp(price_col)}


def keep_new(
    listings: DataFrame, condition: str = DEFAULT_RULES.condition
) -> DataFrame:
    return listings.filter(col("condition") == condition)


def exclude_keywords(pairs: DataFrame) -> DataFrame:
    return pairs.filter(~has_keyword())


def drop_cheap_free_shipping(
    listings: DataFrame, threshold: float = DEFAULT_RULES.free_shipping_threshold
) -> DataFrame:
    return listings.filter(~has_cheap_free_shipping(threshold))


def drop_interest_free(listings: DataFrame) -> DataFrame:
    return listings.filter(~is_interest_free())


def search_bucket(df: DataFrame) -> Column:
    """Hash searches into buckets, scaling each date's bucket count by its row share and the shuffle parallelism."""
    counts_by_date = dict(df.groupBy("search_date").count().collect())
    n_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_rows = sum(counts_by_date.values())
    dates_by_bits = defaultdict(list)
    for date, count in counts_by_date.items():
        dates_by_bits[(n_buckets * count // n_rows).bit_length()].append(date)
    bucket_counts = (
        when(col("search_date").isin(dates), 2**bits)
        for bits, dates in dates_by_bits.items()
        if bits
    )
    return pmod(xxhash64("search_terms"), coalesce(*bucket_counts, lit(1)))


def with_fence_stats(
    candidates: DataFrame, skew: Skew | None = None, bucket: Column | None = None
) -> DataFrame:
    """Add the ``fence_stats`` columns, computed per date and entry.

    Given a ``search_bucket``, the same shuffle also partitions the rows for writing. Without one, every task
    receives searches from every date.
    """
    skew = skew or Skew.measure(candidates, SEARCH_DAY)
    if bucket is None:
        return with_group_stats(candidates, FENCE_KEY, fence_stats(), skew)
    bucketed = candidates.withColumn("bucket", bucket)
    return with_group_stats(
        bucketed, FENCE_KEY, fence_stats(), skew, ["search_date", "bucket"]
    ).drop("bucket")


def drop_price_outliers(
    candidates: DataFrame,
    width: float = DEFAULT_RULES.fence_width,
    skew: Skew | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Drop prices more than ``width`` standard deviations from the median for their date and entry, in one pass."""
    return (
        with_fence_stats(candidates, skew, bucket)
        .filter(~is_outside_fence(width))
        .select(*candidates.columns)
    )


def candidate_listings(
    listings: DataFrame,
    watchlist: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    skew: Skew | None = None,
) -> DataFrame:
    """Return the listing-entry pairs that pass every rule except the outlier fence. ``listings`` may be a stream."""
    return (
        listings.transform(keep_new, rules.condition)
        .transform(drop_cheap_free_shipping, rules.free_shipping_threshold)
        .transform(drop_interest_free)
        .transform(attach_watchlist, watchlist, skew)
        .transform(exclude_keywords)
        .drop("pattern", "other_patterns")
    )


def clean_listings(
    listings: DataFrame,
    watchlist: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    skew: Skew | None = None,
    arranged: bool = False,
    by_search: bool = False,
) -> DataFrame:
    """Apply the cleaning rules to flat ``listings`` and return labelled product rows, one per listing and entry.

    If ``arranged``, the output is partitioned so that it can be written without another shuffle. Use
    ``by_search`` when each search's rows across all dates fit in one task: the watchlist join, the outlier
    fence and any later grouping by search then share a single shuffle.
    """
    if by_search:
        n_partitions = estimate_num_partitions(listings.sparkSession, listings.count())
        repartitioned = with_product_fields(listings).repartition(
            n_partitions, "search_terms"
        )
        # Co-partition the entries, or Spark may shuffle the listings to match the entries' smaller partition count.
        entries = watchlist.repartition(n_partitions, "search_terms").hint(
            "shuffle_hash"
        )
        candidates = candidate_listings(repartitioned, entries, rules)
        candidates_with_stats = with_window_stats(candidates, FENCE_KEY, fence_stats())
        return candidates_with_stats.filter(
            ~is_outside_fence(rules.fence_width)
        ).select(*CLEANED_LISTING)
    skew = skew or estimate_pair_skew(listings, watchlist)

    def clean_by_date(df: DataFrame, entries: DataFrame) -> DataFrame:
        candidates = to_product_rows(candidate_listings(df, entries, rules, skew))
        return drop_price_outliers(
            candidates, rules.fence_width, skew, search_bucket(df) if arranged else None
        )

    if not arranged:
        return clean_by_date(listings, watchlist)
    if watchlist.count() <= MAX_BROADCAST_ROWS:
        return clean_by_date(listings, broadcast(watchlist))
    # A watchlist this large needs a shuffle by search anyway, so only the few hot searches are partitioned by date.
    search_skew = estimate_pair_skew(listings, watchlist, ["search_terms"])
    cleaned = clean_listings(
        search_skew.ordinary_rows(listings), watchlist, rules, by_search=True
    )
    if search_skew.is_even:
        return cleaned
    return cleaned.unionByName(
        clean_by_date(
            search_skew.hot_rows(listings),
            materialise_lookup(search_skew.hot_rows(watchlist)),
        )
    )
