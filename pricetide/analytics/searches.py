"""Reports on search quality and overlap. ``listings`` are unfiltered."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnull,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from pricetide.functions.evaluation import evaluate_once
from pricetide.functions.text import distinct_words, is_valid_regex, normalise_search
from pricetide.operators.components import connected_components
from pricetide.operators.constraints import PRODUCT_CONTRACT
from pricetide.operators.skew import salted_join
from pricetide.schemas import LABELS
from pricetide.session import checkpoint

SEARCHES_PER_BLOCK = 256


def watchlist_audit(watchlist: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per entry and ``problem``: invalid fields, duplicate searches, bad keywords or no results."""
    entries = checkpoint(
        watchlist.withColumn("spelling", normalise_search("search_terms"))
    )
    searches = entries.groupBy("spelling", "search_terms").agg(
        count("*").alias("n_entries")
    )
    spellings = searches.groupBy("spelling").agg(count("*").alias("n_spellings"))
    with_results = (
        listings.select("search_terms").distinct().withColumn("found", lit(True))
    )
    search_stats = (
        searches.join(spellings, "spelling")
        .join(with_results, "search_terms", "left")
        .drop("spelling")
    )

    def is_unmatchable(keyword: Column) -> Column:
        # Titles are lowercased, so an uppercase letter can only match as part of an escape such as \D.
        return keyword.isNull() | (
            ~keyword.contains("\\") & (keyword != lower(keyword))
        )

    text_cols = ("search_terms", *LABELS)
    checks = {
        "missing_field": reduce(or_, map(isnull, (*text_cols, "keywords"))),
        "repeated_search": col("n_entries") > 1,
        "similar_search": col("n_spellings") > 1,
        "dead_keyword": exists("keywords", is_unmatchable),
        "invalid_keyword": exists(
            "keywords", lambda keyword: keyword.isNotNull() & ~is_valid_regex(keyword)
        ),
        "too_long": reduce(
            or_,
            (
                octet_length(name) > PRODUCT_CONTRACT.max_bytes[name]
                for name in text_cols
            ),
        ),
        "no_listings": isnull("found"),
    }
    problem = explode(
        array_compact(array(*(when(failed, name) for name, failed in checks.items())))
    )
    enriched = entries.join(checkpoint(search_stats), "search_terms", "left")
    return enriched.select("entry_id", problem.alias("problem"), "search_terms")


def search_word_coverage(listings: DataFrame) -> DataFrame:
    """Count, per search, the results whose title contains each search word and those containing all of them."""
    titles = (
        listings.groupBy("search_terms", "title")
        .count()
        .withColumn("title", lower("title"))
    )
    has_all = forall("words", lambda word: contains("title", word))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        titles.withColumn("words", evaluate_once(distinct_words("search_terms")))
        .withColumn("has_all", has_all)
        .withColumn("word", explode("words"))
        .groupBy("search_terms", "word")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(contains("title", "word")).alias("n_with_word"),
            count_rows_where(col("has_all")).alias("n_with_all"),
        )
    )


def _distinct_search_listings(listings: DataFrame) -> DataFrame:
    """Return the distinct (listing ID, search) pairs across all dates."""
    return listings.filter("id IS NOT NULL").select("id", "search_terms").distinct()


def _shared_listings(memberships: DataFrame) -> DataFrame:
    """Filter memberships to listings found by multiple searches, adding ``n_searches`` and ``first_search``."""
    by_id = memberships.groupBy("id").agg(
        count("*").alias("n_searches"), F.min("search_terms").alias("first_search")
    )
    return salted_join(
        memberships, by_id.filter("n_searches > 1"), ["id"], xxhash64("search_terms")
    )


def search_overlap(
    listings: DataFrame, block_size: int = SEARCHES_PER_BLOCK
) -> DataFrame:
    """Compute the Jaccard similarity of each pair of searches that share listings.

    Only overlapping pairs are generated. Each listing's searches are hashed into blocks of about
    ``block_size`` so that a listing found by many searches is spread across tasks. Listings with
    identical blocks are pre-aggregated before the blocks are exploded into pairs.
    """
    memberships = checkpoint(_distinct_search_listings(listings))
    n_blocks = ceil(col("n_searches") / block_size)
    blocks = (
        _shared_listings(memberships)
        .groupBy(
            "id",
            n_blocks.alias("n_blocks"),
            pmod(xxhash64("search_terms"), n_blocks).alias("block"),
        )
        .agg(sort_array(collect_list("search_terms")).alias("searches"))
    )
    # Replicate each block to every block pair it belongs to, including its self-pair (the diagonal).
    block_pairs = (
        blocks.withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
        .groupBy("id", least("block", "other"), greatest("block", "other"))
        .agg(
            collect_list("searches").alias("sides"),
            bool_or(col("block") == col("other")).alias("diagonal"),
        )
        .filter("diagonal OR size(sides) = 2")
        .groupBy(
            "diagonal",
            array_min("sides").alias("left"),
            array_max("sides").alias("right"),
        )
        .count()
    )
    overlap_counts = (
        block_pairs.withColumn("x", explode("left"))
        .withColumn("y", explode("right"))
        .filter("x < y OR NOT diagonal")
        .groupBy(
            least("x", "y").alias("search_a"), greatest("x", "y").alias("search_b")
        )
        .agg(F.sum("count").alias("n_shared"))
    )
    listing_counts = checkpoint(memberships.groupBy("search_terms").count())
    return (
        overlap_counts.join(listing_counts.toDF("search_a", "n_a"), "search_a")
        .join(listing_counts.toDF("search_b", "n_b"), "search_b")
        .selectExpr(
            "search_a",
            "search_b",
            "n_a",
            "n_b",
            "n_shared",
            "n_shared / (n_a + n_b - n_shared) AS jaccard",
        )
    )


def product_groups(listings: DataFrame) -> DataFrame:
    """Group searches into connected components linked by shared listings."""
    # An edge from each of a listing's searches to its first search connects them without generating every pair.
    edges = _shared_listings(
        checkpoint(_distinct_search_listings(listings))
    ).selectExpr("search_terms AS a", "first_search AS b")
    components = connected_components(edges).toDF("search_terms", "group_name")
    grouped = (
        listings.select("search_terms")
        .distinct()
        .join(components, "search_terms", "left")
    )
    grouped = checkpoint(
        grouped.withColumn("group_name", coalesce("group_name", "search_terms"))
    )
    group_sizes = grouped.groupBy("group_name").agg(count("*").alias("group_size"))
    with_sizes = salted_join(
        grouped, group_sizes, ["group_name"], xxhash64("search_terms"), "left"
    )
    return with_sizes.select(
        "search_terms", "group_name", coalesce("group_size", lit(1)).alias("group_size")
    )
