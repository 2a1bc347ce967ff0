"""Resolve each search's listings to product variants.

A variant is identified by maker and model. Sellers provide both as attributes, but these are often
wrong or missing. The attribute values across a search therefore form a vocabulary that is matched
against each listing's titles. If no model is found, the title's distinctive words are used as a
fallback. No pairwise comparison of listings is needed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricetide.functions.text import tokenise_title
from pricetide.operators.cleaning import keep_new
from pricetide.operators.group_stats import aggregate
from pricetide.operators.keys import union_all
from pricetide.operators.skew import Skew, salted_join
from pricetide.operators.summary import price_stats
from pricetide.schemas import LISTING_KEY, SEARCH_DAY
from pricetide.session import checkpoint

# Maps each identifying attribute id to the variant field it provides.
IDENTIFYING_ATTRIBUTES = {
    "MAKER": "maker",
    "BRAND": "maker",
    "MODEL_CODE": "model",
    "MODEL": "model",
}

# A word is too common to identify a product if the searches containing it exceed both this count and this fraction.
_MIN_COMMON_SEARCHES, _COMMON_SHARE = 3, 0.05

_LISTING_KEY = ["search_terms", "listing"]
_VALUE_KEY = ["search_terms", "part", "value"]


def _with_listing_key(listings: DataFrame) -> DataFrame:
    """Add the ``listing`` key: the id, or a key derived from the title if the id is null."""
    return listings.withColumn(
        "listing", coalesce("id", concat_ws(" ", lit("untracked"), "title"))
    )


def _extract_attribute_values(
    listings: DataFrame, attributes: Mapping[str, str]
) -> DataFrame:
    """Extract each listing's normalised values for the identifying attributes, across all dates."""
    part = create_map(*(lit(text) for pair in attributes.items() for text in pair))[
        col("attribute")
    ]
    return (
        listings.select(*_LISTING_KEY, inline("attributes").alias("attribute", "text"))
        .filter(col("attribute").isin(list(attributes)))
        .distinct()
        .select(
            *_LISTING_KEY,
            part.alias("part"),
            array_join(tokenise_title("text"), " ").alias("value")
        )
        .filter("value != ''")
    )


def _match_title_values(titles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Match each listing's title n-grams against the vocabulary of its search."""
    skew = Skew.measure(titles, ["search_terms"])
    salt = xxhash64("listing")
    join_keys = ["search_terms", "value"]
    lengths = vocabulary.select(
        "search_terms", size(split("value", " ")).alias("length")
    ).distinct()

    def build_ngram(_: Column, start: Column) -> Column:
        return array_join(F.slice("words", start + 1, "length"), " ")

    tokenised = skew.join(
        titles.withColumn("words", tokenise_title("title")),
        lengths,
        ["search_terms"],
        salt,
    )
    ngrams = tokenised.select(
        *_LISTING_KEY, explode(transform("words", build_ngram)).alias("value")
    )
    return skew.refine(ngrams, join_keys).join(ngrams, vocabulary, join_keys, salt)


def _impute_missing_attribute(
    listings: DataFrame, source: str, target: str
) -> DataFrame:
    """Fill nulls in ``target`` where the ``source`` value maps to exactly one ``target`` value within the search."""
    bounds = listings.groupBy("search_terms", source).agg(
        F.min(target).alias("only"), F.max(target).alias("last")
    )
    unambiguous = bounds.filter("only = last").drop("last")
    joined = salted_join(
        listings, unambiguous, ["search_terms", source], xxhash64("listing"), "left"
    )
    return checkpoint(joined.withColumn(target, coalesce(target, "only")).drop("only"))


def _extract_distinctive_words(titles: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Derive a fallback model name, ``named``, from the title tokens of each ``unresolved`` listing.

    Exclude tokens in the search terms or maker name, and those common across searches, such as colours and
    marketing terms. If any tokens mix letters and digits, as model codes do, use only those.
    """
    non_search_tokens = array_except(
        tokenise_title("title"), tokenise_title("search_terms")
    )
    tokens = titles.select(*_LISTING_KEY, explode(non_search_tokens).alias("word"))
    limit = max(
        _MIN_COMMON_SEARCHES,
        _COMMON_SHARE * titles.select("search_terms").distinct().count(),
    )
    counts = tokens.groupBy("word").agg(
        count_distinct("search_terms").alias("n_searches")
    )
    candidates = checkpoint(
        tokens.join(unresolved, _LISTING_KEY).filter("NOT word RLIKE '^x[0-9]+$'")
    )
    candidates = salted_join(
        candidates,
        counts.filter(col("n_searches") > limit),
        ["word"],
        xxhash64(*_LISTING_KEY),
        "anti",
    )
    candidates = candidates.filter(
        ~array_contains(split(coalesce("maker", lit("")), " "), col("word"))
    )
    is_model_code = col("word").rlike(r"\p{L}") & col("word").rlike(r"\p{N}")

    def concat_tokens(token: Column) -> Column:
        return nullif(array_join(sort_array(collect_set(token)), " "), lit(""))

    model_name = coalesce(
        concat_tokens(when(is_model_code, col("word"))), concat_tokens(col("word"))
    )
    return candidates.groupBy(*_LISTING_KEY).agg(model_name.alias("named"))


def resolve_listing_variants(
    results: DataFrame, attributes: Mapping[str, str] = IDENTIFYING_ATTRIBUTES
) -> DataFrame:
    """Resolve ``maker`` and ``model`` per search and listing in the nested ``results``; null where unknown.

    Values found in the title rank first, as sellers often fill required attributes with arbitrary values.
    Ties are broken by presence in the listing's attributes, then token count, then frequency in the search.
    """
    listings = _with_listing_key(results)
    titles = checkpoint(listings.select(*_LISTING_KEY, "title").distinct())
    attribute_values = checkpoint(_extract_attribute_values(listings, attributes))
    vocabulary = checkpoint(
        attribute_values.groupBy(*_VALUE_KEY).agg(count("*").alias("popularity"))
    )
    title_matches = _match_title_values(titles, vocabulary)
    sources = title_matches.withColumn(
        "titled", lit(True)
    ), attribute_values.withColumn("stated", lit(True))
    candidates = (
        union_all(*sources, titles.select(*_LISTING_KEY))
        .groupBy(*_LISTING_KEY, "part", "value")
        .agg(*(F.max(name).alias(name) for name in ("titled", "stated", "popularity")))
    )
    rank_key = struct(
        "titled", "stated", size(split("value", " ")), "popularity", "value"
    )
    best_values = (
        F.max(when(col("part") == part, rank_key))["value"].alias(part)
        for part in ("maker", "model")
    )
    resolved = checkpoint(candidates.groupBy(*_LISTING_KEY).agg(*best_values))
    imputed = _impute_missing_attribute(
        _impute_missing_attribute(resolved, "model", "maker"), "maker", "model"
    )
    variants = imputed.join(
        _extract_distinctive_words(titles, imputed.filter("model IS NULL")),
        _LISTING_KEY,
        "left",
    )
    return variants.select(
        *_LISTING_KEY, "maker", coalesce("model", "named").alias("model")
    )


def variant_price_history(
    results: DataFrame, attributes: Mapping[str, str] = IDENTIFYING_ATTRIBUTES
) -> DataFrame:
    """Compute daily price statistics per search, maker and model for listings in new condition."""
    variants = checkpoint(resolve_listing_variants(results, attributes))
    observations = salted_join(
        _with_listing_key(keep_new(results)),
        variants,
        _LISTING_KEY,
        xxhash64(*LISTING_KEY),
    )
    keys = ["search_terms", "maker", "model", "search_date"]
    stats = {"n_rows": count("*")} | price_stats()
    return aggregate(
        observations.select(*keys, "price"),
        keys,
        stats,
        Skew.measure(results, SEARCH_DAY),
    )
