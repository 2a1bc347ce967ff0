"""Entry points that run each corpus operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, length, lit, sha2, size, xxhash64

from pricetide.llm.additive_model import AdditiveModel
from pricetide.llm.byte_dedup import remove_repeated_bytes
from pricetide.llm.corpus import read_table
from pricetide.llm.curriculum import plan_mix
from pricetide.llm.html_extraction import extract_articles, learn_wrappers
from pricetide.llm.line_dedup import remove_repeated_lines
from pricetide.llm.near_dedup import near_duplicate_groups
from pricetide.llm.neighbours import nearest_neighbours
from pricetide.llm.pieces import decode_pieces, encode_pieces, load_vocabulary
from pricetide.llm.quality_classifier import (
    fit_quality_model,
    is_held_out,
    score_quality,
)
from pricetide.llm.quality_rules import apply_quality_rules
from pricetide.llm.window_dedup import remove_repeated_windows


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, ordered by first training position."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"))
    sorted_df = plan_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and return per-document counts and checksums."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by four-word shingles, and flag the one to keep in each cluster."""
    clusters_df = near_duplicate_groups(_read_texts(spark, data_dir), width=4)
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to the original text."""
    vocabulary = load_vocabulary()
    text_hash = xxhash64(coalesce("text", lit("")))
    encoded_df = encode_pieces(
        _read_texts(spark, data_dir).withColumn("before", text_hash), vocabulary
    )
    return decode_pieces(encoded_df, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (text_hash == col("before")).alias("round_trip"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, rule votes, quality probability and filter decision."""
    return apply_quality_rules(_read_texts(spark, data_dir))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Fit the quality model on ``docs``, excluding held-out labels."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    scored_df = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored_df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", "predicted"
    )


def window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once, and return per-document counts and checksums."""
    deduplicated_df = remove_repeated_windows(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that already appear in an earlier document."""
    deduplicated_df = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_removed",
        size("removed").cast("long").alias("n_runs"),
        "text",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_articles(pages, learn_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )
