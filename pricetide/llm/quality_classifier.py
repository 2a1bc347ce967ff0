"""Train an additive model on document quality labels, and score a corpus without a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from pricetide.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from pricetide.llm.corpus import to_keyed_rows, restore_columns, with_computed_columns
from pricetide.llm.signals import FEATURES, measure


def is_held_out(doc_id: Column, n_folds: int = 5) -> Column:
    """Return whether an id is in the held-out evaluation fold. Null ids are never held out."""
    return coalesce(
        crc32(doc_id.cast("string").cast("binary")) % n_folds == 0, lit(False)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model that predicts ``labels.quality`` from the text ``FEATURES`` alone.

    At most ``max_training_rows`` labelled documents are sampled, by lowest id hash. Null labels and ids are
    ignored, and multiple labels for the same id are averaged. With no labels, every score is 0.5.
    """
    sample_order = xxhash64("doc_id"), "doc_id"
    mean_labels_df = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample_df = (
        mean_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_training_rows)
    )
    labelled_df = docs.select("doc_id", col("text").cast("string")).join(
        broadcast(sample_df), "doc_id"
    )
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = with_computed_columns(
        labelled_df, lambda batch: measure(batch["text"]), schema, ["doc_id", "label"]
    )
    training_table = (
        features_df.orderBy(*sample_order, *FEATURES).limit(max_training_rows).toArrow()
    )
    feature_matrix = np.array([training_table[name].to_numpy() for name in FEATURES]).T
    return fit_additive_model(
        feature_matrix, training_table["label"].to_numpy(), boosting
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Null text is scored as empty text, and identical texts get identical scores.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        signals = measure(batch["text"])
        scores = model.probabilities(
            np.column_stack([signals[name] for name in FEATURES])
        )
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    scored_df = with_computed_columns(
        to_keyed_rows(docs).select("text", "rest"),
        score_batch,
        "score double, predicted int",
        ["text", "rest"],
    )
    return restore_columns(scored_df, docs, "score", "predicted")
