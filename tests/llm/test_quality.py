import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pricetide.llm import queries, queries_sql
from pricetide.llm.additive_model import BoostingParams, fit_additive_model
from pricetide.llm.quality_classifier import fit_quality_model, score_quality
from pricetide.llm.quality_rules import (
    BASE_COUNTS,
    fit_vote_patterns,
    apply_quality_rules,
)
from pricetide.llm.signals import measure
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_prose,
    read_rows,
    rows_of,
)

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def mixed_rows() -> list[tuple]:
    """Generate synthetic prose with every fifth text deliberately corrupted."""
    rng = random.Random(1)
    corruptions = [lambda words: "!! ".join(words).upper(), " | ".join, "### ".join]
    return [
        (n, (" ".join if n % 5 else rng.choice(corruptions))(generate_prose(rng, 150)))
        for n in range(300)
    ]


def test_base_counts_match_hand_computed_values():
    eight_words = "a b c d e f g h"
    texts = [
        f"{eight_words} é#<\n\n{eight_words}\n \n{eight_words}\n{eight_words} \n",
        eight_words,
        "x " * 9,
        None,
        " \n \n",
    ]
    signals = measure(pa.array(texts))
    counts = [
        tuple(signals[name][row] for name in BASE_COUNTS) for row in range(len(texts))
    ]
    assert counts == [
        (33, 35, 2, 1, 32),
        (8, 8, 0, 0, 0),
        (9, 9, 0, 0, 9),
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(1)
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.9, 0.5])
    votes = (
        true_labels[:, None]
        * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
        * (rng.random((50_000, 5)) < 0.7)
    )
    model = fit_vote_patterns(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)


def test_dominant_low_quality_pattern_does_not_mask_rare_ones():
    clean = [1, 1, 0, 0, 0, 0, 0, 0, 0]
    common_junk = [-1, -1, -1, -1, -1, -1, 0, 0, 0]
    rare_junk = [-1, 1, 0, 0, 0, 0, 0, -1, -1]
    patterns = np.array([clean, common_junk, rare_junk])
    model = fit_vote_patterns(patterns, np.array([60_000, 34_000, 6_000]))
    assert model.memberships(patterns)[:, 0] == pytest.approx([1, 0, 0], abs=0.01)


def test_single_negative_vote_is_outvoted_and_edge_cases_fail_base_rules(
    spark, mixed_rows
):
    unpunctuated = " ".join(
        word.strip(".,") for word in generate_prose(random.Random(2), 200)
    )
    long_text = " ".join(generate_prose(random.Random(3), 200_000))
    rows = [*mixed_rows, (301, unpunctuated), (302, long_text)]
    result = apply_quality_rules(documents(spark, rows + EDGE_CASE_ROWS))
    expected = [(n, False, n % 5 > 0) for n, _ in rows] + [
        (n, True, False) for n, _ in EDGE_CASE_ROWS
    ]
    assert rows_of(result, "doc_id", "base_failed", "kept") == sort_rows(expected)
    assert result.filter("doc_id = 301").first().votes.count(-1) == 1


def test_rules_match_reference_sql_and_unseen_labels(spark, tables):
    data_dir = str(tables / "sf0.01")
    result = queries.quality_votes(spark, data_dir)
    expected = run_sql(queries_sql.BASE_COUNTS, data_dir, ["documents"])
    assert_same_rows(result.select(expected.column_names), expected)
    predictions = {
        row.doc_id: row.kept for row in result.filter("NOT base_failed").collect()
    }
    for quality in 0, 1:
        doc_ids = [
            row["doc_id"]
            for row in read_rows(data_dir, "labels")
            if row["quality"] == quality
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id in doc_ids
                    if doc_id in predictions
                ]
            )
            >= 0.95
        )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(2).normal(size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    additive, pairwise = (
        fit_additive_model(features[:3000], labels[:3000], BoostingParams(pairs=n))
        for n in (0, 1)
    )
    accuracy = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (additive, pairwise)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.9
    assert pairwise.terms[-1].features == (1, 3)


def test_classifier_trains_on_bounded_sample_with_duplicate_null_and_unmatched_labels(
    spark, mixed_rows
):
    docs = documents(
        spark,
        [
            *mixed_rows,
            *EDGE_CASE_ROWS,
            (301, " ".join(generate_prose(random.Random(3), 200_000))),
        ],
    )
    labels = [(n, int(n % 5 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
    ]
    model = fit_quality_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_training_rows=100
    )
    scored = rows_of(
        score_quality(docs.selectExpr("*", "'old' AS SCORE"), model),
        "doc_id",
        "score",
        "predicted",
    )
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert all(
        predicted == (doc_id % 5 > 0)
        for doc_id, _, predicted in scored
        if doc_id in range(302)
    )


def test_handles_empty_labels_and_empty_corpus(spark):
    model = fit_quality_model(
        documents(spark, EDGE_CASE_ROWS), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert set(
        rows_of(
            score_quality(documents(spark, EDGE_CASE_ROWS), model), "score", "predicted"
        )
    ) == {(0.5, 1)}
    assert score_quality(documents(spark, []), model).collect() == []
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_classifier_is_accurate_on_held_out_set_without_label_leakage(
    spark, tables, tmp_path
):
    data_dir = tables / "sf0.01"
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    scores = sorted(queries.quality_scores(spark, str(data_dir)).collect())
    held_out_ids = {
        row.doc_id for row in scores if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {row.doc_id for row in scores if row.held_out}
    eval_ids = held_out_ids & labels.keys()
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scores
                if row.doc_id in eval_ids
            ]
        )
        >= 0.97
    )

    flipped_labels = [
        (doc_id, 1 - quality if doc_id in held_out_ids else quality)
        for doc_id, quality in labels.items()
    ]
    spark.createDataFrame(flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == scores
