"""Score document quality with weak supervision, weighting heuristic rules without labelled data.

Each rule votes good, votes bad or abstains. Expectation-maximisation (Dawid and Skene, 1979) estimates
each rule's vote distribution on good and bad documents, and Bayes' rule converts a document's votes into
a probability, so an unreliable rule is outvoted rather than rejecting documents on its own. Fitting needs
only the corpus-wide count of each vote pattern, and there are at most ``3 ** n_rules`` patterns.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricetide.llm.corpus import with_computed_columns
from pricetide.llm.signals import measure
from pricetide.llm.steps import save_result

log = logging.getLogger(__name__)

BAD, ABSTAIN, GOOD = -1, 0, 1
MAX_RULES = 12
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Smoothing prior: the pseudo-count as a fraction of the corpus, and the (bad, abstain, good) vote probabilities.
_PRIOR_SHARE = 0.002
_VOTES_ON_GOOD = (0.02, 0.68, 0.3)
_VOTES_ON_BAD = (0.4, 0.55, 0.05)


@dataclass(frozen=True)
class Rule:
    """Rule that votes bad if a signal is outside ``tolerated``, good if within ``typical``, and otherwise abstains."""

    signal: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] = (math.inf, math.inf)

    def vote(self, values: np.ndarray) -> np.ndarray:
        is_bad = (values < self.tolerated[0]) | (values > self.tolerated[1])
        is_good = (values >= self.typical[0]) & (values <= self.typical[1])
        return np.select([is_bad, is_good], [BAD, GOOD], ABSTAIN)


DEFAULT_RULES = (
    Rule("plain_word_share", tolerated=(0.7, 1), typical=(0.9, 1)),
    Rule("short_word_share", tolerated=(0.06, 0.8)),
    Rule("clause_end_share", tolerated=(0.01, 0.5)),
    Rule("distinct_word_share", tolerated=(0.12, 1), typical=(0.3, 1)),
    Rule("word_length", tolerated=(2.5, 14)),
    Rule("symbols_per_word", tolerated=(0, 0.2)),
    Rule("separators_per_word", tolerated=(0, 0.1)),
    Rule("exclamations_per_word", tolerated=(0, 0.3)),
    Rule("capital_share", tolerated=(0, 0.3)),
    Rule("echo_share", tolerated=(0, 0.2)),
    Rule("repeat_share", tolerated=(0, 0.3)),
    Rule("dup_line_share", tolerated=(0, 0.4)),
)


@dataclass(frozen=True)
class VoteModel:
    """Latent class model with class priors (``shares``) and each rule's per-class vote probabilities (``chances``).

    Class 0 is the good class. The others are types of bad documents, each detected by different rules.
    With a single bad class, one dominant type would make all the other types look good.
    """

    shares: np.ndarray
    chances: np.ndarray

    @property
    def prior(self) -> float:
        return float(self.shares[0])

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint = self.shares[:, None, None] * self.chances
        good, bad = joint[0], joint[1:].sum(axis=0)
        correct = good[:, GOOD + 1] + bad[:, BAD + 1]
        incorrect = good[:, BAD + 1] + bad[:, GOOD + 1]
        return correct / (correct + incorrect)

    def memberships(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior class probabilities for each row of votes."""
        log_joint = (
            np.log(self.shares)
            + _one_hot(votes) @ np.log(self.chances).reshape(len(self.shares), -1).T
        )
        weights = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return (votes[:, :, None] == [BAD, ABSTAIN, GOOD]).reshape(
        len(votes), 3 * votes.shape[1]
    )


def fit_vote_patterns(
    patterns: np.ndarray,
    counts: np.ndarray,
    n_bad_classes: int = 3,
    max_steps: int = 2000,
    tolerance: float = 1e-6,
) -> VoteModel:
    """Fit a model by expectation-maximisation to vote patterns, one per row, weighted by ``counts``.

    Each class is smoothed with pseudo-counts that assume the rules are mostly correct. This identifies the good
    class and prevents a corpus with no bad documents from being split. Logs a warning if the fit does not converge.
    """
    one_hot_votes = _one_hot(patterns)
    n_rules = patterns.shape[1]
    pseudo_count = 2 + _PRIOR_SHARE * counts.sum()
    vote_priors = np.array([_VOTES_ON_GOOD] + [_VOTES_ON_BAD] * n_bad_classes)[
        :, None, :
    ]

    # Initialise the posteriors: more bad votes lower P(good), and each rule is assigned to one bad class.
    p_good = 0.5 ** ((patterns == BAD).sum(axis=1, keepdims=True) ** 2)
    bad_class_votes = (patterns == BAD) @ np.eye(n_bad_classes)[
        np.arange(n_rules) * n_bad_classes // n_rules
    ]
    posteriors = np.hstack(
        [
            p_good,
            (1 - p_good)
            * bad_class_votes
            / np.maximum(bad_class_votes.sum(axis=1, keepdims=True), 1),
        ]
    )
    for _ in range(max_steps):
        expected_counts = counts[:, None] * posteriors
        class_counts = expected_counts.sum(axis=0) + pseudo_count
        vote_counts = (expected_counts.T @ one_hot_votes).reshape(
            -1, n_rules, 3
        ) + pseudo_count * vote_priors
        model = VoteModel(
            class_counts / class_counts.sum(), vote_counts / class_counts[:, None, None]
        )
        prev_posteriors = posteriors
        posteriors = model.memberships(patterns)
        if np.abs(posteriors - prev_posteriors)[:, 0].max(initial=0) < tolerance:
            break
    else:
        log.warning("The vote model had not settled after %d steps", max_steps)
    return model


def compute_rule_votes(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id``, its ``BASE_COUNTS`` and a ``votes`` array with one vote per rule."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")

    def evaluate_rules(batch: pa.RecordBatch) -> dict:
        signals = measure(batch["text"])
        return signals | {
            "votes": np.column_stack(
                [rule.vote(signals[rule.signal]) for rule in rules]
            ).tolist()
        }

    schema = (
        ", ".join(f"{name} long" for name in BASE_COUNTS) + ", votes array<tinyint>"
    )
    return with_computed_columns(
        docs.select("doc_id", col("text").cast("string")),
        evaluate_rules,
        schema,
        ["doc_id"],
    )


def fit_vote_model(votes_df: DataFrame, n_rules: int) -> VoteModel:
    """Fit a model to the ``votes`` of all rows."""
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts], np.int8).reshape(
        -1, n_rules
    )
    return fit_vote_patterns(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return the ``compute_rule_votes`` output plus ``base_failed``, ``kept`` and the ``probability`` of good quality.

    Text that is too short (including null or empty text) or too repetitive fails regardless of its votes.
    Other rows are kept if ``probability >= min_probability``. Every row is scored and counted, even if its id
    is null or duplicated.
    """
    votes_df = save_result(compute_rule_votes(docs, rules))
    model = fit_vote_model(votes_df, len(rules))

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {
            "probability": model.memberships(
                batch["votes"].flatten().to_numpy().reshape(len(batch), -1)
            )[:, 0]
        }

    scored_df = with_computed_columns(
        votes_df, score_batch, "probability double", votes_df.columns, sized_by="votes"
    )
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    flag_columns = base_failed.alias("base_failed"), (
        ~base_failed & (col("probability") >= min_probability)
    ).alias("kept")
    return scored_df.select(
        "doc_id", *BASE_COUNTS, *flag_columns, "probability", "votes"
    )
