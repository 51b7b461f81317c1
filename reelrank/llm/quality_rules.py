"""Weakly supervised quality filtering: rules vote or abstain, and their reliability is estimated without labels.

Votes are assumed to be conditionally independent given a document's latent class (Dawid and Skene, 1979). The
model cannot distinguish documents with the same votes, so Spark counts the distinct vote patterns and
expectation-maximisation runs on those counts: at most ``3 ** len(rules)`` rows, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, exp, expr, lit, when

from reelrank.llm.boosting import sigmoid
from reelrank.llm.statistics import ratio

AGAINST, ABSTAIN, FOR = 0, 1, 2
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_RULES = 12

# Prior vote probabilities for bad and good documents, and the strength of that prior as a document pseudo-count.
PRIOR_VOTE_PROBABILITIES = ((0.4, 0.2, 0.4), (0.02, 0.18, 0.8))
PRIOR_DOCUMENTS = 20


class QualityRule(NamedTuple):
    """A rule that votes ``FOR`` if its ratio is within ``usual``, ``AGAINST`` if outside ``tolerable``, else abstains."""

    ratio: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return the column expression that computes this rule's vote from document statistics."""
        value = ratio(self.ratio)
        return (
            when(value.between(*self.usual), FOR)
            .when(value.between(*self.tolerable), ABSTAIN)
            .otherwise(AGAINST)
        )


RULES = (
    QualityRule("word_length", usual=(3.5, 8), tolerable=(3, 10)),
    QualityRule("line_length", usual=(6, math.inf), tolerable=(3, math.inf)),
    QualityRule("symbols", usual=(0, 0.02), tolerable=(0, 0.1)),
    QualityRule("repeated_lines", usual=(0, 0.1), tolerable=(0, 0.3)),
    QualityRule("repeated_words", usual=(0, 0.15), tolerable=(0, 0.35)),
    QualityRule("top_word", usual=(0, 0.15), tolerable=(0, 0.25)),
    QualityRule("plain_words", usual=(0.65, 1), tolerable=(0.5, 1)),
    QualityRule("short_words", usual=(0.12, 0.7), tolerable=(0.04, 0.85)),
    QualityRule("letters", usual=(0.88, 1), tolerable=(0.75, 1)),
    QualityRule("capitals", usual=(0, 0.12), tolerable=(0, 0.4)),
    QualityRule("stops", usual=(0.04, 0.4), tolerable=(0.01, 0.6)),
    QualityRule("exclamations", usual=(0, 0.03), tolerable=(0, 0.2)),
)


class VoteModel(NamedTuple):
    """The fraction of good documents, and the probability of each vote by class (bad, good) and rule."""

    rules: Sequence[QualityRule]
    good_share: float
    votes: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of a good document and the log-likelihood ratio for each rule and vote."""
        return math.log(self.good_share / (1 - self.good_share)), np.log(
            self.votes[1] / self.votes[0]
        )

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_bad = (1 - self.good_share) * self.votes[0]
        p_good = self.good_share * self.votes[1]
        p_correct = p_bad[:, AGAINST] + p_good[:, FOR]
        p_incorrect = p_bad[:, FOR] + p_good[:, AGAINST]
        return dict(
            zip(
                (rule.ratio for rule in self.rules),
                (p_correct / (p_correct + p_incorrect)).tolist(),
            )
        )


def fit_vote_model(
    stats_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> VoteModel:
    """Fit the vote model on all rows of ``stats_df``. Empty input yields ``PRIOR_VOTE_PROBABILITIES``."""
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"the ballots of more than {MAX_RULES} rules are too many to collect"
        )
    pattern_counts_df = stats_df.groupBy(
        *(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules))
    ).count()
    pattern_counts = np.array(sorted(pattern_counts_df.collect()), np.int64).reshape(
        -1, len(rules) + 1
    )
    return expectation_maximisation(
        rules, pattern_counts[:, :-1], pattern_counts[:, -1]
    )


def expectation_maximisation(
    rules: Sequence[QualityRule],
    vote_patterns: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 200,
) -> VoteModel:
    """Fit the model to distinct vote patterns and their counts.

    Patterns with no ``AGAINST`` vote are clamped to the good class. This anchors the latent class to quality and
    prevents a corpus with no bad documents from being split on an irrelevant feature.
    """
    one_hot_votes = np.eye(3)[vote_patterns]
    no_votes_against = (vote_patterns != AGAINST).all(axis=1)
    posterior = 0.5 ** (vote_patterns == AGAINST).sum(axis=1)
    for _ in range(max_iterations):
        weights = np.stack([1 - posterior, posterior]) * counts
        class_totals = weights.sum(axis=1) + PRIOR_DOCUMENTS
        vote_counts = (
            np.tensordot(weights, one_hot_votes, 1)
            + PRIOR_DOCUMENTS * np.array(PRIOR_VOTE_PROBABILITIES)[:, None, :]
        )
        model = VoteModel(
            rules,
            float(class_totals[1] / class_totals.sum()),
            vote_counts / class_totals[:, None, None],
        )
        prior, log_ratios = model.evidence()
        prev_posterior = posterior
        posterior = np.where(
            no_votes_against,
            1.0,
            sigmoid(prior + np.tensordot(one_hot_votes, log_ratios, 2)),
        )
        if np.allclose(prev_posterior, posterior, rtol=0, atol=1e-9):
            break
    return model


def apply_quality_rules(
    stats_df: DataFrame, model: VoteModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``posterior`` (probability of good quality) and ``objections`` (rules voting against).

    A text fails the base check if it has fewer than 50 words (including null and empty texts) or if more than half
    of its words are in repeated n-grams. Any other text is kept if its posterior is at least ``threshold``, even
    when some rules vote against it.
    """
    prior, log_ratios = model.evidence()
    log_odds = sum(
        (lit(row.tolist())[rule.vote()] for rule, row in zip(model.rules, log_ratios)),
        lit(prior),
    )
    posterior = 1 / (1 + exp(-log_odds))
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    failed_rules = concat_ws(
        ",", *(when(rule.vote() == AGAINST, rule.ratio) for rule in model.rules)
    )
    passes_filter = ~base_failed & (posterior >= threshold)
    return stats_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": passes_filter,
            "posterior": posterior,
            "objections": failed_rules,
        }
    )
