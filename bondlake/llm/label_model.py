"""Estimate the accuracy of voters (labelling functions) from their agreement, without labels.

Implements the two-class model of Dawid and Skene (1979). Each voter returns GOOD, BAD or ABSTAIN
and has a separate accuracy per class. Voter errors are assumed to be independent.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

Votes = tuple[int, ...]

# Pseudo-count priors for every estimate: most rows are good and voters are better than chance.
# This prevents label switching and avoids fitting a spurious class on small or clean datasets.
_PRIOR_ROWS = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.95
_PRIOR_ON_BAD = 0.6


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a row with these votes is good."""
        log_likelihood_ratio = sum(
            self._evidence(voter, vote) for voter, vote in enumerate(votes) if vote
        )
        return 0.5 + 0.5 * math.tanh(
            (_log_odds(self.good_share) + log_likelihood_ratio) / 2
        )

    def probability_column(self, votes: Sequence[Column]) -> Column:
        """Return `probability` as a Spark column expression."""
        log_likelihood_ratio = sum(
            F.when(vote == GOOD, self._evidence(voter, GOOD))
            .when(vote == BAD, self._evidence(voter, BAD))
            .otherwise(0.0)
            for voter, vote in enumerate(votes)
        )
        return 0.5 + 0.5 * F.tanh(
            (F.lit(_log_odds(self.good_share)) + log_likelihood_ratio) / 2
        )

    def _evidence(self, voter: int, vote: int) -> float:
        sensitivity = self.accuracy_on_good[voter]
        specificity = self.accuracy_on_bad[voter]
        return math.log(
            sensitivity / (1 - specificity)
            if vote == GOOD
            else (1 - sensitivity) / specificity
        )

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.accuracy_on_good, *self.accuracy_on_bad


def fit_label_model(
    pattern_counts: Mapping[Votes, int],
    voters: int,
    tolerance: float = 1e-7,
    max_steps: int = 2000,
) -> LabelModel:
    """Fit the model by expectation-maximisation (EM) from the row count of each vote pattern."""
    pattern_counts = dict(sorted(pattern_counts.items()))
    model = _run_m_step([], voters)
    for _ in range(max_steps):
        posteriors = [
            (votes, count, model.probability(votes))
            for votes, count in pattern_counts.items()
        ]
        previous_model, model = model, _run_m_step(posteriors, voters)
        if math.dist(previous_model._parameters(), model._parameters()) < tolerance:
            return model
    warnings.warn(
        f"The label model has not converged in {max_steps} steps", stacklevel=2
    )
    return model


def _run_m_step(posteriors: list[tuple[Votes, int, float]], voters: int) -> LabelModel:
    good_counts = [
        (votes, count * probability) for votes, count, probability in posteriors
    ]
    bad_counts = [
        (votes, count * (1 - probability)) for votes, count, probability in posteriors
    ]

    def estimate_accuracies(
        class_counts: list[tuple[Votes, float]], label: int, prior: float
    ):
        for voter in range(voters):
            correct = sum(
                count for votes, count in class_counts if votes[voter] == label
            )
            yield _smoothed_ratio(
                correct,
                sum(count for votes, count in class_counts if votes[voter]),
                prior,
            )

    total_count = sum(count for _, count, _ in posteriors)
    return LabelModel(
        _smoothed_ratio(
            sum(count for _, count in good_counts), total_count, _PRIOR_GOOD_SHARE
        ),
        tuple(estimate_accuracies(good_counts, GOOD, _PRIOR_ON_GOOD)),
        tuple(estimate_accuracies(bad_counts, BAD, _PRIOR_ON_BAD)),
    )


def _smoothed_ratio(numerator: float, denominator: float, prior: float) -> float:
    return (numerator + _PRIOR_ROWS * prior) / (denominator + _PRIOR_ROWS)


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
