"""Estimate the accuracy of each voting rule without labels, using expectation-maximization (Dawid and Skene, 1979).

Each document is either good or bad, and rule errors are conditionally independent given that class. Each rule has one
accuracy on good documents and one on bad documents; abstentions carry no information. Documents with the same votes
are interchangeable, so fitting only requires the count of each vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors and their weight as a pseudo-count of documents: most texts are good, and a rule rarely flags a good text but
# detects only some kinds of bad ones. The priors dominate on small tables.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_BAD = 0.35
_PRIOR_WEIGHT = 20

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-8

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    @property
    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_index: int) -> dict[int, float]:
        """Return the log-likelihood ratio (good vs. bad) for each possible vote of a rule."""
        good_accuracy = self.accuracy_on_good[rule_index]
        bad_accuracy = self.accuracy_on_bad[rule_index]
        return {
            GOOD: math.log(good_accuracy / (1 - bad_accuracy)),
            ABSTAIN: 0.0,
            BAD: math.log((1 - good_accuracy) / bad_accuracy),
        }

    def probability_of(self, votes: Votes) -> float:
        log_odds = self._prior_odds + sum(
            self._evidence(rule_index)[vote] for rule_index, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_odds)
        for rule_index in range(len(self.accuracy_on_good)):
            evidence = self._evidence(rule_index)
            log_odds += (
                when(votes[rule_index] == GOOD, evidence[GOOD])
                .when(votes[rule_index] == BAD, evidence[BAD])
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def _smoothed_rate(successes: float, failures: float, prior: float) -> float:
    return (successes + _PRIOR_WEIGHT * prior) / (successes + failures + _PRIOR_WEIGHT)


def _em_step(model: LabelModel, pattern_counts: Mapping[Votes, int]) -> LabelModel:
    good_counts = {
        votes: count * model.probability_of(votes)
        for votes, count in pattern_counts.items()
    }
    bad_counts = {
        votes: count - good_counts[votes] for votes, count in pattern_counts.items()
    }

    def estimate_accuracy(
        expected_counts: Mapping[Votes, float],
        rule_index: int,
        label: int,
        prior: float,
    ) -> float:
        correct = sum(
            count
            for votes, count in expected_counts.items()
            if votes[rule_index] == label
        )
        incorrect = sum(
            count
            for votes, count in expected_counts.items()
            if votes[rule_index] == -label
        )
        return _smoothed_rate(correct, incorrect, prior)

    rule_indices = range(len(model.accuracy_on_good))
    accuracy_on_good = [
        estimate_accuracy(good_counts, i, GOOD, _PRIOR_ACCURACY_ON_GOOD)
        for i in rule_indices
    ]
    # Clamp the accuracy so that a rule can be uninformative, but its vote never counts toward the opposite class.
    accuracy_on_bad = [
        max(
            estimate_accuracy(bad_counts, i, BAD, _PRIOR_ACCURACY_ON_BAD),
            1 - accuracy_on_good[i],
        )
        for i in rule_indices
    ]
    return LabelModel(
        _smoothed_rate(
            sum(good_counts.values()), sum(bad_counts.values()), _PRIOR_GOOD_SHARE
        ),
        accuracy_on_good,
        accuracy_on_bad,
    )


def fit_label_model(pattern_counts: Mapping[Votes, int], num_rules: int) -> LabelModel:
    """Estimate the fraction of good documents and each rule's accuracies from vote pattern counts."""
    pattern_counts = dict(sorted(pattern_counts.items()))
    model = LabelModel(
        _PRIOR_GOOD_SHARE,
        [_PRIOR_ACCURACY_ON_GOOD] * num_rules,
        [_PRIOR_ACCURACY_ON_BAD] * num_rules,
    )
    for _ in range(_MAX_ITERATIONS):
        model, previous_model = _em_step(model, pattern_counts), model
        if all(
            abs(model.probability_of(votes) - previous_model.probability_of(votes))
            < _TOLERANCE
            for votes in pattern_counts
        ):
            break
    return model
