"""Quality filtering by weak supervision.

Requiring a text to pass every rule discards good texts because of a single outlier metric. Instead,
each rule votes or abstains. A label model estimates each rule's accuracy from the whole corpus,
without labels, and texts are filtered on their posterior probability of being good.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.llm.corpus import Corpus
from bondlake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from bondlake.llm.text_measures import compute_text_metrics
from bondlake.llm.workspace import store

# Bounds the vote pattern counts collected to the driver at 3 ** _MAX_RULES rows.
_MAX_RULES = 12


@dataclass(frozen=True)
class QualityRule:
    """A labelling rule based on the ratio of two counts from `compute_text_metrics`.

    Votes GOOD inside the `usual` range and BAD outside the `tolerable` range. Abstains in between,
    or when the denominator is below `least`.
    """

    name: str
    numerator: str
    denominator: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    least: int = 10

    def vote(self) -> Column:
        ratio = F.try_divide(self.numerator, self.denominator)
        return (
            F.when(F.col(self.denominator) < self.least, ABSTAIN)
            .when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


PROSE_RULES = (
    QualityRule("word_length", "word_chars", "n_words", (4.0, 7.0), (3.0, 10.0)),
    QualityRule("symbols", "n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    QualityRule("letters", "n_letters", "word_chars", (0.92, 1), (0.8, 1)),
    QualityRule(
        "letterless_words", "n_letterless_words", "n_words", (0, 0.05), (0, 0.2)
    ),
    QualityRule("capitals", "n_capitals", "n_letters", (0, 0.1), (0, 0.3)),
    QualityRule("stop_words", "n_stop_words", "n_words", (0.1, 1), (0.02, 1)),
    QualityRule("sentences", "n_sentences", "n_words", (0.04, 0.25), (0.01, math.inf)),
    QualityRule(
        "duplicate_lines", "n_dup_lines", "n_lines", (0, 0.1), (0, 0.3), least=4
    ),
    QualityRule("repeated_words", "n_repeat_words", "n_words", (0, 0.2), (0, 0.4)),
)


@dataclass(frozen=True)
class QualityResult:
    """The scored `docs` and the fitted `model`, whose accuracies are in rule order."""

    docs: DataFrame
    model: LabelModel


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> QualityResult:
    """Score documents and flag which to keep, using only built-in Spark functions (no UDFs).

    Adds the counts from `compute_text_metrics` and the following columns, overwriting any with the
    same name:

    - `objections`: the names of the rules that voted BAD;
    - `quality`: the posterior probability of being good;
    - `base_failed`: the text has too few words or too many repeated words, regardless of votes;
    - `kept`: `base_failed` is false and `quality` is at least `threshold`.

    Null text is treated as empty and therefore fails. Long texts are not truncated. Every row is
    scored and counted, including duplicates. Empty input produces empty output and the prior model.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"Expected 1 to {_MAX_RULES} rules")
    corpus = Corpus(docs)
    metrics = store(compute_text_metrics(corpus.select("text")), "text-measures")
    votes = [rule.vote() for rule in rules]
    pattern_counts = metrics.groupBy(F.array(*votes)).count().collect()
    model = fit_label_model(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(rules)
    )

    failed_rules = [F.when(vote == BAD, rule.name) for rule, vote in zip(rules, votes)]
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    scored = metrics.withColumns(
        {
            "objections": F.array_compact(F.array(*failed_rules)),
            "quality": model.probability_column(votes),
            "base_failed": (n_words < min_words)
            | (100 * n_repeat_words > max_repeat_percent * n_words),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    return QualityResult(corpus.attach(scored), model)
