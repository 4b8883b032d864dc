"""Forecast the rate of a bond's next quote.

A published rate is a slowly moving level plus daily noise, so a weighted mean of the last few
rates predicts better than the last rate alone. A linear regression learns the weights.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.analytics.daily import BOND_KEYS, bond_history_window, filter_valid_rates

log = logging.getLogger(__name__)

LAGS = 5
# In percentage points. Larger changes are data entry errors and must not distort the fit.
_MAX_RATE_CHANGE = 2.0


@dataclass(frozen=True)
class ForecastErrors:
    """Mean absolute errors of the model and the last-rate baseline; None if there are no rows."""

    rows: int
    model: float | None
    last_rate: float | None


def examples(quotes: DataFrame) -> DataFrame:
    """Build `features` (older rates minus the previous rate) for quotes with enough history."""
    previous_rate, *older_rates = (
        F.lag("rate", lag).over(bond_history_window()) for lag in range(1, LAGS + 1)
    )
    return (
        filter_valid_rates(quotes)
        .select(
            *BOND_KEYS,
            "data_base",
            "rate",
            previous_rate.alias("previous_rate"),
            F.array(
                *(_clip_rate_change(rate - previous_rate) for rate in older_rates)
            ).alias("features"),
            older_rates[-1].alias("oldest_rate"),
        )
        .filter("oldest_rate IS NOT NULL")
        .drop("oldest_rate")
    )


def train(training_df: DataFrame, model_folder: str) -> None:
    """Fit the model on the output of `examples` in a single pass and save it."""
    rate_change = _clip_rate_change(F.col("rate") - F.col("previous_rate"))
    # Add an all-zero example so the model predicts the last rate when there is no training data.
    prior_df = training_df.sparkSession.range(1).select(
        F.lit([0.0] * (LAGS - 1)), F.lit(0.0)
    )
    labelled_df = training_df.select("features", rate_change.alias("label")).union(
        prior_df
    )
    regression = LinearRegression(solver="normal", fitIntercept=False)
    regression.fit(
        labelled_df.withColumn("features", array_to_vector("features"))
    ).save(model_folder)


def forecast(examples_df: DataFrame, model_folder: str) -> DataFrame:
    """Score the output of `examples` with a saved model, adding `predicted_rate`."""
    model = LinearRegressionModel.load(model_folder)
    return model.transform(
        examples_df.withColumn("features", array_to_vector("features"))
    ).selectExpr(
        *BOND_KEYS,
        "data_base",
        "rate",
        "previous_rate",
        "previous_rate + prediction AS predicted_rate",
    )


def evaluate(forecasts: DataFrame) -> ForecastErrors:
    """Log and return the mean absolute errors of the model and the last-rate baseline."""
    metrics_df = forecasts.selectExpr(
        "count(*)", "avg(abs(predicted_rate - rate))", "avg(abs(previous_rate - rate))"
    )
    errors = ForecastErrors(*metrics_df.first())
    log.info("Rate forecast: %s", errors)
    return errors


def _clip_rate_change(rate_change: Column) -> Column:
    return F.greatest(
        F.lit(-_MAX_RATE_CHANGE), F.least(rate_change, F.lit(_MAX_RATE_CHANGE))
    )
