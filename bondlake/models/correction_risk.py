"""Predict the probability that a newly published quote's buy price will be corrected.

Prices that are later corrected tend to be outliers relative to the bond's earlier prices and to
their own sell price, and correction rates vary by bond name. A logistic regression combines these
features. All are computed from first publications, as they were known at the time.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlake.functions.numbers import is_positive_finite
from bondlake.functions.times import DAY_MS
from bondlake.operators.skew import Lookup
from bondlake.quality.cleaning import first_and_last_versions
from bondlake.schema import DATE_COLUMNS, QUOTE_KEY, LONG, struct_of

log = logging.getLogger(__name__)

_QUOTE_KEY = ("family", "tipo", *DATE_COLUMNS)
_RISK_FEATURES = ("price_jump", "spread_jump", "spread_size", "is_crossed")
_NAME_STATS_SCHEMA = struct_of(name_id=LONG, name_quotes=LONG, name_corrections=LONG)
_LOOKBACK = 3
# Smoothing prior: a bond name with no history is assumed to have one correction per this many quotes.
_PRIOR_QUOTES = 20


def examples(records: DataFrame) -> DataFrame:
    """Build one example per non-null quote key: first `seq`, `corrected` label and features."""
    log_buy, log_sell = (
        F.when(is_positive_finite(price), F.log(price))
        for price in (F.col("first.pucompramanha"), F.col("first.puvendamanha"))
    )
    published_df = first_and_last_versions(
        records.dropna(subset=list(QUOTE_KEY))
    ).select(
        F.col("first.seq").alias("seq"),
        *_QUOTE_KEY,
        F.expr("first.pucompramanha != last.pucompramanha").alias("corrected"),
        log_buy.alias("log_price"),
        (log_buy - log_sell).alias("spread"),
    )
    spread = F.col("spread")
    features = (
        _log_scale(_distance_to_recent_values("log_price")),
        _log_scale(_distance_to_recent_values("spread")),
        _log_scale(F.abs(spread)),
        F.when(spread >= 0, 0.0).otherwise(1.0),
    )
    return published_df.select(
        "seq",
        *_QUOTE_KEY,
        "corrected",
        F.xxhash64("family", "tipo").alias("name_id"),
        *(feature.alias(name) for feature, name in zip(features, _RISK_FEATURES)),
    )


def train(training_df: DataFrame, model_folder: str) -> None:
    """Fit the model on the output of `examples` and save it with per-name correction counts."""
    training_df.groupBy("name_id").agg(
        F.count("*").alias("name_quotes"),
        F.count_if("corrected").alias("name_corrections"),
    ).write.parquet(f"{model_folder}/names")

    # Leave-one-out encoding: exclude each quote from its name's counts to avoid target leakage.
    label = F.col("corrected").cast("double")
    encoded_df = _join_name_stats(training_df, model_folder).withColumns(
        {
            "name_quotes": F.col("name_quotes") - 1,
            "name_corrections": F.col("name_corrections") - label,
        }
    )
    # Add one all-zero example per class so the fit is defined even if a class is missing.
    prior_df = training_df.sparkSession.range(0, 2, numPartitions=1).select(
        F.lit([0.0] * (len(_RISK_FEATURES) + 1)), F.col("id").cast("double")
    )
    labelled_df = encoded_df.select(
        _features().alias("features"), label.alias("label")
    ).union(prior_df)
    regression = LogisticRegression(regParam=1e-4, tol=1e-4)
    model = regression.fit(
        labelled_df.withColumn("features", array_to_vector("features"))
    )
    model.save(f"{model_folder}/regression")


def score(examples_df: DataFrame, model_folder: str) -> DataFrame:
    """Score the output of `examples` with a saved model, adding the probability as `risk`."""
    model = LogisticRegressionModel.load(f"{model_folder}/regression")
    encoded_df = _join_name_stats(examples_df, model_folder)
    scored_df = model.transform(
        encoded_df.withColumn("features", array_to_vector(_features()))
    )
    risk = vector_to_array("probability")[1]
    return scored_df.select("seq", *_QUOTE_KEY, "corrected", risk.alias("risk"))


def evaluate(scored_df: DataFrame) -> float:
    """Log and return the area under the ROC curve."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(scored_df.selectExpr("risk", "double(corrected) AS label"))
    log.info("Correction risk: the area under the ROC curve is %.3f", auc)
    return auc


def _distance_to_recent_values(column: str) -> Column:
    """Return the minimum distance to recent values, so an outlier is flagged only once."""
    # Partitioning by time of day leaves at most one row per bond and calendar day.
    window = Window.partitionBy(
        "data_vencimento", "tipo", "family", F.col("data_base") % DAY_MS
    )
    lagged = (
        F.lag(column, lag + 1).over(window.orderBy("data_base"))
        for lag in range(_LOOKBACK)
    )
    return F.least(*(F.abs(F.col(column) - value) for value in lagged))


def _log_scale(relative_difference: Column) -> Column:
    return F.log1p(1000 * F.least(F.zeroifnull(relative_difference), F.lit(1.0)))


def _join_name_stats(df: DataFrame, model_folder: str) -> DataFrame:
    stats_df = df.sparkSession.read.schema(_NAME_STATS_SCHEMA).parquet(
        f"{model_folder}/names"
    )
    return Lookup(stats_df).join(df, ["name_id"], "left")


def _features() -> Column:
    rate = (F.zeroifnull("name_corrections") + 1) / (
        F.zeroifnull("name_quotes") + _PRIOR_QUOTES
    )
    return F.array(*_RISK_FEATURES, F.log(rate * _PRIOR_QUOTES))
