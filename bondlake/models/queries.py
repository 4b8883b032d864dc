"""Queries that train the models on the snapshot in `data_dir` and score its latest quotes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.analytics.daily import build_bond_series, deduplicate_daily_quotes
from bondlake.functions.times import epoch_millis, timestamp
from bondlake.models import correction_risk, rate_forecast
from bondlake.models.peer_groups import PeerGroups, bond_profiles
from bondlake.scratch import materialize, scratch_folder
from bondlake.sources.snapshot import YEAR_START, Snapshot


def next_rate_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = YEAR_START
) -> DataFrame:
    """Train on quotes before `train_before` and return actual and predicted rates for the rest."""
    quotes = build_bond_series(Snapshot(spark, data_dir).bronze())
    examples_df = materialize(rate_forecast.examples(quotes), "rate-examples")
    is_training = F.col("data_base") < timestamp(train_before).cast("date")
    model_folder = scratch_folder(spark, "rate-model")

    rate_forecast.train(examples_df.filter(is_training), model_folder)
    forecasts = rate_forecast.forecast(examples_df.filter(~is_training), model_folder)
    rate_forecast.evaluate(forecasts)
    return forecasts


def correction_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = YEAR_START
) -> DataFrame:
    """Train on quotes before `train_before` and return correction risk and label for the rest."""
    records = Snapshot(spark, data_dir).bronze()
    examples_df = materialize(correction_risk.examples(records), "risk-examples")
    is_training = F.col("data_base") < epoch_millis(timestamp(train_before))
    model_folder = scratch_folder(spark, "risk-model")

    correction_risk.train(examples_df.filter(is_training), model_folder)
    scored_df = correction_risk.score(examples_df.filter(~is_training), model_folder)
    correction_risk.evaluate(scored_df)
    return scored_df


def bond_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bonds into five peer groups and return each bond's features and group."""
    quotes = deduplicate_daily_quotes(Snapshot(spark, data_dir).bronze())
    profiles = materialize(bond_profiles(quotes), "bond-profiles")
    model = PeerGroups.fit(profiles)
    model.save(spark, scratch_folder(spark, "peer-groups"))
    return model.assign(profiles)
