"""Tests for model quality on held-out data and for target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from bondlake.analytics.daily import BOND_KEYS
from bondlake.models import correction_risk, queries, rate_forecast
from bondlake.models.peer_groups import FEATURES, PeerGroups
from bondlake.sources.snapshot import Snapshot
from tests.support import (
    assert_same_rows,
    column,
    run_sql_definition,
    millis,
    collect_tuples,
)

MID_JANUARY = date(2026, 1, 14)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def write_bronze_snapshot(bronze_df, folder):
    bronze_df.write.parquet(str(folder / "bronze_quotes.parquet"))
    return str(folder)


def test_forecasts_cover_held_out_quotes(spark, snapshot):
    quotes = run_sql_definition(snapshot, "rated_quotes").sort_values("data_base")
    by_bond = quotes.groupby(list(BOND_KEYS))
    quotes = quotes.assign(previous=by_bond.rate.shift(), earlier=by_bond.cumcount())
    expected = [
        (
            q.family,
            q.tipo,
            q.data_vencimento.date(),
            q.data_base.date(),
            q.rate,
            q.previous,
        )
        for q in quotes.query("earlier >= 5 and data_base >= '2026-01-01'").itertuples()
    ]
    rows = queries.next_rate_forecast(spark, str(snapshot)).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert np.isfinite([row.predicted_rate for row in rows]).all()


def test_forecasts_outperform_last_rate_baseline(spark, market):
    errors = rate_forecast.evaluate(queries.next_rate_forecast(spark, str(market)))
    assert errors.rows > 1000 and errors.model <= 0.93 * errors.last_rate


def test_forecasts_do_not_leak_same_day_or_future_data(spark, sample, tmp_path):
    noise = F.when(F.col("data_base") >= millis(MID_JANUARY), F.rand(1)).otherwise(0)
    bronze_df = Snapshot(spark, sample).bronze()
    perturbed_df = bronze_df.withColumn("compramanha", bronze_df.compramanha + noise)
    assert_same_rows(
        *(
            queries.next_rate_forecast(spark, folder)
            .filter(F.col("data_base") <= MID_JANUARY)
            .drop("rate")
            .collect()
            for folder in (sample, write_bronze_snapshot(perturbed_df, tmp_path))
        )
    )


def test_risk_scores_cover_held_out_quotes(spark, snapshot):
    records = run_sql_definition(snapshot, "valid_records").dropna(
        subset=["tipo", "data_vencimento"]
    )
    held_out = records[records.data_base >= millis(date(2026, 1, 1))].sort_values(
        "recency"
    )
    expected = []
    for _, versions in held_out.groupby("key_no"):
        earliest = versions.iloc[-1]
        latest = versions.iloc[0]
        is_unchanged = np.array_equal(
            earliest.pucompramanha, latest.pucompramanha, equal_nan=True
        )
        expected.append((earliest.seq, not is_unchanged))
    scored_df = queries.correction_risk_model(spark, str(snapshot))
    assert_same_rows(collect_tuples(scored_df, "seq", "corrected"), expected)
    assert all(0 <= risk <= 1 for risk in column(scored_df, "risk"))


def test_risk_scores_rank_corrected_quotes_higher(spark, market):
    scored_df = queries.correction_risk_model(spark, str(market))
    positives, negatives = (
        column(scored_df.filter(cond), "risk") for cond in ("corrected", "!corrected")
    )
    auc = np.mean(np.sign(np.subtract.outer(positives, negatives))) / 2 + 0.5
    assert auc >= 0.7
    assert correction_risk.evaluate(scored_df) == pytest.approx(auc, abs=0.01)


def test_risk_scores_do_not_leak_later_quote_versions(spark, sample, tmp_path):
    risks = dict(
        collect_tuples(queries.correction_risk_model(spark, sample), "seq", "risk")
    )
    is_known = (F.col("data_base") < millis(date(2026, 1, 1))) | F.col("seq").isin(
        list(risks)
    )
    snapshot_path = write_bronze_snapshot(
        Snapshot(spark, sample).bronze().filter(is_known), tmp_path
    )
    rescored_df = queries.correction_risk_model(spark, snapshot_path)
    assert dict(collect_tuples(rescored_df, "seq", "risk")) == pytest.approx(risks)


def test_peer_groups_converge_with_low_within_cluster_variance(spark, snapshot):
    by_bond = (
        run_sql_definition(snapshot, "rated_quotes")
        .query("days_left > 0")
        .groupby(list(BOND_KEYS))
    )
    expected = [
        (
            *bond[:2],
            bond[2].date(),
            q.rate.mean(),
            q.rate.std(ddof=0),
            q.days_left.mean() / 365,
        )
        for bond, q in by_bond
        if len(q) >= 20
    ]
    rows = queries.bond_peer_clusters(spark, str(snapshot)).collect()
    assert_same_rows([row[:-1] for row in rows], expected)

    features = np.array([[row[name] for name in FEATURES] for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.peer_group for row in rows])
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.99
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.4 * (scaled**2).sum()


@pytest.mark.parametrize(
    ("rate", "groups"), [("5.0D", [0, 0, 0]), ("double(id % 2)", [0, 0, 1])]
)
def test_peer_groups_fit_save_and_load_with_few_distinct_bonds(
    spark, tmp_path, rate, groups
):
    profiles_df = spark.range(3).selectExpr(rate, "0.1D", "7.0D").toDF(*FEATURES)
    PeerGroups.fit(profiles_df).save(spark, str(tmp_path))
    assert (
        column(PeerGroups.load(spark, str(tmp_path)).assign(profiles_df), "peer_group")
        == groups
    )


def test_peer_groups_warn_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("bondlake.models.peer_groups._MAX_ITERATIONS", 1)
    profiles_df = (
        spark.range(200).selectExpr("rand(1)", "rand(2)", "rand(3)").toDF(*FEATURES)
    )
    with pytest.warns(UserWarning, match="not converged"):
        PeerGroups.fit(profiles_df, restarts=1)
