"""Tests for iterative and approximate analytics against brute force, plus other edge cases."""

import math
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from bondlake.analytics import curves, nelson_siegel, queries, series, sketches, yields
from bondlake.analytics.daily import BOND_KEYS, deduplicate_daily_quotes
from bondlake.sources.snapshot import Snapshot
from tests.support import (
    NOON,
    assert_same_rows,
    bronze,
    run_sql_definition,
    millis,
    record,
    collect_tuples,
)

TODAY = NOON.date()


def price_series(spark, **prices_by_name):
    records = (
        record(
            tipo=name,
            pucompramanha=price,
            data_base=millis(TODAY + timedelta(days=day)),
        )
        for name, prices in prices_by_name.items()
        for day, price in enumerate(prices)
    )
    return deduplicate_daily_quotes(bronze(spark, *records))


def record_maturing_in(days, **overrides):
    return record(data_vencimento=millis(TODAY + timedelta(days=days)), **overrides)


def exact_sigma_clip(prices):
    retained, iterations = [Fraction(price) for price in prices], 0
    while True:
        mean = sum(retained) / len(retained)
        variance = sum((price - mean) ** 2 for price in retained) / len(retained)
        inliers = [price for price in retained if (price - mean) ** 2 <= 9 * variance]
        if inliers == retained:
            return (
                len(prices),
                float(np.mean(prices)),
                len(retained),
                float(mean),
                iterations,
            )
        retained, iterations = inliers, iterations + 1


def test_sigma_clipped_means_match_exact_arithmetic(spark, snapshot):
    bonds = run_sql_definition(snapshot, "priced_quotes").groupby(list(BOND_KEYS)).price
    expected = [
        (*bond[:2], bond[2].date(), *exact_sigma_clip(prices)) for bond, prices in bonds
    ]
    assert_same_rows(
        queries.clipped_mean_prices(spark, str(snapshot)).collect(), expected
    )


def test_sigma_clipping_handles_constant_prices_and_borderline_or_nested_outliers(
    spark,
):
    cases = {
        "single": [5.0],
        "equal": [0.1] * 30,
        "nested": [1.0] * 60 + [10.0**power for power in range(1, 25)],
        **{f"borderline {i}": [991.38] * 9 + [991.38 + i * 7.31] for i in range(1, 20)},
    }
    result = series.compute_sigma_clipped_means(price_series(spark, **cases)).drop(
        "family", "data_vencimento"
    )
    assert_same_rows(
        result.collect(), [(name, *exact_sigma_clip(p)) for name, p in cases.items()]
    )


def bisect_yield(name, days, price):
    coupons = [(day, 50) for day in range(days, 0, -182) if "cupom" in name.lower()]
    years, amounts = np.array([(days, 1000), *coupons]).T / [[365], [1]]
    low, high = 0.1, 200.0

    def present_values(yield_pct):
        return amounts * (1 + yield_pct / 100) ** -years

    if not present_values(high).sum() <= price <= present_values(low).sum():
        return None, None
    for _ in range(55):
        mid = (low + high) / 2
        low, high = (mid, high) if present_values(mid).sum() > price else (low, mid)
    return low, float(present_values(low) @ years / present_values(low).sum())


def test_implied_yields_match_bisection(spark, snapshot):
    quotes = run_sql_definition(snapshot, "priced_quotes")
    expected = [
        (q.tipo, q.data_vencimento.date(), q.data_base.date(), q.price)
        + bisect_yield(q.tipo, (q.data_vencimento - q.data_base).days, q.price)
        for q in quotes.query(
            "family == 'pre' and data_base < data_vencimento"
        ).itertuples()
    ]
    result = queries.implied_yield(spark, str(snapshot)).drop("compramanha")
    assert_same_rows(result.collect(), expected)


def test_implied_yields_converge_for_extreme_terms_and_prices(spark):
    cases = [
        (f"{bond_type} {price}", days, price)
        for bond_type in ("zero", "CUPOM")
        for days in (1, 182, 183, 364, 3650, 36_500, 2_000_000)
        for price in (
            1e-9,
            30.0,
            75.0,
            130.0,
            600.0,
            999.0,
            1049.0,
            1900.0,
            9000.0,
            9e4,
            1e300,
        )
    ]
    records = (
        record_maturing_in(d, tipo=name, pucompramanha=p, family="pre")
        for name, d, p in cases
    )
    result = yields.implied_yields(deduplicate_daily_quotes(bronze(spark, *records)))
    days = F.datediff("data_vencimento", "data_base")
    assert_same_rows(
        result.select("tipo", days, "implied_yield", "duration_years").collect(),
        [(*case[:2], *bisect_yield(*case)) for case in cases],
    )


def test_implied_yields_raise_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(yields, "_MAX_STEPS", 1)
    bond = record_maturing_in(3650, tipo="cupom", pucompramanha=600.0, family="pre")
    with pytest.raises(SparkRuntimeException, match="not converged"):
        yields.implied_yields(deduplicate_daily_quotes(bronze(spark, bond))).collect()


def curve_basis(years, decay):
    x = years / decay
    slope = (1 - np.exp(-x)) / x
    return np.column_stack([np.ones_like(x), slope, slope - np.exp(-x)])


def curve_rmse(years, rates, betas, decay):
    return math.sqrt(np.mean((curve_basis(years, decay) @ betas - rates) ** 2))


def assert_best_fit(years, rates, fit):
    *betas, decay, rmse = fit
    min_rmse = min(
        curve_rmse(
            years, rates, np.linalg.lstsq(curve_basis(years, tau), rates)[0], tau
        )
        for tau in np.geomspace(0.5, 10, 200)
    )
    assert 0.5 <= decay <= 10
    assert rmse == pytest.approx(
        curve_rmse(years, rates, betas, decay), rel=1e-6, abs=1e-9
    )
    assert rmse <= max(min_rmse * 1.001, min_rmse + 1e-7)


def test_curve_fit_is_as_accurate_as_grid_search(spark, market):
    quotes = run_sql_definition(market, "rated_quotes").query("days_left > 0")
    fitted = queries.yield_curve_fit(spark, str(market)).collect()
    fits = {row[:2]: row[2:] for row in fitted}
    for (family, day), curve in quotes.groupby(["family", "data_base"]):
        if curve.days_left.nunique() >= 6:
            count, *fit = fits.pop((family, day.date()))
            assert count == len(curve)
            assert_best_fit(
                curve.days_left.to_numpy() / 365, curve.rate.to_numpy(), fit
            )
    assert not fits


@pytest.mark.parametrize(
    "betas", [(6.0, 0.0, 0.0), (6.0, -2.0, 3.0), (11.0, 4.0, -9.0)]
)
@pytest.mark.parametrize("decay", [0.5, 0.77, 3.3, 10.0])
def test_nelson_siegel_recovers_noiseless_curve(betas, decay):
    years = np.array([0.1, 1, 2, 5, 10, 20, 30])
    rates = curve_basis(years, decay) @ betas
    assert nelson_siegel.fit(years, rates, np.ones(7), np.zeros(7))[-1] < 1e-7


def test_curve_fit_requires_six_maturities_with_valid_rates(spark):
    records = [
        record_maturing_in(days, tipo=name)
        for days in range(100, 600, 100)
        for name in "AB"
    ]
    records += [record_maturing_in(0), record_maturing_in(900, compramanha=math.nan)]
    assert (
        curves.fit_yield_curves(
            deduplicate_daily_quotes(bronze(spark, *records))
        ).count()
        == 0
    )
    six_maturities_df = deduplicate_daily_quotes(
        bronze(spark, *records, record_maturing_in(901))
    )
    assert curves.fit_yield_curves(six_maturities_df).first().quote_count == 11


def test_principal_components_match_numpy(spark, market):
    quotes = run_sql_definition(market, "rated_quotes").query("days_left > 0")
    quotes["bucket"] = np.searchsorted([730, 1825, 3650], quotes.days_left)
    expected = []
    for family, rows in quotes.groupby("family"):
        means = rows.pivot_table("rate", "data_base", "bucket").dropna()
        _, singular_values, vectors = np.linalg.svd(means - means.mean())
        for component, (singular_value, vector) in enumerate(
            zip(singular_values, vectors), 1
        ):
            loadings = vector * np.sign(max(vector, key=abs))
            variance_ratio = singular_value**2 / (singular_values**2).sum()
            expected += [
                (family, component, i, loading, variance_ratio)
                for i, loading in enumerate(loadings, 1)
            ]
    result = queries.curve_principal_components(spark, str(market))
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    ("days", "step", "rows"), [(10, 0.1, 16), (9, 0.1, 0), (12, 0.0, 0)]
)
def test_principal_components_require_ten_days_and_nonzero_variance(
    spark, days, step, rows
):
    records = (
        record_maturing_in(
            term, data_base=millis(TODAY - timedelta(day)), compramanha=5.1 + day * step
        )
        for day in range(days)
        for term in (100, 1000, 2000, 5000)
    )
    assert (
        curves.compute_principal_components(
            deduplicate_daily_quotes(bronze(spark, *records))
        ).count()
        == rows
    )


def test_tenor_rates_are_exact_or_interpolated_but_not_extrapolated(spark):
    bronze_df = bronze(
        spark,
        record_maturing_in(730, compramanha=4.0),
        record_maturing_in(1825, compramanha=7.0),
    )
    rates_df = curves.interpolate_constant_maturity_rates(
        deduplicate_daily_quotes(bronze_df)
    )
    assert collect_tuples(rates_df, "tenor_years", "tenor_rate") == [
        (2, 4.0),
        (3, 5.0),
        (5, 7.0),
    ]


def test_breakeven_breaks_ties_by_earlier_maturity(spark):
    fixed_rate = [
        record_maturing_in(days, family="pre", compramanha=days / 100)
        for days in (1000, 1366)
    ]
    inflation_linked = [
        record_maturing_in(days, compramanha=0.0) for days in (816, 1183)
    ]
    bronze_df = bronze(
        spark,
        *fixed_rate,
        *inflation_linked,
        record_maturing_in(1366, compramanha=-100.0),
    )
    breakeven_df = curves.compute_breakeven_inflation(
        deduplicate_daily_quotes(bronze_df)
    )
    assert_same_rows(
        collect_tuples(breakeven_df, "pre_rate", "breakeven"),
        [(10.0, 10.0), (13.66, None)],
    )


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    quotes = price_series(
        spark, falls=[8.0, 8.0, 4.0, 4.0, 8.0, 4.0], rises=[1.0, 1.0, 2.0]
    )
    result = series.max_drawdown(quotes).drop("family", "data_vencimento")
    assert collect_tuples(result) == [
        ("falls", 0.5, TODAY, TODAY + timedelta(2), TODAY + timedelta(4)),
        ("rises", 0.0, None, None, None),
    ]


def test_price_quantiles_are_within_rank_error_bound(spark, snapshot):
    quotes = run_sql_definition(snapshot, "priced_quotes")
    monthly_prices = quotes.groupby(
        ["family", quotes.data_base.dt.strftime("%Y-%m-01")]
    ).price
    rows = queries.approx_price_quantiles(spark, str(snapshot)).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 5 * monthly_prices.ngroups
    for family, month, percentile, count, estimate in rows:
        prices = np.sort(monthly_prices.get_group((family, str(month))))
        ranks = np.flatnonzero(prices == estimate) + 1
        assert count == len(prices)
        assert np.abs(ranks - count * percentile / 100).min() <= count / 1000 + 1


def test_distinct_key_estimates_are_within_five_percent(spark, snapshot):
    records = run_sql_definition(snapshot, "valid_records")
    records["month"] = records.landed_at.dt.strftime("%Y-%m-01")
    rows = queries.approx_distinct_keys(spark, str(snapshot)).collect()
    assert len(rows) == records.groupby(["family", "month"]).ngroups
    for family, month, count, month_keys, keys_to_date in rows:
        records_to_date = records[
            (records.family == family) & (records.month <= str(month))
        ]
        month_records = records_to_date[records_to_date.month == str(month)]
        assert count == len(month_records)
        assert month_keys == pytest.approx(
            month_records.key_no.nunique(), rel=0.05, abs=2
        )
        assert keys_to_date == pytest.approx(
            records_to_date.key_no.nunique(), rel=0.05, abs=2
        )


def test_incremental_sketches_estimate_distinct_keys_for_month_range(
    spark, snapshot, tmp_path
):
    sketch_store = sketches.KeySketchStore(spark, str(tmp_path))
    for batch_df in (
        Snapshot(spark, str(snapshot)).bronze().randomSplit([1.0, 1.0], seed=3)
    ):
        sketch_store.add(batch_df)
    estimates = dict(
        sketch_store.between(date(2025, 12, 1), date(2026, 1, 1)).collect()
    )
    records = run_sql_definition(snapshot, "valid_records")
    in_range = records[
        records.landed_at.between("2025-12-01", "2026-02-01", inclusive="left")
    ]
    exact_counts = in_range.groupby("family").key_no.nunique().to_dict()
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def assert_heavy_hitters(rows, counts):
    totals = Counter()
    for (family, _), count in counts.items():
        totals[family] += count
    assert {key for key, n in counts.items() if n >= totals[key[0]] / 100} <= {
        r[:2] for r in rows
    }
    for family, name, total, estimate in rows:
        assert total == totals[family] and counts[family, name] >= total / 200
        assert abs(estimate - counts[family, name]) <= total / 1000


def test_heavy_hitters_are_within_error_bounds(spark, snapshot):
    names_df = Snapshot(spark, str(snapshot)).bronze().filter("tipo IS NOT NULL")
    rows = queries.approx_heavy_names(spark, str(snapshot)).collect()
    assert_heavy_hitters(rows, Counter(collect_tuples(names_df, "family", "tipo")))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 100 < 40 THEN id % 100 WHEN id % 300 = 50 THEN 50 ELSE 100 + id END"
    names_df = spark.range(300_000).selectExpr(
        "'pre' AS family", f"string({name_expr}) AS tipo"
    )
    assert_heavy_hitters(
        sketches.find_frequent_bond_names(names_df).collect(),
        Counter(map(tuple, names_df.collect())),
    )
