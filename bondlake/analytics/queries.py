"""Analytics queries that run against the snapshot in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from bondlake.analytics import curves, market, series, sketches, trading_days, yields
from bondlake.analytics.daily import build_bond_series, deduplicate_daily_quotes
from bondlake.scratch import scratch_folder
from bondlake.sources.snapshot import Snapshot


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's price return and rate change between consecutive quotes."""
    return series.daily_returns(_load_bond_series(spark, data_dir))


def monthly_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's monthly open, high, low, close and mean buy price."""
    return series.compute_monthly_bars(_load_bond_series(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's rolling mean price and annualised volatility over 21 quotes."""
    return series.compute_rolling_stats(_load_bond_series(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown of each bond's buy price."""
    return series.max_drawdown(_load_bond_series(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more quotes in which a bond's prices are unchanged.

    Prices accrue interest every day, so unchanged prices suggest a stale feed.
    """
    return series.find_stale_price_runs(_load_bond_series(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buy prices that deviate more than 20% from the bond's centred rolling median.

    Bonds rarely move that much, so these are most likely data entry errors.
    """
    return series.price_spikes(_load_bond_series(spark, data_dir))


def clipped_mean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's mean buy price before and after removing outliers.

    A single mistyped price can distort the unclipped mean in Gold.
    """
    return series.compute_sigma_clipped_means(_load_bond_series(spark, data_dir))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days on which a bond has no valid quote."""
    return trading_days.quote_gaps(Snapshot(spark, data_dir).bronze())


def quote_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bond's price on every trading day from its first quote to its last.

    Missing days are forward-filled so that holdings can be valued daily.
    """
    return trading_days.forward_fill(Snapshot(spark, data_dir).bronze())


def latest_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bond's latest quote and its age in days."""
    return trading_days.get_latest_quotes(Snapshot(spark, data_dir).bronze())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per family and day."""
    return market.top_movers(_load_bond_series(spark, data_dir))


def family_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained daily price index per family.

    Only bonds quoted on consecutive trading days contribute, so entries and exits do not affect it.
    """
    return market.compute_price_index(_load_bond_series(spark, data_dir))


def bond_rate_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's beta to its family's mean daily rate change."""
    return market.compute_rate_betas(_load_bond_series(spark, data_dir))


def buy_sell_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buy-sell spread statistics for each bond name."""
    return market.compute_monthly_spreads(Snapshot(spark, data_dir).bronze())


def yield_curve_tenors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each family's daily rates at constant maturities of 1 to 20 years.

    A bond's time to maturity shortens daily, so only constant maturities are comparable over time.
    """
    return curves.interpolate_constant_maturity_rates(
        _load_daily_quotes(spark, data_dir)
    )


def breakeven_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflation implied by fixed-rate and inflation-linked bonds of similar maturity."""
    return curves.compute_breakeven_inflation(_load_daily_quotes(spark, data_dir))


def yield_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Nelson-Siegel yield curve for each family and day."""
    return curves.fit_yield_curves(_load_daily_quotes(spark, data_dir))


def curve_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of each family's yield curve."""
    return curves.compute_principal_components(_load_daily_quotes(spark, data_dir))


def implied_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixed-rate quote's price-implied yield and duration with its published rate."""
    return yields.implied_yields(_load_daily_quotes(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate buy price quantiles per family and month."""
    return sketches.estimate_price_quantiles(_load_daily_quotes(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a key sketch for each landing month and use them to estimate Silver's growth.

    This estimates Silver's row count without the shuffle required to build it.
    """
    sketch_store = sketches.KeySketchStore(spark, scratch_folder(spark, "key-sketches"))
    sketch_store.add(Snapshot(spark, data_dir).bronze())
    return sketch_store.growth()


def approx_heavy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which bond names account for at least 1% of their family's Bronze records.

    These heavy hitters would skew any operation grouped by name.
    """
    return sketches.find_frequent_bond_names(Snapshot(spark, data_dir).bronze())


def _load_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_daily_quotes(Snapshot(spark, data_dir).bronze())


def _load_bond_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_bond_series(Snapshot(spark, data_dir).bronze())
