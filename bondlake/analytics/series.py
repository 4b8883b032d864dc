"""Time series metrics for individual bond prices."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.analytics.daily import (
    BOND_KEYS,
    bond_history_window,
    filter_valid_prices,
    bond_window,
)
from bondlake.functions.binding import bind
from bondlake.functions.numbers import is_finite
from bondlake.functions.times import month_start

TRADING_DAYS_PER_YEAR = 252


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Compute the price return and the rate change (in basis points) between consecutive quotes."""
    rate = F.when(is_finite(F.col("compramanha")), F.col("compramanha"))
    history_window = bond_history_window()
    return (
        filter_valid_prices(quotes)
        .select(
            *BOND_KEYS,
            "data_base",
            F.lag("data_base").over(history_window).alias("previous_date"),
            "price",
            (F.col("price") / F.lag("price").over(history_window) - 1).alias(
                "price_return"
            ),
            (100 * (rate - F.lag(rate).over(history_window))).alias("rate_change_bp"),
        )
        .filter("previous_date IS NOT NULL")
    )


def compute_monthly_bars(quotes: DataFrame) -> DataFrame:
    """Compute each bond's monthly open, high, low, close and mean buy price."""
    return (
        filter_valid_prices(quotes)
        .groupBy(*BOND_KEYS, month_start(F.col("data_base")).alias("quote_month"))
        .agg(
            F.min_by("price", "data_base").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "data_base").alias("close_price"),
            F.avg("price").alias("mean_price"),
            F.count("*").alias("quote_count"),
        )
        # Clamp to [low, high]: floating-point error can push the mean of equal prices out of range.
        .withColumn(
            "mean_price", F.greatest("low_price", F.least("mean_price", "high_price"))
        )
    )


def compute_rolling_stats(quotes: DataFrame, lookback: int = 20) -> DataFrame:
    """Compute the rolling mean price and annualised volatility over the last `lookback` returns."""
    history_window = bond_history_window()
    log_return = F.log(F.col("price") / F.lag("price").over(history_window))
    return_stddev = F.stddev_samp("log_return").over(
        history_window.rowsBetween(1 - lookback, 0)
    )
    return (
        filter_valid_prices(quotes)
        .withColumns(
            {"log_return": log_return, "position": F.row_number().over(history_window)}
        )
        .withColumns(
            {
                "moving_mean": F.avg("price").over(
                    history_window.rowsBetween(-lookback, 0)
                ),
                "volatility": return_stddev * math.sqrt(TRADING_DAYS_PER_YEAR),
            }
        )
        .filter(F.col("position") > lookback)
        .select(*BOND_KEYS, "data_base", "price", "moving_mean", "volatility")
    )


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Compute each bond's maximum drawdown with its peak, trough and recovery dates."""
    # Negate the date so the struct max picks the earliest of tied peaks or drawdowns.
    date_tiebreaker = -F.unix_date("data_base")
    running_peak = F.max(F.struct("price", date_tiebreaker, "data_base")).over(
        bond_history_window()
    )
    drawdown = (1 - F.col("price") / F.col("peak.price")).alias("fall")
    worst_drawdown = F.max(
        F.struct(drawdown, date_tiebreaker, "data_base", "peak")
    ).over(bond_window())
    has_recovered = F.expr("data_base > worst.data_base AND price >= worst.peak.price")

    def null_if_no_drawdown(date_column: str) -> Column:
        return F.when(F.col("worst.fall") > 0, F.col(date_column))

    return (
        filter_valid_prices(quotes)
        .withColumn("peak", running_peak)
        .withColumn("worst", worst_drawdown)
        .groupBy(*BOND_KEYS)
        .agg(
            F.max("worst.fall").alias("max_drawdown"),
            F.min(null_if_no_drawdown("worst.peak.data_base")).alias("peak_date"),
            F.min(null_if_no_drawdown("worst.data_base")).alias("trough_date"),
            F.min(F.when(has_recovered, null_if_no_drawdown("data_base"))).alias(
                "recovery_date"
            ),
        )
    )


def find_stale_price_runs(quotes: DataFrame, min_quotes: int = 3) -> DataFrame:
    """Find runs of consecutive quotes with both prices unchanged, which suggest a stale feed."""
    history_window = bond_history_window()
    prices = F.struct("pucompramanha", "puvendamanha")
    run_boundaries = quotes.withColumns(
        {
            "position": F.row_number().over(history_window),
            "opens": ~prices.eqNullSafe(F.lag(prices).over(history_window)),
            "closes": ~prices.eqNullSafe(F.lead(prices).over(history_window)),
        }
    ).filter("opens != closes")
    run_length = (F.lead("position").over(history_window) - F.col("position") + 1).cast(
        "long"
    )
    return (
        run_boundaries.withColumns(
            {
                "run_end": F.lead("data_base").over(history_window),
                "quote_count": run_length,
            }
        )
        .filter(F.col("opens") & (F.col("quote_count") >= min_quotes))
        .withColumnRenamed("data_base", "run_start")
        .select(
            *BOND_KEYS,
            "run_start",
            "run_end",
            "quote_count",
            "pucompramanha",
            "puvendamanha",
        )
    )


def price_spikes(
    quotes: DataFrame,
    window_radius: int = 5,
    min_quotes: int = 5,
    ratio_bounds: tuple[float, float] = (0.8, 1.2),
) -> DataFrame:
    """Find prices whose ratio to the centred rolling median falls outside `ratio_bounds`."""
    window_prices = F.sort_array(
        F.collect_list("price").over(
            bond_history_window().rowsBetween(-window_radius, window_radius)
        )
    )
    median = F.expr(
        "(nearby[int((size(nearby) - 1) / 2)] + nearby[int(size(nearby) / 2)]) / 2"
    )
    return (
        filter_valid_prices(quotes)
        .withColumn("nearby", window_prices)
        .withColumn("local_median", median)
        .withColumn("price_ratio", F.col("price") / F.col("local_median"))
        .filter(
            (F.size("nearby") >= min_quotes)
            & ~F.col("price_ratio").between(*ratio_bounds)
        )
        .select(*BOND_KEYS, "data_base", "price", "local_median", "price_ratio")
    )


def compute_sigma_clipped_means(
    quotes: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each bond's mean price after removing outliers by iterative sigma clipping.

    A bond has at most one price per day, so all iterations run on one array in one Spark stage.
    """

    def clip_if_not_converged(state: Column, _: Column) -> Column:
        inliers = state["kept"]
        next_state = _apply_clipping_iteration(
            inliers, state["rounds"] + 1, num_stddevs
        )
        return F.when(F.size(inliers) < state["tested"], next_state).otherwise(state)

    prices = F.col("prices")
    # Every iteration except the last removes a price, so the array length bounds the iterations.
    final_state = F.aggregate(
        prices,
        _apply_clipping_iteration(prices, F.lit(0), num_stddevs),
        clip_if_not_converged,
    )
    return (
        filter_valid_prices(quotes)
        .groupBy(*BOND_KEYS)
        .agg(
            F.sort_array(F.collect_list("price")).alias("prices"),
            F.count("*").alias("quote_count"),
            F.avg("price").alias("raw_mean"),
        )
        .withColumn("settled", final_state)
        .selectExpr(
            *BOND_KEYS,
            "quote_count",
            "raw_mean",
            "bigint(settled.tested) AS kept_count",
            "settled.mean AS clipped_mean",
            "settled.rounds AS round_count",
        )
    )


def _apply_clipping_iteration(
    prices: Column, completed_iterations: Column, num_stddevs: float
) -> Column:
    count = F.size(prices)
    # Add a rounding tolerance: one price against nine equal ones is at exactly 3 sigma and must be kept.
    variance_multiplier = num_stddevs**2 * (1 + 1e-9)

    def clip_outliers(mean: Column) -> Column:
        def squared_deviation(price: Column) -> Column:
            return (price - mean) * (price - mean)

        variance = (
            F.aggregate(prices, F.lit(0.0), lambda acc, p: acc + squared_deviation(p))
            / count
        )
        inliers = bind(
            variance * variance_multiplier,
            lambda threshold: F.filter(
                prices, lambda p: squared_deviation(p) <= threshold
            ),
        )
        return F.struct(
            inliers.alias("kept"),
            count.alias("tested"),
            mean.alias("mean"),
            completed_iterations.alias("rounds"),
        )

    return bind(
        F.aggregate(prices, F.lit(0.0), lambda acc, p: acc + p) / count, clip_outliers
    )
