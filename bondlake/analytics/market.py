"""Market metrics aggregated by bond family or bond name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlake.analytics.daily import (
    BOND_KEYS,
    bond_history_window,
    prepare_valid_records,
    previous_trading_day,
    filter_valid_prices,
    filter_valid_rates,
)
from bondlake.functions.numbers import is_positive_finite
from bondlake.functions.times import month_start
from bondlake.operators.ordered import OrderedGroups, apply_group_windows
from bondlake.operators.ranking import newest, top_per_group
from bondlake.operators.skew import detect_hot_keys, join_lookup
from bondlake.schema import DATE_COLUMNS, FAMILY_KEY, VERSION_COLUMNS
from bondlake.scratch import materialize

_FAMILY_DAY_KEYS = ("data_base", "family")
_MIN_SPAN = 1e-6


def top_movers(quotes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each family's top gainers and losers since its previous trading day.

    A bond's previous quote is never later than that day, so sorting by previous date first ranks
    eligible returns highest. The day is then derived from the small ranked result without a join.
    """
    returns = _with_previous_value(filter_valid_prices(quotes), "price").selectExpr(
        "*", "price / previous - 1 AS price_return"
    )
    direction = F.expr(
        "CASE WHEN price_return > 0 THEN 'up' WHEN price_return < 0 THEN 'down' END"
    )
    order_by = [
        F.desc("previous_date"),
        F.abs("price_return").desc(),
        "tipo",
        "data_vencimento",
    ]
    ranked = top_per_group(
        returns.withColumn("direction", direction),
        [*_FAMILY_DAY_KEYS, "direction"],
        order_by,
        top_n,
        "move_rank",
    )
    return (
        ranked.withColumn("day_before", previous_trading_day())
        .filter("previous_date = day_before AND direction IS NOT NULL")
        .select(
            "family",
            "data_base",
            "direction",
            "move_rank",
            *BOND_KEYS[1:],
            "price_return",
        )
    )


def compute_price_index(quotes: DataFrame) -> DataFrame:
    """Chain an equal-weighted, base-100 index per family over bonds quoted on consecutive trading days."""
    log_returns = _with_previous_value(filter_valid_prices(quotes), "price").withColumn(
        "change", F.expr("ln(price / previous)")
    )
    log_factor = F.zeroifnull("mean_change")
    cumulative_window = Window.partitionBy("family").orderBy("data_base")
    return _aggregate_family_changes(log_returns).select(
        "family",
        "data_base",
        "matched_bonds",
        F.exp(log_factor).alias("daily_factor"),
        (100 * F.exp(F.sum(log_factor).over(cumulative_window))).alias("index_level"),
    )


def compute_rate_betas(quotes: DataFrame, min_changes: int = 30) -> DataFrame:
    """Regress each bond's daily rate changes on its family's mean change."""
    rate_changes = _with_previous_value(filter_valid_rates(quotes), "rate").selectExpr(
        *BOND_KEYS, "data_base", "previous_date", "rate - previous AS change"
    )
    rate_changes = materialize(rate_changes, "rate-changes")
    family_changes = (
        _aggregate_family_changes(rate_changes)
        .filter("matched_bonds > 0")
        .drop("matched_bonds")
    )
    value_ranges = [F.max(name) - F.min(name) for name in ("change", "mean_change")]
    return (
        join_lookup(rate_changes, family_changes, [*_FAMILY_DAY_KEYS, "previous_date"])
        .groupBy(*BOND_KEYS)
        .agg(
            F.count("*").alias("change_count"),
            F.regr_slope("change", "mean_change").alias("beta"),
            F.regr_slope("mean_change", "change").alias("reverse_beta"),
            F.least(*value_ranges).alias("span"),
        )
        .filter((F.col("change_count") >= min_changes) & (F.col("span") >= _MIN_SPAN))
        .selectExpr(
            *BOND_KEYS, "change_count", "beta", "beta * reverse_beta AS r_squared"
        )
    )


def compute_monthly_spreads(records: DataFrame) -> DataFrame:
    """Compute buy-sell spread statistics per bond name and month, in basis points.

    The median is exact. Skewed names with many maturities are ranked across multiple tasks.
    """
    buy = F.col("pucompramanha")
    sell = F.col("puvendamanha")
    group_keys = ["quote_month", "tipo", "family"]
    valid_records = prepare_valid_records(records).withColumn(
        "quote_month", month_start(F.col("data_base"))
    )

    def aggregate_spreads(df: DataFrame, spread_groups: OrderedGroups) -> DataFrame:
        spreads = (
            newest(df, [*FAMILY_KEY, "quote_month"], VERSION_COLUMNS)
            .filter(is_positive_finite(buy) & is_positive_finite(sell))
            .select(
                *group_keys,
                *DATE_COLUMNS,
                (10_000 * (buy - sell) / ((buy + sell) / 2)).alias("spread"),
            )
        )
        is_median_row = F.expr("2 * place - place_total BETWEEN 0 AND 2")
        return (
            spread_groups.running_sum(spreads, "place", F.lit(1))
            .groupBy(*reversed(group_keys))
            .agg(
                F.count("*").alias("quote_count"),
                F.count_if(F.col("spread") < 0).alias("crossed_count"),
                F.avg("spread").alias("mean_spread_bp"),
                F.avg(F.when(is_median_row, F.col("spread"))).alias("median_spread_bp"),
                F.max("spread").alias("max_spread_bp"),
            )
        )

    spread_groups = OrderedGroups(group_keys, ["spread", *DATE_COLUMNS])
    return apply_group_windows(
        valid_records,
        spread_groups,
        detect_hot_keys(valid_records, group_keys),
        aggregate_spreads,
    )


def _with_previous_value(quotes: DataFrame, value_column: str) -> DataFrame:
    """Select `value_column` with the bond's lagged value and date as `previous` and `previous_date`."""
    history_window = bond_history_window()
    return quotes.select(
        *BOND_KEYS,
        "data_base",
        value_column,
        F.lag(value_column).over(history_window).alias("previous"),
        F.lag("data_base").over(history_window).alias("previous_date"),
    )


def _aggregate_family_changes(changes: DataFrame) -> DataFrame:
    """Per family and day, count bonds also quoted the previous trading day and average their `change`."""
    by_previous_date = changes.groupBy(*_FAMILY_DAY_KEYS, "previous_date").agg(
        F.count("*").alias("bonds"), F.avg("change").alias("change")
    )
    return (
        newest(by_previous_date, _FAMILY_DAY_KEYS, ["previous_date"])
        .withColumn("is_adjacent", F.col("previous_date") == previous_trading_day())
        .selectExpr(
            *_FAMILY_DAY_KEYS,
            "previous_date",
            "IF(is_adjacent, bonds, 0) AS matched_bonds",
            "IF(is_adjacent, change, NULL) AS mean_change",
        )
    )
