"""Price-implied yield and duration for fixed-rate bonds."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.analytics.daily import (
    DAYS_PER_YEAR,
    filter_valid_prices,
    filter_before_maturity,
)
from bondlake.functions.binding import bind

FACE_VALUE = 1000.0
COUPON = 50.0
COUPON_DAYS = 182
YIELD_RANGE = (0.1, 200.0)

_PERIOD_YEARS = COUPON_DAYS / DAYS_PER_YEAR
_MAX_STEPS = 30
_MIN_STEP = 1e-14
_TOLERANCE = 1e-10


def implied_yields(quotes: DataFrame) -> DataFrame:
    """Solve for each fixed-rate quote's annual yield (in percent) and Macaulay duration.

    Bonds with `cupom` in their name also pay coupons, scheduled backwards from maturity. Both
    results are null if the yield is outside `YIELD_RANGE`.
    """
    min_rate, max_rate = (math.log1p(percent / 100) for percent in YIELD_RANGE)
    bonds = filter_before_maturity(
        filter_valid_prices(quotes.filter(F.col("family") == "pre"))
    ).withColumns(
        {
            "years": F.col("days_left") / DAYS_PER_YEAR,
            "coupons": F.ceil(F.col("days_left") / COUPON_DAYS),
            "log_price": F.log("price"),
        }
    )
    has_coupons = F.col("tipo").rlike("(?i)cupom")
    zero_coupon_rate = (math.log(FACE_VALUE) - F.col("log_price")) / F.col("years")
    solution = F.when(
        has_coupons, _solve_continuous_rate(min_rate, max_rate)
    ).otherwise(_build_solver_state(zero_coupon_rate, F.col("years"), step=F.lit(0.0)))
    rate = F.col("solution.rate")
    is_in_range = rate.between(min_rate, max_rate)
    return bonds.withColumn("solution", solution).select(
        "tipo",
        "data_vencimento",
        "data_base",
        "price",
        "compramanha",
        F.when(is_in_range, 100 * F.expm1(rate)).alias("implied_yield"),
        F.when(is_in_range, F.col("solution.duration")).alias("duration_years"),
    )


def _solve_continuous_rate(min_rate: float, max_rate: float) -> Column:
    """Solve for a coupon bond's continuously compounded rate using Newton's method.

    The log price is convex in the rate and its slope is the negative duration, so iterates rise
    from `min_rate` to the root without overshooting. Iteration stops when the step is negligible,
    the step is negative or the rate exceeds `max_rate`; the last two leave the rate out of range.
    """

    def apply_newton_step(rate: Column) -> Column:
        def update_rate(valuation: Column) -> Column:
            step = (F.log(valuation["value"]) - F.col("log_price")) / valuation[
                "duration"
            ]
            return _build_solver_state(rate + step, valuation["duration"], step)

        return bind(_price_coupon_bond(rate), update_rate)

    def should_continue(state: Column, min_step: float) -> Column:
        return (state["step"] > min_step) & (state["rate"] <= max_rate)

    def iterate(state: Column, _: Column) -> Column:
        next_state = apply_newton_step(state["rate"])
        return F.when(should_continue(state, _MIN_STEP), next_state).otherwise(state)

    def check_convergence(state: Column) -> Column:
        convergence_error = F.raise_error(
            f"A yield has not converged in {_MAX_STEPS} steps"
        )
        return F.when(should_continue(state, _TOLERANCE), convergence_error).otherwise(
            state
        )

    initial_state = _build_solver_state(
        F.lit(min_rate), F.col("years"), step=F.lit(math.inf)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_STEPS)),
        initial_state,
        iterate,
        check_convergence,
    )


def _build_solver_state(rate: Column, duration: Column, step: Column) -> Column:
    return F.struct(rate.alias("rate"), duration.alias("duration"), step.alias("step"))


def _price_coupon_bond(rate: Column) -> Column:
    """Compute a coupon bond's present `value` and `duration` at a continuously compounded rate.

    Coupons are summed as a geometric series, so the cost is independent of the coupon count.
    """
    years = F.col("years")
    coupon_count = F.col("coupons")
    terms = F.array(
        COUPON * F.exp(-rate * (years - (coupon_count - 1) * _PERIOD_YEARS)),
        FACE_VALUE * F.exp(-rate * years),
        -F.expm1(-rate * _PERIOD_YEARS),
        -F.expm1(-rate * _PERIOD_YEARS * coupon_count),
    )

    def compute_valuation(values: Column) -> Column:
        first_coupon_pv, principal_pv, period_discount, total_discount = (
            values[i] for i in range(4)
        )
        coupons_pv = first_coupon_pv * total_discount / period_discount
        coupon_duration_offset = _PERIOD_YEARS * (
            coupon_count / total_discount - 1 / period_discount
        )
        duration = years - coupon_duration_offset * coupons_pv / (
            coupons_pv + principal_pv
        )
        return F.struct(
            (coupons_pv + principal_pv).alias("value"), duration.alias("duration")
        )

    return bind(terms, compute_valuation)
