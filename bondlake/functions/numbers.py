"""Predicates for doubles, and a deterministic mean that is independent of row order."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMALS = 6
_MILLION = 10**_DECIMALS
_BILLION = 10**9
# The sum of ten trillion values below this limit fits Spark's maximum decimal precision of 38.
_DECIMAL_RANGE = 1e25


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_positive_finite(value: Column) -> Column:
    """Check that a value is positive and finite, as required for a valid price."""
    return (value > 0) & (value < math.inf)


def round_half_up(value: Column, places: int) -> Column:
    """Round `value` to six decimals and then to `places`, with ties away from zero."""
    return F.round(F.round(value, _DECIMALS), places)


@dataclass(frozen=True)
class ExactMean:
    """Deterministic mean of a column's values at six decimals, rounded half up to `places`.

    Floating-point sums depend on partitioning, which can change a rounded mean between runs.
    Instead, each value is split into groups of up to nine digits that are summed as integers, and
    the total is divided using decimal arithmetic.

    NaN, infinities and magnitudes of 1e25 or more, where adjacent doubles are billions apart, do not
    fit a decimal sum. They are summed in a separate overflow term, `beyond`, and propagate to the mean.

    Every term is additive, so partial aggregates can be stored and merged later.
    """

    column: str
    places: int

    @property
    def names(self) -> tuple[str, ...]:
        """Names of the sum columns. All but the last hold integers."""
        terms = ("count", "micros", "units", "billions", "quintillions", "beyond")
        return tuple(f"{self.column}_{term}" for term in terms)

    @property
    def count(self) -> str:
        return self.names[0]

    @property
    def beyond(self) -> str:
        return self.names[-1]

    def terms(self) -> dict[str, Column]:
        """Return the per-row contribution to each sum, keyed by column name."""
        value = F.col(self.column)
        in_decimal_range = F.abs(value) < _DECIMAL_RANGE
        decimal_value = F.when(
            in_decimal_range, value.cast(f"decimal(31, {_DECIMALS})")
        )
        # Decimal arithmetic is slow, so use doubles for typical values, where the sum is identical.
        use_fast_path = (F.abs(value) < _BILLION) & (
            F.rint(value * _MILLION) / _MILLION == value
        )

        def build_digit_group(fast_path: Column | int, fallback: Column) -> Column:
            return F.when(use_fast_path, F.lit(fast_path).cast("long")).otherwise(
                fallback.cast("long")
            )

        terms = (
            value.isNotNull().cast("long"),
            build_digit_group(
                F.rint((value - F.rint(value)) * _MILLION), decimal_value % 1 * _MILLION
            ),
            build_digit_group(F.rint(value), decimal_value % _BILLION),
            build_digit_group(
                0, F.call_function("div", decimal_value, F.lit(_BILLION)) % _BILLION
            ),
            build_digit_group(
                0, F.call_function("div", decimal_value, F.lit(_BILLION**2))
            ),
            F.when(~in_decimal_range, value),
        )
        return dict(zip(self.names, terms))

    def sums(self) -> list[Column]:
        """Return the aggregate expressions required by `value`."""
        return [F.sum(term).alias(name) for name, term in self.terms().items()]

    def value(self) -> Column:
        """Compute the mean from the sum columns, or null if all input values were null."""
        count, micros, units, billions, quintillions, overflow = self.names
        scale = 10**self.places
        integer_sum = f"""CAST({quintillions} AS DECIMAL(19)) * {_BILLION**2}
                    + CAST({billions} AS DECIMAL(19)) * {_BILLION} + {units}"""
        approx_sum = (
            f"({quintillions} * 1e18 + {billions} * 1e9 + {units} + {micros} / 1e6)"
        )
        sign = f"IF({approx_sum} < 0, -1, 1)"
        # Divide the integer part first. The remainder is less than two units per row in magnitude,
        # so adding two makes it positive and DIV acts as floor division.
        quotient = f"CAST((whole - whole % {count}) / {count} AS DECIMAL(26))"
        remainder = f"(whole % {count} * {_MILLION} + {micros})"
        divisor = f"(CAST({count} AS DECIMAL(19)) * {_MILLION // scale})"
        scaled_fraction = f"((2 * {sign} * {remainder} + {4 * scale + 1} * {divisor}) DIV (2 * {divisor}) - {2 * scale})"
        mean = f"double({quotient} + {sign} * {scaled_fraction} * 1e-{self.places}BD)"
        return F.expr(f"""
            CASE
              WHEN {overflow} <> 0 THEN ({overflow} + coalesce({approx_sum}, 0)) / {count}
              WHEN {count} > 0 THEN coalesce(transform(array({integer_sum}), whole -> {mean})[0], 0)
            END""")
