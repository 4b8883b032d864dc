"""Helpers that prevent Spark from re-evaluating an expensive expression at each reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once.

    Use inside conditional branches and lambdas, where Spark skips subexpression elimination.
    """
    return F.transform(F.array(expr), func)[0]


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` as a top-level column that downstream filters read instead of recomputing.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference in the predicate. It does not do so through a generator.
    """
    return F.explode(F.array(expr))
