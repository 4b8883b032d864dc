"""Top-N selection per group.

Spark plans a filter on `row_number` as a group limit on both sides of the shuffle, so each task
shuffles at most N rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_rank").drop("_rank")


def newest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group by `version_cols`, treating nulls as oldest."""
    return first_per_group(df, keys, [F.desc_nulls_last(name) for name in version_cols])
