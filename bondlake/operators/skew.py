"""Skew-tolerant aggregations and joins.

Hot keys are detected by sampling and processed separately. Sampling only affects the execution
path: both paths process all of their rows and produce the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bondlake.operators.frames import null_safe_join, shuffle_partitions
from bondlake.scratch import checkpoint
from bondlake.settings import BROADCAST_BYTES, HOT_KEY_PERCENT, HOT_KEY_ROWS

_MIN_HOT_KEY_SAMPLES = 100
# Any key beyond this limit accounts for less than one row in ten thousand.
_MAX_HOT_KEYS = 10_000
_REPEATS_PER_CHUNK = 10_000


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys that would cause straggler tasks, or None if none would.

    A hot key has a high row count, both in absolute terms and relative to the average shuffle
    partition.
    """
    min_rows = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _MIN_HOT_KEY_SAMPLES / min_rows)
    key_hash = F.xxhash64(*keys)
    sample_df = df.sample(fraction=fraction, seed=1).select(key_hash.alias("hash"))
    candidates_df = (
        sample_df.rollup("hash").count().filter(F.col("count") >= min_rows * fraction)
    )
    counts = dict(candidates_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))

    sample_size = counts.pop(None, 0)
    threshold = (
        sample_size / shuffle_partitions(df) * HOT_KEY_PERCENT.of(df.sparkSession) / 100
    )
    hot_hashes = [value for value, count in counts.items() if count >= threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def route_hot_keys(
    df: DataFrame,
    is_hot: Column | None,
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform_hot` to any hot-key rows and `transform_regular` to the rest."""
    if is_hot is None:
        return transform_regular(df)
    return transform_regular(df.filter(~is_hot)).unionByName(
        transform_hot(df.filter(is_hot))
    )


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a chain of aggregations that each group by at least `keys`.

    Regular keys are shuffled once for the whole chain. Hot keys are shuffled at every step, so
    that each step applies map-side aggregation before its shuffle.
    """
    return route_hot_keys(
        df,
        detect_hot_keys(df, keys),
        lambda regular_df: transform(regular_df.repartition(*keys)),
        transform,
    )


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a large `lookup_df` whose join keys are unique and of matching types.

    Hot-key rows are not shuffled. Their lookup rows are broadcast instead, which is safe because
    the number of hot keys is bounded and each has at most one lookup row.
    """
    is_hot = detect_hot_keys(df, keys)
    return route_hot_keys(
        df,
        is_hot,
        lambda regular_df: null_safe_join(regular_df, lookup_df, keys, how),
        lambda hot_df: null_safe_join(
            hot_df, F.broadcast(lookup_df.filter(is_hot)), keys, how
        ),
    )


class Lookup:
    """A lookup table with at most one row per key. Usually small, but any size is supported.

    The table is checkpointed and sized once. It is broadcast if within the broadcast threshold,
    and joined with `join_skewed` otherwise. Its JSON size is a conservative estimate of its size
    in memory. Additional `metrics` (named aggregates) are collected in the same pass.
    """

    def __init__(self, table: DataFrame, *metrics: Column):
        observation = Observation()
        size_bytes = F.expr(
            "zeroifnull(sum(octet_length(to_json(struct(*))))) AS bytes"
        )
        self.table = checkpoint(
            table.hint("rebalance").observe(observation, size_bytes, *metrics)
        )
        self.measured = observation.get
        self.is_small = self.measured["bytes"] <= BROADCAST_BYTES.of(table.sparkSession)

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), keys, how)
        return join_skewed(df, self.table, keys, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` through a single-use `Lookup`."""
    return Lookup(lookup_df).join(df, keys, how)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its `count_col` value, distributing large counts across tasks."""
    count = F.col(count_col)
    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(_REPEATS_PER_CHUNK))
    chunks_df = df.filter(count > 0).withColumn("_start", F.explode(chunk_starts))
    partitioned_df = chunks_df.repartition(shuffle_partitions(df), *chunks_df.columns)
    copy_ids = F.sequence(
        F.lit(1), F.least(count - F.col("_start"), F.lit(_REPEATS_PER_CHUNK))
    )
    return partitioned_df.withColumn("_copy", F.explode(copy_ids)).drop(
        count_col, "_start", "_copy"
    )
