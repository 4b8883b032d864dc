"""Window functions over ordered groups, including groups too large for a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bondlake.operators.frames import shuffle_partitions
from bondlake.operators.skew import join_lookup, route_hot_keys
from bondlake.scratch import checkpoint, materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Window functions for uniquely ordered groups that each fit in a single task."""

    keys: Sequence[str]
    order: Sequence[str]

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's `value` as column `name`."""
        return df.withColumn(name, F.lag(value).over(self._window()))

    def next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's `value` as column `name`."""
        return df.withColumn(name, F.lead(value).over(self._window()))

    def earlier_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum `value` over all preceding rows as column `name`."""
        return df.withColumn(name, F.max(value).over(_preceding_rows(self._window())))

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the inclusive running sum as `name` and the group total as `<name>_total`."""
        running_window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        full_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.withColumns(
            {
                name: F.sum(value).over(running_window),
                f"{name}_total": F.sum(value).over(full_window),
            }
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)


class RangePartitionedGroups(OrderedGroups):
    """An `OrderedGroups` implementation for groups of any size.

    Rows are split into range partitions of similar size. One window runs within each partition,
    and a second, over per-partition aggregates, adds the contribution of the other partitions.
    """

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        sortable_value = F.struct(*self.order, value.alias("_value"))
        return self.earlier_max(df, name, sortable_value).withColumn(
            name, F.col(name)["_value"]
        )

    def next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        sortable_value = F.struct(*self.order, value.alias("_value"))
        scanned_df = self._scan(df, F.min, sortable_value, backwards=True)
        return scanned_df.select(
            *df.columns, F.least("_inside", "_outside")["_value"].alias(name)
        )

    def earlier_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        scanned_df = self._scan(df, F.max, value)
        return scanned_df.select(
            *df.columns, F.greatest("_inside", "_outside").alias(name)
        )

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        return self._scan(df, F.sum, value).select(
            *df.columns,
            (F.zeroifnull("_outside") + F.zeroifnull("_inside") + value).alias(name),
            F.col("_whole").alias(f"{name}_total"),
        )

    def _scan(
        self, df: DataFrame, agg_func: Callable, value: Column, backwards: bool = False
    ) -> DataFrame:
        """Compute an exclusive prefix scan of `value` across range partitions.

        Adds aggregates over the preceding rows in the same partition (`_inside`), the preceding
        partitions (`_outside`) and the entire group (`_whole`).
        """
        order = [F.desc(name) if backwards else F.asc(name) for name in self.order]
        range_key = ["_range", *self.keys]
        num_partitions = shuffle_partitions(df)
        partitioned_df = df.withColumn("_term", value).repartitionByRange(
            num_partitions, *self.keys, *order
        )
        # Range boundaries are sampled, so both passes must read the same materialized copy.
        partitioned_df = materialize(
            partitioned_df.withColumn("_range", F.spark_partition_id()), "ranges"
        )

        group_window = Window.partitionBy(*self.keys)
        partials_df = partitioned_df.groupBy(*range_key).agg(
            agg_func("_term").alias("_summary")
        )
        prefixes_df = partials_df.select(
            *range_key,
            agg_func("_summary")
            .over(_preceding_rows(group_window.orderBy("_range")))
            .alias("_outside"),
            agg_func("_summary").over(group_window).alias("_whole"),
        )
        local_prefix = agg_func("_term").over(
            _preceding_rows(Window.partitionBy(*range_key).orderBy(*order))
        )
        scanned_df = partitioned_df.repartitionById(
            num_partitions, "_range"
        ).withColumn("_inside", local_prefix)
        return join_lookup(scanned_df, prefixes_df, range_key)


def apply_group_windows(
    df: DataFrame,
    groups: OrderedGroups,
    is_hot: Column | None,
    transform: Callable[[DataFrame, OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply `transform` with range partitioning for hot keys, single-shuffle windows otherwise."""
    return route_hot_keys(
        df,
        is_hot,
        lambda regular_df: transform(regular_df.repartition(*groups.keys), groups),
        lambda hot_df: transform(
            hot_df, RangePartitionedGroups(groups.keys, groups.order)
        ),
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based global row number as column `name`, avoiding a single-partition window."""
    sorted_df = df.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    sorted_df = checkpoint(sorted_df.withColumn("_range", F.spark_partition_id()))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(name), F.count("*")).collect()
    )
    offsets, rows_before = {-1: 0}, 0
    for partition_id, first_id, count in partition_stats:
        offsets[partition_id], rows_before = (
            rows_before + 1 - first_id,
            rows_before + count,
        )
    offset = F.expr(
        f"map({', '.join(f'{partition_id}, {delta}L' for partition_id, delta in offsets.items())})[_range]"
    )
    return sorted_df.withColumn(name, F.col(name) + offset).drop("_range")


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
