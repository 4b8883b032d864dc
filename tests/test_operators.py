import random

import pytest
from pyspark.sql import functions as F

from bondlake.operators import skew
from bondlake.operators.frames import (
    fingerprint,
    null_safe_join,
    create_local_df,
    map_concurrently,
)
from bondlake.operators.ordered import RangePartitionedGroups, OrderedGroups
from bondlake.schema import LONG, struct_of
from bondlake.settings import BROADCAST_BYTES, SHUFFLE_PARTITIONS
from tests.support import SimulatedCrash, column, crash, collect_tuples


@pytest.fixture
def lopsided(spark):
    """Return skewed data: a third of the rows have a null key, and other keys have two rows each."""
    return spark.range(90_000).selectExpr("IF(id % 3 = 0, NULL, id DIV 3) AS key", "id")


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_detects_only_dominant_key_as_hot(lopsided):
    assert (
        column(lopsided.filter(skew.detect_hot_keys(lopsided, ["key"])), "key")
        == [None] * 30_000
    )
    assert skew.detect_hot_keys(lopsided.dropna(), ["key"]) is None


def test_hot_key_threshold_depends_on_shuffle_partitions(spark, configure):
    df = spark.range(2_000_000).selectExpr("greatest(id, 40000) AS key")
    assert skew.detect_hot_keys(df, ["key"]) is None
    configure(SHUFFLE_PARTITIONS, 100)
    assert skew.detect_hot_keys(df, ["key"]) is not None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_keeps_hot_key_distributed(lopsided, configure, how):
    configure(BROADCAST_BYTES.key, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = (
        lopsided.filter("id < 45000").groupBy("key").agg(F.max("id").alias("found"))
    )
    joined_df = skew.join_lookup(lopsided, lookup_df, ["key"], how)
    assert collect_tuples(joined_df) == collect_tuples(
        null_safe_join(lopsided, lookup_df, ["key"], how)
    )
    assert (
        max_partition_size(joined_df.filter("key IS NULL"))
        <= max_partition_size(lopsided) // 3 + 1
    )


@pytest.mark.parametrize("function", ["previous", "next", "earlier_max", "running_sum"])
def test_range_partitioned_groups_match_window_functions(spark, function):
    rng = random.Random(4)
    keys = [rng.choice([None, 1, 1, rng.randrange(60)]) for _ in range(400)]
    rows = [(key, position, rng.randrange(99)) for position, key in enumerate(keys)]
    df = create_local_df(spark, rows, struct_of(key=LONG, place=LONG, value=LONG))
    window_df, range_partitioned_df = (
        getattr(groups_cls(["key"], ["place"]), function)(df, "result", F.col("value"))
        for groups_cls in (OrderedGroups, RangePartitionedGroups)
    )
    assert collect_tuples(range_partitioned_df) == collect_tuples(window_df)


def test_range_partitioning_distributes_single_group(lopsided):
    single_group_df = lopsided.filter("key IS NULL")
    running_sum_df = RangePartitionedGroups(["key"], ["id"]).running_sum(
        single_group_df, "n", F.lit(1)
    )
    assert max_partition_size(running_sum_df.filter("n > 0")) < 30_000 / 4


def test_repeat_rows_produces_exact_counts_without_skew(spark):
    counts = [(1, 0), (2, -3), (3, 1), (4, 10_000), (5, 250_001)]
    repeated_df = skew.repeat_rows(
        create_local_df(spark, counts, struct_of(id=LONG, n=LONG)), "n"
    )
    assert collect_tuples(repeated_df.groupBy("id").count()) == counts[2:]
    assert max_partition_size(repeated_df) < 100_000


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_null_position(spark):
    def compute_fingerprint(*rows):
        return (
            create_local_df(spark, rows, struct_of(a=LONG, b=LONG))
            .agg(fingerprint("ab"))
            .first()
        )

    assert compute_fingerprint((1, 2), (3, 4)) == compute_fingerprint((3, 4), (1, 2))
    assert compute_fingerprint((1, 2)) != compute_fingerprint((1, 2), (1, 2), (1, 2))
    assert compute_fingerprint((1, None)) != compute_fingerprint((None, 1))


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(SimulatedCrash):
        map_concurrently(spark, [0, 1], lambda item: item or crash())
