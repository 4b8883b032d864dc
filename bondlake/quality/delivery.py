"""Audit the completeness, latency and ordering of message delivery to Bronze."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlake.functions.times import epoch_millis
from bondlake.operators.ordered import (
    RangePartitionedGroups,
    OrderedGroups,
    apply_group_windows,
)
from bondlake.operators.skew import detect_hot_keys, join_lookup
from bondlake.schema import FAMILY_KEY
from bondlake.sources.lake import topic_of_family

_TOPIC_PARTITION_KEY = ("topic", "topic_partition")
_BLOCK_BITS = 16


def landed_messages(records: DataFrame) -> DataFrame:
    """Return the Bronze records ingested from messages, with a `topic` column added."""
    topic_records = records.filter(
        "topic_partition IS NOT NULL AND msg_offset IS NOT NULL"
    )
    return topic_records.withColumn("topic", topic_of_family(F.col("family")))


def landing_audit(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Count landed, skipped and pending messages per topic partition.

    A missing message counts as skipped if a later one in its partition has landed. Offsets are
    compared as 64-bit masks, which shrinks the shuffle by up to 64x and deduplicates redeliveries.
    """
    landed = landed_messages(records)
    word = "msg_offset >> 6"
    bit = "1L << int(msg_offset & 63)"
    masks = (
        messages.selectExpr(
            *_TOPIC_PARTITION_KEY, f"{word} AS word", f"{bit} AS sent", "msg_offset"
        )
        .unionByName(
            landed.selectExpr(
                *_TOPIC_PARTITION_KEY, f"{word} AS word", f"{bit} AS landed"
            ),
            allowMissingColumns=True,
        )
        .groupBy(*_TOPIC_PARTITION_KEY, "word")
        .agg(
            F.bit_or("sent").alias("sent"),
            F.zeroifnull(F.bit_or("landed")).alias("landed"),
            F.max("msg_offset").alias("end_offset"),
        )
        .filter("sent IS NOT NULL")
    )
    max_offsets = landed.groupBy(*_TOPIC_PARTITION_KEY).agg(
        F.max("msg_offset").alias("landed_offset")
    )
    earlier_offsets_mask = F.expr("""
        CASE WHEN word < landed_offset >> 6 THEN -1L
             WHEN word = landed_offset >> 6 THEN ~(-1L << int(landed_offset & 63))
             ELSE 0L END""")

    def count_messages(mask: str) -> Column:
        return F.sum(F.bit_count(F.expr(mask)))

    return (
        join_lookup(masks, max_offsets, _TOPIC_PARTITION_KEY, "left")
        .withColumn("passed", earlier_offsets_mask)
        .groupBy(*_TOPIC_PARTITION_KEY)
        .agg(
            count_messages("sent").alias("message_count"),
            F.max("end_offset").alias("end_offset"),
            F.max("landed_offset").alias("landed_offset"),
            count_messages("sent & landed").alias("landed_count"),
            count_messages("sent & ~landed & passed").alias("skipped_count"),
            count_messages("sent & ~landed & ~passed").alias("pending_count"),
        )
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the messages of each topic partition.

    A partition is too large to sort in one task, so gaps are found within blocks of 65,536
    offsets, and between blocks using only their first and last offsets.
    """
    blocks = messages.groupBy(
        *_TOPIC_PARTITION_KEY, F.shiftright("msg_offset", _BLOCK_BITS).alias("block")
    )
    adjacent_offsets = F.arrays_zip(
        F.col("offsets").alias("before"),
        F.slice("offsets", 2, 2**_BLOCK_BITS).alias("after"),
    )
    within_blocks = blocks.agg(
        F.sort_array(F.collect_set("msg_offset")).alias("offsets")
    ).select(*_TOPIC_PARTITION_KEY, F.inline(adjacent_offsets))
    window = Window.partitionBy(*_TOPIC_PARTITION_KEY).orderBy("block")
    bounds = blocks.agg(
        F.min("msg_offset").alias("after"), F.max("msg_offset").alias("last")
    )
    between_blocks = bounds.select(
        *_TOPIC_PARTITION_KEY, F.lag("last").over(window).alias("before"), "after"
    )
    return (
        within_blocks.unionByName(between_blocks)
        .filter("after - before > 1")
        .selectExpr(
            *_TOPIC_PARTITION_KEY,
            "before + 1 AS gap_start",
            "after - 1 AS gap_end",
            "after - before - 1 AS missing_count",
        )
    )


def landing_lateness(records: DataFrame) -> DataFrame:
    """Compute exact quantiles of the lag from update to landing, per family and landing date.

    `out_of_order` counts the records that landed after a newer version of their quote.
    """
    arrival_order = ["landed_at", "dt_update", "seq"]
    timestamped = records.filter("dt_update IS NOT NULL").select(
        *FAMILY_KEY, *arrival_order
    )
    # Records that land together are sorted by update timestamp, so they are never out of order
    # relative to each other.
    with_previous_max = apply_group_windows(
        timestamped,
        OrderedGroups(FAMILY_KEY, arrival_order),
        detect_hot_keys(timestamped, FAMILY_KEY),
        lambda df, groups: groups.earlier_max(df, "newest_before", F.col("dt_update")),
    )
    group_keys = ["family", "landing_date"]
    lag_counts = with_previous_max.groupBy(
        "family",
        F.col("landed_at").cast("date").alias("landing_date"),
        (epoch_millis(F.col("landed_at")) - F.col("dt_update")).alias("lag"),
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("newest_before") > F.col("dt_update")).alias("overtaken"),
    )
    cumulative_counts = RangePartitionedGroups(group_keys, ["lag"]).running_sum(
        lag_counts, "reached", F.col("records")
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.expr(f"reached * 100 >= reached_total * {percent}"), F.col("lag"))
        )

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("records").alias("record_count"),
        lag_percentile(50).alias("median_lag_ms"),
        lag_percentile(95).alias("p95_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
        F.sum("overtaken").alias("out_of_order"),
    )
