"""Streaming monitors for the topics and Bronze that write their results to tables.

Each is a streaming aggregation with fixed-size state per key. A micro-batch emits the latest
aggregates for the keys it updated, so writes are idempotent.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlake.functions.numbers import is_positive_finite
from bondlake.functions.times import (
    epoch_micros,
    floor_div,
    millis_to_date,
    month_start,
    period_start,
)
from bondlake.operators.frames import cached, shuffle_partitions
from bondlake.plans.silver import has_prices
from bondlake.quality.delivery import landed_messages
from bondlake.schema import (
    DATE,
    DOUBLE,
    FAMILY_KEY,
    LONG,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    VERSION_COLUMNS,
    struct_of,
    types_of,
)
from bondlake.sources.table import LakeTable
from bondlake.sources.topics import parse_payloads
from bondlake.streaming.runner import MicroBatchId, deduplicate_stream, start_stream

_QUALITY_STATUSES = ("unreadable", "invalid", "valid")


class HourlyQuality:
    """Counts total, unreadable, invalid and valid messages per topic and clock hour."""

    def __init__(self, spark: SparkSession, path: str):
        count_cols = [
            "message_count",
            *(f"{status}_count" for status in _QUALITY_STATUSES),
        ]
        schema = struct_of(
            topic=STRING, hour_start=TIMESTAMP, **dict.fromkeys(count_cols, LONG)
        )
        self.table = LakeTable(spark, path, schema)

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        status = (
            F.when(~F.col("readable"), "unreadable")
            .when(has_prices(), "valid")
            .otherwise("invalid")
        )
        hour = period_start(F.col("produced_at"), 3600)
        classified = parse_payloads(messages).select(
            *MESSAGE_ID, hour.alias("hour_start"), status.alias("verdict")
        )
        keys = ["topic", "hour_start"]
        counts = (
            deduplicate_stream(classified, MESSAGE_ID)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("message_count"),
                *(
                    F.count_if(F.col("verdict") == s).alias(f"{s}_count")
                    for s in _QUALITY_STATUSES
                ),
            )
        )
        return _start_upserts(counts, self.table, keys, checkpoint, interval)

    def read(self) -> DataFrame:
        return self.table.read()


class LoadBursts:
    """Detects loads and reloads by sessionizing each topic on inactivity longer than `gap`.

    A session window would process a whole topic in one task. Instead, messages are pre-aggregated
    into time buckets of length `gap`, which cannot contain a session boundary, and only the
    buckets are sessionized. The number of buckets is bounded by the time range.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=5)
    ):
        schema = struct_of(
            topic=STRING, burst_start=TIMESTAMP, burst_end=TIMESTAMP, message_count=LONG
        )
        self.table = LakeTable(spark, path, schema)
        self._gap = gap

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        bucket_start = period_start(
            F.col("produced_at"), int(self._gap.total_seconds())
        )
        buckets = (
            deduplicate_stream(messages.select(*MESSAGE_ID, "produced_at"), MESSAGE_ID)
            .groupBy("topic", bucket_start.alias("slot"))
            .agg(
                F.min("produced_at").alias("first"),
                F.max("produced_at").alias("last"),
                F.count("*").alias("messages"),
            )
        )
        return start_stream(
            buckets,
            lambda batch_df, _: self.table.replace(self._chain(batch_df)),
            checkpoint,
            interval,
            "complete",
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _chain(self, buckets: DataFrame) -> DataFrame:
        topic_window = Window.partitionBy("topic").orderBy("slot")
        idle_time = F.col("first") - F.lag("last").over(topic_window)
        return (
            buckets.withColumn("after_pause", idle_time > F.lit(self._gap))
            .withColumn("burst", F.count_if("after_pause").over(topic_window))
            .groupBy("topic", "burst")
            .agg(
                F.min("first").alias("burst_start"),
                F.max("last").alias("burst_end"),
                F.sum("messages").alias("message_count"),
            )
        )


class CorrectionAlerts:
    """Flags quotes whose max-to-min buy price ratio across versions exceeds `tolerance`."""

    def __init__(self, spark: SparkSession, path: str, tolerance: float = 1.02):
        schema = struct_of(
            family=STRING,
            tipo=STRING,
            data_vencimento=LONG,
            data_base=LONG,
            low_price=DOUBLE,
            high_price=DOUBLE,
            current_price=DOUBLE,
            record_count=LONG,
            quote_month=DATE,
        )
        self.table = LakeTable(spark, path, schema, ["quote_month"])
        self._tolerance = tolerance

    def start(
        self, records: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        price = F.col("pucompramanha")
        alerts = (
            records.filter(has_prices() & is_positive_finite(price))
            .groupBy(*FAMILY_KEY)
            .agg(
                F.min(price).alias("low_price"),
                F.max(price).alias("high_price"),
                F.max_by(price, F.struct(*VERSION_COLUMNS)).alias("current_price"),
                F.count("*").alias("record_count"),
            )
            .filter(F.col("high_price") / F.col("low_price") > self._tolerance)
            .withColumn("quote_month", month_start(millis_to_date(F.col("data_base"))))
        )
        return _start_upserts(alerts, self.table, FAMILY_KEY, checkpoint, interval)

    def read(self) -> DataFrame:
        return self.table.read().drop("quote_month")


class OverdueMessages:
    """Tracks messages with no Bronze record that landed within `max_delay` of being produced.

    A message is listed as soon as it is seen, and removed when an on-time record arrives.

    A stream-stream outer join needs a watermark and would keep every record in state. Instead,
    both streams feed one aggregation. Time is split into buckets of twice `max_delay`, so each
    record's on-time interval covers the end of one bucket and the start of the next. The state
    then only needs the bounds of these two ranges per message and bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(hours=1)
    ):
        columns = types_of(MESSAGE_SCHEMA, [*MESSAGE_ID, "produced_at"])
        self.table = LakeTable(spark, path, struct_of(**columns, month=DATE), ["month"])
        self._allowance = max_delay // timedelta(microseconds=1)

    def start(
        self,
        messages: DataFrame,
        records: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        bucket_size = 2 * self._allowance
        produced_us = epoch_micros(F.col("produced_at"))
        produced_messages = messages.filter(F.octet_length("payload") > 0).select(
            *MESSAGE_ID,
            floor_div(produced_us, bucket_size).alias("slot"),
            "produced_at",
        )
        timely_ranges = (
            landed_messages(records)
            .withColumn("opens", epoch_micros(F.col("landed_at")) - self._allowance)
            .withColumn("first_slot", floor_div(F.col("opens"), bucket_size))
            .selectExpr(
                *MESSAGE_ID,
                f"""stack(2, first_slot, opens, NULL, first_slot + 1, NULL, opens + {bucket_size})
                    AS (slot, timely_from, timely_until)""",
            )
        )
        is_timely = (produced_us >= F.col("timely_from")) | (
            produced_us <= F.col("timely_until")
        )
        statuses = (
            produced_messages.unionByName(timely_ranges, allowMissingColumns=True)
            .groupBy(*MESSAGE_ID, "slot")
            .agg(
                F.max("produced_at").alias("produced_at"),
                F.min("timely_from").alias("timely_from"),
                F.max("timely_until").alias("timely_until"),
            )
            .filter("produced_at IS NOT NULL")
            .select(
                *MESSAGE_ID,
                "produced_at",
                month_start(F.col("produced_at")).alias("month"),
                F.ifnull(~is_timely, F.lit(True)).alias("is_overdue"),
            )
        )
        return _start_upserts(
            statuses,
            self.table,
            MESSAGE_ID,
            checkpoint,
            interval,
            keep=F.col("is_overdue"),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("month")


def _start_upserts(
    aggregates: DataFrame,
    table: LakeTable,
    keys: Sequence[str],
    checkpoint: str,
    interval: str | None,
    keep: Column | None = None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        # Spark 4.1 cannot cache a batch that reports an output ordering; `coalesce` clears it.
        with cached(batch_df.coalesce(shuffle_partitions(batch_df))) as updates:
            table.upsert(updates, keys, keep)

    return start_stream(aggregates, write_batch, checkpoint, interval, "update")
