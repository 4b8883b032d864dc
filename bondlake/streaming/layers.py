"""Streams that incrementally update Silver and Gold.

The stored layers serve as the streaming state: each micro-batch is merged into them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlake.operators.frames import cached
from bondlake.plans.incremental import GoldStore, SilverStore
from bondlake.plans.silver import has_prices
from bondlake.schema import FIELDS, MESSAGE_ID
from bondlake.sources.storage import quarantine
from bondlake.sources.topics import parse_payloads
from bondlake.streaming.runner import MicroBatchId, start_stream


def open_topic_silver(spark: SparkSession, path: str) -> SilverStore:
    """Open a topic-fed Silver store that breaks timestamp ties by partition and offset."""
    return SilverStore(
        spark, path, owner="topic", tie_breakers=["topic_partition", "msg_offset"]
    )


def maintain_silver(
    messages: DataFrame,
    silver: SilverStore,
    quarantine_folder: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert raw messages into Silver, quarantining unreadable and invalid ones.

    `silver` is a store returned by `open_topic_silver`.
    """
    rejection_reason = F.when(~F.col("readable"), "unreadable").when(
        ~has_prices(), "invalid"
    )
    parsed = (
        parse_payloads(messages)
        .withColumn("fault", rejection_reason)
        .selectExpr(
            *MESSAGE_ID, *FIELDS, "fault", "IF(fault IS NULL, NULL, payload) AS payload"
        )
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        with cached(batch_df):
            rejected = batch_df.filter("fault IS NOT NULL").select(
                *MESSAGE_ID, "fault", "payload"
            )
            quarantine(rejected.distinct(), quarantine_folder, str(batch))
            silver.merge(batch_df, batch.stream, batch.number)

    return start_stream(parsed, write_batch, checkpoint, interval)


def maintain_gold(
    records: DataFrame,
    silver: SilverStore,
    gold: GoldStore,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge Bronze records into Silver and refresh Gold for the affected bond names."""

    def write_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        silver.merge(batch_df, batch.stream, batch.number)
        gold.refresh()

    valid_records = records.filter(has_prices()).select("seq", "family", *FIELDS)
    return start_stream(valid_records, write_batch, checkpoint, interval)
