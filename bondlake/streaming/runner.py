"""Shared helpers for starting streaming queries and deduplicating streams."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bondlake.settings import STREAM_START_LOCK, defaults, overridden

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changes instead of a full state store snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking this metric adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatchId:
    """Identifies a micro-batch. A batch replayed after a restart keeps the same ID."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"batch-{self.stream}-{self.number:010d}"


def start_stream(
    stream: DataFrame,
    write_fn: Callable[[DataFrame, MicroBatchId], None],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_fn`, which must be idempotent.

    With a trigger `interval` such as "10 seconds", the query runs until stopped. Without one, it
    processes all available data and terminates.

    State grows unbounded without a watermark, so it is stored on disk in RocksDB unless the
    session configures another state store provider.
    """
    spark = stream.sparkSession
    aqe_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful queries disable AQE. The streaming plan is fixed by now, so restore the setting.
        with overridden(batch_df.sparkSession, aqe_settings):
            write_fn(batch_df, MicroBatchId(stream_id, batch_id))

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with STREAM_START_LOCK, defaults(spark, _ROCKSDB_STATE_SETTINGS):
        return writer.start()


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late a duplicate arrives.

    Streaming `dropDuplicates` has no map-side aggregation, so all duplicates of a key would be
    shuffled to one task. Each Arrow batch is deduplicated first, which no built-in operator can do.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
