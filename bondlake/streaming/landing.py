"""Append-only streams that land raw messages in Bronze and forward deduplicated, typed changes."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlake.functions.csv_text import to_single_line
from bondlake.operators.frames import cached, map_concurrently
from bondlake.schema import (
    MESSAGE_ID,
    NUMERIC_COLUMNS,
    RECORD_SCHEMA,
    STRING,
    struct_of,
    types_of,
)
from bondlake.sources.lake import bronze_folder
from bondlake.sources.storage import Folder
from bondlake.sources.topics import parse_payloads
from bondlake.streaming.runner import MicroBatchId, deduplicate_stream, start_stream

CHANGE_SCHEMA = struct_of(topic=STRING, **types_of(RECORD_SCHEMA))


def land_topics(
    messages: DataFrame,
    roots: str | Mapping[str, str],
    checkpoint: str,
    *,
    max_records_per_file: int = 1_000_000,
    redeliveries: bool = True,
    columnar: bool = False,
    interval: str | None = None,
    after_batch: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Append each raw message as one line to its topic's Bronze folder, exactly once.

    `roots` is the lake root, or a mapping from each topic to ingest to its root. Empty payloads
    are skipped. A source without `redeliveries` needs no deduplication state. If it is also
    `columnar`, each topic is read directly from the source and batches are not cached. A batch
    is complete only once `after_batch` returns.

    Each micro-batch is published atomically as a subfolder. Unlike Spark's file sink, this does
    not require readers to consult a metadata log, so backfills can share the topic's folder.
    """
    stream_df = messages.filter(F.octet_length("payload") > 0).select(
        *MESSAGE_ID, "payload"
    )
    if not isinstance(roots, str):
        stream_df = stream_df.filter(F.col("topic").isin(list(roots)))
    if redeliveries:
        stream_df = deduplicate_stream(stream_df, MESSAGE_ID)

    def write_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        def write_topic(topic: str) -> None:
            root = roots if isinstance(roots, str) else roots[topic]
            lines = batch_df.filter(F.col("topic") == topic).select(
                to_single_line(F.col("payload"))
            )
            writer = lines.write.option("maxRecordsPerFile", max_records_per_file)
            Folder(batch_df.sparkSession, bronze_folder(root, topic)).publish(
                str(batch), writer.text
            )

        with nullcontext() if columnar and not redeliveries else cached(batch_df):
            topics = [
                row.topic for row in batch_df.select("topic").distinct().collect()
            ]
            map_concurrently(batch_df.sparkSession, topics, write_topic)
        if after_batch:
            after_batch()

    return start_stream(
        stream_df.select("topic", "payload"), write_batch, checkpoint, interval
    )


def forward_distinct_records(
    messages: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate readable records and append each first occurrence to `folder` as Parquet.

    Parsed values are compared, not raw text. Records that differ only in timestamp are all kept.
    """
    records = (
        parse_payloads(messages)
        .filter("readable")
        .select(*CHANGE_SCHEMA.names)
        # State keys are compared bitwise; adding zero normalizes -0.0 to 0.0.
        .withColumns({name: F.col(name) + 0.0 for name in NUMERIC_COLUMNS})
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatchId) -> None:
        with cached(batch_df):
            # The count also evaluates a replayed batch whose folder exists, so its state is saved.
            if batch_df.count():
                Folder(batch_df.sparkSession, folder).publish(
                    str(batch), batch_df.write.parquet
                )

    return start_stream(
        deduplicate_stream(records, records.columns), write_batch, checkpoint, interval
    )
