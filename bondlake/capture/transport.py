"""Ingest source table changes into Bronze through their topics."""

from datetime import datetime

from pyspark.sql import SparkSession

from bondlake.capture.polling import poll_tables
from bondlake.sources.lake import Lake
from bondlake.sources.source_tables import SourceStore
from bondlake.sources.topics import Topics
from bondlake.streaming.landing import land_topics


def carry_to_bronze(
    spark: SparkSession,
    store: SourceStore,
    topics: Topics,
    lake: Lake,
    state_dir: str,
    until: datetime | None = None,
) -> dict[str, int]:
    """Poll each family's table once, land all pending messages, and return captured row counts.

    Cursors and topic offsets are checkpointed in `state_dir`; the next run resumes from them.
    """
    tables = [store.table(lake.table(family)) for family in lake.families]
    row_counts = poll_tables(spark, tables, topics, f"{state_dir}/cursors", until)
    land_pending(topics, lake, state_dir)
    return row_counts


def land_pending(topics: Topics, lake: Lake, state_dir: str) -> None:
    """Write the messages published since the last checkpoint to Bronze."""
    # Messages read directly from a topic are delivered once, so no deduplication state is needed.
    land_topics(
        topics.read_stream(),
        lake.topic_roots(),
        f"{state_dir}/landing",
        redeliveries=False,
        columnar=topics.columnar,
    ).awaitTermination()
