"""Timestamp-based change capture between loads: each poll publishes all rows after the cursor.

It cannot detect deletes, rows with null timestamps or updates that leave the timestamp unchanged;
the audits in `bondlake.quality.reconcile` find those. To poll during a load, see `continuous`.
"""

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.capture.cursors import CursorLog, CapturePosition, is_after_cursor
from bondlake.functions.json_text import decode_trusted_record, encode_record
from bondlake.functions.times import epoch_millis, timestamp
from bondlake.operators.frames import map_concurrently
from bondlake.schema import SOURCE_SCHEMA, TIME_COLUMNS
from bondlake.scratch import unique_name
from bondlake.sources.lake import Lake, union_families, topic_of_table
from bondlake.sources.source_tables import SourceStore, SourceTable
from bondlake.sources.topics import Topics

log = logging.getLogger(__name__)


def to_records(source_df: DataFrame) -> DataFrame:
    """Convert the three time columns of the source rows to UTC epoch milliseconds."""
    return source_df.withColumns(
        {name: epoch_millis(F.col(name)) for name in TIME_COLUMNS}
    )


def read_source_records(
    spark: SparkSession, store: SourceStore, lake: Lake
) -> DataFrame:
    """Read and union the lake's source tables as records with a `family` column."""
    dfs_by_family = {family: store.read(lake.table(family)) for family in lake.families}
    return to_records(
        union_families(spark, dfs_by_family, SOURCE_SCHEMA, dfs_by_family.get)
    )


def publish_rows(
    df: DataFrame, table: SourceTable, topics: Topics, publication_id: str
) -> None:
    """Publish each source row to its table's topic as a flat JSON message."""
    messages_df = to_records(df).select(encode_record().alias("payload"))
    topics.publish(topic_of_table(table.name), messages_df, publication_id)


def read_published_records(topics: Topics) -> DataFrame:
    """Read all published messages and decode the nine record fields from each payload."""
    messages_df = topics.read().withColumn(
        "record", decode_trusted_record(F.col("payload"))
    )
    return messages_df.select("topic", "payload", "record.*")


def poll(
    table: SourceTable,
    topics: Topics,
    cursor_log: CursorLog,
    until: datetime | None = None,
) -> int:
    """Publish rows updated after the cursor and no later than `until`, and return the row count.

    The range is saved before publishing and the cursor advances only afterwards, so an interrupted
    poll is completed by the next one. An idle poll writes nothing.
    """
    source_df = table.read_since(cursor_log.position.cursor)
    if cursor_log.position.publication:
        _publish_range(source_df, table, topics, cursor_log)

    changed_df = source_df.filter(is_after_cursor(cursor_log.position.cursor))
    if until is not None:
        changed_df = changed_df.filter(F.col("dt_update") <= timestamp(until))
    count, max_timestamp = changed_df.agg(F.count("*"), F.max("dt_update")).first()
    if count:
        cursor_log.save(
            CapturePosition(
                cursor_log.position.cursor, max_timestamp, unique_name("poll")
            )
        )
        _publish_range(source_df, table, topics, cursor_log)
        log.info("Captured %d rows of %s, up to %s", count, table.name, max_timestamp)
    return count


def poll_tables(
    spark: SparkSession,
    tables: Iterable[SourceTable],
    topics: Topics,
    cursor_dir: str,
    until: datetime | None = None,
) -> dict[str, int]:
    """Poll every table once, and return the number of messages per table."""
    counts = map_concurrently(
        spark,
        tables,
        lambda table: poll(
            table, topics, CursorLog(spark, cursor_dir, table.name), until
        ),
    )
    return {table.name: count for table, count in counts.items()}


def _publish_range(
    df: DataFrame, table: SourceTable, topics: Topics, cursor_log: CursorLog
) -> None:
    position = cursor_log.position
    in_range = is_after_cursor(position.cursor) & (
        F.col("dt_update") <= timestamp(position.target)
    )
    publish_rows(df.filter(in_range), table, topics, position.publication)
    cursor_log.save(CapturePosition(cursor=position.target))
