"""Export a snapshot of a live pipeline for audits, analytics and dry runs."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.capture.cursors import CursorLog
from bondlake.functions.times import utc_now
from bondlake.operators.frames import create_local_df
from bondlake.schema import LONG, NUMERIC_COLUMNS, TABLE_PREFIX
from bondlake.sources.deliveries import NoReadableSourceError, open_deliveries
from bondlake.sources.lake import Lake, read_records, topic_of_table
from bondlake.sources.snapshot import EXTRACT_SCHEMAS
from bondlake.sources.source_tables import SourceStore
from bondlake.sources.topics import Topics

log = logging.getLogger(__name__)


def write_snapshot(
    spark: SparkSession,
    locations: Sequence[str],
    store: SourceStore,
    topics: Topics,
    lake: Lake,
    state_folder: str,
    output_folder: str,
) -> None:
    """Write an extract of every stage to a new folder, under the default table and topic names.

    Downstream stages are read first, so that no extract is ahead of its upstream stage.
    """

    def write_extract(name: str, df: DataFrame, mode: str = "errorifexists") -> None:
        df.to(EXTRACT_SCHEMAS[name]).write.parquet(
            f"{output_folder}/{name}.parquet", mode
        )

    tables = {family: TABLE_PREFIX + family for family in lake.families}
    write_extract("bronze_quotes", _numbered(read_records(spark, lake)))

    topic_mapping = {
        lake.topic(family): topic_of_table(table) for family, table in tables.items()
    }
    messages_df = topics.read().filter(F.col("topic").isin(list(topic_mapping)))
    write_extract(
        "topic_messages", messages_df.replace(topic_mapping, subset=["topic"])
    )

    cursors = []
    for index, (family, table) in enumerate(tables.items()):
        position = CursorLog(
            spark, f"{state_folder}/cursors", lake.table(family)
        ).position
        cursors.append((index, table, utc_now(), position.cursor))
        write_extract(table, store.read(lake.table(family)))
    write_extract(
        "capture_cursors",
        create_local_df(spark, cursors, EXTRACT_SCHEMAS["capture_cursors"]),
    )

    for name in ("source_inserts", "csv_files", "csv_lines"):
        write_extract(name, create_local_df(spark, [], EXTRACT_SCHEMAS[name]))
    for preference, location in enumerate(locations, 1):
        try:
            with open_deliveries(spark, [location]) as lines:
                archive_df = _with_archive_columns(lines, preference)
                write_extract("csv_lines", archive_df, "append")
                write_extract("csv_files", archive_df.filter("line_no = 1"), "append")
        except NoReadableSourceError as error:
            log.warning("%s", error)


def _numbered(records: DataFrame) -> DataFrame:
    """Assign each record a unique `seq` consistent with Silver's tie-breaking order.

    Including `file` in the sort key distributes heavily duplicated records across tasks. Topic
    partition and offset are null because raw lines carry no message metadata.
    """
    null_long = F.lit(None).cast(LONG)
    return records.orderBy("seq", *NUMERIC_COLUMNS, "file").withColumns(
        {
            "seq": F.monotonically_increasing_id(),
            "topic_partition": null_long,
            "msg_offset": null_long,
        }
    )


def _with_archive_columns(lines: DataFrame, preference: int) -> DataFrame:
    return lines.withColumns(
        {
            "file_path": F.col("file_id"),
            "file_id": F.xxhash64("file_id"),
            "delivery_id": F.xxhash64("delivery"),
            "preference": F.lit(preference),
            "readable": F.lit(True),
        }
    )
