"""Change capture jobs that run against the snapshot in `data_dir`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.capture.continuous import watch_tables
from bondlake.capture.cursors import import_cursors
from bondlake.capture.polling import poll_tables, read_published_records
from bondlake.capture.resend import resend_missed_quotes
from bondlake.capture.transport import carry_to_bronze
from bondlake.functions.json_text import decode_trusted_record
from bondlake.operators.frames import map_concurrently
from bondlake.schema import FIELDS
from bondlake.scratch import scratch_folder
from bondlake.sources.lake import Lake, read_landed_lines
from bondlake.sources.snapshot import (
    YEAR_START,
    Snapshot,
    split_by_arrival_time,
    land_records,
)
from bondlake.sources.source_tables import open_store
from bondlake.sources.topics import open_topics

POLL_TIMES = (datetime(2026, 1, 30, 12), datetime(2026, 1, 30, 20))
REPAIR_TIME = datetime(2026, 2, 2, 9)


def source_to_bronze(
    spark: SparkSession, data_dir: str, pause_at: datetime = YEAR_START
) -> DataFrame:
    """Ingest the source tables into an empty Bronze layer in two runs, and return its records.

    The second run resumes from the saved positions alone; every timestamped row lands exactly once.
    """
    work_dir = scratch_folder(spark, "transport")
    store = open_store(spark, data_dir)
    topics = open_topics(spark, f"{work_dir}/topics")
    for until in (pause_at, None):
        carry_to_bronze(
            spark, store, topics, Lake.under(work_dir), f"{work_dir}/state", until
        )
    bronze_df = read_landed_lines(spark, work_dir)
    return bronze_df.withColumn(
        "record", decode_trusted_record(F.col("line_text"))
    ).select("topic", "record.*")


def change_capture_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume capture from the saved cursors, and return the published messages.

    Each source row updated after the cursor is returned as both JSON and decoded fields.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "capture")
    tables = snapshot.source_tables()
    topics = open_topics(spark, f"{work_dir}/topics")
    import_cursors(
        snapshot.cursor_history(),
        [table.name for table in tables],
        f"{work_dir}/cursors",
    )
    poll_tables(spark, tables, topics, f"{work_dir}/cursors")
    return read_published_records(topics)


def continuous_capture(
    spark: SparkSession, data_dir: str, poll_times: Sequence[datetime] = POLL_TIMES
) -> DataFrame:
    """Watch the source tables while pending inserts commit, and return the published records.

    Inserts become visible in arrival order, so each poll sees some partially committed loads, and
    the watcher restarts between batches. Every existing row at or after the saved cursor and every
    timestamped insert is published exactly once.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "watch")
    tables = snapshot.restore_source_tables(f"{work_dir}/tables").values()
    topics = open_topics(spark, f"{work_dir}/topics")
    cursor_dir = f"{work_dir}/cursors"
    import_cursors(
        snapshot.cursor_history(), [table.name for table in tables], cursor_dir
    )

    def commit_inserts(inserts_df: DataFrame) -> None:
        inserts_by_table = {
            table: inserts_df.filter(F.col("source_table") == table.name)
            for table in tables
        }
        map_concurrently(
            spark,
            tables,
            lambda table: table.append(inserts_by_table[table].select(*FIELDS)),
        )

    def watch_until_idle() -> None:
        polls = watch_tables(spark, tables, topics, cursor_dir)
        while next(polls):
            pass

    watch_until_idle()
    for inserts_df in split_by_arrival_time(
        snapshot.pending_inserts(), "visible_at", poll_times
    ):
        commit_inserts(inserts_df)
        watch_until_idle()
    return read_published_records(topics).drop("payload")


def missed_quote_resend(
    spark: SparkSession, data_dir: str, repair_time: datetime = REPAIR_TIME
) -> DataFrame:
    """Republish and return the source quotes that are missing or have different values in Silver.

    This recovers changes that timestamp-based capture cannot detect, without a full reload.
    """
    work_dir = scratch_folder(spark, "resend")
    lake = Lake.under(f"{work_dir}/lake")
    topics = open_topics(spark, f"{work_dir}/topics")
    land_records(Snapshot(spark, data_dir).bronze(), lake, "restored")
    store = open_store(spark, data_dir)
    return resend_missed_quotes(
        spark, store, topics, lake, f"{work_dir}/state", repair_time
    )
