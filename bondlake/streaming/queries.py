"""Streaming queries that run against the snapshot in `data_dir`.

The snapshot is replayed in two batches. The stream stops after the first and restarts from its
checkpoint for the second, simulating recovery from an outage.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bondlake.plans.incremental import GoldStore, SilverStore
from bondlake.plans.publishing import IncrementalLake
from bondlake.plans.upkeep import compact_bronze
from bondlake.schema import FAMILIES, MESSAGE_ID, SILVER_SCHEMA
from bondlake.scratch import scratch_folder
from bondlake.settings import defaults, listing_settings
from bondlake.sources.deliveries import select_preferred_files
from bondlake.sources.lake import Lake, family_of_topic, read_landed_lines
from bondlake.sources.snapshot import (
    MID_JANUARY,
    YEAR_START,
    Snapshot,
    split_by_arrival_time,
)
from bondlake.sources.storage import Folder
from bondlake.sources.topics import FolderTopics, folder_stream
from bondlake.streaming import landing, layers, monitors
from bondlake.streaming.inbox import InboxLoader
from bondlake.streaming.live import run_lake

_SMALL_FILE_RECORDS = 1000


def topic_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topics into Bronze and return all landed lines.

    Each message is written once, unparsed, so Bronze retains even those that cannot be parsed yet.
    """
    root = scratch_folder(spark, "lake")
    _replay(
        [Snapshot(spark, data_dir).messages()],
        lambda messages, checkpoint: landing.land_topics(messages, root, checkpoint),
    )
    return read_landed_lines(spark, root)


def bronze_folder_upkeep(
    spark: SparkSession, data_dir: str, pause_at: datetime = MID_JANUARY
) -> DataFrame:
    """Ingest the topics as small files, purge and compact them at `pause_at`, then resume.

    Returns all lines in the final Bronze folders. The maintenance does not affect Silver.
    """
    root = scratch_folder(spark, "upkeep")
    topics = FolderTopics(spark, f"{root}/topics")

    def ingest_batch(messages: DataFrame, batch_name: str) -> None:
        topics.restore(messages, batch_name)
        landing.land_topics(
            topics.read_stream(),
            root,
            f"{root}/state",
            max_records_per_file=_SMALL_FILE_RECORDS,
        ).awaitTermination()

    early_df, late_df = split_by_arrival_time(
        Snapshot(spark, data_dir).messages(), "produced_at", [pause_at]
    )
    ingest_batch(early_df, "early")
    compact_bronze(spark, root, purge=True)
    ingest_batch(late_df, "late")
    return read_landed_lines(spark, root)


def stream_topics_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topics through every layer of the lake and return the materialized report."""
    messages = Snapshot(spark, data_dir).messages()
    work_dir = scratch_folder(spark, "live")
    families = messages.select(family_of_topic(F.col("topic"))).distinct().collect()
    lake = Lake.under(
        f"{work_dir}/lake", sorted({*FAMILIES, *(name for (name,) in families if name)})
    )
    topics = FolderTopics(spark, f"{work_dir}/topics")
    state_dir = f"{work_dir}/state"
    incremental_lake = IncrementalLake(spark, lake, state_dir)
    for batch_index, batch_df in enumerate(_split_into_batches(messages)):
        topics.restore(batch_df, f"instalment-{batch_index}")
        run_lake(topics, incremental_lake, state_dir).awaitTermination()
    return incremental_lake.update()


def stream_drop_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and forward the topic records, and return the published output."""
    output_dir = scratch_folder(spark, "changes")
    _replay(
        [Snapshot(spark, data_dir).messages()],
        lambda messages, checkpoint: landing.forward_distinct_records(
            messages, output_dir, checkpoint
        ),
    )
    return Folder(spark, output_dir).read_published(landing.CHANGE_SCHEMA)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into Silver directly from raw topic messages and return the Silver rows."""
    work_dir = scratch_folder(spark, "silver")
    silver = layers.open_topic_silver(spark, f"{work_dir}/silver")
    _replay(
        [Snapshot(spark, data_dir).messages()],
        lambda messages, checkpoint: layers.maintain_silver(
            messages, silver, f"{work_dir}/quarantine", checkpoint
        ),
    )
    return silver.read().select(*MESSAGE_ID, *SILVER_SCHEMA.names)


def stream_gold_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update Gold incrementally from the Bronze stream and return the Gold rows.

    Superseded versions are fully retracted, including from the minimum and maximum price.
    """
    work_dir = scratch_folder(spark, "gold")
    silver = SilverStore(spark, f"{work_dir}/silver")
    gold = GoldStore(spark, f"{work_dir}/gold", silver)
    _replay(
        [Snapshot(spark, data_dir).bronze()],
        lambda records, checkpoint: layers.maintain_gold(
            records, silver, gold, checkpoint
        ),
    )
    return gold.read().drop("updated_in")


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of unparseable, invalid and valid messages per topic."""
    monitor = monitors.HourlyQuality(spark, scratch_folder(spark, "hourly"))
    _replay([Snapshot(spark, data_dir).messages()], monitor.start)
    return monitor.read()


def stream_load_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each topic's messages into bursts separated by gaps of over five minutes.

    Each burst corresponds to one load. A very large burst indicates a reload that gave old rows
    new timestamps.
    """
    monitor = monitors.LoadBursts(spark, scratch_folder(spark, "bursts"))
    _replay([Snapshot(spark, data_dir).messages()], monitor.start)
    return monitor.read()


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes whose buy price differs by more than 2% between versions."""
    monitor = monitors.CorrectionAlerts(spark, scratch_folder(spark, "alerts"))
    _replay([Snapshot(spark, data_dir).bronze()], monitor.start)
    return monitor.read()


def stream_landing_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that did not land in Bronze within an hour."""
    snapshot = Snapshot(spark, data_dir)
    monitor = monitors.OverdueMessages(spark, scratch_folder(spark, "overdue"))
    _replay([snapshot.messages(), snapshot.bronze()], monitor.start)
    return monitor.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery's preferred file as it arrives and return the log of loaded files."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "inbox")
    loader = InboxLoader(spark, f"{work_dir}/tables", f"{work_dir}/log")
    fetch_log = snapshot.fetch_log(named_by="file_id")
    with defaults(spark, listing_settings(spark)):
        for files in _split_into_batches(
            select_preferred_files(snapshot.fetch_attempts())
        ):
            snapshot.restore_files(files.select("file_id"), f"{work_dir}/inbox")
            loader.start(
                f"{work_dir}/inbox", f"{work_dir}/state", fetch_log=fetch_log
            ).awaitTermination()
    loaded_df = loader.loaded_deliveries()
    file_id = F.substring_index("delivery", "=", -1).cast("long")
    return loaded_df.withColumn("delivery", file_id).withColumnRenamed(
        "delivery", "file_id"
    )


def _replay(tables: list[DataFrame], start: Callable[..., StreamingQuery]) -> None:
    """Call `start(*streams, checkpoint)` once per batch of messages or Bronze records."""
    spark = tables[0].sparkSession
    work_dir = scratch_folder(spark, "replay")
    for batch_index, batch_dfs in enumerate(zip(*map(_split_into_batches, tables))):
        streams = []
        for source_index, rows in enumerate(batch_dfs):
            rows.write.parquet(
                f"{work_dir}/source-{source_index}/instalment-{batch_index}"
            )
            streams.append(
                folder_stream(spark, f"{work_dir}/source-{source_index}", rows.schema)
            )
        start(*streams, f"{work_dir}/checkpoint").awaitTermination()


def _split_into_batches(rows: DataFrame) -> list[DataFrame]:
    (arrival_col,) = {"fetched_at", "produced_at", "landed_at"}.intersection(
        rows.columns
    )
    return split_by_arrival_time(rows, arrival_col, [YEAR_START])
