"""Test streaming cases an ordered replay misses: out-of-order data, small batches and crashes."""

import os
from datetime import timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from bondlake.definitions import load_sql_definition
from bondlake.sources.lake import bronze_folder, read_landed_lines
from bondlake.sources.storage import Folder
from bondlake.sources.topics import folder_stream
from bondlake.streaming import landing, layers, monitors, queries
from bondlake.streaming.inbox import InboxLoader
from tests.support import (
    IPCA_TOPIC,
    NOON,
    assert_matches_sql,
    bronze,
    column,
    crash,
    csv_line,
    data_files,
    message,
    messages,
    payload,
    record,
    collect_tuples,
    write_csv,
)

MINUTE = timedelta(minutes=1)
TABLE_STREAMS = [
    "topic_landing_stream",
    "stream_drop_copies",
    "stream_silver_upsert",
    "stream_gold_live",
    "stream_hourly_quality",
    "stream_load_bursts",
    "stream_correction_alerts",
    "stream_landing_overdue",
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to a stream's sources and run it from its checkpoint until it is idle."""

    def append_and_run(start_query, *source_dfs):
        streams = []
        for index, df in enumerate(source_dfs):
            folder = f"{tmp_path}/source-{index}"
            df.coalesce(1).write.mode("append").parquet(folder)
            streams.append(folder_stream(spark, folder, df.schema))
        start_query(*streams, f"{tmp_path}/checkpoint").awaitTermination()

    return append_and_run


@pytest.fixture
def crash_after_next_write(monkeypatch):
    """Run a stream and crash it after its first sink commit, before Spark commits the batch."""
    commit = Folder.publish_json

    def run_with_crash(run_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            patch.setattr(Folder, "publish_json", lambda *args: crash(commit(*args)))
            run_stream()

    return run_with_crash


@pytest.mark.parametrize("name", TABLE_STREAMS)
def test_stream_matches_sql_after_out_of_order_arrival_and_batch_replay(
    spark, dirty_snapshot, deliver, crash_after_next_write, monkeypatch, name
):
    def replay(source_dfs, start_query):
        splits = [
            df.coalesce(1).randomSplit([1.0, 1.0, 1.0], seed=5) for df in source_dfs
        ]
        first_batch, second_batch, third_batch = zip(*splits)
        deliver(start_query, *first_batch)
        crash_after_next_write(lambda: deliver(start_query, *second_batch))
        deliver(start_query, *third_batch)

    monkeypatch.setattr(queries, "_replay", replay)
    result_df = getattr(queries, name)(spark, str(dirty_snapshot))
    assert_matches_sql(result_df, dirty_snapshot, load_sql_definition(name))


def test_landing_limits_records_per_file_and_flushes_all_records(
    spark, deliver, tmp_path
):
    def start_query(stream, checkpoint):
        roots = {IPCA_TOPIC: str(tmp_path)}
        return landing.land_topics(stream, roots, checkpoint, max_records_per_file=2)

    payloads = ["same", "same", "a\r\nb", " é ", "{", "", None]
    ignored_messages = [message(0, "same"), message(0, topic="unrelated")]
    deliver(
        start_query,
        messages(spark, *map(message, range(7), payloads), *ignored_messages),
    )
    landed_df = read_landed_lines(spark, str(tmp_path))
    assert column(landed_df, "line_text") == [" é ", "a  b", "same", "same", "{"]
    files = data_files(bronze_folder(str(tmp_path), IPCA_TOPIC))
    assert max(len(path.read_bytes().splitlines()) for path in files) <= 2

    deliver(start_query, messages(spark, message(1, "same")))
    assert data_files(bronze_folder(str(tmp_path), IPCA_TOPIC)) == files


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    messages_df = messages(spark, message(1))
    stream = folder_stream(spark, f"{tmp_path}/topic", messages_df.schema)
    query = landing.land_topics(
        stream, str(tmp_path), f"{tmp_path}/state", interval="1 second"
    )
    try:
        Folder(spark, f"{tmp_path}/topic").publish("first", messages_df.write.parquet)
        query.processAllAvailable()
        assert query.isActive and read_landed_lines(spark, str(tmp_path)).count() == 1
    finally:
        query.stop()


def test_stream_uses_rocksdb_state_store_and_restores_session_conf(
    spark, deliver, tmp_path
):
    original_conf = spark.conf.getAll
    deliver(
        monitors.LoadBursts(spark, f"{tmp_path}/bursts").start,
        messages(spark, message(1)),
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_deduplicates_records_by_value(spark, deliver, tmp_path):
    def start_query(stream, checkpoint):
        return landing.forward_distinct_records(stream, f"{tmp_path}/out", checkpoint)

    deliver(start_query, messages(spark, message(1, payload(compramanha=0.0))))
    later_payloads = [
        payload(compramanha=0),
        payload(compramanha=-0.0),
        payload(compramanha=0, dt_update=2),
    ]
    deliver(start_query, messages(spark, *map(message, range(2, 5), later_payloads)))
    forwarded_df = Folder(spark, f"{tmp_path}/out").read_published(
        landing.CHANGE_SCHEMA
    )
    assert column(forwarded_df, "dt_update") == [2, 1000]


def test_silver_stream_quarantines_invalid_and_unreadable_messages(
    spark, deliver, tmp_path
):
    silver = layers.open_topic_silver(spark, f"{tmp_path}/silver")
    payloads = [payload(), payload(puvendamanha=None), "text made up for the test"]
    deliver(
        lambda stream, checkpoint: layers.maintain_silver(
            stream, silver, f"{tmp_path}/bad", checkpoint
        ),
        messages(spark, *map(message, range(3), payloads)),
    )
    assert column(silver.read(), "msg_offset") == [0]
    quarantined = collect_tuples(
        spark.read.parquet(f"{tmp_path}/bad"), "fault", "payload"
    )
    assert quarantined == [("invalid", payloads[1]), ("unreadable", payloads[2])]


def test_late_message_merges_adjacent_bursts(spark, deliver, tmp_path):
    bursts = monitors.LoadBursts(spark, f"{tmp_path}/bursts")
    end_time = NOON + 10 * MINUTE
    deliver(bursts.start, messages(spark, message(1), message(2, produced_at=end_time)))
    assert bursts.read().count() == 2
    deliver(bursts.start, messages(spark, message(3, produced_at=NOON + 5 * MINUTE)))
    assert collect_tuples(bursts.read()) == [(IPCA_TOPIC, NOON, end_time, 3)]


def test_correction_alert_is_emitted_in_same_batch(spark, deliver, tmp_path):
    alerts = monitors.CorrectionAlerts(spark, f"{tmp_path}/alerts")
    steps = [([100.0, 102.0], []), ([102.5], [(102.5, 3)]), ([100.0], [(100.0, 4)])]
    for timestamp, (prices, expected) in enumerate(steps):
        records = (record(pucompramanha=price, dt_update=timestamp) for price in prices)
        deliver(alerts.start, bronze(spark, *records))
        assert (
            collect_tuples(alerts.read(), "current_price", "record_count") == expected
        )


def test_overdue_message_is_cleared_by_record_within_time_bound(
    spark, deliver, tmp_path
):
    overdue = monitors.OverdueMessages(spark, f"{tmp_path}/overdue")
    deliver(overdue.start, messages(spark, *map(message, range(4))), bronze(spark))
    assert overdue.read().count() == 4
    max_lag = 60 * MINUTE
    excessive_lag = 60 * MINUTE + timedelta(microseconds=1)
    records = (
        record(topic_partition=0, msg_offset=offset, landed_at=NOON + lag)
        for offset, lag in enumerate([max_lag, -max_lag, excessive_lag, -excessive_lag])
    )
    deliver(overdue.start, messages(spark), bronze(spark, *records))
    assert column(overdue.read(), "msg_offset") == [2, 3]


def test_inbox_loads_each_file_exactly_once_after_crash(
    spark, crash_after_next_write, tmp_path
):
    def run_loader():
        loader = InboxLoader(spark, f"{tmp_path}/tables", f"{tmp_path}/log")
        loader.start(
            str(inbox), f"{tmp_path}/state", max_files_per_batch=1
        ).awaitTermination()
        return loader

    inbox = Path(tmp_path, "inbox")
    write_csv(inbox / "empty.csv")
    run_loader()
    write_csv(
        inbox / "full.csv",
        csv_line("IPCA Prefixado"),
        csv_line("Selic"),
        csv_line(day=""),
    )
    crash_after_next_write(run_loader)
    loader = run_loader()
    assert collect_tuples(loader.loaded_deliveries()) == [
        ("empty.csv", 0, 0, 0, 0, 0),
        ("full.csv", 3, 1, 1, 1, 1),
    ]
    assert [table.read().count() for table in loader.tables.values()] == [1, 1]
    assert spark.read.parquet(loader.quarantine_folder).count() == 1


def test_inbox_loads_backdated_file_with_mtime_as_update_timestamp(spark, tmp_path):
    loader = InboxLoader(spark, f"{tmp_path}/tables", f"{tmp_path}/log")
    mtimes = [NOON, NOON - timedelta(days=400)]
    for index, mtime in enumerate(mtimes):
        seconds = mtime.replace(tzinfo=timezone.utc).timestamp()
        os.utime(
            write_csv(tmp_path / "inbox" / f"{index}.csv", csv_line()),
            (seconds, seconds),
        )
        loader.start(f"{tmp_path}/inbox", f"{tmp_path}/state").awaitTermination()
    assert column(loader.tables["ipca"].read(), "dt_update") == sorted(mtimes)
