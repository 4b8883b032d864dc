import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import islice

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from bondlake.capture.continuous import TableWatcher, watch_tables
from bondlake.capture.cursors import CursorLog
from bondlake.capture.polling import poll, read_published_records
from bondlake.capture.transport import land_pending
from bondlake.quality.delivery import offset_gaps
from bondlake.sources.lake import Lake, read_landed_lines
from bondlake.sources.source_tables import DatabaseStore, open_store
from bondlake.sources.storage import Folder
from bondlake.sources.topics import FolderTopics, KafkaTopics, from_kafka, open_topics
from bondlake.streaming import landing
from bondlake.streaming.landing import land_topics
from tests.support import (
    IPCA_TOPIC,
    NOON,
    SimulatedCrash,
    column,
    crash,
    data_files,
    payload,
    source_row,
    source_rows,
    collect_tuples,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)


class CaptureHarness:
    """Test harness with a source table, its topic, a cursor directory and a fake clock."""

    def __init__(self, spark, store, folder):
        self.spark = spark
        self.cursor_folder = str(folder / "cursors")
        self.seconds = 0.0
        self.table = store.table("source_ipca")
        self.topics = open_topics(spark, str(folder / "topics"))
        self.table.create()

    def commit(self, updated_at, *names):
        rows = (source_row(tipo=name, dt_update=updated_at) for name in names)
        self.table.append(source_rows(self.spark, *rows))

    def cursors(self):
        return CursorLog(self.spark, self.cursor_folder, self.table.name)

    def poll(self, until=None):
        return poll(self.table, self.topics, self.cursors(), until)

    def watcher(self):
        watcher_args = (self.table, self.topics, self.cursor_folder)
        return TableWatcher(
            self.spark, *watcher_args, 10 * MINUTE, clock=lambda: self.seconds
        )

    def sent(self):
        return "".join(column(read_published_records(self.topics), "tipo"))


@pytest.fixture
def capture(spark, store, tmp_path):
    return CaptureHarness(spark, store, tmp_path)


def test_poll_uses_microsecond_bounds_and_skips_null_timestamps(capture):
    capture.commit(NOON, "a", "a")
    capture.commit(NOON + MICROSECOND, "b")
    capture.commit(None, "never")
    assert (capture.poll(until=NOON), capture.sent()) == (2, "aa")
    assert (capture.poll(), capture.sent()) == (1, "aab")
    assert capture.cursors().position.cursor == NOON + MICROSECOND
    assert (
        len(set(collect_tuples(capture.topics.read(), "topic_partition", "msg_offset")))
        == 3
    )


def test_message_payload_is_flat_json_record(capture):
    capture.commit(datetime(1970, 1, 1, 0, 0, 1, 999), None)
    capture.poll()
    message = capture.topics.read().first()
    assert (message.topic, json.loads(message.payload)) == (
        IPCA_TOPIC,
        json.loads(payload(tipo=None)),
    )


def test_idle_poll_writes_no_files(capture, tmp_path):
    capture.commit(NOON, "a")
    capture.poll()
    paths_before = set(tmp_path.rglob("*"))
    assert capture.poll() == 0
    assert set(tmp_path.rglob("*")) == paths_before


def test_folder_table_pushes_cursor_filter_down_to_scan(spark, tmp_path):
    capture = CaptureHarness(spark, open_store(spark, f"{tmp_path}/tables"), tmp_path)
    capture.commit(NOON, *"old rows")
    capture.commit(NOON + MICROSECOND, "new")
    incremental_df = capture.table.read_since(NOON)
    assert [row.tipo for row in incremental_df.collect()] == ["new"]
    scan = incremental_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1


def test_database_poll_filters_every_query_by_cursor(
    spark, database, tmp_path, monkeypatch
):
    capture = CaptureHarness(spark, database, tmp_path)
    capture.commit(NOON, "old")
    capture.poll()
    maturities = (datetime(2030 + i % 3, 1, 1) for i in range(9))
    rows = (
        source_row(data_vencimento=day, dt_update=NOON + MINUTE) for day in maturities
    )
    capture.table.append(source_rows(spark, *rows))

    def spy_query(store, sql):
        queries.append(sql)
        return original_query(store, sql)

    def spy_jdbc(reader, *args, predicates, **options):
        scan_predicates.extend(predicates)
        return original_jdbc(reader, *args, predicates=predicates, **options)

    queries = []
    scan_predicates = []
    original_query = DatabaseStore.query
    original_jdbc = DataFrameReader.jdbc
    monkeypatch.setattr(DatabaseStore, "query", spy_query)
    monkeypatch.setattr(DataFrameReader, "jdbc", spy_jdbc)
    assert CaptureHarness(spark, database, tmp_path).poll() == 9
    assert all(
        f"\"dt_update\" > '{NOON}.000000'" in sql for sql in queries + scan_predicates
    )
    assert len(scan_predicates) == 3


def test_offsets_are_contiguous_and_survive_batch_expiry(spark, tmp_path):
    capture = CaptureHarness(spark, open_store(spark, f"{tmp_path}/tables"), tmp_path)

    def publish_and_land(*minutes):
        for minute in minutes:
            capture.commit(NOON + minute * MINUTE, *"abc")
            capture.poll()
        stream_df = capture.topics.read_stream()
        land_topics(stream_df, str(tmp_path), f"{tmp_path}/state").awaitTermination()

    publish_and_land(0, 1, 2)
    assert offset_gaps(capture.topics.read()).count() == 0
    oldest_batch = min((tmp_path / "topics").glob(f"{IPCA_TOPIC}*"))
    oldest_batch.rename(tmp_path / "expired")
    publish_and_land(3)
    assert read_landed_lines(spark, str(tmp_path)).count() == 12


def test_publish_preserves_offsets_on_crash_after_commit(spark, tmp_path, monkeypatch):
    topics = open_topics(spark, str(tmp_path))
    payload_df = spark.sql("SELECT '{}' AS payload")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "reveal", crash)
        topics.publish("t", payload_df, "first")
    for batch_id in ("second", "first"):
        topics.publish("t", payload_df, batch_id)
    assert column(topics.read(), "msg_offset") == [0, 1]


def test_cursor_is_adopted_only_once(capture):
    capture.cursors().adopt(NOON)
    capture.cursors().adopt(None)
    assert capture.cursors().position.cursor == NOON


@pytest.mark.parametrize("messages_are_out", [False, True])
@pytest.mark.parametrize(
    "run", [CaptureHarness.poll, lambda capture: capture.watcher().poll()]
)
def test_delivers_exactly_once_on_crash_before_or_after_publish(
    capture, monkeypatch, messages_are_out, run
):
    publish = FolderTopics.publish
    capture.commit(NOON, "a", "a")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            FolderTopics, "publish", lambda *a: crash(messages_are_out and publish(*a))
        )
        run(capture)
    assert capture.cursors().position.cursor is None
    capture.commit(NOON + MINUTE, "b")
    run(capture)
    assert capture.sent() == "aab"


def test_watcher_captures_all_rows_from_partial_and_out_of_order_loads(capture):
    watcher = capture.watcher()
    capture.commit(NOON, "a", "b")
    assert watcher.poll() and not watcher.poll()
    capture.commit(NOON + MINUTE, "later")
    watcher.poll()
    capture.commit(NOON, "b", "c")
    capture.commit(NOON - MINUTE, "d")
    capture.watcher().poll()
    assert capture.sent() == "abbcdlater"


def test_watcher_captures_concurrent_commits(capture):
    def load():
        for name in "abcdefgh":
            capture.commit(NOON, name, name, "z")

    watcher = capture.watcher()
    with ThreadPoolExecutor(1) as pool:
        load_future = pool.submit(load)
        while not load_future.done():
            watcher.poll()
        load_future.result()
    watcher.poll()
    assert capture.sent() == "aabbccddeeffgghh" + "z" * 8


def test_long_running_load_is_published_exactly_once_across_pause_and_restart(capture):
    watcher = capture.watcher()
    for minutes, name in [
        (0, "a"),
        (8, "b"),
        (16, "c"),
        (17, "c"),
        (600, "d"),
        (601, "e"),
    ]:
        capture.seconds = 60 * minutes
        if name == "d":
            capture.commit(NOON + 60 * MINUTE, "later")
            watcher.poll()
            watcher = capture.watcher()
            watcher.poll()
        capture.commit(NOON, name)
        watcher.poll()
    capture.seconds += 600
    watcher.poll()
    assert capture.sent() == "abccdelater"


def test_watcher_writes_state_incrementally(capture):
    watcher = capture.watcher()
    capture.commit(NOON, *map(str, range(200)))
    watcher.poll()
    files_before = data_files(capture.cursor_folder)
    capture.commit(NOON, "new")
    watcher.poll()
    new_files = data_files(capture.cursor_folder) - files_before
    assert sum(pq.read_metadata(path).num_rows for path in new_files) <= 2
    assert capture.topics.read().count() == 201


def test_watcher_publishes_only_changed_rows_after_upsert(spark, capture):
    watcher = capture.watcher()
    capture.commit(NOON, "a", "b")
    watcher.poll()
    capture.table.upsert(
        source_rows(spark, source_row(tipo="b", dt_update=NOON + MINUTE))
    )
    watcher.poll()
    assert capture.sent() == "abb"


def test_watcher_republishes_rows_at_adopted_cursor_timestamp(capture):
    capture.commit(NOON - MICROSECOND, "old")
    capture.commit(NOON, "a")
    capture.cursors().adopt(NOON)
    for _ in range(2):
        capture.watcher().poll()
        assert capture.sent() == "a"
    capture.commit(NOON - MINUTE, "backdated")
    capture.watcher().poll()
    assert capture.sent() == "abackdated"


def test_watch_tables_respects_poll_interval(spark, capture):
    polls = watch_tables(spark, [capture.table], capture.topics, capture.cursor_folder)
    start_time = time.monotonic()
    assert list(islice(polls, 3)) == [False] * 3
    assert time.monotonic() - start_time >= 1.0


def test_from_kafka_converts_records_to_message_schema(spark):
    assert isinstance(open_topics(spark, "kafka://broker.invalid:9092"), KafkaTopics)
    records = spark.sql("""
        SELECT 't' AS topic, 2 AS partition, 7L AS offset, timestamp_seconds(60) AS timestamp,
               binary('{"é":1}') AS value""")
    assert collect_tuples(from_kafka(records)) == [
        ("t", 2, 7, datetime(1970, 1, 1, 0, 1), '{"é":1}')
    ]


def test_kafka_reader_and_writer_options(spark, monkeypatch):
    def record_options(_, **options):
        recorded_options.append(options)
        crash()

    recorded_options = []
    broker_options = {"kafka.bootstrap.servers": "broker.invalid:9092"}
    for reader_cls, method in [(DataFrameReader, "load"), (DataStreamReader, "load")]:
        monkeypatch.setattr(reader_cls, method, record_options)
    monkeypatch.setattr(DataFrameWriter, "options", record_options)
    default = open_topics(spark, "kafka://broker.invalid:9092")
    custom = open_topics(spark, "kafka://broker.invalid:9092", {"subscribe": "t"})
    df = spark.sql("SELECT '{}' AS payload")
    for call in (
        default.read,
        lambda: custom.read_stream(500),
        lambda: default.publish("t", df, "one"),
    ):
        with pytest.raises(SimulatedCrash):
            call()
    read_options = {**broker_options, "format": "kafka", "startingOffsets": "earliest"}
    assert recorded_options == [
        {**read_options, "subscribePattern": "postgres-.*"},
        {**read_options, "subscribe": "t", "maxOffsetsPerTrigger": "500"},
        {**broker_options, "topic": "t"},
    ]


def test_folder_topics_land_without_caching_backlog(spark, tmp_path, monkeypatch):
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    lake = Lake.under(str(tmp_path))
    for topic in lake.topic_roots():
        topics.publish(
            topic, spark.range(3).selectExpr("string(id) AS payload"), "first"
        )
    monkeypatch.setattr(landing, "cached", crash)
    land_pending(topics, lake, f"{tmp_path}/state")
    expected = [(topic, line) for topic in lake.topic_roots() for line in "012"]
    assert collect_tuples(read_landed_lines(spark, str(tmp_path))) == expected
