"""Upkeep and incremental updates of the real lake. The broken lines are made up for the tests."""

from datetime import date, datetime
from pathlib import Path

import pytest

from bondlake.capture.resend import resend_missed_quotes
from bondlake.ingest.backfill import backfill
from bondlake.operators.verification import VerificationError
from bondlake.plans import publishing, upkeep
from bondlake.plans.publishing import IncrementalLake
from bondlake.plans.refresh import read_combined_gold, refresh_lake
from bondlake.plans.upkeep import Upkeep, compact_bronze
from bondlake.sources.lake import Lake, read_landed_lines, read_report, read_silver
from bondlake.sources.source_tables import open_store
from bondlake.sources.storage import Folder
from bondlake.sources.topics import FolderTopics
from bondlake.streaming.live import run_lake
from tests.support import (
    IPCA_TOPIC,
    SimulatedCrash,
    bronze,
    column,
    crash,
    csv_line,
    data_files,
    message,
    messages,
    millis,
    payload,
    record,
    source_row,
    source_rows,
    collect_tuples,
    write_csv,
)

MAY = millis(date(2025, 5, 5))
RETAINED_PAYLOADS = [
    *[payload(tipo="A", dt_update=2)] * 2,
    payload(tipo="A", dt_update=2, pucompramanha=7.0) + "\r",
    payload(tipo=None, dt_update=None),
    payload()[:-9],
    " ",
]
PURGED_PAYLOADS = [
    payload(tipo="A", dt_update=1),
    payload(tipo="A", dt_update=None),
    payload(tipo="A", dt_update=3, puvendamanha=None),
    "{}",
]


@pytest.fixture
def lake(tmp_path):
    return Lake.under(f"{tmp_path}/lake", ["ipca"])


@pytest.fixture
def layers(spark, lake, tmp_path):
    return IncrementalLake(spark, lake, f"{tmp_path}/state")


def land(lake, file_name, *lines):
    path = Path(lake.bronze("ipca"), file_name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return path


def read_published_layers(spark, lake):
    layer_dfs = read_silver(spark, lake.silver("ipca")), read_combined_gold(spark, lake)
    return [collect_tuples(df) for df in (*layer_dfs, read_report(spark, lake))]


@pytest.fixture
def root(lake):
    """A lake root in a sink connector's layout: two lines per file, some files in a subfolder."""
    lines = RETAINED_PAYLOADS + PURGED_PAYLOADS
    for start in range(0, len(lines), 2):
        land(
            lake,
            f"{'partition=0/' if start else ''}{start}.json",
            *lines[start : start + 2],
        )
    return lake.roots["ipca"]


def test_compaction_preserves_all_lines_and_purge_retains_silver_inputs(spark, root):
    assert compact_bronze(spark, root) == {IPCA_TOPIC: Upkeep(5, 10, 1, 10)}
    assert column(read_landed_lines(spark, root), "line_text") == sorted(
        RETAINED_PAYLOADS + PURGED_PAYLOADS
    )
    report = compact_bronze(spark, root, purge=True, max_records_per_file=3)
    assert report == {IPCA_TOPIC: Upkeep(1, 10, 2, 6)}
    assert column(read_landed_lines(spark, root), "line_text") == sorted(
        RETAINED_PAYLOADS
    )


def test_compaction_skips_already_large_files(spark, root, lake):
    compact_bronze(spark, root, max_records_per_file=5)
    (compacted_path,) = Path(lake.bronze("ipca")).glob("compacted-*")
    for name in ("a.json", "b.json"):
        land(lake, name, payload())
    assert compact_bronze(spark, root, max_records_per_file=5) == {
        IPCA_TOPIC: Upkeep(4, 12, 3, 12)
    }
    assert compacted_path.exists()


@pytest.mark.parametrize("entries_set_aside", [0, 1])
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, root, monkeypatch, entries_set_aside
):
    side_effects = iter([Folder.set_aside] * entries_set_aside + [crash])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Folder,
            "set_aside",
            lambda *args, **kwargs: next(side_effects)(*args, **kwargs),
        )
        compact_bronze(spark, root, purge=True)
    assert set(column(read_landed_lines(spark, root), "line_text")) >= set(
        RETAINED_PAYLOADS
    )
    compact_bronze(spark, root, purge=True)
    assert column(read_landed_lines(spark, root), "line_text") == sorted(
        RETAINED_PAYLOADS
    )


def test_purge_that_would_change_silver_is_not_committed(spark, root, monkeypatch):
    monkeypatch.setattr(
        upkeep, "_worth_keeping", lambda df: df.orderBy("dt_update").limit(6)
    )
    with pytest.raises(VerificationError, match="would change Silver"):
        compact_bronze(spark, root, purge=True)
    assert read_landed_lines(spark, root).count() == 10


def test_backfill_is_idempotent_after_compaction(spark, tmp_path):
    files = [write_csv(tmp_path / "quotes.csv", csv_line())]
    lake = Lake.under(str(tmp_path))
    backfill(spark, files, lake, f"{tmp_path}/bad")
    compact_bronze(spark, str(tmp_path))
    backfill(spark, files, lake, f"{tmp_path}/bad")
    assert read_landed_lines(spark, str(tmp_path)).count() == 1


def test_update_reads_only_new_files_and_rewrites_only_affected_partitions(
    spark, lake, layers
):
    processed_file = land(
        lake, "1.json", payload(tipo="A", data_base=MAY), payload(tipo="B")
    )
    layers.update()
    folders = lake.silver("ipca"), lake.gold("ipca")
    files_before = list(map(data_files, folders))

    processed_file.write_text(payload(tipo="must not be read"))
    land(lake, "2.json", payload(tipo="B", dt_update=1001, pucompramanha=500.0))
    assert collect_tuples(layers.update(), "report_rank", "tipo") == [
        (1, "B"),
        (2, "A"),
    ]
    for old_files, new_files in zip(files_before, map(data_files, folders)):
        assert (len(old_files & new_files), len(new_files - old_files)) == (1, 1)


def test_updates_handle_crash_full_refresh_and_emptied_partitions(
    spark, lake, layers, monkeypatch
):
    land(
        lake,
        "1.json",
        payload(tipo="A", data_base=MAY),
        payload(tipo="B", data_base=None),
    )
    layers.update()
    refresh_lake(spark, lake)
    land(lake, "2.json", payload(tipo="C"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(publishing, "publish_report", crash)
        layers.update()
    assert column(layers.update(), "tipo") == ["A", "B", "C"]

    assert column(layers.sync_deletes(bronze(spark, record(tipo="C"))), "tipo") == ["C"]
    assert [len(rows) for rows in read_published_layers(spark, lake)] == [1, 1, 1]


def test_streaming_limits_batch_size_and_matches_full_refresh(
    spark, lake, layers, tmp_path
):
    topics = FolderTopics(spark, f"{tmp_path}/topics", {"maxRecordsPerFile": "4"})
    sent = [
        message(offset, line)
        for offset, line in enumerate(PURGED_PAYLOADS + RETAINED_PAYLOADS)
    ]

    def run_stream(name, new_messages):
        topics.restore(messages(spark, *new_messages).coalesce(1), name)
        query = run_lake(topics, layers, f"{tmp_path}/state", batch_messages=4)
        query.awaitTermination()
        return [progress.numInputRows for progress in query.recentProgress]

    assert run_stream("early", sent[:7]) == [4, 3]
    compact_bronze(spark, lake.roots["ipca"])
    run_stream("late", sent[6:])
    assert read_landed_lines(spark, lake.roots["ipca"]).count() == len(sent)
    streamed_layers = read_published_layers(spark, lake)
    refresh_lake(spark, lake)
    assert (
        streamed_layers == read_published_layers(spark, lake)
        and len(streamed_layers[0]) == 2
    )


def test_resend_is_idempotent_and_persists_after_full_refresh(spark, lake, tmp_path):
    land(lake, "1.json", payload(tipo="same"), payload(tipo="changed", dt_update=5000))
    store = open_store(spark, f"{tmp_path}/db")
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    rows = [("same", 100.0), ("changed", 7.0), ("missed", 8.0)]
    store.table("source_ipca").append(
        source_rows(
            spark, *(source_row(tipo=name, pucompramanha=price) for name, price in rows)
        )
    )

    def resend():
        args = (store, topics, lake, f"{tmp_path}/state")
        resent_df = resend_missed_quotes(
            spark, *args, repair_time=datetime(1970, 1, 1, 0, 0, 3)
        )
        return collect_tuples(resent_df, "tipo", "reason", "dt_update")

    assert resend() == [("changed", "different", 5001), ("missed", "missing", 3000)]
    assert resend() == [] and topics.read().count() == 2
    assert column(read_silver(spark, lake.silver("ipca")), "pucompramanha") == [
        7.0,
        8.0,
        100.0,
    ]
    assert column(refresh_lake(spark, lake).report, "media_pucompramanha") == [
        7.0,
        8.0,
        100.0,
    ]
    assert not (tmp_path / "state" / "cursors").exists()
