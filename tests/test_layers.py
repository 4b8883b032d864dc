import gzip
import json
import logging
import math
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bondlake.ingest.loads import EmptyLoadError
from bondlake.operators.verification import VerificationError
from bondlake.plans import chain, gold, history, refresh
from bondlake.plans.incremental import GoldStore, SilverStore
from bondlake.plans.maintenance import BronzeArchive
from bondlake.plans.silver import CleaningCounts, build_silver, to_silver
from bondlake.schema import BRONZE_SCHEMA, FIELDS, GOLD_SCHEMA, SILVER_SCHEMA
from bondlake.sources.lake import (
    Lake,
    LayerError,
    read_bronze,
    read_records,
    read_silver,
    write_records,
)
from bondlake.sources.snapshot import Snapshot
from bondlake.sources.source_tables import open_store
from bondlake.sources.storage import CommitLog
from bondlake.sources.table import LakeTable
from bondlake.sources.topics import open_topics, parse_payloads
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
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
    collect_tuples,
    write_csv,
)

MAY = millis(date(2025, 5, 5))
JUNE = millis(date(2025, 6, 2))


@pytest.fixture
def edge_cases(spark):
    """Records with a duplicate, sub-second updates, an invalid update, ties and null timestamp/name."""
    columns = (
        "tipo",
        "data_base",
        "dt_update",
        "compramanha",
        "pucompramanha",
        "puvendamanha",
    )
    rows = [
        ("A", 1, 0, 5.0, 100.0, 99.0),
        ("A", 1, 0, 5.0, 100.0, 99.0),
        ("A", 2, 900, 6.0, 110.0, 109.0),
        ("A", 2, 100, 6.0, 55.0, 109.0),
        ("A", 3, 0, None, 120.0, 119.0),
        ("A", 3, 5000, 7.0, None, 119.0),
        ("B", 1, 0, 4.0, 1.0, 1.0),
        ("B", 1, 0, 4.5, 1.01, 1.0),
        ("B", 2, None, 9.0, 9.0, 9.0),
        ("B", 2, 0, 4.25, 1.0, 0.0),
        ("B", 3, 0, 4.0, 2.0, None),
        (None, 1, 0, 3.0, 10.0, 9.0),
    ]
    return bronze(spark, *(record(**dict(zip(columns, row))) for row in rows))


@pytest.fixture
def dirty_records(spark, dirty_snapshot):
    return Snapshot(spark, str(dirty_snapshot)).bronze()


@pytest.fixture
def lake(edge_cases, tmp_path):
    data_lake = Lake(
        {"ipca": str(tmp_path / "one"), "pre": (tmp_path / "two").as_uri()}
    )
    write_records(
        edge_cases, f"{data_lake.bronze('ipca')}/partition=0", max_records_per_file=2
    )
    write_records(edge_cases.filter("tipo = 'A'"), data_lake.bronze("pre"))
    return data_lake


def test_silver_and_gold_handle_edge_cases(spark, edge_cases, tmp_path):
    lake = Lake.under(str(tmp_path))
    assert build_silver(edge_cases, lake, "pre") == CleaningCounts(
        raw=12, invalid=2, removed=4, final=6
    )
    assert collect_tuples(gold.to_gold(read_silver(spark, lake.silver("pre")))) == [
        (None, 10.0, 9.0, 3.0, 10.0, 10.0, 1),
        ("A", 110.0, 109.0, 5.5, 100.0, 120.0, 3),
        ("B", 1.01, 0.5, 4.375, 1.0, 1.01, 2),
    ]


def test_required_columns_are_configurable(edge_cases):
    silver_df = to_silver(edge_cases.filter("tipo = 'A'"), required=["compramanha"])
    assert column(silver_df, "pucompramanha") == [None, 100.0, 110.0]


def test_silver_does_not_depend_on_order_or_replays_even_without_seq(dirty_records):
    bronze_df = dirty_records.withColumn("seq", F.lit(None).cast("long"))
    replayed_df = (
        bronze_df.union(bronze_df).repartition(5).sortWithinPartitions(F.rand(1))
    )
    assert_same_rows(to_silver(replayed_df).collect(), to_silver(bronze_df).collect())


def test_ranking_report_is_sorted_and_registers_view(spark):
    prices = {"low": 1.0, "é": 5.0, "z": 5.004, None: 5.0, "odd": math.nan}
    quotes_df = bronze(
        spark, *(record(tipo=name, pucompramanha=p) for name, p in prices.items())
    )
    report_df = gold.build_ranking_report(gold.to_gold(quotes_df))
    assert [row.tipo for row in report_df.collect()] == ["odd", None, "z", "é", "low"]
    assert spark.sql(f"SELECT Tipo, Max_PUCompra FROM {gold.GOLD_VIEW}").count() == 5


def test_malformed_bronze_line_invalidates_entire_record(spark, tmp_path):
    # The line with a type mismatch and the truncated line are synthetic.
    lines = [payload(), payload(data_base="2025-06-02"), payload()[:-30]]
    (tmp_path / "landed.json").write_text("\n".join(lines))
    bronze_df = read_bronze(spark, str(tmp_path / "landed.json"))
    assert build_silver(bronze_df, Lake.under(str(tmp_path)), "pre") == CleaningCounts(
        3, 2, 0, 1
    )


def test_batch_and_streaming_parse_lines_identically(spark, tmp_path):
    # The malformed and borderline lines are synthetic.
    valid = payload()
    malformed = [f"[{valid}]", f"{valid} junk", valid * 2, valid.replace('"', "'")]
    malformed += [payload(tipo=7), payload(pucompramanha="NaN")]
    lines = [*malformed, f" {valid}\r", valid.replace("{", '{"extra": [1], ')]
    (tmp_path / "landed.json").write_text("\n".join(lines))
    stream_df = parse_payloads(messages(spark, *map(message, range(len(lines)), lines)))
    batch_df = read_bronze(spark, str(tmp_path))
    assert collect_tuples(batch_df, *FIELDS) == collect_tuples(stream_df, *FIELDS)
    assert column(batch_df, "pucompramanha") == [None] * 6 + [100.0] * 2


def test_full_report_is_written_in_rank_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lake = Lake.under(str(tmp_path), ["ipca"])
    quotes = (
        record(tipo=f"bond {price}", pucompramanha=float(price)) for price in range(50)
    )
    write_records(bronze(spark, *quotes), lake.bronze("ipca"))
    refresh.refresh_lake(spark, lake)
    report_table = pq.read_table(sorted(data_files(lake.report())))
    assert report_table["report_rank"].to_pylist() == list(range(1, 51))
    assert report_table["media_pucompramanha"].to_pylist() == list(range(49, -1, -1))


def test_refresh_rebuilds_entire_lake_after_failure(spark, lake, monkeypatch, caplog):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(refresh, "build_gold", crash)
        refresh.refresh_lake(spark, lake)
    caplog.set_level(logging.INFO, "bondlake")
    for _ in range(2):
        result = refresh.refresh_lake(spark, lake)
        assert collect_tuples(result.summary) == [
            ("ipca", 12, 2, 4, 6, 3, "A", 110.0),
            ("pre", 6, 1, 2, 3, 1, "A", 110.0),
        ]
        assert [row.tipo for row in result.report.collect()] == ["A", "A", None, "B"]
    assert "data_base: date" in caplog.text


def test_read_records_unions_all_families(spark, lake):
    assert collect_tuples(read_records(spark, lake).groupBy("family").count()) == [
        ("ipca", 12),
        ("pre", 6),
    ]


def test_readback_error_identifies_missing_or_unreadable_layer(spark, lake):
    with pytest.raises(LayerError, match=lake.silver("ipca")):
        refresh.readback(spark, lake)
    refresh.refresh_lake(spark, lake)
    (Path(lake.gold("ipca")) / "part-9.parquet").write_text("made up for the test")
    with pytest.raises(LayerError, match=lake.gold("ipca")):
        refresh.readback(spark, lake)


@pytest.fixture
def run_pipeline(spark, tmp_path):
    def run():
        store = open_store(spark, f"{tmp_path}/db")
        lake = Lake.under(str(tmp_path))
        topics = open_topics(spark, f"{tmp_path}/topics")
        pipeline = chain.Pipeline(spark, store, topics, lake, f"{tmp_path}/state")
        return collect_tuples(
            pipeline.run([f"{tmp_path}/files"]).drop("report_rank", "family")
        )

    write_csv(
        tmp_path / "files" / "1.csv",
        csv_line(),
        csv_line(day="03/06/2025", price="101,01"),
    )
    return run


@pytest.mark.parametrize("stage", ["expect_count", "carry_to_bronze", "build_layers"])
def test_pipeline_resumes_after_stage_failure(
    spark, run_pipeline, tmp_path, monkeypatch, stage
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(chain, stage, crash)
        run_pipeline()
    assert run_pipeline() == [("Papel IPCA+", 2, 100.51, 5.0)]
    assert read_bronze(spark, Lake.under(str(tmp_path)).bronze("ipca")).count() == 2


def test_pipeline_detects_missing_bronze_records(run_pipeline, monkeypatch):
    monkeypatch.setattr(chain, "carry_to_bronze", lambda *_: None)
    with pytest.raises(VerificationError, match="Expected 2 records"):
        run_pipeline()


def test_pipeline_detects_duplicate_bronze_records(run_pipeline, monkeypatch):
    def ingest_twice(spark, store, topics, lake, state_folder):
        original_ingest(spark, store, topics, lake, state_folder)
        chain.land_pending(topics, lake, f"{state_folder}/again")

    original_ingest = chain.carry_to_bronze
    monkeypatch.setattr(chain, "carry_to_bronze", ingest_twice)
    with pytest.raises(VerificationError, match="but found 4"):
        run_pipeline()


def test_pipeline_rejects_html_error_page(run_pipeline, tmp_path):
    (tmp_path / "files" / "1.csv").write_text("<html>\nmade up for the test\n</html>")
    with pytest.raises(EmptyLoadError):
        run_pipeline()
    assert not (tmp_path / "db").exists()


def test_later_delivery_supersedes_earlier_quote_on_next_run(run_pipeline, tmp_path):
    run_pipeline()
    write_csv(tmp_path / "files" / "2.csv", csv_line(price="1,01"))
    assert run_pipeline() == [("Papel IPCA+", 2, 51.01, 5.0)]


def test_out_of_order_merges_match_full_rebuild(spark, dirty_records, tmp_path):
    bronze_df = dirty_records.filter("family = 'pre'")
    silver = SilverStore(spark, f"{tmp_path}/silver")
    gold_store = GoldStore(spark, f"{tmp_path}/gold", silver)
    for batch_id in range(3):
        silver.merge(bronze_df.filter(F.col("seq") % 3 == batch_id), "bronze", batch_id)
        if batch_id != 1:
            gold_store.refresh()
    rebuilt_df = to_silver(bronze_df)
    assert_same_rows(
        collect_tuples(silver.read(), *SILVER_SCHEMA.names), rebuilt_df.collect()
    )
    assert_same_rows(
        collect_tuples(gold_store.read(), *GOLD_SCHEMA.names),
        gold.to_gold(rebuilt_df).collect(),
    )


@pytest.fixture
def silver(spark, tmp_path):
    store = SilverStore(spark, f"{tmp_path}/silver")
    initial_df = bronze(
        spark, record(tipo="A", data_base=MAY), record(tipo="B", data_base=JUNE)
    )
    store.merge(initial_df, "bronze", 0)
    return store


@pytest.fixture
def correction(spark):
    """A batch that updates B and has only a duplicate, a stale and an invalid version of A."""
    return bronze(
        spark,
        record(tipo="A", data_base=MAY),
        record(tipo="A", data_base=MAY, dt_update=999, pucompramanha=1.0),
        record(tipo="A", data_base=MAY, dt_update=2000, pucompramanha=None),
        record(tipo="B", data_base=JUNE, dt_update=1001, pucompramanha=50.0),
    )


def test_only_changed_partitions_and_gold_rows_are_rewritten(
    spark, silver, correction, tmp_path
):
    gold_store = GoldStore(spark, f"{tmp_path}/gold", silver)
    gold_store.refresh()
    may_files = silver.table.read([("ipca", "2025-05-01")]).inputFiles()

    assert silver.merge(correction, "bronze", 1) == {("ipca", "2025-06-01")}
    gold_store.refresh()
    assert set(may_files) < set(silver.read().inputFiles())
    assert collect_tuples(gold_store.read(), "tipo", "max_pucompra", "updated_in") == [
        ("A", 100.0, 1),
        ("B", 50.0, 2),
    ]

    files_before = data_files(tmp_path)
    gold_store.refresh()
    assert (
        silver.merge(correction, "bronze", 1)
        == silver.merge(correction, "other", 0)
        == set()
    )
    assert data_files(tmp_path) == files_before


def test_unaffected_gold_buckets_are_not_read_or_rewritten(
    spark, silver, correction, tmp_path
):
    gold_store = GoldStore(spark, f"{tmp_path}/gold", silver)
    gold_store.refresh()
    files_before = data_files(tmp_path / "gold")
    (unaffected_file,) = (
        path
        for path in files_before
        if pq.ParquetFile(path).read()["tipo"].to_pylist() == ["A"]
    )
    content = unaffected_file.read_bytes()
    unaffected_file.write_text("unreadable, made up for the test")

    silver.merge(correction, "bronze", 1)
    GoldStore(spark, f"{tmp_path}/gold", silver, buckets=3).refresh()
    unaffected_file.write_bytes(content)
    assert len(data_files(tmp_path / "gold") - files_before) == 1
    assert collect_tuples(gold_store.read(), "tipo", "max_pucompra") == [
        ("A", 100.0),
        ("B", 50.0),
    ]


@pytest.mark.parametrize("commits_before_the_crash", [0, 1])
def test_retry_after_interrupted_update_produces_same_gold(
    spark, silver, correction, tmp_path, monkeypatch, commits_before_the_crash
):
    def update():
        silver.merge(correction, "bronze", 1)
        gold_store.refresh()

    gold_store = GoldStore(spark, f"{tmp_path}/gold", silver)
    gold_store.refresh()
    side_effects = iter([CommitLog.commit] * commits_before_the_crash + [crash])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "commit", lambda *args: next(side_effects)(*args))
        update()
    update()
    assert column(gold_store.read(), "max_pucompra") == [50.0, 100.0]


def test_deletes_propagate_to_silver_and_gold_and_are_logged(spark, silver, tmp_path):
    gold_store = GoldStore(spark, f"{tmp_path}/gold", silver)
    silver.merge(bronze(spark, record(tipo="A", pucompramanha=7.0)), "bronze", 1)
    gold_store.refresh()
    source_df = bronze(
        spark, record(tipo="A", data_base=MAY, pucompramanha=None, dt_update=None)
    )

    assert column(silver.delete_missing(source_df, f"{tmp_path}/log"), "tipo") == [
        "A",
        "B",
    ]
    assert silver.delete_missing(source_df, f"{tmp_path}/log").count() == 0
    assert column(silver.read(), "tipo") == ["A"]
    assert spark.read.parquet(f"{tmp_path}/log").count() == 2
    gold_store.refresh()
    assert collect_tuples(gold_store.read(), "tipo", "min_pucompra") == [("A", 100.0)]


def test_non_finite_and_extreme_prices_do_not_affect_later_history_months(spark):
    prices = [2.0, math.nan, math.inf, -math.inf, 1e300, 4.01]
    versions = (
        record(pucompramanha=price, dt_update=month, landed_at=datetime(2025, month, 1))
        for month, price in enumerate(prices, 1)
    )
    unchanged = record(data_base=MAY, pucompramanha=0.0, landed_at=datetime(2025, 1, 1))
    monthly_df = history.monthly_gold(bronze(spark, unchanged, *versions))
    assert_same_rows(
        monthly_df.select(F.month("snapshot_month"), "media_pucompramanha").collect(),
        enumerate([1.0, math.nan, math.inf, -math.inf, 5e299, 2.01], 1),
    )


def test_final_history_month_matches_gold_after_outlier_is_corrected(spark):
    large = record(data_base=MAY, pucompramanha=2e9, landed_at=datetime(2025, 1, 1))
    outlier = record(pucompramanha=1e30, landed_at=datetime(2025, 1, 1))
    corrected = record(dt_update=2000, landed_at=datetime(2025, 3, 1))
    invalid = record(tipo="other", pucompramanha=None, landed_at=datetime(2025, 2, 1))
    monthly_df = history.monthly_gold(bronze(spark, large, outlier, corrected, invalid))
    assert [row[-1] for row in collect_tuples(monthly_df)] == [5e29, 5e29, 1000000050.0]


@pytest.fixture
def archive(spark, dirty_records, tmp_path):
    fragmented_archive = BronzeArchive(spark, str(tmp_path))
    fragmented_archive.append(dirty_records, max_records_per_file=40)
    return fragmented_archive


def test_compaction_preserves_records_and_limits_file_count_and_size(
    archive, dirty_records
):
    archive.compact(max_records_per_file=300)
    assert_same_rows(
        collect_tuples(archive.read(), *BRONZE_SCHEMA.names), dirty_records.collect()
    )
    rows_per_file = column(archive.read().groupBy(F.input_file_name()).count(), "count")
    assert max(rows_per_file) <= 300 and len(rows_per_file) == len(
        archive.read().inputFiles()
    )
    assert (
        archive.inventory().filter("file_count > 2 * ceil(record_count / 300)").count()
        == 0
    )
    archive.compact(max_records_per_file=300)
    assert archive.table.version() == 2


def test_archived_files_are_compressed_json_lines(spark, tmp_path):
    bronze_archive = BronzeArchive(spark, str(tmp_path))
    bronze_df = bronze(
        spark, *(record(dt_update=n, compramanha=None) for n in range(500))
    )
    bronze_archive.append(bronze_df.coalesce(1), max_records_per_file=100)
    bronze_archive.compact()
    compressed_files = [path.read_bytes() for path in data_files(tmp_path)]
    decompressed = b"".join(map(gzip.decompress, compressed_files))
    assert [json.loads(line)["CompraManha"] for line in decompressed.splitlines()] == [
        None
    ] * 1000
    assert (
        len(compressed_files) == 6
        and sum(map(len, compressed_files)) < len(decompressed) / 4
    )


def test_compaction_splits_oversized_file(spark, tmp_path):
    bronze_archive = BronzeArchive(spark, str(tmp_path))
    bronze_archive.append(bronze(spark, *[record()] * 25).coalesce(1))
    bronze_archive.compact(max_records_per_file=10)
    partition_stats = bronze_archive.inventory().first()
    assert partition_stats.record_count == 25 and partition_stats.largest_file <= 10


def test_json_archive_preserves_microsecond_precision(spark, tmp_path):
    landed_at = datetime(2025, 5, 31, 23, 59, 59, 999_999)
    bronze_archive = BronzeArchive(spark, str(tmp_path))
    bronze_archive.append(bronze(spark, record(landed_at=landed_at)))
    assert column(bronze_archive.read(), "landed_at") == [landed_at]


def test_purge_returns_deleted_counts_and_is_idempotent(archive, dirty_records):
    purged_counts = archive.purge(datetime(2026, 1, 10))
    assert (
        sum(purged_counts.values())
        == dirty_records.count() - archive.read().count()
        > 0
    )
    assert archive.purge(datetime(2026, 1, 10)) == {"ipca": 0, "pre": 0}


@pytest.mark.parametrize(
    "rewrite",
    [BronzeArchive.compact, lambda archive: archive.purge(datetime(2026, 1, 1))],
)
def test_rewrite_that_loses_records_is_not_committed(archive, monkeypatch, rewrite):
    def stage_with_data_loss(table, df, max_records_per_file):
        return original_stage(table, df.filter("seq > 9000"), max_records_per_file)

    original_stage = LakeTable.stage
    monkeypatch.setattr(LakeTable, "stage", stage_with_data_loss)
    with pytest.raises(VerificationError):
        rewrite(archive)
    assert archive.table.version() == 1
