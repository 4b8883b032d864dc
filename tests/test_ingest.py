"""Tests for loading real files into folder and database stores, and for exports."""

import gzip
import json
import random
import uuid
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from bondlake.capture.cursors import is_after_cursor
from bondlake.functions.times import utc_now
from bondlake.ingest import archive, export, loads, source_checks
from bondlake.ingest.backfill import backfill
from bondlake.ingest.queries import source_preview
from bondlake.plans.silver import to_silver
from bondlake.quality.freshness import delivery_changes
from bondlake.schema import CSV_NAMES, FIELDS, JSON_NAMES
from bondlake.sources.deliveries import NoReadableSourceError, open_deliveries
from bondlake.sources.lake import Lake, read_bronze
from bondlake.sources.quote_files import parse_lines
from bondlake.sources.snapshot import Snapshot
from bondlake.sources.source_tables import (
    DatabaseStore,
    DatabaseTable,
    conform_to_source_schema,
    open_store,
)
from bondlake.sources.storage import CommitLog
from tests.support import (
    HEADER,
    IPCA_TOPIC,
    NOON,
    SimulatedCrash,
    bronze,
    column,
    crash,
    csv_line,
    data_files,
    millis,
    record,
    source_row,
    source_rows,
    collect_tuples,
    write_csv,
)

LATER = datetime(2025, 6, 3, 9, 0, 0, 123_456)


@pytest.fixture
def load(spark, store, tmp_path):
    def load_lines(*lines, **options):
        location = write_csv(tmp_path / f"{uuid.uuid4().hex}.csv", *lines)
        tables = loads.get_family_tables(store)
        return loads.ingest_files(
            spark, [location], tables, str(tmp_path / "rejected"), **options
        )

    return load_lines


def delivered_names(spark, *locations):
    with open_deliveries(spark, [str(location) for location in locations]) as lines_df:
        return column(parse_lines(lines_df), "tipo")


def test_load_routes_and_timestamps_rows_idempotently(spark, load, store, tmp_path):
    names = ["título ipca", "IPCA Prefixado", "Selic", ""]
    lines = [csv_line(name) for name in names]
    for _ in range(2):
        assert load(*lines, csv_line(price="1.234,56"), load_time=LATER) == {
            "ipca": 2,
            "pre": 1,
        }
    expected = [source_row(tipo=name, dt_update=LATER) for name in names[:2]]
    assert collect_tuples(store.read("source_ipca")) == collect_tuples(
        source_rows(spark, *expected)
    )
    rejected = spark.read.parquet(str(tmp_path / "rejected")).first()
    assert (rejected.line_no, rejected.bad_value) == (6, "1.234,56")
    assert rejected.raw_line == csv_line(price="1.234,56").encode() + b"\r"


def test_load_time_defaults_to_now_and_is_shared_across_tables(load, store):
    started_at = utc_now()
    load(csv_line("IPCA"), csv_line("Prefixado"))
    (load_time,) = {
        store.read(table).first().dt_update for table in ("source_ipca", "source_pre")
    }
    assert started_at <= load_time <= utc_now()


def test_strict_mode_fails_before_any_write(load, store, tmp_path):
    load(csv_line(), strict=True)
    with pytest.raises(loads.RejectedLineError, match="line 3: bad_date '31/02/2026'"):
        load(csv_line(price="1,00"), csv_line(day="31/02/2026"), strict=True)
    assert column(store.read("source_ipca"), "pucompramanha") == [100.0]
    assert not (tmp_path / "rejected").exists()


def test_append_preserves_existing_rows_and_null_timestamps(spark, load, store):
    table = store.table("source_ipca")
    table.create()
    table.append(
        conform_to_source_schema(
            source_rows(spark, source_row(dt_update=None, tipo=None)), NOON
        )
    )
    load(csv_line(), csv_line(), mode="append", load_time=LATER)
    assert column(table.read(), "dt_update") == [None, LATER, LATER]


def test_upsert_updates_timestamps_of_changed_rows_only(load, store):
    unchanged, outdated, other = (
        csv_line(day=f"0{day}/0{day}/2025") for day in (1, 2, 3)
    )
    load(unchanged, unchanged, outdated, outdated, other, load_time=NOON)
    delivery = [
        unchanged,
        outdated,
        csv_line(day="02/02/2025", price=""),
        csv_line(day="04/04/2025"),
    ]
    for load_time in (LATER, utc_now()):
        load(*delivery, mode="upsert", load_time=load_time)
        result_df = store.read("source_ipca").withColumn("day", F.day("data_base"))
        assert collect_tuples(result_df, "day", "pucompramanha", "dt_update") == [
            (1, 100.0, NOON),
            (1, 100.0, NOON),
            (2, None, LATER),
            (3, 100.0, NOON),
            (4, 100.0, LATER),
        ]


def test_upsert_insert_count_matches_new_keys_across_deliveries(
    spark, dirty_snapshot, tmp_path
):
    tables = loads.get_family_tables(open_store(spark, f"{tmp_path}/tables"))
    lines_df = Snapshot(spark, str(dirty_snapshot)).delivered_lines()
    with loads.screened_quotes(lines_df, f"{tmp_path}/bad") as quotes_df:
        upserts = loads.upsert_into_tables(quotes_df, tables, NOON)
        new_keys = (
            delivery_changes(quotes_df).groupBy("family").sum("new_keys").collect()
        )
    assert dict(new_keys) == {
        family: upsert.inserted for family, upsert in upserts.items()
    }


def test_interrupted_upsert_preserves_existing_rows(load, store, monkeypatch):
    def fail_after_first_statement(database, first_statement, *remaining_statements):
        with database.transaction() as connection:
            connection.createStatement().executeUpdate(first_statement)
            if remaining_statements:
                crash()

    load(csv_line())
    monkeypatch.setattr(CommitLog, "commit", crash)
    monkeypatch.setattr(DatabaseStore, "execute", fail_after_first_statement)
    with pytest.raises(SimulatedCrash):
        load(csv_line(price="1,00"), mode="upsert")
    assert column(store.read("source_ipca"), "pucompramanha") == [100.0]


def test_check_loads_accepts_table_or_query(load, store):
    load(csv_line(), csv_line(), load_time=NOON)
    sources = {"empty": "source_pre", "query": "SELECT * FROM source_ipca WHERE 1 = 1"}
    assert collect_tuples(source_checks.check_loads(store, sources)) == [
        ("empty", 0, 0, 0, None, None, None),
        ("query", 2, 1, 0, NOON, NOON, datetime(2025, 6, 2)),
    ]


def test_replacing_database_table_preserves_column_default(spark, database):
    table = database.table("quotes")
    table.create()
    table.replace(source_rows(spark, source_row(dt_update=None)))
    database.execute('INSERT INTO quotes ("CompraManha") VALUES (1.0)')
    assert [timestamp is None for timestamp in column(table.read(), "dt_update")] == [
        True,
        False,
    ]


def test_database_read_is_partitioned_and_pushes_down_cursor_filter(spark, database):
    days = [
        None,
        *(datetime(2025, 6, day) for day in range(1, 10)),
        datetime(2925, 6, 10),
    ]
    source_df = source_rows(
        spark, *(source_row(data_base=day, dt_update=day) for day in days)
    )
    table = database.table("quotes")
    table.create()
    table.append(source_df)
    assert table.read().select(F.spark_partition_id()).distinct().count() == 3
    assert collect_tuples(table.read()) == collect_tuples(source_df)
    changed_df = table.read().filter(is_after_cursor(days[8]))
    assert column(changed_df, "dt_update") == days[9:]
    assert (
        "*GreaterThan(dt_update"
        in changed_df._jdf.queryExecution().executedPlan().toString()
    )


def test_extract_is_read_only(spark, dirty_snapshot):
    table = open_store(spark, str(dirty_snapshot)).table("source_pre")
    with pytest.raises(PermissionError):
        table.replace(table.read())


def test_preview_returns_five_rows_from_each_source_table(spark, snapshot):
    preview_rows = source_preview(spark, str(snapshot)).collect()
    for table in Snapshot(spark, str(snapshot)).source_tables():
        counts = Counter(
            repr(row[1:]) for row in preview_rows if row.source_table == table.name
        )
        assert counts.total() == 5 and counts <= Counter(
            map(repr, collect_tuples(table.read()))
        )


def test_missing_empty_or_unreadable_file_falls_back_to_mirror(spark, tmp_path):
    mirror = write_csv(tmp_path / "my copy.csv", csv_line("copy"))
    (tmp_path / "empty.csv").touch()
    (tmp_path / "broken.csv.gz").write_text("made up for the test")
    primaries = [
        tmp_path / name for name in ("missing.csv", "empty.csv", "broken.csv.gz")
    ]
    for primary in (*primaries, "unknown://host/quotes.csv"):
        assert delivered_names(spark, primary, mirror) == ["copy"]
    assert delivered_names(
        spark, write_csv(tmp_path / "a.csv", csv_line("own")), mirror
    ) == ["own"]
    with pytest.raises(NoReadableSourceError):
        delivered_names(spark, tmp_path / "missing.csv")


def test_each_delivery_falls_back_independently(spark, tmp_path):
    portal = tmp_path / "the portal"
    mirror = tmp_path / "local" / "mirror"
    write_csv(portal / "1.csv", csv_line("portal 1"))
    for number in (1, 2):
        write_csv(mirror / f"{number}.csv", csv_line(f"mirror {number}"))
    compressed = gzip.compress(f"{HEADER}\n{csv_line('mirror 3')}\n".encode())
    (mirror / "3.csv.gz").write_bytes(compressed)
    # Simulate truncated downloads. The second has no mirror copy.
    for number in (3, 4):
        (portal / f"{number}.csv.gz").write_bytes(compressed[:-20])
    assert delivered_names(spark, portal, mirror) == [
        "mirror 2",
        "mirror 3",
        "portal 1",
    ]


def test_delivery_is_deduplicated_across_folder_and_file_sources(spark, tmp_path):
    write_csv(tmp_path / "portal" / "q 1.csv", csv_line("portal"))
    mirror = write_csv(tmp_path / "mirror" / "q 1.csv", csv_line("copy"))
    assert delivered_names(spark, tmp_path / "portal", mirror) == ["portal"]
    assert delivered_names(spark, mirror, tmp_path / "portal") == ["copy"]


def test_one_unreadable_file_triggers_fallback_for_entire_delivery(spark, tmp_path):
    for source in ("portal", "mirror"):
        for name in "ab":
            write_csv(
                tmp_path / source / "monday" / f"{name}.csv",
                csv_line(f"{source} {name}"),
            )
    # Simulate a checksum mismatch so that reading an uncompressed file fails.
    (tmp_path / "portal" / "monday" / ".b.csv.crc").write_bytes(
        b"crc\0\0\0\2\0" + bytes(4)
    )
    names = delivered_names(spark, tmp_path / "portal", tmp_path / "mirror")
    assert names == ["mirror a", "mirror b"]


def test_job_count_does_not_grow_with_corrupt_file_count(spark, tmp_path):
    def count_jobs(num_corrupt_files):
        folder = tmp_path / str(num_corrupt_files)
        write_csv(folder / "good.csv", csv_line("good"))
        for number in range(num_corrupt_files):
            (folder / f"{number}.csv.gz").write_bytes(b"made up for the test")
        spark.sparkContext.setJobGroup(str(folder), "opening")
        with open_deliveries(spark, [str(folder)]) as lines_df:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
            assert lines_df.count() == 2
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(folder)))

    assert count_jobs(1) == count_jobs(6)


def test_empty_load_truncates_tables_only_with_allow_empty(
    spark, load, store, tmp_path
):
    load(csv_line())
    (tmp_path / "inbox").mkdir()
    (tmp_path / "page.csv").write_text(
        "<html>An error page, made up for the test</html>"
    )
    target_args = (loads.get_family_tables(store), str(tmp_path / "bad"))
    for location, strict in [("inbox", False), ("page.csv", True)]:
        with pytest.raises(loads.EmptyLoadError):
            loads.ingest_files(
                spark, [str(tmp_path / location)], *target_args, strict=strict
            )
    assert store.read("source_ipca").count() == 1
    counts = loads.ingest_files(
        spark, [str(tmp_path / "inbox")], *target_args, allow_empty=True
    )
    assert counts == {"ipca": 0, "pre": 0}


def test_upsert_does_not_truncate_long_names(spark, database, monkeypatch):
    source_df = source_rows(spark, source_row(tipo="x" * 40_000))
    with pytest.raises(ValueError, match="Derby cannot compare"):
        database.table("quotes").upsert(source_df)

    statements = []
    monkeypatch.setattr(DatabaseTable, "_write", lambda *_: None)
    monkeypatch.setattr(
        DatabaseStore, "execute", lambda _, *sql: statements.extend(sql)
    )
    open_store(spark, "jdbc:postgresql://db.invalid/quotes").table("quotes").upsert(
        source_df
    )
    assert len(statements) == 3 and "CAST" not in " ".join(statements)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 5000)
    lines = [csv_line(str(line_no)) for line_no in range(2, 1000)]
    write_csv(tmp_path / "a.csv", *lines, encoding="utf-8-sig")
    header, *reordered = (
        ";".join(reversed(line.split(";"))) for line in [HEADER, *lines]
    )
    write_csv(tmp_path / "b.csv", *reordered, header=header)
    with open_deliveries(spark, [str(tmp_path)]) as lines_df:
        assert lines_df.select(F.spark_partition_id()).distinct().count() > 10
        matched_df = parse_lines(lines_df).filter("tipo = line_no AND reason IS NULL")
        assert matched_df.count() == 2 * len(lines)


def test_large_file_is_restored_as_part_files_with_headers(spark, tmp_path):
    text = F.when(F.col("id") == 1, HEADER).otherwise(csv_line())
    df = spark.range(1, 50_002).select(F.lit(7).cast("long"), "id", text.cast("binary"))
    df.toDF("file_id", "line_no", "raw_line").write.parquet(
        str(tmp_path / "csv_lines.parquet")
    )
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.restore_files(
        snapshot.file_lines().select("file_id").distinct(), f"{tmp_path}/out"
    )
    assert len(data_files(tmp_path / "out")) == 3
    assert delivered_names(spark, tmp_path / "out") == ["Papel IPCA+"] * 50_000


def test_backfill_limits_records_per_json_file_and_is_idempotent(spark, tmp_path):
    lines = [csv_line(price="")] * 5 + [csv_line("ipca"), csv_line("")]
    location = write_csv(tmp_path / "quotes.csv", *lines)
    lake = Lake.under(str(tmp_path / "lake"))
    for _ in range(2):
        counts = backfill(
            spark, [location], lake, str(tmp_path / "bad"), max_records_per_file=2
        )
        assert counts == {IPCA_TOPIC: 5, "postgres-source_pre": 2}
    lines_per_file = [
        path.read_text().splitlines() for path in data_files(lake.bronze("ipca"))
    ]
    assert sorted(map(len, lines_per_file)) == [1, 2, 2]
    expected = record(pucompramanha=None, dt_update=millis(date(2025, 11, 10)))
    assert json.loads(lines_per_file[0][0]) == {
        JSON_NAMES[name]: expected[name] for name in FIELDS
    }

    backfill(
        spark,
        [write_csv(tmp_path / "more.csv", csv_line())],
        lake,
        str(tmp_path / "bad"),
    )
    assert read_bronze(spark, lake.bronze("ipca")).count() == 6


@pytest.mark.parametrize("adaptive", [True, False])
def test_transcoding_preserves_line_order(
    spark, dirty_snapshot, tmp_path, configure, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    decoded_df = archive.decode_lines(Snapshot(spark, str(dirty_snapshot)).file_lines())
    archive.write_utf8_files(decoded_df, str(tmp_path / "utf8"))
    lines = sorted(decoded_df.collect())
    for file_id in {line.file_id for line in lines}:
        parts = sorted(data_files(tmp_path / "utf8" / f"file_id={file_id}"))
        expected = "".join(
            line.line_text + "\n" for line in lines if line.file_id == file_id
        )
        assert b"".join(part.read_bytes() for part in parts).decode() == expected


def test_exported_quotes_round_trip(spark, tmp_path):
    names = ["título", ' a;"b" ', "#1", None]
    silver_df = to_silver(
        bronze(spark, *(record(tipo=name, vendamanha=None) for name in names))
    )
    assert export.export_quotes(silver_df.repartition(3), str(tmp_path / "out")) == 4
    for path in data_files(tmp_path / "out"):
        assert path.read_text("latin-1").startswith(HEADER + "\n")
    with open_deliveries(spark, [str(tmp_path / "out")]) as lines_df:
        assert collect_tuples(parse_lines(lines_df), *CSV_NAMES) == collect_tuples(
            silver_df, *CSV_NAMES
        )


def test_exported_names_are_quoted_only_for_semicolons_or_double_quotes(
    spark, tmp_path
):
    def to_csv_field(name):
        text = (
            name.encode("latin-1", "replace")
            .decode("latin-1")
            .translate({10: " ", 13: " "})
        )
        return '"' + text.replace('"', '""') + '"' if set(text) & set(';"') else text

    rng = random.Random(6)
    alphabet = 'a ;"\\#\t\0\r\n\x85é€😀'
    names = {"".join(rng.choices(alphabet, k=rng.randrange(4))) for _ in range(3000)}
    silver_df = to_silver(bronze(spark, *(record(tipo=name) for name in names)))
    export.export_quotes(silver_df, f"{tmp_path}/out")
    lines = column(export.read_exported_lines(spark, f"{tmp_path}/out"), "line_text")
    assert lines == sorted(csv_line(to_csv_field(name)) for name in names)
