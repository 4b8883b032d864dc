import pytest

from bondlake.cli import main
from tests.support import HEADER, column, csv_line, data_files, write_csv


@pytest.fixture
def run(spark, tmp_path, capsys):
    write_csv(
        tmp_path / "quotes.csv", csv_line(), csv_line("Prefixado", price="250,50")
    )

    def run_cli(command):
        main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out

    return run_cli


def test_pipeline_stages_run_individually(run, tmp_path):
    store_args = "--store ~/db --table pre=fixed"
    lake_args = "--lake ~/lake --family-root pre=~/other"
    run(f"ingest --files ~/missing.csv ~/quotes.csv {store_args} --quarantine ~/bad")
    assert "|fixed       |1 " in run(f"check {store_args}")
    run(f"capture {store_args} --topics ~/topics --state ~/state")
    run(f"land --topics ~/topics {lake_args} --table pre=fixed --state ~/state")
    run(
        f"backfill --files ~/quotes.csv {lake_args} --table pre=fixed --quarantine ~/bad"
    )
    assert "|pre   |2          |0           |1 " in run(
        f"refresh {lake_args} --table pre=fixed"
    )
    assert "|pre   |gold  |1 " in run(f"readback {lake_args}")
    report = run(f"report {lake_args}")
    assert report.index("250.5") < report.index("100.0")

    run(f"export {lake_args} --output ~/export")
    (exported_file,) = data_files(tmp_path / "export" / "ipca")
    assert exported_file.read_text() == f"{HEADER}\n{csv_line()}\n"
    assert (tmp_path / "other" / "raw-data" / "kafka" / "postgres-fixed").is_dir()


def test_incremental_update_with_compaction_matches_full_refresh(run, tmp_path):
    topic_args = "--topics ~/topics"
    lake_args = "--lake ~/lake --state ~/state"
    write_csv(tmp_path / "later.csv", csv_line(price="777,70"))
    for filename in ("quotes.csv", "later.csv"):
        run(f"ingest --files ~/{filename} --store ~/db --quarantine ~/bad")
        run(f"capture --store ~/db {topic_args} --state ~/state")
        run(f"land {topic_args} {lake_args} --unique-offsets")
        run("compact --lake ~/lake --purge")
        update_output = run(f"update {lake_args}")
    report = run("report --lake ~/lake")
    counts = run("readback --lake ~/lake")
    assert report.index("777.7") < report.index("250.5")

    assert run("refresh --lake ~/lake").startswith(update_output)
    assert (run("report --lake ~/lake"), run("readback --lake ~/lake")) == (
        report,
        counts,
    )
    assert "250.5" not in run(f"sync-deletes --store ~/db {lake_args}")


def test_streaming_commands(run, tmp_path):
    write_csv(
        tmp_path / "inbox" / "monday.csv", csv_line(price="250,50"), csv_line(price="")
    )
    assert "|monday.csv|2 " in run(
        "inbox --folder ~/inbox --target ~/db --state ~/state"
    )
    topic_args = "--topics ~/topics --state ~/state"
    run(f"capture --store ~/db {topic_args}")
    assert "250.5" in run(
        f"live-silver {topic_args} --target ~/silver --quarantine ~/bad"
    )
    assert "|2            |0 " in run(
        f"monitor --kind quality {topic_args} --target ~/quality"
    )
    assert "250.5" in run(f"live {topic_args} --lake ~/lake --unique-offsets")
    assert "|ipca" not in run(f"resend --store ~/db {topic_args} --lake ~/lake")


def test_end_to_end_snapshot_passes_audits(spark, run, tmp_path):
    def run_query(name):
        run(f"query --name {name} --snapshot ~/snapshot --save ~/{name}")
        return spark.read.parquet(str(tmp_path / name))

    tied_versions = [csv_line(price=price) for price in ("1,00", "250,50", "2,00")]
    write_csv(tmp_path / "files" / "quotes.csv", *tied_versions)
    pipeline_args = (
        "--files ~/missing ~/files --store ~/db --table ipca=linked --topics ~/topics"
    )
    pipeline_args += " --lake ~/lake --state ~/state"
    assert "250.5" in run(f"run {pipeline_args}")
    report = run("report --lake ~/lake")

    run(f"snapshot {pipeline_args} --output ~/snapshot")
    assert run("query --name gold_ranking --snapshot ~/snapshot") == report
    assert (
        run_query("source_silver_reconcile").count()
        == run_query("capture_blind_spots").count()
        == 0
    )
    assert (
        column(run_query("stage_freshness").filter("family = 'ipca'"), "days_behind")
        == [0] * 5
    )
    assert column(run_query("csv_source_fallback"), "outcome") == ["fallback"]
