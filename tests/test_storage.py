from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from bondlake.operators.frames import create_local_df
from bondlake.schema import LONG, STRING, struct_of
from bondlake.scratch import scratch_folder
from bondlake.sources.lake import Lake, bronze_folder
from bondlake.sources.storage import CommitLog, ConcurrentWriteError, Folder
from bondlake.sources.table import LakeTable
from tests.support import SimulatedCrash, column, crash, collect_tuples

SCHEMA = struct_of(part=STRING, key=LONG, value=LONG)
ROWS = [(None, 4, 40), ("a", None, 20), ("a", 1, 10), ("b=/ %é", 3, 30)]


@pytest.fixture
def table(spark, tmp_path):
    lake_table = LakeTable(spark, str(tmp_path), SCHEMA, ["part"])
    lake_table.append(create_local_df(spark, ROWS, SCHEMA))
    return lake_table


def test_special_partition_values_round_trip_and_can_be_filtered(table):
    assert collect_tuples(table.read()) == ROWS
    for partition in table.partitions_of(table.read()):
        expected_df = table.read().filter(table.is_in([partition]))
        assert (
            collect_tuples(table.read([partition])) == collect_tuples(expected_df) != []
        )


def test_upsert_rewrites_only_affected_partitions(spark, table):
    before_df = table.read()
    table.upsert(
        create_local_df(spark, [("a", None, 21), ("a", 2, 22)], SCHEMA), ["part", "key"]
    )
    assert column(table.read(), "value") == [10, 21, 22, 30, 40]
    assert table.changed_since(1) == {("a",)}
    assert collect_tuples(before_df) == collect_tuples(table.read(version=1)) == ROWS
    assert [Path(folder).name for folder in table.retired_folders()] == ["part=a"]


def test_upsert_can_delete_all_rows_in_partition(spark, table):
    table.upsert(
        create_local_df(spark, [(None, 4, 0)], SCHEMA), ["key"], keep=F.col("value") > 0
    )
    assert collect_tuples(table.read()) == ROWS[1:]


def test_skewed_partition_is_written_by_multiple_tasks(spark, table, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    df = spark.range(0, 200_000, numPartitions=8)
    table.replace(
        df.selectExpr("IF(id < 10, 'small', 'large') part", "id key", "id value")
    )
    assert len(table.read([("small",)]).inputFiles()) == 1
    assert len(table.read([("large",)]).inputFiles()) == 8


def test_crash_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    monkeypatch.setattr(CommitLog, "commit", crash)
    with pytest.raises(SimulatedCrash):
        table.replace(create_local_df(spark, [("a", 9, 9)], SCHEMA))
    assert collect_tuples(table.read()) == ROWS


def test_append_batch_is_idempotent(spark, table):
    for batch_id in (0, 0, 1, 0):
        table.append_batch(
            create_local_df(spark, [("c", batch_id, 0)], SCHEMA), "feed", batch_id
        )
    assert column(table.read([("c",)]), "key") == [0, 1]


def test_stale_commit_raises_concurrent_write_error(spark, table, tmp_path):
    version = table.version()
    LakeTable(spark, str(tmp_path), SCHEMA, ["part"]).append(table.read())
    with pytest.raises(ConcurrentWriteError):
        table.commit(version, replacing=None)


def test_partial_write_is_not_visible_to_readers(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    df = create_local_df(spark, ROWS, SCHEMA)
    with pytest.raises(SimulatedCrash):
        folder.publish("batch", lambda path: df.write.parquet(path) or crash())
    assert folder.read_published(SCHEMA).count() == 0
    folder.publish("batch", df.write.parquet)
    folder.publish("batch", crash)
    assert collect_tuples(folder.read_published(SCHEMA)) == ROWS


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bondlake.sources.table.MERGE_FOLDERS", 2)
    lake_table = LakeTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(7):
        lake_table.append_batch(create_local_df(spark, ROWS, SCHEMA), "feed", batch_id)
    assert len(lake_table.folders()) == 3 and lake_table.marks() == {"feed": 6}
    assert collect_tuples(lake_table.read()) == [row for row in ROWS for _ in range(7)]


def test_orphaned_claim_does_not_block_retry(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_json("_claims/batch", "_pending-long-gone")
    folder.publish("batch", create_local_df(spark, ROWS, SCHEMA).write.parquet)
    assert collect_tuples(folder.read_published(SCHEMA)) == ROWS


def test_retry_completes_interrupted_rename(spark, tmp_path, monkeypatch):
    def simulate_non_atomic_rename(folder, src, dst):
        if (tmp_path / src).is_file():
            return original_rename(folder, src, dst)
        first_file = folder.names(f"{src}/*")[0]
        return crash(original_rename(folder, first_file, first_file.replace(src, dst)))

    folder = Folder(spark, str(tmp_path))
    original_rename = Folder._rename
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "_rename", simulate_non_atomic_rename)
        folder.publish(
            "batch", create_local_df(spark, ROWS, SCHEMA).repartition(3).write.parquet
        )
    assert 0 < folder.read_published(SCHEMA).count() < len(ROWS)
    folder.publish("batch", crash)
    assert collect_tuples(folder.read_published(SCHEMA)) == ROWS


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second
    assert urlparse(first).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_lake_supports_per_family_roots_and_tables():
    lake = Lake({"ipca": "s3a://one", "pre": "/two"}, {"pre": "public.fixed"})
    assert lake.bronze("ipca") == "s3a://one/raw-data/kafka/postgres-source_ipca"
    assert lake.bronze("pre") == "/two/raw-data/kafka/postgres-fixed"
    assert lake.silver("pre") == "/two/processed-data/pre/silver"
    assert lake.gold("ipca") == "s3a://one/analytics/ipca/gold"


@pytest.mark.parametrize("name", ["..", "a/../b", "_hidden", "*", ""])
def test_rejects_path_traversal_and_unsafe_folder_names(name):
    with pytest.raises(ValueError):
        bronze_folder("/lake", name)
    with pytest.raises(ValueError):
        Lake.under("/lake", [name])
