"""Incremental publishing of Silver, Gold and the report."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from bondlake.operators.frames import map_concurrently
from bondlake.plans.incremental import GoldStore, SilverStore
from bondlake.plans.refresh import read_combined_gold, publish_report
from bondlake.plans.silver import decode_times, has_prices
from bondlake.schema import FIELDS, GOLD_SCHEMA, SILVER_SCHEMA
from bondlake.sources.lake import Lake, read_report, stream_records
from bondlake.sources.storage import CommitLog, Folder
from bondlake.sources.table import LakeTable, Partition
from bondlake.streaming.runner import MicroBatchId, start_stream

# Marker file indicating that a published layer is partitioned like its state table.
_PARTITIONED = "_partitioned"


class IncrementalLake:
    """Applies new Bronze files and source deletes to the folders that a full refresh writes.

    The published layers lack the millisecond precision and tie-breakers that a merge needs, so
    exact copies are kept in `state_folder`. An update merges into those, then overwrites only the
    published quote months and name buckets that changed. Every step is idempotent.
    """

    def __init__(self, spark: SparkSession, lake: Lake, state_folder: str):
        self.lake = lake
        self.silver = SilverStore(spark, f"{state_folder}/silver")
        self._spark = spark
        self._state_folder = state_folder
        self._gold = GoldStore(spark, f"{state_folder}/gold", self.silver)
        self._published = CommitLog(spark, f"{state_folder}/published")

    def update(self) -> DataFrame:
        """Ingest unprocessed Bronze files and return the published report."""

        def merge_batch(records: DataFrame, batch_id: MicroBatchId) -> None:
            self.silver.merge(records, batch_id.stream, batch_id.number)

        records = stream_records(self._spark, self.lake).filter(has_prices())
        new_records = records.select("seq", "family", *FIELDS)
        start_stream(
            new_records, merge_batch, f"{self._state_folder}/bronze", None
        ).awaitTermination()
        return self._publish()

    def sync_deletes(self, source_records: DataFrame) -> DataFrame:
        """Delete keys that no longer exist in the source tables and return the published report.

        Bronze retains their records, so run this again after a full refresh or a compaction.
        """
        self.silver.delete_missing(source_records, f"{self._state_folder}/deleted")
        return self._publish()

    def _publish(self) -> DataFrame:
        self._gold.refresh()
        log_version = self._published.version()
        published_versions = self._published.read(log_version)
        layers = {
            "silver": (self.silver.table, self.lake.silver, _select_silver_columns),
            "gold": (self._gold.table, self.lake.gold, _select_gold_columns),
        }
        current_versions = {
            name: table.version() for name, (table, _, _) in layers.items()
        }

        def sync_layer(layer_and_family: tuple[str, str]) -> bool:
            layer, family = layer_and_family
            table, get_path, columns = layers[layer]
            folder = Folder(self._spark, get_path(family))
            since_version = (
                published_versions.get(layer, 0) if folder.has(_PARTITIONED) else 0
            )
            changed_partitions = {
                part for part in table.changed_since(since_version) if part[0] == family
            }
            if changed_partitions or not since_version:
                _overwrite_partitions(
                    folder, table, changed_partitions, columns, whole=not since_version
                )
            return bool(changed_partitions) or not since_version

        targets = [(layer, family) for layer in layers for family in self.lake.families]
        if any(map_concurrently(self._spark, targets, sync_layer).values()):
            publish_report(read_combined_gold(self._spark, self.lake), self.lake)
        if current_versions != published_versions:
            self._published.commit(current_versions, log_version)
        return read_report(self._spark, self.lake)


def _select_silver_columns(rows: DataFrame) -> DataFrame:
    return decode_times(rows).select(*SILVER_SCHEMA.names, "quote_month")


def _select_gold_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*GOLD_SCHEMA.names, "bucket")


def _overwrite_partitions(
    folder: Folder,
    table: LakeTable,
    partitions: Collection[Partition],
    columns: Callable[[DataFrame], DataFrame],
    whole: bool,
) -> None:
    """Overwrite the given partitions of one family, or its entire folder if `whole` is set."""
    partition_column = table.partition_by[-1]
    mode = "static" if whole else "dynamic"
    writer = columns(table.read(partitions)).write.option(
        "partitionOverwriteMode", mode
    )
    writer.parquet(folder.path, "overwrite", partitionBy=partition_column)
    for _, partition_value in set(partitions) - table.partitions():
        empty_df = columns(table.load([])).drop(partition_column)
        empty_df.write.parquet(
            folder.child(f"{partition_column}={partition_value}"), "overwrite"
        )
    if whole:
        folder.publish_json(_PARTITIONED, partition_column)
