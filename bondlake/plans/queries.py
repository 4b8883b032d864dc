"""Jobs that build and maintain the layers, run against the snapshot in `data_dir`."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.capture.polling import to_records
from bondlake.operators.frames import map_concurrently, union_all
from bondlake.plans import gold, history, refresh, silver
from bondlake.plans.chain import Pipeline
from bondlake.plans.incremental import GoldStore, SilverStore
from bondlake.plans.maintenance import BronzeArchive, landed_before
from bondlake.plans.publishing import IncrementalLake
from bondlake.schema import FAMILIES, FIELDS, SILVER_SCHEMA
from bondlake.scratch import scratch_folder
from bondlake.sources.lake import Lake, union_families, read_silver
from bondlake.sources.snapshot import (
    MID_JANUARY,
    YEAR_START,
    Snapshot,
    split_by_arrival_time,
    land_records,
)
from bondlake.sources.source_tables import open_store
from bondlake.sources.table import LakeTable
from bondlake.sources.topics import open_topics

_SMALL_FILES = 128
_SMALL_FILE_RECORDS = 10_000


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver for each family and return its rows.

    Silver holds the latest version of every quote that has both prices, with decoded timestamps.
    """
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.scratch_lake()
    map_concurrently(
        spark,
        lake.families,
        lambda family: silver.build_silver(snapshot.bronze(family), lake, family),
    )
    return union_families(
        spark,
        lake.families,
        SILVER_SCHEMA,
        lambda family: read_silver(spark, lake.silver(family)),
    )


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and then Gold for each family, and return the Gold rows.

    Gold holds the mean prices, mean rate, price range and quote count of every bond name.
    """
    return refresh.read_combined_gold(spark, _build_lake(spark, data_dir))


def gold_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank bonds across all families by mean buy price, highest first."""
    quotes = silver.get_latest_valid_records(Snapshot(spark, data_dir).bronze())
    return gold.build_ranking_report(gold.to_gold(quotes, ["tipo", "family"]))


def lake_readback_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and Gold, then read them back and return their counts.

    Both layers of a family must cover the same number of quotes; otherwise a write lost data.
    """
    return refresh.readback(spark, _build_lake(spark, data_dir))


def lake_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake from Bronze's JSON folders and return the run summary per family."""
    return refresh.refresh_lake(
        spark, Snapshot(spark, data_dir).restore_bronze()
    ).summary


def lake_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    pauses: Sequence[datetime] = (YEAR_START, MID_JANUARY),
) -> DataFrame:
    """Apply each Bronze batch and then the source deletes to a lake; return each run's report.

    A run's cost scales with the changed data, whereas a full refresh rescans all of Bronze.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "incremental")
    lake = Lake.under(f"{work_dir}/lake", snapshot.families() or FAMILIES)
    incremental_lake = IncrementalLake(spark, lake, f"{work_dir}/state")
    reports = []
    for batch_id, records in enumerate(
        split_by_arrival_time(snapshot.bronze(), "landed_at", pauses)
    ):
        land_records(records, lake, f"instalment-{batch_id}")
        reports.append(incremental_lake.update())
    reports.append(incremental_lake.sync_deletes(to_records(snapshot.source_rows())))
    runs = enumerate(reports, 1)
    return union_all(
        report.select(F.lit(run_no).alias("run_no"), "*") for run_no, report in runs
    )


def csv_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delivered files through the full pipeline on an empty lake; return the ranking."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "chain")
    locations = snapshot.restore_locations(f"{work_dir}/files")
    store = open_store(spark, f"{work_dir}/tables")
    topics = open_topics(spark, f"{work_dir}/topics")
    pipeline = Pipeline(
        spark, store, topics, Lake.under(f"{work_dir}/lake"), f"{work_dir}/state"
    )
    report = pipeline.run(
        locations, snapshot.fetch_log(named_by="delivery_id"), allow_empty=True
    )
    return report.drop("report_rank", "family")


def earliest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest Silver quotes per family, by quote date."""
    return silver.earliest_quotes(Snapshot(spark, data_dir).bronze())


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_START
) -> DataFrame:
    """Return a point-in-time view of Silver, based on update timestamps.

    This reproduces the input of a report run at `as_of`, before later corrections.
    """
    return silver.silver_as_of(Snapshot(spark, data_dir).bronze(), as_of)


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the Gold measures by bond, name and family, with a grand total."""
    quotes = silver.get_latest_valid_records(Snapshot(spark, data_dir).bronze())
    return gold.rollup(silver.decode_times(quotes))


def silver_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    pauses: Sequence[datetime] = (YEAR_START, MID_JANUARY),
) -> DataFrame:
    """Build Silver in batches split at `pauses`; label each row's change since the first batch.

    The result matches a full rebuild without rescanning earlier Bronze records.
    """
    store = _build_incremental_silver(spark, data_dir, pauses)
    change_kind = (
        F.when(F.col("updated_in") == 1, "kept")
        .when(F.col("inserted_in") == 1, "updated")
        .otherwise("inserted")
    )
    return store.read().select(
        "seq", "family", change_kind.alias("change_kind"), *SILVER_SCHEMA.names
    )


def silver_partition_restate(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Load Silver up to `cutoff`, merge the rest, and report which partitions were rewritten.

    Late records that are invalid or superseded by an existing version cause no rewrite.
    """
    table = _build_incremental_silver(spark, data_dir, [cutoff]).table
    per_partition = table.read().groupBy("family", "quote_month")
    return per_partition.agg(
        F.count_if(F.col("inserted_in") == 1).alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.count_if(F.col("updated_in") > 1).alias("rows_changed"),
    ).withColumn("rewritten", table.is_in(table.changed_since(1)))


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Build Gold up to `cutoff`, apply the rest, and return it with a `refreshed` flag per name."""
    work_dir = scratch_folder(spark, "gold")
    silver_store = SilverStore(spark, f"{work_dir}/silver")
    gold_store = GoldStore(spark, f"{work_dir}/gold", silver_store)
    batches = split_by_arrival_time(
        Snapshot(spark, data_dir).bronze(), "landed_at", [cutoff]
    )
    for batch_id, batch in enumerate(batches):
        silver_store.merge(batch, "bronze", batch_id)
        gold_store.refresh()
    gold_df = gold_store.read()
    return gold_df.withColumn("refreshed", F.col("updated_in") > 1).drop("updated_in")


def silver_delete_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete and return the Silver quotes that no longer exist in the source tables.

    Timestamp-based change capture cannot detect deletes.
    """
    store = _build_incremental_silver(spark, data_dir, pauses=[])
    source_records = to_records(Snapshot(spark, data_dir).source_rows())
    deleted = store.delete_missing(source_records, scratch_folder(spark, "deleted"))
    return deleted.select("seq", "family", *SILVER_SCHEMA.names)


def quote_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every quote to a table and return it.

    The table records which values were current at any time, and when each was superseded.
    """
    versions = history.version_history(Snapshot(spark, data_dir).bronze())
    table = LakeTable(spark, scratch_folder(spark, "history"), versions.schema)
    table.replace(versions)
    return table.read()


def gold_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold's quote count and mean buy price as of each month end.

    Only records landed by then are included, which shows the effect of late-arriving data.
    """
    return history.monthly_gold(Snapshot(spark, data_dir).bronze())


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore Bronze as many small JSON files, compact them, and return stats per partition.

    Listing and opening small files would otherwise cost more than reading them.
    """
    records = Snapshot(spark, data_dir).bronze()
    archive = BronzeArchive(spark, scratch_folder(spark, "bronze"))
    archive.append(
        records, min(records.count() // _SMALL_FILES + 1, _SMALL_FILE_RECORDS)
    )
    archive.compact()
    return archive.inventory().drop("largest_file")


def bronze_version_purge(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Purge records invalid or superseded at `cutoff`; return the rest with a retention reason.

    Reloads keep adding duplicates to Bronze. This reclaims the space without changing Silver.
    """
    archive = BronzeArchive(
        spark, scratch_folder(spark, "bronze"), file_format="parquet"
    )
    archive.append(Snapshot(spark, data_dir).bronze())
    archive.purge(cutoff)
    reason = F.when(landed_before(cutoff), "current_at_cutoff").otherwise("recent")
    return archive.read().select(
        "seq", "family", reason.alias("reason"), "landed_at", *FIELDS
    )


def _build_lake(spark: SparkSession, data_dir: str) -> Lake:
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.scratch_lake()
    refresh.build_layers(spark, lake, snapshot.bronze)
    return lake


def _build_incremental_silver(
    spark: SparkSession, data_dir: str, pauses: Sequence[datetime]
) -> SilverStore:
    """Build a `SilverStore` whose version n covers records landed before the nth time in `pauses`."""
    store = SilverStore(spark, scratch_folder(spark, "silver"))
    batches = split_by_arrival_time(
        Snapshot(spark, data_dir).bronze(), "landed_at", pauses
    )
    for batch_id, batch in enumerate(batches):
        store.merge(batch, "bronze", batch_id)
    return store
