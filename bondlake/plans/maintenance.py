"""Bronze maintenance: compact small files and purge records that Silver no longer needs."""

import logging
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.times import month_start, timestamp
from bondlake.operators.frames import fingerprint, row_hash, map_concurrently
from bondlake.operators.skew import Lookup
from bondlake.operators.verification import VerificationError
from bondlake.plans.silver import get_latest_valid_records, has_prices
from bondlake.schema import (
    BRONZE_SCHEMA,
    DATE,
    FAMILY_KEY,
    VERSION_COLUMNS,
    with_json_field_names,
)
from bondlake.sources.table import LakeTable

log = logging.getLogger(__name__)

MAX_RECORDS_PER_FILE = 100_000

_PARTITION_COLUMNS = ["family", "landing_month"]


class BronzeArchive:
    """Bronze records and their provenance, partitioned by family and landing month.

    Rewrites are staged in new folders, verified by reading them back, and then committed
    atomically. All records remain readable if the job is interrupted at any point.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "json"):
        schema = with_json_field_names(BRONZE_SCHEMA).add("landing_month", DATE)
        self.table = LakeTable(spark, path, schema, _PARTITION_COLUMNS, file_format)

    def read(self) -> DataFrame:
        return _lowercase_column_names(self.table.read())

    def append(
        self, records: DataFrame, max_records_per_file: int = MAX_RECORDS_PER_FILE
    ) -> None:
        """Append records without a shuffle, which can produce many small files."""
        version = self.table.version()
        with_month = records.withColumn(
            "landing_month", month_start(F.col("landed_at"))
        )
        self.table.commit(version, self.table.stage(with_month, max_records_per_file))

    def inventory(self) -> DataFrame:
        """Return total and valid record counts, the `seq` range and file stats per partition."""
        return _partition_stats(self.table.read())

    def compact(self, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
        """Rewrite partitions that have an oversized file or over twice their target file count."""
        table = self.table
        version = table.version()
        target_files = F.ceil(F.col("record_count") / max_records_per_file)
        needs_compaction = (F.col("file_count") > 2 * target_files) | (
            F.col("largest_file") > max_records_per_file
        )
        plan = Lookup(
            self.inventory()
            .filter(needs_compaction)
            .select(*_PARTITION_COLUMNS, "record_count", target_files.alias("files"))
        )
        expected_counts = self._record_counts(plan.table)
        if not expected_counts:
            return

        # Salt each partition across one task per target file. A task only starts another file
        # when it exceeds the record limit, so the file count stays below twice the target.
        records = plan.join(table.read(expected_counts), _PARTITION_COLUMNS)
        repartitioned = records.repartition(
            *_PARTITION_COLUMNS, F.pmod(F.xxhash64("seq"), "files")
        )
        staged = table.stage(repartitioned, max_records_per_file)
        actual_counts = self._record_counts(_partition_stats(table.load(staged)))
        if actual_counts != expected_counts:
            raise VerificationError(
                f"Compaction wrote {actual_counts} records instead of {expected_counts}"
            )
        table.commit(version, staged, expected_counts)
        log.info("Compacted %d Bronze folders", len(expected_counts))

    def purge(self, cutoff: datetime) -> dict[str, int]:
        """Purge records landed before `cutoff`, except each key's latest valid one at that time.

        Returns the purged record count per family. Partitions for later months are not rewritten.
        """
        table = self.table
        version = table.version()
        is_old = landed_before(cutoff)
        affected_partitions = table.partitions_of(table.read().filter(is_old))
        before = table.read(affected_partitions)
        retained = get_latest_valid_records(before.filter(is_old)).unionByName(
            before.filter(~is_old)
        )
        staged = table.stage(table.clustered(retained), MAX_RECORDS_PER_FILE)

        dfs = [before, table.load(staged)]
        old_stats, new_stats = map_concurrently(
            table.spark, range(2), lambda i: _compute_archive_stats(dfs[i])
        ).values()
        if old_stats.silver != new_stats.silver:
            raise VerificationError("Purging would change Silver")
        table.commit(version, staged, affected_partitions)

        purged_counts = {
            family: n - new_stats.records.get(family, 0)
            for family, n in old_stats.records.items()
        }
        log.info("Records purged: %s", purged_counts)
        return purged_counts

    def _record_counts(self, partition_stats: DataFrame) -> dict[tuple[str, ...], int]:
        counts = partition_stats.select(
            self.table.partition_values(), "record_count"
        ).collect()
        return {tuple(partition): count for partition, count in counts}


def landed_before(cutoff: datetime) -> Column:
    """Return a predicate for records that are old enough to be purged."""
    return F.col("landed_at") < timestamp(cutoff)


def _partition_stats(records: DataFrame) -> DataFrame:
    per_file = records.groupBy(*_PARTITION_COLUMNS, F.input_file_name()).agg(
        F.count("*").alias("records"),
        F.count_if(has_prices()).alias("valid"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
    )
    return per_file.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("records").alias("record_count"),
        F.sum("valid").alias("valid_count"),
        F.min("min_seq").alias("min_seq"),
        F.max("max_seq").alias("max_seq"),
        F.count("*").alias("file_count"),
        F.max("records").alias("largest_file"),
    )


class _ArchiveStats(NamedTuple):
    """Record count per family, and a Silver fingerprint for each family with valid records."""

    records: dict[str, int]
    silver: dict[str, Decimal]


def _compute_archive_stats(records: DataFrame) -> _ArchiveStats:
    sort_key = F.struct(*VERSION_COLUMNS, row_hash(BRONZE_SCHEMA.names))
    per_family = (
        records.groupBy(*FAMILY_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.max(F.when(has_prices(), sort_key)).alias("winner"),
        )
        .groupBy("family")
        .agg(F.sum("copies"), fingerprint(["winner"], where=F.isnotnull("winner")))
        .collect()
    )
    return _ArchiveStats(
        records={family: count for family, count, _ in per_family},
        silver={
            family: digest for family, _, digest in per_family if digest is not None
        },
    )


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))
