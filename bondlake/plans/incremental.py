"""Silver and Gold tables that are updated incrementally instead of being rebuilt."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.times import millis_to_date, month_start
from bondlake.operators.frames import cached, null_safe_join, row_hash
from bondlake.operators.ranking import newest
from bondlake.operators.skew import Lookup
from bondlake.operators.verification import expect_count, row_counts
from bondlake.plans import gold
from bondlake.plans.silver import decode_times, has_prices
from bondlake.schema import (
    DATE,
    GOLD_SCHEMA,
    QUOTE_KEY,
    LONG,
    NUMERIC_COLUMNS,
    RECORD_SCHEMA,
    STRING,
    struct_of,
    types_of,
)
from bondlake.sources.storage import quarantine
from bondlake.sources.table import LakeTable, Partition

log = logging.getLogger(__name__)

_NAME_KEY = ("tipo", "family")
_NAME_MONTH_KEY = (*_NAME_KEY, "quote_month")
_SILVER_VERSION = "silver_version"


class SilverStore:
    """Silver table stored as Parquet, partitioned by family and quote month.

    Rows keep their epoch-millisecond timestamps and tie-breakers, since later records must be
    compared with them exactly; `read` decodes the timestamps. `inserted_in` and `updated_in` are
    the table versions in which a key was first inserted and last updated.

    `owner` is the column that identifies the family; `tie_breakers` order equal update timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        owner: str = "family",
        tie_breakers: Sequence[str] = ("seq",),
    ):
        self._key = (*QUOTE_KEY, owner)
        self._record = ("dt_update", *tie_breakers, *NUMERIC_COLUMNS)
        schema = struct_of(
            **types_of(RECORD_SCHEMA),
            **dict.fromkeys([*tie_breakers, "inserted_in", "updated_in"], LONG),
            **{owner: STRING, "quote_month": DATE},
        )
        self.table = LakeTable(spark, path, schema, [owner, "quote_month"])
        # Track the bond names and months affected by each delete, since the rows will be gone.
        deletion_types = types_of(schema, ["tipo", owner, "quote_month", "updated_in"])
        self.deletions = LakeTable(
            spark, f"{path}/deletions", struct_of(**deletion_types)
        )

    def read(self) -> DataFrame:
        return decode_times(self.table.read())

    def merge(
        self, records: DataFrame, source_id: str, batch_id: int
    ) -> set[Partition]:
        """Upsert a batch of Bronze records and return the rewritten partitions.

        Only partitions present in the batch are read, and only those with inserts or updates are
        replaced. The same commit records `batch_id` as the last batch merged from `source_id`,
        which makes the merge atomic and idempotent.
        """
        table = self.table
        if batch_id <= table.marks().get(source_id, -1):
            return set()
        version = table.version() + 1
        incoming = records.filter(has_prices()).withColumns(
            {
                "quote_month": month_start(millis_to_date(F.col("data_base"))),
                **dict.fromkeys(
                    ["inserted_in", "updated_in"], F.lit(version).cast(LONG)
                ),
            }
        )
        incoming = incoming.select(*table.schema.names)
        if table.folders():
            with cached(incoming):
                self._upsert(incoming, version, {source_id: batch_id})
        else:
            table.replace(self._winners(incoming), marks={source_id: batch_id})
        rewritten = table.changed_since(version - 1)
        log.info(
            "Merged batch %d of %s into %d Silver folders",
            batch_id,
            source_id,
            len(rewritten),
        )
        return rewritten

    def delete_missing(self, source_records: DataFrame, log_folder: str) -> DataFrame:
        """Log, then delete and return, the rows whose key no longer exists in the source."""
        table = self.table
        version, existing = table.version(), table.read()
        tagged_keys = existing.select(
            *self._key, F.lit(False).alias("in_source")
        ).union(source_records.select(*self._key, F.lit(True)))
        keys = tagged_keys.groupBy(*self._key).agg(
            F.bool_or("in_source").alias("in_source")
        )
        missing_keys = Lookup(keys.filter("NOT in_source"))
        deleted = quarantine(
            missing_keys.join(existing, self._key, "left_semi"), log_folder
        )

        if affected_partitions := table.partitions_of(deleted):
            before = table.read(affected_partitions)
            remaining = missing_keys.join(before, self._key, "left_anti")
            # A broadcast join avoids a shuffle, so the rows stay clustered by table partition.
            staged = table.stage(
                remaining if missing_keys.is_small else table.clustered(remaining)
            )
            original_count, remaining_count, deleted_count = row_counts(
                before, table.load(staged), deleted
            )
            expect_count(
                "remaining and deleted rows",
                remaining_count + deleted_count,
                original_count,
            )
            tombstones = deleted.withColumn("updated_in", F.lit(version + 1))
            self.deletions.append(
                tombstones.select(*self.deletions.schema.names).distinct()
            )
            table.commit(version, staged, affected_partitions)
            log.info(
                "Deleted %d rows from %d Silver folders",
                deleted_count,
                len(affected_partitions),
            )
        return decode_times(deleted)

    def _upsert(self, incoming: DataFrame, version: int, marks: dict[str, int]) -> None:
        """Upsert a batch, comparing only matching existing rows if its keys can be broadcast.

        Keys are matched by hash. A collision only adds an extra row, which is kept unchanged.
        """
        table, key_hash = self.table, row_hash(self._key)
        hashes = Lookup(incoming.select(key_hash.alias("hash")).distinct())
        join_args = F.broadcast(hashes.table), key_hash == F.col("hash")
        existing = table.read(table.partitions_of(incoming))
        if hashes.is_small:
            existing = existing.join(*join_args, "left_semi")
        with cached(self._winners(existing.unionByName(incoming))) as merged:
            changed_partitions = table.partitions_of(
                merged.filter(F.col("updated_in") == version)
            )
            rows = merged.filter(table.is_in(changed_partitions))
            if hashes.is_small:
                rows = rows.unionByName(
                    table.read(changed_partitions).join(*join_args, "left_anti")
                )
            table.replace(rows, changed_partitions, marks)

    def _winners(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key. Ties keep the existing row, so redelivery is a no-op."""
        sort_key = F.struct(*self._record, (-F.col("updated_in")).alias("seniority"))
        return (
            df.groupBy(*self._key, "quote_month")
            .agg(
                F.max(sort_key).alias("winner"),
                F.min("inserted_in").alias("inserted_in"),
            )
            .selectExpr("*", "winner.*", "-winner.seniority AS updated_in")
            .select(*self.table.schema.names)
        )


class GoldStore:
    """Gold table derived from a `SilverStore`, partitioned by family and bond name hash bucket.

    A minimum or maximum cannot be retracted when a correction replaces a quote, so each bond name
    keeps partial aggregates per quote month. A refresh reads only the changed Silver partitions,
    re-aggregates only the changed names, and rewrites only their buckets.

    `buckets` is fixed by the first refresh; aim for a few million names per bucket.
    """

    def __init__(
        self, spark: SparkSession, path: str, silver: SilverStore, buckets: int = 16
    ):
        self._silver = silver
        empty_partials = _aggregate_by_month(silver.table.load([]))
        schema = _aggregate_by_name(empty_partials, buckets).schema.toNullable()
        self.table = LakeTable(spark, path, schema, ["family", "bucket"])
        self._buckets = self.table.marks().get("buckets", buckets)

    def read(self) -> DataFrame:
        """Return Gold rows with `family` and `updated_in`, the Silver version of their last change."""
        return self.table.read().select("family", *GOLD_SCHEMA.names, "updated_in")

    def refresh(self) -> None:
        """Upsert the bond names whose Silver rows changed, in a single commit. Idempotent."""
        table = self.table
        version = self._silver.table.version()
        since_version = table.marks().get(_SILVER_VERSION, 0)
        if since_version == version:
            return
        marks = {_SILVER_VERSION: version, "buckets": self._buckets}
        if not table.folders():
            table.replace(
                _aggregate_by_name(self._changed_months(since_version), self._buckets),
                marks=marks,
            )
            return

        with cached(self._changed_months(since_version)) as changed_partials:
            changed_keys = changed_partials.select(*_NAME_KEY, _bucket(self._buckets))
            buckets = table.partitions_of(changed_keys)
            existing = table.read(buckets)
            stale = null_safe_join(existing, changed_keys, _NAME_KEY, "left_semi")
            partials = stale.select(*_NAME_KEY, F.inline("months")).unionByName(
                changed_partials
            )
            partials = newest(partials, _NAME_MONTH_KEY, ["updated_in"])
            unchanged = null_safe_join(existing, changed_keys, _NAME_KEY, "left_anti")
            table.replace(
                unchanged.unionByName(_aggregate_by_name(partials, self._buckets)),
                buckets,
                marks,
            )

    def _changed_months(self, since_version: int) -> DataFrame:
        """Return monthly aggregates changed since a Silver version; null for fully deleted months."""
        silver = self._silver
        is_new = F.col("updated_in") > since_version
        partials = _aggregate_by_month(
            silver.table.read(silver.table.changed_since(since_version))
        )
        if silver.deletions.folders():
            deleted = silver.deletions.read().filter(is_new)
            partials = (
                partials.unionByName(deleted, allowMissingColumns=True)
                .groupBy(*_NAME_MONTH_KEY)
                .agg(*gold.merge_partial_aggregates(), _last_update())
            )
        return partials.filter(is_new)


def _aggregate_by_name(partials: DataFrame, buckets: int) -> DataFrame:
    month_struct = F.struct(
        *(name for name in partials.columns if name not in _NAME_KEY)
    )
    totals = (
        partials.filter("total_registros IS NOT NULL")
        .groupBy(*_NAME_KEY)
        .agg(
            *gold.merge_partial_aggregates(),
            _last_update(),
            F.collect_list(month_struct).alias("months"),
        )
    )
    return totals.select(
        *_NAME_KEY, *gold.measures(), "updated_in", "months", _bucket(buckets)
    )


def _bucket(buckets: int) -> Column:
    return F.pmod(F.hash("tipo"), F.lit(buckets)).alias("bucket")


def _aggregate_by_month(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*_NAME_MONTH_KEY).agg(
        *gold.partial_aggregates(), _last_update()
    )


def _last_update() -> Column:
    return F.max("updated_in").alias("updated_in")
