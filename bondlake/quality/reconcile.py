"""Reconcile the lake with the source tables to find changes missed by timestamp-based capture."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.capture.cursors import is_after_cursor
from bondlake.capture.polling import to_records
from bondlake.operators.skew import join_lookup, reduce_by_key, repeat_rows
from bondlake.plans.silver import has_prices
from bondlake.schema import (
    DATE_COLUMNS,
    FAMILY_KEY,
    FIELDS,
    NUMERIC_COLUMNS,
    VERSION_COLUMNS,
)
from bondlake.scratch import materialize


def find_uncaptured_rows(
    source_rows: DataFrame, cursors: Mapping[str, datetime | None], records: DataFrame
) -> DataFrame:
    """Find source rows that are missing from Bronze and that no future poll will capture.

    `cursors` maps each family to its capture cursor. `reason` is `null_stamp`, `silent_update` if
    Bronze has different values for the same key and timestamp, or otherwise `not_landed`.
    """
    is_pending = F.lit(False)
    for family, cursor in cursors.items():
        is_pending |= (F.col("family") == family) & is_after_cursor(cursor)
    candidates = to_records(source_rows.filter(~is_pending))

    match_columns = ["family", *FIELDS]
    occurrences = (
        candidates.select(*match_columns, F.lit(1).alias("in_source"))
        .union(records.select(*match_columns, F.lit(0)))
        .groupBy(*match_columns)
        .agg(
            F.sum("in_source").alias("copies"),
            F.min("in_source").alias("only_in_source"),
        )
    )
    missing = materialize(occurrences.filter("only_in_source = 1"), "missing-rows")

    join_keys = [*FAMILY_KEY, "dt_update"]
    matched = join_lookup(
        records, missing.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    landed_versions = (
        matched.select(*join_keys).distinct().withColumn("stamp_landed", F.lit(True))
    )
    reason = (
        F.when(F.isnull("dt_update"), "null_stamp")
        .when(F.col("stamp_landed"), "silent_update")
        .otherwise("not_landed")
    )
    with_reason = join_lookup(missing, landed_versions, join_keys, "left").withColumn(
        "reason", reason
    )
    return repeat_rows(
        with_reason.select("family", "reason", *FIELDS, "copies"), "copies"
    )


def find_source_mismatches(source_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Find keys with a mismatch between the source tables and Silver as derived from `records`.

    `status` is `only_source`, `only_silver`, or `different` if none of the key's latest source
    rows matches Silver's values. Both sides are unioned and aggregated to avoid a skewed join.
    """
    combined = (
        to_records(source_rows)
        .select(
            *FAMILY_KEY, *NUMERIC_COLUMNS, F.struct("dt_update").alias("source_stamp")
        )
        .unionByName(
            records.select(
                *FAMILY_KEY,
                *NUMERIC_COLUMNS,
                F.struct(*VERSION_COLUMNS).alias("version")
            ),
            allowMissingColumns=True,
        )
        .filter(has_prices())
    )

    def aggregate_versions(df: DataFrame) -> DataFrame:
        variants = df.groupBy(*FAMILY_KEY, *NUMERIC_COLUMNS).agg(
            F.count("source_stamp").alias("source_rows"),
            F.max("source_stamp").alias("source_stamp"),
            F.max("version").alias("version"),
        )
        bronze_version = F.when(
            F.isnotnull("version"), F.struct("version", "source_stamp")
        )
        return variants.groupBy(*FAMILY_KEY).agg(
            F.sum("source_rows").alias("source_rows"),
            F.max("source_stamp").alias("newest_stamp"),
            F.max(bronze_version).alias("silver"),
        )

    status = (
        F.when(F.isnull("silver"), "only_source")
        .when(F.col("source_rows") == 0, "only_silver")
        .when(
            ~F.col("silver.source_stamp").eqNullSafe(F.col("newest_stamp")), "different"
        )
    )
    return (
        reduce_by_key(combined, FAMILY_KEY, aggregate_versions)
        .withColumns({"status": status, "silver_seq": F.col("silver.version.seq")})
        .filter("status IS NOT NULL")
        .select("family", "tipo", *DATE_COLUMNS, "status", "source_rows", "silver_seq")
    )
