"""Audit the Bronze records that cleaning removes and flag suspicious records that remain."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlake.functions.numbers import is_finite
from bondlake.functions.times import DAY_MS
from bondlake.operators.frames import null_safe_join
from bondlake.operators.ranking import newest
from bondlake.operators.skew import detect_hot_keys, reduce_by_key, route_hot_keys
from bondlake.plans.silver import CleaningCounts, get_latest_valid_records, has_prices
from bondlake.schema import DATE_COLUMNS, FAMILY_KEY, NUMERIC_COLUMNS, VERSION_COLUMNS

log = logging.getLogger(__name__)

_QUOTE_KEY = ("family", "tipo", *DATE_COLUMNS)
_CLEANING_COUNT_COLUMNS = ("raw_rows", "invalid_rows", "removed_rows", "final_rows")


def cleaning_counts_by_name(records: DataFrame) -> DataFrame:
    """Count raw, invalid, removed (duplicate or superseded) and final records per bond name."""
    key_counts = records.groupBy(*FAMILY_KEY).agg(
        F.count("*").alias("raw"), F.count_if(has_prices()).alias("valid")
    )
    raw = F.sum("raw")
    valid = F.sum("valid")
    final = F.count_if(F.col("valid") > 0)
    counts = (raw, raw - valid, valid - final, final)
    return key_counts.groupBy("family", "tipo").agg(
        *(count.alias(name) for count, name in zip(counts, _CLEANING_COUNT_COLUMNS))
    )


def cleaning_counts_by_family(counts_by_name: DataFrame) -> dict[str, CleaningCounts]:
    """Aggregate and log the cleaning counts for each family."""
    totals = counts_by_name.groupBy("family").sum(*_CLEANING_COUNT_COLUMNS).collect()
    counts_by_family = {family: CleaningCounts(*counts) for family, *counts in totals}
    log.info("Quality funnel: %s", counts_by_family)
    return counts_by_family


def classify_records(records: DataFrame) -> DataFrame:
    """Return each record's cleaning outcome and the `seq` of the Silver record for its key.

    `fate` is `invalid`, `kept`, `copy` (an exact duplicate of the Silver record), `restamped`
    (same values, different update timestamp) or `superseded`.
    """
    values = F.struct(*NUMERIC_COLUMNS)
    latest = F.max(
        F.when(has_prices(), F.struct(*VERSION_COLUMNS, values.alias("numbers")))
    )

    def add_latest_by_window(df: DataFrame) -> DataFrame:
        return df.withColumn("winner", latest.over(Window.partitionBy(*FAMILY_KEY)))

    def add_latest_by_broadcast(df: DataFrame) -> DataFrame:
        # Safe to broadcast: one row per hot key, and the number of hot keys is bounded.
        latest_by_key = df.groupBy(*FAMILY_KEY).agg(latest.alias("winner"))
        return null_safe_join(df, F.broadcast(latest_by_key), FAMILY_KEY)

    outcome = (
        F.when(~has_prices(), "invalid")
        .when(F.col("seq") == F.col("winner.seq"), "kept")
        .when(values != F.col("winner.numbers"), "superseded")
        .when(F.col("dt_update").eqNullSafe(F.col("winner.dt_update")), "copy")
        .otherwise("restamped")
    )
    with_latest = route_hot_keys(
        records,
        detect_hot_keys(records, FAMILY_KEY),
        add_latest_by_window,
        add_latest_by_broadcast,
    )
    return with_latest.select(
        "seq", "family", outcome.alias("fate"), F.col("winner.seq").alias("winner_seq")
    )


def first_and_last_versions(records: DataFrame) -> DataFrame:
    """Return each key's `first` and `last` valid records as structs, and its valid record count."""
    record = F.struct(*VERSION_COLUMNS, *NUMERIC_COLUMNS)
    return (
        records.filter(has_prices())
        .groupBy(*FAMILY_KEY)
        .agg(
            F.min(record).alias("first"),
            F.max(record).alias("last"),
            F.count("*").alias("record_count"),
        )
    )


def find_corrections(records: DataFrame) -> DataFrame:
    """Find quotes whose final prices differ from the originals, with the correction delay."""
    return (
        first_and_last_versions(records)
        .selectExpr(
            "last.seq AS seq",
            "first.seq AS first_seq",
            *_QUOTE_KEY,
            "record_count",
            "first.pucompramanha AS first_buy",
            "first.puvendamanha AS first_sell",
            "last.pucompramanha AS final_buy",
            "last.puvendamanha AS final_sell",
            "try_subtract(last.dt_update, first.dt_update) AS delay_ms",
        )
        .filter("first_buy != final_buy OR first_sell != final_sell")
    )


def find_tie_conflicts(records: DataFrame) -> DataFrame:
    """Find keys with conflicting values at their latest timestamp, where `seq` breaks the tie."""

    def find_conflicts(valid_records: DataFrame) -> DataFrame:
        variants = valid_records.groupBy(
            *FAMILY_KEY, "dt_update", *NUMERIC_COLUMNS
        ).agg(F.count("*").alias("copies"), F.max("seq").alias("seq"))
        timestamp_stats = variants.groupBy(*FAMILY_KEY, "dt_update").agg(
            F.max("seq").alias("winner_seq"),
            F.sum("copies").alias("tied_records"),
            F.count("*").alias("variant_count"),
            F.min("pucompramanha").alias("min_buy"),
            F.max("pucompramanha").alias("max_buy"),
        )
        return newest(timestamp_stats, FAMILY_KEY, ["dt_update"]).filter(
            "variant_count > 1"
        )

    return reduce_by_key(
        records.filter(has_prices()), FAMILY_KEY, find_conflicts
    ).select(
        "winner_seq",
        *_QUOTE_KEY,
        "dt_update",
        "tied_records",
        "variant_count",
        "min_buy",
        "max_buy",
    )


def find_rule_violations(records: DataFrame) -> DataFrame:
    """Return one row for each data quality rule that a Silver quote violates."""
    buy = F.col("pucompramanha")
    sell = F.col("puvendamanha")
    rules = {
        "missing_key": [F.isnull(name) for name in ("tipo", *DATE_COLUMNS)],
        "off_midnight": [F.col(name) % DAY_MS != 0 for name in DATE_COLUMNS],
        "missing_rate": [F.isnull("compramanha"), F.isnull("vendamanha")],
        "not_finite": [~is_finite(F.col(name)) for name in NUMERIC_COLUMNS],
        "not_positive": [is_finite(price) & (price <= 0) for price in (buy, sell)],
        "sell_above_buy": [is_finite(buy) & is_finite(sell) & (sell > buy)],
    }
    violations = F.array(
        *(F.when(reduce(or_, checks), name) for name, checks in rules.items())
    )
    return (
        get_latest_valid_records(records)
        .select("seq", F.explode(violations).alias("rule_name"), "family", "tipo")
        .filter("rule_name IS NOT NULL")
    )
