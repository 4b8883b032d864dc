"""Approximate aggregates from fixed-size, mergeable sketches that avoid shuffling input rows."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from bondlake.analytics.daily import filter_valid_prices
from bondlake.functions.times import month_start
from bondlake.operators.frames import row_hash
from bondlake.plans.silver import has_prices
from bondlake.schema import DATE, QUOTE_KEY, LONG, STRING, struct_of
from bondlake.sources.table import LakeTable

PERCENTILES = (1, 25, 50, 75, 99)

_KEY_SKETCH_SCHEMA = struct_of(
    family=STRING, landing_month=DATE, record_count=LONG, sketch=BinaryType()
)


def estimate_price_quantiles(
    quotes: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate monthly buy price percentiles per family, within `rank_error` in relative rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("price", probabilities, math.ceil(1 / rank_error))
    return (
        filter_valid_prices(quotes)
        .groupBy("family", month_start(F.col("data_base")).alias("quote_month"))
        .agg(F.count("*").alias("quote_count"), estimates.alias("price_estimate"))
        .select(
            "family",
            "quote_month",
            "quote_count",
            F.inline(
                F.arrays_zip(
                    F.lit(list(percentiles)).alias("percentile"), "price_estimate"
                )
            ),
        )
        .select("family", "quote_month", "percentile", "quote_count", "price_estimate")
    )


class KeySketchStore:
    """Persisted HyperLogLog sketches of valid record keys, per family and landing month.

    At 14 bits of precision, a sketch takes a few kilobytes and has a standard error of 0.8%.
    """

    def __init__(self, spark: SparkSession, path: str, precision_bits: int = 14):
        self.table = LakeTable(spark, path, _KEY_SKETCH_SCHEMA)
        self._precision_bits = precision_bits

    def add(self, records: DataFrame) -> None:
        """Merge newly landed Bronze records into the monthly sketches."""
        new_sketches = (
            records.filter(has_prices())
            .groupBy("family", month_start(F.col("landed_at")).alias("landing_month"))
            .agg(
                F.count("*"),
                F.hll_sketch_agg(row_hash(QUOTE_KEY), self._precision_bits),
            )
        )
        grouped_sketches = (
            self.table.read().union(new_sketches).groupBy("family", "landing_month")
        )
        merged_sketches = grouped_sketches.agg(
            F.sum("record_count"), F.hll_union_agg("sketch")
        )
        self.table.replace(merged_sketches.toDF(*_KEY_SKETCH_SCHEMA.names))

    def growth(self) -> DataFrame:
        """Estimate monthly and cumulative distinct key counts per family."""
        cumulative_window = Window.partitionBy("family").orderBy("landing_month")
        return self.table.read().select(
            "family",
            "landing_month",
            "record_count",
            F.hll_sketch_estimate("sketch").alias("month_keys"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("keys_to_date"),
        )

    def between(self, first_month: date, last_month: date) -> DataFrame:
        """Estimate each family's distinct key count over an inclusive range of landing months."""
        return (
            self.table.read()
            .filter(F.col("landing_month").between(first_month, last_month))
            .groupBy("family")
            .agg(
                F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys")
            )
        )


def find_frequent_bond_names(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all bond names with at least `min_share` of their family's records.

    A frequent-items sketch tracks a fixed number of names, with a count error below
    `0.1 * min_share` of the records. The reporting threshold is `0.75 * min_share`, so false
    positives are possible, but none has a share below `0.5 * min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    return (
        records.filter("tipo IS NOT NULL")
        .groupBy("family")
        .agg(
            F.count("*").alias("family_records"),
            F.expr(f"approx_top_k(tipo, {top_k}, {max_items_tracked})").alias("names"),
        )
        .select(
            "family",
            "family_records",
            F.inline("names").alias("tipo", "record_estimate"),
        )
        .filter(
            F.col("record_estimate") >= F.col("family_records") * (0.75 * min_share)
        )
        .select("family", "tipo", "family_records", "record_estimate")
    )
