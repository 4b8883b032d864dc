"""Gold: mean prices, mean rate, price range and quote count per bond name, and the ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.numbers import ExactMean, round_half_up
from bondlake.sources.lake import Lake, read_silver

GOLD_VIEW = "gold_quotes"

MEAN_BUY_PRICE = ExactMean("pucompramanha", places=2)
_MEANS = {
    "media_pucompramanha": MEAN_BUY_PRICE,
    "media_puvendamanha": ExactMean("puvendamanha", places=2),
    "media_taxacompra": ExactMean("compramanha", places=4),
}


def partial_aggregates() -> list[Column]:
    """Return the partial aggregates over Silver rows that `measures` requires."""
    return [
        *(total for mean in _MEANS.values() for total in mean.sums()),
        F.min("pucompramanha").alias("lowest_price"),
        F.max("pucompramanha").alias("highest_price"),
        F.count("*").alias("total_registros"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return expressions that merge the partial aggregates of several groups."""
    return [
        *(F.sum(name).alias(name) for mean in _MEANS.values() for name in mean.names),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
        F.sum("total_registros").alias("total_registros"),
    ]


def measures() -> list[Column]:
    """Return the six Gold measures, computed from a row of partial aggregates."""
    return [
        *(mean.value().alias(name) for name, mean in _MEANS.items()),
        round_half_up(F.col("lowest_price"), 2).alias("min_pucompra"),
        round_half_up(F.col("highest_price"), 2).alias("max_pucompra"),
        F.col("total_registros"),
    ]


def to_gold(silver_df: DataFrame, keys: Sequence[str] = ("tipo",)) -> DataFrame:
    """Aggregate Silver by `keys`, by default one row per bond name across all maturities."""
    return (
        silver_df.groupBy(*keys).agg(*partial_aggregates()).select(*keys, *measures())
    )


def build_gold(spark: SparkSession, lake: Lake, family: str) -> None:
    """Overwrite one family's Gold folder from its stored Silver data."""
    silver_df = read_silver(spark, lake.silver(family))
    to_gold(silver_df).write.mode("overwrite").parquet(lake.gold(family))


def build_ranking_report(gold_df: DataFrame, view_name: str = GOLD_VIEW) -> DataFrame:
    """Register combined Gold as a temp view and return a report by descending mean buy price."""
    gold_df.createOrReplaceTempView(view_name)
    return gold_df.sparkSession.sql(
        """
        SELECT tipo, total_registros, media_pucompramanha, media_taxacompra
        FROM IDENTIFIER(:view)
        ORDER BY media_pucompramanha DESC, tipo NULLS FIRST
        """,
        args={"view": view_name},
    )


def rollup(silver_df: DataFrame) -> DataFrame:
    """Compute the measures per bond, with subtotals per name and family and a grand total.

    Silver is pre-aggregated to one row per bond, so the rollup expands only those rows.
    """
    bond_keys = ["family", "tipo", "data_vencimento"]
    grains = F.lit(["bond", "name", "family", "all"])
    return (
        silver_df.groupBy(*bond_keys)
        .agg(*partial_aggregates())
        .rollup(*bond_keys)
        .agg(
            F.get(grains, F.bit_count(F.grouping_id())).alias("grain"),
            *merge_partial_aggregates()
        )
        .select("grain", *bond_keys, *measures())
    )
