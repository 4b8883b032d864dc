"""Full refresh: rebuild and verify each family's Silver and Gold, and publish the report."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.operators.frames import (
    create_local_df,
    map_concurrently,
    run_concurrently,
)
from bondlake.operators.ordered import with_global_row_number
from bondlake.operators.verification import expect_count
from bondlake.plans.gold import GOLD_VIEW, build_gold
from bondlake.plans.silver import CleaningCounts, build_silver
from bondlake.schema import DOUBLE, GOLD_SCHEMA, LONG, REPORT_SCHEMA, STRING, struct_of
from bondlake.sources.lake import (
    Lake,
    LayerError,
    union_families,
    read_bronze,
    read_gold,
    read_report,
    read_silver,
    report_table,
)

log = logging.getLogger(__name__)

_LAYER_COUNTS_SCHEMA = struct_of(
    family=STRING, layer=STRING, row_count=LONG, quotes_covered=LONG
)
_SUMMARY_SCHEMA = struct_of(
    family=STRING,
    bronze_rows=LONG,
    invalid_rows=LONG,
    removed_rows=LONG,
    silver_rows=LONG,
    gold_rows=LONG,
    top_tipo=STRING,
    top_mean_price=DOUBLE,
)


@dataclass(frozen=True)
class LayerCounts:
    """Row and quote counts for one family's stored layers."""

    silver_rows: int
    gold_rows: int
    gold_quotes: int


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: a summary row and cleaning counts per family, and the stored report."""

    summary: DataFrame
    funnels: dict[str, CleaningCounts]
    report: DataFrame


def refresh_lake(spark: SparkSession, lake: Lake) -> RefreshResult:
    """Rebuild Silver and Gold from the Bronze folders, verify them and publish the ranking.

    Bronze is never modified, so a rerun after a failure at any point gives the same result.
    """
    bronze = {
        family: read_bronze(spark, lake.bronze(family)) for family in lake.families
    }
    counts_by_family = build_layers(spark, lake, bronze.get)

    def summarize_family(family: str) -> tuple:
        cleaning_counts = counts_by_family[family]
        gold = read_gold(spark, lake.gold(family))
        layer_counts = verify_layers(spark, lake, family, cleaning_counts)
        _log_preview(lake.bronze(family), bronze[family])
        _log_preview(lake.silver(family), read_silver(spark, lake.silver(family)))
        _log_preview(lake.gold(family), gold)
        by_price = gold.orderBy(F.desc("media_pucompramanha"), "tipo")
        top_bond = by_price.select("tipo", "media_pucompramanha").first() or (
            None,
            None,
        )
        bronze_counts = (
            cleaning_counts.raw,
            cleaning_counts.invalid,
            cleaning_counts.removed,
        )
        return (
            family,
            *bronze_counts,
            layer_counts.silver_rows,
            layer_counts.gold_rows,
            *top_bond,
        )

    summaries, report = run_concurrently(
        spark,
        lambda: map_concurrently(spark, lake.families, summarize_family),
        lambda: publish_report(read_combined_gold(spark, lake), lake),
    )
    return RefreshResult(
        create_local_df(spark, summaries.values(), _SUMMARY_SCHEMA),
        counts_by_family,
        report,
    )


def publish_report(gold: DataFrame, lake: Lake) -> DataFrame:
    """Register the combined Gold as a temp view, then write its full ranking and read it back."""
    gold.createOrReplaceTempView(GOLD_VIEW)
    order_by = [F.desc("media_pucompramanha"), "tipo", "family"]
    report = with_global_row_number(gold, order_by, "report_rank").select(
        *REPORT_SCHEMA.names
    )
    if not lake.families:
        return report
    table = report_table(gold.sparkSession, lake)
    table.commit(table.version(), table.stage(report), replacing=None)
    log.info("Wrote the ranking to %s", lake.report())
    return read_report(gold.sparkSession, lake)


def build_layers(
    spark: SparkSession, lake: Lake, get_bronze: Callable[[str], DataFrame]
) -> dict[str, CleaningCounts]:
    """Write Silver for each family, then build Gold from the written Silver."""

    def build_family(family: str) -> CleaningCounts:
        cleaning_counts = build_silver(get_bronze(family), lake, family)
        build_gold(spark, lake, family)
        return cleaning_counts

    return map_concurrently(spark, lake.families, build_family)


def read_combined_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read and union Gold for all families, adding a `family` column."""
    return union_families(
        spark,
        lake.families,
        GOLD_SCHEMA,
        lambda family: read_gold(spark, lake.gold(family)),
    )


def count_layers(spark: SparkSession, lake: Lake, family: str) -> LayerCounts:
    """Return one family's layer counts. Raises `LayerError` if a layer cannot be read."""
    silver_path = lake.silver(family)
    gold_path = lake.gold(family)
    return LayerCounts(
        *_aggregate_layer(read_silver(spark, silver_path), silver_path, "count(*)"),
        *_aggregate_layer(
            read_gold(spark, gold_path),
            gold_path,
            "count(*)",
            "zeroifnull(sum(total_registros))",
        ),
    )


def verify_layers(
    spark: SparkSession, lake: Lake, family: str, cleaning_counts: CleaningCounts
) -> LayerCounts:
    """Return one family's layer counts after checking both against the cleaned quote count."""
    layer_counts = count_layers(spark, lake, family)
    expect_count(
        f"rows in {lake.silver(family)}",
        layer_counts.silver_rows,
        cleaning_counts.final,
    )
    expect_count(
        f"quotes covered by {lake.gold(family)}",
        layer_counts.gold_quotes,
        cleaning_counts.final,
    )
    return layer_counts


def readback(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the stored row count and the number of quotes covered, per family and layer."""
    counts = map_concurrently(
        spark, lake.families, lambda family: count_layers(spark, lake, family)
    )
    rows = []
    for family, layer_counts in counts.items():
        rows.append(
            (family, "silver", layer_counts.silver_rows, layer_counts.silver_rows)
        )
        rows.append((family, "gold", layer_counts.gold_rows, layer_counts.gold_quotes))
    return create_local_df(spark, rows, _LAYER_COUNTS_SCHEMA)


def _aggregate_layer(layer: DataFrame, folder: str, *aggregates: str) -> tuple:
    try:
        return tuple(layer.selectExpr(*aggregates).first())
    except Py4JJavaError as error:
        raise LayerError(folder) from error


def _log_preview(title: str, rows: DataFrame) -> None:
    sample = "\n".join(" | ".join(map(str, row)) for row in rows.take(5))
    log.info("%s\n%s%s", title, rows.schema.treeString(), sample)
