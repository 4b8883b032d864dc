"""Align quotes with each family's trading calendar: the days on which any of its bonds is quoted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlake.analytics.daily import (
    BOND_KEYS,
    bond_history_window,
    build_bond_series,
    prepare_valid_records,
)
from bondlake.operators.ranking import newest
from bondlake.operators.skew import Lookup, join_lookup
from bondlake.schema import NUMERIC_COLUMNS, VERSION_COLUMNS


def build_trading_calendar(records: DataFrame) -> DataFrame:
    """Number each family's trading days (`data_base`) and add the previous and next trading day."""
    family_window = Window.partitionBy("family").orderBy("data_base")
    return (
        prepare_valid_records(records)
        .select("family", "data_base")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(family_window),
                "day_before": F.lag("data_base").over(family_window),
                "day_after": F.lead("data_base").over(family_window),
            }
        )
    )


def quote_gaps(records: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each bond's consecutive quotes."""
    history_window = bond_history_window()
    missing_days = F.lead("day_no").over(history_window) - F.col("day_no") - 1
    return (
        join_lookup(
            build_bond_series(records),
            build_trading_calendar(records),
            ["family", "data_base"],
        )
        .select(
            *BOND_KEYS,
            F.col("day_after").alias("gap_start"),
            F.lead("day_before").over(history_window).alias("gap_end"),
            missing_days.cast("long").alias("missing_days"),
        )
        .filter("missing_days > 0")
    )


def forward_fill(records: DataFrame) -> DataFrame:
    """Forward-fill each bond's quotes over every trading day from its first quote to its last."""
    calendar = Lookup(
        build_trading_calendar(records).selectExpr("family", "data_base", "day_no")
    )
    next_quote_day_no = F.ifnull(
        F.lead("day_no").over(bond_history_window()), F.col("day_no") + 1
    )
    filled_quotes = (
        calendar.join(build_bond_series(records), ["family", "data_base"])
        .withColumn("last_day_no", next_quote_day_no - 1)
        .withColumn("day_no", F.explode(F.sequence("day_no", "last_day_no")))
        .withColumnRenamed("data_base", "quoted_on")
    )
    return calendar.join(filled_quotes, ["family", "day_no"]).selectExpr(
        *BOND_KEYS,
        "data_base AS trading_day",
        "quoted_on AS data_base",
        "pucompramanha",
        "puvendamanha",
        "compramanha",
        "quoted_on < data_base AS carried",
    )


def get_latest_quotes(records: DataFrame) -> DataFrame:
    """Return each bond's latest quote and its age in days as of the family's last trading day."""
    valid_records = prepare_valid_records(records)
    last_trading_days = valid_records.groupBy("family").agg(
        F.max("data_base").alias("last_day")
    )
    latest_quotes = newest(
        valid_records, BOND_KEYS[::-1], ["data_base", *VERSION_COLUMNS]
    )
    return join_lookup(latest_quotes, last_trading_days, ["family"]).select(
        *BOND_KEYS,
        "data_base",
        *NUMERIC_COLUMNS,
        F.datediff("last_day", "data_base").alias("age_days"),
    )
