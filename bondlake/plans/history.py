"""Quote version history and point-in-time Gold snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlake.functions.times import month_start
from bondlake.operators.ordered import OrderedGroups, apply_group_windows
from bondlake.operators.ranking import newest
from bondlake.operators.skew import detect_hot_keys, reduce_by_key
from bondlake.plans.gold import MEAN_BUY_PRICE
from bondlake.plans.silver import has_prices
from bondlake.schema import DATE_COLUMNS, FAMILY_KEY, NUMERIC_COLUMNS, VERSION_COLUMNS


def version_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each quote, with `valid_from` and `valid_to` per version.

    A record starts a new version if its numeric values differ from those at the previous
    timestamp. A reload that only changes the timestamp does not; reverting to earlier values does.
    """
    timestamped_df = records.filter(has_prices() & F.isnotnull("dt_update"))
    tracked_values = F.struct(*NUMERIC_COLUMNS)

    def build_versions(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        df = newest(df, [*FAMILY_KEY, "dt_update"], ["seq"])
        df = groups.previous(df, "earlier", tracked_values)
        changes_df = df.filter(~tracked_values.eqNullSafe(F.col("earlier"))).drop(
            "earlier"
        )
        changes_df = groups.running_sum(changes_df, "version_no", F.lit(1))
        return groups.next(changes_df, "valid_to", F.col("dt_update"))

    columns = ["seq", "family", "tipo", *DATE_COLUMNS, *NUMERIC_COLUMNS]
    return apply_group_windows(
        timestamped_df.select(*columns, "dt_update"),
        OrderedGroups(FAMILY_KEY, ["dt_update"]),
        detect_hot_keys(timestamped_df, FAMILY_KEY),
        build_versions,
    ).selectExpr(
        *columns, "int(version_no) AS version_no", "dt_update AS valid_from", "valid_to"
    )


def monthly_gold(records: DataFrame) -> DataFrame:
    """Return month-end quote count and mean buy price per name, for each month with landed data.

    Instead of rebuilding Silver for each month, a record emits a positive delta in the month it
    becomes current and a negative delta in the month it is superseded. Running sums of the deltas
    give every month in one pass. Only integer terms are retracted: a price such as NaN is instead
    added to each month in which it is current.
    """
    monthly_df = records.withColumn("month", month_start(F.col("landed_at")))
    months = sorted(
        row.month for row in monthly_df.select("month").distinct().collect()
    )
    mean = MEAN_BUY_PRICE
    terms = mean.terms()
    out_of_range_term = terms.pop(mean.beyond)

    def months_until(end_col: str) -> Column:
        return F.filter(
            F.lit(months).cast("array<date>"),
            lambda month: (month >= F.col("month"))
            & F.ifnull(month < F.col(end_col), F.lit(True)),
        )

    def make_delta(month: Column, sign: int) -> Column:
        return F.struct(month.alias("month"), F.lit(sign).alias("sign"))

    versions_df = reduce_by_key(
        monthly_df.filter(has_prices()), FAMILY_KEY, _month_end_versions
    )
    boundary_deltas = F.array(
        make_delta(F.col("month"), 1), make_delta(F.col("replaced_in"), -1)
    )
    active_months = F.transform(
        months_until("replaced_in"), lambda month: make_delta(month, 0)
    )
    deltas = F.when(out_of_range_term.isNull(), boundary_deltas).otherwise(
        F.concat(boundary_deltas, active_months)
    )
    net_changes_df = (
        versions_df.select("family", "tipo", "pucompramanha", F.inline(deltas))
        .filter("month IS NOT NULL")
        .groupBy("family", "tipo", "month")
        .agg(
            *(F.sum(F.col("sign") * term).alias(name) for name, term in terms.items()),
            F.sum(F.when(F.col("sign") == 0, out_of_range_term)).alias(mean.beyond),
        )
    )

    month_window = Window.partitionBy("family", "tipo").orderBy("month")
    running_totals_df = net_changes_df.withColumns(
        {
            **{name: F.sum(name).over(month_window) for name in terms},
            "next_change": F.lead("month").over(month_window),
        }
    )
    return running_totals_df.select(
        F.explode(months_until("next_change")).alias("snapshot_month"),
        "family",
        "tipo",
        F.col(mean.count).alias("total_registros"),
        mean.value().alias("media_pucompramanha"),
    )


def _month_end_versions(valid: DataFrame) -> DataFrame:
    """Return records current at the end of their `month`, with the month they were superseded."""
    month_window = Window.partitionBy(*FAMILY_KEY).orderBy("month")
    version = F.struct(*VERSION_COLUMNS)
    return (
        newest(valid, [*FAMILY_KEY, "month"], VERSION_COLUMNS)
        .withColumn("takes_over", version == F.max(version).over(month_window))
        .filter("takes_over")
        .withColumn("replaced_in", F.lead("month").over(month_window))
    )
