"""Measure data freshness per pipeline stage and the changes in each delivered file."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.functions.routing import get_target_families
from bondlake.operators.frames import create_local_df, union_all
from bondlake.operators.ordered import OrderedGroups, apply_group_windows
from bondlake.operators.ranking import newest
from bondlake.operators.skew import detect_hot_keys
from bondlake.schema import FAMILIES, FAMILY_KEY, NUMERIC_COLUMNS, STRING, struct_of
from bondlake.scratch import materialize


def stage_freshness(
    stages: Mapping[str, DataFrame], families: Sequence[str] = FAMILIES
) -> DataFrame:
    """Report quote count, latest date and days behind the freshest stage, per family and stage.

    Each input has one row per quote, with its `family` and its `data_base` as a date. The result
    has a row per stage for each of `families` and any other family in the data. Where there are
    no quotes, `row_count` is 0 and the other metrics are null.
    """
    quotes = union_all(
        df.select(
            "family", F.lit(stage).alias("stage"), F.col("data_base").cast("date")
        )
        for stage, df in stages.items()
    )
    observed = quotes.groupBy("family", "stage").agg(
        F.count("*").alias("row_count"), F.max("data_base").alias("last_quote")
    )
    expected = create_local_df(
        quotes.sparkSession, zip(families), struct_of(family=STRING)
    )
    metrics = F.struct("stage", F.struct("row_count", "last_quote"))
    family_stats = (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("family")
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(F.isnotnull("stage"), metrics))
            ).alias("stages"),
            F.max("last_quote").alias("newest"),
        )
    )
    return family_stats.withColumn("stage", F.explode(F.lit(list(stages)))).selectExpr(
        "family",
        "stage",
        "zeroifnull(stages[stage].row_count) AS row_count",
        "stages[stage].last_quote AS last_quote",
        "datediff(newest, stages[stage].last_quote) AS days_behind",
    )


def delivery_changes(quotes: DataFrame) -> DataFrame:
    """Count new, unchanged and revised keys per family and file.

    This shows how much of a full reload an upsert would save. Quotes use the same routing as a
    load, so they may go to both families or neither. Within a file, the last line per key is used.
    """
    arrival_order = ["fetched_at", "file_id"]
    values = F.struct(*NUMERIC_COLUMNS)
    routed = quotes.withColumn("family", F.explode(get_target_families(F.col("tipo"))))
    # Materialize because parsing is expensive and the lines are reread after hot key detection.
    lines = materialize(
        routed.select(*FAMILY_KEY, *arrival_order, "line_no", *NUMERIC_COLUMNS),
        "delivered",
    )
    with_previous = apply_group_windows(
        lines,
        OrderedGroups(FAMILY_KEY, arrival_order),
        detect_hot_keys(lines, FAMILY_KEY),
        lambda df, groups: groups.previous(
            newest(df, [*FAMILY_KEY, *arrival_order], ["line_no"]), "earlier", values
        ),
    )
    return with_previous.groupBy("family", "file_id", "fetched_at").agg(
        F.count_if(F.isnull("earlier")).alias("new_keys"),
        F.count_if(F.col("earlier") == values).alias("repeated_keys"),
        F.count_if(F.col("earlier") != values).alias("revised_keys"),
    )
