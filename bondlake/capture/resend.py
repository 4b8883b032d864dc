"""Reconcile the lake with its sources by republishing only the records that capture missed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.capture.polling import read_source_records
from bondlake.capture.transport import land_pending
from bondlake.functions.json_text import encode_record
from bondlake.functions.times import epoch_millis, timestamp, utc_now
from bondlake.operators.frames import map_concurrently
from bondlake.operators.skew import reduce_by_key
from bondlake.operators.verification import expect_count
from bondlake.plans.publishing import IncrementalLake
from bondlake.plans.silver import has_prices
from bondlake.schema import FAMILY_KEY, FIELDS, NUMERIC_COLUMNS
from bondlake.scratch import materialize, unique_name
from bondlake.sources.lake import Lake
from bondlake.sources.source_tables import SourceStore
from bondlake.sources.topics import Topics


def resend_missed_quotes(
    spark: SparkSession,
    store: SourceStore,
    topics: Topics,
    lake: Lake,
    state_dir: str,
    repair_time: datetime | None = None,
) -> DataFrame:
    """Republish the `missed_quotes`, update the published layers, and return the quotes.

    They land in Bronze like any other message, so the repair survives a full refresh. Source tables
    and capture cursors are not modified. The operation is idempotent: a rerun publishes nothing.
    """
    incremental_lake = IncrementalLake(spark, lake, state_dir)
    repair_time = repair_time or utc_now()

    def update_and_find_missed() -> DataFrame:
        land_pending(topics, lake, state_dir)
        incremental_lake.update()
        source_df = read_source_records(spark, store, lake)
        return missed_quotes(
            source_df, incremental_lake.silver.table.read(), repair_time
        )

    def publish_family(family: str) -> None:
        messages_df = missed_df.filter(F.col("family") == family).select(
            encode_record().alias("payload")
        )
        if not messages_df.isEmpty():
            topics.publish(lake.topic(family), messages_df, unique_name("resend"))

    missed_df = materialize(update_and_find_missed(), "missed-quotes")
    map_concurrently(spark, lake.families, publish_family)
    expect_count(
        "source quotes that Silver still lacks", update_and_find_missed().count(), 0
    )
    return missed_df


def missed_quotes(
    source_df: DataFrame, silver_df: DataFrame, repair_time: datetime
) -> DataFrame:
    """Return one record for each source key that is `missing` or `different` in Silver.

    Both inputs store times as epoch milliseconds. A key differs if none of its latest valid source
    rows matches Silver's numeric values. Ties are broken by the greatest numeric values, and the
    selected row gets an update timestamp that supersedes the Silver record.
    """
    columns = [*FAMILY_KEY, F.struct(*NUMERIC_COLUMNS).alias("numbers")]
    timestamp_struct = F.struct("dt_update")
    versions_df = source_df.filter(has_prices()).select(
        *columns, timestamp_struct.alias("in_source")
    )
    versions_df = versions_df.unionByName(
        silver_df.select(*columns, timestamp_struct.alias("in_silver")),
        allowMissingColumns=True,
    )
    latest_df = reduce_by_key(versions_df, FAMILY_KEY, _get_latest_versions)
    resend_timestamp = F.greatest(
        epoch_millis(timestamp(repair_time)), F.col("held.dt_update") + 1
    )
    return (
        latest_df.filter("best.in_source IS NOT NULL AND NOT best.agrees")
        .select("*", "best.numbers.*", resend_timestamp.alias("dt_update"))
        .selectExpr(
            "family", "IF(held IS NULL, 'missing', 'different') AS reason", *FIELDS
        )
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return each key's preferred latest source row (`best`) and Silver timestamp (`held`)."""
    per_value_df = versions_df.groupBy(*FAMILY_KEY, "numbers").agg(
        F.max("in_source").alias("in_source"), F.max("in_silver").alias("in_silver")
    )
    candidate = F.struct(
        "in_source", F.isnotnull("in_silver").alias("agrees"), "numbers"
    )
    return per_value_df.groupBy(*FAMILY_KEY).agg(
        F.max(candidate).alias("best"), F.max("in_silver").alias("held")
    )
