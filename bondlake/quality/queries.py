"""Data quality queries that run against the snapshot in `data_dir`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.capture.cursors import get_current_cursors
from bondlake.functions.routing import get_target_families
from bondlake.plans.silver import get_latest_valid_records, decode_times, has_prices
from bondlake.quality import (
    cleaning,
    delivery,
    freshness,
    payloads,
    profile,
    reconcile,
    repair,
)
from bondlake.schema import FAMILIES, MESSAGE_ID, TABLE_PREFIX, TIME_COLUMNS
from bondlake.scratch import materialize, scratch_folder
from bondlake.sources.lake import family_of_topic
from bondlake.sources.quote_files import get_valid_quotes, parse_lines
from bondlake.sources.snapshot import Snapshot
from bondlake.sources.storage import quarantine
from bondlake.sources.topics import parse_payloads

NAME_PREFIXES = {"ipca": "Papel IPCA", "pre": "Papel Prefixado"}
FIELD_ALIASES = {
    "PU_Compra": "pucompramanha",
    "PU_Venda": "puvendamanha",
    "PU_Base": "pubasemanha",
}


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw messages that match the declared schema and quarantine the rest."""
    messages = Snapshot(spark, data_dir).messages()
    return payloads.parse_and_quarantine(messages, scratch_folder(spark, "unreadable"))


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from each topic's raw JSON."""
    return payloads.infer_schema(Snapshot(spark, data_dir).messages())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deviations from the declared message schema and when each first appeared.

    A renamed or mistyped field silently parses as null, so this helps date the upstream change.
    """
    return payloads.detect_schema_drift(Snapshot(spark, data_dir).messages())


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, NaN and distinct counts and the range of every Bronze field, per family."""
    return profile.profile_columns(Snapshot(spark, data_dir).bronze())


def name_prefix_counts(
    spark: SparkSession, data_dir: str, prefixes: Mapping[str, str] = NAME_PREFIXES
) -> DataFrame:
    """Count records per family by bond name prefix, as a control total for family routing."""
    return profile.prefix_counts(Snapshot(spark, data_dir).bronze(), prefixes)


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map name variants that split a bond's history to their most common spelling."""
    return profile.find_spelling_variants(Snapshot(spark, data_dir).bronze())


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw, invalid, removed and final records per bond name, and log family totals.

    An unusually high drop rate for a name indicates a problem in its feed.
    """
    counts_by_name = materialize(
        cleaning.cleaning_counts_by_name(Snapshot(spark, data_dir).bronze()), "funnel"
    )
    cleaning.cleaning_counts_by_family(counts_by_name)
    return counts_by_name


def bronze_record_fate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each Bronze record reached Silver or why not, and quarantine invalid ones."""
    records = Snapshot(spark, data_dir).bronze()
    quarantine(records.filter(~has_prices()), scratch_folder(spark, "invalid"))
    return cleaning.classify_records(records)


def quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose prices were corrected after first publication."""
    return cleaning.find_corrections(Snapshot(spark, data_dir).bronze())


def version_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose Silver row was chosen only by the tie-breaker.

    All rows in a load share a timestamp, so a load with two values for one key is ambiguous.
    """
    return cleaning.find_tie_conflicts(Snapshot(spark, data_dir).bronze())


def silver_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes that violate data quality rules but still reach Silver, and therefore Gold."""
    return cleaning.find_rule_violations(Snapshot(spark, data_dir).bronze())


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed, skipped and pending messages per topic partition.

    Pending messages will still land. Skipped ones will not, unless they are replayed.
    """
    snapshot = Snapshot(spark, data_dir)
    return delivery.landing_audit(snapshot.messages(), snapshot.bronze())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition.

    Unless the topic is compacted or transactional, gaps are messages a consumer never received.
    """
    return delivery.offset_gaps(Snapshot(spark, data_dir).messages())


def landing_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily Bronze ingestion lag and the number of out-of-order records.

    Use this to decide how long to wait before treating a day's figures as final.
    """
    return delivery.landing_lateness(Snapshot(spark, data_dir).bronze())


def capture_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows that are missing from Bronze and that change capture will never send.

    Updating their timestamps in the source makes the next poll pick them up.
    """
    snapshot = Snapshot(spark, data_dir)
    tables = {family: TABLE_PREFIX + family for family in FAMILIES}
    cursors_by_table = get_current_cursors(
        snapshot.cursor_history(), list(tables.values())
    )
    cursors = {family: cursors_by_table[table] for family, table in tables.items()}
    return reconcile.find_uncaptured_rows(
        snapshot.source_rows(), cursors, snapshot.bronze()
    )


def source_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all keys with a mismatch between the source tables and Silver."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.find_source_mismatches(snapshot.source_rows(), snapshot.bronze())


def message_repair(
    spark: SparkSession, data_dir: str, aliases: Mapping[str, str] = FIELD_ALIASES
) -> DataFrame:
    """Recover quotes from messages with an envelope, renamed fields or incorrect types."""
    return repair.repair_messages(Snapshot(spark, data_dir).messages(), aliases)


def garbled_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bond names decoded with the wrong charset and return their repaired spellings."""
    return repair.find_mojibake_names(Snapshot(spark, data_dir).bronze())


def stage_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days each stage, from the files to Silver, lags behind the latest quote."""
    snapshot = Snapshot(spark, data_dir)
    delivered = get_valid_quotes(parse_lines(snapshot.delivered_lines()))
    readable = parse_payloads(snapshot.messages()).filter("readable")
    published = readable.select(*MESSAGE_ID, *TIME_COLUMNS).distinct()
    stages = {
        "files": delivered.withColumn(
            "family", F.explode(get_target_families(F.col("tipo")))
        ),
        "source": snapshot.source_rows(),
        "topic": decode_times(published).withColumn(
            "family", family_of_topic(F.col("topic"))
        ),
        "bronze": decode_times(snapshot.bronze()),
        "silver": decode_times(get_latest_valid_records(snapshot.bronze())),
    }
    return freshness.stage_freshness(stages)


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, unchanged and revised keys per family and delivered file."""
    lines = Snapshot(spark, data_dir).delivered_lines()
    return freshness.delivery_changes(get_valid_quotes(parse_lines(lines)))
