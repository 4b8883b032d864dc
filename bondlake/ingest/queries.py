"""Ingestion jobs that run against the snapshot in `data_dir`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.ingest import archive, export, loads, source_checks
from bondlake.ingest.backfill import backfill
from bondlake.operators.frames import map_concurrently
from bondlake.plans.silver import to_silver
from bondlake.schema import (
    FAMILIES,
    RECORD_SCHEMA,
    SOURCE_SCHEMA,
    STRING,
    TABLE_PREFIX,
    struct_of,
    types_of,
)
from bondlake.scratch import scratch_folder
from bondlake.sources.lake import Lake, union_families, read_bronze
from bondlake.sources.quote_files import get_valid_quotes, parse_lines, rejected
from bondlake.sources.snapshot import Snapshot
from bondlake.sources.source_tables import open_store
from bondlake.sources.storage import quarantine

LOAD_TIME = datetime(2026, 2, 2, 9)

_SOURCE_TABLES = {TABLE_PREFIX + family: TABLE_PREFIX + family for family in FAMILIES}


def csv_ingest(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the delivered files into one table per family, and return the tables' rows.

    This is the daily full load. Each delivery is read from its primary file or a fallback copy,
    and lines that cannot be loaded are quarantined.
    """
    work_dir = scratch_folder(spark, "ingest")
    locations = Snapshot(spark, data_dir).restore_locations(f"{work_dir}/files")
    tables = loads.get_family_tables(open_store(spark, f"{work_dir}/tables"))
    quarantine_dir = f"{work_dir}/quarantine"
    loads.ingest_files(
        spark, locations, tables, quarantine_dir, load_time=load_time, allow_empty=True
    )
    return _read_source_tables(spark, tables)


def csv_append_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Append the deliveries to the source tables, and report row count changes per bond name.

    Existing rows keep their update timestamps, so CDC sends only the appended rows.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "append")
    tables = snapshot.restore_source_tables(f"{work_dir}/tables")
    before = _read_source_tables(spark, tables).selectExpr(
        "family", "tipo", "false AS is_final"
    )
    with loads.screened_quotes(
        snapshot.delivered_lines(), f"{work_dir}/quarantine"
    ) as quotes:
        loads.append_to_tables(quotes, tables, load_time)
    after = _read_source_tables(spark, tables).selectExpr(
        "family", "tipo", "true AS is_final", "dt_update"
    )

    is_final = F.col("is_final")
    return (
        after.unionByName(before, allowMissingColumns=True)
        .groupBy("family", "tipo")
        .agg(
            F.count_if(~is_final).alias("rows_before"),
            (F.count_if(is_final) - F.count_if(~is_final)).alias("rows_added"),
            F.count_if(is_final).alias("rows_after"),
            F.count_if(is_final & F.isnull("dt_update")).alias("null_stamps"),
            F.max("dt_update").alias("last_update"),
        )
    )


def csv_upsert_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the deliveries into the source tables, and return the inserted or updated rows.

    Only these rows get a new update timestamp, so CDC does not resend unchanged rows.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "upsert")
    tables = snapshot.restore_source_tables(f"{work_dir}/tables")
    with loads.screened_quotes(
        snapshot.delivered_lines(), f"{work_dir}/quarantine"
    ) as quotes:
        upserts = loads.upsert_into_tables(quotes, tables, load_time)
    schema = struct_of(change_kind=STRING, **types_of(SOURCE_SCHEMA))
    return union_families(
        spark, upserts, schema, lambda family: upserts[family].written
    )


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Bronze from every fetched file, and return the records written.

    This loads historical data into the lake, bypassing the database and broker.
    """
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "backfill")
    snapshot.restore_files(
        snapshot.file_lines().select("file_id").distinct(), f"{work_dir}/files"
    )
    lake = Lake.under(f"{work_dir}/lake")
    backfill(spark, [f"{work_dir}/files"], lake, f"{work_dir}/quarantine")
    return union_families(
        spark,
        lake.families,
        RECORD_SCHEMA,
        lambda family: read_bronze(spark, lake.bronze(family)),
    )


def csv_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery used its primary file, used a fallback copy or failed.

    A fallback copy may be truncated and a failed delivery leaves a data gap, so both need review.
    """
    snapshot = Snapshot(spark, data_dir)
    return archive.summarize_deliveries(
        snapshot.fetch_attempts(), snapshot.file_lines()
    )


def csv_charset_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite every file as UTF-8, and return each line's charset and text.

    The charset is detected per line, since one charset per file would corrupt accented characters.
    """
    decoded_lines = archive.decode_lines(Snapshot(spark, data_dir).file_lines())
    archive.write_utf8_files(decoded_lines, scratch_folder(spark, "utf8"))
    return decoded_lines


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all invalid lines, and return them with their rejection reasons.

    Run this before a strict load to list everything the publisher would need to correct.
    """
    rejected_lines = rejected(parse_lines(Snapshot(spark, data_dir).file_lines()))
    return quarantine(rejected_lines, scratch_folder(spark, "rejected")).drop(
        "raw_line"
    )


def routing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare load and backfill routing for each delivered bond name.

    A mismatch splits a bond's history across families.
    """
    return archive.compare_family_routing(
        get_valid_quotes(parse_lines(Snapshot(spark, data_dir).file_lines()))
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each family's Silver data in the publisher's format, and return the lines written."""
    snapshot = Snapshot(spark, data_dir)
    work_dir = scratch_folder(spark, "export")
    counts_by_family = map_concurrently(
        spark,
        snapshot.families(),
        lambda family: export.export_quotes(
            to_silver(snapshot.bronze(family)), f"{work_dir}/{family}"
        ),
    )
    return union_families(
        spark,
        counts_by_family,
        struct_of(line_text=STRING),
        lambda family: export.read_exported_lines(spark, f"{work_dir}/{family}"),
    )


def source_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's row count, distinct key count and update timestamp range.

    Fewer keys than rows indicates duplicates. CDC never captures rows with null timestamps.
    """
    return source_checks.check_loads(open_store(spark, data_dir), _SOURCE_TABLES)


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five arbitrary rows from each source table."""
    return source_checks.preview(open_store(spark, data_dir), _SOURCE_TABLES)


def _read_source_tables(spark: SparkSession, tables: loads.FamilyTables) -> DataFrame:
    return union_families(
        spark, tables, SOURCE_SCHEMA, lambda family: tables[family].read()
    )
