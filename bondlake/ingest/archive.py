"""Reporting and maintenance for the archive of fetched quote files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlake.functions.csv_text import charset_of, decode_line
from bondlake.functions.routing import backfill_family, loads_into
from bondlake.operators.frames import shuffle_partitions
from bondlake.sources.deliveries import select_preferred_files


def summarize_deliveries(fetch_attempts: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each delivery's outcome (`primary`, `fallback` or `failed`), file and failed attempts."""
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    selected_files = (
        select_preferred_files(fetch_attempts)
        .select("delivery_id", "file_id", "file_path", "preference")
        .join(line_counts, "file_id", "left")
    )
    attempt_order = F.struct("preference", "file_id")
    is_failed_attempt = F.isnull("file_id") | (F.col("attempt") < attempt_order)
    outcome = (
        F.when(F.isnull("file_id"), "failed")
        .when(F.col("preference") == 1, "primary")
        .otherwise("fallback")
    )
    return (
        fetch_attempts.select("delivery_id", attempt_order.alias("attempt"))
        .join(selected_files, "delivery_id", "left")
        .groupBy("delivery_id", outcome.alias("outcome"), "file_id", "file_path")
        .agg(
            F.count_if(is_failed_attempt).alias("failed_attempts"),
            F.zeroifnull(F.max("line_count")).alias("line_count"),
        )
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Return the detected charset and decoded text of each line."""
    raw_line = F.col("raw_line")
    return lines.select(
        "file_id",
        "line_no",
        charset_of(raw_line).alias("charset"),
        decode_line(raw_line).alias("line_text"),
    )


def write_utf8_files(decoded_lines: DataFrame, output_dir: str) -> None:
    """Write each file to `output_dir/file_id=<id>/` as UTF-8.

    Lines are range-partitioned and sorted, so a large file is written by several tasks, and
    reading its part files in filename order preserves the line order.
    """
    sort_columns = ("file_id", "line_no")
    partitioned = decoded_lines.repartitionByRange(
        shuffle_partitions(decoded_lines), *sort_columns
    )
    sorted_lines = partitioned.sortWithinPartitions(*sort_columns).select(
        "file_id", "line_text"
    )
    sorted_lines.write.partitionBy("file_id").text(output_dir)


def compare_family_routing(quotes: DataFrame) -> DataFrame:
    """Compare the families that the load and backfill rules assign to each bond name."""
    name = F.col("tipo")
    is_ipca = loads_into("ipca", name)
    is_pre = loads_into("pre", name)
    load_route = (
        F.when(is_ipca & is_pre, "both")
        .when(is_ipca, "ipca")
        .when(is_pre, "pre")
        .otherwise("none")
    )
    return (
        quotes.groupBy("tipo")
        .agg(F.count("*").alias("line_count"))
        .withColumns(
            {"load_route": load_route, "backfill_route": backfill_family(name)}
        )
        .withColumn("routes_agree", F.col("load_route") == F.col("backfill_route"))
    )
