"""Backfill Bronze directly from quote files, bypassing the database and broker."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.routing import backfill_family
from bondlake.functions.times import midnight_millis
from bondlake.ingest.loads import delivered_quotes
from bondlake.operators.frames import fingerprint, map_concurrently
from bondlake.schema import DATE_COLUMNS, FIELDS
from bondlake.sources.lake import Lake, write_records
from bondlake.sources.storage import Folder

log = logging.getLogger(__name__)

# Offset from a backfilled record's quote date to its update timestamp.
STAMP_DELAY_DAYS = 161


def build_backfill_records(
    quotes: DataFrame, update_delay_days: int = STAMP_DELAY_DAYS
) -> DataFrame:
    """Convert typed quotes to Bronze records with a `family` column.

    `dt_update` is derived from the quote date rather than the current time, so it is deterministic.
    """
    return quotes.withColumns(
        {
            **{name: midnight_millis(F.col(name)) for name in DATE_COLUMNS},
            "dt_update": midnight_millis(F.date_add("data_base", update_delay_days)),
            "family": backfill_family(F.col("tipo")),
        }
    ).select("family", *FIELDS)


def backfill(
    spark: SparkSession,
    locations: Sequence[str],
    lake: Lake,
    quarantine_dir: str,
    *,
    max_records_per_file: int = 1_000_000,
    update_delay_days: int = STAMP_DELAY_DAYS,
    strict: bool = False,
) -> dict[str, int]:
    """Add the quotes delivered at `locations` to Bronze, and return record counts per topic.

    Records are written to a content-addressed subdirectory of each topic, so reruns are idempotent
    and never overwrite landed records or earlier backfills.
    """
    with delivered_quotes(spark, locations, quarantine_dir, strict) as quotes:
        records = build_backfill_records(quotes, update_delay_days)
        summary = records.groupBy("family").agg(F.count("*"), fingerprint(FIELDS))
        stats_by_family = {
            family: (count, digest) for family, count, digest in summary.collect()
        }

        def write_family(family: str) -> int:
            count, digest = stats_by_family.get(family, (0, 0))
            family_records = records.filter(F.col("family") == family)
            Folder(spark, lake.bronze(family)).publish(
                f"backfill-{count}-{digest}",
                lambda output_dir: write_records(
                    family_records, output_dir, max_records_per_file
                ),
            )
            return count

        counts_by_family = map_concurrently(spark, lake.families, write_family)
    counts_by_topic = {
        lake.topic(family): count for family, count in counts_by_family.items()
    }
    log.info("Records backfilled: %s", counts_by_topic)
    return counts_by_topic
