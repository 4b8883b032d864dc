"""Load quote files into the source tables in replace, append or upsert mode."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bondlake.functions.routing import loads_into
from bondlake.functions.times import utc_now
from bondlake.operators.frames import map_concurrently
from bondlake.operators.ranking import newest
from bondlake.schema import FAMILIES, FIELDS, QUOTE_KEY, NUMERIC_COLUMNS, TABLE_PREFIX
from bondlake.scratch import materialize
from bondlake.sources.deliveries import open_deliveries
from bondlake.sources.quote_files import get_valid_quotes, parsed_once, rejected
from bondlake.sources.source_tables import (
    SourceStore,
    SourceTable,
    conform_to_source_schema,
)
from bondlake.sources.storage import quarantine

log = logging.getLogger(__name__)

FamilyTables = Mapping[str, SourceTable]


class RejectedLineError(ValueError):
    """Raised in strict mode when a line cannot be loaded."""


class EmptyLoadError(ValueError):
    """Raised when a replace load has no quotes for any table, e.g. if the file is an error page."""


@dataclass(frozen=True)
class Upsert:
    """Result of an upsert: the written rows with their `change_kind`, and key counts by outcome."""

    written: DataFrame
    inserted: int
    updated: int
    unchanged: int


def get_family_tables(
    store: SourceStore, table_names: Mapping[str, str] | None = None
) -> FamilyTables:
    """Return each family's table, named `source_<family>` unless overridden in `table_names`."""
    return {
        family: store.table((table_names or {}).get(family, TABLE_PREFIX + family))
        for family in FAMILIES
    }


def ingest_files(
    spark: SparkSession,
    locations: Sequence[str],
    tables: FamilyTables,
    quarantine_dir: str,
    *,
    mode: str = "replace",
    load_time: datetime | None = None,
    strict: bool = False,
    allow_empty: bool = False,
) -> dict[str, int]:
    """Load the deliveries at `locations`, in order of preference, and return row counts per table.

    `mode` is `replace`, `append` or `upsert`. All written rows use `load_time` (default: now) as
    their update timestamp. A replace load with no quotes requires `allow_empty`.
    """
    if mode not in LOAD_MODES:
        raise ValueError(
            f"The mode must be one of {', '.join(LOAD_MODES)}, not {mode!r}"
        )
    with delivered_quotes(spark, locations, quarantine_dir, strict) as quotes:
        if mode == "replace" and not allow_empty:
            require_quotes(quotes, tables)
        LOAD_MODES[mode](quotes, tables, load_time or utc_now())
    row_counts = map_concurrently(
        spark, tables, lambda family: tables[family].read().count()
    )
    log.info("Rows in the source tables: %s", row_counts)
    return row_counts


@contextmanager
def delivered_quotes(
    spark: SparkSession,
    locations: Sequence[str],
    quarantine_dir: str,
    strict: bool = False,
    fetch_log: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the `screened_quotes` of the given deliveries, releasing the raw lines after parsing."""
    with ExitStack() as stack:
        with open_deliveries(spark, locations, fetch_log) as lines:
            quotes = stack.enter_context(screened_quotes(lines, quarantine_dir, strict))
        yield quotes


@contextmanager
def screened_quotes(
    lines: DataFrame, quarantine_dir: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Parse and validate lines, and yield the valid ones as typed quotes.

    Invalid lines are quarantined. In strict mode they raise an error instead, and nothing is written.
    """
    with parsed_once(lines) as parsed:
        if not strict:
            quarantine(rejected(parsed), quarantine_dir)
        elif line := rejected(parsed).orderBy("file_id", "line_no").first():
            detail = (
                f" {line.bad_value!r} in {line.bad_field}" if line.bad_field else ""
            )
            raise RejectedLineError(
                f"{line.file_id}, line {line.line_no}: {line.reason}{detail}"
            )
        yield get_valid_quotes(parsed)


def filter_family_quotes(quotes: DataFrame, family: str) -> DataFrame:
    """Return the quotes routed to the given family's table."""
    return quotes.filter(loads_into(family, F.col("tipo")))


def require_quotes(quotes: DataFrame, families: Iterable[str]) -> None:
    """Raise `EmptyLoadError` if no quote belongs to any of the families."""
    if all(filter_family_quotes(quotes, family).isEmpty() for family in families):
        raise EmptyLoadError(
            "The files hold no quote to load, so the tables would be emptied"
        )


def replace_tables(
    quotes: DataFrame, tables: FamilyTables, load_time: datetime | None
) -> None:
    """Overwrite each family's table with its quotes. Reruns are idempotent."""

    def replace_family(family: str) -> None:
        tables[family].create()
        tables[family].replace(
            conform_to_source_schema(filter_family_quotes(quotes, family), load_time)
        )

    map_concurrently(quotes.sparkSession, tables, replace_family)


def append_to_tables(
    quotes: DataFrame, tables: FamilyTables, load_time: datetime
) -> None:
    """Append each family's quotes to its table, including existing keys and duplicates."""

    def append_family(family: str) -> None:
        tables[family].create()
        tables[family].append(
            conform_to_source_schema(filter_family_quotes(quotes, family), load_time)
        )

    map_concurrently(quotes.sparkSession, tables, append_family)


def upsert_into_tables(
    quotes: DataFrame, tables: FamilyTables, load_time: datetime
) -> dict[str, Upsert]:
    """Upsert and timestamp only the keys that are new or whose numeric values have changed.

    A full reload updates every row's timestamp, which makes CDC resend the whole table. Incoming
    lines are deduplicated by key, keeping the most recently delivered.
    """

    def upsert_family(family: str) -> Upsert:
        table = tables[family]
        table.create()
        family_quotes = filter_family_quotes(quotes, family)
        incoming = conform_to_source_schema(
            newest(family_quotes, QUOTE_KEY, ["fetched_at", "file_id", "line_no"]),
            load_time,
        )
        metrics = Observation()
        classified = _with_change_kind(
            incoming, table.read_around(family_quotes)
        ).observe(
            metrics,
            _count_changes("insert").alias("inserted"),
            _count_changes("update").alias("updated"),
            _count_changes("none").alias("unchanged"),
        )
        # The comparison reads the target table, so materialize it before modifying the table.
        changed_rows = materialize(classified.filter("change_kind != 'none'"), "upsert")
        table.upsert(changed_rows.select(*FIELDS))
        log.info("Upsert into %s: %s", table.name, metrics.get)
        return Upsert(changed_rows, **metrics.get)

    return map_concurrently(quotes.sparkSession, tables, upsert_family)


LOAD_MODES = {
    "replace": replace_tables,
    "append": append_to_tables,
    "upsert": upsert_into_tables,
}


def _with_change_kind(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add `change_kind`. A key is unchanged if its existing min and max equal the incoming values."""
    numeric_values = F.struct(*NUMERIC_COLUMNS)
    bounds = existing.groupBy(*QUOTE_KEY).agg(
        F.min(numeric_values).alias("low"), F.max(numeric_values).alias("high")
    )
    change_kind = (
        F.when(F.isnull("low"), "insert")
        .when(
            (F.col("low") == numeric_values) & (F.col("high") == numeric_values), "none"
        )
        .otherwise("update")
    )
    joined = incoming.join(bounds, list(QUOTE_KEY), "left")
    return joined.select(change_kind.alias("change_kind"), *FIELDS)


def _count_changes(change_kind: str) -> Column:
    return F.count_if(F.col("change_kind") == change_kind)
