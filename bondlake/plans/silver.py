"""Silver layer: the latest version of each quote that has both prices."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from bondlake.functions.times import (
    epoch_millis,
    millis_to_date,
    millis_to_text,
    timestamp,
)
from bondlake.operators.ranking import newest, top_per_group
from bondlake.schema import (
    DATE_COLUMNS,
    FAMILY_KEY,
    QUOTE_KEY,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    SILVER_SCHEMA,
    VERSION_COLUMNS,
)
from bondlake.sources.lake import Lake

log = logging.getLogger(__name__)

# Records read from files may have no `seq`. The numeric columns then break ties, so that
# deduplication never depends on the order in which files are read.
_FULL_VERSION = (*VERSION_COLUMNS, *NUMERIC_COLUMNS)


@dataclass(frozen=True)
class CleaningCounts:
    """Bronze record counts by cleaning outcome: `raw` = `invalid` + `removed` + `final`."""

    raw: int
    invalid: int
    removed: int
    final: int


def has_prices(required: Sequence[str] = PRICE_COLUMNS) -> Column:
    """Check that the `required` columns are non-null, which is Silver's only validation rule.

    Zero, negative and NaN prices pass, as do null rates.
    """
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required))


def get_latest_valid_records(
    records: DataFrame, key_columns: Sequence[str] = FAMILY_KEY
) -> DataFrame:
    """Return the latest valid Bronze record per key, with times still in epoch milliseconds.

    Invalid records are dropped first, so a newer invalid version never supersedes a valid one.
    """
    return newest(records.filter(has_prices()), key_columns, VERSION_COLUMNS)


def decode_times(records: DataFrame) -> DataFrame:
    """Convert date columns to UTC dates and `dt_update` to a UTC string. Lossy, so apply it last."""
    dates = {name: millis_to_date(F.col(name)) for name in DATE_COLUMNS}
    return records.withColumns(
        {**dates, "dt_update": millis_to_text(F.col("dt_update"))}
    )


def to_silver(
    records: DataFrame,
    required: Sequence[str] = PRICE_COLUMNS,
    observation: Observation | None = None,
) -> DataFrame:
    """Deduplicate one family's Bronze records into Silver, dropping any with a null in `required`.

    One aggregation both selects the latest records and counts the dropped ones. `observation`
    collects the counts after the shuffle, where a retried task cannot double-count them.
    """
    per_key = records.groupBy(*QUOTE_KEY).agg(
        F.max(F.when(has_prices(required), F.struct(*_FULL_VERSION))).alias("winner"),
        F.count("*").alias("raw"),
        F.count_if(has_prices(required)).alias("valid"),
    )
    if observation is not None:
        raw_count = F.zeroifnull(F.sum("raw"))
        valid_count = F.zeroifnull(F.sum("valid"))
        per_key = per_key.observe(
            observation,
            raw_count.alias("raw"),
            (raw_count - valid_count).alias("invalid"),
            (valid_count - F.count("winner")).alias("removed"),
            F.count("winner").alias("final"),
        )
    latest_records = per_key.filter("valid > 0").select(*QUOTE_KEY, "winner.*")
    return decode_times(latest_records).select(*SILVER_SCHEMA.names)


def build_silver(
    records: DataFrame, lake: Lake, family: str, required: Sequence[str] = PRICE_COLUMNS
) -> CleaningCounts:
    """Overwrite one family's Silver folder and return the cleaning counts."""
    observation = Observation()
    path = lake.silver(family)
    to_silver(records, required, observation).write.mode("overwrite").parquet(path)
    cleaning_counts = CleaningCounts(**observation.get)
    log.info("Wrote %s: %s", path, cleaning_counts)
    return cleaning_counts


def earliest_quotes(records: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` Silver quotes per family by quote date, nulls first."""
    order_by = ["data_base", "tipo", "data_vencimento"]
    earliest = top_per_group(
        get_latest_valid_records(records), ["family"], order_by, limit, "row_rank"
    )
    return decode_times(earliest).select("family", "row_rank", *SILVER_SCHEMA.names)


def silver_as_of(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return Silver at `as_of`, based on update timestamps, and flag keys that were updated later.

    A null timestamp is treated as older than any `as_of`.
    """
    is_later = F.ifnull(
        F.col("dt_update") > epoch_millis(timestamp(as_of)), F.lit(False)
    )
    per_key = (
        records.filter(has_prices())
        .groupBy(*FAMILY_KEY)
        .agg(
            F.max(F.when(~is_later, F.struct(*_FULL_VERSION))).alias("winner"),
            F.bool_or(is_later).alias("restamped_later"),
        )
    )
    latest_records = per_key.filter("winner IS NOT NULL").select("*", "winner.*")
    return decode_times(latest_records).select(
        "seq", "family", *SILVER_SCHEMA.names, "restamped_later"
    )
