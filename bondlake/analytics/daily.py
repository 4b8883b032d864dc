"""Daily quotes: one per bond and calendar day.

After deduplication, a bond has at most about 250 rows per year regardless of the size of the
lake, so a window partitioned by bond always fits in a single task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bondlake.functions.numbers import is_finite, is_positive_finite
from bondlake.functions.times import millis_to_date
from bondlake.operators.ranking import newest
from bondlake.operators.skew import detect_hot_keys, route_hot_keys
from bondlake.plans.silver import has_prices
from bondlake.schema import DATE_COLUMNS, FAMILY_KEY, NUMERIC_COLUMNS, VERSION_COLUMNS

BOND_KEYS = ("family", "tipo", "data_vencimento")
DAYS_PER_YEAR = 365


def prepare_valid_records(records: DataFrame) -> DataFrame:
    """Select valid Bronze records with non-null keys and convert their dates to UTC dates."""
    has_complete_key = F.expr(
        "tipo IS NOT NULL AND data_vencimento IS NOT NULL AND data_base IS NOT NULL"
    )
    return (
        records.filter(has_prices() & has_complete_key)
        .withColumns({name: millis_to_date(F.col(name)) for name in DATE_COLUMNS})
        .select(*BOND_KEYS, "data_base", *NUMERIC_COLUMNS, *VERSION_COLUMNS)
    )


def deduplicate_daily_quotes(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each bond and day."""
    return newest(prepare_valid_records(records), FAMILY_KEY, VERSION_COLUMNS).drop(
        *VERSION_COLUMNS
    )


def build_bond_series(records: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate_daily_quotes`, partitioned by bond.

    Per-bond windows and aggregations need no further shuffle. A single sort orders each bond's
    days and finds their latest versions. Only hot keys are deduplicated beforehand.
    """
    valid_records = prepare_valid_records(records)
    reduced_records = route_hot_keys(
        valid_records,
        detect_hot_keys(valid_records, BOND_KEYS),
        lambda cold_rows: cold_rows,
        lambda hot_rows: newest(hot_rows, FAMILY_KEY, VERSION_COLUMNS),
    )
    next_date = F.lead("data_base").over(
        bond_window().orderBy("data_base", *VERSION_COLUMNS)
    )
    return (
        reduced_records.withColumn("next_date", next_date)
        .filter("NOT next_date <=> data_base")
        .drop("next_date", *VERSION_COLUMNS)
    )


def filter_valid_prices(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a positive, finite buy price and add it as `price`."""
    price = F.col("pucompramanha")
    return quotes.filter(is_positive_finite(price)).withColumn("price", price)


def filter_valid_rates(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a finite buy rate and add it as `rate`."""
    rate = F.col("compramanha")
    return quotes.filter(is_finite(rate)).withColumn("rate", rate)


def filter_before_maturity(quotes: DataFrame) -> DataFrame:
    """Keep quotes dated before maturity and add the days to maturity as `days_left`."""
    days_left = F.datediff("data_vencimento", "data_base")
    return quotes.withColumn("days_left", days_left).filter("days_left > 0")


def bond_window() -> WindowSpec:
    """Return a window partitioned by bond, with maturity first as the cheapest sort key."""
    return Window.partitionBy(*reversed(BOND_KEYS))


def bond_history_window() -> WindowSpec:
    """Return a window partitioned by bond and ordered by quote date."""
    return bond_window().orderBy("data_base")


def previous_trading_day() -> Column:
    """Return the family's previous `data_base`. Use only when the row count per day is bounded."""
    family_window = Window.partitionBy("family").orderBy(F.unix_date("data_base"))
    return F.max("data_base").over(
        family_window.rangeBetween(Window.unboundedPreceding, -1)
    )
