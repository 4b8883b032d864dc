"""Profile Bronze columns and bond names."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlake.schema import NUMERIC_COLUMNS, TIME_COLUMNS
from bondlake.scratch import checkpoint


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts and the value range per family and column.

    For bond names, the range is the minimum and maximum string length.
    """
    stack_args = [
        *(f"'{name}', {name}, NULL, NULL" for name in NUMERIC_COLUMNS),
        *(f"'{name}', NULL, {name}, NULL" for name in TIME_COLUMNS),
        "'tipo', NULL, NULL, tipo",
    ]
    unpivoted = records.selectExpr(
        "family",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, number, millis, name)",
    )
    value = F.coalesce(
        "number", F.col("millis").cast("double"), F.length("name").cast("double")
    )
    non_nan_value = F.when(~F.isnan(value), value)

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("family", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_records_where(value.isNull()).alias("null_count"),
            count_records_where(F.isnan(value)).alias("nan_count"),
            F.count(non_nan_value).alias("distinct_count"),
            F.min(non_nan_value).alias("min_value"),
            F.max(non_nan_value).alias("max_value"),
        )
    )


def prefix_counts(records: DataFrame, prefixes: Mapping[str, str]) -> DataFrame:
    """Count records per family whose bond name starts with each prefix, as `<label>_rows`."""
    conditions = {
        label: F.ifnull(F.col("tipo").startswith(prefix), F.lit(False))
        for label, prefix in prefixes.items()
    }
    return records.groupBy("family").agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(condition).alias(f"{label}_rows")
            for label, condition in conditions.items()
        ),
        F.count_if(~reduce(or_, conditions.values(), F.lit(False))).alias("other_rows"),
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Map names that differ only in case, spacing or Unicode form to their most common spelling."""
    name_counts = records.where("tipo IS NOT NULL").groupBy("family", "tipo")
    name_counts = name_counts.agg(F.count("*").alias("record_count"))
    spellings = checkpoint(
        name_counts.withColumn("normal_name", _normalize_name(F.col("tipo")))
    )
    most_common_spelling = F.min(F.struct(-F.col("record_count"), "tipo"))["tipo"]
    names_with_variants = (
        spellings.groupBy("family", "normal_name")
        .agg(most_common_spelling.alias("usual_tipo"), F.count("*").alias("spellings"))
        .where("spellings > 1")
    )
    return spellings.join(names_with_variants, ["family", "normal_name"]).select(
        "family", "tipo", "normal_name", "record_count", "usual_tipo"
    )


def _normalize_name(name: Column) -> Column:
    """Normalize a name's Unicode form, case and whitespace.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """

    @F.pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower().str.split().str.join(" ")

    return normalize(name)
