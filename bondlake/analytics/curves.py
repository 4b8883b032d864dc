"""Yield curves: rates by time to maturity, per family and day.

Quotes are first aggregated to one point per maturity date, so the size of a daily curve is
bounded by the number of distinct dates rather than the number of bonds.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlake.analytics import nelson_siegel
from bondlake.analytics.daily import (
    DAYS_PER_YEAR,
    filter_valid_rates,
    filter_before_maturity,
)

TENOR_YEARS = (1, 2, 3, 5, 10, 20)
BUCKET_LIMIT_DAYS = (730, 1825, 3650)

_CURVE_KEYS = ("data_base", "family")
# Covariances below this threshold are floating-point noise from constant rates.
_MIN_VARIANCE = 1e-20

# Pickle the fitting module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(nelson_siegel)


def aggregate_curve_points(quotes: DataFrame) -> DataFrame:
    """Compute the count, mean and variance of quoted rates per family, day and maturity."""
    return (
        filter_before_maturity(filter_valid_rates(quotes))
        .groupBy(*_CURVE_KEYS, "data_vencimento", "days_left")
        .agg(
            F.count("*").alias("quotes"),
            F.avg("rate").alias("rate"),
            F.var_pop("rate").alias("variance"),
        )
    )


def interpolate_constant_maturity_rates(
    quotes: DataFrame, tenor_years: Sequence[int] = TENOR_YEARS
) -> DataFrame:
    """Linearly interpolate the rate at each tenor between maturities, without extrapolating."""
    maturity_window = Window.partitionBy(*_CURVE_KEYS).orderBy("days_left")
    segments = aggregate_curve_points(quotes).withColumns(
        {
            "next_days": F.lead("days_left").over(maturity_window),
            "next_rate": F.lead("rate").over(maturity_window),
        }
    )
    interpolation_sql = (
        "rate + (next_rate - rate) * (days - days_left) / (next_days - days_left)"
    )
    return (
        segments.withColumn("tenor_years", F.explode(F.lit(list(tenor_years))))
        .withColumn("days", F.col("tenor_years") * DAYS_PER_YEAR)
        .where("days = days_left OR days > days_left AND days < next_days")
        .withColumn(
            "tenor_rate", F.expr(f"IF(days = days_left, rate, {interpolation_sql})")
        )
        .select("family", "data_base", "tenor_years", "tenor_rate")
    )


def compute_breakeven_inflation(
    quotes: DataFrame, max_days_apart: int = 183
) -> DataFrame:
    """Compute breakeven inflation from each inflation-linked and nearest fixed-rate maturity.

    Points from both families are sorted together, so two running windows find the adjacent
    fixed-rate maturities without a join. Ties go to the earlier maturity.
    """
    points = aggregate_curve_points(quotes.where(F.col("family").isin("ipca", "pre")))
    fixed_rate_point = F.when(
        F.col("family") == "pre", F.struct("data_vencimento", "days_left", "rate")
    )
    day_window = Window.partitionBy("data_base")
    nearest_point = F.expr("""
        IF(below IS NULL OR above.days_left - days_left < days_left - below.days_left,
           above, below)""")
    return (
        points.withColumns(
            {
                "below": F.max(fixed_rate_point).over(day_window.orderBy("days_left")),
                "above": F.min(fixed_rate_point).over(
                    day_window.orderBy(F.desc("days_left"))
                ),
            }
        )
        .withColumn("pre", nearest_point)
        .where(F.col("family") == "ipca")
        .where(F.abs(F.col("pre.days_left") - F.col("days_left")) <= max_days_apart)
        .selectExpr(
            "data_base",
            "data_vencimento AS ipca_maturity",
            "pre.data_vencimento AS pre_maturity",
            "rate AS ipca_rate",
            "pre.rate AS pre_rate",
            "100 * (try_divide(100 + pre.rate, 100 + rate) - 1) AS breakeven",
        )
    )


def fit_yield_curves(quotes: DataFrame, min_maturities: int = 6) -> DataFrame:
    """Fit a least-squares Nelson-Siegel curve per family and day, with its RMSE over quotes."""
    point = F.array(F.col("days_left") / DAYS_PER_YEAR, "rate", "quotes", "variance")
    fit_udf = F.pandas_udf(nelson_siegel.fit_each, nelson_siegel.FIT_SCHEMA)
    return (
        aggregate_curve_points(quotes)
        .groupBy("family", "data_base")
        .agg(
            F.sum("quotes").alias("quote_count"), F.collect_list(point).alias("points")
        )
        .where(F.size("points") >= min_maturities)
        .withColumn("fit", fit_udf(F.flatten(F.sort_array("points"))))
        .select("family", "data_base", "quote_count", "fit.*")
    )


def compute_principal_components(
    quotes: DataFrame,
    bucket_limits: Sequence[int] = BUCKET_LIMIT_DAYS,
    min_days: int = 10,
) -> DataFrame:
    """Run PCA on each family's covariance matrix of daily mean rates by tenor bucket."""
    num_buckets = len(bucket_limits) + 1
    bucket = sum((F.col("days_left") > limit).cast("int") for limit in bucket_limits)
    bucket_columns = [f"bucket_{i}" for i in range(num_buckets)]
    daily_means = (
        filter_before_maturity(filter_valid_rates(quotes))
        .groupBy(*_CURVE_KEYS)
        .agg(
            *(
                F.avg(F.when(bucket == i, F.col("rate"))).alias(name)
                for i, name in enumerate(bucket_columns)
            )
        )
        .dropna(subset=bucket_columns)
    )
    covariances = daily_means.groupBy("family").agg(
        F.array(
            *(
                F.covar_pop(row, column)
                for row in bucket_columns
                for column in bucket_columns
            )
        ).alias("matrix"),
        F.count("*").alias("days"),
    )

    @F.pandas_udf("array<struct<loadings: array<double>, share: double>>")
    def decompose(matrices: pd.Series) -> pd.Series:
        def compute_components(matrix: np.ndarray) -> list[dict]:
            eigenvalues, eigenvectors = np.linalg.eigh(
                matrix.reshape(num_buckets, num_buckets)
            )
            variance_ratios = eigenvalues.clip(min=0) / eigenvalues.clip(min=0).sum()
            return [
                {
                    "loadings": vector * np.sign(vector[np.abs(vector).argmax()]),
                    "share": ratio,
                }
                for vector, ratio in zip(eigenvectors.T[::-1], variance_ratios[::-1])
            ]

        return matrices.map(compute_components)

    return (
        covariances.where(
            (F.col("days") >= min_days) & (F.array_max("matrix") > _MIN_VARIANCE)
        )
        .select("family", F.posexplode(decompose("matrix")).alias("i", "component"))
        .select("*", F.posexplode("component.loadings").alias("j", "loading"))
        .selectExpr(
            "family",
            "i + 1 AS component",
            "j + 1 AS tenor_bucket",
            "loading",
            "component.share AS variance_share",
        )
    )
