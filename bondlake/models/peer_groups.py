"""Cluster bonds into peer groups by rate level, rate variability and time to maturity."""

import warnings
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlake.analytics.daily import (
    BOND_KEYS,
    DAYS_PER_YEAR,
    filter_valid_rates,
    filter_before_maturity,
)
from bondlake.operators.frames import map_concurrently
from bondlake.sources.storage import CommitLog

FEATURES = ("mean_rate", "rate_stddev", "mean_years")

# A standard deviation below this is floating-point error on a constant feature.
_MIN_STDDEV = 1e-12
_MAX_ITERATIONS = 100


def bond_profiles(quotes: DataFrame, min_quotes: int = 20) -> DataFrame:
    """Compute the features of each bond with at least `min_quotes` quotes before maturity."""
    return (
        filter_before_maturity(filter_valid_rates(quotes))
        .groupBy(*BOND_KEYS)
        .agg(
            F.avg("rate").alias("mean_rate"),
            F.stddev_pop("rate").alias("rate_stddev"),
            (F.avg("days_left") / DAYS_PER_YEAR).alias("mean_years"),
            F.count("*").alias("quotes"),
        )
        .filter(F.col("quotes") >= min_quotes)
        .drop("quotes")
    )


@dataclass(frozen=True)
class PeerGroups:
    """Cluster centres in standardised space, where a feature is `(value - mean) * scale`."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profiles: DataFrame, num_clusters: int = 5, restarts: int = 3
    ) -> "PeerGroups":
        """Keep the best of several k-means runs, since one can end in a poor local optimum."""
        means, stddevs = profiles.agg(
            F.array(*(F.zeroifnull(F.avg(name)) for name in FEATURES)),
            F.array(*(F.zeroifnull(F.stddev_pop(name)) for name in FEATURES)),
        ).first()
        scales = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
        if not any(scales):
            return cls(means, scales, [[0.0] * len(FEATURES)])

        feature_vector = array_to_vector(F.array(*_scale_features(means, scales)))
        features_df = profiles.select(feature_vector.alias("features"))
        models = map_concurrently(
            profiles.sparkSession,
            range(restarts),
            lambda seed: KMeans(
                k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=1e-3
            ).fit(features_df),
        )
        best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
        if best_model.summary.numIter >= _MAX_ITERATIONS:
            warnings.warn(
                f"k-means has not converged in {_MAX_ITERATIONS} steps", stacklevel=2
            )
        return cls(
            means,
            scales,
            sorted(centre.tolist() for centre in best_model.clusterCenters()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PeerGroups":
        """Load the latest model saved in `folder`."""
        return cls(**CommitLog(spark, folder).read())

    def save(self, spark: SparkSession, folder: str) -> None:
        commit_log = CommitLog(spark, folder)
        commit_log.commit(asdict(self), commit_log.version())

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the index of the nearest cluster centre to each bond profile as `peer_group`."""
        features = _scale_features(self.means, self.scales)
        distances = F.array(
            *(
                sum((x - c) ** 2 for x, c in zip(features, centre))
                for centre in self.centres
            )
        )
        nearest_index = F.array_position(distances, F.array_min(distances)) - 1
        return profiles.withColumn("peer_group", nearest_index.cast("int"))


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(FEATURES, means, scales)
    ]
