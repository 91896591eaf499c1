"""Cluster cities by climate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.plans.rollups import group_by_city_day
from barograph.session import materialize

FEATURES = ("avg_temperature_c", "avg_daily_range_c", "wet_share", "avg_wind_speed_kmh")

# A standard deviation below this fraction of a feature's magnitude is just floating-point error.
_STDDEV_TOLERANCE = 1e-12

_MAX_KMEANS_ATTEMPTS = 5


def build_climate_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each city's mean temperature, daily range and wind, and fraction of wet readings."""
    daily = group_by_city_day(hourly).agg(
        F.count("*").alias("readings"),
        F.sum("temperature_c").alias("temperature"),
        (F.max("temperature_c") - F.min("temperature_c")).alias("range"),
        F.count_if(F.col("precipitation_mm") > 0).alias("wet"),
        F.sum("wind_speed_kmh").alias("wind"),
    )
    return daily.groupBy("city_id").agg(
        (F.sum("temperature") / F.sum("readings")).alias("avg_temperature_c"),
        F.avg("range").alias("avg_daily_range_c"),
        (F.sum("wet") / F.sum("readings")).alias("wet_share"),
        (F.sum("wind") / F.sum("readings")).alias("avg_wind_speed_kmh"),
    )


def climate_clusters(hourly: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each city's profile with a ``cluster_id`` from k-means on the standardised features.

    If a cluster is empty, k-means is retried a few times with different initial centroids.
    """
    profiles = materialize(build_climate_profiles(hourly))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(_standardise_features(profiles))
    )
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        estimator = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster_id"
        )
        model = estimator.setInitSteps(2 + seed).fit(features_df)
        if all(model.summary.clusterSizes):
            break
    return model.transform(features_df).drop("features")


def _standardise_features(profiles: DataFrame) -> Column:
    stats = profiles.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled = []
    for name, (mean, stddev) in zip(FEATURES, stats, strict=True):
        has_variance = stddev > _STDDEV_TOLERANCE * max(1.0, abs(mean))
        scaled.append((F.col(name) - mean) / stddev if has_variance else F.lit(0.0))
    return F.array(*scaled)
