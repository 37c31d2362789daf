"""Hourly reporting profiles per place, used to distinguish routine gaps from outages."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, lit

from netlapse.conventions import PLACE_COLUMNS
from netlapse.operators.presence import build_hour_masks, hourly_count_aggregates
from netlapse.operators.selection import filter_usable_rows
from netlapse.sources.scratch import materialize


def hourly_profiles(telemetry: DataFrame) -> DataFrame:
    """Return each place's distinct timestamp count and `profile`, the fraction in each UTC hour."""
    total = F.sum(bit_count("hours"))
    hourly_fractions = [count / total for count in hourly_count_aggregates()]
    return (
        build_hour_masks(filter_usable_rows(telemetry), PLACE_COLUMNS)
        .groupBy(*PLACE_COLUMNS)
        .agg(total.alias("timestamp_count"), array(*hourly_fractions).alias("profile"))
    )


def rhythm_clusters(
    telemetry: DataFrame,
    num_clusters: int = 6,
    min_timestamps: int = 24,
    num_inits: int = 3,
) -> DataFrame:
    """Cluster places with at least `min_timestamps` timestamps by hourly profile, using k-means.

    A single initialisation can waste clusters on outliers, so the model is fitted with `num_inits`
    seeds and the fit with the lowest training cost is used.
    """
    profiles = hourly_profiles(telemetry).where(
        col("timestamp_count") >= min_timestamps
    )
    profiles = materialize(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    if profiles.isEmpty():
        return profiles.select(
            *PLACE_COLUMNS, "timestamp_count", lit(0).alias("cluster")
        )
    # The block solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(k=num_clusters, solver="row", predictionCol="cluster")
    models = (kmeans.fit(profiles, {kmeans.seed: seed}) for seed in range(num_inits))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles).select(
        *PLACE_COLUMNS, "timestamp_count", "cluster"
    )
