"""Driving profiles: vehicles clustered by relative speed, speeding share and stopped share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from milepost.functions.vehicle import MAX_PLAUSIBLE_KMH, is_speeding
from milepost.models.store import repeatable
from milepost.session import checkpoint, get_shuffle_partitions

FEATURES = ("mean_ratio", "speeding_share", "stopped_share")

_VEHICLES_PER_TASK = 100_000


def build_driving_features(telemetry: DataFrame, min_reports: int = 20) -> DataFrame:
    """Compute features for each vehicle with at least ``min_reports`` plausible speed reports."""
    speed = col("speed")
    return (
        telemetry.filter(speed.between(0, MAX_PLAUSIBLE_KMH) & (col("speed_limit") > 0))
        .groupBy("dev_id")
        .agg(
            count("*").alias("n_reports"),
            avg(speed / col("speed_limit")).alias("mean_ratio"),
            avg(is_speeding().cast("int")).alias("speeding_share"),
            avg((speed == 0).cast("int")).alias("stopped_share"),
        )
        .filter(col("n_reports") >= min_reports)
        .drop("n_reports")
    )


def cluster_driving_profiles(
    telemetry: DataFrame, k: int = 4, seed: int = 7
) -> DataFrame:
    """Assign each vehicle a ``profile`` by k-means on scaled features, numbered slowest first."""
    vehicles = checkpoint(build_driving_features(telemetry))
    n_vehicles, *stddevs = vehicles.agg(count("*"), *map(stddev_pop, FEATURES)).first()
    scaled_features = [
        F.round(col(name) / repeatable(stddev), 6)
        for name, stddev in zip(FEATURES, stddevs)
        if stddev and stddev > 1e-12
    ]
    if not scaled_features:
        return vehicles.withColumn("profile", lit(0))

    features_df = vehicles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Initial centroids are sampled by row position, so fix partitioning and order for determinism.
    n_partitions = min(
        get_shuffle_partitions(telemetry.sparkSession),
        2 + n_vehicles // _VEHICLES_PER_TASK,
    )
    training_df = checkpoint(
        features_df.repartition(n_partitions, "dev_id").sortWithinPartitions("dev_id")
    )
    model = KMeans(k=k, seed=seed, maxIter=100).fit(training_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_to_profile = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(features_df).select(
        *vehicles.columns, cluster_to_profile[col("prediction")].alias("profile")
    )
