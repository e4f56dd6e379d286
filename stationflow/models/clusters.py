"""Cluster stations into usage types, such as residential, office or leisure, by hourly rentals and returns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    zip_with,
)

from stationflow.analytics.readings import flow_readings
from stationflow.storage.scratch import materialize
from stationflow.storage.workspace import Workspace

CLUSTER_TABLE = "usage_cluster_profiles"
NUM_CLUSTERS = 4

_PROFILE_LENGTH = 48
_MAX_ATTEMPTS = 5
_MAX_ITERATIONS = 100


def build_usage_profiles(history: DataFrame) -> DataFrame:
    """Build a ``profile`` per active station: hourly rentals, then hourly returns, as shares of its total activity."""
    hourly_totals = (
        flow_readings(history)
        .filter("rent_cnt > 0 OR return_cnt > 0")
        .groupBy("stt_id", pmod("hour", 24).alias("hour"))
        .agg(F.sum("rent_cnt").alias("rents"), F.sum("return_cnt").alias("returns"))
    )
    shares = [
        expr(f"sum(IF(hour = {hour}, {count_col}, 0)) / sum(rents + returns)")
        for count_col in ("rents", "returns")
        for hour in range(24)
    ]
    return hourly_totals.groupBy("stt_id").agg(
        expr("sum(rents + returns) AS movement_total"), array(*shares).alias("profile")
    )


def _squared_distance(left: Column | str, right: Column | str) -> Column:
    squared_diffs = zip_with(left, right, lambda x, y: F.pow(x - y, 2))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_id`` using k-means, capping k at the distinct profile count and retrying on empty clusters."""
    num_clusters = profiles.select("profile").distinct().limit(clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    estimator = KMeans(
        predictionCol="cluster_id", k=num_clusters, maxIter=_MAX_ITERATIONS, tol=1e-7
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = estimator.fit(
            features_df, {estimator.seed: attempt, estimator.initSteps: 2 + attempt}
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(features_df).drop("features")


def cluster_stations(
    workspace: Workspace, history: DataFrame, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each station to a cluster based on its hourly rental and return profile.

    ``sq_distance`` is the squared distance to the cluster centroid. Centroids are saved to `CLUSTER_TABLE`.
    """
    assigned = _assign_clusters(materialize(build_usage_profiles(history)), clusters)
    mean_profile = array(
        *[expr(f"avg(profile[{position}])") for position in range(_PROFILE_LENGTH)]
    )
    aggregations = [count("*").alias("station_cnt"), mean_profile.alias("mean_profile")]
    centroids = workspace.save(
        CLUSTER_TABLE, assigned.groupBy("cluster_id").agg(*aggregations)
    )
    return assigned.join(centroids, "cluster_id").select(
        "stt_id",
        "movement_total",
        "cluster_id",
        _squared_distance("profile", "mean_profile").alias("sq_distance"),
    )
