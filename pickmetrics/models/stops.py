"""Clustering of stops by delivery size, line volume and unpacked share."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, log

from pickmetrics.functions.arithmetic import alias_columns, sum_columns
from pickmetrics.functions.kpis import kpi, position_tallies
from pickmetrics.models.features import FEATURES_COLUMN, with_features
from pickmetrics.workspace import materialize

_STOPS_PER_TASK = 10_000
_MAX_TASKS = 4096


def build_stop_profiles(detail_df: DataFrame) -> DataFrame:
    """Compute the three clustering features per stop, dropping stops where any is unavailable."""
    aggregates = position_tallies()
    by_delivery = detail_df.filter(col("stop_id") != "").groupBy("stop_id", "pick_date")
    by_stop = by_delivery.agg(*alias_columns(aggregates)).groupBy("stop_id")
    features = {
        "positions_per_day": col("positions") / col("days"),
        "volume_per_position": kpi("volume_per_position"),
        "unpacked_share": kpi("unpacked_share"),
    }
    return (
        by_stop.agg(count("*").alias("days"), *sum_columns(aggregates))
        .select("stop_id", *alias_columns(features))
        .filter((col("volume_per_position") > 0) & isnotnull("unpacked_share"))
    )


def cluster_stop_profiles(
    detail_df: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster stops with k-means, numbering the clusters by ascending delivery size.

    Sizes span orders of magnitude, so they are log-transformed. All features are standardized.
    """
    stops_df = materialize(build_stop_profiles(detail_df), "stops")
    features = {
        "size": log("positions_per_day"),
        "volume": log("volume_per_position"),
        "unpacked": col("unpacked_share"),
    }
    features_df = with_features(stops_df, features)
    stop_count = stops_df.count()
    single_cluster_df = stops_df.withColumn("cluster_id", lit(0))
    if stop_count == 0:
        return single_cluster_df

    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    num_partitions = min(stop_count // _STOPS_PER_TASK + 1, _MAX_TASKS)
    train_df = features_df.repartition(num_partitions, "stop_id").sortWithinPartitions(
        "stop_id"
    )
    scaler = StandardScaler(
        inputCol=FEATURES_COLUMN, outputCol="point", withMean=True
    ).fit(train_df)
    if scaler.std.numNonzeros() == 0:
        return single_cluster_df

    k_means = KMeans(
        featuresCol="point", k=num_clusters, seed=seed, maxIter=100, tol=1e-3
    )
    model = k_means.fit(scaler.transform(train_df))
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_id = lit([sorted(centroids).index(centroid) for centroid in centroids])[
        col("prediction")
    ]
    clustered_df = model.transform(scaler.transform(features_df))
    return clustered_df.select(*stops_df.columns, cluster_id.alias("cluster_id"))
