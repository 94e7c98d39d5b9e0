"""Segment patients by clustering their patterns of low and high biomarkers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmart.models.common import (
    build_feature_index,
    collect_sparse_entries,
    stage_features,
)
from labmart.operators.joins import broadcast_if_small
from labmart.schemas import ABOVE_OPTIMAL, BELOW_OPTIMAL
from labmart.sources import Transaction, trial_store
from labmart.warehouse.population import get_measurements

CLUSTERS_TABLE = "patient_clusters"
CLUSTER_MEMBERS_TABLE = "patient_cluster_members"

PATIENTS_PER_PARTITION = 250_000
MIN_PARTITIONS = 8


def build_patient_profiles(measurements: DataFrame, categories: DataFrame) -> DataFrame:
    """Build each patient's ``cells``: the fraction of high minus low values in each category."""
    status = F.col("status")
    direction = (
        F.when(status == ABOVE_OPTIMAL, 1)
        .when(status == BELOW_OPTIMAL, -1)
        .otherwise(0)
    )
    return (
        measurements.join(broadcast_if_small(categories), "category")
        .groupBy("patient_id", "index")
        .agg(F.avg(direction).alias("value"), F.count("*").alias("measurements"))
        .groupBy("patient_id")
        .agg(F.sum("measurements").alias("measurements"), collect_sparse_entries())
        .withColumn("cells", F.filter("cells", lambda entry: entry["value"] != 0))
    )


def assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster`` column. With fewer than two distinct profiles, use one cluster."""
    num_patients, has_distinct_profiles = profiles.agg(
        F.count("*"), F.min("cells") != F.max("cells")
    ).first()
    if not has_distinct_profiles:
        return profiles.withColumn("cluster", F.lit(0))
    # Initial centroids are sampled per partition. Partitioning and sorting by patient keeps the
    # result deterministic regardless of the Spark cluster or the input file layout.
    num_partitions = max(MIN_PARTITIONS, num_patients // PATIENTS_PER_PARTITION)
    train_df = profiles.repartition(num_partitions, "patient_id").sortWithinPartitions(
        "patient_id"
    )
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    )
    return kmeans.fit(train_df).transform(profiles)


def cluster_patients(tx: Transaction, clusters: int = 5, seed: int = 7) -> DataFrame:
    """Cluster the patients and store each one's cluster and squared distance to its centroid.

    Each cluster's size and mean profile (centroid) are written to ``patient_clusters``.
    """
    categories = build_feature_index(tx.read("biomarker_thresholds"), "category")
    profiles = build_patient_profiles(get_measurements(tx), categories)
    profiles = stage_features(tx, profiles, F.col("cells"), categories.count())
    assignments = assign_clusters(profiles, clusters, seed)
    cluster_summary = assignments.groupBy("cluster").agg(
        F.count("*").alias("patients"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean_profile"),
    )
    category_names = categories.agg(F.sort_array(F.collect_list("category"))).scalar()
    tx.replace(CLUSTERS_TABLE, cluster_summary.withColumn("categories", category_names))
    profile = vector_to_array(F.col("features"))
    squared_diffs = F.zip_with(
        profile, "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    members = assignments.join(
        broadcast_if_small(tx.read(CLUSTERS_TABLE)), "cluster"
    ).select(
        "patient_id",
        "measurements",
        "cluster",
        squared_distance.alias("squared_distance"),
    )
    tx.replace(CLUSTER_MEMBERS_TABLE, members)
    return tx.read(CLUSTER_MEMBERS_TABLE)


def patient_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five clusters and return each patient's cluster and squared distance to its centroid."""
    with trial_store(spark, data_dir).transaction() as tx:
        return cluster_patients(tx)
