"""Segment patients by clustering on visits, billing and debt instead of using a fixed price threshold."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    get,
    lit,
    log1p,
)

from wardledger.functions.billing import (
    is_live,
    is_underpaid,
    line_balance,
    money_total,
)
from wardledger.functions.periods import day_of
from wardledger.sources.datasets import Dataset, write_dataset
from wardledger.sources.scratch import materialize, temporary_folder

FEATURES = ("log_visits", "log_billed", "log_owed")


def usage_features(order_entries: DataFrame) -> DataFrame:
    """Compute log1p of each patient's visit days and thousands billed and owed, over non-voided lines."""
    billed = money_total("full_price", where=col("full_price") > 0)
    owed = money_total(line_balance(), where=is_underpaid())
    return (
        order_entries.filter(is_live() & col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            log1p(count_distinct(day_of("order_date"))).alias("log_visits"),
            log1p(billed.cast("double") / 1000).alias("log_billed"),
            log1p(owed.cast("double") / 1000).alias("log_owed"),
        )
    )


def cluster_patients(
    order_entries: DataFrame, output_dir: str, num_clusters: int = 5, seed: int = 7
) -> Dataset:
    """Write ``patients`` with their k-means ``cluster``, and ``centres`` with each centroid and cluster size.

    Cluster IDs are assigned in ascending order of billed amount to keep them comparable across runs.
    """
    with temporary_folder(order_entries.sparkSession, "clusters") as scratch_dir:
        features_df = materialize(usage_features(order_entries), "points", scratch_dir)
        patients = _with_cluster(features_df, num_clusters, seed)
        centroids = patients.groupBy("cluster").agg(
            *[avg(name).alias(name) for name in FEATURES], count("*").alias("patients")
        )
        return write_dataset({"patients": patients, "centres": centroids}, output_dir)


def _with_cluster(features_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    vectors = features_df.withColumn("features", array_to_vector(array(*FEATURES)))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(vectors)
    centroid_billed = np.array(model.clusterCenters())[:, FEATURES.index("log_billed")]
    ranks = lit(centroid_billed.argsort().argsort().tolist())
    return model.transform(vectors).select(
        *features_df.columns, get(ranks, "prediction").alias("cluster")
    )
