"""Cluster users by the event type distribution of their prior activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    map_from_arrays,
    map_values,
)

from backtrail.functions.vectors import euclidean_distance, divide_vector
from backtrail.models.scorer import with_vectors
from backtrail.operators.lookback import Lookback
from backtrail.operators.mixes import type_vectors
from backtrail.params import CHURN
from backtrail.session import materialize
from backtrail.sinks.files import require_absent, write_table


def cluster_users(
    lookback: Lookback,
    types: Sequence[str],
    profile_path: str,
    clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign each user a ``cluster_no`` by running k-means on their proportions of ``types``.

    ``distance`` is the Euclidean distance to the cluster centroid. Each cluster's centroid, size
    and churn rate are written to ``profile_path``.
    """
    require_absent(lookback.events.sparkSession, profile_path)
    shares = divide_vector(col("counts"), col("used_rows"))
    users = materialize(
        type_vectors(lookback, types).select(
            "user_id", "cohort", shares.alias("features")
        )
    )
    if users.isEmpty():
        assignments = users.withColumn("cluster_no", lit(0))
    else:
        k_means = KMeans(
            featuresCol="vector",
            predictionCol="cluster_no",
            k=clusters,
            maxIter=100,
            seed=seed,
        )
        assignments = k_means.fit(with_vectors(users)).transform(with_vectors(users))

    centroid = array(*[avg(col("features")[i]) for i in range(len(types))])
    profiles = assignments.groupBy("cluster_no").agg(
        map_from_arrays(lit(list(types)), centroid)
        .cast("map<string,double>")
        .alias("mean_mix"),
        count("*").alias("users"),
        avg((col("cohort") == CHURN).cast("double")).alias("churn_rate"),
    )
    broadcast_profiles = broadcast(write_table(profiles, profile_path))
    return assignments.join(broadcast_profiles, "cluster_no").select(
        "user_id",
        "cohort",
        "cluster_no",
        euclidean_distance(col("features"), map_values("mean_mix")).alias("distance"),
    )
