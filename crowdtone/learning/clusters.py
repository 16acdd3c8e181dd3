"""K-means clustering of comments by their emotion score vectors.

Clusters are initialised from each comment's top emotion: one cluster for each of the most frequent
emotions and one for the rest. The cost never increases between iterations, so the result is
deterministic and never worse than this baseline. K-means is implemented here because MLlib's
DataFrame API does not accept initial centroids.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
)

from crowdtone.learning import ConvergenceError
from crowdtone.schemas import DOUBLE, EMOTIONS, INT, LONG, struct
from crowdtone.storage.workspace import materialize, staged

_CLUSTER_SCHEMA = struct(cluster=INT, comments=LONG, **dict.fromkeys(EMOTIONS, DOUBLE))


def emotion_clusters(
    comments: DataFrame,
    k: int = 8,
    unsettled_share: float = 0.01,
    max_iterations: int = 100,
) -> tuple[DataFrame, DataFrame]:
    """Cluster the comments that have all 28 emotion scores.

    Returns the ``cluster`` assignments and each cluster's size and mean scores. Converges when the
    fraction of comments closer to another centroid is at most ``unsettled_share``.
    """
    profile = array(*EMOTIONS).cast("array<double>").alias("profile")
    # Use one predicate per column: Spark's constraint inference is exponential in the number of
    # columns in a single predicate.
    non_null = comments.filter(" AND ".join(f"{name} IS NOT NULL" for name in EMOTIONS))
    with staged(non_null.select("id", "most_relevant_emotion", profile)) as profiles:
        assignment, clusters = _fit_kmeans(profiles, k, unsettled_share, max_iterations)
        assigned = materialize(
            profiles.withColumn("cluster", assignment).drop("profile")
        )
    stats = pa.table(
        {name: [row[name] for row in clusters] for name in _CLUSTER_SCHEMA.names}
    )
    return assigned, comments.sparkSession.createDataFrame(stats, _CLUSTER_SCHEMA)


def _fit_kmeans(
    profiles: DataFrame, k: int, unsettled_share: float, max_iterations: int
) -> tuple[Column, list[Row]]:
    counts = profiles.groupBy("most_relevant_emotion").count()
    top_emotions = counts.orderBy(desc("count"), "most_relevant_emotion").take(k - 1)
    seed_emotions = lit([row[0] for row in top_emotions]).cast("array<string>")
    assignment = array_position(seed_emotions, col("most_relevant_emotion")).cast("int")
    clusters = _summarize_clusters(profiles, assignment, assignment)
    max_reassigned = unsettled_share * sum(row.comments for row in clusters)
    for _ in range(max_iterations):
        new_assignment = _nearest_cluster(clusters)
        new_clusters = _summarize_clusters(profiles, new_assignment, assignment)
        if sum(row.newcomers for row in new_clusters) <= max_reassigned:
            return assignment, clusters
        assignment, clusters = new_assignment, new_clusters
    raise ConvergenceError(
        f"the clusters were still changing after {max_iterations} iterations"
    )


def _summarize_clusters(
    profiles: DataFrame, assignment: Column, previous: Column
) -> list[Row]:
    """Collect each cluster's size, centroid and newly assigned count (at most ``k`` rows)."""
    assigned = profiles.withColumns({"cluster": assignment, "previous": previous})
    means = [
        expr(f"avg(profile[{index}]) AS {name}") for index, name in enumerate(EMOTIONS)
    ]
    reassigned = count_if(col("cluster") != col("previous")).alias("newcomers")
    stats = assigned.groupBy("cluster").agg(
        count("*").alias("comments"), *means, reassigned
    )
    return sorted(stats.collect())


def _nearest_cluster(clusters: list[Row]) -> Column:
    cluster_ids = np.array([row.cluster for row in clusters], dtype=np.int32)
    centroids = np.array([[row[name] for name in EMOTIONS] for row in clusters])

    def assign_clusters(profiles: pa.Array) -> pa.Array:
        points = profiles.flatten().to_numpy().reshape(-1, len(EMOTIONS))
        distances = [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        return pa.array(cluster_ids[np.argmin(distances, axis=0)])

    return arrow_udf(assign_clusters, INT)("profile")
