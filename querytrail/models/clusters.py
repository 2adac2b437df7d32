"""Workload clustering: group statement digests by their mean latency and row counts.

A single k-means run with k=8 often converges to a poor local optimum. Spark therefore fits many
more centres than needed, and the resulting few dozen are merged using Ward's criterion.
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querytrail.functions.clock import SECOND

# Each feature is log(1 + mean) of one metric.
FEATURES = {
    "log_micros": f"query_time_secs * {SECOND}",
    "log_examined": "rows_examined",
    "log_sent": "rows_sent",
    "log_affected": "rows_affected",
    "log_sorted": "sort_rows",
}
_FINE_CENTRES_PER_CLASS = 8


def build_digest_features(events: DataFrame) -> DataFrame:
    """Return one feature row per digest, aggregated over its successful executions."""
    by_digest = events.filter("status = 0 AND digest_hash != ''").groupBy("digest_hash")
    return by_digest.agg(
        *[F.expr(f"log1p(avg({sql}))").alias(name) for name, sql in FEATURES.items()]
    )


def _fit_fine_centres(
    features: DataFrame, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return centres and weights, using the distinct points if there are at most ``num_clusters``."""
    distinct_points = (
        features.groupBy(*FEATURES).count().limit(num_clusters + 1).collect()
    )
    if len(distinct_points) <= num_clusters:
        weighted_points = np.array(sorted(distinct_points), dtype=float).reshape(
            -1, len(FEATURES) + 1
        )
        return weighted_points[:, :-1], weighted_points[:, -1]
    points = features.select(array_to_vector(F.array(*FEATURES)).alias("features"))
    model = KMeans(k=num_clusters * _FINE_CENTRES_PER_CLASS, seed=1, maxIter=8).fit(
        points
    )
    centres = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes[: len(centres)], dtype=float)
    return centres[weights > 0], weights[weights > 0]


def _merge_closest_centres(
    centres: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Merge the pair of centres that adds the least squared error until ``num_clusters`` remain."""
    while len(centres) > num_clusters:
        squared_distances = ((centres[:, None] - centres[None]) ** 2).sum(axis=2)
        costs = (
            squared_distances
            * np.outer(weights, weights)
            / np.add.outer(weights, weights)
        )
        np.fill_diagonal(costs, np.inf)
        pair = list(np.unravel_index(costs.argmin(), costs.shape))
        merged = np.average(centres[pair], axis=0, weights=weights[pair])
        centres = np.vstack([np.delete(centres, pair, axis=0), merged])
        weights = np.append(np.delete(weights, pair), weights[pair].sum())
    return centres


def fit_centres(features: DataFrame, path: str, num_clusters: int = 8) -> None:
    """Fit the cluster centres and write them to ``path``, numbered by ascending latency."""
    centres = _merge_closest_centres(
        *_fit_fine_centres(features, num_clusters), num_clusters
    )
    centres_array = F.lit(sorted(centres.tolist())).cast("array<array<double>>")
    single_row_df = features.sparkSession.range(1, numPartitions=1)
    single_row_df.select(
        F.posexplode(centres_array).alias("cluster", "centre")
    ).write.parquet(path)


def assign_clusters(features: DataFrame, path: str) -> DataFrame:
    """Add ``cluster``, the id of the nearest centre saved at ``path``."""
    centres = features.sparkSession.read.parquet(path).collect()
    candidates = ["struct(double('inf') AS distance, 0 AS cluster)"]
    for cluster, centre in centres:
        squared_diffs = [
            f"pow({name} - {value!r}D, 2)" for name, value in zip(FEATURES, centre)
        ]
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster} AS cluster)"
        )
    return features.withColumn(
        "cluster", F.expr(f"array_min(array({', '.join(candidates)})).cluster")
    )
