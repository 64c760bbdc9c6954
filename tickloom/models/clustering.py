"""K-means clustering with cluster ids ordered by a ranking column."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

MAX_ATTEMPTS = 5


def standardize(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale ``columns`` to mean 0 and variance 1 over ``df``, omitting constant columns."""
    stats = df.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        )
    ).collect()[0]
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(columns, stats)
        if has_variance
    ]


def assign_clusters(
    df: DataFrame,
    features: Sequence[Column],
    count: int,
    ranked_by: Column,
    max_cost: float = float("inf"),
) -> Column:
    """Fit ``count`` clusters and return a 1-based cluster id, ordered by mean ``ranked_by``.

    The cluster count is capped at the number of distinct points. Fitting is retried with a new
    seed if a cluster is empty or the mean squared distance to the centroids exceeds ``max_cost``.
    If no attempt succeeds, the best is used and a warning is logged.
    """
    centroids = _find_centres(df, features, count, max_cost) if features else []
    if not centroids:
        return F.lit(1)
    distances = F.array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)).cast("int")
    means = dict(df.groupBy(nearest_cluster).agg(F.avg(ranked_by)).collect())
    ranking = sorted(means, key=lambda cluster: (means[cluster], cluster))
    return F.array_position(F.lit(ranking), nearest_cluster).cast("int")


def _find_centres(
    df: DataFrame, features: Sequence[Column], count: int, max_cost: float
) -> list[list[float]]:
    points = df.select(F.array(*features).alias("point"))
    distinct_points = points.distinct().take(count + 1)
    if len(distinct_points) <= count:
        return sorted(row.point for row in distinct_points)
    vectors = points.select(array_to_vector("point").alias("features"))
    attempts = []
    for seed in range(MAX_ATTEMPTS):
        model = KMeans(k=count, seed=seed, maxIter=200, tol=1e-3).fit(vectors)
        sizes = model.summary.clusterSizes
        centroids = [
            centroid.tolist()
            for centroid, size in zip(model.clusterCenters(), sizes)
            if size
        ]
        cost = model.summary.trainingCost / sum(sizes)
        attempts.append((count - len(centroids), cost, sorted(centroids)))
        if len(centroids) == count and cost <= max_cost:
            break
    else:
        message = "the best of %d attempts lacks %d clusters and has cost %g, against a bound of %g"
        logger.warning(message, MAX_ATTEMPTS, *min(attempts)[:2], max_cost)
    return min(attempts)[2]
