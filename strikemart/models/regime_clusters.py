"""K-means clustering of market regimes by trend strength and volatility rank.

Centroids are initialized from the means of the rule-based regimes, which MLlib's KMeans does not
support. No iteration increases the squared distance, so the clusters are at least as compact as
those regimes. There is no random initialization, so results are deterministic.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    floor,
    lit,
    rint,
    struct,
)

from strikemart.schemas import BAR_DAY
from strikemart.sources.scratch import materialize

AXES = ["adx14", "atr_percentile_60d"]

_HISTOGRAM_PASSES = 50

Point = tuple[float, float]


def _nearest_centroid(centroids: Sequence[Point]) -> tuple[Column, Column]:
    """Return the nearest centroid's index (the lowest on ties) and the squared distance to it."""
    offsets = [(col(AXES[0]) - x, col(AXES[1]) - y) for x, y in centroids]
    distances = array(*[dx * dx + dy * dy for dx, dy in offsets])
    min_distance = array_min(distances)
    return (array_position(distances, min_distance) - 1).cast("int"), min_distance


def _mean_point() -> Column:
    """Aggregate to the mean point, summing integer hundredths to keep the sums exact."""
    sums = [F.sum(rint(col(axis) * 100).cast("bigint")) for axis in AXES]
    return array(*[total / count("*") / 100 for total in sums]).alias("mean")


def _summarise_clusters(points: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Collect each non-empty cluster's mean and the point farthest from its centroid."""
    cluster_id, distance = _nearest_centroid(centroids)
    farthest = F.max(struct(distance.alias("distance"), *AXES)).alias("farthest")
    return (
        points.groupBy(cluster_id.alias("group")).agg(_mean_point(), farthest).collect()
    )


def _init_centroids(points: DataFrame, k: int) -> list[Point]:
    """Refine the regime means with k-means on a histogram, avoiding most full-data iterations.

    Both axes range from 0 to 100, so the histogram has about 10,000 bins at any data size.
    """
    histogram = points.groupBy("regime", *map(floor, AXES)).agg(
        _mean_point(), count("*").alias("size")
    )
    bins = sorted(histogram.select("regime", "mean", "size").collect())
    if not bins:
        return []
    regimes, means, counts = map(np.array, zip(*bins))
    labels = np.unique(regimes, return_inverse=True)[1] % k
    for _ in range(_HISTOGRAM_PASSES):
        masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(means[m], axis=0, weights=counts[m]) for m in masks]
        )
        labels = ((means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    return sorted(map(tuple, centroids.tolist()))


def fit_centroids(
    points: DataFrame, k: int = 4, tolerance: float = 0.25
) -> list[Point]:
    """Fit up to `k` centroids, sorted ascending, each within `tolerance` of its cluster mean.

    Returns fewer only if there are fewer than `k` distinct points. Each iteration runs one
    aggregation.
    """
    centroids = _init_centroids(points, k)
    while centroids:
        clusters = _summarise_clusters(points, centroids)
        means = {tuple(cluster.mean) for cluster in clusters}
        distance, *outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) < k and distance > 0:
            means.add(tuple(outlier))
        elif len(clusters) == len(centroids) and all(
            math.dist(cluster.mean, centroids[cluster.group]) <= tolerance
            for cluster in clusters
        ):
            break
        centroids = sorted(means)
    return centroids


def cluster_regimes(regimes: DataFrame, k: int = 4) -> DataFrame:
    """Assign a cluster ID and centroid coordinates to every row of the regime table."""
    points = materialize(regimes.select(*BAR_DAY, *AXES, "regime"))
    centroids = fit_centroids(points, k) or [(0.0, 0.0)]
    centroid = lit([list(point) for point in centroids])[col("cluster_id")]
    return points.withColumn("cluster_id", _nearest_centroid(centroids)[0]).withColumns(
        {"centre_adx": centroid[0], "centre_percentile": centroid[1]}
    )
