"""K-means with cluster count and convergence guarantees that MLlib alone does not provide."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mintcurve.runtime import cached

Point = Sequence[float]


def cluster_points(
    rows: DataFrame, features_col: str, k: int, tolerance: float = 1e-3, seed: int = 0
) -> tuple[DataFrame, list[Point]]:
    """Return the rows with ``cluster_id`` and centroid ``distance``, and the list of centroids.

    Produces exactly ``k`` non-empty clusters, or one per distinct point if there are fewer. Each
    centroid is the mean of its points, and no point is closer to another centroid than to its own
    by more than twice ``tolerance``. ``features_col`` must name an ``array<double>`` column.
    ``rows`` is scanned twice.
    """
    with cached(rows.groupBy(F.col(features_col).alias("point")).count()) as points:
        sample_points = [row.point for row in points.limit(k + 1).collect()]
        if len(sample_points) <= k:
            assignment_centroids = centroids = sorted(sample_points)
        else:
            assignment_centroids, centroids = _run_lloyd_iterations(
                points, _fit_initial_centres(points, k, seed), k, tolerance
            )
    distance = F.expr(f"{_distances_sql(features_col, centroids)}[cluster_id]")
    return (
        _assign_clusters(rows, features_col, assignment_centroids).withColumn(
            "distance", distance
        ),
        centroids,
    )


def _fit_initial_centres(points: DataFrame, k: int, seed: int) -> list[Point]:
    vectors = points.select(array_to_vector(F.col("point")).alias("features"), "count")
    model = KMeans(k=k, seed=seed, weightCol="count", maxIter=100).fit(vectors)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _run_lloyd_iterations(
    points: DataFrame, centroids: list[Point], k: int, tolerance: float
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm until it converges with ``k`` non-empty clusters.

    Returns the centroids used for the final assignment and the resulting cluster means.
    """
    mean_sql = ", ".join(
        f"sum(point[{i}] * count) / sum(count)" for i in range(len(centroids[0]))
    )
    while True:
        centroids = sorted(centroids)
        clusters = (
            _assign_clusters(points, "point", centroids)
            .groupBy("cluster_id")
            .agg(
                F.expr(f"array({mean_sql}) AS mean"),
                F.expr("if(count(*) > 1, max(distance), -1) AS spread"),
                F.expr("max_by(point, distance) AS outermost"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(clusters)]
        if len(means) < k:
            means.append(max(clusters, key=lambda cluster: cluster.spread).outermost)
        elif max(map(math.dist, centroids, means)) <= tolerance:
            return centroids, means
        centroids = means


def _assign_clusters(
    rows: DataFrame, features_col: str, centroids: Sequence[Point]
) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid and the ``distance`` to it."""
    return rows.selectExpr(
        "*", f"{_distances_sql(features_col, centroids)} AS _distances"
    ).selectExpr(
        "* EXCEPT (_distances)",
        "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_id",
        "array_min(_distances) AS distance",
    )


def _distances_sql(features_col: str, centroids: Sequence[Point]) -> str:
    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({features_col}[{i}] - ({x!r}D), 2)" for i, x in enumerate(centroid)
        )

    distance_exprs = ", ".join(
        f"sqrt({squared_distance_sql(centroid)})" for centroid in centroids
    )
    return f"CAST(array({distance_exprs}) AS array<double>)"
