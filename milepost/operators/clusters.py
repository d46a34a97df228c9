"""K-means clustering of 2D points."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    least,
    lit,
    max_by,
    struct,
)

from milepost.storage import materialize

Center = tuple[float, float]

# A poor initialisation can leave the centres 50% farther from the points, so try a few seeds and keep the best.
TRIAL_STARTS = 3
MAX_REFINEMENTS = 300


def k_means(points: DataFrame, k: int, tolerance: float, seed: int = 0) -> DataFrame:
    """Group the points (`x`, `y`) into `k` clusters, or one per distinct point if there are fewer.

    Returns each cluster's centre (`x`, `y`), its number of `points` and their total `squared_distance` from
    the centre. Every point is assigned to its nearest centre, no cluster is empty, and each centre is
    within `tolerance` of the mean of its points.

    The initial fit runs on points aggregated into grid cells of width `tolerance`, whose count stops growing
    once the plane is covered. Only the final iterations, usually one or two, scan every point.
    """
    points = materialize(points.select("x", "y"))
    centers = _fit_centers_on_grid(points, k, tolerance, seed)
    for _ in range(MAX_REFINEMENTS):
        assigned = points.withColumn("nearest", _nearest_center(centers))
        cluster_stats = materialize(
            assigned.groupBy("nearest.center_x", "nearest.center_y").agg(
                count("*").alias("points"),
                F.sum("nearest.squared_distance").alias("squared_distance"),
                avg("x").alias("mean_x"),
                avg("y").alias("mean_y"),
                ((F.min("x") < F.max("x")) | (F.min("y") < F.max("y"))).alias(
                    "divisible"
                ),
            )
        )
        clusters = cluster_stats.take(k)
        centers = [(cluster.mean_x, cluster.mean_y) for cluster in clusters]
        if len(clusters) < k and any(cluster.divisible for cluster in clusters):
            farthest_point = max_by(
                struct("x", "y"), _nearest_center(centers)["squared_distance"]
            )
            centers.append(tuple(points.agg(farthest_point).first()[0]))
        elif all(
            math.dist((c.center_x, c.center_y), (c.mean_x, c.mean_y)) <= tolerance
            for c in clusters
        ):
            return cluster_stats.selectExpr(
                "center_x AS x", "center_y AS y", "points", "squared_distance"
            )
    raise RuntimeError(f"the centres didn't settle within {MAX_REFINEMENTS} steps")


def _fit_centers_on_grid(
    points: DataFrame, k: int, cell_size: float, seed: int
) -> list[Center]:
    cells = materialize(
        points.groupBy(floor(col("x") / cell_size), floor(col("y") / cell_size))
        .agg(array(avg("x"), avg("y")).alias("mean"), count("*").alias("weight"))
        .select("mean", "weight")
    )
    first_cells = cells.take(k + 1)
    if k == 1 or len(first_cells) <= k:
        return [tuple(cell.mean) for cell in first_cells[:k]] or [(0.0, 0.0)]
    vectors = cells.withColumn("features", array_to_vector("mean"))

    def fit_model(init_seed: int, max_iter: int) -> KMeansModel:
        return KMeans(
            k=k, weightCol="weight", tol=cell_size / 2, maxIter=max_iter, seed=init_seed
        ).fit(vectors)

    best_seed = min(
        range(seed, seed + TRIAL_STARTS),
        key=lambda trial: fit_model(trial, 2).summary.trainingCost,
    )
    return [
        tuple(center.tolist())
        for center in fit_model(best_seed, MAX_REFINEMENTS).clusterCenters()
    ]


def _nearest_center(centers: list[Center]) -> Column:
    def make_candidate(x: float, y: float) -> Column:
        dx, dy = col("x") - x, col("y") - y
        squared_distance = (dx * dx + dy * dy).alias("squared_distance")
        return struct(
            squared_distance, lit(x).alias("center_x"), lit(y).alias("center_y")
        )

    candidates = [make_candidate(*center) for center in centers]
    return least(*candidates) if len(candidates) > 1 else candidates[0]
