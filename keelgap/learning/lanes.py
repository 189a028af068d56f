"""Identify the main traffic lanes by k-means clustering on position and direction."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from keelgap.functions import geo, rules, sql
from keelgap.learning.training import SEED, repartition_deterministically
from keelgap.settings import DEFAULTS, SearchArea
from keelgap.storage.workspace import materialise, create_local_table

AXES = ("x", "y", "u", "v")
Centroid = tuple[float, float, float, float]

# Opposite courses are twice this far apart in feature space, so each direction clusters separately.
DIRECTION_KM = 20

_KM_PER_DEGREE = geo.METRES_PER_DEGREE / 1000
_GRID_CELL_KM = 2


def build_lane_features(
    moving_fixes: DataFrame, area: SearchArea = DEFAULTS.area
) -> DataFrame:
    """Convert fixes with a course to km east and north of the centre, plus a direction vector."""
    km_per_deg_lat = round(_KM_PER_DEGREE, 2)
    km_per_deg_lon = round(_KM_PER_DEGREE * math.cos(math.radians(area.lat)), 2)
    return moving_fixes.filter(rules.has_course()).select(
        (geo.wrap_longitude(f"lon - {sql(area.lon)}") * km_per_deg_lon).alias("x"),
        expr(f"(lat - {sql(area.lat)}) * {sql(km_per_deg_lat)} AS y"),
        expr(f"{DIRECTION_KM} * sin(radians(cog)) AS u"),
        expr(f"{DIRECTION_KM} * cos(radians(cog)) AS v"),
    )


def cluster_lanes(points: DataFrame, k: int = 16) -> DataFrame:
    """Return ``k`` centroids (at most one per distinct point) with cluster size and squared error.

    K-means runs on a weighted grid whose size depends on the area rather than the traffic volume.
    The raw points are scanned to build the grid, and again to compute exact cluster statistics.
    """
    points = materialise(points, "lane_points")
    centroids, lanes = _fit_kmeans(points, k), []
    while centroids:
        assignments = _with_nearest_centroid(points, centroids)
        cluster_stats = (
            assignments.groupBy("nth").agg(count("*"), F.sum("sq_error")).collect()
        )
        lanes = [
            (centroids[idx], n_fixes, error)
            for idx, n_fixes, error in sorted(cluster_stats)
        ]
        if len(lanes) == k or not any(error for _, _, error in lanes):
            break
        # Reseed empty clusters with the points farthest from their assigned centroids.
        centroids = [centroid for centroid, _, _ in lanes] + _find_farthest_points(
            assignments
        )[: k - len(lanes)]
    return create_local_table(
        points.sparkSession,
        [
            (lane_id, *centroid, n, error)
            for lane_id, (centroid, n, error) in enumerate(lanes, 1)
        ],
        "lane_id int, x double, y double, u double, v double, n_fixes bigint, sq_error double",
    )


def _fit_kmeans(points: DataFrame, k: int) -> list[Centroid]:
    snap_exprs = (
        f"rint({axis} / {_GRID_CELL_KM}) * {_GRID_CELL_KM} AS {axis}" for axis in AXES
    )
    cell_counts = materialise(
        points.selectExpr(*snap_exprs).groupBy(*AXES).count(), "lane_grid"
    )
    n_cells = cell_counts.count()
    if n_cells <= k:
        return sorted(tuple(cell) for cell in cell_counts.select(*AXES).collect())
    vectors = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(
        repartition_deterministically(cell_counts, n_cells, *AXES)
    )
    model = KMeans(
        k=k, weightCol="count", maxIter=15, tol=_GRID_CELL_KM / 4, seed=SEED
    ).fit(vectors)
    return sorted(
        tuple(centroid.round(6).tolist()) for centroid in model.clusterCenters()
    )


def _with_nearest_centroid(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the nearest centroid's index (``nth``) and ``sq_error``; ties go to the lowest index."""
    sq_distances_sql = ", ".join(
        " + ".join(
            f"pow({axis} - {sql(value)}, 2)" for axis, value in zip(AXES, centroid)
        )
        for centroid in centroids
    )
    return points.selectExpr("*", f"array({sq_distances_sql}) AS errors").selectExpr(
        *AXES,
        "array_position(errors, array_min(errors)) - 1 AS nth",
        "array_min(errors) AS sq_error",
    )


def _find_farthest_points(assignments: DataFrame) -> list[Centroid]:
    """Return the farthest point of each cluster with non-zero error, by descending distance."""
    farthest = (
        assignments.filter("sq_error > 0")
        .groupBy("nth")
        .agg(F.max(struct("sq_error", *AXES)))
    )
    sorted_points = sorted((point for _, point in farthest.collect()), reverse=True)
    return [tuple(point) for _, *point in sorted_points]
