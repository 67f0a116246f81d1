"""Choose taxi stand locations by k-means clustering of pick-up locations."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cabtrail.functions.geo import unproject_to_lon_lat, project_to_xy
from cabtrail.functions.tiles import tile_index
from cabtrail.models.features import with_feature_vector
from cabtrail.scratch import stage

_KMEANS_RUNS = 3
_CONVERGENCE_TOLERANCE_M = 10
_TILE_M = 25
_CENTROID_SQL = "array(sum(n * x) / sum(n), sum(n * y) / sum(n))"

Point = tuple[float, float]


def place_stands(pickups: DataFrame, n_stands: int = 20) -> DataFrame:
    """Return the stands, numbered west to east, with the count of pick-ups nearest to each.

    Only stand coordinates are collected to the driver. Spark's k-means may return too few centres
    or an empty cluster, so its best run is refined until it converges and every stand has pick-ups.
    """
    locations = stage(
        pickups.select(*project_to_xy()).groupBy("x", "y").agg(count("*").alias("n"))
    )
    n_stands = min(n_stands, locations.count())
    stands = _select_initial_centres(locations, n_stands)
    while True:
        stands = sorted(stands)
        assigned = _assign_nearest_stand(locations, stands)
        stand_stats = assigned.groupBy("stand").agg(
            F.sum("n").alias("n_pickups"),
            expr(f"{_CENTROID_SQL} AS mean"),
        )
        centroids = stand_stats.select("stand.x", "stand.y", "mean").collect()
        has_converged = all(
            math.dist((x, y), centroid) <= _CONVERGENCE_TOLERANCE_M
            for x, y, centroid in centroids
        )
        if has_converged and len(centroids) == n_stands:
            flattened = stand_stats.select("stand.*", "n_pickups")
            return flattened.select("stand_id", *unproject_to_lon_lat(), "n_pickups")
        stands = [tuple(row.mean) for row in centroids]
        if len(stands) < n_stands:
            stands.append(
                tuple(assigned.selectExpr("max_by(array(x, y), squared_m)").first()[0])
            )


def _select_initial_centres(locations: DataFrame, n_stands: int) -> list[Point]:
    """Return the centres from the best of several k-means runs.

    Locations are pre-aggregated into small tiles, so the input size is bounded by the map area.
    """
    tiles = locations.groupBy(
        *[tile_index(axis, _TILE_M).alias(f"tile_{axis}") for axis in "xy"]
    )
    points = with_feature_vector(
        stage(tiles.agg(expr(f"{_CENTROID_SQL} AS features"), F.sum("n").alias("n")))
    )
    n_centres = min(n_stands, points.count())
    if n_centres < 2:
        return [(0.0, 0.0)]
    models = [
        KMeans(
            k=n_centres,
            weightCol="n",
            seed=seed,
            maxIter=50,
            tol=_CONVERGENCE_TOLERANCE_M,
        ).fit(points)
        for seed in range(_KMEANS_RUNS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [tuple(centre.tolist()) for centre in best_model.clusterCenters()]


def _assign_nearest_stand(locations: DataFrame, stands: list[Point]) -> DataFrame:
    """Add each location's nearest ``stand`` and squared distance, breaking ties by lowest id."""
    stands_sql = ", ".join(
        f"struct({stand_id} AS stand_id, {x!r}D AS x, {y!r}D AS y)"
        for stand_id, (x, y) in enumerate(stands, 1)
    )
    nearest_sql = f"""array_min(transform(array({stands_sql}),
        s -> struct(pow(s.x - x, 2) + pow(s.y - y, 2) AS squared_m, s AS stand)))"""
    return locations.selectExpr("*", f"inline(array({nearest_sql}))")
