"""Choose taxi stand locations by k-means clustering of street pickups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import geo
from tripflow.functions.labels import STREET_ZONE
from tripflow.operators.places import PlaceCatalogue
from tripflow.sources.schemas import DOUBLE, INT, LONG, build_schema
from tripflow.sources.scratch import staged
from tripflow.sources.tables import create_local_df, read_rides, read_table

STANDS = build_schema(stand_no=INT, latitude=DOUBLE, longitude=DOUBLE, pickups=LONG)

_POSITION = ("latitude", "longitude")
# K-means runs on the weighted centroids of a grid with this many cells per side, regardless of the number of rides.
_GRID_CELLS = 256


def place_stands(
    rides: DataFrame, places: PlaceCatalogue, num_stands: int = 36, seed: int = 0
) -> DataFrame:
    """Return stands numbered by latitude and longitude, with the count of street pickups nearest to each.

    Only pickups inside a borough's bounding box are used. With fewer distinct points than stands, each gets a stand.
    """
    street_rides = rides.filter(F.col("pickup_zone") == STREET_ZONE)
    pickup_counts = street_rides.groupBy(
        *(F.col(f"pickup_{name}").alias(name) for name in _POSITION)
    ).count()
    in_bounds = places.with_boxes(
        pickup_counts, geo.to_point(*_POSITION), "boxes"
    ).filter(F.size("boxes") > 0)
    points = staged(in_bounds.drop("boxes"))

    centres = sorted(_find_cluster_centres(points, num_stands, seed))
    stand_counts = _count_pickups_per_stand(points, centres) if centres else {}
    stands = [
        (stand_no, *centre, stand_counts.get(stand_no, 0))
        for stand_no, centre in enumerate(centres, start=1)
    ]
    return create_local_df(rides.sparkSession, stands, STANDS)


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose 36 taxi stands and count the pickups each would serve."""
    return place_stands(
        read_rides(spark, data_dir),
        PlaceCatalogue(read_table(spark, data_dir, "boroughs")),
    )


def _find_cluster_centres(
    points: DataFrame, k: int, seed: int
) -> set[tuple[float, float]]:
    """Return ``k`` distinct cluster centres, or one per point if there are fewer than ``k`` points."""
    extent = F.greatest(*(F.max(name) - F.min(name) for name in _POSITION))
    num_points, width = points.agg(F.count("*"), extent).first()
    centres = set()
    if num_points > k:
        cell_size = width / _GRID_CELLS
        # Outliers can stretch the grid so that most points fall in a few cells; refine it to separate them.
        while (
            cells := staged(_compute_cell_centroids(points, cell_size))
        ).count() < min(num_points, 20 * k):
            cell_size /= 4
        model = KMeans(
            k=k, seed=seed, weightCol="count", maxIter=20, tol=cell_size / 10
        ).fit(cells)
        centres = {tuple(centre.tolist()) for centre in model.clusterCenters()}
    if len(centres) < k:
        top_points = map(
            tuple,
            points.orderBy(F.desc("count"), *_POSITION).select(*_POSITION).take(k),
        )
        centres.update(
            [point for point in top_points if point not in centres][: k - len(centres)]
        )
    return centres


def _count_pickups_per_stand(
    points: DataFrame, centres: list[tuple[float, float]]
) -> dict[int, int]:
    """Count pickups by nearest centre, keyed by 1-based index into ``centres``. Ties go to the lower index."""
    squared_distances = ", ".join(
        f"(y - {y!r}D) * (y - {y!r}D) + (x - {x!r}D) * (x - {x!r}D)" for y, x in centres
    )
    # Non-nullable columns keep the generated code small enough for the JVM to compile.
    non_nullable = points.selectExpr(
        "count", "coalesce(latitude, 0D) AS y", "coalesce(longitude, 0D) AS x"
    )
    with_distances = non_nullable.selectExpr(
        "count", f"array({squared_distances}) AS squares"
    )
    return dict(
        with_distances.groupBy(F.array_position("squares", F.array_min("squares")))
        .sum("count")
        .collect()
    )


def _compute_cell_centroids(points: DataFrame, cell_size: float) -> DataFrame:
    cells = points.groupBy(
        *(F.floor(F.col(name) / cell_size).alias(f"{name}_cell") for name in _POSITION)
    )
    means = [F.sum(F.col(name) * F.col("count")) / F.sum("count") for name in _POSITION]
    return cells.agg(
        array_to_vector(F.array(*means)).alias("features"),
        F.sum("count").alias("count"),
    )
