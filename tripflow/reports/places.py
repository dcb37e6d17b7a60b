"""Reports that match trips to the place catalogue and check the catalogue for errors and gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import geo
from tripflow.functions.exact import safe_divide
from tripflow.functions.labels import STREET_ZONE
from tripflow.graphs.components import connected_components
from tripflow.operators.ends import explode_trip_ends
from tripflow.operators.places import PlaceCatalogue
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides, read_table

POSITION = ["latitude", "longitude"]

# Adjacency is symmetric, so four of a cell's eight neighbour offsets are enough to find every edge.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def read_catalogue(spark: SparkSession, data_dir: str) -> PlaceCatalogue:
    return PlaceCatalogue(read_table(spark, data_dir, "boroughs"))


def flatten_catalogue(catalogue: PlaceCatalogue) -> DataFrame:
    """Return each hotspot with its share of the total weight and the boroughs whose bounding boxes contain it."""
    total_weight = catalogue.hotspots.agg(F.sum("weight")).scalar()
    matched = catalogue.with_boxes(
        catalogue.hotspots, geo.to_point("lat", "lon"), "containing_boroughs"
    )
    return matched.select(
        *("borough", "list_index", "hotspot", "lat", "lon", "weight"),
        safe_divide("weight", total_weight).alias("weight_share"),
        "containing_boroughs",
        F.array_contains("containing_boroughs", F.col("borough")).alias("in_own_box"),
    )


def hotspot_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flattened place catalogue, flagging hotspots outside their own borough's bounding box."""
    return flatten_catalogue(read_catalogue(spark, data_dir))


def get_metered_trip_ends(meter_trips: DataFrame) -> DataFrame:
    """Return the pickup and dropoff of each distinct metered trip, with coordinates rounded to six decimals."""
    trip_ends = explode_trip_ends(
        meter_trips.select("trip_id", *geo.COORDINATE_COLUMNS).distinct(),
        POSITION,
        keep=["trip_id"],
    )
    return trip_ends.withColumns(
        {name: geo.round_coordinate(name) for name in POSITION}
    )


def match_borough_boxes(meter_trips: DataFrame, catalogue: PlaceCatalogue) -> DataFrame:
    """Match each trip end to the borough bounding boxes containing it. Boxes overlap, so several can match."""
    matched = catalogue.with_boxes(
        get_metered_trip_ends(meter_trips), geo.to_point(*POSITION), "matched_boroughs"
    )
    return matched.withColumn("match_count", F.size("matched_boroughs"))


def borough_box_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the borough bounding boxes that contain each metered trip's pickup and dropoff."""
    return match_borough_boxes(
        read_table(spark, data_dir, "meter_trips"), read_catalogue(spark, data_dir)
    )


def find_nearest_hotspots(
    meter_trips: DataFrame, catalogue: PlaceCatalogue
) -> DataFrame:
    """For each trip end with coordinates, find the nearest hotspot at any distance and count those in range."""
    trip_ends = get_metered_trip_ends(meter_trips).dropna(subset=POSITION)
    point = geo.to_point(*POSITION)
    matched = catalogue.with_hotspots_in_reach(
        catalogue.with_nearest_hotspot(trip_ends, point, "nearest"), point, "in_reach"
    )
    return matched.select(
        "trip_id",
        "trip_end",
        "nearest.hotspot",
        "nearest.borough",
        (geo.to_mile_hundredths(F.col("nearest.gap")) / 100).alias("miles"),
        F.size("in_reach").alias("hotspots_in_reach"),
    )


def nearest_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the nearest hotspot to each metered trip's pickup and dropoff."""
    return find_nearest_hotspots(
        read_table(spark, data_dir, "meter_trips"), read_catalogue(spark, data_dir)
    )


def audit_location_labels(rides: DataFrame, catalogue: PlaceCatalogue) -> DataFrame:
    """Count zone and borough labels that do not match the coordinates, per company and trip end.

    A zone is valid if it is the street zone or a hotspot in range. A borough is valid if its bounding box
    contains the point or it lists a hotspot in range. Null labels are always invalid. ``outside_catalogue``
    counts trip ends that match no bounding box or hotspot.
    """
    trip_ends = explode_trip_ends(
        rides, [*POSITION, "zone", "borough"], keep=["taxi_company"]
    ).dropna(subset=POSITION)
    point = geo.to_point(*POSITION)
    matched = catalogue.with_boxes(
        catalogue.with_hotspots_in_reach(trip_ends, point, "in_reach"), point, "boxes"
    )
    candidate_boroughs = F.concat("boxes", "in_reach.borough")
    is_valid_zone = (F.col("zone") == STREET_ZONE) | F.array_contains(
        "in_reach.hotspot", F.col("zone")
    )
    is_valid_borough = F.array_contains(candidate_boroughs, F.col("borough"))
    return matched.groupBy("taxi_company", "trip_end").agg(
        F.count("*").alias("ends_checked"),
        (F.count("*") - F.count_if(is_valid_zone)).alias("zone_misfits"),
        (F.count("*") - F.count_if(is_valid_borough)).alias("borough_misfits"),
        F.count_if(F.size(candidate_boroughs) == 0).alias("outside_catalogue"),
    )


def location_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between each company's location labels and coordinates."""
    return audit_location_labels(
        read_rides(spark, data_dir), read_catalogue(spark, data_dir)
    )


def compare_demand_to_weight(rides: DataFrame, catalogue: PlaceCatalogue) -> DataFrame:
    """Compare each hotspot name's observed share of pickups with the share expected from its catalogue weight.

    A ``demand_ratio`` far from 1 means the weight needs revising. Pickups in uncatalogued zones are excluded.
    """
    weights = catalogue.hotspots.groupBy("hotspot").agg(F.sum("weight").alias("weight"))
    pickup_counts = rides.groupBy(F.col("pickup_zone").alias("hotspot")).agg(
        F.count("*").alias("pickups")
    )
    hotspots = staged(
        weights.join(pickup_counts, "hotspot", "left").fillna(0, "pickups")
    )
    total_weight, total_pickups = hotspots.agg(
        F.sum("weight"), F.sum("pickups")
    ).first()
    expected = safe_divide("weight", F.lit(total_weight))
    observed = safe_divide("pickups", F.lit(total_pickups))
    return hotspots.select(
        "hotspot",
        "pickups",
        expected.alias("expected_share"),
        observed.alias("observed_share"),
        safe_divide(observed, expected).alias("demand_ratio"),
    )


def hotspot_demand_vs_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed versus expected demand for each hotspot."""
    return compare_demand_to_weight(
        read_rides(spark, data_dir), read_catalogue(spark, data_dir)
    )


def find_dense_street_areas(
    rides: DataFrame, min_share_denominator: int = 10_000, min_points: int = 2
) -> DataFrame:
    """Cluster adjacent grid cells with a high density of street pickups and dropoffs.

    A 0.001-degree cell is dense if it has at least ``min_points`` points and at least
    ``1 / min_share_denominator`` of all points. Dense cells sharing an edge or corner form a cluster, identified
    by its minimum cell and located at the centroid of its points. Rides of any status are included; trip ends
    at (0, 0) are excluded.
    """
    trip_ends = explode_trip_ends(rides, [*POSITION, "zone"]).dropna(subset=POSITION)
    points = trip_ends.filter(
        (F.col("zone") == STREET_ZONE) & geo.has_position_fix(*POSITION)
    )
    y, x = (
        geo.grid_cell_index(coordinate, geo.STREET_CELL_SIZE)
        for coordinate in geo.to_point(*POSITION)
    )
    coordinate_sums = [F.sum(name).alias(name) for name in POSITION]
    cells = staged(
        points.groupBy(y.alias("y"), x.alias("x")).agg(
            F.count("*").alias("points"), *coordinate_sums
        )
    )
    total_points = cells.agg(F.sum("points")).first()[0]
    is_dense = (F.col("points") >= min_points) & (
        F.col("points") * min_share_denominator >= F.lit(total_points)
    )
    dense_cells = cells.filter(is_dense).withColumn("node", F.struct("y", "x"))

    neighbours = [
        F.struct((F.col("y") + dy).alias("y"), (F.col("x") + dx).alias("x"))
        for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    candidate_edges = dense_cells.select(
        F.col("node").alias("source"), F.explode(F.array(*neighbours)).alias("target")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("target")), "target", "left_semi"
    )
    clusters = connected_components(dense_cells, edges).groupBy("component")
    return clusters.agg(
        F.min("node")["y"].alias("anchor_y"),
        F.min("node")["x"].alias("anchor_x"),
        F.count("*").alias("cells"),
        F.sum("points").alias("points"),
        *((F.sum(name) / F.sum("points")).alias(name) for name in POSITION),
    ).drop("component")


def hotspot_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report high-demand street areas missing from the hotspot catalogue."""
    return find_dense_street_areas(read_rides(spark, data_dir))
