"""Graph analytics on completed trips. Rides are aggregated into edges once; algorithms iterate on edges only."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.functions import geo
from tripflow.functions.clock import timestamp_literal
from tripflow.functions.labels import is_completed, is_named_zone
from tripflow.functions.tariff import MIN_BILLABLE_MINUTES
from tripflow.graphs.balancing import balance_matrix
from tripflow.graphs.communities import refine_communities
from tripflow.graphs.pagerank import page_rank
from tripflow.graphs.paths import shortest_paths
from tripflow.operators.ends import explode_trip_ends
from tripflow.operators.running import percentile, with_value_ranks
from tripflow.sources.schemas import PAIR_COLUMNS, ROUTE_COLUMNS
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides


def compute_zone_pagerank(rides: DataFrame) -> DataFrame:
    """Compute PageRank for named zones, modelling a taxi that starts each trip where the last one ended.

    The taxi follows an outgoing trip with probability 0.85 (the damping factor), or else restarts in any zone.
    """
    edges = (
        _filter_named_zone_trips(rides)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).toDF("zone_name", "departures", "arrivals", "score")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the steady-state share of taxis in every named zone."""
    return compute_zone_pagerank(read_rides(spark, data_dir))


def compute_shortest_travel_times(
    rides: DataFrame, cell_size: int = geo.DISTRICT_CELL_SIZE
) -> DataFrame:
    """Compute the shortest travel time in minutes from the busiest pickup cell to every reachable cell.

    Trips between two cells form a directed edge weighted by their lower median duration. ``legs`` is the fewest
    hops among the shortest paths. Trips with an endpoint at (0, 0) or under five minutes are excluded.
    """
    valid_rides = rides.dropna(subset=list(geo.COORDINATE_COLUMNS)).filter(
        is_completed()
        & (F.col("trip_duration_minutes") >= MIN_BILLABLE_MINUTES)
        & geo.has_position_fix("pickup_latitude", "pickup_longitude")
        & geo.has_position_fix("dropoff_latitude", "dropoff_longitude")
    )
    minutes = F.col("trip_duration_minutes").alias("value")
    histogram = valid_rides.groupBy(*geo.flow_cells(cell_size), minutes).agg(
        F.count("*").alias("rows")
    )
    edges = staged(
        with_value_ranks(histogram, geo.FLOW_COLUMNS, block_width=None)
        .groupBy(*geo.FLOW_COLUMNS)
        .agg(percentile(50).alias("cost"), F.sum("rows").alias("trips"))
        .selectExpr(
            "named_struct('cell_y', pickup_y, 'cell_x', pickup_x) AS source",
            "named_struct('cell_y', dropoff_y, 'cell_x', dropoff_x) AS target",
            "cost",
            "trips",
        )
    )
    pickup_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("trips").alias("trips")
    )
    origin = staged(
        pickup_counts.orderBy(F.desc("trips"), "node").limit(1).select("node")
    )
    return shortest_paths(edges, origin).select(
        "node.*", F.col("cost").alias("travel_minutes"), "legs"
    )


def cell_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shortest travel time from the busiest pickup cell to every reachable cell."""
    return compute_shortest_travel_times(read_rides(spark, data_dir))


def balance_zone_matrix(
    rides: DataFrame, cutoff: datetime, num_iterations: int = 20
) -> DataFrame:
    """Rescale the zone OD matrix before ``cutoff`` to match the departure and arrival totals from then on."""
    is_recent = F.col("pickup_datetime") >= timestamp_literal(cutoff)
    route_counts = staged(
        _filter_named_zone_trips(rides)
        .groupBy(
            F.col("pickup_zone").alias("source"), F.col("dropoff_zone").alias("target")
        )
        .agg(
            F.count_if(~is_recent).alias("weight"),
            F.count_if(is_recent).alias("latest"),
        )
    )
    entries = route_counts.filter(F.col("weight") > 0).drop("latest")
    for endpoint in ("source", "target"):
        entries = entries.join(
            route_counts.groupBy(endpoint).agg(
                F.sum("latest").alias(f"{endpoint}_goal")
            ),
            endpoint,
        )
    balanced = balance_matrix(entries, num_iterations).select(
        "source", "target", "weight", "balanced"
    )
    return balanced.toDF(*ROUTE_COLUMNS, "base_trips", "balanced_trips")


def od_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed current zone-to-zone matrix by fitting the historical one to the last week's totals."""
    return balance_zone_matrix(read_rides(spark, data_dir), cutoffs.LAST_WEEK_START)


def detect_service_districts(rides: DataFrame) -> DataFrame:
    """Group named zones into communities by modularity, seeded with each zone's most frequent borough label.

    Each district is named after its lexicographically first zone.
    """
    inter_zone_trips = _filter_named_zone_trips(rides).filter(
        F.col("pickup_zone") != F.col("dropoff_zone")
    )
    route_counts = staged(
        inter_zone_trips.groupBy(*ROUTE_COLUMNS, *PAIR_COLUMNS).count()
    )
    symmetric_edges_expr = "stack(2, pickup_zone, dropoff_zone, dropoff_zone, pickup_zone) AS (node, neighbour)"
    edges = (
        route_counts.selectExpr(symmetric_edges_expr, "count")
        .groupBy("node", "neighbour")
        .agg(F.sum("count").alias("weight"))
    )

    trip_ends = explode_trip_ends(route_counts, ["zone", "borough"], keep=["count"])
    borough_counts = trip_ends.groupBy(F.col("zone").alias("node"), "borough").agg(
        F.sum("count").alias("ends")
    )
    most_frequent_borough = F.min(
        F.struct(-F.col("ends"), F.isnull("borough"), "borough")
    )["borough"]
    initial_communities = borough_counts.groupBy("node").agg(
        F.sum("ends").alias("degree"),
        F.xxhash64(most_frequent_borough).alias("community"),
    )

    memberships = refine_communities(edges, initial_communities)
    district_names = memberships.groupBy("community").agg(
        F.min("node").alias("district")
    )
    return memberships.join(district_names, "community").selectExpr(
        "node AS zone_name", "degree AS trips", "district"
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service districts: groups of zones with more trips among themselves than with other zones."""
    return detect_service_districts(read_rides(spark, data_dir))


def _filter_named_zone_trips(rides: DataFrame) -> DataFrame:
    return rides.filter(
        is_completed() & is_named_zone("pickup_zone") & is_named_zone("dropoff_zone")
    )
