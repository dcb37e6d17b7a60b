"""Test the graph reports against single-machine reference implementations."""

import heapq
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.builders import make_df, ride
from tests.comparing import assert_same_rows, fetch
from tripflow.graphs.components import connected_components
from tripflow.graphs.pagerank import page_rank
from tripflow.graphs.paths import shortest_paths
from tripflow.reports import networks
from tripflow.sources.schemas import LONG, build_schema
from tripflow.sources.tables import create_local_df
from tripflow.sql_definitions import load_sql_definition

NAMED_ZONE_TRIPS_SQL = """FROM rides WHERE trip_status = 'completed'
    AND pickup_zone NOT IN ('', 'Street Location') AND dropoff_zone NOT IN ('', 'Street Location')"""


def to_adjacency_matrix(pairs, nodes):
    index = {node: i for i, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for source, target in pairs:
        matrix[index[source], index[target]] += 1
    return matrix


def reference_page_rank(pairs):
    nodes = sorted({node for pair in pairs for node in pair})
    adjacency = to_adjacency_matrix(pairs, nodes)
    num_nodes = len(nodes)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return [
        (n, int(adjacency[i].sum()), int(adjacency[:, i].sum()), float(scores[i]))
        for i, n in enumerate(nodes)
    ]


def test_zone_page_rank_matches_linear_system_solution(spark, odd_city):
    expected = reference_page_rank(
        fetch(odd_city, f"SELECT pickup_zone, dropoff_zone {NAMED_ZONE_TRIPS_SQL}")
    )
    assert_same_rows(networks.zone_flow_rank(spark, odd_city).collect(), expected, 1e-8)


@pytest.mark.parametrize(
    "pairs",
    [[(1, 1)], [(1, 2), (1, 3)], [(0, 1), (1, 2), (2, 1), (3, 3), (3, 4), (5, 5)]],
)
def test_page_rank_handles_self_loops_dangling_nodes_and_cycles(spark, pairs):
    edges = create_local_df(
        spark,
        [(*pair, 1) for pair in pairs],
        build_schema(source=LONG, target=LONG, weight=LONG),
    )
    assert_same_rows(page_rank(edges).collect(), reference_page_rank(pairs), 1e-8)


def test_page_rank_converges_on_long_cycle(spark):
    pairs = [(n, (n + 1) % 90) for n in range(90)] + [(n, 0) for n in range(100, 130)]
    edges = create_local_df(
        spark,
        [(*pair, 1) for pair in pairs],
        build_schema(source=LONG, target=LONG, weight=LONG),
    )
    assert_same_rows(page_rank(edges).collect(), reference_page_rank(pairs), 1e-8)


def test_travel_times_match_dijkstra(spark, odd_city):
    trips = fetch(
        odd_city,
        f"""SELECT pickup_y, pickup_x, dropoff_y, dropoff_x, trip_duration_minutes
        FROM ({load_sql_definition("trips_between_cells")}) WHERE trip_duration_minutes >= 5
        AND (pickup_latitude <> 0 OR pickup_longitude <> 0) AND (dropoff_latitude <> 0 OR dropoff_longitude <> 0)""",
    )
    durations = defaultdict(lambda: defaultdict(list))
    pickup_counts = Counter(trip[:2] for trip in trips)
    for trip in trips:
        durations[trip[:2]][trip[2:4]].append(trip[4])
    settled = {}
    queue = [(0, 0, min(pickup_counts, key=lambda cell: (-pickup_counts[cell], cell)))]
    while queue:
        minutes, hops, cell = heapq.heappop(queue)
        if cell not in settled:
            settled[cell] = (minutes, hops)
            for target, times in durations[cell].items():
                heapq.heappush(
                    queue,
                    (
                        minutes + sorted(times)[math.ceil(len(times) / 2) - 1],
                        hops + 1,
                        target,
                    ),
                )
    expected = [cell + best for cell, best in settled.items()]
    assert len(expected) > 100
    assert_same_rows(networks.cell_travel_times(spark, odd_city).collect(), expected)


def test_shortest_paths_prefer_lowest_cost_then_fewest_hops(spark):
    edges = [(n, n + 1, 1) for n in range(11)] + [(0, 11, 12), (0, 2, 2), (20, 0, 1)]
    paths_df = shortest_paths(
        create_local_df(
            spark, edges, build_schema(source=LONG, target=LONG, cost=LONG)
        ),
        create_local_df(spark, [(0,)], build_schema(node=LONG)),
    )
    assert_same_rows(
        paths_df.collect(), [(n, n, n if n < 2 else n - 1) for n in range(12)]
    )


def test_connected_components_handle_long_chains_and_isolated_nodes(spark):
    chain = range(2000)
    star = range(3000, 3010)
    isolated = range(4000, 4001)
    edges = [(n + 1, n) for n in chain[:-1]] + [(3005, n) for n in star]
    nodes = create_local_df(
        spark, [(n,) for n in (*chain, *star, *isolated)], build_schema(node=LONG)
    )
    components = defaultdict(list)
    for row in connected_components(
        nodes, create_local_df(spark, edges, build_schema(source=LONG, target=LONG))
    ).collect():
        components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == [
        list(chain),
        list(star),
        list(isolated),
    ]


def test_od_balancing_matches_dense_iterative_proportional_fitting(spark, odd_city):
    select = (
        f"SELECT pickup_zone, dropoff_zone {NAMED_ZONE_TRIPS_SQL} AND pickup_datetime"
    )
    earlier, latest = (
        fetch(odd_city, f"{select} {operator} '2026-03-09'") for operator in ("<", ">=")
    )
    zones = sorted({zone for pair in earlier + latest for zone in pair})
    base = to_adjacency_matrix(earlier, zones)
    target = to_adjacency_matrix(latest, zones)
    fitted = base.copy()
    for axis in [1, 0] * 20:
        sums = fitted.sum(axis=axis, keepdims=True)
        fitted *= target.sum(axis=axis, keepdims=True) / np.where(sums > 0, sums, 1)
    expected = [
        (zones[i], zones[j], int(base[i, j]), float(fitted[i, j]))
        for i, j in zip(*base.nonzero())
    ]
    assert_same_rows(networks.od_matrix_balancing(spark, odd_city).collect(), expected)


@pytest.mark.parametrize("data", ["city", "odd_city"])
def test_district_modularity_is_locally_optimal_and_at_least_borough_baseline(
    spark, request, data
):
    city = request.getfixturevalue(data)
    select = "SELECT pickup_zone, dropoff_zone, pickup_borough, dropoff_borough"
    trips = fetch(
        city, f"{select} {NAMED_ZONE_TRIPS_SQL} AND pickup_zone <> dropoff_zone"
    )
    zones, degrees, districts = zip(
        *sorted(networks.zone_communities(spark, city).collect())
    )
    adjacency = to_adjacency_matrix([trip[:2] for trip in trips], zones)
    adjacency += adjacency.T
    modularity_matrix = (
        adjacency - np.outer(degrees, degrees) / adjacency.sum()
    ) / adjacency.sum()
    assert list(degrees) == adjacency.sum(axis=1).tolist()
    assert all(district == zones[districts.index(district)] for district in districts)

    def one_hot_encode(labels):
        return np.array(
            [[label == group for group in set(labels)] for label in labels], dtype=float
        )

    def compute_modularity(labels):
        return np.trace(
            one_hot_encode(labels).T @ modularity_matrix @ one_hot_encode(labels)
        )

    borough_counts = defaultdict(Counter)
    for zone, borough in (
        endpoint for trip in trips for endpoint in zip(trip[:2], trip[2:])
    ):
        borough_counts[zone][borough] += 1
    boroughs = [
        min(borough_counts[z], key=lambda b: (-borough_counts[z][b], b is None, b))
        for z in zones
    ]
    assert compute_modularity(districts) >= compute_modularity(boroughs) - 1e-12

    membership = one_hot_encode(districts)
    zone_affinity = (
        modularity_matrix - np.diag(np.diag(modularity_matrix))
    ) @ membership
    district_affinity = membership.T @ modularity_matrix @ membership
    assert (
        2
        * (
            zone_affinity - (zone_affinity * membership).sum(axis=1, keepdims=True)
        ).max()
        <= 0.001
    )
    assert 2 * (district_affinity - np.diag(np.diag(district_affinity))).max() <= 0.001


def compute_districts(spark, boroughs: dict[str, str | None], routes: list[str]) -> str:
    """Build one trip per two-letter route and return each one-letter zone's district, concatenated in zone order."""
    rides = [
        ride(
            pickup_zone=start,
            dropoff_zone=end,
            pickup_borough=boroughs[start],
            dropoff_borough=boroughs[end],
        )
        for start, end in routes
    ]
    return "".join(
        row.district
        for row in sorted(
            networks.detect_service_districts(make_df(spark, rides)).collect()
        )
    )


def test_districts_follow_trip_flows_over_borough_labels(spark):
    boroughs = {
        "a": "West",
        "b": "West",
        "c": "East",
        "x": "East",
        "y": "East",
        "z": None,
    }
    assert (
        compute_districts(
            spark, boroughs, ["ab", "bc", "ca", "xy", "yz", "zx"] * 5 + ["cx"]
        )
        == "aaaxxx"
    )


def test_boroughs_merge_when_no_single_zone_move_improves_modularity(spark):
    boroughs = {
        "a": "West",
        "b": "West",
        "c": "East",
        "d": "East",
        "x": "Far",
        "y": "Far",
    }
    assert (
        compute_districts(
            spark, boroughs, ["ab", "cd"] * 3 + ["ac", "ad", "bc", "bd"] + ["xy"] * 20
        )
        == "aaaaxx"
    )
