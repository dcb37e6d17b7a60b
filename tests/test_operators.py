"""Test the DataFrame operators against brute-force reference results."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import borough, make_df, ride
from tripflow.functions.geo import Point
from tripflow.operators import id_filter, keyed, proximity, running, sampling
from tripflow.operators.places import HOTSPOT_RADIUS, PlaceCatalogue
from tripflow.sources.schemas import BOROUGHS, LONG, STRING, build_schema
from tripflow.sources.tables import create_local_df

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=LONG)


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", {(None, 1, 3)}),
        ("left_semi", {(None, 1)}),
        ("left_anti", {("", 2)}),
        ("full", {(None, 1, 3), ("", 2, None), ("new", None, 4)}),
    ],
)
def test_null_safe_join_matches_null_keys_only_to_null(spark, how, expected):
    left = create_local_df(spark, [(None, 1), ("", 2)], KEY_VALUE_SCHEMA)
    right = create_local_df(
        spark, [(None, 3), ("new", 4)], build_schema(key=STRING, other=LONG)
    )
    assert (
        set(map(tuple, keyed.null_safe_join(left, right, ["key"], how).collect()))
        == expected
    )


def test_require_unique_rejects_duplicate_null_keys(spark):
    assert (
        keyed.require_unique(
            create_local_df(spark, [(None, 1), ("", 1)], KEY_VALUE_SCHEMA), ["key"]
        )
        == 2
    )
    with pytest.raises(keyed.DuplicateKeyError):
        keyed.require_unique(
            create_local_df(spark, [(None, 1), (None, 2)], KEY_VALUE_SCHEMA), ["key"]
        )


def test_broadcast_hint_applies_only_within_size_limit(spark, monkeypatch):
    df = create_local_df(spark, [("x" * 500, 1)], KEY_VALUE_SCHEMA)
    assert keyed.broadcast_if_small(df) is not df
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", 400)
    assert keyed.broadcast_if_small(df) is df


@pytest.mark.parametrize(
    ("limit", "ids_per_filter"), [(10**6, 0), (0, 10**6), (0, 700)]
)
def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch, limit, ids_per_filter
):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(id_filter, "IDS_PER_FILTER", ids_per_filter)
    actual = [
        row.id
        for row in id_filter.prefilter_by_ids(
            spark.range(100_000), spark.range(7, 100_000, 50)
        ).collect()
    ]
    assert set(range(7, 100_000, 50)) <= set(actual)
    assert len(actual) == len(set(actual)) < 2000 + 0.015 * 100_000
    assert id_filter.prefilter_by_ids(spark.range(100), spark.range(0)).isEmpty()


@pytest.mark.parametrize(
    ("limit", "ids_per_filter"), [(10**6, 0), (0, 10**6), (0, 100)]
)
def test_split_by_ids_assigns_each_row_to_exactly_one_output(
    spark, monkeypatch, limit, ids_per_filter
):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(id_filter, "IDS_PER_FILTER", ids_per_filter)
    edge_case_ids = [None, 507, -(2**63), 2**63 - 1]
    target_ids = range(507, 9_000, 50)
    df = spark.range(10_000).union(
        create_local_df(spark, [*zip(edge_case_ids)], build_schema(id=LONG))
    )
    splits = id_filter.split_by_ids(
        df, spark.range(target_ids.start, target_ids.stop, target_ids.step)
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert Counter(candidate_ids + unmatched_ids) == Counter(
        [*range(10_000), *edge_case_ids]
    )
    assert {None, *target_ids}.isdisjoint(unmatched_ids)
    assert len(candidate_ids) < len(target_ids) + 0.02 * 10_000


@pytest.mark.parametrize(
    "wanted", [{7}, {3, 9990, 9991, 9992}, {-(2**63), 5, 2**63 - 1}]
)
def test_outlier_id_does_not_widen_prefilter(spark, monkeypatch, wanted):
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", 0)
    ids_df = create_local_df(
        spark, [(target_id,) for target_id in wanted], build_schema(id=LONG)
    )
    filtered_df = id_filter.prefilter_by_ids(spark.range(10_000).union(ids_df), ids_df)
    assert {row.id for row in filtered_df.collect()} == wanted


@pytest.mark.parametrize("block_width", [None, 1, 7])
def test_percentiles_match_sorted_reference(spark, block_width):
    rng = random.Random(2)
    groups = {
        key: sorted(rng.randint(-30, 30) for _ in range(n))
        for key, n in [(None, 200), ("a", 1), ("b", 6)]
    }
    df = create_local_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        KEY_VALUE_SCHEMA,
    )
    ranks = running.with_value_ranks(
        df.groupBy("key", "value").agg(F.count("*").alias("rows")), ["key"], block_width
    )
    actual = (
        ranks.groupBy("key")
        .agg(running.percentile(25), running.percentile(99), running.median())
        .collect()
    )
    assert {key: percentiles for key, *percentiles in actual} == {
        key: [
            v[math.ceil(len(v) / 4) - 1],
            v[math.ceil(len(v) * 99 / 100) - 1],
            statistics.median(v),
        ]
        for key, v in groups.items()
    }


@pytest.mark.parametrize("cluster_size", [1, 5])
def test_neighbour_search_matches_brute_force(spark, monkeypatch, cluster_size):
    monkeypatch.setattr(proximity, "_POINTS_PER_PART", 2)
    rng, random_points = random.Random(3), set()
    for _ in range(500 // cluster_size):
        owner, centre = rng.randrange(6), [
            rng.randint(-40, 40) // min(cluster_size, 2) for _ in range(3)
        ]
        random_points.add((owner, *centre))
        random_points.update(
            (owner, *(coord + rng.randint(-2, 2) for coord in centre))
            for _ in range(cluster_size - 1)
        )
    # Points in a single-owner cluster do not match each other; only its edge is within range of another owner's point.
    points = (
        random_points
        | {(99, 200 + step, 0, 0) for step in range(12)}
        | {(98, 214, 5, -2)}
    )
    # Two other owners are each within range of a corner of a second cluster's bounding box; only one corner has a point.
    points |= {(97, 400 + step, step, 0) for step in range(4)} | {
        (96, 406, 8, 0),
        (95, 406, -5, 0),
    }
    radii = {"a": 3, "b": 5, "c": 2}
    expected = {
        p
        for p in points
        if any(
            p[0] != q[0]
            and all(abs(p[i] - q[i]) <= r for i, r in enumerate(radii.values(), 1))
            for q in points
        )
    }
    points_df = create_local_df(
        spark, points, build_schema(owner=LONG, a=LONG, b=LONG, c=LONG)
    )
    matched_df = proximity.find_points_with_neighbour(points_df, "owner", radii)
    assert 50 < len(expected) < 450
    assert sorted(map(tuple, matched_df.collect())) == sorted(expected)


def test_null_owners_match_only_in_multi_owner_blocks_and_null_coordinates_never_match(
    spark,
):
    same_block = [(1, 0, 0), (2, 1, 1), (None, 3, 3)]
    across_blocks = [(3, 23, 23), (4, 24, 24), (3, -25, -22), (4, -22, -25)]
    null_owners = [
        (None, 4, 0),
        (None, 100, 0),
        (5, 101, 0),
        (None, 200, 0),
        (None, 201, 0),
    ]
    unmatched = [
        (6, 300, 0),
        (6, 301, 0),
        (6, 304, 0),
        (7, None, 0),
        (8, None, 0),
        (9, None, None),
    ]
    df = create_local_df(
        spark,
        same_block + across_blocks + null_owners + unmatched,
        build_schema(owner=LONG, a=LONG, b=LONG),
    )
    matched_df = proximity.find_points_with_neighbour(df, "owner", {"a": 3, "b": 3})
    assert Counter(map(tuple, matched_df.collect())) == Counter(
        same_block + across_blocks
    )
    assert proximity.find_points_with_neighbour(
        df.limit(0), "owner", {"a": 3, "b": 3}
    ).isEmpty()


def test_catalogue_lookups_match_full_scan(spark):
    rng = random.Random(4)

    def sample_coord(span):
        """Return a random multiple of half the hotspot radius, so ties and boundary points are common."""
        return rng.randint(-span, span) * HOTSPOT_RADIUS // 2

    boxes = {
        f"B{n}": sorted([sample_coord(30), sample_coord(30)])
        + sorted([sample_coord(30), sample_coord(30)])
        for n in range(4)
    }
    hotspots = [
        (
            f"S{rng.randrange(40)}",
            rng.choice(list(boxes)),
            sample_coord(20),
            sample_coord(20),
        )
        for _ in range(90)
    ]
    catalogue = [
        borough(
            name,
            [edge / 1e6 for edge in box],
            *((s, y / 1e6, x / 1e6) for s, b, y, x in hotspots if b == name),
        )
        for name, box in boxes.items()
    ]
    positions = [
        (sample_coord(span), sample_coord(span))
        for span in (25, 25, 25, 10**5)
        for _ in range(200)
    ]
    places = PlaceCatalogue(make_df(spark, catalogue, BOROUGHS))
    point = Point(F.col("lat"), F.col("lon"))
    rows = places.with_boxes(
        create_local_df(
            spark, [*positions, (None, 0)], build_schema(lat=LONG, lon=LONG)
        ),
        point,
        "boxes",
    )
    rows = places.with_nearest_hotspot(
        places.with_hotspots_in_reach(rows, point, "reach"), point, "nearest"
    ).collect()

    assert len(rows) == len(positions) + 1
    for lat, lon, in_boxes, in_radius, nearest in rows:
        if lat is None:
            assert (in_boxes, in_radius, nearest) == ([], [], None)
            continue
        distances = [
            ((abs(y - lat) + abs(x - lon), s, b), max(abs(y - lat), abs(x - lon)))
            for s, b, y, x in hotspots
        ]
        assert tuple(nearest) == min(distances)[0]
        assert list(map(tuple, in_radius)) == sorted(
            hotspot for hotspot, chebyshev in distances if chebyshev <= HOTSPOT_RADIUS
        )
        assert in_boxes == [
            name
            for name, (s, n, w, e) in boxes.items()
            if s <= lat <= n and w <= lon <= e
        ]


def collect_sample(df, size, **options):
    sample = sampling.stratified_sample(
        df, ["pickup_borough"], lambda _: F.lit(size), "ride_id", **options
    )
    return sorted(sample.select("sample_no", "stratum_rows", "ride_id").collect())


def test_stratified_sample_is_independent_of_row_order_and_cutoff(spark):
    rides = [ride(n, pickup_borough=f"B{n % 8}") for n in range(800)] + [
        ride(900, pickup_borough=None)
    ]
    sample = collect_sample(make_df(spark, rides), 20)
    assert Counter(row.stratum_rows for row in sample) == {100: 160, 1: 1}
    assert (
        collect_sample(make_df(spark, rides[::-1]).repartition(5), 20, margin=0)
        == sample
    )


def test_duplicate_rows_are_sampled_proportionally(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_CHUNK", 70)
    sample = collect_sample(
        make_df(spark, [ride(0)] * 1000 + [ride(n) for n in range(1, 2001)]), 600
    )
    counts = Counter(row.ride_id for row in sample)
    assert [row.sample_no for row in sample] == list(range(1, 601))
    assert 150 < counts.pop(0) < 250
    assert set(counts.values()) == {1}
