"""Test sketch-based and sample-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.builders import make_df, ride
from tests.comparing import fetch
from tripflow.functions.geo import COORDINATE_COLUMNS
from tripflow.reports import estimates
from tripflow.sql_definitions import load_sql_definition


def test_quantiles_are_observed_values_within_rank_error(spark, city):
    groups = {
        (pickup, dropoff, measure): values
        for measure in ("fare_amount", "trip_distance", "trip_duration_minutes")
        for pickup, dropoff, values in fetch(
            city,
            f"""SELECT pickup_borough, dropoff_borough, list_sort(list({measure}::DOUBLE)) FROM rides
            WHERE trip_status = 'completed' AND {measure} IS NOT NULL GROUP BY ALL""",
        )
    }
    rows = estimates.approx_route_quantiles(spark, city).collect()
    assert Counter(row[:3] for row in rows) == Counter(groups.keys())
    for row in rows:
        values = groups[row[:3]]
        assert row.value_count == len(values)
        for name, q in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name])
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank < max_rank
                and min_rank <= (q + 0.005) * len(values)
                and max_rank >= (q - 0.005) * len(values)
            )


def test_distinct_route_counts_are_within_five_percent(spark, city):
    cell_exprs = ", ".join(
        f"floor(round({coordinate} * 1e6) / 1000)" for coordinate in COORDINATE_COLUMNS
    )
    weekly_routes = fetch(
        city,
        f"""SELECT taxi_company, date_trunc('week', created_at)::DATE, list(concat_ws(' ', {cell_exprs}))
        FROM ({load_sql_definition("trips_between_cells")}) GROUP BY 1, 2 ORDER BY 2""",
    )
    actual = {
        row[:2]: row for row in estimates.approx_distinct_routes(spark, city).collect()
    }
    seen_routes = defaultdict(set)
    assert len(actual) == len(weekly_routes)
    for company, week, routes in weekly_routes:
        seen_routes[company].update(routes)
        row = actual[company, week]
        assert row.trips == len(routes)
        for estimate, exact in (
            (row.week_routes, len(set(routes))),
            (row.routes_so_far, len(seen_routes[company])),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "_PARTITIONS_PER_MERGE", 3)
    # Every tenth trip goes to a numbered flow, with flow n receiving 2n + 1 trips. All other trips have unique flows.
    trip_count = 1_000_000
    flow = F.when(F.col("id") % 10 == 0, F.floor(F.sqrt(F.col("id") / 10))).otherwise(
        -F.col("id")
    )
    rides_df = spark.range(trip_count, numPartitions=8).withColumns(
        {
            "trip_status": F.lit("completed"),
            "pickup_latitude": F.round(flow * 0.005, 6),
            **dict.fromkeys(
                ["pickup_longitude", "dropoff_latitude", "dropoff_longitude"],
                F.lit(0.0),
            ),
        }
    )
    exact = Counter(math.isqrt(n) for n in range(trip_count // 10))
    actual = {
        row.pickup_y: row.estimated_trips
        for row in estimates.find_heavy_hitter_flows(rides_df).collect()
    }
    assert {flow for flow, count in exact.items() if count >= 500} <= actual.keys()
    assert all(
        exact[flow] >= 400 and abs(estimate - exact[flow]) <= 100
        for flow, estimate in actual.items()
    )


def test_heavy_hitter_counts_are_exact_on_small_table(spark, odd_city):
    flows_sql = f"SELECT pickup_y, pickup_x, dropoff_y, dropoff_x FROM ({load_sql_definition('trips_between_cells')})"
    exact = Counter(fetch(odd_city, flows_sql))
    actual = {
        row[:4]: row.estimated_trips
        for row in estimates.approx_heavy_flows(spark, odd_city).collect()
    }
    assert {
        flow for flow, count in exact.items() if count >= 0.0005 * exact.total()
    } <= actual.keys()
    assert all(
        exact[flow] == count >= 0.0004 * exact.total() for flow, count in actual.items()
    )


def test_stratified_sample_has_up_to_ten_source_rows_per_borough_pair(spark, odd_city):
    columns = (
        "pickup_borough, dropoff_borough, ride_id, trip_status, fare_amount, created_at"
    )
    ride_counts = Counter(fetch(odd_city, f"SELECT {columns} FROM rides"))
    pair_counts = Counter(row[:2] for row in ride_counts.elements())
    sample = estimates.ride_sample_per_route(spark, odd_city).collect()
    assert Counter(row[:2] + row[4:] for row in sample) <= ride_counts
    expected = [
        (*pair, i + 1, count)
        for pair, count in pair_counts.items()
        for i in range(min(10, count))
    ]
    assert Counter(row[:4] for row in sample) == Counter(expected)


def test_sampled_mean_fares_are_within_four_standard_errors(spark, city):
    exact = fetch(
        city,
        """SELECT pickup_borough, dropoff_borough, count(*), avg(fare_amount), stddev_pop(fare_amount)
        FROM rides WHERE trip_status = 'completed' AND fare_amount IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row for row in estimates.sampled_od_estimate(spark, city).collect()
    }
    assert len(actual) == len(exact)
    for pickup, dropoff, trip_count, mean, stddev in exact:
        row, sample_size = actual[pickup, dropoff], min(
            trip_count, max(400, math.ceil(trip_count / 100))
        )
        assert (row.trips, row.sample_rows) == (trip_count, sample_size)
        assert abs(row.estimated_avg_fare - mean) <= 1e-6 + (
            sample_size < trip_count
        ) * 4 * stddev / math.sqrt(sample_size)


def test_sample_weights_sum_to_population_size(spark):
    sample = estimates.draw_weighted_sample(
        make_df(spark, [ride(n) for n in range(101)]), one_in=10, at_least=5
    ).collect()
    assert len(sample) == 11 and math.isclose(sum(row.weight for row in sample), 101)
