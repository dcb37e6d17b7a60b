"""Test the models on held-out rides, against simple baselines and on out-of-distribution rows."""

import math
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.builders import time_at, borough, make_df, ride
from tests.comparing import assert_same_rows, fetch
from tests.odd_rows import EDGE_CASE_ROWS
from tripflow.cutoffs import LAST_WEEK_START
from tripflow.models import (
    anomalies,
    borough_labels,
    cancellation,
    duration,
    forecast,
    stands,
    tariff_fit,
)
from tripflow.operators.places import PlaceCatalogue
from tripflow.sources.schemas import BOROUGHS
from tripflow.sources.tables import read_rides

NORTH = [borough("North", (14, 15, -42, -41))]
LATE_EDGE_CASE_RIDES = [
    row | {"pickup_datetime": LAST_WEEK_START} for row in EDGE_CASE_ROWS["rides"]
]


def area_under_curve(positives, negatives):
    difference = np.subtract.outer(positives, negatives)
    return (difference > 0).mean() + (difference == 0).mean() / 2


def test_tariff_regression_matches_dense_least_squares(spark, odd_city):
    expected = []
    for rate_type in ("standard", "peak_hours", "airport"):
        rows = fetch(
            odd_city,
            f"""SELECT 1, trip_distance, trip_duration_minutes, fare_amount::DOUBLE FROM rides
            WHERE trip_status = 'completed' AND rate_type = '{rate_type}'
            AND trip_distance >= 0.1 AND trip_duration_minutes >= 5 AND fare_amount > 0""",
        )
        coefficients, (sse,), *_ = np.linalg.lstsq(
            np.array(rows)[:, :3], np.array(rows)[:, 3]
        )
        expected.append(
            (rate_type, len(rows), *coefficients.tolist(), math.sqrt(sse / len(rows)))
        )
    assert_same_rows(tariff_fit.tariff_regression(spark, odd_city).collect(), expected)


def test_tariff_fit_is_null_for_collinear_features(spark):
    rides = [
        ride(trip_distance=n / 10, trip_duration_minutes=5 + 3 * n) for n in range(1, 9)
    ]
    assert_same_rows(
        tariff_fit.fit_tariffs(make_df(spark, rides)).collect(),
        [("standard", 8, None, None, None, None)],
    )


def test_duration_model_halves_median_baseline_error(spark, city):
    source_sql = """FROM rides WHERE trip_status = 'completed' AND trip_duration_minutes >= 5
        AND pickup_latitude + pickup_longitude + dropoff_latitude + dropoff_longitude IS NOT NULL AND pickup_datetime"""
    ((median,),) = fetch(
        city, f"SELECT median(trip_duration_minutes) {source_sql} < '2026-03-09'"
    )
    held_out = fetch(
        city,
        f"SELECT ride_id, pickup_datetime, trip_duration_minutes {source_sql} >= '2026-03-09'",
    )
    rows = duration.duration_model(spark, city).collect()
    assert Counter(row[:3] for row in rows) == Counter(held_out)
    model_error = sum(
        abs(row.predicted_minutes - row.trip_duration_minutes) for row in rows
    )
    assert model_error <= 0.5 * sum(
        abs(median - row.trip_duration_minutes) for row in rows
    )


def test_duration_model_handles_edge_cases_and_trains_only_on_rides_before_cutoff(
    spark,
):
    predictions_df = duration.predict_durations(
        make_df(spark, [ride(trip_duration_minutes=7), *LATE_EDGE_CASE_RIDES]),
        LAST_WEEK_START,
    )
    assert {round(row.predicted_minutes, 6) for row in predictions_df.collect()} == {7}
    untrained_df = duration.predict_durations(
        make_df(spark, LATE_EDGE_CASE_RIDES), LAST_WEEK_START
    )
    assert {row.predicted_minutes for row in untrained_df.collect()} == {None}


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, city):
    ((base_rate,),) = fetch(
        city,
        """SELECT avg((trip_status = 'cancelled')::INT) FROM rides
        WHERE trip_status IN ('completed', 'cancelled') AND pickup_datetime < '2026-03-09'""",
    )
    rows = cancellation.cancellation_model(spark, city).collect()
    cancelled, completed = (
        [r.cancel_probability for r in rows if r.cancelled == label]
        for label in (True, False)
    )
    assert area_under_curve(cancelled, completed) >= 0.65
    assert abs(np.mean(cancelled + completed) - base_rate) <= 0.02


@pytest.mark.parametrize(
    ("training", "probability"),
    [([], None), (["completed"], 0.0), (["cancelled"], 1.0)],
)
def test_cancellation_model_handles_empty_or_single_class_training_data(
    spark, training, probability
):
    rides_df = make_df(
        spark, [ride(trip_status=status) for status in training] + LATE_EDGE_CASE_RIDES
    )
    rows = cancellation.predict_cancellations(rides_df, LAST_WEEK_START).collect()
    assert {row.cancel_probability for row in rows} == {probability}


def test_borough_model_reaches_ninety_percent_holdout_accuracy(spark, city):
    names = {name for (name,) in fetch(city, "SELECT borough FROM boroughs")}
    expected = fetch(
        city,
        """SELECT ride_id, created_at, pickup_borough FROM rides WHERE pickup_latitude + pickup_longitude IS NOT NULL
        AND (created_at < '2026-03-09' AND pickup_borough IN (SELECT borough FROM boroughs)) IS NOT TRUE""",
    )
    rows = borough_labels.missing_borough_model(spark, city).collect()
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert {row.predicted_borough for row in rows} <= names
    assert (
        np.mean(
            [
                row.predicted_borough == row.pickup_borough
                for row in rows
                if row.pickup_borough in names
            ]
        )
        >= 0.9
    )


def test_borough_is_predicted_for_outlier_pickup(spark):
    rides_df = make_df(
        spark, [ride(1), ride(2, pickup_borough="north", pickup_latitude=-80.0)]
    )
    (row,) = borough_labels.propose_boroughs(
        rides_df, make_df(spark, NORTH, BOROUGHS), LAST_WEEK_START
    ).collect()
    assert (row.ride_id, row.predicted_borough) == (2, "North")


def test_forecast_outperforms_seasonal_naive_baseline(spark, city):
    query = "SELECT pickup_borough, date_trunc('hour', pickup_datetime) FROM rides WHERE trip_status = 'completed'"
    counts = Counter(fetch(city, query))
    rows = forecast.demand_forecast(spark, city).collect()
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 168 * fetch(city, "SELECT count(*) FROM boroughs")[0][0]
    )
    assert all(
        row.actual_pickups == counts[row[:2]] and row.forecast_pickups >= 0
        for row in rows
    )
    baseline_error = sum(
        abs(
            counts[row.borough, row.hour_start - timedelta(weeks=1)]
            - row.actual_pickups
        )
        for row in rows
    )
    assert (
        sum(abs(row.forecast_pickups - row.actual_pickups) for row in rows)
        <= 0.9 * baseline_error
    )


def test_forecast_ignores_target_week_and_outlier_dates(spark):
    times = [
        LAST_WEEK_START - timedelta(days=days)
        for days in [*range(1, 15), *[9000] * 50, *[0] * 50]
    ]
    rides_df = make_df(spark, [ride(pickup_datetime=time) for time in times])
    rows = forecast.forecast_week(
        rides_df, make_df(spark, NORTH, BOROUGHS), LAST_WEEK_START
    ).collect()
    assert all(
        row.forecast_pickups == pytest.approx(int(row.hour_start.hour == 0))
        for row in rows
    )


def test_pickup_clusters_cover_all_points_at_lower_cost_than_grid(spark, city):
    points = np.array(
        fetch(
            city,
            """SELECT pickup_latitude, pickup_longitude FROM rides WHERE pickup_zone = 'Street Location' AND EXISTS (
            SELECT 1 FROM boroughs WHERE pickup_latitude BETWEEN bounds.lat_min AND bounds.lat_max
            AND pickup_longitude BETWEEN bounds.lon_min AND bounds.lon_max)""",
        )
    )
    rows = sorted(stands.pickup_clusters(spark, city).collect())
    centroids = [(row.latitude, row.longitude) for row in rows]
    squared_distances = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    assert [row.stand_no for row in rows] == list(range(1, 37)) and centroids == sorted(
        set(centroids)
    )
    assert [row.pickups for row in rows] == np.bincount(
        squared_distances.argmin(axis=1), minlength=36
    ).tolist()
    cells = np.minimum(
        (6 * (points - points.min(axis=0)) / np.ptp(points, axis=0)).astype(int), 5
    ) @ [6, 1]
    grid_cost = sum(
        ((points[cells == c] - points[cells == c].mean(axis=0)) ** 2).sum()
        for c in set(cells)
    )
    assert squared_distances.min(axis=1).sum() <= 0.9 * grid_cost


@pytest.mark.parametrize("count", [3, 9])
def test_stands_are_distinct_for_few_tightly_clustered_points(spark, count):
    latitudes = [14.4] * 20 + [14.400001, 14.400002, 15.0, 15.000001]
    rides_df = make_df(
        spark,
        [
            ride(pickup_zone="Street Location", pickup_latitude=latitude)
            for latitude in latitudes
        ],
    )
    rows = stands.place_stands(
        rides_df, PlaceCatalogue(make_df(spark, NORTH, BOROUGHS)), count
    ).collect()
    assert (len({row.latitude for row in rows}), sum(row.pickups for row in rows)) == (
        min(count, 4),
        23,
    )


def test_injected_anomalies_score_above_normal_rides_with_correct_attribution(
    spark, city
):
    # Synthetic anomalies, each of which keeps every individual value within its normal range.
    injectors = {
        "fare": lambda row: {"fare_amount": row["fare_amount"] * Decimal(3)},
        "distance": lambda row: {"trip_distance": round(row["trip_distance"] / 3, 2)},
        # Reflect the pickup through the dropoff point so the position is anomalous but the distance is not.
        "pickup_position": lambda row: {
            f"pickup_{axis}": round(
                2 * row[f"dropoff_{axis}"] - row[f"pickup_{axis}"], 6
            )
            for axis in ("latitude", "longitude")
        },
        "end_time": lambda row: {"dropoff_datetime": time_at(0)},
    }
    rides_df = read_rides(spark, city)
    valid_df = (
        rides_df.dropna()
        .filter("trip_distance BETWEEN 3 AND 8 AND pickup_zone LIKE '%Airport'")
        .orderBy("ride_id")
    )
    anomalous_rides = [
        row.asDict() | inject(row) | {"ride_id": -anomaly_id}
        for row in valid_df.take(25)
        for anomaly_id, inject in enumerate(injectors.values(), start=1)
    ]
    scored_rows = anomalies.score_rides(
        rides_df.unionByName(make_df(spark, anomalous_rides))
    ).collect()
    normal_scores = [row.anomaly_score for row in scored_rows if row.ride_id > 0]
    assert len(normal_scores) == rides_df.count()
    for anomaly_id, feature in enumerate(injectors, start=1):
        rows = [row for row in scored_rows if row.ride_id == -anomaly_id]
        assert (
            area_under_curve([row.anomaly_score for row in rows], normal_scores) >= 0.8
        ), feature
        assert Counter(row.main_trait for row in rows).most_common(1)[0][0] == feature


def test_rare_route_and_hour_are_flagged_with_correct_attribution(spark):
    normal_rides = [
        ride(
            n, dropoff_borough=("South", "East")[n % 2], dropoff_latitude=14.42 + n % 2
        )
        for n in range(1, 2001)
    ]
    night_times = {
        name: time_at(minute - 9 * 60)
        for name, minute in (("pickup_datetime", 0), ("dropoff_datetime", 10))
    }
    anomalous_rides = [ride(-1, dropoff_zone="Quarry"), ride(-2, **night_times)]
    scored_df = anomalies.score_rides(
        make_df(spark, normal_rides + anomalous_rides)
    ).filter("anomaly_score > 0")
    assert dict(scored_df.select("ride_id", "main_trait").collect()) == {
        -1: "zone_route",
        -2: "hour",
    }


def test_frequent_company_effects_are_preserved_among_many_rare_categories(spark):
    def make_bookings(count: int, company_expr: str, cancelled_expr: str):
        base_df = (
            make_df(spark, [ride()])
            .drop("taxi_company")
            .selectExpr("*", f"explode(sequence(1, {count})) AS n")
        )
        return base_df.selectExpr(
            "*", f"{company_expr} AS taxi_company", f"{cancelled_expr} AS cancelled"
        )

    frequent_df = make_bookings(2000, "'Fickle'", "n % 5 > 0").union(
        make_bookings(2000, "'Steady'", "false")
    )
    model = cancellation.train_cancellation_model(
        frequent_df.union(make_bookings(12_000, "string(n div 2)", "n % 4 = 0"))
    )
    scored_df = cancellation.with_cancel_probability(frequent_df.filter("n = 1"), model)
    probabilities = dict(
        scored_df.select("taxi_company", "cancel_probability").collect()
    )
    assert probabilities == pytest.approx({"Fickle": 0.8, "Steady": 0.0}, abs=0.03)


def test_forecast_uses_stale_history_but_ignores_outlier_dates(spark):
    days_back = [*range(57, 400)] * 20 + [*range(9000, 9200)]
    rides_df = make_df(
        spark,
        [
            ride(pickup_datetime=LAST_WEEK_START - timedelta(days, hours=-12))
            for days in days_back
        ],
    )
    for row in forecast.forecast_week(
        rides_df, make_df(spark, NORTH, BOROUGHS), LAST_WEEK_START
    ).collect():
        assert row.forecast_pickups == pytest.approx(
            20 * (row.hour_start.hour == 12), abs=0.01
        )
