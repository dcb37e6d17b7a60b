"""Synthetic low-cardinality rows with many ties, duplicates and exact boundary values.

Each column is skewed: a single value accounts for over a third of the rows.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import RATES, borough, make_payload
from tripflow import cutoffs
from tripflow.sources.schemas import METER_TRIPS, RIDE_FIELDS, RIDES, SUMMARY

_DAYS = [
    cutoffs.SECOND_FORTNIGHT_END,
    cutoffs.FIRST_FORTNIGHT_END,
    cutoffs.THIRD_WEEK_END,
    cutoffs.LAST_DAY_START,
    cutoffs.LAST_DAY_START.replace(year=2027, month=1, day=1),
]
_TIMES = [
    day + timedelta(minutes=minutes, microseconds=microseconds)
    for day in _DAYS
    for minutes in (0, -70, -60, -30, -10, 10, 40, 180)
    for microseconds in (0, 1)
]
_LATITUDES = [14.4, 14.399, 14.401, 14.402, 14.402001, 14.405, 0.0, None]
_LONGITUDES = [-41.5, -41.499, -41.501, -41.502, -41.502001, -41.505, 0.0, None]
_BOROUGHS = ["North", "South", "north", "", None]
_ZONES = ["Street Location", "Town Airport", "Market", "Harbour", "", None]
_AVERAGES = [1.0, 1.01, -2.35, None]
_LISTS = ["Cash", "", ", Card, Cash, Card"]

_COLUMN_VALUES = {
    "ride_id": range(400),
    "created_at": _TIMES,
    "passenger_count": [1, 0, 6, 7, None],
    "trip_distance": [0.14, 0.1, 0.09, 0.35, 3.75, -1.01, None],
    "trip_duration_minutes": [10, 4, 5, 6, 60, None],
    "fare_amount": [
        *map(Decimal, ("8.48", "8.47", "10.60", "10.61", "0", "-0.05", "250")),
        None,
    ],
    "payment_method": ["Cash", "Card", "", None],
    "taxi_company": ["Acme Cabs", "Best Cabs", "City Cabs", None],
    "rate_type": ["standard", "peak_hours", "airport", "Standard", None],
    "trip_status": ["completed", "completed", "cancelled", None],
    "metered_minutes": [10.0, 4.999, 5.5, -1.0, None],
    "tip_pct": [Decimal("0.15"), Decimal(0), Decimal("0.3333"), None],
    "total_trips": [10, 1, 11],
    "most_used_taxi_company": ["Old Cabs", "Acme Cabs", None],
    **dict.fromkeys(["pickup_datetime", "dropoff_datetime"], [*_TIMES, None]),
    **dict.fromkeys(["pickup_latitude", "dropoff_latitude"], _LATITUDES),
    **dict.fromkeys(["pickup_longitude", "dropoff_longitude"], _LONGITUDES),
    **dict.fromkeys(["pickup_borough", "dropoff_borough"], _BOROUGHS),
    **dict.fromkeys(["pickup_zone", "dropoff_zone"], _ZONES),
    **dict.fromkeys(
        ["avg_trip_distance", "avg_trip_duration_minutes", "avg_fare_amount"], _AVERAGES
    ),
    **dict.fromkeys(
        ["payment_methods", "trip_status_summary", "rate_type_summary"], _LISTS
    ),
}
_CODE_LIST_VALUES = {
    "payment_method": ["Cash", "Card"],
    "taxi_company": ["Acme Cabs", "Best Cabs"],
    "rate_type": ["standard", "peak_hours", "airport"],
    "trip_status": ["completed", "cancelled"],
}


def generate_dense_rows(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_row(columns: list[str]) -> dict:
        return {
            name: (
                _COLUMN_VALUES[name][0]
                if rng.random() < 0.35
                else rng.choice(_COLUMN_VALUES[name])
            )
            for name in columns
        }

    def make_feed_message(ride: dict) -> dict:
        """Build a feed message for the ride, deliberately truncating some payloads."""
        fields = {name: ride[name] for name in RIDE_FIELDS.names}
        timestamps = {
            name: value.replace(microsecond=0)
            for name, value in fields.items()
            if value in _TIMES
        }
        return {
            "ride_id": ride["ride_id"] + rng.choice([0, 0, 1000]),
            "sent_at": ride["dropoff_datetime"],
            "received_at": rng.choice(_TIMES),
            "payload": make_payload(**fields | timestamps)[
                : rng.choice([None, None, None, 30])
            ],
        }

    rides = [sample_row(RIDES.names) for _ in range(1500)]
    uploads = [
        sample_row(METER_TRIPS.names[1:]) | {"trip_id": trip_id}
        for trip_id in range(300)
    ]
    summaries = [sample_row(SUMMARY.names) for _ in range(400)]
    return {
        "rides": rides + rng.choices(rides, k=200),
        "ride_feed": [make_feed_message(ride) for ride in rng.choices(rides, k=600)],
        "meter_trips": uploads + uploads[:1] * 150,
        "stored_summaries": [
            row for row in summaries if row["created_at"] <= cutoffs.THIRD_WEEK_END
        ],
        "boroughs": [
            borough(
                "North",
                (14.4, 14.405, -41.502, -41.5),
                ("Town Airport", 14.4, -41.5),
                ("Market", 14.402, -41.5),
            ),
            borough(
                "South",
                (14.3, 14.401, -41.6, -41.499),
                *[("Harbour", 14.4, -41.502)] * 3,
                ("Market", 14.4, -41.498)
            ),
        ],
        "rate_card": RATES,
        "code_lists": [
            {"field_name": field, "allowed_value": value}
            for field, values in _CODE_LIST_VALUES.items()
            for value in values
        ],
        "committed_rides": [
            ride | {"committed_at": rng.choice([ride["created_at"], *_TIMES])}
            for ride in rides
        ],
    }
