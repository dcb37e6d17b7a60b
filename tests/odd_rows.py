"""Edge-case rows for the input tables. All data is synthetic, including the malformed payloads."""

from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import (
    time_at,
    borough,
    make_message,
    make_payload,
    ride,
    make_summary_row,
    make_upload,
)
from tripflow import cutoffs
from tripflow.sources.schemas import METER_TRIPS, RIDE_FIELDS

TICK = timedelta(microseconds=1)
# This local time falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)

EDGE_CASE_LABELS = [
    "",
    " ",
    "North ",
    "north",
    "a/b=c%20",
    "__HIVE_DEFAULT_PARTITION__",
    "it's",
    "～",
    "🚕",
    "x" * 3000,
]
LABEL_COLUMNS = [
    "pickup_borough",
    "pickup_zone",
    "dropoff_zone",
    "taxi_company",
    "payment_method",
    "rate_type",
]
BOUNDARY_TIMES = [
    *cutoffs.FORTNIGHTLY_CUTOFFS[:2],
    cutoffs.THIRD_WEEK_END,
    cutoffs.LAST_WEEK_START,
    cutoffs.LAST_DAY_START,
]

_RIDE_OVERRIDES = [
    dict.fromkeys(RIDE_FIELDS.names),
    dict.fromkeys(RIDE_FIELDS.names) | {"trip_status": "completed"},
    *({name: None} for name in RIDE_FIELDS.names),
    *({column: label} for column in LABEL_COLUMNS for label in EDGE_CASE_LABELS),
    *({"trip_status": status} for status in ("completed ", "Completed", "cancelled")),
    *(
        {"created_at": time, "pickup_datetime": time}
        for cutoff in BOUNDARY_TIMES
        for time in (cutoff, cutoff + TICK)
    ),
    *(
        {"pickup_datetime": time_at(0).replace(hour=hour)}
        for hour in (6, 7, 9, 10, 16, 17, 19, 20)
    ),
    {
        "pickup_datetime": DST_GAP_TIME,
        "dropoff_datetime": DST_GAP_TIME + TICK,
        "created_at": DST_GAP_TIME,
    },
    {
        "pickup_datetime": datetime(1969, 12, 31, 23, 59, 59, 5),
        "dropoff_datetime": datetime(1970, 1, 1),
    },
    {"dropoff_datetime": time_at(11) + TICK},
    {"dropoff_datetime": time_at(3000)},
    {"dropoff_datetime": time_at(0)},
    {"payment_method": "Cash, Card"},
    {
        "pickup_latitude": -0.005,
        "pickup_longitude": -0.0,
        "dropoff_latitude": 0.005,
        "dropoff_longitude": 0.0,
    },
    {"pickup_latitude": 999.999999, "pickup_longitude": -999.999999},
    {
        "trip_distance": -0.01,
        "trip_duration_minutes": -1,
        "fare_amount": Decimal("-0.01"),
    },
    *(
        {"pickup_zone": "Market", "pickup_datetime": time}
        for time in (time_at(10), time_at(70), time_at(70) + TICK)
    ),
    # Positive and negative means that fall exactly on a rounding tie.
    *(
        {"pickup_borough": "Half", "trip_distance": d, "fare_amount": Decimal(str(-d))}
        for d in (1.0, 1.01)
    ),
    # A borough pair whose only ride is cancelled by a later correction.
    {"pickup_borough": "Gone", "ride_id": 9000},
    {
        "pickup_borough": "Gone",
        "ride_id": 9000,
        "trip_status": "cancelled",
        "created_at": datetime(2026, 3, 10),
    },
    {"ride_id": 9001, "fare_amount": None},
    {"ride_id": 9001, "fare_amount": Decimal("1.00")},
    # A heavily duplicated ride.
    *[
        {
            "ride_id": 9002,
            "pickup_datetime": time_at(600),
            "dropoff_datetime": time_at(610),
        }
    ]
    * 700,
]

EDGE_CASE_ROWS = {
    "rides": [
        ride(**{"ride_id": ride_id} | overrides)
        for ride_id, overrides in enumerate(_RIDE_OVERRIDES, start=-5)
    ],
    "ride_feed": [
        make_message(1, "{}"),
        make_message(
            2, " " + make_payload(trip_distance=1.004999, pickup_borough="Fine") + " "
        ),
        make_message(
            3,
            make_payload(
                trip_distance=1.005001, pickup_borough="Fine", fare_amount=" -7 "
            ),
        ),
        make_message(4, make_payload() + " trailing"),
        make_message(4, make_payload() + make_payload()),
        make_message(
            5,
            make_payload(
                pickup_datetime="2026-02-30 00:00:00",
                passenger_count=2**31,
                fare_amount="1.234",
            ),
        ),
        make_message(6, make_payload(taxi_company="B")),
        make_message(6, make_payload(taxi_company="A")),
        make_message(7, make_payload()[:40]),
        make_message(7, make_payload(), cutoffs.THIRD_WEEK_END),
        make_message(9001, make_payload(fare_amount=None)),
        make_message(9002, make_payload()),
        *[make_message(8, None)] * 3,
    ],
    "committed_rides": [
        ride(
            1,
            pickup_borough=None,
            created_at=time_at(-500),
            committed_at=time_at(10),
            fare_amount=None,
        ),
        ride(2, pickup_borough="", created_at=time_at(10), committed_at=time_at(10)),
    ],
    "meter_trips": [
        *(
            make_upload(trip_id, **{name: None})
            for trip_id, name in enumerate(METER_TRIPS.names[1:], start=100)
        ),
        make_upload(
            1,
            pickup_latitude=14.4000005,
            pickup_longitude=-41.5000005,
            metered_minutes=5.999,
        ),
        make_upload(
            2,
            pickup_latitude=15.001,
            pickup_longitude=-41.001,
            dropoff_latitude=15.1,
            dropoff_longitude=-40.9,
        ),
        make_upload(
            3, pickup_latitude=15.0010006, pickup_longitude=-41.0, metered_minutes=-3.5
        ),
        make_upload(
            4, pickup_latitude=-89.0, pickup_longitude=179.0, tip_pct=Decimal("9.9999")
        ),
        *[make_upload(5, dropoff_latitude=14.4, dropoff_longitude=-41.5)] * 200,
    ],
    "stored_summaries": [
        make_summary_row(
            avg_fare_amount=None, payment_methods=", Cash, , Bank Card, Cash"
        ),
        make_summary_row(avg_fare_amount=None, most_used_taxi_company=None),
        make_summary_row(pickup_borough=None, payment_methods=""),
        make_summary_row(pickup_borough=""),
    ],
    "boroughs": [
        borough(
            "Twin B",
            (14.9, 15.1, -41.1, -40.9),
            ("Twin Airport", 15.0, -41.0),
            ("Twin Airport", 15.0, -41.0),
        ),
        borough(
            "Twin A",
            (15.1, 15.1, -40.9, -40.9),
            ("Twin Airport", 15.0, -41.0),
            ("Edge", 15.002, -41.002),
        ),
    ],
    "rate_card": [],
    "code_lists": [
        {"field_name": "taxi_company", "allowed_value": name}
        for name in ("Acme Cabs", "ACME CABS")
    ],
}
