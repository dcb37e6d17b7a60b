"""Test reports on a small synthetic dataset against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    RATES,
    time_at,
    make_message,
    make_df,
    make_payload,
    ride,
    make_summary_row,
    write_file,
)
from tests.comparing import assert_same_rows
from tripflow.plans.housekeeping import aggregate_archive_by_pair
from tripflow.queries import QUERIES
from tripflow.sources.archive import export_days, read_archive
from tripflow.sources.tables import TABLE_SCHEMAS

# A two-mile, ten-minute ride has a metered fare of 12.50, or 13.50 with tax.
RIDES = [
    ride(1),
    ride(1, fare_amount=Decimal("14.85"), created_at=time_at(131)),
    ride(
        2, fare_amount=Decimal("10.80"), dropoff_borough="East", payment_method="Card"
    ),
    ride(
        3,
        trip_duration_minutes=40,
        fare_amount=None,
        dropoff_borough="East",
        created_at=time_at(-70),
    ),
    ride(4, trip_status="cancelled", dropoff_borough="West"),
]
ALLOWED_VALUES = {
    "payment_method": "Cash",
    "taxi_company": "Acme Cabs",
    "rate_type": "standard",
    "trip_status": "completed",
}
TABLES = {
    "rides": RIDES,
    "rate_card": RATES,
    "code_lists": [
        {"field_name": name, "allowed_value": value}
        for name, value in ALLOWED_VALUES.items()
    ],
    "stored_summaries": [
        make_summary_row(),
        make_summary_row(dropoff_borough="West", total_trips=7),
    ],
    "ride_feed": [
        make_message(1, None),
        make_message(7, "{", time_at(1)),
        make_message(7, make_payload(fare_amount="free"), time_at(2)),
        make_message(8, ""),
        make_message(8, '{"fare_amount": "1", "tip": 1}'),
        make_message(9, '{"tip": 2}'),
    ],
    "committed_rides": [
        ride(1, created_at=time_at(8), committed_at=time_at(10)),
        ride(
            2,
            created_at=time_at(8),
            committed_at=time_at(11),
            fare_amount=Decimal("13.51"),
            trip_distance=None,
        ),
        ride(
            3, created_at=time_at(15), committed_at=time_at(16), dropoff_borough="East"
        ),
        ride(4, created_at=time_at(14), committed_at=time_at(21), dropoff_borough=None),
        ride(5, created_at=time_at(22), committed_at=time_at(23)),
    ],
}
MONDAY = date(2026, 2, 2)
EXPECTED = {
    "run_report": [(time_at(-60), time_at(131), 5, 4, 3, 1, 3)],
    "merge_actions": [
        ("North", "South", "updated", 10, 2, 12),
        ("North", "East", "inserted", 0, 1, 1),
        ("North", "West", "kept", 7, 0, 7),
    ],
    "summary_repeat_inflation": [
        ("North", "South", 2, 1, 1, Decimal("13.50")),
        ("North", "East", 2, 2, 0, Decimal(0)),
    ],
    "ride_correction_profile": [("Acme Cabs", "fare_amount", 1, 2.0, 2.0)],
    "feed_resend_requests": [
        (7, 2, time_at(1), time_at(2), ["fare_amount", "not_an_object"])
    ],
    "feed_field_usage": [
        (MONDAY, "fare_amount", True, 1, 0.5),
        (MONDAY, "tip", False, 2, 1.0),
    ],
    # At the slowest pace, two miles take 32 minutes.
    "duration_band_audit": [("Acme Cabs", 4, 0, 1, 8, 0.25)],
    "implied_tip_profile": [
        ("Cash", 2, 0, 1, 0, 0, 10),
        ("Card", 1, 1, 0, -20, -20, -20),
    ],
    "stream_quality_monitor": [
        *((time_at(start), 1, 1, 1.0, "end_time") for start in range(-120, -60, 10)),
        *(
            (time_at(start), 3, 2, 2 / 3, "payment_method")
            for start in range(-40, 20, 10)
        ),
        *((time_at(start), 1, 0, 0.0, None) for start in range(80, 140, 10)),
    ],
    # The 12:10 and 12:20 runs process rides 1 and 3. Ride 2 ties with the first watermark; ride 4 commits after both runs.
    "od_summary_reconciliation": [
        ("North", "South", 1, 2, 2.0, 2.0, 10.0, 10.0, 13.5, 13.51, time_at(15)),
        ("North", None, 0, 1, None, 2.0, None, 10.0, None, 13.5, time_at(15)),
    ],
}


@pytest.fixture(scope="module")
def village(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("village")
    for name, rows in TABLES.items():
        write_file(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, village, name):
    assert_same_rows(QUERIES[name](spark, village).collect(), EXPECTED[name])


def test_archive_totals_skip_partition_files_deleted_after_listing(spark, tmp_path):
    export_days(
        make_df(spark, [*RIDES, ride(9, created_at=time_at(-24 * 60))]), str(tmp_path)
    )
    totals = aggregate_archive_by_pair(
        read_archive(spark, str(tmp_path), skip_missing_files=True)
    )
    for file in (tmp_path / "ingest_date=2026-02-02").glob("*.parquet"):
        file.unlink()
    expected = [
        ("North", "South", 2, Decimal("28.35"), time_at(11)),
        ("North", "East", 2, Decimal("10.80"), time_at(-70)),
    ]
    assert_same_rows(totals.collect(), expected)
