"""Builders for small test tables. All rides, locations and companies are synthetic."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.sources import schemas

BASE_TIME = datetime(2026, 2, 3, 12)

RATES = [
    dict(
        zip(
            schemas.RATE_CARD.names,
            (name, *(price and Decimal(price) for price in prices)),
        )
    )
    for name, *prices in [
        ("standard", "2.50", "2.50", "0.50", None),
        ("peak_hours", "2.50", "3.00", "0.75", None),
        ("airport", "2.50", "2.50", "0.50", "4.50"),
    ]
]


def time_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def ride(ride_id: int = 1, **changes) -> dict:
    """Build a valid completed ride, then override its fields with ``changes``."""
    return {
        "ride_id": ride_id,
        "pickup_datetime": BASE_TIME,
        "dropoff_datetime": time_at(10),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "trip_duration_minutes": 10,
        "pickup_latitude": 14.4,
        "pickup_longitude": -41.5,
        "pickup_borough": "North",
        "pickup_zone": "Harbour",
        "dropoff_latitude": 14.42,
        "dropoff_longitude": -41.51,
        "dropoff_borough": "South",
        "dropoff_zone": "Market",
        "fare_amount": Decimal("13.50"),
        "payment_method": "Cash",
        "taxi_company": "Acme Cabs",
        "rate_type": "standard",
        "trip_status": "completed",
        "created_at": time_at(11),
    } | changes


def make_payload(**changes) -> str:
    fields = {
        name: value
        for name, value in ride(**changes).items()
        if name not in ("ride_id", "created_at")
    }
    return json.dumps(fields, default=str)


def make_message(
    ride_id: int, payload: str | None, received_at: datetime = BASE_TIME
) -> dict:
    return {
        "ride_id": ride_id,
        "sent_at": received_at,
        "received_at": received_at,
        "payload": payload,
    }


def make_upload(trip_id: int = 1, **changes) -> dict:
    shared_fields = {
        name: value
        for name, value in ride().items()
        if name in schemas.METER_TRIPS.names
    }
    return (
        shared_fields
        | {"trip_id": trip_id, "metered_minutes": 10.0, "tip_pct": Decimal(0)}
        | changes
    )


def make_summary_row(**changes) -> dict:
    values = (
        "North",
        "South",
        10,
        3.0,
        12.0,
        20.0,
        "Cash",
        "Old Cabs",
        "completed",
        "standard",
        time_at(-60),
    )
    return dict(zip(schemas.SUMMARY.names, values)) | changes


def borough(
    name: str,
    bounds: tuple[float, float, float, float],
    *hotspots: tuple[str, float, float]
) -> dict:
    return {
        "borough": name,
        "bounds": dict(zip(("lat_min", "lat_max", "lon_min", "lon_max"), bounds)),
        "hotspots": [
            {"name": hotspot, "lat": lat, "lon": lon, "weight": 0.01}
            for hotspot, lat, lon in hotspots
        ],
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.RIDES
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_file(path: Path, rows: list[dict], schema: StructType = schemas.RIDES) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)
