"""Explicit schemas for the input tables. Timestamps are local wall-clock times without a time zone."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripflow.functions.exact import AMOUNT_TYPE

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(6, 2)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name. Missing columns raise an error rather than becoming null."""
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


BOROUGH_PAIR = build_schema(pickup_borough=STRING, dropoff_borough=STRING)
PAIR_COLUMNS = tuple(BOROUGH_PAIR.names)
ROUTE_COLUMNS = ("pickup_zone", "dropoff_zone")

RIDE_FIELDS = build_schema(
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=INT,
    trip_distance=DOUBLE,
    trip_duration_minutes=INT,
    pickup_latitude=DOUBLE,
    pickup_longitude=DOUBLE,
    pickup_borough=STRING,
    pickup_zone=STRING,
    dropoff_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    dropoff_borough=STRING,
    dropoff_zone=STRING,
    fare_amount=AMOUNT_TYPE,
    payment_method=STRING,
    taxi_company=STRING,
    rate_type=STRING,
    trip_status=STRING,
)

RIDES = build_schema(build_schema(ride_id=LONG), RIDE_FIELDS, created_at=TIMESTAMP_NTZ)

COMMITTED_RIDES = build_schema(RIDES, committed_at=TIMESTAMP_NTZ)

RIDE_FEED = build_schema(
    ride_id=LONG, sent_at=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ, payload=STRING
)

METER_TRIPS = build_schema(
    trip_id=LONG,
    pickup_datetime=TIMESTAMP_NTZ,
    pickup_latitude=DOUBLE,
    pickup_longitude=DOUBLE,
    dropoff_latitude=DOUBLE,
    dropoff_longitude=DOUBLE,
    metered_minutes=DOUBLE,
    tip_pct=DecimalType(5, 4),
    passenger_count=INT,
    payment_method=STRING,
    taxi_company=STRING,
    trip_status=STRING,
)

SUMMARY = build_schema(
    BOROUGH_PAIR,
    total_trips=LONG,
    avg_trip_distance=DOUBLE,
    avg_trip_duration_minutes=DOUBLE,
    avg_fare_amount=DOUBLE,
    payment_methods=STRING,
    most_used_taxi_company=STRING,
    trip_status_summary=STRING,
    rate_type_summary=STRING,
    created_at=TIMESTAMP_NTZ,
)
SUMMARY_METRIC_COLUMNS = (
    *PAIR_COLUMNS,
    "total_trips",
    "avg_trip_distance",
    "avg_trip_duration_minutes",
    "avg_fare_amount",
)

BOROUGHS = build_schema(
    borough=STRING,
    bounds=build_schema(lat_min=DOUBLE, lat_max=DOUBLE, lon_min=DOUBLE, lon_max=DOUBLE),
    hotspots=ArrayType(
        build_schema(name=STRING, lat=DOUBLE, lon=DOUBLE, weight=DOUBLE)
    ),
)

RATE_CARD = build_schema(
    rate_type=STRING,
    base_fare=PRICE,
    per_mile=PRICE,
    per_minute=PRICE,
    airport_surcharge=PRICE,
)

CODE_LISTS = build_schema(field_name=STRING, allowed_value=STRING)
CODED_FIELDS = ("payment_method", "taxi_company", "rate_type", "trip_status")
