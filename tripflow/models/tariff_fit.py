"""Estimate each rate type's effective price per trip, mile and minute by least squares on the charged fares."""

import math
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.exact import to_hundredths
from tripflow.functions.geo import MIN_TRIP_MILES
from tripflow.functions.labels import is_completed
from tripflow.functions.tariff import RATE_TYPES, MIN_BILLABLE_MINUTES
from tripflow.sources.schemas import DOUBLE, LONG, STRING, build_schema
from tripflow.sources.tables import create_local_df, read_rides

FITS = build_schema(
    rate_type=STRING,
    trips=LONG,
    intercept=DOUBLE,
    per_mile=DOUBLE,
    per_minute=DOUBLE,
    rmse=DOUBLE,
)

# Regression variables, keyed by the one-letter aliases used to name their sum columns.
_VARIABLES = {"d": "trip_distance", "m": "trip_duration_minutes", "f": "fare_amount"}


def fit_tariffs(rides: DataFrame) -> DataFrame:
    """Fit one regression per rate type on valid completed rides. Estimates are null if the solution is not unique.

    A single pass computes exact sums of products. The normal equations for the three rate types are then solved
    in rational arithmetic, which distinguishes singular from near-singular systems without a tolerance.
    """
    valid_rides = rides.filter(
        is_completed()
        & F.col("rate_type").isin(*RATE_TYPES)
        & (F.col("trip_distance") >= MIN_TRIP_MILES)
        & (F.col("trip_duration_minutes") >= MIN_BILLABLE_MINUTES)
        & (F.col("fare_amount") > 0)
    )
    scaled_cols = [
        to_hundredths(column).cast("decimal(14,0)").alias(name)
        for name, column in _VARIABLES.items()
    ]
    product_sums = [
        F.sum(F.col(a) * F.col(b)).alias(a + b)
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    ]
    sums = (
        valid_rides.select("rate_type", *scaled_cols)
        .groupBy("rate_type")
        .agg(
            F.count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in _VARIABLES),
            *product_sums
        )
    )
    fits = [
        (row.rate_type, row.trips, *_solve_normal_equations(row))
        for row in sums.take(len(RATE_TYPES))
    ]
    return create_local_df(rides.sparkSession, fits, FITS)


def tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective tariff of each rate type, including tips and tax."""
    return fit_tariffs(read_rides(spark, data_dir))


def _solve_normal_equations(sums: Row) -> tuple[float | None, ...]:
    """Return the intercept, price per mile, price per minute and RMSE from sums of values in hundredths."""
    n = sums.trips

    def centred_sum(a: str, b: str) -> Fraction:
        return int(sums[a + b]) - Fraction(int(sums[a]) * int(sums[b]), n)

    dd, dm, df, mm, mf, ff = (
        centred_sum(a, b) for a, b in combinations_with_replacement(_VARIABLES, 2)
    )
    determinant = dd * mm - dm * dm
    if determinant == 0:
        return None, None, None, None
    per_mile = (df * mm - mf * dm) / determinant
    per_minute = (mf * dd - df * dm) / determinant
    intercept = (int(sums.f) - per_mile * int(sums.d) - per_minute * int(sums.m)) / n
    mse = (ff - per_mile * df - per_minute * mf) / n
    return (
        float(intercept / 100),
        float(per_mile),
        float(per_minute),
        math.sqrt(mse) / 100,
    )
