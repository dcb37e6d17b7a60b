"""Predict trip duration from the pickup time and the pickup and dropoff locations.

Traffic delays scale with trip length, so the model is linear in log minutes: a polynomial in the
grid distance, plus effects for the hour, the boroughs and airport trips.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.functions import geo
from tripflow.functions.clock import timestamp_literal
from tripflow.functions.labels import is_airport_zone, is_completed
from tripflow.functions.tariff import MIN_BILLABLE_MINUTES
from tripflow.models.additive import AdditiveModel, fit_additive
from tripflow.sources.schemas import PAIR_COLUMNS
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides

# Longer distances come from invalid coordinates and carry no information about the duration.
MAX_PLAUSIBLE_MILES = 200

_CATEGORIES = ("hour_kind", *PAIR_COLUMNS, "is_airport_run", "unlocated_within_borough")
_POLYNOMIAL_FEATURES = ("length_1", "length_2", "length_3")
# Log distance is quantized to this step so that trips of similar length aggregate together.
_LENGTH_STEP = 0.04
# Centring log distance on a typical trip reduces collinearity between its powers, so the solver converges faster.
_TYPICAL_LENGTH = 1.6
# Cap the exponent to avoid overflowing a double.
_MAX_EXPONENT = 700.0


def train_duration_model(trips: DataFrame) -> AdditiveModel | None:
    """Fit the model on trips with a pickup time, coordinates and a duration. Return None if the input is empty."""
    grouped = _with_features(trips).groupBy(*_CATEGORIES, *_POLYNOMIAL_FEATURES)
    label = F.avg(F.log("trip_duration_minutes")).alias("label")
    train_df = staged(grouped.agg(F.count("*").alias("trips"), label))
    if train_df.isEmpty():
        return None
    estimator = LinearRegression(
        weightCol="trips",
        solver="l-bfgs",
        regParam=1e-4,
        standardization=False,
        tol=1e-3,
    )
    return fit_additive(train_df, _CATEGORIES, _POLYNOMIAL_FEATURES, estimator)


def with_predicted_minutes(trips: DataFrame, model: AdditiveModel | None) -> DataFrame:
    if model is None:
        return trips.withColumn("predicted_minutes", F.lit(None).cast("double"))
    minutes = F.exp(F.least(model.score(), F.lit(_MAX_EXPONENT)))
    prediction = F.greatest(minutes, F.lit(MIN_BILLABLE_MINUTES))
    return _with_features(trips).select(
        *trips.columns, prediction.alias("predicted_minutes")
    )


def predict_durations(rides: DataFrame, holdout_start: datetime) -> DataFrame:
    """Train on completed trips with a pickup time before ``holdout_start`` and score the rest."""
    trips = rides.filter(
        is_completed() & (F.col("trip_duration_minutes") >= MIN_BILLABLE_MINUTES)
    )
    trips = trips.dropna(subset=list(geo.COORDINATE_COLUMNS))
    is_holdout = F.col("pickup_datetime") >= timestamp_literal(holdout_start)
    scored = with_predicted_minutes(
        trips.filter(is_holdout), train_duration_model(trips.filter(~is_holdout))
    )
    return scored.select(
        "ride_id", "pickup_datetime", "trip_duration_minutes", "predicted_minutes"
    )


def duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual minutes for the last week's trips, using a model trained on earlier weeks."""
    return predict_durations(read_rides(spark, data_dir), cutoffs.LAST_WEEK_START)


def _with_features(trips: DataFrame) -> DataFrame:
    miles = geo.trip_mile_hundredths() / 100
    has_valid_coords = (
        geo.has_position_fix("pickup_latitude", "pickup_longitude")
        & geo.has_position_fix("dropoff_latitude", "dropoff_longitude")
        & (miles <= MAX_PLAUSIBLE_MILES)
    )
    log_miles = F.when(
        has_valid_coords,
        F.rint(F.log1p(miles) / _LENGTH_STEP) * _LENGTH_STEP - _TYPICAL_LENGTH,
    ).otherwise(0.0)
    weekend_offset = F.when(F.weekday("pickup_datetime") >= 5, 24).otherwise(0)
    features = trips.withColumns(
        {
            "hour_kind": F.hour("pickup_datetime") + weekend_offset,
            "is_airport_run": is_airport_zone("pickup_zone")
            | is_airport_zone("dropoff_zone"),
            "unlocated_within_borough": F.when(
                ~has_valid_coords, F.equal_null(*PAIR_COLUMNS)
            ),
            "length_1": log_miles,
        }
    )
    return features.selectExpr(
        "*",
        "length_1 * length_1 AS length_2",
        "length_1 * length_1 * length_1 AS length_3",
    )
