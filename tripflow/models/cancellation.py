"""Predict booking cancellations with logistic regression on features available at booking time."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.functions.clock import timestamp_literal
from tripflow.functions.labels import (
    CANCELLED,
    COMPLETED,
    is_airport_zone,
    is_named_zone,
)
from tripflow.models.additive import AdditiveModel, fit_additive
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides

_CATEGORIES = (
    "taxi_company",
    "payment_method",
    "pickup_borough",
    "pickup_kind",
    "part_of_day",
)
# The ridge penalty is equivalent to a normal prior on each coefficient with this standard deviation, in log odds.
_PRIOR_STDDEV = 0.4


def train_cancellation_model(bookings: DataFrame) -> AdditiveModel | None:
    """Fit the model on bookings with a boolean ``cancelled`` column. Return None if the input is empty."""
    label = F.col("cancelled").cast("double").alias("label")
    train_df = staged(_with_features(bookings).groupBy(*_CATEGORIES, label).count())
    num_bookings = train_df.agg(F.sum("count")).first()[0]
    if num_bookings is None:
        return None
    reg_param = 1 / (_PRIOR_STDDEV**2 * num_bookings)
    estimator = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        tol=1e-5,
    )
    return fit_additive(train_df, _CATEGORIES, (), estimator)


def with_cancel_probability(
    bookings: DataFrame, model: AdditiveModel | None
) -> DataFrame:
    probability = (
        F.lit(None).cast("double") if model is None else 1 / (1 + F.exp(-model.score()))
    )
    return _with_features(bookings).select(
        *bookings.columns, probability.alias("cancel_probability")
    )


def predict_cancellations(rides: DataFrame, holdout_start: datetime) -> DataFrame:
    """Train on bookings with a pickup time before ``holdout_start`` and score the rest."""
    status = F.col("trip_status")
    bookings = rides.filter(status.isin(COMPLETED, CANCELLED)).withColumn(
        "cancelled", status == CANCELLED
    )
    is_holdout = F.col("pickup_datetime") >= timestamp_literal(holdout_start)
    scored = with_cancel_probability(
        bookings.filter(is_holdout),
        train_cancellation_model(bookings.filter(~is_holdout)),
    )
    return scored.select(
        "ride_id", "pickup_datetime", "cancelled", "cancel_probability"
    )


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation probabilities for the last week's bookings with a model trained on earlier weeks."""
    return predict_cancellations(read_rides(spark, data_dir), cutoffs.LAST_WEEK_START)


def _with_features(bookings: DataFrame) -> DataFrame:
    zone = F.col("pickup_zone")
    zone_type = (
        F.when(is_airport_zone(zone), "airport")
        .when(is_named_zone(zone), "hotspot")
        .otherwise("street")
    )
    return bookings.withColumns(
        {
            "pickup_kind": zone_type,
            "part_of_day": F.floor(F.hour("pickup_datetime") / 5),
        }
    )
