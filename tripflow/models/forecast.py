"""Forecast hourly pickups per borough from historical weekly seasonality.

Counts per borough and hour of the week are noisy, so each is shrunk towards a more stable prior: the citywide
rate for that hour of the week times the borough's share. The citywide rate is in turn shrunk towards the
citywide rate for that hour of the day.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.functions import clock
from tripflow.functions.exact import safe_divide
from tripflow.functions.labels import is_completed
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides, read_table

WEEK = timedelta(weeks=1)

# Prior strength, as an equivalent number of observed pickups.
_PRIOR_PICKUPS = 30
# Half-life of the exponential decay applied to day weights.
_HALF_LIFE_DAYS = 56
# Days below this share of a typical day's pickups probably consist of misdated rides.
_CREDIBLE_SHARE = 0.25


def forecast_week(rides: DataFrame, boroughs: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual pickups per borough and hour for the week from ``start``, which must be midnight.

    The forecast uses all earlier pickups. Day weights decay with age and are near zero for days with very few
    pickups, such as those caused by timestamps with the wrong year.
    """
    borough_names = boroughs.select("borough")
    pickup_time = F.col("pickup_datetime")
    completed = rides.filter(
        is_completed() & (pickup_time < clock.timestamp_literal(start + WEEK))
    )
    counts = staged(
        completed.groupBy(
            F.col("pickup_borough").alias("borough"),
            clock.time_bucket_index(pickup_time, clock.HOUR).alias("slot"),
        )
        .count()
        .join(borough_names, "borough", "left_semi")
        .select(
            "borough",
            clock.time_bucket_start(F.col("slot"), clock.HOUR).alias("hour_start"),
            "count",
        )
    )
    seasonal_keys = {"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")}
    history = counts.filter(
        F.col("hour_start") < clock.timestamp_literal(start)
    ).withColumn("day", F.to_date("hour_start"))
    weights = staged(_compute_day_weights(history, start))
    weighted = history.join(weights, "day").withColumns(seasonal_keys)
    observed = weighted.groupBy("borough", *seasonal_keys).agg(
        F.sum(F.col("count") * F.col("weight")).alias("seen")
    )
    exposure = weights.groupBy(F.weekday("day").alias("weekday")).agg(
        F.sum("weight").alias("days")
    )
    total_observed, total_exposure = weights.agg(
        F.sum(F.col("pickups") * F.col("weight")), F.sum("weight")
    ).first()

    offsets = borough_names.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(WEEK // clock.HOUR - 1)))
    )
    hours = offsets.withColumn(
        "hour_start", F.timestamp_add("HOUR", "offset", clock.timestamp_literal(start))
    )
    grid = (
        hours.withColumns(seasonal_keys)
        .join(observed, ["borough", *seasonal_keys], "left")
        .join(exposure, "weekday", "left")
        .join(counts, ["borough", "hour_start"], "left")
        .fillna(0, ["seen", "days", "count"])
    )

    def sum_observed(*keys: str) -> Column:
        return F.sum("seen").over(Window.partitionBy(*keys))

    city_rate = _posterior_mean_rate(
        sum_observed(*seasonal_keys),
        guess=safe_divide(sum_observed("hour"), F.lit(total_exposure)),
    )
    with_prior = grid.withColumn(
        "guess", city_rate * safe_divide(sum_observed("borough"), F.lit(total_observed))
    )
    forecast = F.zeroifnull(_posterior_mean_rate(F.col("seen"), F.col("guess"))).alias(
        "forecast_pickups"
    )
    return with_prior.select(
        "borough", "hour_start", F.col("count").alias("actual_pickups"), forecast
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per borough for the last week."""
    boroughs = read_table(spark, data_dir, "boroughs")
    return forecast_week(read_rides(spark, data_dir), boroughs, cutoffs.LAST_WEEK_START)


def _compute_day_weights(history: DataFrame, start: datetime) -> DataFrame:
    """Compute ``pickups`` and ``weight`` per ``day``. Typical volume is the pickup-weighted mean of daily counts."""
    daily = history.groupBy("day").agg(F.sum("count").alias("pickups"))
    typical_volume = daily.agg(F.sum(F.pow("pickups", 2)) / F.sum("pickups")).scalar()
    credibility = F.pow(
        F.least(F.col("pickups") / typical_volume / _CREDIBLE_SHARE, F.lit(1)), 2
    )
    half_lives = F.date_diff(F.lit(start.date()), "day") / _HALF_LIFE_DAYS
    return daily.withColumn("weight", credibility * F.pow(0.5, half_lives))


def _posterior_mean_rate(observed: Column, guess: Column) -> Column:
    """Return the gamma-Poisson posterior mean for ``observed`` pickups over ``days``, with prior mean ``guess``."""
    return (
        guess * (observed + _PRIOR_PICKUPS) / (guess * F.col("days") + _PRIOR_PICKUPS)
    )
