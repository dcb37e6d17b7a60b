"""Rate class, distance and fare audits, and revenue breakdowns."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import tariff
from tripflow.functions.exact import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    from_hundredths,
    to_hundredths,
    sum_amounts,
    trunc_div,
    safe_divide,
    round_div,
    sum_or_zero,
)
from tripflow.functions.geo import (
    COORDINATE_COLUMNS,
    MIN_TRIP_MILES,
    trip_mile_hundredths,
)
from tripflow.functions.labels import is_completed
from tripflow.operators.keyed import broadcast_if_small, null_safe_join
from tripflow.operators.running import percentile, with_value_ranks
from tripflow.sources.schemas import PAIR_COLUMNS
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides, read_table


def build_rate_class_crosstab(rides: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue by charged rate class and the class expected from zones and pickup hour."""
    expected_rate_type = tariff.rate_class(
        "pickup_datetime", "pickup_zone", "dropoff_zone"
    ).alias("expected_rate_type")
    crosstab = rides.groupBy("rate_type", expected_rate_type).agg(
        F.count("*").alias("row_count"), sum_amounts("fare_amount").alias("fare_total")
    )
    return crosstab.withColumn(
        "agrees",
        F.coalesce(F.col("rate_type") == F.col("expected_rate_type"), F.lit(False)),
    )


def rate_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged and expected rate classes across all raw rides."""
    return build_rate_class_crosstab(read_rides(spark, data_dir))


def summarize_distance_excess(rides: DataFrame) -> DataFrame:
    """Count each company's completed trips reported as longer or shorter than their street-grid distance.

    The grid distance is the distance billed when meter uploads are priced. ``excess_miles`` is the total
    reported distance above it, summed over the longer trips.
    """
    valid_rides = rides.filter(is_completed()).dropna(
        subset=["trip_distance", *COORDINATE_COLUMNS]
    )
    distance_diffs = valid_rides.select(
        "taxi_company",
        (to_hundredths("trip_distance") - trip_mile_hundredths()).alias("excess"),
    )
    excess = F.col("excess")
    company_stats = distance_diffs.groupBy("taxi_company").agg(
        F.count("*").alias("trips"),
        F.count_if(excess > 0).alias("longer_trips"),
        F.count_if(excess < 0).alias("shorter_trips"),
        from_hundredths(sum_or_zero(F.when(excess > 0, excess))).alias("excess_miles"),
    )
    return company_stats.withColumn(
        "longer_share", safe_divide("longer_trips", "trips")
    )


def distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's reported distances with the grid distance from pickup to dropoff."""
    return summarize_distance_excess(read_rides(spark, data_dir))


def summarize_implausible_durations(rides: DataFrame) -> DataFrame:
    """Count each company's completed trips whose duration is implausible for their distance.

    Duration is billed, so ``excess_minutes``, the time beyond the slowest plausible pace, is an overcharge.
    """

    def minutes_at_pace(pace: Decimal) -> Column:
        return tariff.billable_minutes(
            trunc_div(to_hundredths("trip_distance") * int(pace * 100), 100 * 100)
        )

    minutes = F.col("trip_duration_minutes")
    valid_rides = rides.filter(
        is_completed()
        & (F.col("trip_distance") >= MIN_TRIP_MILES)
        & minutes.isNotNull()
    )
    excess = minutes.cast("long") - minutes_at_pace(tariff.SLOWEST_PACE)
    company_stats = valid_rides.groupBy("taxi_company").agg(
        F.count("*").alias("trips"),
        F.count_if(minutes < minutes_at_pace(tariff.FASTEST_PACE)).alias(
            "too_fast_trips"
        ),
        F.count_if(excess > 0).alias("too_slow_trips"),
        sum_or_zero(F.when(excess > 0, excess)).alias("excess_minutes"),
    )
    return company_stats.withColumn(
        "implausible_share",
        safe_divide(F.col("too_fast_trips") + F.col("too_slow_trips"), "trips"),
    )


def duration_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per company, durations that are too short or too long for the distance driven."""
    return summarize_implausible_durations(read_rides(spark, data_dir))


def find_fares_outside_band(rides: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Find completed rides charged below the tariff with no tip, or above it with the maximum typical tip.

    ``finding`` is ``under`` or ``over``, and ``gap`` is the fare minus the violated bound.
    """
    metered = F.col("metered")
    rides_with_bounds = _with_metered_amount(rides, rate_card).select(
        *("ride_id", "created_at", "taxi_company", "rate_type", "fare_amount"),
        tariff.charged_fare(metered, Decimal(0)).alias("lowest_fare"),
        tariff.charged_fare(metered, tariff.MAX_TYPICAL_TIP_RATE).alias("highest_fare"),
    )
    fare = F.col("fare_amount")
    min_fare = F.col("lowest_fare")
    max_fare = F.col("highest_fare")
    is_undercharged = fare < min_fare
    return rides_with_bounds.filter(is_undercharged | (fare > max_fare)).withColumns(
        {
            "finding": F.when(is_undercharged, "under").otherwise("over"),
            "gap": (fare - F.when(is_undercharged, min_fare).otherwise(max_fare)).cast(
                AMOUNT_TYPE
            ),
        }
    )


def fare_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rides whose fare is inconsistent with the rate card for any typical tip."""
    return find_fares_outside_band(
        read_rides(spark, data_dir), read_table(spark, data_dir, "rate_card")
    )


def compute_tip_distribution(rides: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compute untipped trip counts and implied tip percentiles, in whole percent, per payment method.

    Rides do not record tips, so the tip is derived as the fare minus tax and the metered amount. A negative
    tip means the trip was undercharged.
    """
    priced_rides = _with_metered_amount(rides, rate_card).filter(F.col("metered") > 0)
    fare_without_tip = F.col("metered") * F.lit(1 + tariff.TAX_RATE)
    tip_percent = (round_div(F.col("fare_amount") * 100, fare_without_tip) - 100).alias(
        "value"
    )
    histogram = priced_rides.groupBy("payment_method", tip_percent).agg(
        F.count("*").alias("rows")
    )
    by_payment_method = with_value_ranks(
        histogram, ["payment_method"], block_width=1000
    ).groupBy("payment_method")
    return by_payment_method.agg(
        F.sum("rows").alias("trips"),
        sum_or_zero(F.when(F.col("value") < 0, F.col("rows"))).alias(
            "undercharged_trips"
        ),
        sum_or_zero(F.when(F.col("value") == 0, F.col("rows"))).alias("untipped_trips"),
        *(percentile(p).alias(f"p{p}_tip_percent") for p in (25, 50, 75)),
    )


def implied_tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tip distribution per payment method, derived from fares."""
    return compute_tip_distribution(
        read_rides(spark, data_dir), read_table(spark, data_dir, "rate_card")
    )


def compute_revenue_breakdown(rides: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Split each company's daily revenue into metered fare, tax and implied tips (the remainder).

    Only trips that the rate card can price are included. Metered fare and tax are rounded per day, not per
    trip, and ``implied_tips`` is negative when a company charges less than the tariff.
    """
    group_keys = [
        F.col("taxi_company"),
        F.to_date("pickup_datetime").alias("pickup_date"),
    ]
    usage = _aggregate_usage(rides.dropna(subset="fare_amount"), group_keys).join(
        broadcast_if_small(rate_card), "rate_type"
    )
    daily_totals = usage.groupBy("taxi_company", "pickup_date").agg(
        F.sum("trips").alias("trips"),
        sum_amounts("charged").alias("charged"),
        F.round(F.sum(_usage_price()), 2).cast(TOTAL_TYPE).alias("metered"),
    )
    totals_with_tax = daily_totals.withColumn(
        "tax", tariff.included_tax("charged").cast(TOTAL_TYPE)
    )
    return totals_with_tax.withColumn(
        "implied_tips",
        (F.col("charged") - F.col("metered") - F.col("tax")).cast(TOTAL_TYPE),
    )


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per company, split into metered fare, tax and implied tips."""
    return compute_revenue_breakdown(
        read_rides(spark, data_dir), read_table(spark, data_dir, "rate_card")
    )


def compute_special_rate_uplift(rides: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compute the revenue uplift of peak and airport rates over standard rates, per pickup borough and hour."""
    special_rate_rides = rides.filter(
        F.col("rate_type").isin(tariff.PEAK, tariff.AIRPORT)
    )
    usage = _aggregate_usage(
        special_rate_rides,
        [F.col("pickup_borough"), F.hour("pickup_datetime").alias("pickup_hour")],
    )
    scenarios = usage.withColumn(
        "priced_as", F.explode(F.array("rate_type", F.lit(tariff.STANDARD)))
    )
    scenarios_with_rates = scenarios.join(
        broadcast_if_small(rate_card).withColumnRenamed("rate_type", "priced_as"),
        "priced_as",
    )
    amount = F.round(_usage_price(), 2)
    is_standard_rate = F.col("priced_as") == tariff.STANDARD
    totals = scenarios_with_rates.groupBy(
        "pickup_borough", "pickup_hour", "rate_type", "trips"
    ).agg(
        sum_amounts(F.when(~is_standard_rate, amount)).alias("at_own_rates"),
        sum_amounts(F.when(is_standard_rate, amount)).alias("at_standard_rates"),
    )
    return totals.withColumn(
        "uplift", (F.col("at_own_rates") - F.col("at_standard_rates")).cast(TOTAL_TYPE)
    )


def rate_class_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice peak and airport rides at standard rates and report the difference."""
    return compute_special_rate_uplift(
        read_rides(spark, data_dir), read_table(spark, data_dir, "rate_card")
    )


def find_fare_outliers(
    rides: DataFrame, iqr_multiplier: int = 3, min_group_size: int = 10
) -> DataFrame:
    """Find completed rides with fares over ``iqr_multiplier`` IQRs outside their pair and rate class quartiles.

    Quartiles are exact and computed from a fare histogram. Groups smaller than ``min_group_size`` are skipped.
    """
    group_keys = [*PAIR_COLUMNS, "rate_type"]
    rides_with_fare = rides.filter(is_completed() & F.isnotnull("fare_amount"))
    histogram = rides_with_fare.groupBy(
        *group_keys, F.col("fare_amount").alias("value")
    ).agg(F.count("*").alias("rows"))
    quartiles = (
        with_value_ranks(histogram, group_keys, block_width=100)
        .filter(F.col("rows_in_all") >= min_group_size)
        .groupBy(*group_keys)
        .agg(
            percentile(25).alias("lower_quartile"),
            percentile(75).alias("upper_quartile"),
        )
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = (q3 - q1) * iqr_multiplier
    bounds = staged(
        quartiles.withColumns({"lowest": q1 - margin, "highest": q3 + margin})
    )
    return (
        null_safe_join(rides_with_fare, broadcast_if_small(bounds), group_keys)
        .filter(~F.col("fare_amount").between(F.col("lowest"), F.col("highest")))
        .select("ride_id", "created_at", *group_keys, "fare_amount", q1, q3)
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fare outliers that distort the average for their borough pair and rate class."""
    return find_fare_outliers(read_rides(spark, data_dir))


def _with_metered_amount(rides: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Return completed rides with non-null measures and a known rate class, adding the price before tip and tax."""
    valid_rides = rides.filter(is_completed()).dropna(
        subset=["trip_distance", "trip_duration_minutes", "fare_amount"]
    )
    metered = tariff.metered_amount(
        from_hundredths(to_hundredths("trip_distance"), AMOUNT_TYPE),
        "trip_duration_minutes",
    )
    return valid_rides.join(broadcast_if_small(rate_card), "rate_type").withColumn(
        "metered", metered
    )


def _aggregate_usage(rides: DataFrame, group_keys: list[Column]) -> DataFrame:
    """Sum miles and minutes per group and rate type, so that the tariff is applied to totals only."""
    valid_rides = rides.filter(is_completed()).dropna(
        subset=["pickup_datetime", "trip_distance", "trip_duration_minutes"]
    )
    return valid_rides.groupBy(*group_keys, "rate_type").agg(
        F.count("*").alias("trips"),
        from_hundredths(F.sum(to_hundredths("trip_distance"))).alias("miles"),
        F.sum("trip_duration_minutes").alias("minutes"),
        F.sum("fare_amount").alias("charged"),
    )


def _usage_price() -> Column:
    return tariff.metered_amount("miles", "minutes", F.col("trips"))
