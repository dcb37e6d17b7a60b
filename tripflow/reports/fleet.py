"""Taxi activity by location and time, for fleet planning."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import clock
from tripflow.functions.exact import floor_div, sum_amounts, safe_divide, sum_or_zero
from tripflow.functions.geo import COORDINATE_COLUMNS, to_microdegrees
from tripflow.functions.labels import (
    CANCELLED,
    COMPLETED,
    most_frequent_label,
    is_airport_zone,
    is_completed,
    is_named_zone,
)
from tripflow.operators.ends import explode_trip_ends
from tripflow.operators.keyed import null_safe_join
from tripflow.operators.proximity import find_points_with_neighbour
from tripflow.operators.running import preceding_rows_window, cumulative_window
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides


def summarize_airport_traffic(rides: DataFrame) -> DataFrame:
    """Compute daily trips, passengers, revenue and the busiest hour per airport zone and direction.

    An airport zone has ``Airport`` in its name. A trip is counted at the time of its airport pickup or dropoff,
    and twice if both are at an airport. Ties for the busiest hour go to the earliest.
    """
    trip_ends = explode_trip_ends(
        rides.filter(is_completed()),
        ["zone", "datetime"],
        keep=["passenger_count", "fare_amount"],
    )
    group_keys = [
        F.col("zone").alias("airport_zone"),
        F.when(F.col("trip_end") == "pickup", "from_airport")
        .otherwise("to_airport")
        .alias("direction"),
        F.to_date("datetime").alias("service_date"),
    ]
    hourly_totals = (
        trip_ends.filter(is_airport_zone("zone") & F.isnotnull("datetime"))
        .groupBy(*group_keys, F.hour("datetime").alias("hour"))
        .agg(
            F.count("*").alias("trips"),
            *(F.sum(name).alias(name) for name in ("passenger_count", "fare_amount")),
        )
    )
    return hourly_totals.groupBy("airport_zone", "direction", "service_date").agg(
        F.sum("trips").alias("trips"),
        sum_or_zero("passenger_count").alias("passengers"),
        sum_amounts("fare_amount").alias("fare_total"),
        most_frequent_label("hour", "trips").alias("busiest_hour"),
    )


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic to and from every airport zone."""
    return summarize_airport_traffic(read_rides(spark, data_dir))


def build_weekly_scorecard(rides: DataFrame) -> DataFrame:
    """Rank companies by completed trips per week and pickup borough; ties share a rank.

    Weeks start on Monday and are based on pickup time. Revenue and market share cover completed trips; the
    cancellation rate is a share of completed plus cancelled trips.
    """
    booked_rides = rides.filter(F.col("trip_status").isin(COMPLETED, CANCELLED))
    company_stats = (
        booked_rides.dropna(subset=["pickup_datetime", "taxi_company"])
        .groupBy(
            clock.week_start("pickup_datetime").alias("week_start"),
            "pickup_borough",
            "taxi_company",
        )
        .agg(
            F.count_if(is_completed()).alias("completed_trips"),
            F.count_if(~is_completed()).alias("cancelled_trips"),
            safe_divide(F.count_if(~is_completed()), F.count("*")).alias(
                "cancellation_rate"
            ),
            sum_amounts(F.when(is_completed(), F.col("fare_amount"))).alias(
                "fare_total"
            ),
        )
    )
    market_window = Window.partitionBy("week_start", "pickup_borough")
    return company_stats.withColumns(
        {
            "market_share": safe_divide(
                "completed_trips", F.sum("completed_trips").over(market_window)
            ),
            "place": F.rank().over(market_window.orderBy(F.desc("completed_trips"))),
        }
    )


def company_weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's market share, cancellations and revenue per borough and week."""
    return build_weekly_scorecard(read_rides(spark, data_dir))


def compute_hourly_net_flow(rides: DataFrame) -> DataFrame:
    """Compute arrivals and departures per named zone and hour, with the running net flow since midnight.

    Pickups and dropoffs are counted at their own timestamps. A rising ``running_net`` means taxis are accumulating.
    """
    hourly_counts = (
        _get_named_zone_trip_ends(rides)
        .groupBy(
            F.col("zone").alias("zone_name"),
            clock.time_bucket_index("datetime", clock.HOUR).alias("hour"),
        )
        .agg(
            F.count_if("is_pickup").alias("departures"),
            F.count_if(~F.col("is_pickup")).alias("arrivals"),
        )
    )
    net_flows = hourly_counts.select(
        "zone_name",
        clock.time_bucket_start(F.col("hour"), clock.HOUR).alias("hour_start"),
        "departures",
        "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_arrivals"),
    )
    daily_window = cumulative_window(
        ["zone_name", F.to_date("hour_start")], "hour_start"
    )
    return net_flows.withColumn("running_net", F.sum("net_arrivals").over(daily_window))


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly surplus or shortage of taxis per zone."""
    return compute_hourly_net_flow(read_rides(spark, data_dir))


def find_concurrency_peaks(rides: DataFrame, slots_per_day: int = 24) -> DataFrame:
    """Find each company's daily peak of concurrent trips, measured at pickups, and when it first occurred.

    A trip is active from pickup (inclusive) to dropoff (exclusive), including across midnight.

    A sweep line processes pickups and dropoffs within each time slot. Only each slot's net change and local
    peak feed the company-level sweep, which limits skew by spreading a large company over as many tasks as
    it has slots. ``slots_per_day`` affects performance only, not the result.
    """
    if timedelta(days=1) // clock.MICROSECOND % slots_per_day:
        raise ValueError(f"a day cannot be cut into {slots_per_day} equal slots")
    valid_rides = rides.filter(
        is_completed() & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    )
    pickup_count = F.count_if(F.col("trip_end") == "pickup")
    events = (
        explode_trip_ends(valid_rides, ["datetime"], keep=["taxi_company"])
        .groupBy("taxi_company", "datetime")
        .agg(
            pickup_count.alias("trips"),
            (2 * pickup_count - F.count("*")).alias("change"),
        )
        .withColumn(
            "slot",
            clock.time_bucket_index("datetime", timedelta(days=1) / slots_per_day),
        )
        .withColumn(
            "level",
            F.sum("change").over(
                cumulative_window(["taxi_company", "slot"], "datetime")
            ),
        )
    )
    running_change_at_pickup = F.when(F.col("trips") > 0, F.col("level"))
    slot_stats = events.groupBy("taxi_company", "slot").agg(
        F.sum("trips").alias("trips"),
        F.sum("change").alias("change"),
        F.max(running_change_at_pickup).alias("rise"),
        most_frequent_label(
            F.when(F.col("trips") > 0, F.col("datetime")), "level"
        ).alias("peak_at"),
    )
    active_at_slot_start = F.zeroifnull(
        F.sum("change").over(preceding_rows_window(["taxi_company"], "slot"))
    )
    slot_peaks = slot_stats.withColumn(
        "peak_trips", active_at_slot_start + F.col("rise")
    ).filter(F.col("trips") > 0)
    return slot_peaks.groupBy(
        "taxi_company", F.to_date("peak_at").alias("pickup_date")
    ).agg(
        F.sum("trips").alias("trips"),
        F.max("peak_trips").alias("peak_trips"),
        most_frequent_label("peak_at", "peak_trips").alias("peak_at"),
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's daily peak of concurrent trips, a lower bound on its fleet size."""
    return find_concurrency_peaks(read_rides(spark, data_dir))


def compute_pickup_waits(
    rides: DataFrame, max_wait: timedelta = clock.HOUR
) -> DataFrame:
    """Count dropoffs followed by a same-company pickup within ``max_wait``, with the average wait, per named zone.

    Implements an as-of join with a window function. With slots of width ``max_wait``, a match is either in the
    dropoff's slot or the first pickup of the next, so each slot is scanned independently with that pickup added.
    """
    max_wait_micros = max_wait // clock.MICROSECOND
    partition_keys = ["taxi_company", "zone"]
    trip_ends = _get_named_zone_trip_ends(
        rides.dropna(subset="taxi_company")
    ).withColumn("time", clock.epoch_micros("datetime"))
    counts = trip_ends.groupBy(*partition_keys, "time").agg(
        F.count("*").alias("ends"), F.expr("count_if(NOT is_pickup) AS dropoffs")
    )
    # Both branches that read events need both counts, so they share one scan and one shuffle of the rides.
    events = counts.withColumn("has_pickup", F.col("ends") > F.col("dropoffs")).drop(
        "ends"
    )
    slot = floor_div(F.col("time"), max_wait_micros)
    next_slot_first_pickups = (
        events.filter("has_pickup")
        .groupBy(*partition_keys, (slot - 1).alias("slot"))
        .agg(
            F.min("time").alias("time"),
            F.lit(0).alias("dropoffs"),
            F.lit(True).alias("has_pickup"),
        )
    )
    lookahead_window = preceding_rows_window([*partition_keys, "slot"], F.desc("time"))
    wait_micros = F.min(F.when(F.col("has_pickup"), F.col("time"))).over(
        lookahead_window
    ) - F.col("time")
    waits = (
        events.withColumn("slot", slot)
        .unionByName(next_slot_first_pickups)
        .withColumn("wait", wait_micros)
    )

    matched_dropoffs = F.when(F.col("wait") <= max_wait_micros, F.col("dropoffs"))
    wait_minutes = F.col("wait") / (clock.MINUTE // clock.MICROSECOND)
    return (
        waits.filter(F.col("dropoffs") > 0)
        .groupBy(F.col("zone").alias("dropoff_zone"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            sum_or_zero(matched_dropoffs).alias("followed"),
            safe_divide(
                F.sum(matched_dropoffs * wait_minutes), F.sum(matched_dropoffs)
            ).alias("avg_wait_minutes"),
        )
    )


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wait from a dropoff to the same company's next pickup in that zone."""
    return compute_pickup_waits(read_rides(spark, data_dir))


def compute_pooling_potential(
    rides: DataFrame,
    max_time_gap: timedelta = 10 * clock.MINUTE,
    max_distance_microdegrees: int = 2_000,
) -> DataFrame:
    """Count trips with another ride close in pickup time, origin and destination, per pickup borough and date.

    Both limits are inclusive, and the distance limit applies per coordinate. A match must have a different
    ``ride_id`` but may be from any company or date. Each trip is counted once, however many matches it has.
    """
    valid_rides = rides.filter(is_completed()).dropna(
        subset=["pickup_datetime", *COORDINATE_COLUMNS]
    )
    group_keys = ["pickup_borough", "pickup_date"]
    points = valid_rides.groupBy(
        "ride_id",
        "pickup_borough",
        F.to_date("pickup_datetime").alias("pickup_date"),
        clock.epoch_micros("pickup_datetime").alias("time"),
        *(to_microdegrees(name).alias(name) for name in COORDINATE_COLUMNS),
    ).count()
    points = staged(points)
    tolerances = {
        "time": max_time_gap // clock.MICROSECOND,
        **dict.fromkeys(COORDINATE_COLUMNS, max_distance_microdegrees),
    }
    poolable_counts = (
        find_points_with_neighbour(points, "ride_id", tolerances)
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("poolable_trips"))
    )
    daily_counts = null_safe_join(
        points.groupBy(*group_keys).agg(F.sum("count").alias("trips")),
        poolable_counts,
        group_keys,
        "left",
    )
    return daily_counts.fillna(0, "poolable_trips").withColumn(
        "poolable_share", safe_divide("poolable_trips", "trips")
    )


def poolable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rides could have been pooled with another ride."""
    return compute_pooling_potential(read_rides(spark, data_dir))


def _get_named_zone_trip_ends(rides: DataFrame) -> DataFrame:
    trip_ends = explode_trip_ends(
        rides.filter(is_completed()), ["zone", "datetime"], keep=["taxi_company"]
    )
    named_zone_ends = trip_ends.filter(is_named_zone("zone") & F.isnotnull("datetime"))
    return named_zone_ends.withColumn("is_pickup", F.col("trip_end") == "pickup")
