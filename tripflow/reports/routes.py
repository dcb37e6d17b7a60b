"""Origin-destination reports on completed trips, between boroughs, zones and grid cells."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import geo
from tripflow.functions.exact import (
    to_hundredths,
    sum_amounts,
    safe_divide,
    sum_or_zero,
)
from tripflow.functions.labels import is_completed, is_named_zone
from tripflow.functions.tariff import MIN_BILLABLE_MINUTES, is_peak
from tripflow.operators import summary
from tripflow.operators.keyed import get_max_row_per_key, null_safe_join
from tripflow.operators.running import median, with_value_ranks
from tripflow.sources.schemas import PAIR_COLUMNS, ROUTE_COLUMNS
from tripflow.sources.tables import read_rides


def get_top_routes(rides: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the busiest borough pairs directly from rides, without using a stored summary.

    ``created_at`` comes from the pair's latest trip.
    """
    latest_created_at = F.max("created_at").alias("created_at")
    pairs = (
        rides.filter(is_completed())
        .groupBy(*PAIR_COLUMNS)
        .agg(*summary.measure_totals(), latest_created_at)
    )
    return summary.rank_busiest_pairs(
        pairs.select("*", F.col("trips").alias("total_trips"), *summary.averages()),
        top_n,
    )


def top_routes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five busiest borough pairs with their average distance and fare."""
    return get_top_routes(read_rides(spark, data_dir))


def build_matrix_with_margins(rides: DataFrame) -> DataFrame:
    """Aggregate trip counts, company counts and averages per pair, per origin, per destination and overall.

    Margins are rolled up from totals per pair and company to avoid scanning the rides once per level.
    """
    totals = (
        rides.filter(is_completed())
        .groupBy(*PAIR_COLUMNS, "taxi_company")
        .agg(*summary.measure_totals())
    )
    agg_exprs = [
        *summary.sum_additive_columns(),
        F.count_distinct("taxi_company").alias("companies"),
    ]
    level = F.element_at(
        F.lit(["pair", "pickup", "dropoff"]), F.grouping_id().cast("int") + 1
    )
    grouping_sets = [list(PAIR_COLUMNS), ["pickup_borough"], ["dropoff_borough"]]
    margins = totals.groupingSets(grouping_sets, *PAIR_COLUMNS).agg(
        level.alias("rollup_level"), *agg_exprs
    )
    # Unlike a grouping set, a global aggregate returns a row even when the input is empty.
    grand_total = totals.agg(F.lit("total").alias("rollup_level"), *agg_exprs)
    return margins.unionByName(grand_total, allowMissingColumns=True).select(
        "rollup_level",
        *PAIR_COLUMNS,
        F.zeroifnull("trips").alias("total_trips"),
        "companies",
        *summary.averages(),
    )


def od_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the borough origin-destination matrix with subtotals and a grand total."""
    return build_matrix_with_margins(read_rides(spark, data_dir))


def get_top_companies_per_route(rides: DataFrame) -> DataFrame:
    """Return the top two companies by trip count for each zone-to-zone route, breaking ties by ascending name.

    Trips without a company are excluded. The runner-up is null if only one company serves the route.
    """
    counts = (
        _filter_completed_with_company(rides)
        .groupBy(*ROUTE_COLUMNS, "taxi_company")
        .count()
    )
    company_rank = F.row_number().over(
        Window.partitionBy(*ROUTE_COLUMNS).orderBy(F.desc("count"), "taxi_company")
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(F.when(F.col("place") == rank, F.col(column)))

    return (
        counts.withColumn("place", company_rank)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("count").alias("trips"),
            F.count("*").alias("companies"),
            get_value_at_rank(1, "taxi_company").alias("leader"),
            get_value_at_rank(1, "count").alias("leader_trips"),
            safe_divide(get_value_at_rank(1, "count"), F.sum("count")).alias(
                "leader_share"
            ),
            get_value_at_rank(2, "taxi_company").alias("runner_up"),
            get_value_at_rank(2, "count").alias("runner_up_trips"),
        )
    )


def route_company_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top two companies by trip count for each route."""
    return get_top_companies_per_route(read_rides(spark, data_dir))


def get_latest_company_per_route(rides: DataFrame) -> DataFrame:
    """Return the company and fare of the most recently ingested trip on each zone-to-zone route.

    All columns come from the same row. Ties on ``created_at`` are broken by ride ID, company and fare.
    """
    latest = get_max_row_per_key(
        _filter_completed_with_company(rides),
        ROUTE_COLUMNS,
        ["created_at", "ride_id", "taxi_company", "fare_amount"],
    )
    return latest.select(
        *ROUTE_COLUMNS, "ride_id", "taxi_company", "fare_amount", "created_at"
    )


def latest_company_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest recorded company and fare for each route."""
    return get_latest_company_per_route(read_rides(spark, data_dir))


def get_top_destinations(rides: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent destinations from each named pickup zone, with their share of its trips.

    A destination is a dropoff borough and zone, named or not. Ties are broken by borough, then zone, nulls last.
    """
    destination_columns = ["dropoff_borough", "dropoff_zone"]
    named_zone_trips = rides.filter(is_completed() & is_named_zone("pickup_zone"))
    routes = named_zone_trips.groupBy("pickup_zone", *destination_columns).agg(
        F.count("*").alias("trips")
    )
    rank_window = Window.partitionBy("pickup_zone").orderBy(
        F.desc("trips"), *map(F.asc_nulls_last, destination_columns)
    )
    top_routes = routes.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n
    )
    departures = routes.groupBy("pickup_zone").agg(F.sum("trips").alias("departures"))
    return null_safe_join(top_routes, departures, ["pickup_zone"]).select(
        "pickup_zone",
        "place",
        *destination_columns,
        "trips",
        safe_divide("trips", "departures").alias("trip_share"),
    )


def top_destinations_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most frequent destinations from each named pickup zone."""
    return get_top_destinations(read_rides(spark, data_dir))


def compare_peak_and_off_peak(rides: DataFrame) -> DataFrame:
    """Compare peak and off-peak trip counts, speed and exact median duration per borough pair.

    The pickup hour determines the period, regardless of the rate charged. Speed is total miles divided by total
    hours. Trips below the minimum billable distance or duration are excluded. A ``speed_ratio`` below 1 means
    that peak trips are slower.
    """
    valid_trips = rides.filter(
        is_completed()
        & F.isnotnull("pickup_datetime")
        & (F.col("trip_distance") >= geo.MIN_TRIP_MILES)
        & (F.col("trip_duration_minutes") >= MIN_BILLABLE_MINUTES)
    )
    histogram = valid_trips.groupBy(
        *PAIR_COLUMNS,
        is_peak("pickup_datetime").alias("is_peak"),
        F.col("trip_duration_minutes").alias("value"),
    ).agg(
        F.count("*").alias("rows"),
        F.sum(to_hundredths("trip_distance")).alias("hundredths"),
    )
    total_hours = F.sum(F.col("value") * F.col("rows")) / 60
    period_metrics = (
        with_value_ranks(histogram, [*PAIR_COLUMNS, "is_peak"], block_width=None)
        .groupBy(*PAIR_COLUMNS, "is_peak")
        .agg(
            F.sum("rows").alias("trips"),
            (F.sum("hundredths") / 100 / total_hours).alias("mph"),
            median().alias("median"),
        )
    )
    periods = {"peak": F.col("is_peak"), "offpeak": ~F.col("is_peak")}
    pairs = period_metrics.groupBy(*PAIR_COLUMNS).agg(
        *(
            sum_or_zero(F.when(in_period, F.col("trips"))).alias(f"{name}_trips")
            for name, in_period in periods.items()
        ),
        *(
            F.max(F.when(in_period, F.col("mph"))).alias(f"{name}_mph")
            for name, in_period in periods.items()
        ),
        *(
            F.max(F.when(in_period, F.col("median"))).alias(f"{name}_median_minutes")
            for name, in_period in periods.items()
        ),
    )
    return pairs.withColumn("speed_ratio", safe_divide("peak_mph", "offpeak_mph"))


def route_peak_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak versus off-peak speed and travel time for each borough pair."""
    return compare_peak_and_off_peak(read_rides(spark, data_dir))


def compute_rolling_week_metrics(rides: DataFrame) -> DataFrame:
    """Compute each pair's rolling seven-day trip count, average fare and week-over-week trip ratio.

    Windows span calendar days, so a day without trips still counts towards the window but has no output row.
    """
    dated_trips = rides.filter(is_completed() & F.isnotnull("pickup_datetime"))
    daily_totals = dated_trips.groupBy(
        *PAIR_COLUMNS, F.to_date("pickup_datetime").alias("pickup_date")
    ).agg(
        F.count("*").alias("trips"),
        F.sum("fare_amount").alias("fares"),
        F.count("fare_amount").alias("n_fare"),
    )
    date_window = Window.partitionBy(*PAIR_COLUMNS).orderBy("day_no")
    week_window = date_window.rangeBetween(-6, 0)
    prior_week_window = date_window.rangeBetween(-13, -7)
    rolling_metrics = daily_totals.withColumn(
        "day_no", F.unix_date("pickup_date")
    ).select(
        *PAIR_COLUMNS,
        "pickup_date",
        "trips",
        F.sum("trips").over(week_window).alias("week_trips"),
        safe_divide(
            F.sum("fares").over(week_window), F.sum("n_fare").over(week_window)
        ).alias("week_avg_fare"),
        F.zeroifnull(F.sum("trips").over(prior_week_window)).alias("prior_week_trips"),
    )
    return rolling_metrics.withColumn(
        "week_ratio", safe_divide("week_trips", "prior_week_trips")
    )


def route_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each borough pair's rolling seven-day metrics versus the prior week."""
    return compute_rolling_week_metrics(read_rides(spark, data_dir))


def aggregate_cell_flows(
    rides: DataFrame, cell_size: int = geo.DISTRICT_CELL_SIZE
) -> DataFrame:
    """Aggregate trip count, mean duration and total fares between grid cells, with each flow's reverse trip count.

    Both directions between two cells are aggregated in one row, which requires one shuffle and no self-join.
    """
    geolocated_trips = rides.filter(is_completed()).dropna(
        subset=list(geo.COORDINATE_COLUMNS)
    )
    trips = geolocated_trips.select(
        *geo.flow_cells(cell_size), "trip_duration_minutes", "fare_amount"
    )
    reverse_columns = dict(
        zip(geo.FLOW_COLUMNS, geo.FLOW_COLUMNS[2:] + geo.FLOW_COLUMNS[:2])
    )
    is_outward = F.expr("(pickup_y, pickup_x) <= (dropoff_y, dropoff_x)")
    canonical_keys = {
        name: F.when(is_outward, F.col(name)).otherwise(F.col(reverse_columns[name]))
        for name in geo.FLOW_COLUMNS
    }

    def aggregate_direction(condition: Column) -> Column:
        return F.struct(
            F.count_if(condition).alias("trips"),
            F.avg(F.when(condition, F.col("trip_duration_minutes"))).alias(
                "avg_minutes"
            ),
            sum_amounts(F.when(condition, F.col("fare_amount"))).alias("fare_total"),
        )

    cell_pairs = (
        trips.withColumns({**canonical_keys, "is_outward": is_outward})
        .groupBy(*geo.FLOW_COLUMNS)
        .agg(
            aggregate_direction(F.col("is_outward")).alias("out"),
            aggregate_direction(~F.col("is_outward")).alias("back"),
        )
    )
    is_same_cell = (F.col("pickup_y") == F.col("dropoff_y")) & (
        F.col("pickup_x") == F.col("dropoff_x")
    )
    return_trips = F.when(is_same_cell, F.col("out.trips")).otherwise(
        F.col("back.trips")
    )
    stack_expr = F.stack(
        F.lit(2),
        *geo.FLOW_COLUMNS,
        "out",
        return_trips,
        *reverse_columns.values(),
        "back",
        "out.trips",
    )
    flows = cell_pairs.select(
        stack_expr.alias(*geo.FLOW_COLUMNS, "flow", "return_trips")
    )
    return flows.select(*geo.FLOW_COLUMNS, "flow.*", "return_trips").filter(
        F.col("trips") > 0
    )


def grid_cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a fine-grained origin-destination matrix based only on coordinates."""
    return aggregate_cell_flows(read_rides(spark, data_dir))


def _filter_completed_with_company(rides: DataFrame) -> DataFrame:
    return rides.filter(is_completed() & F.isnotnull("taxi_company"))
