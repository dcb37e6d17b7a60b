"""Reports on incremental runs: run history, merge previews and simulated data loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import clock
from tripflow.functions.exact import (
    AMOUNT_TYPE,
    floor_div,
    from_hundredths,
    to_hundredths,
    safe_divide,
    round_div,
    sum_or_zero,
)
from tripflow.functions.labels import is_completed
from tripflow.operators.batches import (
    filter_created_between,
    is_after_watermark,
    get_latest_created_at,
)
from tripflow.operators.keyed import (
    broadcast_if_small,
    get_max_row_per_key,
    null_safe_join,
)
from tripflow.operators.repeats import get_latest_rows, find_duplicate_candidates
from tripflow.operators.running import (
    percentile,
    preceding_rows_window,
    with_value_ranks,
    with_running_sums,
)
from tripflow.operators.summary import compare_revenue, aggregate_pair_revenue
from tripflow.sources.schemas import PAIR_COLUMNS
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides, read_table

LAGS_IN_MINUTES = (0, 1, 10, 60, 180, 1440)

# Cumulative aggregates over runs are partitioned by week, so only one row per week needs a global sort.
_RUNS_PER_WEEK = 7 * 24 * clock.HOUR // clock.RUN_INTERVAL


def build_processing_summary(
    rides: DataFrame, stored_summaries: DataFrame
) -> DataFrame:
    """Summarise the run after ``stored_summaries`` in one row: watermarks and row, trip and pair counts."""
    watermark = get_latest_created_at(stored_summaries)
    is_new = is_after_watermark(watermark)
    ride_counts = rides.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_new).alias("new_rows"),
        F.count_if(is_new & is_completed()).alias("new_completed_trips"),
        F.max("created_at").alias("latest"),
    )
    pairs = null_safe_join(
        ride_counts,
        stored_summaries.select(
            *PAIR_COLUMNS, F.lit(True).alias("is_stored")
        ).distinct(),
        PAIR_COLUMNS,
        "full",
    )
    has_trips = F.col("new_completed_trips") > 0
    return pairs.agg(
        clock.timestamp_literal(watermark).alias("old_mark"),
        F.greatest(F.max("latest"), clock.timestamp_literal(watermark)).alias(
            "new_mark"
        ),
        *(
            sum_or_zero(name).alias(name)
            for name in ("raw_rows", "new_rows", "new_completed_trips")
        ),
        F.count_if(F.col("is_stored") & has_trips).alias("updated_pairs"),
        F.count_if(F.col("is_stored") | has_trips).alias("final_pairs"),
    )


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the processing summary of the next incremental run."""
    return build_processing_summary(
        read_rides(spark, data_dir), read_table(spark, data_dir, "stored_summaries")
    )


def preview_merge(rides: DataFrame, stored_summaries: DataFrame) -> DataFrame:
    """Return the next run's merge action (updated, inserted or kept) and trip counts for each borough pair.

    ``stored_trips`` comes from the pair's latest stored row, with ties broken by the highest total. To preview a
    ``SummaryJob``, pass its unprocessed rides and its summary to avoid reading files it has already processed.
    """
    latest_summaries = get_max_row_per_key(
        stored_summaries, PAIR_COLUMNS, ["created_at", "total_trips"]
    )
    new_counts = (
        filter_created_between(rides, get_latest_created_at(stored_summaries), None)
        .filter(is_completed())
        .groupBy(*PAIR_COLUMNS)
        .count()
    )
    action = (
        F.when(F.isnull("count"), "kept")
        .when(F.isnull("total_trips"), "inserted")
        .otherwise("updated")
    )
    stored_trips = F.zeroifnull("total_trips")
    new_trips = F.zeroifnull("count")
    return null_safe_join(latest_summaries, new_counts, PAIR_COLUMNS, "full").select(
        *PAIR_COLUMNS,
        action.alias("merge_action"),
        stored_trips.alias("stored_trips"),
        new_trips.alias("new_trips"),
        (stored_trips + new_trips).alias("total_trips"),
    )


def merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which borough pairs the next run will update, insert or leave unchanged."""
    return preview_merge(
        read_rides(spark, data_dir), read_table(spark, data_dir, "stored_summaries")
    )


def build_summary_history(stored_summaries: DataFrame) -> DataFrame:
    """Build validity intervals for each pair's stored versions, exposing conflicting and decreasing totals.

    Rows that share a ``created_at`` form one version with their maximum ``total_trips``. ``distinct_totals``
    above 1 indicates overlapping runs; a negative ``trips_added`` indicates lost trips.

    The lead/lag window is partitioned by day; only each day's boundary values are compared across days.
    """
    versions = staged(
        stored_summaries.groupBy(*PAIR_COLUMNS, F.col("created_at").alias("valid_from"))
        .agg(
            F.max("total_trips").alias("total_trips"),
            F.count_distinct("total_trips").alias("distinct_totals"),
            F.count("*").alias("row_count"),
        )
        .withColumn("day", F.to_date("valid_from"))
    )
    cross_day_window = Window.partitionBy(*PAIR_COLUMNS).orderBy("day")
    day_boundaries = versions.groupBy(*PAIR_COLUMNS, "day").agg(
        F.lead(F.min("valid_from")).over(cross_day_window).alias("next_day_opens"),
        F.lag(F.max_by("total_trips", "valid_from"))
        .over(cross_day_window)
        .alias("total_before_day"),
    )
    intraday_window = Window.partitionBy(*PAIR_COLUMNS, "day").orderBy("valid_from")
    previous_total = F.coalesce(
        F.lag("total_trips").over(intraday_window), "total_before_day"
    )
    return null_safe_join(versions, day_boundaries, [*PAIR_COLUMNS, "day"]).select(
        *PAIR_COLUMNS,
        "valid_from",
        F.coalesce(F.lead("valid_from").over(intraday_window), "next_day_opens").alias(
            "valid_to"
        ),
        "total_trips",
        "distinct_totals",
        "row_count",
        (F.col("total_trips") - previous_total).alias("trips_added"),
    )


def stored_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the version history of each borough pair in the append-only summary table."""
    return build_summary_history(read_table(spark, data_dir, "stored_summaries"))


def build_run_ledger(rides: DataFrame) -> DataFrame:
    """Build the processing summary of every non-empty scheduled run without replaying the runs.

    A row belongs to the first ten-minute run at or after its ``created_at``. A pair is inserted by the first
    run with one of its trips and updated by later ones. ``final_pairs`` and ``total_trips`` are cumulative.
    """
    counts = staged(
        rides.groupBy(
            clock.scheduled_run_index("created_at").alias("run"), *PAIR_COLUMNS
        ).agg(F.count("*").alias("rows"), F.count_if(is_completed()).alias("trips"))
    )
    has_trips = F.col("trips") > 0
    first_runs = (
        counts.filter(has_trips)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("run").alias("run"), F.lit(True).alias("is_first"))
    )
    runs = (
        counts.unionByName(first_runs, allowMissingColumns=True)
        .groupBy("run")
        .agg(
            F.sum("rows").alias("new_rows"),
            F.sum("trips").alias("trips"),
            F.count("is_first").alias("inserted_pairs"),
            (F.count_if(has_trips) - F.count("is_first")).alias("updated_pairs"),
        )
    )
    week = floor_div(F.col("run"), _RUNS_PER_WEEK)
    return with_running_sums(
        runs, [], ["run"], ["inserted_pairs", "trips"], week
    ).select(
        clock.time_bucket_start(F.col("run"), clock.RUN_INTERVAL).alias("run_at"),
        "new_rows",
        F.col("trips").alias("new_completed_trips"),
        "inserted_pairs",
        "updated_pairs",
        F.col("inserted_pairs_so_far").alias("final_pairs"),
        F.col("trips_so_far").alias("total_trips"),
    )


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the full history of ten-minute runs, for backfills and capacity planning."""
    return build_run_ledger(read_rides(spark, data_dir))


def compute_starting_watermarks(df: DataFrame, time_column: str) -> DataFrame:
    """Return each non-empty run's starting watermark (``mark``): the maximum ``time_column`` of all earlier runs."""
    run_maxima = df.groupBy("run").agg(F.max(time_column).alias("latest"))
    runs = run_maxima.withColumn("week", floor_div(F.col("run"), _RUNS_PER_WEEK))
    weekly_watermarks = runs.groupBy("week").agg(
        F.max(F.max("latest"))
        .over(preceding_rows_window([], "week"))
        .alias("earlier_weeks")
    )
    watermark = F.greatest(
        F.max("latest").over(preceding_rows_window(["week"], "run")), "earlier_weeks"
    )
    return null_safe_join(runs, weekly_watermarks, ["week"]).select(
        "run", watermark.alias("mark")
    )


def count_missed_deliveries_by_lag(
    feed: DataFrame, lags_in_minutes: Sequence[int] = LAGS_IN_MINUTES
) -> DataFrame:
    """Count the deliveries that a watermark on ``sent_at`` would permanently skip, for each watermark lag.

    A delivery is read by the first ten-minute run at or after its arrival. That run's watermark is the latest
    ``sent_at`` of all earlier runs minus the lag. Deliveries sent at or before the watermark are never read.
    """
    deliveries = feed.filter(F.isnotnull("sent_at")).select(
        clock.scheduled_run_index("received_at").alias("run"), "sent_at"
    )
    watermarks = staged(compute_starting_watermarks(deliveries, "sent_at"))

    lateness_micros = clock.micros_between("sent_at", "mark").alias("behind")
    missed_columns = {
        lag: f"missed_{index}" for index, lag in enumerate(lags_in_minutes)
    }
    micros_per_minute = clock.MINUTE // clock.MICROSECOND
    run_counts = (
        deliveries.join(broadcast_if_small(watermarks), "run")
        .select("run", lateness_micros)
        .groupBy("run")
        .agg(
            F.count("*").alias("deliveries"),
            *(
                F.count_if(F.col("behind") >= lag * micros_per_minute).alias(name)
                for lag, name in missed_columns.items()
            ),
        )
    )
    lag_metrics = [
        F.struct(
            F.lit(lag).alias("lag_minutes"),
            sum_or_zero("deliveries").alias("deliveries"),
            sum_or_zero(name).alias("missed"),
            F.count_if(F.col(name) > 0).alias("runs_affected"),
        )
        for lag, name in missed_columns.items()
    ]
    totals = run_counts.agg(F.array(*lag_metrics).alias("per_lag")).select(
        F.inline("per_lag")
    )
    return totals.withColumn("missed_share", safe_divide("missed", "deliveries"))


def mark_lag_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late deliveries dropped by a watermark, for lags from zero to one day."""
    return count_missed_deliveries_by_lag(read_table(spark, data_dir, "ride_feed"))


def profile_ingest_delay(rides: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay in seconds from dropoff to ingestion, per company.

    Early rows were ingested before their dropoff, late rows more than one run interval after it.
    """
    delay = clock.seconds_between("dropoff_datetime", "created_at").alias("value")
    rides_with_dropoff = rides.filter(F.isnotnull("dropoff_datetime"))
    histogram = rides_with_dropoff.groupBy("taxi_company", delay).agg(
        F.count("*").alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("rows")))

    ranks = with_value_ranks(
        histogram, ["taxi_company"], block_width=clock.HOUR // clock.SECOND
    )
    return ranks.groupBy("taxi_company").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.col("value") < 0).alias("early_rows"),
        count_rows_where(F.col("value") > clock.RUN_INTERVAL // clock.SECOND).alias(
            "late_rows"
        ),
        *(percentile(percent).alias(f"p{percent}_seconds") for percent in (50, 95, 99)),
        F.max("value").alias("max_seconds"),
    )


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's delay from dropoff to ingestion into the raw table."""
    return profile_ingest_delay(read_rides(spark, data_dir))


def compute_merge_drift(rides: DataFrame) -> DataFrame:
    """Compute the drift in each pair's average fare if every run merges rounded averages instead of sums.

    Rounding at each step forces a sequential replay. The replay uses one small entry per run, in cents, and
    processes one calendar year at a time, which limits each array to 52,704 entries.
    """
    trips_with_fare = rides.filter(is_completed() & F.isnotnull("fare_amount"))
    runs = trips_with_fare.groupBy(
        *PAIR_COLUMNS, clock.scheduled_run_index("created_at").alias("run")
    ).agg(
        F.count("*").alias("trips"), F.sum(to_hundredths("fare_amount")).alias("cents")
    )
    run_year = F.year(clock.time_bucket_start(F.col("run"), clock.RUN_INTERVAL)).alias(
        "year"
    )
    entries = F.sort_array(F.collect_list(F.struct("run", "trips", "cents"))).alias(
        "entries"
    )
    runs_by_year = staged(runs.groupBy(*PAIR_COLUMNS, run_year).agg(entries))

    initial_state = F.expr(
        "named_struct('runs', 0L, 'trips', 0L, 'cents', 0L, 'merged', 0L)"
    )
    pair_states = (
        runs_by_year.select(*PAIR_COLUMNS).distinct().withColumn("state", initial_state)
    )
    next_state = F.coalesce(
        F.aggregate("entries", "state", _merge_rounded), "state"
    ).alias("state")
    for index, (year,) in enumerate(
        sorted(runs_by_year.select("year").distinct().collect())
    ):
        previous_states = staged(pair_states) if index else pair_states
        pair_states = null_safe_join(
            previous_states,
            runs_by_year.filter(F.col("year") == year),
            PAIR_COLUMNS,
            "left",
        ).select(*PAIR_COLUMNS, next_state)
    true_mean = round_div(F.col("cents"), F.nullifzero("trips"))
    return pair_states.select(*PAIR_COLUMNS, "state.*").select(
        *PAIR_COLUMNS,
        "runs",
        "trips",
        from_hundredths("merged", AMOUNT_TYPE).alias("merged_avg_fare"),
        from_hundredths(true_mean, AMOUNT_TYPE).alias("true_avg_fare"),
        from_hundredths(F.col("merged") - true_mean, AMOUNT_TYPE).alias("drift"),
    )


def rounded_merge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report published versus true average fares if rounded averages were merged every ten minutes."""
    return compute_merge_drift(read_rides(spark, data_dir))


def summary_repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much retries and corrections inflate each borough pair's totals without deduplication.

    The deduplicated totals use the latest row of each ride, so only rides with duplicates need adjusting.
    """
    rides = read_rides(spark, data_dir)
    summary = aggregate_pair_revenue(rides)
    duplicates = find_duplicate_candidates(rides)
    retractions = aggregate_pair_revenue(duplicates).withColumns(
        {name: -F.col(name) for name in ("trips", "sum_fare")}
    )
    return compare_revenue(
        summary,
        summary.union(retractions).union(
            aggregate_pair_revenue(get_latest_rows(duplicates))
        ),
    )


def _merge_rounded(state: Column, run: Column) -> Column:
    """Merge one run into a pair's exact totals and its rounded, trip-weighted average."""
    trips = state["trips"] + run["trips"]
    weighted_sum = (
        state["merged"] * state["trips"]
        + round_div(run["cents"], run["trips"]) * run["trips"]
    )
    return F.struct(
        (state["runs"] + 1).alias("runs"),
        trips.alias("trips"),
        (state["cents"] + run["cents"]).alias("cents"),
        round_div(weighted_sum, trips).alias("merged"),
    )
