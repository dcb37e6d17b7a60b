"""Summary job scenarios, from initial load to failure recovery, each on a new table in scratch storage."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.functions.clock import timestamp_literal
from tripflow.functions.exact import TOTAL_TYPE
from tripflow.plans.summary_job import BY_PAIR, SummaryJob
from tripflow.sources.schemas import PAIR_COLUMNS
from tripflow.sources.scratch import create_scratch_folder
from tripflow.sources.tables import read_rides, read_table
from tripflow.sources.versioned import StaleBaseError, Version, VersionedTable


def od_summary_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load over all rides, preview the result and return the stored summary."""
    job = SummaryJob(spark, create_scratch_folder(spark, "summary"))
    job.run(read_rides(spark, data_dir), run_at=datetime.now()).preview()
    return job.summary()


def od_summary_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from ``stored_summaries`` and merge in the rides ingested since its last run.

    Each pair starts from its latest stored row, with averages weighted by trip count. Pairs with new trips
    get the new watermark as ``created_at``; the others keep their existing value.
    """
    job = SummaryJob(spark, create_scratch_folder(spark, "summary"))
    rides = read_rides(spark, data_dir)
    job.adopt(read_table(spark, data_dir, "stored_summaries"))
    job.run(rides).show()
    # The next scheduled run finds no new rows and is a no-op.
    job.run(rides)
    return job.summary()


def od_state_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact totals per pair after three backfill runs and a fourth run with no new rows.

    The result matches a single full run, except for ``last_run``: the last run that added trips to the pair.
    """
    job = SummaryJob(spark, create_scratch_folder(spark, "summary"))
    rides = read_rides(spark, data_dir)
    for run_no, cutoff in enumerate([*cutoffs.FORTNIGHTLY_CUTOFFS, None], start=1):
        job.run(rides, cutoff=cutoff, run_no=run_no)
    state = job.table.current().read(BY_PAIR)
    return state.select(
        *PAIR_COLUMNS,
        "trips",
        F.col("sum_distance").cast(TOTAL_TYPE),
        "n_distance",
        F.col("sum_duration").cast("long"),
        "n_duration",
        "sum_fare",
        "n_fare",
        F.col("payment_method_set").alias("payment_methods"),
        F.col("rate_type_set").alias("rate_types"),
        "most_used_taxi_company",
        "last_run",
    )


def od_summary_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a run that fails just before publishing, and show what readers see before and after the retry.

    Returns trips, revenue and the watermark for both snapshots, labelled ``after_stop`` and ``after_restart``.
    """
    table_path = create_scratch_folder(spark, "summary")
    rides = read_rides(spark, data_dir)

    def read_snapshot(label: str) -> DataFrame:
        version = VersionedTable(spark, table_path).current()
        return _read_pair_revenue(version).select(
            F.lit(label).alias("seen_at"),
            "*",
            timestamp_literal(version.mark).alias("mark"),
        )

    SummaryJob(spark, table_path).run(rides, cutoff=cutoffs.THIRD_WEEK_END)
    # Simulate the failure: this run writes all of its data but never publishes.
    SummaryJob(spark, table_path).prepare(rides)
    after_failure = read_snapshot("after_stop")
    SummaryJob(spark, table_path).run(rides)
    return after_failure.unionByName(read_snapshot("after_restart"))


def od_summary_overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a write conflict: two runs share a base version, and the slower one is rejected and retried.

    Returns all three published versions, each of which remains readable.
    """
    job = SummaryJob(spark, create_scratch_folder(spark, "summary"))
    rides = read_rides(spark, data_dir)
    job.prepare(rides, cutoff=cutoffs.FIRST_FORTNIGHT_END).publish()
    faster_run = job.prepare(rides, cutoff=cutoffs.SECOND_FORTNIGHT_END)
    slower_run = job.prepare(rides)
    faster_run.publish()
    try:
        slower_run.publish()
    except StaleBaseError:
        job.prepare(rides).publish()
    return read_version_history(job.table)


def read_version_history(table: VersionedTable) -> DataFrame:
    """Return trips and revenue per pair for every published version, with the trips each version added."""
    versions = [
        _read_pair_revenue(table.version(version_no)).withColumn(
            "version_no", F.lit(version_no)
        )
        for version_no in range(table.current().number + 1)
    ]
    previous_trips = F.lag("total_trips", default=0).over(
        Window.partitionBy(*PAIR_COLUMNS).orderBy("version_no")
    )
    added_trips = (F.col("total_trips") - previous_trips).alias("added_trips")
    return reduce(DataFrame.unionByName, versions).select(
        "version_no", *PAIR_COLUMNS, "total_trips", added_trips, "fare_total"
    )


def _read_pair_revenue(version: Version) -> DataFrame:
    return version.read(BY_PAIR).select(
        *PAIR_COLUMNS, "total_trips", F.col("sum_fare").alias("fare_total")
    )
