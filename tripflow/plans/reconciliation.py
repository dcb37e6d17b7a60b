"""Reconcile a published summary against a recount to detect rows committed after the watermark passed them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import clock
from tripflow.functions.labels import is_completed
from tripflow.operators.batches import filter_created_between, get_latest_created_at
from tripflow.operators.keyed import BYTES_PER_ID, null_safe_join, stage_lookup_table
from tripflow.operators.summary import MEASURES, averages, measure_totals
from tripflow.plans.summary_job import BY_PAIR, fold_rides
from tripflow.reports.runs import compute_starting_watermarks
from tripflow.sources.schemas import PAIR_COLUMNS
from tripflow.sources.scratch import create_scratch_folder
from tripflow.sources.tables import read_table
from tripflow.sources.versioned import Version, VersionedTable

_METRICS = ["trips", *(f"avg_{column}" for column in MEASURES.values())]
_SIDES = ("published", "recounted")


def find_mismatched_pairs(version: Version, rides: DataFrame) -> DataFrame:
    """Return the borough pairs whose published trips or averages differ from a recount up to the watermark.

    A pair missing from one side has 0 trips and null averages there. A summary with no watermark has no mismatches.
    """
    completed_df = filter_created_between(rides, None, version.mark).filter(
        is_completed() & F.lit(version.mark is not None)
    )
    recount_df = (
        completed_df.groupBy(*PAIR_COLUMNS)
        .agg(*measure_totals())
        .select(*PAIR_COLUMNS, "trips", *averages())
    )
    left_df, right_df = (
        df.select(*PAIR_COLUMNS, F.struct(*_METRICS).alias(side))
        for side, df in zip(_SIDES, (version.read(BY_PAIR), recount_df))
    )
    mismatched_df = null_safe_join(left_df, right_df, PAIR_COLUMNS, "full").filter(
        ~F.equal_null(*_SIDES)
    )
    metric_columns = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in _METRICS
        for side in _SIDES
    ]
    report_df = mismatched_df.select(
        *PAIR_COLUMNS,
        *metric_columns,
        clock.timestamp_literal(version.mark).alias("mark"),
    )
    return report_df.fillna(0, [f"{side}_trips" for side in _SIDES])


def simulate_scheduled_reads(committed_df: DataFrame) -> DataFrame:
    """Return the rows that clock-aligned runs every ten minutes would have read, up to the latest ``committed_at``.

    A row can be read only by the first run at or after its commit, and only if it is after that run's watermark.
    """
    (last_run,) = committed_df.agg(
        F.max(clock.time_bucket_index("committed_at", clock.RUN_INTERVAL))
    ).first()
    visible_df = committed_df.withColumn(
        "run", clock.scheduled_run_index("committed_at")
    ).filter(F.col("run") <= F.lit(last_run))
    watermarks_df = stage_lookup_table(
        compute_starting_watermarks(visible_df, "created_at"), 2 * BYTES_PER_ID
    )
    return (
        visible_df.join(watermarks_df, "run")
        .filter("mark IS NULL OR created_at > mark")
        .select(*committed_df.columns)
    )


def od_summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary from simulated ten-minute runs over ``committed_rides`` and return its mismatched pairs."""
    committed_df = read_table(spark, data_dir, "committed_rides")
    processed_df = simulate_scheduled_reads(committed_df)
    draft = (
        VersionedTable(spark, create_scratch_folder(spark, "summary")).current().draft()
    )
    fold_rides(draft, processed_df)
    return find_mismatched_pairs(
        draft.publish(mark=get_latest_created_at(processed_df)),
        committed_df.drop("committed_at"),
    )
