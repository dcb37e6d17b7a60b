"""Table maintenance jobs: batch extracts, compaction and archiving."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import MICROSECOND, RUN_INTERVAL
from tripflow.functions.exact import sum_amounts
from tripflow.functions.labels import is_completed
from tripflow.operators.batches import (
    filter_created_between,
    get_latest_created_at,
    get_next_batch,
)
from tripflow.operators.keyed import require_unique
from tripflow.operators.summary import get_latest_summaries
from tripflow.plans.progress import consume_batch
from tripflow.sources.archive import (
    INGEST_DATE,
    export_days,
    get_latest_ingest_date,
    read_archive,
)
from tripflow.sources.schemas import LONG, PAIR_COLUMNS, SUMMARY, build_schema
from tripflow.sources.scratch import create_scratch_folder
from tripflow.sources.tables import read_rides, read_table
from tripflow.sources.versioned import Dataset, Version, VersionedTable

COMPACTED = Dataset("summary", build_schema(SUMMARY, rows_found=LONG))


def extract_batch(
    watermark_table: VersionedTable,
    rides: DataFrame,
    initial_watermark: datetime | None = None,
    lag: timedelta = RUN_INTERVAL,
) -> DataFrame:
    """Return the rides between the watermark and ``lag`` before the latest ride, and advance the watermark.

    ``initial_watermark`` applies until a watermark is recorded. Both bounds are stored, so a failed consumer
    can replay its batch with ``read_recorded_batch``.
    """
    draft = watermark_table.current().draft()
    lower_bound = draft.mark or initial_watermark
    draft.progress["mark"] = lower_bound and lower_bound.isoformat()
    batch = consume_batch(draft, rides, lag=lag)
    if batch.mark != lower_bound:
        draft.publish(after=lower_bound)
    return batch.rides


def read_recorded_batch(version: Version, rides: DataFrame) -> DataFrame:
    """Return the batch whose bounds are recorded in the given version of the watermark table."""
    lower_bound = version.progress["after"]
    return filter_created_between(
        rides,
        datetime.fromisoformat(lower_bound) if lower_bound else None,
        version.mark,
    )


def bounded_batch_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch of raw rides after ``stored_summaries``, with a ten-minute lag for late commits.

    Rows of any status are returned unchanged. The lower bound is exclusive and the upper bound is inclusive.
    """
    watermark_table = VersionedTable(spark, create_scratch_folder(spark, "marks"))
    stored_watermark = get_latest_created_at(
        read_table(spark, data_dir, "stored_summaries")
    )
    return extract_batch(watermark_table, read_rides(spark, data_dir), stored_watermark)


def compact_summaries(stored_df: DataFrame, target: VersionedTable) -> DataFrame:
    """Publish one normalized row per pair from an append-only summary table, leaving the source unchanged."""
    with target.change() as draft:
        draft.replace(COMPACTED, get_latest_summaries(stored_df))
        require_unique(draft.read(COMPACTED), PAIR_COLUMNS)
    return target.current().read(COMPACTED)


def stored_summary_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact ``stored_summaries`` to the latest row per borough pair.

    Label lists are sorted and deduplicated, and ``rows_found`` is the number of source rows for the pair.
    """
    target = VersionedTable(spark, create_scratch_folder(spark, "compacted"))
    return compact_summaries(read_table(spark, data_dir, "stored_summaries"), target)


def compute_control_totals(archive_df: DataFrame) -> DataFrame:
    """Compute control totals per ingest date for verifying that an archive is complete."""
    return archive_df.groupBy(INGEST_DATE).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ride_id").alias("distinct_rides"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        sum_amounts("fare_amount").alias("fare_total"),
    )


def export_latest_days(rides: DataFrame, target: str) -> None:
    """Re-export the latest archived day, which may have grown, and all later days. Older partitions are unchanged."""
    latest_date = get_latest_ingest_date(rides.sparkSession, target)
    previous_day_end = (
        latest_date and datetime.combine(latest_date, time.min) - MICROSECOND
    )
    export_days(get_next_batch(rides, previous_day_end).rides, target)


def ride_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all rides by ingest date, refresh the latest day and return the archive's control totals."""
    rides = read_rides(spark, data_dir)
    target = create_scratch_folder(spark, "archive")
    export_days(rides, target)
    export_latest_days(rides, target)
    return compute_control_totals(read_archive(spark, target))


def aggregate_archive_by_pair(archive_df: DataFrame) -> DataFrame:
    """Aggregate completed trips and revenue per pair; ``first_created_at`` shows how far back the archive goes."""
    grouped = archive_df.filter(is_completed()).groupBy(*PAIR_COLUMNS)
    return grouped.agg(
        F.count("*").alias("total_trips"),
        sum_amounts("fare_amount").alias("fare_total"),
        F.min("created_at").alias("first_created_at"),
    )
