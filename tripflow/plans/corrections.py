"""Maintain a summary that counts only the latest row of each ride, even if a correction arrives in a later run."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.functions.exact import TOTAL_TYPE, sum_amounts
from tripflow.functions.labels import is_completed
from tripflow.operators.batches import NO_LAG
from tripflow.operators.repeats import RECENCY_ORDER, get_latest_rows
from tripflow.plans.loads import stored_near
from tripflow.plans.progress import Source, consume_batch
from tripflow.sources.schemas import (
    BOROUGH_PAIR,
    LONG,
    PAIR_COLUMNS,
    RIDES,
    conform_to_schema,
    build_schema,
)
from tripflow.sources.scratch import release_staged, create_scratch_folder, staged
from tripflow.sources.tables import read_rides
from tripflow.sources.versioned import (
    Dataset,
    Version,
    VersionedTable,
    restarts_if_overtaken,
)

# Every row that was its ride's latest on arrival. ``read_current_rides`` filters out the superseded rows.
CURRENT_RIDES = Dataset("current_rides", RIDES)
_METRICS = build_schema(total_trips=LONG, fare_total=TOTAL_TYPE, n_fare=LONG)
CORRECTED_SUMMARY = Dataset("summary", build_schema(BOROUGH_PAIR, _METRICS))


@restarts_if_overtaken
def apply_corrections(
    table: VersionedTable,
    rides: Source,
    cutoff: datetime | None = None,
    lag: timedelta = NO_LAG,
) -> Version:
    """Upsert new rows into the current rides and publish the adjusted summary in the same version.

    Only the batch's ids are looked up. A row that supersedes a stored row is appended, and the summary retracts
    the old row and adds the new one. Stored rides are never rewritten.
    """
    base = table.current()
    draft = base.draft()
    batch = consume_batch(draft, rides, cutoff, lag)
    if batch.row_count:
        stored_df = stored_near(base, CURRENT_RIDES, batch.rides.select("ride_id"))
        changes_df = staged(
            _find_changed_rides(stored_df, conform_to_schema(batch.rides, RIDES))
        )
        old_df, new_df = (
            changes_df.select("ride_id", f"{side}.*") for side in ("old", "new")
        )
        draft.append(CURRENT_RIDES, new_df)
        combined_df = (
            base.read(CORRECTED_SUMMARY)
            .union(_aggregate_signed_totals(old_df, sign=-1))
            .union(_aggregate_signed_totals(new_df, sign=1))
        )
        adjusted_df = combined_df.groupBy(*PAIR_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _METRICS.names)
        )
        draft.replace(CORRECTED_SUMMARY, adjusted_df.filter(F.col("total_trips") > 0))
        release_staged(changes_df)
    return base if draft.progress == base.progress else draft.publish()


def read_current_rides(version: Version) -> DataFrame:
    return get_latest_rows(version.read(CURRENT_RIDES)).select(*RIDES.names)


def corrected_rides_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue per borough pair after three runs that apply retries and corrections."""
    table = VersionedTable(spark, create_scratch_folder(spark, "corrections"))
    rides = read_rides(spark, data_dir)
    for cutoff in cutoffs.FORTNIGHTLY_CUTOFFS:
        apply_corrections(table, rides, cutoff)
    return table.current().read(CORRECTED_SUMMARY)


def _find_changed_rides(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the ``old`` row, if any, and the ``new`` row of each ride that the batch inserts or updates."""
    row = F.struct(*RECENCY_ORDER)
    old_df = stored_df.select("ride_id", row.alias("old"))
    new_df = incoming_df.select("ride_id", row.alias("new"))
    grouped = old_df.unionByName(new_df, allowMissingColumns=True).groupBy("ride_id")
    return grouped.agg(F.max("old").alias("old"), F.max("new").alias("new")).filter(
        "old IS NULL OR new > old"
    )


def _aggregate_signed_totals(rides: DataFrame, sign: int) -> DataFrame:
    grouped = rides.filter(is_completed()).groupBy(*PAIR_COLUMNS)
    return grouped.agg(
        (F.count("*") * sign).alias("total_trips"),
        (sum_amounts("fare_amount") * sign).alias("fare_total"),
        (F.count("fare_amount") * sign).alias("n_fare"),
    )
