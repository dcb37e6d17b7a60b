"""Detect and remove duplicate rides. The latest row is kept, with ties broken by the remaining columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.id_filter import prefilter_by_ids, split_by_ids
from tripflow.operators.keyed import get_max_row_per_key, get_recency_order
from tripflow.sources.schemas import RIDE_FIELDS, RIDES
from tripflow.sources.scratch import staged

RECENCY_ORDER = get_recency_order(RIDES.names, ["ride_id"])


def get_latest_rows(rides: DataFrame) -> DataFrame:
    """Return the latest row for each ride."""
    return get_max_row_per_key(rides, ["ride_id"], RECENCY_ORDER)


def find_duplicate_candidates(rides: DataFrame) -> DataFrame:
    """Return all rows of duplicated rides, possibly with a few false positives. Only the id column is shuffled."""
    return prefilter_by_ids(rides, _find_duplicate_ids(rides))


def deduplicate(rides: DataFrame) -> DataFrame:
    """Return the latest row per ride, with counts of its ``copies`` and distinct ``variants``, and ``first_created_at``.

    Only duplicate candidates are shuffled. They are aggregated in two stages, so a heavily duplicated ride is
    first reduced to its distinct variants.
    """
    duplicate_candidates, unique_rides = split_by_ids(
        rides.select(*RIDES.names), _find_duplicate_ids(rides)
    )
    variants = duplicate_candidates.groupBy("ride_id", *RIDE_FIELDS.names).agg(
        F.count("*").alias("copies"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("created_at"),
    )
    latest = get_max_row_per_key(
        variants,
        ["ride_id"],
        RECENCY_ORDER,
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.min("first_at").alias("first_created_at"),
    )
    return unique_rides.selectExpr(
        "*", "1L AS copies", "1L AS variants", "created_at first_created_at"
    ).unionByName(latest)


def find_new_records(rides: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct records in ``rides`` that are not in ``existing``, each with its earliest ``created_at``.

    Records are compared on all columns except ``created_at``. Both inputs share one aggregation, so each shuffles once.
    """
    combined = rides.unionByName(
        existing.withColumn("is_known", F.lit(True)), allowMissingColumns=True
    )
    records = combined.groupBy("ride_id", *RIDE_FIELDS.names).agg(
        F.min("created_at").alias("created_at"), F.count("is_known").alias("known_rows")
    )
    return records.filter(F.col("known_rows") == 0).select(*RIDES.names)


def _find_duplicate_ids(rides: DataFrame) -> DataFrame:
    return staged(
        rides.groupBy("ride_id").count().filter("count > 1").select("ride_id")
    )
