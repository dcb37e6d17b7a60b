"""Data quality reports for maintainers of the ride feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import week_start
from tripflow.functions.exact import safe_divide
from tripflow.functions.labels import union_of_sets
from tripflow.operators.deliveries import malformed_deliveries, parse_deliveries
from tripflow.operators.id_filter import prefilter_by_ids
from tripflow.operators.keyed import exclude_known_ids
from tripflow.sources.schemas import RIDE_FIELDS
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides, read_table


def find_missing_rides(feed: DataFrame, rides: DataFrame) -> DataFrame:
    """Find rides that have only malformed deliveries and are missing from ``rides``.

    Returns one row per ``ride_id``, with its ``deliveries`` count, first and last arrival times and all ``reasons``.
    Only deliveries for rides with a rejected record are parsed again, to check for a well-formed one.
    """
    rejects_by_ride = malformed_deliveries(parse_deliveries(feed)).groupBy("ride_id")
    reject_summary = staged(
        rejects_by_ride.agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            union_of_sets("reasons").alias("reasons"),
        )
    )
    rejected_ids = reject_summary.select("ride_id")
    well_formed_ids = (
        parse_deliveries(prefilter_by_ids(feed, rejected_ids))
        .filter("is_well_formed")
        .select("ride_id")
    )
    stored_ids = prefilter_by_ids(rides.select("ride_id"), rejected_ids)
    return exclude_known_ids(
        reject_summary, well_formed_ids.unionByName(stored_ids), "ride_id"
    )


def feed_resend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rides that producers need to resend because no valid record was ever received."""
    return find_missing_rides(
        read_table(spark, data_dir, "ride_feed"), read_rides(spark, data_dir)
    )


def compute_field_usage(feed: DataFrame) -> DataFrame:
    """Compute the count and share of well-formed deliveries containing each JSON key, per arrival week.

    Ingestion ignores unknown keys and reads missing ones as null, so a field renamed by a producer silently
    loses its values. This schema drift shows up here as a falling share alongside a new key.
    """
    valid_deliveries = parse_deliveries(feed).filter("is_well_formed")
    # Also count each delivery under a null field name to get the weekly total in the same pass.
    field_names = F.concat(
        F.array(F.lit(None).cast("string")),
        F.array_distinct(F.json_object_keys("payload")),
    )
    exploded_fields = valid_deliveries.select(
        week_start("received_at").alias("week_start"),
        F.explode(field_names).alias("field_name"),
    )
    counts = staged(
        exploded_fields.groupBy("week_start", "field_name").agg(
            F.count("*").alias("deliveries")
        )
    )
    weekly_totals = counts.filter(F.isnull("field_name")).select(
        "week_start", F.col("deliveries").alias("in_week")
    )
    field_counts = counts.filter(F.isnotnull("field_name")).join(
        weekly_totals, "week_start"
    )
    return field_counts.select(
        "week_start",
        "field_name",
        F.col("field_name").isin(RIDE_FIELDS.names).alias("is_ride_field"),
        "deliveries",
        safe_divide("deliveries", "in_week").alias("delivery_share"),
    )


def feed_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields producers send each week, including those outside the ingestion schema."""
    return compute_field_usage(read_table(spark, data_dir, "ride_feed"))
