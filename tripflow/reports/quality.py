"""Data quality reports on raw rides: rule violations, duplicates and category distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.clock import HOUR, SECOND, seconds_between, week_start
from tripflow.functions.exact import safe_divide
from tripflow.functions.labels import true_condition_names
from tripflow.operators.keyed import null_safe_join
from tripflow.operators.repeats import (
    RECENCY_ORDER,
    deduplicate,
    find_duplicate_candidates,
)
from tripflow.operators.rules import RULES, with_code_checks
from tripflow.sources.schemas import CODED_FIELDS, RIDE_FIELDS
from tripflow.sources.scratch import staged
from tripflow.sources.tables import read_rides, read_table


def count_rule_violations(rides: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Count rows checked, rows failed and failures caused by nulls for each rule, in a single scan."""
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(rule.fails()).alias("rows_failed"),
            F.count_if(rule.lacks_input()).alias("rows_null"),
        )
        for rule in RULES
    ]
    return (
        with_code_checks(rides, code_lists)
        .agg(F.array(*rule_metrics).alias("rules"))
        .select(F.inline("rules"))
    )


def ride_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of raw rides that fail each validation rule."""
    return count_rule_violations(
        read_rides(spark, data_dir), read_table(spark, data_dir, "code_lists")
    )


def ride_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest row for each ride, with duplicate and variant counts.

    ``copies`` counts all rows of the ride; ``variants`` counts distinct rows, ignoring ``created_at``.
    """
    return deduplicate(read_rides(spark, data_dir))


def profile_corrected_fields(rides: DataFrame) -> DataFrame:
    """Compute correction counts and delays per company and field by comparing each ride's first and latest rows.

    The company comes from the latest row. IDs are counted first, so only rows with duplicate IDs are shuffled.
    """
    row = F.struct(*RECENCY_ORDER)
    first_and_last = (
        find_duplicate_candidates(rides)
        .groupBy("ride_id")
        .agg(F.min(row).alias("first"), F.max(row).alias("last"))
    )
    changed_fields = true_condition_names(
        {
            name: F.expr(f"first.{name} IS DISTINCT FROM last.{name}")
            for name in RIDE_FIELDS.names
        }
    )
    delay_seconds = seconds_between("first.created_at", "last.created_at").alias(
        "seconds"
    )
    changes = first_and_last.select(
        "last.taxi_company",
        F.explode(changed_fields).alias("field_name"),
        delay_seconds,
    )
    return changes.groupBy("taxi_company", "field_name").agg(
        F.count("*").alias("corrected_rides"),
        (F.avg("seconds") / (HOUR // SECOND)).alias("avg_hours_later"),
        (F.max("seconds") / (HOUR // SECOND)).alias("max_hours_later"),
    )


def ride_correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each company's corrected fields and correction delays, which indicate when its data is final."""
    return profile_corrected_fields(read_rides(spark, data_dir))


def compute_category_mix(rides: DataFrame) -> DataFrame:
    """Compute row counts and shares for status, passenger count, payment, company, rate type and ``borough_scope``.

    The scope is ``intra`` within one borough and ``cross`` between two. Null is treated as a category, so each
    field's shares sum to 1.
    """
    same_borough = F.col("pickup_borough") == F.col("dropoff_borough")
    categories = rides.select(
        *CODED_FIELDS,
        F.col("passenger_count").cast("string"),
        F.when(same_borough, "intra")
        .when(~same_borough, "cross")
        .alias("borough_scope"),
    )
    category_counts = (
        categories.unpivot([], categories.columns, "field_name", "category")
        .groupBy("field_name", "category")
        .agg(F.count("*").alias("row_count"))
    )
    return category_counts.withColumn(
        "row_share", safe_divide("row_count", F.lit(rides.count()))
    )


def category_mix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category distributions across all raw rides."""
    return compute_category_mix(read_rides(spark, data_dir))


def compute_mix_drift(rides: DataFrame) -> DataFrame:
    """Compute the week-over-week total variation distance per borough, ingest week and coded field.

    ``mix_shift`` ranges from 0 (identical distributions) to 1 (disjoint). It is null if the prior week is empty.
    """
    group_keys = ["pickup_borough", "week_start", "field_name"]
    weekly = rides.select(
        "pickup_borough", week_start("created_at").alias("week"), *CODED_FIELDS
    )
    unpivoted = weekly.unpivot(
        ["pickup_borough", "week"], list(CODED_FIELDS), "field_name", "value"
    )
    # Emit each count for its own week and as the next week's baseline; this also captures values that disappear.
    stack_expr = "stack(2, week, count, 0L, date_add(week, 7), 0L, count) AS (week_start, now, before)"
    stacked = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .selectExpr("pickup_borough", "field_name", "value", stack_expr)
    )
    value_counts = staged(
        stacked.groupBy(*group_keys, "value").agg(
            *(F.sum(name).alias(name) for name in ("now", "before"))
        )
    )
    totals = value_counts.groupBy(*group_keys).agg(
        F.sum("now").alias("row_count"), F.sum("before").alias("rows_before")
    )
    # A common denominator keeps the numerators integral, so rounding errors cannot push the result above 1.
    current_total, prior_total = (
        F.col(name).cast("decimal(17,0)") for name in ("row_count", "rows_before")
    )
    difference = F.abs(F.col("now") * prior_total - F.col("before") * current_total)
    distance = safe_divide(
        F.sum(difference), F.max(current_total * prior_total).cast("double") * 2
    )
    joined = null_safe_join(
        value_counts, totals.filter(F.col("row_count") > 0), group_keys
    )
    return joined.groupBy(*group_keys, "row_count").agg(distance.alias("mix_shift"))


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly drift in each borough's payment, company, rate type and status distributions."""
    return compute_mix_drift(read_rides(spark, data_dir))
