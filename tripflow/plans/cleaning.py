"""Jobs that publish a cleaned copy of the raw rides by quarantining invalid rows or repairing labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.labels import folded
from tripflow.operators.keyed import broadcast_if_small
from tripflow.operators.rules import failed_rules, fails_any_rule, with_code_checks
from tripflow.sources.schemas import (
    CODED_FIELDS,
    LONG,
    PAIR_COLUMNS,
    RIDES,
    STRING,
    STRING_ARRAY,
    build_schema,
)
from tripflow.sources.scratch import create_scratch_folder
from tripflow.sources.tables import read_rides, read_table
from tripflow.sources.versioned import Dataset, VersionedTable

CLEAN_RIDES = Dataset("clean_rides", RIDES)
QUARANTINE = Dataset("quarantine", build_schema(RIDES, failed_rules=STRING_ARRAY))
REPAIRS = Dataset(
    "repairs",
    build_schema(
        field_name=STRING, raw_value=STRING, repaired_value=STRING, row_count=LONG
    ),
)

REPAIRABLE_FIELDS = (*PAIR_COLUMNS, *CODED_FIELDS)


def split_by_rules(
    rides: DataFrame, code_lists_df: DataFrame, target: VersionedTable
) -> None:
    """Publish the valid and quarantined rides atomically; each input row goes to exactly one dataset."""
    checked_df = with_code_checks(rides, code_lists_df)
    with target.change() as draft:
        draft.replace(CLEAN_RIDES, checked_df.filter(~fails_any_rule()))
        draft.replace(
            QUARANTINE,
            checked_df.filter(fails_any_rule()).withColumn(
                "failed_rules", failed_rules()
            ),
        )


def ride_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rides by the validation rules and return each quarantined row with all of its failed rules."""
    target = VersionedTable(spark, create_scratch_folder(spark, "split"))
    split_by_rules(
        read_rides(spark, data_dir), read_table(spark, data_dir, "code_lists"), target
    )
    return (
        target.current()
        .read(QUARANTINE)
        .select("ride_id", "created_at", "taxi_company", "failed_rules")
    )


def get_allowed_labels(code_lists_df: DataFrame, boroughs_df: DataFrame) -> DataFrame:
    """Return the allowed values of the coded fields, plus the borough names for both borough columns."""
    names_df = boroughs_df.select(
        F.explode(F.lit(list(PAIR_COLUMNS))).alias("field_name"),
        F.col("borough").alias("allowed_value"),
    )
    return code_lists_df.filter(F.col("field_name").isin(*CODED_FIELDS)).unionByName(
        names_df
    )


def find_repairs(rides: DataFrame, allowed_df: DataFrame) -> DataFrame:
    """Return each invalid label with its row count and the allowed label, if any, with the same normalized form.

    Only distinct labels are normalized, so the work done in Python does not grow with the number of rides.
    """
    labels_df = rides.unpivot(
        [], list(REPAIRABLE_FIELDS), "field_name", "raw_value"
    ).dropna()
    counts_df = labels_df.groupBy("field_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )
    valid_df = allowed_df.withColumnRenamed("allowed_value", "raw_value")
    invalid_df = counts_df.join(
        valid_df, ["field_name", "raw_value"], "left_anti"
    ).withColumn("form", folded("raw_value"))
    canonical_df = (
        allowed_df.withColumn("form", folded("allowed_value"))
        .groupBy("field_name", "form")
        .agg(F.min("allowed_value").alias("repaired_value"))
    )
    return invalid_df.join(canonical_df, ["field_name", "form"], "left").select(
        *REPAIRS.schema.names
    )


def apply_repairs(rides: DataFrame, repairs_df: DataFrame) -> DataFrame:
    """Replace labels that have a repaired value and leave all others unchanged."""
    replacements_df = broadcast_if_small(repairs_df.dropna(subset="repaired_value"))
    for field in REPAIRABLE_FIELDS:
        lookup_df = replacements_df.filter(F.col("field_name") == field).select(
            F.col("raw_value").alias(field), "repaired_value"
        )
        joined_df = rides.join(lookup_df, field, "left")
        rides = joined_df.withColumn(field, F.coalesce("repaired_value", field)).select(
            *rides.columns
        )
    return rides


def repair_labels(
    rides: DataFrame, allowed_df: DataFrame, target: VersionedTable
) -> None:
    """Publish the repaired rides together with a report of repaired and unmatched labels."""
    with target.change() as draft:
        draft.replace(REPAIRS, find_repairs(rides, allowed_df))
        draft.replace(CLEAN_RIDES, apply_repairs(rides, draft.read(REPAIRS)))


def label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the rides with misspelled labels repaired, and return the invalid labels found."""
    target = VersionedTable(spark, create_scratch_folder(spark, "repaired"))
    allowed_df = get_allowed_labels(
        read_table(spark, data_dir, "code_lists"),
        read_table(spark, data_dir, "boroughs"),
    )
    repair_labels(read_rides(spark, data_dir), allowed_df, target)
    return target.current().read(REPAIRS)
