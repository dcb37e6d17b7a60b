"""Expressions for statuses, zone names and label lists. Strings are compared exactly unless normalised first."""

import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column

COMPLETED = "completed"
CANCELLED = "cancelled"
STREET_ZONE = "Street Location"
AIRPORT_KEYWORD = "Airport"
LIST_SEPARATOR = ", "


def is_completed() -> Column:
    return F.col("trip_status") == COMPLETED


def is_named_zone(zone: ColumnOrName) -> Column:
    """Check that a zone is neither empty nor ``STREET_ZONE``. A null zone yields null, which filters drop."""
    return ~as_column(zone).isin("", STREET_ZONE)


def is_airport_zone(zone: ColumnOrName) -> Column:
    return F.coalesce(as_column(zone).contains(AIRPORT_KEYWORD), F.lit(False))


def to_label_set(labels: Column) -> Column:
    """Deduplicate and sort an array of labels, dropping nulls and empty strings."""
    return F.sort_array(F.array_except(labels, F.array(F.lit(""), F.lit(None))))


def union_of_sets(label_sets: ColumnOrName) -> Column:
    """Union the label sets in a group. The aggregation buffer grows with distinct sets, not with row count."""
    return to_label_set(F.flatten(F.collect_set(label_sets)))


def split_list(text: ColumnOrName) -> Column:
    return to_label_set(F.split(text, LIST_SEPARATOR))


def join_list(labels: ColumnOrName) -> Column:
    return F.array_join(labels, LIST_SEPARATOR)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted names of the conditions that are true for a row."""
    return F.array_remove(
        F.array(
            *(
                F.when(conditions[name], name).otherwise("")
                for name in sorted(conditions)
            )
        ),
        "",
    )


def most_frequent_label(label: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null label with the highest ``count`` in a group, breaking ties by smallest label."""
    label = as_column(label)
    sort_key = F.struct((-as_column(count)).alias("rank"), label.alias("label"))
    return F.min(F.when(label.isNotNull(), sort_key))["label"]


def folded(text: ColumnOrName) -> Column:
    """Normalise Unicode form (NFKC), case and spacing, preserving accents.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct labels, not to every ride.
    """
    repeated_spaces = re.compile(" +")

    @F.pandas_udf("string")
    def normalise_text(values: pd.Series) -> pd.Series:
        normalised = values.str.normalize("NFKC").str.lower()
        return normalised.str.strip(" ").str.replace(repeated_spaces, " ", regex=True)

    return normalise_text(text)
