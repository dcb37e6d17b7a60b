"""Build the borough-to-borough summary from exact, mergeable aggregates.

Averages and the most used company cannot be merged, so the state stores sums, counts and label sets per
borough pair and company. A merge is a union followed by a group-by. It is associative and commutative, treats
null as a valid key, and needs no separate handling of new, updated or unchanged pairs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import timestamp_literal
from tripflow.functions.exact import (
    HIGH_PRECISION_TOTAL_TYPE,
    TOTAL_TYPE,
    exact_sum,
    from_hundredths,
    to_hundredths,
    sum_amounts,
    rounded_mean,
    sum_or_zero,
    null_if_out_of_range,
)
from tripflow.functions.labels import (
    most_frequent_label,
    is_completed,
    join_list,
    split_list,
    union_of_sets,
)
from tripflow.operators.keyed import (
    get_max_row_per_key,
    null_safe_join,
    get_recency_order,
)
from tripflow.sources.schemas import (
    BOROUGH_PAIR,
    INT,
    LONG,
    PAIR_COLUMNS,
    SUMMARY,
    STRING,
    STRING_ARRAY,
    TIMESTAMP_NTZ,
    conform_to_schema,
    build_schema,
)

# Maps each measure's short name in the state to its source ride column.
MEASURES = {
    "distance": "trip_distance",
    "duration": "trip_duration_minutes",
    "fare": "fare_amount",
}
ADDITIVE_COLUMNS = (
    "trips",
    *(f"{kind}_{name}" for name in MEASURES for kind in ("sum", "n")),
)

# Maps each ride column stored in the state as COLUMN_set to the summary column that lists its values.
LABEL_LIST_COLUMNS = {
    "payment_method": "payment_methods",
    "trip_status": "trip_status_summary",
    "rate_type": "rate_type_summary",
}

_TOTALS = build_schema(
    trips=LONG,
    sum_distance=HIGH_PRECISION_TOTAL_TYPE,
    n_distance=LONG,
    sum_duration=TOTAL_TYPE,
    n_duration=LONG,
    sum_fare=TOTAL_TYPE,
    n_fare=LONG,
    payment_method_set=STRING_ARRAY,
    trip_status_set=STRING_ARRAY,
    rate_type_set=STRING_ARRAY,
    updated_at=TIMESTAMP_NTZ,
    last_run=INT,
    last_run_at=TIMESTAMP_NTZ,
)
COMPANY_TOTALS = build_schema(
    BOROUGH_PAIR, build_schema(taxi_company=STRING, company_votes=LONG), _TOTALS
)
PAIR_TOTALS = build_schema(SUMMARY, _TOTALS)

# The ride columns required to build the summary.
INPUT_COLUMNS = (
    *PAIR_COLUMNS,
    "taxi_company",
    *LABEL_LIST_COLUMNS,
    *MEASURES.values(),
    "created_at",
)


def measure_totals() -> list[Column]:
    """Return aggregates that compute ``ADDITIVE_COLUMNS`` from rides, with a non-null count per measure.

    A distance that ingestion would have rejected as out of range is treated as null.
    """
    measure_columns = MEASURES | {"distance": null_if_out_of_range("trip_distance")}
    return [
        F.count("*").alias("trips"),
        exact_sum(measure_columns["distance"]).alias("sum_distance"),
        sum_or_zero("trip_duration_minutes").alias("sum_duration"),
        sum_amounts("fare_amount").alias("sum_fare"),
        *(
            F.count(column).alias(f"n_{name}")
            for name, column in measure_columns.items()
        ),
    ]


def sum_additive_columns() -> list[Column]:
    """Return a sum expression for each of the ``ADDITIVE_COLUMNS``."""
    return [F.sum(name).alias(name) for name in ADDITIVE_COLUMNS]


def averages() -> list[Column]:
    """Return expressions that compute the three published averages from ``ADDITIVE_COLUMNS``."""
    return [
        rounded_mean(f"sum_{name}", f"n_{name}").alias(f"avg_{column}")
        for name, column in MEASURES.items()
    ]


def aggregate_ride_totals(rides: DataFrame) -> DataFrame:
    """Aggregate completed rides per label combination. Supports batch and streaming input.

    Grouping by the labels, instead of collecting them into sets here, keeps the single pass over the rides
    in a code-generated hash aggregate that pre-aggregates skewed pairs before the shuffle.
    """
    grouped = rides.filter(is_completed()).groupBy(
        *PAIR_COLUMNS, "taxi_company", *LABEL_LIST_COLUMNS
    )
    return grouped.agg(*measure_totals(), F.max("created_at").alias("updated_at"))


def with_run_metadata(
    totals_df: DataFrame, run_number: int, run_at: datetime | None
) -> DataFrame:
    """Convert ``aggregate_ride_totals`` output to ``COMPANY_TOTALS``; ``run_at`` falls back to ``updated_at``."""
    enriched_df = totals_df.withColumns(
        {
            "company_votes": F.col("trips"),
            "last_run": F.lit(run_number),
            "last_run_at": F.coalesce(timestamp_literal(run_at), "updated_at"),
            **{f"{label}_set": F.array(label) for label in LABEL_LIST_COLUMNS},
        }
    )
    return conform_to_schema(enriched_df, COMPANY_TOTALS)


def merge_by_company(totals_df: DataFrame) -> DataFrame:
    """Merge ``COMPANY_TOTALS`` rows into one row per borough pair and company."""
    company_votes = F.sum("company_votes").alias("company_votes")
    return totals_df.groupBy(*PAIR_COLUMNS, "taxi_company").agg(
        company_votes, *_merge_aggregates()
    )


def merge_by_pair(company_totals_df: DataFrame) -> DataFrame:
    """Roll up merged company totals to ``PAIR_TOTALS``: the summary columns plus their exact totals.

    Rounding happens only here, and later runs never build on the rounded values.
    """
    top_company = most_frequent_label("taxi_company", "company_votes").alias(
        "most_used_taxi_company"
    )
    totals_df = company_totals_df.groupBy(*PAIR_COLUMNS).agg(
        *_merge_aggregates(), top_company
    )
    return totals_df.select(
        "*",
        F.col("trips").alias("total_trips"),
        *averages(),
        *(
            join_list(f"{label}_set").alias(list_column)
            for label, list_column in LABEL_LIST_COLUMNS.items()
        ),
        F.col("last_run_at").alias("created_at"),
    )


def get_latest_summaries(stored_df: DataFrame) -> DataFrame:
    """Return the latest row per pair of an append-only summary table, with normalized lists and ``rows_found``."""
    latest_df = get_max_row_per_key(
        stored_df,
        PAIR_COLUMNS,
        get_recency_order(SUMMARY.names, PAIR_COLUMNS),
        F.count("*").alias("rows_found"),
    )
    normalized_df = latest_df.withColumns(
        {
            column: join_list(split_list(column))
            for column in LABEL_LIST_COLUMNS.values()
        }
    )
    return normalized_df.select(*SUMMARY.names, "rows_found")


def recover_company_totals(stored_df: DataFrame) -> DataFrame:
    """Recover ``COMPANY_TOTALS`` from a summary table whose source rides are no longer available.

    Each average is weighted by its pair's total trips. The stored company's trip count is unknown, so its
    ``company_votes`` is 0: it remains the most used company only until a ride with a company arrives.
    """
    trips = F.col("total_trips")
    columns = {
        "taxi_company": F.col("most_used_taxi_company"),
        "company_votes": F.lit(0),
        "trips": trips,
        "updated_at": F.col("created_at"),
        "last_run": F.lit(0),
        "last_run_at": F.col("created_at"),
        **{
            f"{label}_set": split_list(list_column)
            for label, list_column in LABEL_LIST_COLUMNS.items()
        },
    }
    for name, column in MEASURES.items():
        average = F.col(f"avg_{column}")
        columns[f"sum_{name}"] = F.zeroifnull(
            from_hundredths(to_hundredths(average) * trips)
        )
        columns[f"n_{name}"] = F.when(average.isNotNull(), trips).otherwise(0)
    return conform_to_schema(
        get_latest_summaries(stored_df).withColumns(columns), COMPANY_TOTALS
    )


def rank_busiest_pairs(summary_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top pairs by trip count, ranked in ``place``. Ties are broken by name, with nulls last."""
    sort_key = F.struct(
        -F.col("total_trips"),
        *(key for name in PAIR_COLUMNS for key in (F.isnull(name), name)),
    ).alias("rank")
    payload = F.struct(
        *PAIR_COLUMNS,
        "total_trips",
        "avg_trip_distance",
        "avg_fare_amount",
        "created_at",
    ).alias("shown")
    top_df = summary_df.select(sort_key, payload).orderBy("rank").limit(top_n)
    sorted_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct("rank", "shown")))["shown"].alias("pairs")
    )
    ranked_df = sorted_df.select(F.posexplode("pairs").alias("position", "pair"))
    return ranked_df.select((F.col("position") + 1).alias("place"), "pair.*")


def aggregate_pair_revenue(rides: DataFrame) -> DataFrame:
    """Compute ``trips`` and ``sum_fare`` for completed rides per borough pair."""
    grouped = rides.filter(is_completed()).groupBy(*PAIR_COLUMNS)
    return grouped.agg(
        F.count("*").alias("trips"), sum_amounts("fare_amount").alias("sum_fare")
    )


def compare_revenue(summary_df: DataFrame, recount_df: DataFrame) -> DataFrame:
    """Reconcile a summary's ``trips`` and ``sum_fare`` against a recount, for every pair on either side.

    The recount may have several rows per pair. Each excess is the summary value minus the recounted value:
    positive where rides were double-counted, negative where they were missed.
    """
    expected_df = recount_df.groupBy(*PAIR_COLUMNS).agg(
        F.sum("trips").alias("true_trips"), F.sum("sum_fare").alias("true_fare")
    )
    joined_df = null_safe_join(
        summary_df.select(*PAIR_COLUMNS, "trips", "sum_fare"),
        expected_df,
        PAIR_COLUMNS,
        "full",
    ).fillna(0)
    return joined_df.select(
        *PAIR_COLUMNS,
        F.col("trips").alias("summary_trips"),
        F.col("true_trips").alias("recounted_trips"),
        (F.col("trips") - F.col("true_trips")).alias("excess_trips"),
        (F.col("sum_fare") - F.col("true_fare")).cast(TOTAL_TYPE).alias("excess_fare"),
    )


def _merge_aggregates() -> list[Column]:
    return [
        *sum_additive_columns(),
        *(
            union_of_sets(f"{label}_set").alias(f"{label}_set")
            for label in LABEL_LIST_COLUMNS
        ),
        *(
            F.max(name).alias(name)
            for name in ("updated_at", "last_run", "last_run_at")
        ),
    ]
