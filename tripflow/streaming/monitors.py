"""Streaming operational metrics: demand, data quality and feed outages.

Window counts are additive, so they are stored in the target table rather than the state store. A late
ride updates its window regardless of age, and only the weekly partitions affected by a batch are rewritten.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions import clock
from tripflow.functions.exact import TOTAL_TYPE, sum_amounts, safe_divide
from tripflow.functions.labels import is_completed
from tripflow.operators.rules import (
    RULE_INPUTS,
    RULES,
    fails_any_rule,
    with_code_checks,
)
from tripflow.operators.running import preceding_rows_window
from tripflow.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from tripflow.sources.scratch import cached, create_scratch_folder
from tripflow.sources.tables import read_rides, read_table
from tripflow.sources.versioned import (
    Dataset,
    Draft,
    Partitioning,
    Version,
    VersionedTable,
)
from tripflow.streaming.replay import Replay
from tripflow.streaming.sink import TableSink

WINDOW_STEP = timedelta(minutes=10)
QUALITY_WINDOW = timedelta(hours=1)
LATENESS_THRESHOLD = timedelta(minutes=180)
SILENCE_THRESHOLD = timedelta(minutes=30)

_BY_WEEK = Partitioning("week", "trunc(to_date(window_start), 'week')")
_DEMAND_INPUTS = (
    "pickup_borough",
    "pickup_datetime",
    "trip_status",
    "fare_amount",
    "created_at",
)
_FAILURE_COUNTS = {rule: f"failed_{rule.name}" for rule in RULES}

DEMAND = Dataset(
    "demand",
    build_schema(
        pickup_borough=STRING,
        window_start=TIMESTAMP_NTZ,
        pickups=LONG,
        completed_trips=LONG,
        fare_total=TOTAL_TYPE,
        late_rows=LONG,
    ),
    _BY_WEEK,
)
QUALITY = Dataset(
    "quality",
    build_schema(
        window_start=TIMESTAMP_NTZ,
        row_count=LONG,
        rows_failed=LONG,
        **dict.fromkeys(_FAILURE_COUNTS.values(), LONG),
    ),
    _BY_WEEK,
)
SILENCES = Dataset(
    "silences",
    build_schema(
        taxi_company=STRING,
        silent_from=TIMESTAMP_NTZ,
        silent_to=TIMESTAMP_NTZ,
        silent_seconds=LONG,
        backlog_rows=LONG,
    ),
)
LAST_SEEN = Dataset(
    "last_heard", build_schema(taxi_company=STRING, last_at=TIMESTAMP_NTZ)
)


def start_demand_monitor(rides_df: DataFrame, sink: TableSink) -> StreamingQuery:
    """Start a stream that aggregates pickups, revenue and late rows per borough and ten-minute pickup window."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        is_late = F.col("created_at") > F.col("pickup_datetime") + LATENESS_THRESHOLD
        time_bucket = clock.time_bucket_index("pickup_datetime", WINDOW_STEP).alias(
            "slot"
        )
        counts_df = batch_df.groupBy("pickup_borough", time_bucket).agg(
            F.count("*").alias("pickups"),
            F.count_if(is_completed()).alias("completed_trips"),
            sum_amounts(F.when(is_completed(), F.col("fare_amount"))).alias(
                "fare_total"
            ),
            F.count_if(is_late).alias("late_rows"),
        )
        _add_window_counts(draft, DEMAND, counts_df, ["pickup_borough"])

    return sink.start(
        "demand",
        rides_df.select(*_DEMAND_INPUTS).filter(F.isnotnull("pickup_datetime")),
        process_batch,
    )


def stream_ten_minute_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rides and return pickups, revenue and late rows per borough and ten-minute window.

    A row is late if it was stored more than three hours after its pickup; it still updates its window.
    """
    replay = Replay(
        read_rides(spark, data_dir).select(*_DEMAND_INPUTS), in_order_of="created_at"
    )
    sink = TableSink(VersionedTable(spark, create_scratch_folder(spark, "demand")))
    replay.play(start_demand_monitor(replay.stream, sink))
    return sink.table.current().read(DEMAND)


def start_quality_monitor(
    rides_df: DataFrame, code_lists_df: DataFrame, sink: TableSink
) -> StreamingQuery:
    """Start a stream that counts rule failures in one-hour arrival-time windows, sliding every ten minutes."""
    rule_results_df = with_code_checks(rides_df, code_lists_df).select(
        clock.time_bucket_index("created_at", WINDOW_STEP).alias("slot"),
        fails_any_rule().alias("rows_failed"),
        *(rule.fails().alias(name) for rule, name in _FAILURE_COUNTS.items()),
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        failure_aggs = [
            F.count_if(name).alias(name)
            for name in ("rows_failed", *_FAILURE_COUNTS.values())
        ]
        counts_df = batch_df.groupBy("slot").agg(
            F.count("*").alias("row_count"), *failure_aggs
        )
        # Pre-aggregate so that counts, rather than individual rides, are exploded into the overlapping windows.
        start_buckets = F.sequence(
            F.col("slot") - (QUALITY_WINDOW // WINDOW_STEP - 1), "slot"
        )
        _add_window_counts(
            draft, QUALITY, counts_df.withColumn("slot", F.explode(start_buckets)), []
        )

    return sink.start("quality", rule_results_df, process_batch)


def read_quality(version: Version) -> DataFrame:
    """Return each window's failure rate and most frequently failed rule, breaking ties alphabetically."""
    rule_sort_keys = [
        F.when(
            F.col(name) > 0,
            F.struct((-F.col(name)).alias("rank"), F.lit(rule.name).alias("rule")),
        )
        for rule, name in _FAILURE_COUNTS.items()
    ]
    return version.read(QUALITY).select(
        "window_start",
        "row_count",
        "rows_failed",
        safe_divide("rows_failed", "row_count").alias("failed_share"),
        F.least(*rule_sort_keys)["rule"].alias("worst_rule"),
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rides and return the validation failure rate per sliding one-hour arrival-time window."""
    replay = Replay(
        read_rides(spark, data_dir).select(*RULE_INPUTS, "created_at"),
        in_order_of="created_at",
    )
    sink = TableSink(VersionedTable(spark, create_scratch_folder(spark, "quality")))
    replay.play(
        start_quality_monitor(
            replay.stream, read_table(spark, data_dir, "code_lists"), sink
        )
    )
    return read_quality(sink.table.current())


def start_silence_monitor(
    rides_df: DataFrame, code_lists_df: DataFrame, sink: TableSink
) -> StreamingQuery:
    """Start a stream that records each gap of over 30 minutes in a listed company's feed once the feed resumes.

    Batches must arrive in ``created_at`` order. Such a gap cannot fit inside a 30-minute bucket, so each
    batch is pre-aggregated to the first and last arrival per company and bucket. The only state kept
    between batches is each company's last arrival time.
    """
    company_codes_df = code_lists_df.filter(F.col("field_name") == "taxi_company")
    companies_df = company_codes_df.select(F.col("allowed_value").alias("taxi_company"))

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        arrivals_df = batch_df.groupBy("taxi_company", "created_at").count()
        buckets_df = arrivals_df.groupBy(
            "taxi_company",
            clock.time_bucket_index("created_at", SILENCE_THRESHOLD).alias("slot"),
        ).agg(
            F.min("created_at").alias("silent_to"),
            F.min_by("count", "created_at").alias("backlog_rows"),
            F.max("created_at").alias("last_at"),
        )
        matched_df = buckets_df.join(companies_df, "taxi_company", "left_semi")
        with cached(
            matched_df.unionByName(draft.read(LAST_SEEN), allowMissingColumns=True)
        ) as timeline_df:
            previous_arrival = F.max("last_at").over(
                preceding_rows_window(["taxi_company"], "last_at")
            )
            gaps_df = timeline_df.withColumn("silent_from", previous_arrival)
            outages_df = gaps_df.filter(
                F.col("silent_to") > F.col("silent_from") + SILENCE_THRESHOLD
            )
            gap_seconds = clock.seconds_between("silent_from", "silent_to")
            draft.append(SILENCES, outages_df.withColumn("silent_seconds", gap_seconds))
            draft.replace(
                LAST_SEEN,
                timeline_df.groupBy("taxi_company").agg(
                    F.max("last_at").alias("last_at")
                ),
            )

    return sink.start(
        "silences", rides_df.select("taxi_company", "created_at"), process_batch
    )


def stream_company_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rides and return each feed outage with the size of the backlog delivered when it ended."""
    replay = Replay(
        read_rides(spark, data_dir).select("taxi_company", "created_at"),
        in_order_of="created_at",
    )
    sink = TableSink(VersionedTable(spark, create_scratch_folder(spark, "silences")))
    replay.play(
        start_silence_monitor(
            replay.stream, read_table(spark, data_dir, "code_lists"), sink
        )
    )
    return sink.table.current().read(SILENCES)


def _add_window_counts(
    draft: Draft, dataset: Dataset, counts_df: DataFrame, group_keys: Sequence[str]
) -> None:
    """Add counts per ``slot`` and ``group_keys`` to the stored windows starting at those time buckets."""
    group_keys = [*group_keys, "window_start"]
    sum_aggs = [
        F.sum(name).alias(name)
        for name in dataset.schema.names
        if name not in group_keys
    ]
    with cached(
        counts_df.withColumn(
            "window_start", clock.time_bucket_start(F.col("slot"), WINDOW_STEP)
        )
    ) as updates_df:
        draft.upsert(
            dataset, updates_df, lambda df: df.groupBy(*group_keys).agg(*sum_aggs)
        )
