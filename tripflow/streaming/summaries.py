"""Streaming jobs that update the borough-pair summary as rides arrive."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators import summary
from tripflow.plans.summary_job import (
    BY_COMPANY,
    fold_rides,
    read_summary,
    store_totals,
)
from tripflow.session import overridden
from tripflow.sources.schemas import PAIR_COLUMNS
from tripflow.sources.scratch import create_scratch_folder
from tripflow.sources.tables import read_rides
from tripflow.sources.versioned import Draft, VersionedTable
from tripflow.streaming.replay import Replay
from tripflow.streaming.sink import TableSink

_MIN_STATE_PARTITIONS = 8


class PlannedStop(Exception):
    """Raised deliberately to terminate a stream when testing failure recovery."""


def start_live_summary(
    rides_df: DataFrame, sink: TableSink, state_partitions: int | None = None
) -> StreamingQuery:
    """Aggregate in Spark's state store and publish the full summary after every batch.

    The state has one row per combination of labels, so it does not grow with ride volume or time. Each
    state partition writes files in every batch, so the default is one per core, with a minimum of
    ``_MIN_STATE_PARTITIONS``. The partition count cannot change after the query first starts.
    """

    def process_batch(draft: Draft, totals_df: DataFrame) -> None:
        store_totals(
            draft, summary.with_run_metadata(totals_df, draft.number, run_at=None)
        )

    spark = rides_df.sparkSession
    num_partitions = state_partitions or max(
        spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
    )
    # A streaming query copies the session config at startup, so a temporary override is enough.
    with overridden(spark, "spark.sql.shuffle.partitions", num_partitions):
        return sink.start(
            "live_summary",
            summary.aggregate_ride_totals(rides_df),
            process_batch,
            output_mode="complete",
        )


def start_incremental_summary(rides_df: DataFrame, sink: TableSink) -> StreamingQuery:
    """Merge each batch into the stored totals, which may also include imported or backfilled history."""
    return sink.start("summary", rides_df.select(*summary.INPUT_COLUMNS), fold_rides)


def stream_od_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all rides in arbitrary order and return the resulting live summary."""
    replay = Replay(read_rides(spark, data_dir).select(*summary.INPUT_COLUMNS))
    table = VersionedTable(spark, create_scratch_folder(spark, "summary"))
    replay.play(start_live_summary(replay.stream, TableSink(table)))
    return read_summary(table.current()).drop("created_at")


def stream_state_fold_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per borough pair and company after recovering from a simulated stream failure.

    The first batch is published to the table but not to the stream's commit log, so the restart redelivers it.
    """
    replay = Replay(read_rides(spark, data_dir).select(*summary.INPUT_COLUMNS))
    table = VersionedTable(spark, create_scratch_folder(spark, "summary"))
    try:
        replay.play(
            start_incremental_summary(
                replay.stream, TableSink(table, on_publish=stop_stream)
            )
        )
    except StreamingQueryException as exc:
        if PlannedStop.__name__ not in str(exc):
            raise
    replay.play(start_incremental_summary(replay.stream, TableSink(table)))
    # Restarting again finds no new files and leaves the table unchanged.
    start_incremental_summary(
        replay.stream, TableSink(table, available_now=True)
    ).awaitTermination()
    totals_df = table.current().read(BY_COMPANY)
    return totals_df.select(
        *PAIR_COLUMNS, "taxi_company", "trips", "sum_fare", "n_fare", "updated_at"
    )


def stop_stream(batch_id: int) -> None:
    raise PlannedStop(f"stopping after batch {batch_id} was published")
