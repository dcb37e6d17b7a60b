"""Large aggregate tables in which each run rewrites only the partitions affected by its batch."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow import cutoffs
from tripflow.functions.exact import TOTAL_TYPE, sum_amounts, rounded_mean, sum_or_zero
from tripflow.functions.labels import is_completed
from tripflow.operators.batches import NO_LAG
from tripflow.plans.progress import Source, consume_batch
from tripflow.sources.schemas import (
    BOROUGH_PAIR,
    DATE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from tripflow.sources.scratch import cached, create_scratch_folder
from tripflow.sources.tables import read_rides
from tripflow.sources.versioned import (
    Dataset,
    Draft,
    Partitioning,
    Version,
    VersionedTable,
    restarts_if_overtaken,
)

# ``written_in`` is the version that last rewrote the row's partition; ``new_trips`` counts the trips it added.
_METRICS = build_schema(
    trips=LONG,
    fare_total=TOTAL_TYPE,
    n_fare=LONG,
    updated_at=TIMESTAMP_NTZ,
    written_in=INT,
    new_trips=LONG,
)


@dataclass(frozen=True)
class PartitionedTotals:
    """Trip counts and revenue of completed rides per key. Keys are ride columns or ``pickup_date``."""

    keys: StructType
    partitioning: Partitioning

    @property
    def dataset(self) -> Dataset:
        return Dataset("totals", build_schema(self.keys, _METRICS), self.partitioning)

    def prepare(
        self,
        base: Version,
        rides: Source,
        cutoff: datetime | None = None,
        lag: timedelta = NO_LAG,
    ) -> Draft:
        """Upsert totals of the unprocessed rides into a draft on top of ``base``, without publishing it."""
        draft = base.draft()
        batch = consume_batch(draft, rides, cutoff, lag)
        if batch.row_count:
            with cached(self._summarise(batch.rides, draft.number)) as changes_df:
                draft.upsert(
                    self.dataset, changes_df, lambda df: self._merge(df, draft.number)
                )
        return draft

    @restarts_if_overtaken
    def refresh(
        self,
        table: VersionedTable,
        rides: Source,
        cutoff: datetime | None = None,
        lag: timedelta = NO_LAG,
    ) -> Version:
        """Merge the new rides and return the resulting table version. Idempotent."""
        base = table.current()
        draft = self.prepare(base, rides, cutoff, lag)
        return base if draft.progress == base.progress else draft.publish()

    def read_changes(self, before: Version, after: Version) -> DataFrame:
        """Read the table after one refresh, with ``new_trips`` and a ``rewritten`` flag for the row's partition."""
        is_rewritten = F.col("written_in") > before.number
        change_columns = {
            "rewritten": is_rewritten,
            "new_trips": F.when(is_rewritten, F.col("new_trips")).otherwise(0),
        }
        return after.read(self.dataset).withColumns(change_columns)

    def _summarise(self, rides: DataFrame, version: int) -> DataFrame:
        completed_df = rides.filter(is_completed())
        if "pickup_date" in self.keys.names:
            completed_df = completed_df.withColumn(
                "pickup_date", F.to_date("pickup_datetime")
            ).dropna(subset="pickup_date")
        return completed_df.groupBy(*self.keys.names).agg(
            F.count("*").alias("trips"),
            sum_amounts("fare_amount").alias("fare_total"),
            F.count("fare_amount").alias("n_fare"),
            F.max("created_at").alias("updated_at"),
            F.lit(version).alias("written_in"),
            F.count("*").alias("new_trips"),
        )

    def _merge(self, df: DataFrame, version: int) -> DataFrame:
        return df.groupBy(*self.keys.names).agg(
            *(F.sum(name).alias(name) for name in ("trips", "fare_total", "n_fare")),
            F.max("updated_at").alias("updated_at"),
            F.lit(version).alias("written_in"),
            sum_or_zero(
                F.when(F.col("written_in") == version, F.col("new_trips"))
            ).alias("new_trips"),
        )


ZONE_PAIR_TOTALS = PartitionedTotals(
    build_schema(
        pickup_borough=STRING,
        pickup_zone=STRING,
        dropoff_borough=STRING,
        dropoff_zone=STRING,
    ),
    # Partition by a hash of the borough, because labels can be empty, very long or differ only in case.
    Partitioning("pickup_borough_md5", "coalesce(md5(pickup_borough), 'none')"),
)

DAILY_TOTALS = PartitionedTotals(
    build_schema(build_schema(pickup_date=DATE), BOROUGH_PAIR),
    Partitioning("pickup_day", "pickup_date"),
)


def zone_pair_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last day's rides into zone-to-zone totals partitioned by pickup borough.

    Returns the updated state. ``merge_action`` records the batch's effect on each row, and
    ``borough_rewritten`` whether its partition was replaced; all other partitions keep their files.
    """
    state_df = _load_and_refresh(
        ZONE_PAIR_TOTALS, read_rides(spark, data_dir), cutoffs.LAST_DAY_START
    )
    new_trips = F.col("new_trips")
    merge_action = (
        F.when(new_trips == 0, "kept")
        .when(new_trips == F.col("trips"), "inserted")
        .otherwise("updated")
    )
    return state_df.select(
        *ZONE_PAIR_TOTALS.keys.names,
        "trips",
        "fare_total",
        "updated_at",
        merge_action.alias("merge_action"),
        F.col("rewritten").alias("borough_rewritten"),
    )


def daily_summary_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a borough-pair summary per pickup day, rewriting only the days with new or late-arriving rides.

    Returns the table after an initial load and one refresh, with the trips that the refresh added to each row
    and whether it rewrote the row's partition.
    """
    daily_df = _load_and_refresh(
        DAILY_TOTALS, read_rides(spark, data_dir), cutoffs.SECOND_FORTNIGHT_END
    )
    return daily_df.select(
        *DAILY_TOTALS.keys.names,
        F.col("trips").alias("total_trips"),
        F.col("new_trips").alias("refresh_trips"),
        rounded_mean("fare_total", "n_fare").alias("avg_fare_amount"),
        F.col("rewritten").alias("day_rewritten"),
    )


def _load_and_refresh(
    totals: PartitionedTotals, rides: DataFrame, initial_cutoff: datetime
) -> DataFrame:
    table = VersionedTable(
        rides.sparkSession, create_scratch_folder(rides.sparkSession, "totals")
    )
    initial_version = totals.refresh(table, rides, initial_cutoff)
    return totals.read_changes(initial_version, totals.refresh(table, rides))
