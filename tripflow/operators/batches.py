"""Split an append-only table into contiguous, non-overlapping batches by ``created_at``.

Spark does not use Parquet statistics for ``timestamp_ntz``, so filtering on ``created_at`` alone would scan
the whole table on every run. Instead, each batch records the *settled* files, which have no rows after its
watermark, and the next batch skips them. Filters on columns correlated with ``created_at`` prune further: the
``ingest_date`` partition column, if the table has one, and the ride id.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import timestamp_literal
from tripflow.sources.archive import INGEST_DATE

NO_LAG = timedelta(0)


@dataclass(frozen=True)
class Batch:
    """One run's rows, plus the watermark and ``settled`` files (fingerprint to name) to save after processing."""

    rides: DataFrame
    mark: datetime | None
    known_count: int | None = None
    settled: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def row_count(self) -> int:
        return self.rides.count() if self.known_count is None else self.known_count


def is_after_watermark(watermark: datetime | None) -> Column:
    return (
        F.lit(True)
        if watermark is None
        else F.col("created_at") > timestamp_literal(watermark)
    )


def filter_created_between(
    df: DataFrame, after: datetime | None, up_to: datetime | None
) -> DataFrame:
    """Return rows with ``after < created_at <= up_to``. Either bound may be None."""
    return _prune_date_partitions(df, after, up_to).filter(_is_between(after, up_to))


def exclude_settled_files(df: DataFrame, settled: Mapping[str, str]) -> DataFrame:
    """Skip files fully processed by an earlier batch. Files modified since then are read again."""
    fingerprint = _file_fingerprint(df) if settled else None
    if fingerprint is None:
        return df
    return (
        df.withColumn("_stamp", fingerprint)
        .filter(f"_stamp NOT IN ({', '.join(settled)})")
        .drop("_stamp")
    )


def get_latest_created_at(df: DataFrame) -> datetime | None:
    return df.agg(F.max("created_at")).first()[0]


def compute_next_watermark(
    watermark: datetime | None, latest: datetime | None, lag: timedelta
) -> datetime | None:
    """Return the next batch's upper bound: ``latest - lag``, but never earlier than ``watermark``."""
    if latest is None:
        return watermark
    return latest - lag if watermark is None else max(watermark, latest - lag)


def get_next_batch(
    rides: DataFrame,
    watermark: datetime | None,
    cutoff: datetime | None = None,
    lag: timedelta = NO_LAG,
    settled: Mapping[str, str] | None = None,
) -> Batch:
    """Return the batch of rides after ``watermark``, with its upper bound fixed before processing starts.

    The bound is derived from the data, never from the system clock. ``cutoff`` excludes later rows, for
    backfills. ``lag`` defers the newest rows so that slow transactions have time to commit.

    Finding the bound scans two columns of the files that are not ``settled`` and collects one row per file.
    The batch reads only files with pending rows, and skips row groups outside the id range of those rows.
    """
    fingerprint = _file_fingerprint(rides)
    is_pending = _is_between(watermark, cutoff)
    ride_id = F.col("ride_id") if "ride_id" in rides.columns else F.lit(0)
    file_key = (
        F.lit(None)
        if fingerprint is None
        else F.struct(
            fingerprint.cast("string"), rides.metadataColumn("_metadata").file_name
        )
    )
    input_file_names = (
        {path.rpartition("/")[2] for path in rides.inputFiles()} if settled else ()
    )
    settled = {
        key: name for key, name in (settled or {}).items() if name in input_file_names
    }
    file_stats = (
        _prune_date_partitions(exclude_settled_files(rides, settled), watermark, cutoff)
        .groupBy(file_key.alias("file"))
        .agg(
            F.max("created_at").alias("end"),
            F.count_if(is_pending).alias("waiting"),
            F.max(F.when(is_pending, F.col("created_at"))).alias("latest"),
            F.array(
                F.min(F.when(is_pending, ride_id)), F.max(F.when(is_pending, ride_id))
            ).alias("ids"),
        )
        .collect()
    )
    up_to = compute_next_watermark(
        watermark,
        max((row.latest for row in file_stats if row.waiting), default=None),
        lag,
    )
    newly_settled = dict(
        row.file
        for row in file_stats
        if row.file and up_to and (row.end or up_to) <= up_to
    )
    if up_to == watermark:
        return Batch(rides.limit(0), watermark, 0, settled | newly_settled)
    rides = exclude_settled_files(
        rides,
        settled | dict(row.file for row in file_stats if row.file and not row.waiting),
    )
    if id_bounds := [
        bound for row in file_stats for bound in row.ids if bound is not None
    ]:
        rides = rides.filter(
            ride_id.isNull() | ride_id.between(min(id_bounds), max(id_bounds))
        )
    pending_count = None if lag else sum(row.waiting for row in file_stats)
    return Batch(
        filter_created_between(rides, watermark, up_to),
        up_to,
        pending_count,
        settled | newly_settled,
    )


def _is_between(after: datetime | None, up_to: datetime | None) -> Column:
    return (
        is_after_watermark(after)
        if up_to is None
        else is_after_watermark(after) & ~is_after_watermark(up_to)
    )


def _prune_date_partitions(
    df: DataFrame, after: datetime | None, up_to: datetime | None
) -> DataFrame:
    if INGEST_DATE in df.columns:
        df = df.filter(F.col(INGEST_DATE) >= after.date()) if after else df
        df = df.filter(F.col(INGEST_DATE) <= up_to.date()) if up_to else df
    return df


def _file_fingerprint(df: DataFrame) -> Column | None:
    """Return a hash of the path, size and modification time of each row's source file.

    Returns None unless ``df`` is a direct file scan: a filtered table may expose more of the same file next run.
    """
    if not df._jdf.queryExecution().analyzed().children().isEmpty():
        return None
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return F.xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
