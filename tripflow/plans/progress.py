"""Batch selection and progress tracking for incremental jobs."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tripflow.operators.batches import (
    NO_LAG,
    Batch,
    is_after_watermark,
    get_next_batch,
    exclude_settled_files,
)
from tripflow.sources.versioned import Dataset, Draft, Version

_SETTLED_FILES_KEY = "settled_files"


class Followed(NamedTuple):
    """A published table used as a source. Progress is tracked by version, not time, so late rides are never missed."""

    version: Version
    rides: Dataset


Source = DataFrame | Followed


def uses_watermark(version: Version) -> bool:
    return not version.progress.keys() & {"source_version", "streams"}


def filter_unprocessed_rides(version: Version, rides: DataFrame) -> DataFrame:
    """Return the rides after the version's watermark, skipping files that cannot contain any."""
    return exclude_settled_files(rides, version.note(_SETTLED_FILES_KEY)).filter(
        is_after_watermark(version.mark)
    )


def consume_batch(
    draft: Draft,
    source: Source,
    cutoff: datetime | None = None,
    lag: timedelta = NO_LAG,
) -> Batch:
    """Return the unprocessed rides and advance the draft's progress, which is published together with its data.

    A DataFrame source is batched by ``get_next_batch``. A job that switches from a watermark to a versioned
    source skips the rides up to that watermark, in the first batch only.
    """
    if isinstance(source, Followed):
        if cutoff or lag:
            raise ValueError(
                "a published table is followed by version, without a cutoff or a lag"
            )
        processed_version = draft.progress.get("source_version", 0)
        rides = source.version.read_appended_after(source.rides, processed_version)
        if source.version.number > processed_version:
            draft.progress["source_version"] = source.version.number
        if draft.mark and not processed_version:
            return Batch(rides.filter(is_after_watermark(draft.mark)), mark=None)
        return Batch(
            rides,
            mark=None,
            known_count=source.version.count_appended_after(
                source.rides, processed_version
            ),
        )
    if not uses_watermark(draft):
        raise ValueError(
            f"{draft.table.path} follows a table or a stream; its mark does not say what it holds"
        )
    settled_files = draft.note(_SETTLED_FILES_KEY)
    batch = get_next_batch(source, draft.mark, cutoff, lag, settled_files)
    if batch.mark != draft.mark:
        draft.progress["mark"] = batch.mark.isoformat()
        if batch.settled != settled_files:
            draft.set_note(_SETTLED_FILES_KEY, batch.settled)
    return batch
