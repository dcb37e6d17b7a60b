"""Compact the small files produced by frequent loads, without blocking concurrent loads."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.operators.batches import filter_created_between
from tripflow.operators.keyed import broadcast_if_small, null_safe_join
from tripflow.operators.repeats import get_latest_rows
from tripflow.plans.corrections import CURRENT_RIDES
from tripflow.plans.feed_merge import CONFLICTS
from tripflow.plans.loads import INCOMPLETE, RAW_RIDES, REJECTS
from tripflow.plans.summary_job import SummaryJob
from tripflow.sources.schemas import PAIR_COLUMNS, RIDES
from tripflow.sources.scratch import create_scratch_folder
from tripflow.sources.tables import read_rides
from tripflow.sources.versioned import (
    DATA_PREFIX,
    Dataset,
    Partitioning,
    StaleBaseError,
    VersionedTable,
    restarts_if_overtaken,
)

TARGET_FILE_BYTES = 128 * 2**20

_HOURLY_RIDES = Dataset(
    RAW_RIDES.name,
    RIDES,
    Partitioning("created_hour", "concat(to_date(created_at), '-', hour(created_at))"),
)


@dataclass(frozen=True)
class FileReplacement:
    """A dataset's old entries and their replacements, with file and row counts before and after compaction."""

    dataset: Dataset
    old: set[str]
    new: list[str]
    files: tuple[int, int]
    rows: tuple[int, int]


@dataclass(frozen=True)
class Compaction:
    """Compacted files that have been written but not yet published."""

    table: VersionedTable
    run_id: str
    swaps: list[FileReplacement]

    @restarts_if_overtaken
    def publish(self) -> "Compaction":
        """Atomically replace the files in the latest version, preserving loads since the compaction began.

        Compacted rows are not recorded as appends, so downstream incremental jobs do not reprocess them.
        """
        draft = self.table.current().draft(self.run_id)
        for swap in self.swaps:
            entries = draft.folders_of(swap.dataset)
            if not swap.old <= set(entries):
                raise StaleBaseError(
                    f"another run has merged files of {self.table.path}"
                )
            draft.folders[swap.dataset.name] = [
                entry for entry in entries if entry not in swap.old
            ] + swap.new
        if self.swaps:
            draft.publish()
        return self

    def show(self) -> None:
        template = "{}: {} files merged into {}; {} rows before and {} after."
        print(
            "\n".join(
                template.format(s.dataset.name, *s.files, *s.rows) for s in self.swaps
            )
            or "Nothing to merge."
        )


def prepare_compaction(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> Compaction:
    """Compact files smaller than ``target_bytes``, leaving larger and linked files unchanged.

    The output is sorted by id, so later loads can skip most files when checking for duplicates. Rows in raw
    tables are unchanged; in a table of corrected rides, superseded rows within the compacted files are dropped.
    """
    draft, swaps = table.current().draft(), []
    for dataset in (RAW_RIDES, REJECTS, INCOMPLETE, CONFLICTS, CURRENT_RIDES):
        files_by_entry = {
            entry: table.folder.data_files(entry)
            for entry in draft.folders_of(dataset)
            if entry.startswith(DATA_PREFIX)
        }
        small_files = {
            file: size
            for files in files_by_entry.values()
            for file, size in files.items()
            if size < target_bytes
        }
        if len(small_files) < 2:
            continue
        old_entries = {
            entry
            for entry, files in files_by_entry.items()
            if small_files.keys() & files.keys()
        }
        large_files = sorted(
            file
            for entry in old_entries
            for file in files_by_entry[entry]
            if file not in small_files
        )
        transform = partial(
            _repartition_and_sort_by_id,
            dataset,
            max(1, sum(small_files.values()) // target_bytes),
        )
        (compacted_path,), rows_before, rows_after = draft.rewrite(
            dataset, small_files, transform
        )
        if rows_before != rows_after and dataset != CURRENT_RIDES:
            raise RuntimeError(
                f"merging made {rows_after} rows of {rows_before}; {table.path} is unchanged"
            )
        files = len(small_files), len(table.folder.data_files(compacted_path))
        swaps.append(
            FileReplacement(
                dataset,
                old_entries,
                [*large_files, compacted_path],
                files,
                (rows_before, rows_after),
            )
        )
    return Compaction(table, draft.run_id, swaps)


def raw_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three loads of hourly files, a compaction concurrent with the third, and a downstream summary.

    Returns the stored raw rides, each with its borough pair's trip count from the summary as ``pair_trips``.
    """
    folder = create_scratch_folder(spark, "compaction")
    rides = read_rides(spark, data_dir)
    raw_table = VersionedTable(spark, f"{folder}/rides")
    job = SummaryJob(spark, f"{folder}/summary")
    periods = pairwise(
        [None, cutoffs.SECOND_FORTNIGHT_END, cutoffs.LAST_DAY_START, None]
    )

    def load_next_period() -> None:
        with raw_table.change() as draft:
            draft.append(_HOURLY_RIDES, filter_created_between(rides, *next(periods)))

    load_next_period()
    job.catch_up(raw_table.current(), RAW_RIDES)
    load_next_period()
    compaction = prepare_compaction(raw_table)
    load_next_period()
    compaction.publish().show()
    pair_trips_df = job.catch_up(raw_table.current(), RAW_RIDES).summary.select(
        *PAIR_COLUMNS, "total_trips"
    )
    joined_df = null_safe_join(
        raw_table.current().read(RAW_RIDES),
        broadcast_if_small(pair_trips_df),
        PAIR_COLUMNS,
        "left",
    )
    return joined_df.select(
        *RIDES.names, F.zeroifnull("total_trips").alias("pair_trips")
    )


def _repartition_and_sort_by_id(
    dataset: Dataset, files: int, rows: DataFrame
) -> DataFrame:
    rows = get_latest_rows(rows) if dataset == CURRENT_RIDES else rows
    # The second and third columns reduce skew in the rejects when one ride is resent many times.
    sort_columns = rows.columns[:3]
    return rows.repartitionByRange(files, *sort_columns).sortWithinPartitions(
        *sort_columns
    )
