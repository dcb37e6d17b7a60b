"""Expire old table versions and delete files used only by expired versions or aborted runs."""

from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import cutoffs
from tripflow.plans.partitioned_totals import DAILY_TOTALS
from tripflow.sources.scratch import create_scratch_folder
from tripflow.sources.tables import read_rides
from tripflow.sources.versioned import (
    DATA_PREFIX,
    ExpiredVersionError,
    Version,
    VersionedTable,
    publish_lock_name,
    expiry_marker_name,
)

_ABORTED = "given up"


@dataclass(frozen=True)
class ExpiryReport:
    """Cleanup results, including the ``unused`` paths that were skipped because another application wrote them."""

    versions: list[int]
    files: int
    size_bytes: int
    unused: list[str]

    def show(self) -> None:
        print(
            f"{len(self.versions)} versions expired; {self.files} files with {self.size_bytes} bytes removed."
        )
        if self.unused:
            print(
                "No version or run will use these paths again:", *self.unused, sep="\n"
            )


def expire_versions(table: VersionedTable, keep: int) -> ExpiryReport:
    """Expire all but the latest ``keep`` versions, making the older ones unreadable. Idempotent.

    Runs that have written data but not published are aborted and must restart from scratch. Folders that no
    retained version references are deleted if the current application wrote them. The rest are reported and
    are safe for the storage owner to remove.
    """
    if keep < 1:
        raise ValueError("the current version always stays")
    expired_versions = sorted(
        version.number for version in list_readable_versions(table)[keep:]
    )
    for number in expired_versions:
        with suppress(FileExistsError):
            table.folder.create_exclusively(expiry_marker_name(number), "")
    aborted_run_ids = {
        run_id
        for run_id in set(map(_parse_run_id, _find_unreferenced_paths(table)))
        if _try_abort_run(table, run_id)
    }
    deleted_sizes, skipped_paths = [], []
    # Re-read the versions, because a run may have published before it was aborted.
    for path in (
        path
        for path in _find_unreferenced_paths(table)
        if _parse_run_id(path) in aborted_run_ids
    ):
        files = table.folder.data_files(path)
        if table.folder.remove_own(path):
            deleted_sizes += files.values()
        else:
            skipped_paths.append(path)
    return ExpiryReport(
        expired_versions,
        len(deleted_sizes),
        sum(deleted_sizes),
        table.paths(skipped_paths),
    )


def list_readable_versions(table: VersionedTable) -> list[Version]:
    """Return the published versions that have not expired, newest first."""
    versions = []
    with suppress(ExpiredVersionError):
        for number in range(table.current().number, 0, -1):
            versions.append(table.version(number))
    return versions


def summary_version_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate retention on the daily totals: three runs, an abandoned run, expiry to two versions, a final run.

    Returns trips and revenue per pickup day and borough pair for every version that is still readable.
    """
    table = VersionedTable(spark, create_scratch_folder(spark, "totals"))
    rides = read_rides(spark, data_dir)
    for cutoff in (
        cutoffs.FIRST_FORTNIGHT_END,
        cutoffs.THIRD_WEEK_END,
        cutoffs.SECOND_FORTNIGHT_END,
    ):
        DAILY_TOTALS.prepare(table.current(), rides, cutoff).publish()
    # This run writes all of its data but never publishes.
    DAILY_TOTALS.prepare(table.current(), rides)
    expire_versions(table, keep=2).show()
    DAILY_TOTALS.prepare(table.current(), rides).publish()
    output_columns = [
        *DAILY_TOTALS.keys.names,
        F.col("trips").alias("total_trips"),
        "fare_total",
    ]
    version_dfs = (
        version.read(DAILY_TOTALS.dataset).select(
            F.lit(version.number).alias("version_no"), *output_columns
        )
        for version in list_readable_versions(table)
    )
    return reduce(DataFrame.union, version_dfs)


def _find_unreferenced_paths(table: VersionedTable) -> list[str]:
    """Return orphaned data paths. A version may reference a whole folder or only some of its partitions or files."""
    folder, unreferenced_paths = table.folder, []
    datasets = folder.subfolders(DATA_PREFIX) if folder.exists(DATA_PREFIX) else []
    data_paths = [
        f"{DATA_PREFIX}{dataset}/{name}"
        for dataset in datasets
        for name in folder.subfolders(DATA_PREFIX + dataset)
    ]
    referenced_paths = {
        path
        for version in list_readable_versions(table)
        for paths in version.folders.values()
        for path in paths
    }
    referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
    for path in sorted(set(data_paths) - referenced_paths):
        candidates = [path]
        if path in referenced_parents:
            candidates = [
                f"{path}/{name}" for name in folder.subfolders(path)
            ] or folder.data_files(path)
        unreferenced_paths += sorted(set(candidates) - referenced_paths)
    return unreferenced_paths


def _parse_run_id(path: str) -> str:
    """Extract the run id from a path of the form ``data/DATASET/VERSION-RUN-SUFFIX``."""
    return path.split("/")[2].split("-")[1]


def _try_abort_run(table: VersionedTable, run_id: str) -> bool:
    """Take a run's publish lock so that it can no longer publish. Return False if it is currently publishing."""
    try:
        table.folder.create_exclusively(publish_lock_name(run_id), _ABORTED)
    except FileExistsError:
        return table.folder.read_text(publish_lock_name(run_id)) == _ABORTED
    return True
