"""Versioned Parquet tables with atomic publishing.

Spark writes every change to a new folder under ``data/``. Each version is a small manifest under
``_versions/``, written last, that records the data folders and the job's progress. As a result, readers
never see partial writes, an interrupted run leaves only unreferenced files, two runs cannot both publish
from the same base version, and earlier versions stay readable. Files are never overwritten.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.sources.filesystem import Folder
from tripflow.sources.schemas import conform_to_schema
from tripflow.sources.tables import create_empty_df

log = logging.getLogger(__name__)

Job = TypeVar("Job", bound=Callable)

_MAX_RESTARTS = 3
DATA_PREFIX = "data/"

# Set this to true to declare that only one job writes to a table at a time.
SINGLE_WRITER_SETTING = "spark.tripflow.singleWriter"


class StaleBaseError(RuntimeError):
    """Another run has published since this one started; retry from the current version."""


class ExpiredVersionError(LookupError):
    """The version has expired, and some of its files may have been deleted."""


def restarts_if_overtaken(job: Job) -> Job:
    """Retry a job on publish conflicts, up to ``_MAX_RESTARTS`` times. It must start by reading the stored state."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        for _ in range(_MAX_RESTARTS):
            try:
                return job(*args, **kwargs)
            except StaleBaseError as exc:
                log.warning("%s; starting over", exc)
        return job(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class Partitioning:
    """A partition spec for ``name=value`` folders. ``expression`` is SQL for a non-null, path-safe value.

    The partition value is derived and the source columns are retained, so null and ``''`` stay distinct.
    """

    name: str
    expression: str


@dataclass(frozen=True)
class Dataset:
    """One of the datasets that a table publishes atomically, such as its rides and its quarantined rows."""

    name: str
    schema: StructType
    partitioning: Partitioning | None = None

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the partition folder names for ``df``. Only one value per partition is collected to the driver."""
        partition_values = df.selectExpr(
            f"string({self.partitioning.expression})"
        ).distinct()
        return {
            f"{self.partitioning.name}={value}"
            for (value,) in partition_values.collect()
        }


class VersionedTable:
    """A table stored as numbered versions. Version 0 is the empty table and has no files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.folder = Folder(spark, self.path)

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so exponential search avoids a directory listing."""
        low, high = 0, 1
        while self.folder.exists(_manifest_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.exists(_manifest_name(mid)):
                low = mid
            else:
                high = mid
        return self.version(low)

    def version(self, version_number: int) -> Version:
        if version_number == 0:
            return Version(self, 0, folders={}, appended={}, progress={})
        if self.folder.exists(expiry_marker_name(version_number)):
            raise ExpiredVersionError(
                f"version {version_number} of {self.path} has expired"
            )
        return Version(
            self,
            version_number,
            **json.loads(self.folder.read_text(_manifest_name(version_number))),
        )

    def paths(self, folders: Iterable[str]) -> list[str]:
        """Resolve folders listed in a manifest to full paths that any Parquet reader can use."""
        return [
            f"{self.path}/{folder}" if folder.startswith(DATA_PREFIX) else folder
            for folder in folders
        ]

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft and publish it on exit, unless the block raises or changes no data."""
        base = self.current()
        draft = base.draft()
        yield draft
        if draft.folders != base.folders:
            draft.publish()


@dataclass
class Version:
    """A snapshot of the table. ``progress`` holds the state a job needs to resume from this version.

    ``appended_rows`` holds the row count of each append in this version, or None for a linked path.
    """

    table: VersionedTable
    number: int
    folders: dict[str, list[str]]
    appended: dict[str, list[str]]
    progress: dict
    appended_rows: dict[str, list[int | None]] = field(
        default_factory=dict, kw_only=True
    )

    @property
    def mark(self) -> datetime | None:
        """The high-water mark: source rows created up to this timestamp are in the table."""
        iso_timestamp = self.progress.get("mark")
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def folders_of(self, dataset: Dataset) -> list[str]:
        """Return the dataset's data folders, relative to the table path or, if linked, as full URIs."""
        return self.folders.get(dataset.name, [])

    def read(
        self, dataset: Dataset, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the dataset. If ``partitions`` is given, all others are pruned before file listing."""
        folders = self.folders_of(dataset)
        if partitions is not None:
            folders = [folder for folder in folders if _basename(folder) in partitions]
        return self._scan(dataset, folders)

    def read_appended_after(self, dataset: Dataset, version_number: int) -> DataFrame:
        """Read the rows appended after ``version_number``, up to and including this version."""
        versions = self._appending_after(dataset, version_number)
        return self._scan(
            dataset, (f for version in versions for f in version.appended[dataset.name])
        )

    def count_appended_after(self, dataset: Dataset, version_number: int) -> int | None:
        """Return the row count of ``read_appended_after``, or None if any append has no recorded count."""
        versions = self._appending_after(dataset, version_number)
        counts = [
            count
            for version in versions
            for count in version.appended_rows.get(dataset.name, [None])
        ]
        return None if None in counts else sum(counts)

    def draft(self, run_id: str | None = None) -> Draft:
        """Create a draft of the next version based on this one. Pass ``run_id`` to continue an earlier draft's run."""
        table = self.table
        if (
            not table.folder.is_exclusive
            and table.spark.conf.get(SINGLE_WRITER_SETTING, "").lower() != "true"
        ):
            raise PermissionError(
                f"two runs could both publish at {table.path}; if only one job writes, set {SINGLE_WRITER_SETTING}"
            )
        return Draft(
            table,
            self.number + 1,
            dict(self.folders),
            {},
            dict(self.progress),
            run_id or uuid.uuid4().hex,
        )

    def note(self, name: str) -> dict:
        """Read a sidecar file of progress state too large to repeat in every manifest; return ``{}`` if absent."""
        folders = self.folders.get(f"_{name}")
        return (
            json.loads(self.table.folder.read_text(f"{folders[0]}/note.json"))
            if folders
            else {}
        )

    def _appending_after(
        self, dataset: Dataset, version_number: int
    ) -> Iterator[Version]:
        versions = map(self.table.version, range(version_number + 1, self.number + 1))
        return (version for version in versions if dataset.name in version.appended)

    def _scan(self, dataset: Dataset, folders: Iterable[str]) -> DataFrame:
        if paths := self.table.paths(folders):
            return self.table.spark.read.schema(dataset.schema).parquet(*paths)
        return create_empty_df(self.table.spark, dataset.schema)


@dataclass
class Draft(Version):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until ``publish``."""

    run_id: str

    def set_note(self, name: str, content: dict) -> None:
        folder = self._new_folder(f"_{name}")
        self.table.folder.create(f"{folder}/note.json", json.dumps(content).encode())
        self.folders[f"_{name}"] = [folder]

    def replace(self, dataset: Dataset, df: DataFrame) -> None:
        """Replace the entire dataset with ``df``."""
        self.folders[dataset.name] = self._write(dataset, df)

    def append(self, dataset: Dataset, df: DataFrame) -> int:
        """Append ``df`` and return the row count observed during the write."""
        folders, count = self._write_counted(dataset, df)
        if count:
            self._add(dataset, folders, count)
        return count

    def link(self, dataset: Dataset, path: str) -> None:
        """Append an existing Parquet path by reference, without copying it. The path is never modified."""
        self._add(dataset, [Folder(self.table.spark, path).uri], count=None)

    def replace_partitions(
        self, dataset: Dataset, partitions: Collection[str], df: DataFrame
    ) -> None:
        """Replace the given partitions with ``df``, leaving the files of all other partitions unchanged."""
        retained_folders = [
            folder
            for folder in self.folders_of(dataset)
            if _basename(folder) not in partitions
        ]
        self.folders[dataset.name] = retained_folders + self._write(dataset, df)

    def upsert(
        self,
        dataset: Dataset,
        updates_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> set[str]:
        """Rewrite the partitions affected by ``updates_df`` as ``merge(existing rows + updates)``.

        Returns the affected partitions. ``updates_df`` is evaluated twice, so cache it if it is expensive.
        """
        affected_partitions = dataset.partitions_of(updates_df)
        if affected_partitions:
            union_df = self.read(dataset, affected_partitions).unionByName(
                conform_to_schema(updates_df, dataset.schema)
            )
            self.replace_partitions(dataset, affected_partitions, merge(union_df))
        return affected_partitions

    def rewrite(
        self,
        dataset: Dataset,
        files: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> tuple[list[str], int, int]:
        """Apply ``transform`` to the rows in ``files`` and write them to new folders, not yet added to the draft.

        Returns the new folders, the input row count and the output row count.
        """
        source_df = self._scan(dataset, files)
        folders, written_count = self._write_counted(dataset, transform(source_df))
        # Count the input separately to detect lost rows. Observing the scan would also count a sampling pass.
        return folders, source_df.count(), written_count

    def publish(self, **progress) -> Version:
        """Commit data and progress atomically. Fails if another run already published this version number."""
        manifest = {
            "folders": self.folders,
            "appended": self.appended,
            "appended_rows": self.appended_rows,
            "progress": self.progress | progress,
        }
        manifest_json = json.dumps(manifest, default=datetime.isoformat)
        try:
            with self.table.folder.holding(publish_lock_name(self.run_id)):
                self.table.folder.create_exclusively(
                    _manifest_name(self.number), manifest_json
                )
        except FileExistsError as exc:
            reason = f"already has a version {self.number}, or a clean-up has given this run up"
            raise StaleBaseError(f"{self.table.path} {reason}") from exc
        log.info("published version %d of %s", self.number, self.table.path)
        return Version(self.table, self.number, **json.loads(manifest_json))

    def _add(self, dataset: Dataset, folders: list[str], count: int | None) -> None:
        self.folders[dataset.name] = self.folders_of(dataset) + folders
        self.appended[dataset.name] = self.appended.get(dataset.name, []) + folders
        self.appended_rows[dataset.name] = self.appended_rows.get(dataset.name, []) + [
            count
        ]

    def _new_folder(self, name: str) -> str:
        return self.table.folder.new_name(
            f"{DATA_PREFIX}{name}/{self.number}-{self.run_id}"
        )

    def _write_counted(self, dataset: Dataset, df: DataFrame) -> tuple[list[str], int]:
        observation = Observation()
        folders = self._write(
            dataset, df.observe(observation, F.count("*").alias("rows"))
        )
        # Empty input produces no partitions, and Spark eliminates the empty stage along with its observed count.
        return folders, observation.get["rows"] if folders else 0

    def _write(self, dataset: Dataset, df: DataFrame) -> list[str]:
        folder = self._new_folder(dataset.name)
        df = conform_to_schema(df, dataset.schema)
        partitioning = dataset.partitioning
        if partitioning is None:
            df.write.parquet(f"{self.table.path}/{folder}")
            return [folder]
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rebalanced_df = df.withColumn(
            partitioning.name, F.expr(partitioning.expression)
        ).hint("rebalance", partitioning.name)
        rebalanced_df.write.partitionBy(partitioning.name).parquet(
            f"{self.table.path}/{folder}"
        )
        return [f"{folder}/{name}" for name in self.table.folder.subfolders(folder)]


def expiry_marker_name(version_number: int) -> str:
    return f"_versions/{version_number:010d}.expired"


def publish_lock_name(run_id: str) -> str:
    """Return the name of a run's publish lock. Cleanup acquires it permanently before deleting the run's files."""
    return f"_claims/{run_id}"


def _manifest_name(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]
