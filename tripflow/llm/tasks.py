"""Running numpy code inside Spark tasks, on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.sources.filesystem import Folder
from tripflow.sources.scratch import shared_root

Batches = Iterable[pa.RecordBatch]
Schema = StructType | str

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_initialised_applications: set[str] = set()


def map_batches(
    frame: DataFrame, function: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """``mapInArrow`` that leaves an idle worker holding no more memory than it needs."""

    def run(batches: Batches) -> Batches:
        # Memory that Arrow frees is then available to numpy too.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from function(batches)
        release_free_memory()

    _prepare_workers(frame.sparkSession)
    run.__name__ = getattr(function, "func", function).__name__
    return frame.mapInArrow(run, schema)


def map_groups(
    frame: DataFrame, key: str, function: Callable[[pa.Table], pa.Table], schema: Schema
) -> DataFrame:
    """Apply ``function`` to each group of a non-null integer ``key``, in the same workers as ``map_batches``."""

    def apply(batches: Batches) -> Batches:
        runs = (
            batch[run]
            for batch in batches
            for run in equal_value_slices(batch[key].to_numpy())
        )
        for _, group in groupby(runs, lambda run: run[key][0].as_py()):
            yield from function(pa.Table.from_batches(group)).to_batches()

    return map_batches(frame.repartition(key).sortWithinPartitions(key), apply, schema)


def release_free_memory() -> None:
    """Hand the memory that this process has freed back to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows whose ``text`` adds up to at most ``chunk_bytes`` beyond the first row's."""
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[rows]


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive, non-empty slices that each weigh at most ``limit`` beyond their first element."""
    return equal_value_slices(np.cumsum(weights) // limit)


def equal_value_slices(values: np.ndarray) -> list[slice]:
    cuts = np.flatnonzero(np.diff(values)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *cuts.tolist(), len(values)])
        if start < end
    ]


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets of their starts and of the end."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers in each run; runs may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs: the number of its run, and its place in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of integers, by the finaliser of SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A signed 64-bit hash of each string that is the same in every process."""
    data, offsets = strings_to_buffers(strings)
    _, places = run_indices(np.diff(offsets))
    return run_sums(splitmix64(places << 8 | data).view(np.int64), offsets)


def _prepare_workers(spark: SparkSession) -> None:
    """Keep Arrow batches small unless the session's owner has chosen a size, and send this package to the executors.

    If the package runs from an archive, ``--py-files`` has already sent it.
    """
    spark.conf.set(_BATCH_BYTES_CONF_KEY, spark.conf.get(_BATCH_BYTES_CONF_KEY, "8m"))
    context = spark.sparkContext
    if context.applicationId in _initialised_applications or not _PACKAGE_DIR.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    # Executors that join later fetch the archive too, so it has to last as long as the application.
    folder = Folder(
        spark,
        Folder(spark, shared_root(spark)).make_temporary_subfolder("tripflow-code"),
    )
    folder.create("tripflow-tasks.zip", content.getvalue())
    context.addPyFile(f"{folder.uri}/tripflow-tasks.zip")
    _initialised_applications.add(context.applicationId)
