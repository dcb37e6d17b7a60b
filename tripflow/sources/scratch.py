"""Scratch storage for intermediate results that survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.filesystem import Folder

_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_working_folders: ContextVar[dict[str, SparkSession]] = ContextVar("working_folders")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without that setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tripflow-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage for the lifetime of the application."""
    folder = Folder(spark, shared_root(spark)).make_temporary_subfolder(
        f"tripflow-{purpose}"
    )
    _working_folders.get({})[folder] = spark
    return folder


def staged(frame: DataFrame, purpose: str = "step") -> DataFrame:
    """Materialize ``frame`` as Parquet in a new scratch folder, truncating its lineage.

    Downstream steps get column pruning and accurate size statistics. A checkpoint would retain the
    optimizer's size estimate, which every join multiplies. That leads to poor join plans and, in a loop,
    the estimate grows to so many digits that query planning stalls.
    """
    folder = create_scratch_folder(frame.sparkSession, purpose)
    frame.write.parquet(f"{folder}/rows")
    staged_df = frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")
    _staged_folders[staged_df] = folder
    return staged_df


def stage_with_total(
    frame: DataFrame, row_value: Column | int = 1, purpose: str = "step"
) -> tuple[DataFrame, int]:
    """Return the staged ``frame`` and the sum of ``row_value`` (the row count by default), observed on write."""
    observation = Observation()
    staged_df = staged(
        frame.observe(observation, F.sum(F.lit(row_value)).alias("total")), purpose
    )
    return staged_df, observation.get["total"] or 0


def release_staged(*dfs: DataFrame) -> None:
    """Delete the files of staged DataFrames that will not be read again. Unstaged DataFrames are ignored."""
    for df in dfs:
        if folder := _staged_folders.pop(df, None):
            _remove_folder(df.sparkSession, folder)


@contextmanager
def working_storage() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete scratch folders created in the block on exit. Yields a function that retains a staged DataFrame."""
    scope_folders = {}
    parent_folders = _working_folders.get({})
    token = _working_folders.set(scope_folders)

    def retain(df: DataFrame) -> DataFrame:
        parent_folders[_staged_folders[df]] = scope_folders.pop(_staged_folders[df])
        return df

    try:
        yield retain
    finally:
        _working_folders.reset(token)
        for folder, spark in scope_folders.items():
            _remove_folder(spark, folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _remove_folder(spark: SparkSession, folder: str) -> None:
    parent, _, name = folder.rpartition("/")
    Folder(spark, parent).remove_own(name)
