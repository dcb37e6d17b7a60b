"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible path."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems that support atomic create-if-absent, through a hard link or a non-overwriting rename.
_EXCLUSIVE_SCHEMES = {"file", "hdfs", "webhdfs", "swebhdfs"}

_owned_folders: set[str] = set()


class Folder:
    """A folder on local disk, HDFS or an object store; names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(self._path(path))
        self.uri = self._root.toString()
        self.is_exclusive = self.uri.partition(":")[0] in _EXCLUSIVE_SCHEMES

    def exists(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._system.listStatus(self._child(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def data_files(self, name: str) -> dict[str, int]:
        """Return the relative path and size of each file at or below ``name``, skipping hidden paths as Spark does."""
        base_path, file_sizes = self._child(name), {}
        for entry in self._system.listStatus(base_path):
            path = entry.getPath()
            if not (basename := path.getName()).startswith(("_", ".")):
                relative_path = name if path.equals(base_path) else f"{name}/{basename}"
                file_sizes |= (
                    self.data_files(relative_path)
                    if entry.isDirectory()
                    else {relative_path: entry.getLen()}
                )
        return file_sizes

    def make_subfolder(self, name: str) -> None:
        self._system.mkdirs(self._child(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name and register it as owned by this application, so ``remove_own`` can delete it."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _owned_folders.add(self._child(name).toString())
        return name

    def make_temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = self._child(self.new_name(prefix))
        self._system.mkdirs(folder)
        self._system.deleteOnExit(folder)
        return folder.toString()

    def remove_own(self, name: str) -> bool:
        """Delete a folder registered by ``new_name``, or a direct subfolder. Otherwise do nothing and return False."""
        folder = self._child(name)
        is_owned = not _owned_folders.isdisjoint(
            {folder.toString(), folder.getParent().toString()}
        )
        _owned_folders.discard(folder.toString())
        return is_owned and self._system.delete(folder, True)

    def move(self, name: str, new_name: str) -> None:
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"could not move {name} to {new_name} in {self.uri}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_exclusively(self, name: str, text: str) -> None:
        """Create a file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.pending"
        self.create(temp_name, text.encode())
        try:
            self._claim(self._child(temp_name), self._child(name))
        finally:
            self._system.delete(self._child(temp_name), False)

    @contextmanager
    def holding(self, name: str) -> Iterator[None]:
        """Hold an empty lock file for the duration of the block; raise ``FileExistsError`` if it already exists."""
        self.create_exclusively(name, "")
        try:
            yield
        finally:
            self._system.delete(self._child(name), False)

    def _claim(self, temp_path, target) -> None:
        if target.toUri().getScheme() == "file":
            # A POSIX rename silently overwrites its target, whereas a hard link fails if the target exists.
            os.link(temp_path.toUri().getPath(), target.toUri().getPath())
            return
        try:
            renamed = self._system.rename(temp_path, target)
        except Py4JJavaError:
            if not self._system.exists(target):
                raise
            renamed = False
        if not renamed:
            raise (FileExistsError if self._system.exists(target) else OSError)(
                target.toString()
            )

    def _child(self, name: str):
        return self._path(self._root, name)
