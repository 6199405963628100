"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import os
import posixpath
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from pickmetrics.errors import UnsupportedFormatError


def detect_format(path: str, supported_formats: Collection[str]) -> str:
    """Return the lowercase format name from a path's extension, raising if it is unsupported."""
    suffix = posixpath.splitext(path.rstrip("/"))[1]
    file_format = suffix.removeprefix(".").lower()
    if file_format not in supported_formats:
        expected = ", ".join(f".{fmt}" for fmt in supported_formats)
        raise UnsupportedFormatError(
            f"unsupported format '{suffix}' of {path}; use {expected}"
        )
    return file_format


def path_exists(spark: SparkSession, path: str | None) -> bool:
    """Return whether the path is set and exists."""
    return bool(path) and Location(spark, path).exists()


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._to_hadoop(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def join(self, *parts: str) -> str:
        """Join path components onto this location's path."""
        return posixpath.join(self.path, *parts)

    def exists(self, *parts: str) -> bool:
        """Return whether this location, or the given subpath, exists."""
        return self._system.exists(self._hadoop(*parts))

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._hadoop()).getLen()

    def names(self, *parts: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(*parts):
            return []
        entries = self._system.listStatus(self._hadoop(*parts))
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def read_json(self, *parts: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._hadoop(*parts))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any, *parts: str) -> None:
        """Create or overwrite a small JSON file, creating parent directories as needed."""
        stream = self._system.create(self._hadoop(*parts), True)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()

    def publish_json(self, content: Any, *parts: str) -> bool:
        """Atomically create a JSON file. Return False if it already exists."""
        temp_parts = (*parts[:-1], f"_draft-{uuid.uuid4().hex}")
        source = self._hadoop(*temp_parts)
        target = self._hadoop(*parts)
        try:
            self.write_json(content, *temp_parts)
            if self._system.getUri().getScheme() != "file":
                return self._system.rename(source, target)
            # A local rename would overwrite an existing file, whereas a hard link fails.
            os.link(
                *(self._system.pathToFile(path).getPath() for path in (source, target))
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(source, False)

    def move_unless_taken(self, name: str, target: str) -> bool:
        """Move a subdirectory within the same file system. Return False if the target exists."""
        destination = self._to_hadoop(target)
        if self._system.exists(destination):
            return False
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._hadoop(name), destination):
            raise OSError(f"could not move {self.join(name)} to {target}")
        return True

    def own_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory owned by this run."""
        return OwnFolder(self, self._new_folder(prefix))

    def folder_until_exit(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        name = self._new_folder(prefix)
        self._system.deleteOnExit(self._hadoop(name))
        return self.join(name)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        name = self._new_folder(prefix)
        try:
            yield self.join(name)
        finally:
            self._system.delete(self._hadoop(name), True)

    def _new_folder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._hadoop(name))
        return name

    def _hadoop(self, *parts: str) -> Any:
        return self._to_hadoop(self.join(*parts))


class OwnFolder(Location):
    """A directory created by this run. A run only deletes data from directories it created."""

    def __init__(self, parent: Location, name: str) -> None:
        super().__init__(parent.spark, parent.join(name))
        self.name = name

    def remove(self, *parts: str) -> None:
        """Recursively delete this directory or the given subpath."""
        self._system.delete(self._hadoop(*parts), True)
