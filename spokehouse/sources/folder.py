"""A minimal wrapper around the Hadoop FileSystem API, for any file system Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import SparkSession


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._location = _java_class(self._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        # Absolute path including the scheme, matching the file paths that Spark reports.
        self.qualified_path = (
            self._files.makeQualified(self._location).toString().rstrip("/")
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        statuses = self._files.globStatus(self._child(pattern))
        paths = _java_class(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        # Serialize to "{path,path}" in the JVM, so the listing takes one Py4J call instead of several per entry.
        listing = _java_class(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            entry[:-1] for entry in listing.split(f"{self.qualified_path}/")[1:]
        )

    def walk(self) -> Iterator[str]:
        """Yield the relative paths of all nested files and folders, breadth-first."""
        pattern = "*"
        while names := self.glob(pattern):
            yield from names
            pattern += "/*"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def modified_at(self, name: str) -> datetime:
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._child(name)).getModificationTime() / 1000,
            UTC,
        )

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._child(name))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(content)

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.make(name)
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique staging name that Spark readers ignore. Anything left there is deleted on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def rename(self, name: str, new_name: str) -> None:
        target = self._child(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")
