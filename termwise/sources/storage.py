"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on the session's Hadoop file systems. Intended for marker and config files, not table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def children(self) -> list[Location]:
        """Return this directory's non-hidden entries sorted by name, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        names = [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        ]
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def any_file(self) -> Location | None:
        """Return any non-empty data file at or below this path, or ``None`` if there is none."""
        entries = self._file_system.listFiles(self._hadoop_path, True)
        while entries.hasNext():
            entry = entries.next()
            file = Location(self.spark, entry.getPath().toString())
            if not file.name.startswith(("_", ".")) and entry.getLen() > 0:
                return file
        return None

    def first_line(self) -> str:
        """Read this UTF-8 file up to the first line feed."""
        with closing(
            self._java("java.util.Scanner")(
                self._file_system.open(self._hadoop_path), "UTF-8"
            )
        ) as scanner:
            return scanner.findWithinHorizon(r"[^\n]*", 0) or ""

    def write(self, line: str) -> None:
        """Write one line of text to this file, overwriting any existing content."""
        with closing(self._file_system.create(self._hadoop_path)) as stream:
            stream.write(line.encode("utf-8"))

    def create(self, line: str = "") -> None:
        """Atomically create this file with one line of text. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        temp_file.write(line)
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(self.path)

    def temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._hadoop_path)
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self.temporary_child(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(temp_dir._hadoop_path)

    def _java(self, class_name: str) -> JavaObject:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
