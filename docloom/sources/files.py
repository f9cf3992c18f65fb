"""Read and write small metadata files, such as manifests and schemas, on any Hadoop-compatible file system."""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, self.path(name))

    def address(self) -> tuple[str, str, str]:
        """Return the scheme, authority and absolute path of the fully qualified location, as Spark resolves it."""
        uri = self._file_system.makeQualified(self._path_class(self.location)).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._file_system.globStatus(self._hadoop_path(pattern)) or ()
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        return self._file_system.getFileStatus(self._hadoop_path(name)).getLen()

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        self.write_text(
            name, json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n"
        )

    def write_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file. Fails instead of overwriting if the file already exists."""
        stream = self._file_system.create(self._hadoop_path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. The destination must not already exist."""
        if self.has(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._file_system.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise OSError(f"cannot rename {self.path(name)} to {self.path(new_name)}")

    def make_folder(self, name: str) -> None:
        """Create a subdirectory, which must not already exist."""
        if self.has(name):
            raise FileExistsError(self.path(name))
        self._file_system.mkdirs(self._hadoop_path(name))

    def make_temporary(self, name: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        self.make_folder(name)
        self._file_system.deleteOnExit(self._hadoop_path(name))
        return self.path(name)

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        self.make_folder(name)
        try:
            yield self.path(name)
        finally:
            self._file_system.delete(self._hadoop_path(name), True)

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._path_class(self.location).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


def read_json(spark: SparkSession, path: str) -> Any:
    folder, name = posixpath.split(path)
    return Folder(spark, folder or ".").read_json(name)
