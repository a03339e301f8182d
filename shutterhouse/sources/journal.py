"""An append-only log of small JSON records on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from shutterhouse.errors import ConcurrentWriteError


class Folder:
    """A directory accessed via the Hadoop FileSystem API, on a local, HDFS or cloud path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(location)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a directory or file exists at this location."""
        return self._files.exists(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains `name`."""
        return self._files.exists(self._path(name))

    def read_text(self, name: str) -> str:
        """Return the content of a small file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file. Raise if it already exists."""
        temp_path = self._path(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise ConcurrentWriteError(
                f"Another writer published {self._path(name)} first."
            )

    def _path(self, name: str) -> Any:
        return self._path_class(self._root, name)


class Journal:
    """An append-only log of JSON records, one per file, numbered from 1."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)
        self._known = 0

    def __len__(self) -> int:
        """Find the last record number by exponential search to avoid listing a long journal."""
        last_number, step = self._known, 1
        while step:
            if self._folder.has(self._file_name(last_number + step)):
                last_number += step
                step *= 2
            else:
                step //= 2
        self._known = last_number
        return last_number

    def record(self, number: int) -> dict[str, Any]:
        """Return the record with the given number."""
        return json.loads(self._folder.read_text(self._file_name(number)))

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first."""
        return [self.record(number) for number in range(1, len(self) + 1)]

    def append(self, record: dict[str, Any], after: int) -> None:
        """Append a record. Raise if `after` is no longer the last record number."""
        self._folder.publish_text(self._file_name(after + 1), json.dumps(record))

    @staticmethod
    def _file_name(number: int) -> str:
        return f"{number:010d}.json"
