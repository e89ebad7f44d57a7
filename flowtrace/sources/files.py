"""File utilities for any Hadoop-compatible file system. None of these operations delete data."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for Hadoop FileSystem operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _open(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last path in ``folder`` that matches the glob pattern, or None."""
        fs, hadoop_path = self._open(f"{folder}/{pattern}")
        matches = fs.globStatus(hadoop_path)
        return matches[-1].getPath().toString() if matches else None

    def names_in(self, folder: str) -> list[str]:
        fs, hadoop_path = self._open(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        fs, hadoop_path = self._open(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint of the path, size and modification time, for change detection."""
        fs, hadoop_path = self._open(path)
        return f"{self.absolute(path)} {self.size(path)} {fs.getFileStatus(hadoop_path).getModificationTime()}"

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        fs, hadoop_path = self._open(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, path: str, content: Any) -> None:
        self.create(path, json.dumps(content, indent=1).encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        fs, hadoop_path = self._open(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def replace_folder(self, path: str, write: Callable[[str], None]) -> None:
        """Call ``write`` on a temporary folder, then move that folder to ``path``.

        If the write fails, the existing contents are left in place. On success, they are moved
        to the sibling ``_replaced`` folder.
        """
        parent, name = posixpath.split(path.rstrip("/"))
        unique_name = f"{name}-{uuid.uuid4().hex}"
        temp_path = posixpath.join(parent, "_drafts", unique_name)
        write(temp_path)
        if self.exists(path):
            self.move(path, posixpath.join(parent, "_replaced", unique_name))
        self.move(temp_path, path)
