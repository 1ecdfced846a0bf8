"""Utilities for small JSON files and folder listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def generate_unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix`` to avoid name collisions between runs."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())
        self._reserved: set[str] = set()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._locate()):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._locate())
        )

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the folder."""
        return self._system.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a subfolder."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file in the folder."""
        if not self.holds(name):
            raise FileNotFoundError(join_path(self.path, name))
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Write a JSON file, creating the folder if needed and overwriting any existing file."""
        content = json.dumps(
            document, indent=2, ensure_ascii=False, default=str
        ).encode()
        stream = self._system.create(self._locate(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, name: str, document: Any) -> None:
        """Atomically create a JSON file by renaming a temp file. Raise ``FileExistsError`` if it already exists."""
        temp_name = generate_unique_name(".draft")
        self.write_json(temp_name, document)
        if self.holds(name) or not self._system.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(
                f"{join_path(self.path, name)} was created by another writer"
            )
        self._reserved.add(name)

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name for a subfolder that the caller will write."""
        name = generate_unique_name(prefix)
        self._reserved.add(name)
        return name

    def discard_own(self, keep: set[str]) -> None:
        """Delete entries this instance published or reserved, except those in ``keep``. Other entries are never deleted."""
        for name in self._reserved - keep:
            self._system.delete(self._locate(name), True)
        self._reserved &= keep

    def _locate(self, *parts: str) -> Any:
        return self._hadoop_path(join_path(self.path, *parts))
