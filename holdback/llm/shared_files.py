"""File I/O for Spark tasks on storage shared by the whole cluster.

Each task gives its files unique names and returns those names as rows. Spark commits the rows of only one attempt,
so files from failed or speculative attempts are never read and never overwrite other files.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def attempt_file_name(prefix: str, file_index: int, suffix: str) -> str:
    """Return a file name unique to this task attempt. Names sort by partition id, then by ``file_index``."""
    return f"{prefix}-{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:8]}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, fs_path = _locate(path)
    filesystem.create_dir(posixpath.dirname(fs_path))
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def write_file(path: str, content: bytes) -> None:
    """Write ``content`` to a new file."""
    with create_file(path) as sink:
        sink.write(content)


def write_file_atomically(path: str, content: bytes) -> None:
    """Write a temporary file and rename it into place. Use for content that is identical across task attempts."""
    temp_path = f"{path}.{uuid.uuid4().hex[:8]}.draft"
    write_file(temp_path, content)
    filesystem, fs_path = _locate(path)
    filesystem.move(_locate(temp_path)[1], fs_path)


def read_file(path: str) -> bytes:
    """Read an entire file."""
    with open_file(path) as source:
        return source.read()


def open_file(path: str) -> pa.NativeFile:
    """Open a file for range reads, memory-mapping it if the filesystem is locally mounted."""
    filesystem, fs_path = _locate(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(fs_path)
    )


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop does not percent-encode local paths, so avoid parsing them as URIs.
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)
