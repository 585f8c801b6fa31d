"""Folder listing and small-file I/O on any Hadoop-compatible file system: HDFS, an object store or local disk."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_READ_CHUNK_BYTES = 1 << 12
_LINE_END_PATTERN = re.compile(rb"\n|\r(\n|(?=.))")

# Folders created by this run, keyed by parent. Only these are ever deleted.
_own_folders: defaultdict[str, set[str]] = defaultdict(set)


class FileEntry(NamedTuple):
    name: str
    path: str
    size: int
    modified_ms: int
    is_folder: bool


class Files:
    """A wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the absolute path as a percent-encoded URI, for libraries that do not use Hadoop."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder sorted by name, skipping hidden files as Spark does. For a file, return its own entry."""
        entries = []
        for status in self._system.listStatus(self._path(path)):
            full_path = status.getPath().toString()
            name = full_path.rpartition("/")[2]
            if not name.startswith(("_", ".")):
                size = status.getLen()
                modified_ms = status.getModificationTime()
                entries.append(
                    FileEntry(name, full_path, size, modified_ms, status.isDirectory())
                )
        return sorted(entries)

    def has_subfolders(self, path: str) -> bool:
        return self._system.getContentSummary(self._path(path)).getDirectoryCount() > 1

    def other_folders(self, parent: str, excluded_paths: Collection[str]) -> list[str]:
        entries = self.entries(parent) if self.exists(parent) else []
        return [
            entry.path
            for entry in entries
            if entry.is_folder and entry.path not in excluded_paths
        ]

    def read(self, path: str) -> bytes:
        """Read an entire file into memory. Intended for small files."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def first_line(self, path: str) -> bytes:
        """Read a text file's first line, regardless of length, including any line terminator."""
        stream = self._system.open(self._path(path))
        buffer = b""
        try:
            while not (eol := _LINE_END_PATTERN.search(buffer)) and (
                chunk := stream.readNBytes(len(buffer) + _READ_CHUNK_BYTES)
            ):
                buffer += chunk
        finally:
            stream.close()
        return buffer[: eol.end()] if eol else buffer

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Return a unique absolute folder path under ``parent`` and register it as owned by this run."""
        parent = self.absolute(parent)
        folder = f"{parent}/{prefix}{uuid4().hex}"
        _own_folders[parent].add(folder)
        return folder

    def discard(self, folder: str) -> None:
        """Delete a folder returned by ``new_folder``. Raises ``KeyError`` for any other folder."""
        _own_folders[folder.rpartition("/")[0]].remove(folder)
        self._system.delete(self._path(folder), True)

    def discard_own(self, parent: str, retained_paths: Collection[str]) -> None:
        """Delete the folders this run created in ``parent``, except those in ``retained_paths``."""
        for folder in _own_folders[self.absolute(parent)].difference(retained_paths):
            self.discard(folder)
