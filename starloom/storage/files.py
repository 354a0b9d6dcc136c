"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so they can access the same locations as Spark, with
the same credentials.
"""

from __future__ import annotations

import os
import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import SparkSession

# URI scheme of files on a local or network-mounted drive.
LOCAL_SCHEME = "file:"


class StoredFile(NamedTuple):
    """File metadata: full `path`, `name` relative to the listing root, size and mtime in ms."""

    path: str
    name: str
    length: int
    modified: int


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def normalize_scan_path(file_path: str) -> str:
    """Convert a scan's `_metadata.file_path` to the format used by `to_absolute_uri` and `walk`."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(file_path))


def as_uri(path: str) -> str:
    """Percent-encode a path; the inverse of `normalize_scan_path`."""
    return quote(path, safe="/:@")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([][*?{}\\])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file because any component of `name` is hidden."""
    return any(part.startswith(("_", ".")) for part in name.split("/"))


def walk(spark: SparkSession, location: str) -> list[StoredFile]:
    """Recursively list the files at or under `location`, including empty and hidden files."""
    fs, root = _get_fs_and_path(spark, location)

    def walk_hadoop(folder, prefix: str) -> Iterator[StoredFile]:
        for entry in fs.listStatus(folder):
            path = entry.getPath().toString()
            name = prefix + path.rpartition("/")[2]
            if entry.isDirectory():
                yield from walk_hadoop(entry.getPath(), f"{name}/")
            else:
                yield StoredFile(
                    path, name, entry.getLen(), entry.getModificationTime()
                )

    root_uri = fs.makeQualified(root).toString()
    if root_uri.startswith(LOCAL_SCHEME) and os.path.isdir(
        folder := root_uri.removeprefix(LOCAL_SCHEME)
    ):
        return sorted(_walk_local(folder, ""))
    return sorted(walk_hadoop(root, "")) if fs.exists(root) else []


def _walk_local(folder: str, prefix: str) -> Iterator[StoredFile]:
    """Recursively list a local directory in Python, avoiding six JVM calls per file.

    Like Hadoop, this skips checksum files and entries that are deleted during the listing.
    """
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.name.startswith(".") and entry.name.endswith(".crc"):
                continue
            path, name = LOCAL_SCHEME + entry.path, prefix + entry.name
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield from _walk_local(entry.path, f"{name}/")
                else:
                    status = entry.stat()
                    yield StoredFile(
                        path, name, status.st_size, status.st_mtime_ns // 10**6
                    )


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Move files without overwriting. If a move fails, roll back the earlier ones."""
    completed_moves = []
    try:
        for source, target in moves:
            (fs, src_path), (_, dst_path) = _get_fs_and_path(
                spark, source
            ), _get_fs_and_path(spark, target)
            fs.mkdirs(dst_path.getParent())
            if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
                raise OSError(f"Cannot move {source} to {target}")
            completed_moves.append((fs, src_path, dst_path))
    except BaseException:
        for fs, src_path, dst_path in reversed(completed_moves):
            fs.rename(dst_path, src_path)
        raise


def numbers(
    spark: SparkSession, folder: str, prefix: str = "", suffix: str = ""
) -> list[int]:
    """Return n for each entry in `folder` named <prefix><n><suffix>, in ascending order."""
    fs, path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    pattern = re.compile(rf"{re.escape(prefix)}(\d+){re.escape(suffix)}")
    matches = (pattern.fullmatch(entry.getPath().getName()) for entry in entries)
    return sorted(int(match[1]) for match in matches if match)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically; raise FileExistsError if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(location)


class FolderAllocator:
    """Allocates unique directory paths and tracks them, so cleanup removes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def new(self, prefix: str) -> str:
        """Allocate a directory path made of `prefix` and a random suffix."""
        folder = prefix + uuid4().hex
        self._folders.append(folder)
        return folder

    def remove(self, keep: Collection[str] = ()) -> None:
        """Delete the directories allocated so far, except those whose name is in `keep`."""
        while self._folders:
            fs, path = _get_fs_and_path(self._spark, self._folders.pop())
            if path.getName() not in keep:
                fs.delete(path, True)
