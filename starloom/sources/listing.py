"""List and scan the delivered files in an input location, regardless of file name."""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from starloom.storage import files
from starloom.storage.files import StoredFile

GZIP_SUFFIX = ".gz"
# A task emits a batch once its buffered file contents reach this size.
BATCH_BYTES = 8 << 20

# Exclude Parquet tables, in-progress writes, and metadata written by Spark or this library.
_EXCLUDED_FILES_PATTERN = re.compile(
    r"\.parquet(/|$)|\._COPYING_$|(^|/)_(SUCCESS$|(temporary|versions|progress|editions)/)"
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def list_delivered_files(spark: SparkSession, location: str) -> list[StoredFile]:
    """List delivered files of any name and size at or under `location`, oldest first."""
    _require_exists(spark, location)
    delivered_files = (
        file
        for file in files.walk(spark, location)
        if not _EXCLUDED_FILES_PATTERN.search(file.name)
    )
    return sorted(delivered_files, key=lambda file: (file.modified, file.name))


def stream_file_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Stream the paths of files arriving under `location`, without reading their contents."""
    _require_exists(spark, location)
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    return reader.option("recursiveFileLookup", True).load(location).select("path")


def path_key(path: str) -> str:
    """Hash a path into the join key that `source_path_key` computes for its `scan_files` rows."""
    return hashlib.sha256(path.encode()).hexdigest()


def scan_files(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read exactly the given files, adding the `source` column used by `source_path_key`.

    Spark skips file names starting with `_` or `.`, even when they are passed explicitly. Such
    files are mounted in ViewFs under their `path_key`, which avoids copying them.
    """
    hidden_paths = {path for path in paths if files.is_hidden(path.rpartition("/")[2])}
    mount_table = f"delivered{path_key(' '.join(sorted(hidden_paths)))[:32]}"
    aliases = {
        path: path_key(path) + GZIP_SUFFIX * path.endswith(GZIP_SUFFIX)
        for path in hidden_paths
    }
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": files.as_uri(path)
        for path, alias in aliases.items()
    }
    load_paths = [f"viewfs://{mount_table}/{alias}" for alias in aliases.values()]
    load_paths += [
        files.escape_glob(path) for path in paths if path not in hidden_paths
    ]
    return (
        reader.options(**mount_options)
        .load(load_paths)
        .selectExpr(
            "*", "_metadata.file_path AS source", "_metadata.file_block_start AS split"
        )
    )


def source_path_key() -> Column:
    """Derive the `path_key` column from a row's `source` path."""
    alias_expr = r"regexp_extract(source, r'^viewfs://delivered\w{32}/(\w{64})')"
    path_expr = r"regexp_replace(url_decode(replace(source, '+', '%2B')), r'^(\w+):///', '$1:/')"
    return expr(
        f"coalesce(nullif({alias_expr}, ''), sha2({path_expr}, 256)) AS path_key"
    )


def read_local_bytes(path: Column) -> Column:
    """Read the bytes of `LOCAL_SCHEME` files directly in the task that processes each path.

    `scan_files` would launch a task to look up each path and send all hidden names to every task.
    """

    @arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for paths in batches:
            contents, buffered_bytes = [], 0
            for count, file_path in enumerate(paths.to_pylist(), start=1):
                with open(file_path.partition(":")[2], "rb") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= BATCH_BYTES or count == len(paths):
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0

    return read_files(path)


def decompress_gzip(content: Column) -> Column:
    """Decompress gzip content, returning null if it is corrupt."""

    def try_decompress(data: bytes) -> bytes | None:
        try:
            return gzip.decompress(data)
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return None

    @arrow_udf("binary")
    def gunzip(contents: pa.Array) -> pa.Array:
        return pa.array(
            [try_decompress(data.as_py()) for data in contents], pa.binary()
        )

    return gunzip(content)


def _require_exists(spark: SparkSession, location: str) -> None:
    if not files.exists(spark, location):
        raise FileNotFoundError(f"The input {location} does not exist")
