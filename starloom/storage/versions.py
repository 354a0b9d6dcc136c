"""Versioned Parquet tables with atomic multi-table commits.

Rows are only ever written to new folders. A numbered JSON manifest lists the folders that make
up each table, so publishing that one file commits changes to all tables atomically, and files
left behind by an interrupted job are never referenced.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.rows import create_empty_df
from starloom.storage import files


class ConcurrentChange(RuntimeError):
    """Another job published first. Rerunning the job builds on that job's result."""


def is_external(folder: str) -> bool:
    """Return whether a manifest entry is a read-only folder that a table was initialized from."""
    return ":/" in folder


def segment_of(folder: str) -> str:
    """Return the segment folder of a manifest entry, which may be a folder or a single file."""
    return folder.partition("/")[0]


def with_source_file(scan_df: DataFrame) -> DataFrame:
    """Add each row's source path as `file`. The input must come directly from a file reader."""
    return scan_df.selectExpr("*", "_metadata.file_path AS file")


class Version:
    """A snapshot of the tables under `location` at version `number`, by default the latest.

    Version 0 has no tables. `marks` are high-water marks published along with the rows, such
    as the highest key assigned or the last micro-batch applied.
    """

    def __init__(self, spark: SparkSession, location: str, number: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        if number is None:
            number = max(
                files.numbers(spark, f"{self.location}/_versions", "", ".json"),
                default=0,
            )
        self.number = number
        self.folders: dict[str, list[str]] = {}
        self.marks: dict[str, int] = {}
        if self.number:
            manifest = json.loads(files.read_text(spark, self._listing(self.number)))
            self.folders = manifest["folders"]
            self.marks = manifest["marks"]

    def _listing(self, number: int) -> str:
        return f"{self.location}/_versions/{number:08d}.json"

    def read(
        self,
        table: str,
        schema: str,
        folders: Sequence[str] | None = None,
        located: bool = False,
    ) -> DataFrame:
        """Read a table, or only the given folders of it. A missing table reads as empty.

        If `located` is true, include the source `file` column that `Draft.take_files` needs.
        """
        folders = self.folders.get(table, []) if folders is None else folders
        if not folders:
            return create_empty_df(
                self.spark, f"{schema}, file string" if located else schema
            )
        df = (
            self.spark.read.schema(f"{schema}, segment string")
            .option("basePath", f"{self.location}/{table}")
            .parquet(*(self.path(table, folder) for folder in folders))
        )
        return (with_source_file(df) if located else df).drop("segment")

    def path(self, table: str, folder: str) -> str:
        """Resolve a manifest entry to a path. Full URIs are external and returned unchanged."""
        return folder if is_external(folder) else f"{self.location}/{table}/{folder}"


class Draft(Version):
    """The uncommitted next version. It reads its own writes; others see none until `publish`.

    As a context manager it deletes its unpublished folders on exit.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._written = files.FolderAllocator(spark)

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def write(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a new folder of `table` and return its name. The manifest is unchanged."""
        folder = self._written.new(f"{self.location}/{table}/segment=")
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder.rpartition("/")[2]

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Append rows to a table and return the name of the new folder."""
        folder = self.write(table, df, partition_by)
        self.folders.setdefault(table, []).append(folder)
        return folder

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, which may be derived from the table itself."""
        self.folders[table] = [self.write(table, df)]

    def take_files(self, table: str, located: DataFrame) -> list[str]:
        """Remove the files containing `located` rows from the manifest and return them for `read`.

        The caller writes back any rows to retain. The remaining files in the affected folders are
        listed individually from now on, so a change rewrites only the files it touches.
        """
        file_rows = located.select("file").dropna().distinct().collect()
        target_paths = {files.normalize_scan_path(row.file) for row in file_rows}
        retained, removed = [], []
        for folder in self.folders.get(table, []) if target_paths else []:
            root = files.to_absolute_uri(self.spark, self.path(table, folder))
            if not any(
                path == root or path.startswith(f"{root}/") for path in target_paths
            ):
                retained.append(folder)
                continue
            all_files = files.walk(self.spark, root)
            data_files = [file for file in all_files if not files.is_hidden(file.name)]
            if is_external(folder) and any("/" in file.name for file in data_files):
                # Subfolders may encode partition columns, which reading a single file would lose.
                removed.append(folder)
                continue
            for file in data_files:
                (removed if file.path in target_paths else retained).append(
                    folder + file.path[len(root) :]
                )
        if target_paths and not removed:
            raise ValueError(f"{table} does not hold {min(target_paths)}")
        if removed:
            self.folders[table] = retained
        return removed

    def publish(self) -> None:
        """Commit all changes atomically, making them visible to readers."""
        manifest = json.dumps({"folders": self.folders, "marks": self.marks}, indent=1)
        # After any error but a conflict the commit may have succeeded, so its folders must stay.
        written, self._written = self._written, files.FolderAllocator(self.spark)
        try:
            files.create_text(self.spark, self._listing(self.number + 1), manifest)
        except FileExistsError as error:
            written.remove()
            raise ConcurrentChange(
                f"{self.location} changed while this job ran"
            ) from error
        self.number += 1
        written.remove(
            keep={segment_of(name) for name in chain(*self.folders.values())}
        )

    def discard(self) -> None:
        """Remove the unpublished folders that this draft wrote."""
        self._written.remove()
