"""Publish reports and extracts to a fixed location, overwriting them on each run.

An output such as `<location>/eda_summary` is a plain directory that any tool can read. Each new
version is staged and moved into place only when complete, so a failed run leaves the previous
version intact. Replaced files are identified from each version's manifest and archived under
`_editions`. Nothing is deleted, and files not written by this library are left untouched.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.storage import files
from starloom.storage.scratch import new_folder

log = logging.getLogger(__name__)

# RFC 4180 CSV that preserves every value: null is an empty field and an empty string is "".
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_SUCCESS_MARKER = "_SUCCESS"


class Outputs:
    """Manages named outputs under `location`, by default a new path in the shared directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_folder(spark, "outputs")).rstrip("/")

    def folder(self, name: str) -> str:
        """Return an output's directory, which is the same for every run."""
        return f"{self.location}/{name}"

    def overwrite_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite an output as UTF-8 CSV with a header."""
        self._publish(name, df.write.options(**CSV_FORMAT).csv)

    def overwrite_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an output as Parquet and return a DataFrame that reads it back."""
        # Rebalancing keeps the file count per partition low while splitting skewed partitions.
        output_df = df.hint("rebalance", *partition_by) if partition_by else df
        self._publish(name, output_df.write.partitionBy(*partition_by).parquet)
        return self._read(name, df)

    def extend_table(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Append rows to a Parquet output, skipping those whose key already exists."""
        if files.exists(self.spark, self.folder(name)):
            df = df.join(self._read(name, df), list(key_columns), "anti")
            if df.isEmpty():
                return
        self._publish(name, df.hint("rebalance").write.parquet, replace=False)

    def _read(self, name: str, template_df: DataFrame) -> DataFrame:
        reader = self.spark.read.schema(template_df.schema).option(
            "pathGlobFilter", "part-*.parquet"
        )
        return reader.parquet(files.escape_glob(self.folder(name))).select(
            template_df.columns
        )

    def _publish(
        self, name: str, write: Callable[[str], None], replace: bool = True
    ) -> None:
        output_dir = self.folder(name)
        versions_dir = f"{self.location}/_editions/{name}"
        allocator = files.FolderAllocator(self.spark)
        try:
            write(staging_dir := allocator.new(f"{versions_dir}/staged-"))
            last_version = max(
                files.numbers(self.spark, versions_dir, "", ".json"), default=0
            )
            manifest = (
                files.read_text(self.spark, f"{versions_dir}/{last_version}.json")
                if last_version
                else "[]"
            )
            existing_files, new_files = self._names(output_dir), self._names(
                staging_dir
            )
            managed_files = existing_files.intersection(json.loads(manifest))
            replaced_files = managed_files if replace else set()
            new_files -= existing_files - replaced_files
            # Write the manifest first so the next run can finish the swap if this one is killed.
            manifest = json.dumps(sorted(managed_files | new_files))
            files.create_text(
                self.spark, f"{versions_dir}/{last_version + 1}.json", manifest
            )

            # Move the success marker out first and in last, so it is absent during the swap.
            to_archive = sorted(
                replaced_files, key=lambda file: file != _SUCCESS_MARKER
            )
            to_publish = sorted(new_files, key=lambda file: file == _SUCCESS_MARKER)
            moves = [
                (f"{output_dir}/{file}", f"{versions_dir}/{last_version}/{file}")
                for file in to_archive
            ]
            moves += [
                (f"{staging_dir}/{file}", f"{output_dir}/{file}") for file in to_publish
            ]
            files.move_all(self.spark, moves)
            log.info("Wrote edition %d of %s", last_version + 1, output_dir)
        finally:
            allocator.remove()

    def _names(self, folder: str) -> set[str]:
        return {file.name for file in files.walk(self.spark, folder)}
