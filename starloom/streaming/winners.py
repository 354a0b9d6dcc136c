"""An upsert table that keeps the highest-precedence row per key, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from starloom.operators.rows import create_empty_df
from starloom.storage import files
from starloom.storage.scratch import checkpoint
from starloom.storage.versions import Draft, Version, segment_of

# Small folders are compacted once a table has more than this many folders.
MAX_FOLDERS = 24


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps, per `key`, the row with the highest value of the SQL expression `merit`.

    `narrow` prunes the existing rows to those that may match the incoming ones.
    """

    name: str
    schema: str
    key: Sequence[str]
    merit: str
    narrow: Callable[[DataFrame, DataFrame], DataFrame]
    partition_by: Sequence[str] = ()

    def read(self, version: Version, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current row for each key."""
        return version.read(self.name, self.schema, folders)

    def challenge(self, draft: Draft, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Upsert `rows` (one per key); return the accepted rows and the existing ones they replace.

        Accepted rows are appended. Only files containing a replaced row are rewritten.
        """
        join_key = list(self.key)
        replaced_df = create_empty_df(draft.spark, self.schema)
        if draft.folders.get(self.name):
            self._merge_small_folders(draft)
            rows = checkpoint(rows)
            existing_df = self.narrow(
                draft.read(self.name, self.schema, located=True), rows
            )
            precedence_df = existing_df.selectExpr(
                *join_key, f"{self.merit} AS to_beat", "file"
            )
            joined_df = rows.join(precedence_df, join_key, "left")
            rows = checkpoint(
                joined_df.filter(f"file IS NULL OR {self.merit} > to_beat")
            )
            if affected_files := draft.take_files(self.name, rows):
                affected_df = self.read(draft, affected_files)
                updates_df = rows.filter("file IS NOT NULL")
                replaced_df = affected_df.join(updates_df, join_key, "semi")
                self._append(draft, affected_df.join(updates_df, join_key, "anti"))
        return self._append(draft, rows.drop("to_beat", "file")), replaced_df

    def _append(self, draft: Draft, rows: DataFrame) -> DataFrame:
        """Append rows sorted by key, so lookups can skip Parquet pages; return them as written."""
        sorted_df = rows.sortWithinPartitions(*self.partition_by, *self.key)
        return self.read(draft, [draft.append(self.name, sorted_df, self.partition_by)])

    def _merge_small_folders(self, draft: Draft) -> None:
        """Compact the smallest folders once the table has more than `MAX_FOLDERS`.

        A folder is merged only if that at least doubles its size, so each row is rewritten
        O(log n) times.
        """
        entries = draft.folders[self.name]
        if len(folders := set(map(segment_of, entries))) <= MAX_FOLDERS:
            return
        sizes = {
            folder: files.total_bytes(draft.spark, draft.path(self.name, folder))
            for folder in folders
        }
        folders_by_size = sorted(folders, key=sizes.get)
        running_totals = zip(
            folders_by_size, accumulate(map(sizes.get, folders_by_size))
        )
        cutoffs = [
            n
            for n, (folder, total) in enumerate(running_totals, 1)
            if 2 * sizes[folder] <= total
        ]
        if small_folders := folders_by_size[: max(cutoffs, default=0)]:
            draft.folders[self.name] = [
                name for name in entries if segment_of(name) not in small_folders
            ]
            rows = self.read(
                draft, [name for name in entries if segment_of(name) in small_folders]
            )
            self._append(draft, rows.repartitionByRange(*self.key))
