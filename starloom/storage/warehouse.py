"""Star schema storage and atomic load transactions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from starloom.operators.constraints import (
    check_references,
    check_constraints,
    orphan_facts,
)
from starloom.operators.joins import broadcast_if_small
from starloom.operators.keys import fill_surrogate_keys
from starloom.operators.rows import first_per_key, create_empty_df, union_all
from starloom.schema import DIMENSIONS, FACTS, ORDER_LINE_KEY, STAR_TABLES, Table
from starloom.session import run_concurrently
from starloom.star import ORDER_YEAR, Star
from starloom.storage import files
from starloom.storage.outputs import Outputs
from starloom.storage.scratch import checkpoint
from starloom.storage.versions import Draft, Version, is_external, with_source_file

log = logging.getLogger(__name__)

# Only selects the strategy for the referential integrity check; it doesn't affect the result.
SMALL_DIMENSION_BYTES = 32 << 20


class LoadRefused(ValueError):
    """A load would violate a star schema constraint, so none of its changes were published."""


class Warehouse:
    """The star schema under `location`. Until the first load all five tables read as empty."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.quarantine = Outputs(spark, f"{self.location}/quarantine")

    def version(self, number: int | None = None) -> Version:
        """Return a published version, by default the latest."""
        return Version(self.spark, self.location, number)

    def star(self, number: int | None = None) -> Star:
        """Return a snapshot of the star schema at one version, unaffected by later loads."""
        version = self.version(number)
        return Star(lambda table: _read(version, table))

    def added_between(
        self, table: Table, earlier: Version, later: Version
    ) -> DataFrame | None:
        """Return the rows inserted between two versions, or None if the table was rewritten."""
        old_folders = earlier.folders.get(table.name, [])
        new_folders = later.folders.get(table.name, [])
        if new_folders[: len(old_folders)] != old_folders:
            return None
        return _read(later, table, new_folders[len(old_folders) :]).drop(ORDER_YEAR)

    def flag_new_rows(self, table: Table, since: Version) -> DataFrame:
        """Read a published table, flagging rows added after `since` as `is_new` (appends only)."""
        added_df = self.added_between(table, since, self.version())
        if added_df is None:
            raise ValueError(f"{table.name} was rewritten after version {since.number}")
        existing_df = (
            _read(since, table).drop(ORDER_YEAR).withColumn("is_new", lit(False))
        )
        return existing_df.unionByName(added_df.withColumn("is_new", lit(True)))

    def start_from(self, table_locations: Mapping[Table, str]) -> None:
        """Publish existing Parquet tables as the first version, without copying their rows.

        They are read in place and never modified.
        """
        draft = Draft(self.spark, self.location)
        if draft.number:
            raise FileExistsError(f"{self.location} already holds a star")
        for table, location in table_locations.items():
            draft.folders[table.name] = [files.to_absolute_uri(self.spark, location)]
        draft.publish()

    def set_aside(self, name: str, rejected_df: DataFrame) -> None:
        """Write the rows rejected by a load as a new version of a quarantine table."""
        self.quarantine.overwrite_table(name, rejected_df.hint("rebalance"))

    def compact(self) -> None:
        """Compact each table into one folder of fewer, larger files, preserving rows and keys."""
        with Draft(self.spark, self.location) as draft:

            def compact_table(table: Table) -> None:
                existing_df = _read(draft, table).drop(ORDER_YEAR)
                df, sort_columns, partition_by = _partition_for_write(
                    existing_df, table
                )
                df = df if partition_by else df.hint("rebalance")
                folder = draft.write(
                    table.name, df.sortWithinPartitions(*sort_columns), partition_by
                )
                draft.folders[table.name] = [folder]

            if not draft.number:
                raise FileNotFoundError(f"{self.location} holds no star")
            run_concurrently(
                self.spark, *(partial(compact_table, table) for table in STAR_TABLES)
            )
            draft.publish()

    def begin(self) -> LoadTransaction:
        """Start a load. In a `with` block it is published on success or rolled back on error."""
        return LoadTransaction(Draft(self.spark, self.location))


class LoadTransaction:
    """A set of changes to the star schema that is published atomically.

    Different tables may be changed from different threads, but each table only once per load.
    """

    def __init__(self, draft: Draft):
        self.draft = draft
        self._base = Version(draft.spark, draft.location, draft.number)
        self._incoming: dict[Table, DataFrame] = {}

    def __enter__(self) -> LoadTransaction:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        with self.draft:
            if exc_type is None:
                self.publish()

    def __getitem__(self, table: Table) -> DataFrame:
        """Read a table, including this load's uncommitted changes."""
        return _read(self.draft, table).drop(ORDER_YEAR)

    def insert(self, dimension: Table, df: DataFrame) -> DataFrame:
        """Insert and return the members missing from a dimension; existing ones are unchanged."""
        df = df.join(self[dimension], list(dimension.natural_key), "anti")
        # The date dimension has a second unique column, supplied by the incoming rows.
        if (
            not dimension.has_surrogate_key
            and dimension.key not in dimension.natural_key
        ):
            df = df.join(self[dimension], dimension.key, "anti")
        return self.append(dimension, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows that are known to be new, and return them as written.

        Extra columns, such as a row's origin, are also written and returned, but are not part
        of the star schema.
        """
        folder, written_df = self._write(table, df)
        if folder:
            self.draft.folders.setdefault(table.name, []).append(folder)
        return written_df

    def upsert(self, dimension: Table, df: DataFrame) -> DataFrame:
        """Insert rows into a dimension or update their attributes, preserving surrogate keys.

        Unchanged rows are skipped, and only the files containing an updated member are
        rewritten. Like `append`, returns the rows written, here with an `is_new` flag.
        """
        natural_key = list(dimension.natural_key)
        attributes = struct(*dimension.attributes)
        surrogate_key = [dimension.key] if dimension.has_surrogate_key else []
        df = broadcast_if_small(
            _cast_to_table_schema(df, dimension).drop(*surrogate_key)
        )
        existing_df = self.located(dimension).join(df, natural_key, "semi")
        existing_df = (
            first_per_key(existing_df, natural_key, surrogate_key)
            if surrogate_key
            else existing_df
        )
        existing_df = existing_df.select(
            *natural_key, *surrogate_key, "file", attributes.alias("stored")
        )
        joined_df = df.join(existing_df, natural_key, "left").withColumn(
            "is_new", isnull("file")
        )
        changes_df = checkpoint(
            joined_df.filter(~attributes.eqNullSafe(col("stored"))).drop("stored")
        )
        self.remove(dimension, changes_df.filter("NOT is_new"))
        return self.append(dimension, changes_df.drop("file"))

    def remove(self, table: Table, located: DataFrame) -> None:
        """Delete the `located` rows from a table."""
        self.rewrite(table, located, lambda df: df.join(located, table.key, "anti"))

    def located(self, table: Table) -> DataFrame:
        """Read a table, including this load's uncommitted changes and each row's source `file`."""
        return _read(self.draft, table, located=True).drop(ORDER_YEAR)

    def rewrite(
        self,
        table: Table,
        located: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files containing `located` rows, applying `transform` to all rows in them.

        The caller is responsible for validating the transformed rows.
        """
        if affected_files := self.draft.take_files(table.name, located):
            transformed_df = transform(
                _read(self.draft, table, affected_files).drop(ORDER_YEAR)
            ).select(table.columns)
            df, sort_columns, partition_by = _partition_for_write(transformed_df, table)
            self.draft.append(
                table.name, df.sortWithinPartitions(*sort_columns), partition_by
            )

    def key_lookup(self, dimension: Table) -> DataFrame:
        """Return the surrogate key for each natural key.

        Tables that a warehouse was initialized from may have duplicate natural keys. Loads then
        use and update the member with the lowest surrogate key, which prevents join fan-out.
        """
        grouped = self[dimension].groupBy(*dimension.natural_key)
        return grouped.agg(F.min(dimension.key).alias(dimension.key))

    def highest_key(self, table: Table) -> int:
        """Return the highest surrogate key so far. Only a warehouse's first load scans for it."""
        if table.key not in self.draft.marks:
            # A key referenced only by an orphan fact must not be assigned to a new member either.
            key_dfs = (
                _read(self._base, source).selectExpr(table.key)
                for source in {table, FACTS}
            )
            max_key = union_all(key_dfs).selectExpr(f"max({table.key})").first()[0]
            self.draft.marks[table.key] = max_key or 0
        return self.draft.marks[table.key]

    def publish(self) -> None:
        """Validate the new rows and publish them. A load with no changes creates no version."""
        metrics = {row.tabla: row for row in self._validate()}
        for table in self._incoming:
            if table.has_surrogate_key:
                max_key = max(self.highest_key(table), metrics[table.name].highest_key)
                self.draft.marks[table.key] = max_key
        if self.draft.folders != self._base.folders:
            for table in STAR_TABLES:
                self.draft.folders.setdefault(table.name, [])
            self.draft.publish()
            row_counts = {name: row.filas for name, row in metrics.items()}
            log.info(
                "Published version %d of %s: %s",
                self.draft.number,
                self.draft.location,
                row_counts,
            )

    def _validate(self) -> list[Row]:
        """Validate the rows as written and return each table's `check_constraints` metrics."""
        if not self._incoming:
            return []
        checks = [check_constraints(self._incoming).collect]
        if FACTS in self._incoming:
            checks.append(self._check_references)
        results = run_concurrently(self.draft.spark, *checks)
        violations = [
            f"{metrics.tabla}: {metrics[metric_name]} {metric_name}"
            for metrics in chain(*results)
            for metric_name in ("bad_rows", "repeated_keys", "orphan_facts")
            if metric_name in metrics and metrics[metric_name]
        ]
        if violations:
            raise LoadRefused("; ".join(sorted(violations)))
        return results[0]

    def _check_references(self) -> list[Row]:
        """Check new facts' foreign keys: one aggregation for small dimensions, else lookups."""
        draft = self.draft
        dimension_bytes = sum(
            files.total_bytes(draft.spark, draft.path(table.name, folder))
            for table in DIMENSIONS
            for folder in draft.folders.get(table.name, [])
        )
        check = (
            check_references
            if dimension_bytes <= SMALL_DIMENSION_BYTES
            else orphan_facts
        )
        return check(
            self._incoming[FACTS], {table: self[table] for table in DIMENSIONS}
        ).collect()

    def _write(self, table: Table, df: DataFrame) -> tuple[str | None, DataFrame]:
        """Assign keys and write rows; return the folder (None if empty) and the rows read back."""
        if table in self._incoming:
            raise ValueError(f"This load has already changed {table.name}")
        df = _cast_to_table_schema(df, table)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        df, sort_columns, partition_by = _partition_for_write(df, table)
        if table.has_surrogate_key:
            df = fill_surrogate_keys(
                df, table.key, sort_columns, self.highest_key(table)
            )
        folder = self.draft.write(table.name, df, partition_by)
        written_df = self.draft.read(table.name, schema, [folder]).drop(ORDER_YEAR)
        if written_df.isEmpty():
            return None, create_empty_df(self.draft.spark, schema)
        self._incoming[table] = written_df
        return folder, written_df


def _read(
    version: Version,
    table: Table,
    folders: Sequence[str] | None = None,
    located: bool = False,
) -> DataFrame:
    """Read a star table from its managed folders and the external ones it was initialized from."""
    folders = version.folders.get(table.name, []) if folders is None else folders
    external_paths = [
        files.escape_glob(folder) for folder in folders if is_external(folder)
    ]
    managed_folders = [folder for folder in folders if not is_external(folder)]
    dfs = []
    if external_paths:
        df = version.spark.read.schema(table.schema).parquet(*external_paths)
        df = with_source_file(df) if located else df
        dfs.append(_with_year(df) if table is FACTS else df)
    if managed_folders or not external_paths:
        schema = (
            f"{table.schema}, {ORDER_YEAR} bigint" if table is FACTS else table.schema
        )
        dfs.append(version.read(table.name, schema, managed_folders, located))
    return union_all(dfs)


def _cast_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    input_columns = df.columns
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.type}) AS {field.name}"
            for field in table.fields
        ),
        *(name for name in input_columns if name not in table.columns),
    )


def _partition_for_write(
    df: DataFrame, table: Table
) -> tuple[DataFrame, Sequence[str], Sequence[str]]:
    """Return the rows distributed for writing, with their sort columns and partition columns.

    Facts are partitioned by year; each file covers a few months and is sorted by day. Monthly
    partitions would turn the late-arriving lines of every small load into dozens of tiny files.
    """
    if table is not FACTS:
        return df, table.natural_key, ()
    with_month_df = _with_year(df).selectExpr("*", "fecha_key div 100 AS month")
    rebalanced_df = with_month_df.hint("rebalance", "month").drop("month")
    return rebalanced_df, (ORDER_YEAR, "fecha_key", *ORDER_LINE_KEY), (ORDER_YEAR,)


def _with_year(facts_df: DataFrame) -> DataFrame:
    return facts_df.selectExpr("*", f"fecha_key div 10000 AS {ORDER_YEAR}")
