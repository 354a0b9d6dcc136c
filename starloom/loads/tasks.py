"""Extract, transform and load as three tasks that an orchestrator runs and retries independently.

Each delivered file is a run. A task processes all of its pending runs, or one named run, in a
single pass and then commits one state row per run, which makes the task atomic. Hand-offs (the
data staged between tasks) are stored as Parquet to preserve types, empty strings and accents.
Their rows are scoped by `run_folder`. Runs share physical folders, because a folder for each of
millions of small runs would overload the storage; a run's state row records which folder it uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    expr,
    lit,
    translate,
    when,
)

from starloom.cleaning.exports import select_export_columns
from starloom.functions.measures import MONEY_TOTAL, cast_money_total, zero_if_null
from starloom.loads.exports import clean_file_lines, insert_file_lines
from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import create_empty_df, union_all
from starloom.schema import REQUIRED_COLUMNS, build_string_schema
from starloom.session import run_concurrently
from starloom.sources import deliveries
from starloom.storage.files import FolderAllocator, exists
from starloom.storage.outputs import CSV_FORMAT, Outputs
from starloom.storage.versions import Draft, Version
from starloom.storage.warehouse import Warehouse

CLEAN_EXPORT_NAME = "sales_data_clean"

_SCOPE_SCHEMA = "file_id bigint, run_folder string"
_RUN_SCHEMA = f"{_SCOPE_SCHEMA}, run_id string"
_RAW_SCHEMA = f"{_SCOPE_SCHEMA}, problem string, record_no bigint, {build_string_schema(REQUIRED_COLUMNS)}"
_OUTCOME_SCHEMA = "outcome string, extracted bigint, cleaned bigint"
_LOG_SCHEMA = (
    f"{_SCOPE_SCHEMA}, {_OUTCOME_SCHEMA}, facts_added bigint, sales_added {MONEY_TOTAL}"
)
# Schema of the state row that each task commits for every run it completes.
_TASK_STATE_SCHEMAS = {
    "extracted": f"{_RUN_SCHEMA}, origin string, hand_off string",
    "transformed": f"{_RUN_SCHEMA}, {_OUTCOME_SCHEMA}, hand_off string",
    "finished": _RUN_SCHEMA,
}


class UnknownRun(LookupError):
    """A task was started for a run that was never extracted."""


def run_folder(run_id: Column | str) -> Column:
    """Return a run's logical staging path, replacing characters that are unsafe in object stores."""
    return concat(lit("tmp/"), translate(run_id, ":+", "--"))


class LoadTasks:
    """ETL tasks for one warehouse. All state is persisted, so each can run in a new process."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._location = f"{warehouse.location}/tmp"
        self._own_hand_offs: dict[str, FolderAllocator] = {}

    def extract(self, files: DataFrame) -> None:
        """Stage the raw records of runs that have not been extracted yet."""
        with Draft(self._spark, self._location) as state:
            files = deliveries.find_new_deliveries(
                files, _read_completed_runs(state, "extracted")
            )
            if files is not None:
                scope_columns = {"run_folder": run_folder("run_id")}
                raw = deliveries.extract(deliveries.parse_files(files)).withColumns(
                    scope_columns
                )
                staging_folder = self._hand_off(
                    "raw", raw.drop("run_id", "received_at")
                )
                runs = files.select("file_id", "run_id", "origin").withColumns(
                    scope_columns
                )
                state.append(
                    "extracted", runs.withColumn("hand_off", lit(staging_folder))
                )
                state.publish()

    def transform(self, run_id: str | None = None) -> None:
        """Clean pending extracted runs, optionally filtered by `run_id`, and record each outcome."""
        with Draft(self._spark, self._location) as state:
            runs, folders = _get_pending_runs(state, "extracted", "transformed", run_id)
            if folders:
                raw = self._read(folders, _RAW_SCHEMA).join(runs, "file_id", "semi")
                staging_folder = self._hand_off("clean", clean_file_lines(raw))
                outcomes = _compute_outcomes(raw, self._read([staging_folder]))
                run_outcomes = outcomes.join(
                    runs.select("file_id", "run_id"), "file_id"
                )
                state.append(
                    "transformed",
                    run_outcomes.withColumn("hand_off", lit(staging_folder)),
                )
                state.publish()

    def load(
        self, outputs: Outputs, run_id: str | None = None, copy_all: bool = True
    ) -> None:
        """Load pending cleaned runs, optionally filtered by `run_id`, and overwrite the clean export.

        With `copy_all`, the export holds the lines of all these runs. Otherwise it holds only
        those of the latest run that was not rejected.
        """
        with Draft(self._spark, self._location) as state:
            runs, folders = _get_pending_runs(state, "transformed", "finished", run_id)
            if not folders:
                return
            lines = self._read(folders).join(
                runs.filter("outcome = 'loaded'"), "file_id", "semi"
            )
            latest_accepted = runs.filter("outcome IN ('loaded', 'empty')").agg(
                F.max("file_id")
            )
            (last_file_id,), _ = run_concurrently(
                self._spark, latest_accepted.first, lambda: self._publish(runs, lines)
            )
            if last_file_id is not None:
                export_lines = (
                    lines if copy_all else lines.filter(col("file_id") == last_file_id)
                )
                outputs.overwrite_csv(
                    CLEAN_EXPORT_NAME, select_export_columns(export_lines)
                )
                state.marks["last_copied"] = last_file_id
            state.append("finished", runs.select("file_id", "run_id", "run_folder"))
            state.publish()
        self._retire(state)

    def log(self) -> DataFrame:
        """Return the run log, with the outcome and totals of each finished run."""
        return self._warehouse.version().read("run_log", _LOG_SCHEMA)

    def states(self, outputs: Outputs) -> DataFrame:
        """Return each run's `state` and the facts and sales it added.

        `copy_lines` is the clean export's row count for the last exported run, and 0 for the rest.
        """
        state = Version(self._spark, self._location)
        unfinished, folders = _get_pending_runs(state, "extracted", "finished")
        failed_files = self._read(folders, _RAW_SCHEMA).filter("problem IS NOT NULL")
        unreadable = failed_files.join(unfinished, "file_id", "semi").select(
            "file_id", "problem"
        )
        exported_count = lit(0)
        if "last_copied" in state.marks and exists(
            self._spark, outputs.folder(CLEAN_EXPORT_NAME)
        ):
            reader = self._spark.read.options(**CSV_FORMAT, multiLine=True)
            row_count = reader.csv(outputs.folder(CLEAN_EXPORT_NAME)).count()
            exported_count = zero_if_null(
                when(col("file_id") == state.marks["last_copied"], row_count)
            )
        runs = _read_completed_runs(state, "extracted").join(
            unreadable, "file_id", "left"
        )
        return runs.join(self.log(), "file_id", "left").select(
            "file_id",
            "run_id",
            expr("nvl(outcome, IF(problem IS NULL, 'waiting', 'unreadable')) AS state"),
            zero_if_null("facts_added").alias("facts_added"),
            cast_money_total("sales_added").alias("sales_added"),
            exported_count.cast("bigint").alias("copy_lines"),
        )

    def locate(self, run_id: str) -> tuple[list[str], list[str]]:
        """Return the raw and clean staging folders of a run that has not been loaded yet."""
        state = Version(self._spark, self._location)
        raw_paths, clean_paths = (
            [
                f"{self._location}/{name}"
                for name in _get_pending_runs(state, task, "finished", run_id)[1]
            ]
            for task in ("extracted", "transformed")
        )
        return raw_paths, clean_paths

    def hand_offs(self, run_id: str) -> tuple[DataFrame, DataFrame]:
        """Return the raw records and clean lines staged so far for a run that is not yet loaded."""
        raw_paths, clean_paths = self.locate(run_id)
        empty_df = create_empty_df(self._spark, _RAW_SCHEMA)
        in_run = col("run_folder") == run_folder(lit(run_id))
        records = self._spark.read.parquet(*raw_paths) if raw_paths else empty_df
        lines = (
            self._spark.read.parquet(*clean_paths)
            if clean_paths
            else clean_file_lines(empty_df)
        )
        records = records.filter(in_run).filter("record_no > 0").drop("problem")
        return records, select_export_columns(lines.filter(in_run), "record_no")

    def _hand_off(self, stage: str, df: DataFrame) -> str:
        """Write `df` to a new staging folder and return its name relative to the tasks' location."""
        allocator = FolderAllocator(self._spark)
        df.write.parquet(folder := allocator.new(f"{self._location}/{stage}-"))
        self._own_hand_offs[name := folder.rpartition("/")[2]] = allocator
        return name

    def _read(self, folders: list[str], schema: str | None = None) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(*(f"{self._location}/{name}" for name in folders))

    def _publish(self, runs: DataFrame, lines: DataFrame) -> None:
        """Commit the star and run log together, so a retry cannot log a loaded run as adding nothing."""
        with self._warehouse.begin() as load:
            if "run_log" in load.draft.folders:
                runs = broadcast_if_small(
                    runs.join(
                        load.draft.read("run_log", _LOG_SCHEMA), "file_id", "anti"
                    )
                )
                lines = lines.join(runs, "file_id", "semi")
                if runs.isEmpty():
                    return
            inserted = insert_file_lines(load, lines).groupBy("file_id")
            inserted = inserted.agg(
                expr("count(*) AS facts_added"), F.sum("sales").alias("sales")
            )
            totals = {
                "facts_added": zero_if_null("facts_added"),
                "sales_added": cast_money_total("sales"),
            }
            run_log = runs.join(inserted, "file_id", "left").withColumns(totals)
            load.draft.append("run_log", run_log.drop("sales", "hand_off"))

    def _retire(self, state: Version) -> None:
        """Delete the staging folders written by this instance that no unfinished run needs."""
        if self._own_hand_offs:
            staged = union_all(
                [
                    _read_completed_runs(state, "extracted"),
                    _read_completed_runs(state, "transformed"),
                ]
            )
            unfinished = staged.join(
                _read_completed_runs(state, "finished"), "file_id", "anti"
            )
            for name in self._own_hand_offs.keys() - _folders(unfinished):
                self._own_hand_offs.pop(name).remove()


def _read_completed_runs(state: Version, task: str) -> DataFrame:
    return state.read(task, _TASK_STATE_SCHEMAS[task])


def _folders(runs: DataFrame) -> list[str]:
    return [run.hand_off for run in runs.select("hand_off").distinct().collect()]


def _get_pending_runs(
    state: Version, upstream_task: str, downstream_task: str, run_id: str | None = None
) -> tuple[DataFrame, list[str]]:
    """Return the runs completed upstream but not downstream, and their staging folders."""
    runs = _read_completed_runs(state, upstream_task)
    if run_id is not None:
        if (
            _read_completed_runs(state, "extracted")
            .filter(col("run_id") == run_id)
            .isEmpty()
        ):
            raise UnknownRun(f"No run named {run_id!r} was extracted")
        runs = runs.filter(col("run_id") == run_id)
    runs = runs.join(_read_completed_runs(state, downstream_task), "file_id", "anti")
    return tuple(
        run_concurrently(
            state.spark, lambda: broadcast_if_small(runs), lambda: _folders(runs)
        )
    )


def _compute_outcomes(raw: DataFrame, clean: DataFrame) -> DataFrame:
    extracted_counts = raw.groupBy("file_id", "run_folder").agg(
        expr("IF(count(problem) = 0, count(*) - 1, NULL) AS extracted")
    )
    cleaned_counts = clean.groupBy("file_id").agg(
        count("*").alias("lines"), bool_or("unfit").alias("has_unfit")
    )
    return extracted_counts.join(cleaned_counts, "file_id", "left").selectExpr(
        "file_id",
        "run_folder",
        """CASE WHEN extracted IS NULL THEN 'unreadable' WHEN lines IS NULL THEN 'empty'
                WHEN has_unfit THEN 'refused' ELSE 'loaded' END AS outcome""",
        "extracted",
        "IF(extracted IS NULL, NULL, coalesce(lines, 0)) AS cleaned",
    )
