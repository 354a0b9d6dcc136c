"""Helpers to read landing tables as streams and apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.schema import LANDING_SCHEMAS
from starloom.sources.inputs import has_table
from starloom.storage.versions import Draft

# Maximum number of files per micro-batch. If unset, a batch reads all available files.
FILES_PER_BATCH_SETTING = "spark.starloom.stream.filesPerBatch"


def read_stream(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Stream a landing table's existing and future files, oldest first, with a fixed schema."""
    if not has_table(spark, location, table):
        raise FileNotFoundError(f"The input {location} has no table {table}")
    reader = spark.readStream.schema(LANDING_SCHEMAS[table])
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern: it is the only way the file source accepts a single-file table.
    return reader.parquet(f"{location.rstrip('/')}/{{{table}.parquet}}")


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_location: str,
    process_batch: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a writer for `process_batch`, which must be idempotent: restarts can replay a batch."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_location)
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))


def write_exactly_once(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, Draft], object],
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to the tables at `location` exactly once.

    The batch ID is published with the changes made by `process_batch`, so a batch replayed after
    a restart is detected and skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with Draft(stream_df.sparkSession, location) as draft:
            if batch_id > draft.marks.get("batch", -1):
                process_batch(batch_df, draft)
                draft.marks["batch"] = batch_id
                draft.publish()
            else:
                # Stateful operators save their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.option("checkpointLocation", f"{location}/_progress")
    return writer.foreachBatch(process_batch_once)


def run_stream(writer: DataStreamWriter, interval: str | None = None) -> None:
    """Process the available data and stop, or keep triggering at `interval`, e.g. "5 minutes"."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
