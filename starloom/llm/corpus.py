"""Shared helpers for corpus operators: reading text and managing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from starloom.storage import files
from starloom.storage.scratch import Scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_FILE_BYTES = 128 << 20
_MAX_PARTITIONS = 64
# Spark and Python each hold several off-heap copies of a batch and do not release that memory.
ARROW_BATCH_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
_SHUFFLE_CLEANUP_SETTING = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
_STEP_SETTINGS = dict([ARROW_BATCH_SETTING, _SHUFFLE_CLEANUP_SETTING])


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from `input_dir`.

    Text processing is CPU-intensive, so a small single-file table is repartitioned across cores.
    """
    path = f"{input_dir.rstrip('/')}/{table_name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and files.total_bytes(spark, path) <= _SMALL_FILE_BYTES
    ):
        return df.repartition(
            min(spark.sparkContext.defaultParallelism, _MAX_PARTITIONS)
        )
    return df


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def row_key(df: DataFrame) -> Column:
    """Hash all columns into a key that, together with `doc_id`, identifies each distinct row."""
    columns = [df[index].cast("string") for index in range(len(df.columns))]
    return xxhash64(*columns, *(column.isNull() for column in columns))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables in the shared directory for a job with several large steps.

    A step's shuffle files are never read after its table is written, so they are cleaned up at
    that point: peak disk usage is that of the largest step, not the sum of all steps. Arrow
    batches sent to Python are capped by `ARROW_BATCH_SETTING`.
    """
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
