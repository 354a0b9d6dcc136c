"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.storage.files import FolderAllocator

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="starloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
        return shared_folder(spark)
    return folder.rstrip("/")


def application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory."""
    return f"{shared_folder(spark)}/starloom/{spark.sparkContext.applicationId}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{application_folder(spark)}/{label}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize `df` and truncate its lineage, for results reused by several steps."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class Scratch:
    """Context manager for temporary Parquet tables in the shared directory, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._prefix = f"{application_folder(spark)}/table-"
        self._folders = FolderAllocator(spark)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folders.remove()

    def table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Like `checkpoint`, but uses Parquet so later steps can read only part of a wide table."""
        folder = self._folders.new(self._prefix)
        df.write.partitionBy(*partition_by).parquet(folder)
        return df.sparkSession.read.schema(df.schema).parquet(folder)
