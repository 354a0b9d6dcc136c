"""Streaming warehouse loads. They are idempotent, so replaying a micro-batch is safe."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from starloom.cleaning.staging import sound, typed_customers
from starloom.loads.exports import load_files
from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import first_per_key
from starloom.schema import CUSTOMERS, FACTS
from starloom.sources.deliveries import as_deliveries, find_new_deliveries
from starloom.sources.inputs import read_deliveries
from starloom.sources.listing import list_delivered_files
from starloom.storage import files
from starloom.storage.versions import Draft
from starloom.storage.warehouse import Warehouse
from starloom.streaming.runner import for_each_batch
from starloom.streaming.winners import UpsertTable

log = logging.getLogger(__name__)

_PROCESSED_FILES_SCHEMA = "file_id bigint, origin string"
_CHANGE_ORDER = ("batch_no", *CUSTOMERS.attributes)
_CUSTOMER_CHANGES = UpsertTable(
    "customer_changes",
    f"{CUSTOMERS.schema}, batch_no int",
    CUSTOMERS.natural_key,
    merit=f"struct({', '.join(_CHANGE_ORDER)})",
    narrow=lambda existing_df, rows: existing_df.join(
        broadcast_if_small(rows.select("cliente_id")), "cliente_id"
    ),
)


def write_file_loads(
    stream_df: DataFrame, warehouse: Warehouse, location: str
) -> DataStreamWriter:
    """Load the files of the landing table at `location` into the star schema as they arrive.

    Spark splits a backlog into batches by Parquet file modification time, which may not follow
    `file_id` order. Each micro-batch therefore also loads every pending file with a lower ID.
    """

    def load_batch(batch_df: DataFrame) -> None:
        max_file_id = batch_df.agg(F.max("file_id")).first()[0]
        deliveries_df = read_deliveries(warehouse.spark, location)
        _load_pending_deliveries(
            warehouse, deliveries_df.filter(col("file_id") <= max_file_id)
        )

    return for_each_batch(
        stream_df.select("file_id"), f"{warehouse.location}/_progress/files", load_batch
    )


def write_folder_loads(
    stream_df: DataFrame, warehouse: Warehouse, location: str, charset: str
) -> DataStreamWriter:
    """Run `load_folder` on every micro-batch."""
    checkpoint_location = f"{warehouse.location}/_progress/csv"
    return for_each_batch(
        stream_df,
        checkpoint_location,
        lambda _: load_folder(warehouse, location, charset),
    )


def load_folder(warehouse: Warehouse, location: str, charset: str) -> None:
    """Load the pending files under `location`, including those that Spark doesn't list."""
    delivered_files = list_delivered_files(warehouse.spark, location)
    _load_pending_deliveries(
        warehouse, as_deliveries(warehouse.spark, delivered_files, charset)
    )


def _load_pending_deliveries(warehouse: Warehouse, deliveries_df: DataFrame) -> None:
    """Load the unprocessed deliveries, then mark them as processed.

    Stored facts are immutable, so if a file lands after one with a higher ID was loaded, its rows
    for the order line keys they share are ignored. The file is listed in the quarantine as late.
    """
    with Draft(warehouse.spark, f"{warehouse.location}/_progress/taken") as progress:
        pending_df = find_new_deliveries(
            deliveries_df, progress.read("files", _PROCESSED_FILES_SCHEMA)
        )
        if pending_df is None:
            return
        min_file_id, max_file_id = pending_df.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        pending_df = pending_df.filter(col("file_id") >= min_file_id)
        if min_file_id < (
            high_water_mark := progress.marks.get("file_id", min_file_id)
        ):
            log.warning(
                "File %d landed after file %d was loaded", min_file_id, high_water_mark
            )
            late_df = pending_df.filter(col("file_id") < high_water_mark).select(
                "file_id", "run_id", "origin"
            )
            warehouse.quarantine.extend_table("late_files", late_df, ["origin"])
        load_files(warehouse, pending_df)
        progress.append("files", pending_df.select("file_id", "origin"))
        progress.marks["file_id"] = max(max_file_id, high_water_mark)
        progress.publish()


def get_baseline_fact_key(warehouse: Warehouse) -> int:
    """Return the highest fact key when the file stream first started, persisted across restarts."""
    baseline_path = f"{warehouse.location}/_progress/key_before_stream"
    if not files.exists(warehouse.spark, baseline_path):
        files.create_text(
            warehouse.spark, baseline_path, str(warehouse.begin().highest_key(FACTS))
        )
    return int(files.read_text(warehouse.spark, baseline_path))


def write_customer_changes(
    changes_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert staged customers into the dimension. The highest batch wins, in any arrival order."""
    checkpoint_location = f"{warehouse.location}/_progress/customers"
    return for_each_batch(
        changes_df, checkpoint_location, partial(_merge_customers, warehouse)
    )


def _merge_customers(warehouse: Warehouse, rows: DataFrame) -> None:
    """Upsert each customer's latest change, tracking it in a side table to reject stale updates."""
    descending_order = [f"{name} DESC" for name in _CHANGE_ORDER]
    changes_df = first_per_key(
        sound(typed_customers(rows)), ["cliente_id"], descending_order
    )
    with warehouse.begin() as transaction:
        upserted_df, _ = _CUSTOMER_CHANGES.challenge(transaction.draft, changes_df)
        transaction.upsert(CUSTOMERS, upserted_df.drop("batch_no"))


def read_customers(warehouse: Warehouse) -> DataFrame:
    """Read the customer dimension, with the `last_batch` that the stream applied to each row."""
    version = warehouse.version()
    last_batches_df = _CUSTOMER_CHANGES.read(version).selectExpr(
        "cliente_id", "batch_no AS last_batch"
    )
    return warehouse.star(version.number).customers.join(
        last_batches_df, "cliente_id", "left"
    )
