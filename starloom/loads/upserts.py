"""Upserts of staged batches into one dimension. Invalid rows are quarantined and the rest merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from starloom.operators.joins import broadcast_if_small
from starloom.operators.rows import first_per_key, repeated_keys, union_all
from starloom.schema import Table
from starloom.session import run_concurrently
from starloom.storage.scratch import checkpoint
from starloom.storage.warehouse import Warehouse


def merge_batches(
    warehouse: Warehouse,
    dimension: Table,
    valid_rows: DataFrame,
    invalid_rows: DataFrame | None = None,
) -> DataFrame:
    """Upsert valid rows in ascending `batch_no` order and return the merged dimension.

    A key that is duplicated within a batch is ambiguous, so its rows are quarantined along with
    `invalid_rows`. Every row overwrites all attributes, so only the latest row per key is applied.
    Returned rows include their `change` type and the `last_batch` that wrote them.
    """
    natural_key = list(dimension.natural_key)
    valid_rows = checkpoint(valid_rows)
    batch_key = ["batch_no", *natural_key]
    duplicate_keys = broadcast_if_small(repeated_keys(valid_rows, batch_key))
    latest = first_per_key(
        valid_rows.join(duplicate_keys, batch_key, "anti"),
        natural_key,
        ["batch_no DESC"],
    )
    quarantined = valid_rows.join(duplicate_keys, batch_key, "semi").withColumn(
        "reason", lit("repeated_key")
    )
    if invalid_rows is not None:
        quarantined = union_all([invalid_rows, quarantined])
    before = warehouse.star()[dimension]
    with warehouse.begin() as load:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.set_aside(dimension.name, quarantined),
            lambda: load.upsert(dimension, latest.drop("batch_no")),
        )
    merged = _with_change_type(dimension, before, warehouse.star()[dimension])
    return merged.join(
        latest.selectExpr(*natural_key, "batch_no AS last_batch"), natural_key, "left"
    )


def _with_change_type(
    dimension: Table, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Add a `change` column to `after` that marks each row as inserted, updated or unchanged."""
    attributes = struct(*dimension.attributes)
    previous = before.select(dimension.key, attributes.alias("stored"))
    change_type = (
        when(isnull("stored"), "inserted")
        .when(col("stored") == attributes, "unchanged")
        .otherwise("updated")
    )
    return (
        after.join(previous, dimension.key, "left")
        .withColumn("change", change_type)
        .drop("stored")
    )
