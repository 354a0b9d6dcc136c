"""Verify on real storage and data that an interrupted load can be safely retried."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag

from starloom.cleaning.exports import get_loadable_lines, select_load_columns
from starloom.loads.exports import insert_members, load_lines
from starloom.operators.rows import union_all
from starloom.schema import STAR_TABLES
from starloom.star import Star
from starloom.storage.scratch import Scratch
from starloom.storage.warehouse import Warehouse


def simulate_recovery(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Load the same records three times and count the rows visible to readers after each attempt.

    The first attempt simulates a killed job by writing the dimensions without committing. The
    second must succeed despite those partial writes, and the third must add no rows.
    """
    with Scratch(warehouse.spark) as scratch:
        lines = scratch.table(
            select_load_columns(get_loadable_lines(records), "row_id")
        )
        insert_members(warehouse.begin(), lines)
        row_counts = [_count_rows(warehouse.star(), attempt=1)]
        for attempt in (2, 3):
            load_lines(warehouse, lines)
            row_counts.append(_count_rows(warehouse.star(), attempt))
    previous_count = lag("filas", default=0).over(
        Window.partitionBy("tabla").orderBy("attempt")
    )
    return union_all(row_counts).withColumn("added", col("filas") - previous_count)


def _count_rows(star: Star, attempt: int) -> DataFrame:
    return union_all(
        star[table].selectExpr(
            f"{attempt} AS attempt",
            f"'{table.name}' AS tabla",
            "count(*) AS filas",
            f"count(DISTINCT {table.key}) AS distinct_keys",
        )
        for table in STAR_TABLES
    )
