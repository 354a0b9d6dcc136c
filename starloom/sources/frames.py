"""Ingest order lines from an existing DataFrame, such as one read from a database or table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    localtimestamp,
    monotonically_increasing_id,
)

from starloom.schema import EXPORT_COLUMNS
from starloom.storage.scratch import checkpoint


def as_landed_lines(df: DataFrame, source: str) -> DataFrame:
    """Conform order lines to the `raw_ventas` schema, as a delivery named `source`.

    Column names are trimmed and lowercased before matching. Missing columns are null and extra
    columns are dropped. A unique `row_id` determines which duplicate of a line comes first. Without
    that column, IDs are generated in the current row order and checkpointed to keep them stable.
    """
    names = [name.strip().lower() for name in df.columns]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"{source} has more than one column named {', '.join(duplicates)}"
        )
    row_id = col("row_id") if "row_id" in names else monotonically_increasing_id()
    lines_df = df.toDF(*names).select(
        row_id.cast("bigint").alias("row_id"),
        lit(source).alias("source_file"),
        localtimestamp().alias("received_at"),
        *(
            expr(name if name in names else "NULL").cast("string").alias(name)
            for name in EXPORT_COLUMNS
        ),
    )
    return lines_df if "row_id" in names else checkpoint(lines_df)
