"""Streams of deduplicated order lines.

A duplicate may arrive years after the original, so no watermark could safely evict a key from
streaming state. The first record per order line key is stored in a table instead, published
atomically with each result. The lowest `row_id` takes precedence: if it arrives after a higher
one, it replaces that record in every result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from starloom.cleaning.exports import deduplicate_records
from starloom.functions.dates import arrival_delay_days
from starloom.functions.measures import MONEY_TOTAL, money_sum
from starloom.operators.joins import prune_by_key_ranges
from starloom.schema import ORDER_LINE_KEY, REQUIRED_COLUMNS
from starloom.storage.versions import Draft, Version
from starloom.streaming.runner import write_exactly_once
from starloom.streaming.winners import UpsertTable

_KEY_SCHEMA = "ordernumber bigint, orderlinenumber bigint"
_LINES_SCHEMA = (
    f"{_KEY_SCHEMA}, row_id bigint, orderdate timestamp_ntz, productcode string, customer_id string, "
    "quantityordered int, sales decimal(14,2), status string"
)
_ARRIVALS_SCHEMA = (
    f"{_KEY_SCHEMA}, row_id bigint, received_at timestamp_ntz, orderdate timestamp_ntz, "
    "productline string, sales decimal(14,2)"
)
_DAILY_SALES_SCHEMA = (
    f"fecha date, productline string, order_lines bigint, total_sales {MONEY_TOTAL}, "
    f"late_lines bigint, late_sales {MONEY_TOTAL}"
)


def _prune_columns(records_df: DataFrame) -> DataFrame:
    """Select the required columns up front, as Spark can't prune them from within a micro-batch."""
    return records_df.selectExpr("row_id", "received_at", *REQUIRED_COLUMNS)


def _first_records_table(schema: str) -> UpsertTable:
    """Define the table holding the first record per order line key.

    Unloadable records go in a separate partition, where they only serve to suppress duplicates.
    """
    return UpsertTable(
        "lines",
        f"{schema}, loadable int",
        ORDER_LINE_KEY,
        merit="~row_id",
        narrow=lambda existing_df, incoming_df: prune_by_key_ranges(
            existing_df, ORDER_LINE_KEY, incoming_df
        ),
        partition_by=["loadable"],
    )


def _upsert_first_records(batch: DataFrame, tables: Draft, schema: str) -> DataFrame:
    """Upsert first records; return the loadable lines added (`sign` 1) and retracted (-1)."""
    first_records = _first_records_table(schema)
    columns = [
        name for name in first_records.read(tables, []).columns if name != "loadable"
    ]
    loadable_expr = "int(orderdate IS NOT NULL AND NOT unfit) AS loadable"
    upserted_df, replaced_df = first_records.challenge(
        tables, deduplicate_records(batch).selectExpr(*columns, loadable_expr)
    )
    changes_df = upserted_df.withColumn("sign", lit(1)).unionByName(
        replaced_df.withColumn("sign", lit(-1))
    )
    return changes_df.filter("loadable = 1")


def write_clean_lines(records_df: DataFrame, location: str) -> DataStreamWriter:
    """Append each loadable line to a clean table exactly once."""
    return write_exactly_once(
        _prune_columns(records_df),
        location,
        partial(_upsert_first_records, schema=_LINES_SCHEMA),
    )


def read_clean_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the table maintained by `write_clean_lines`."""
    return (
        _first_records_table(_LINES_SCHEMA)
        .read(Version(spark, location))
        .filter("loadable = 1")
        .drop("loadable")
    )


def write_daily_sales(
    records_df: DataFrame, location: str, open_days: int = 7
) -> DataStreamWriter:
    """Maintain sales totals by order date and product line.

    Lines that arrive more than `open_days` after their order date are counted separately as late.
    """

    def update_daily_sales(batch: DataFrame, tables: Draft) -> None:
        lines_df = _upsert_first_records(batch, tables, _ARRIVALS_SCHEMA)
        deltas_df = lines_df.withColumn(
            "late", arrival_delay_days() > open_days
        ).selectExpr(
            "date(orderdate) AS fecha",
            "productline",
            "IF(late, 0L, sign) AS order_lines",
            "IF(late, 0, sign * sales) AS total_sales",
            "IF(late, sign, 0L) AS late_lines",
            "IF(late, sign * sales, 0) AS late_sales",
        )
        daily_df = (
            deltas_df.unionByName(tables.read("days", _DAILY_SALES_SCHEMA))
            .groupBy("fecha", "productline")
            .agg(
                *(F.sum(name).alias(name) for name in ("order_lines", "late_lines")),
                *(
                    money_sum(name).alias(name)
                    for name in ("total_sales", "late_sales")
                ),
            )
        )
        tables.replace("days", daily_df.filter("order_lines + late_lines > 0"))

    return write_exactly_once(_prune_columns(records_df), location, update_daily_sales)


def read_daily_sales(spark: SparkSession, location: str) -> DataFrame:
    """Read the table maintained by `write_daily_sales`."""
    return Version(spark, location).read("days", _DAILY_SALES_SCHEMA)
