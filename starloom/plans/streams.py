"""Streaming jobs over landing tables.

Each job processes the available data and returns its result table, or keeps running if `every` is
set. Rerunning with the same `output` or `warehouse` resumes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from starloom.functions.measures import order_lines, total_sales
from starloom.sources.inputs import export_charset, has_table, open_warehouse
from starloom.sources.listing import stream_file_arrivals
from starloom.storage.scratch import new_folder
from starloom.streaming import lines, monitors, star_loads
from starloom.streaming.runner import read_stream, run_stream


def _resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{output.rstrip('/')}/{name}" if output else new_folder(spark, name)


def stream_clean_lines(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming order lines, regardless of how late duplicates arrive."""
    folder = _resolve_output_folder(spark, output, "clean_lines")
    run_stream(
        lines.write_clean_lines(read_stream(spark, location, "raw_ventas"), folder),
        every,
    )
    return lines.read_clean_lines(spark, folder)


def stream_daily_sales(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily sales by product line, counting late arrivals separately."""
    folder = _resolve_output_folder(spark, output, "daily_sales")
    run_stream(
        lines.write_daily_sales(read_stream(spark, location, "raw_ventas"), folder),
        every,
    )
    return lines.read_daily_sales(spark, folder)


def stream_country_totals(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running record counts and sales by country."""
    folder = _resolve_output_folder(spark, output, "country_totals")
    run_stream(
        monitors.write_country_totals(monitors.read_records(spark, location), folder),
        every,
    )
    return monitors.read_country_totals(spark, folder)


def stream_quality_monitor(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the rate of invalid keys, dates and amounts over seven-day sliding windows."""
    folder = _resolve_output_folder(spark, output, "quality_rates")
    run_stream(
        monitors.write_quality_rates(monitors.read_records(spark, location), folder),
        every,
    )
    return monitors.read_quality_rates(spark, folder)


def stream_file_loads(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load incoming files into the star schema and return daily totals and new fact counts."""
    is_table = has_table(spark, location, "csv_files")
    file_stream = (
        read_stream(spark, location, "csv_files")
        if is_table
        else stream_file_arrivals(spark, location)
    )
    target = open_warehouse(spark, warehouse, location)
    baseline_fact_key = star_loads.get_baseline_fact_key(target)
    if is_table:
        run_stream(star_loads.write_file_loads(file_stream, target, location), every)
    else:
        star_loads.load_folder(target, location, export_charset(spark))
        run_stream(
            star_loads.write_folder_loads(
                file_stream, target, location, export_charset(spark)
            ),
            every,
        )
    added_lines = count_if(col("venta_key") > baseline_fact_key).alias("added_lines")
    return (
        target.star()
        .facts.groupBy("fecha_key")
        .agg(order_lines(), added_lines, total_sales())
    )


def stream_upsert_customers(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert changes into the customer dimension, handling out-of-order arrivals."""
    changes = read_stream(spark, location, "stg_clientes")
    target = open_warehouse(spark, warehouse, location)
    run_stream(star_loads.write_customer_changes(changes, target), every)
    return star_loads.read_customers(target)
