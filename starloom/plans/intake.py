"""Jobs that ingest and clean source data without touching the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.cleaning import staging
from starloom.cleaning.enrichment import enrich_lines
from starloom.cleaning.exports import (
    select_export_columns,
    clean_lines,
    get_loadable_lines,
)
from starloom.functions.dates import date_key
from starloom.loads.landing import Landing
from starloom.reports import files
from starloom.schema import ORDER_LINE_KEY, REQUIRED_COLUMNS
from starloom.sources.deliveries import extract, parse_files
from starloom.sources.inputs import read_deliveries, read_exports, read_staged
from starloom.storage.outputs import Outputs
from starloom.storage.scratch import checkpoint


def _read_parsed_files(spark: SparkSession, location: str) -> DataFrame:
    return parse_files(read_deliveries(spark, location))


def extract_csv_files(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the records of all readable files to one raw table with the required columns."""
    records = extract(_read_parsed_files(spark, location)).filter("record_no > 0")
    raw = records.select("file_id", "record_no", *REQUIRED_COLUMNS)
    return Outputs(spark, output).overwrite_table("raw", raw)


def land_deliveries(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append new files to `landing`, deduplicated by content, and return a per-file audit."""
    landing = Landing(spark, Outputs(spark, output).folder("landing"))
    landing.land(read_deliveries(spark, location))
    return landing.account()


def file_schema_check(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each file is readable and how its header differs from the required columns."""
    return files.schema_check(_read_parsed_files(spark, location))


def file_totals_report(spark: SparkSession, location: str) -> DataFrame:
    """Report record counts and sales totals for the source files, overall and by country."""
    return files.totals_by_country(_read_parsed_files(spark, location))


def file_quality_summary(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite `eda_summary` with each file's volume, missing values, duplicates and sales."""
    summary = checkpoint(files.quality_summary(_read_parsed_files(spark, location)))
    Outputs(spark, output).overwrite_csv("eda_summary", summary)
    return summary


def file_sales_by_productline(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite `sales_by_productline` from the source files and write a list of skipped files."""
    report, skipped = files.sales_by_productline(_read_parsed_files(spark, location))
    outputs = Outputs(spark, output)
    outputs.overwrite_csv("sales_by_productline", report)
    outputs.overwrite_csv("sales_by_productline_skipped_files", skipped)
    return report


def clean_order_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Overwrite `sales_data_clean` with typed, deduplicated order lines.

    Fills in default values and adds a customer ID.
    """
    lines = checkpoint(
        select_export_columns(clean_lines(read_exports(spark, location)), "row_id")
    )
    Outputs(spark, output).overwrite_csv("sales_data_clean", lines.drop("row_id"))
    return lines


def staged_typed_lines(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return complete staged order lines cast to strict types, and quarantine invalid rows."""
    sales = staging.typed_sales(read_staged(spark, location, "stg_ventas"))
    Outputs(spark, output).overwrite_table(
        "quarantine/stg_ventas", staging.faulty(sales)
    )
    return staging.complete(staging.sound(sales)).select(
        "row_id",
        "batch_no",
        *ORDER_LINE_KEY,
        "orderdate",
        date_key("orderdate").alias("fecha_key"),
        "productcode",
        "cliente_id",
        "country_normalized",
        "quantityordered",
        "priceeach",
        "sales",
        "status",
        "dealsize",
        *staging.PERIOD_COLUMNS,
    )


def enrich_lines_for_staging(spark: SparkSession, location: str) -> DataFrame:
    """Enrich exported order lines from the customer and country lookups, adding match flags."""
    enriched = enrich_lines(
        get_loadable_lines(read_exports(spark, location)),
        customer_list=read_staged(spark, location, "stg_clientes"),
        country_list=read_staged(spark, location, "stg_regiones"),
    )
    return enriched.select(
        "row_id",
        "country_normalized",
        "region",
        "currency",
        "region_match",
        "cliente_id",
        "cliente_match",
    )
